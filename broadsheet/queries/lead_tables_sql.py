"""DuckDB SQL helpers for the lead tables, shared by the other ``*_sql`` modules.

The SQL favours readability over performance and shares no code with the Spark implementation.
"""

_MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
_DATE_PATTERN = r"^ *(\d\d?)([A-Za-z]+)(\d{4}|\d\d):(\d\d?):(\d\d?):(\d\d?)"
_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"

IS_CATEGORY_COLUMN = "column_name BETWEEN 'var_0001' AND 'var_0012'"
IS_NUMBER_COLUMN = "column_name BETWEEN 'var_0013' AND 'var_0022'"
IS_DATE_COLUMN = "column_name BETWEEN 'var_0023' AND 'var_0026'"
IS_TYPED_NUMBER_COLUMN = "column_name BETWEEN 'var_0029' AND 'var_0040'"


def number(expr: str) -> str:
    """Build an expression that parses a string as a finite double, or null if invalid."""
    value = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    is_valid = f"regexp_full_match({expr}, '{_NUMBER_PATTERN}') AND isfinite({value})"
    return f"(CASE WHEN {is_valid} THEN {value} END)"


def parse_timestamp_sql(expr: str) -> str:
    """Build an expression that parses a string as a timestamp, or null if unparseable."""
    day, month_name, year, hour, minute, second = (
        f"regexp_extract({expr}, '{_DATE_PATTERN}', {group})" for group in range(1, 7)
    )
    short_names = [month[:3] for month in _MONTH_NAMES]
    month = (
        f"coalesce(list_position({_MONTH_NAMES}, lower({month_name})),"
        f" list_position({short_names}, lower({month_name})))"
    )
    century = f"CASE WHEN length({year}) = 4 THEN 0 WHEN {year} < '50' THEN 2000 ELSE 1900 END"
    seconds = f"({day}::INT - 1) * 86400 + {hour}::INT * 3600 + {minute}::INT * 60 + {second}::INT"
    first_of_month = f"make_date({year}::INT + {century}, {month}, 1)"
    return f"(CASE WHEN {month} IS NOT NULL THEN {first_of_month} + to_seconds({seconds}) END)"


def months_since_1900_sql(expr: str) -> str:
    """Build an expression for the months since January 1900, or 0 for an unparseable date."""
    return f"coalesce(date_diff('month', DATE '1900-01-01', {parse_timestamp_sql(expr)}), 0)::DOUBLE"


def cardinality_class_sql(n_distinct: str) -> str:
    """Build an expression that maps a distinct count to its cardinality class."""
    return f"""CASE WHEN {n_distinct} = 1 THEN 'unary' WHEN {n_distinct} = 2 THEN 'binary'
        WHEN {n_distinct} BETWEEN 3 AND 9 THEN 'categorical' ELSE 'other' END"""


def unpivot_sql(table: str, id_column: str = "lead_id", columns: str = "^var_") -> str:
    """Build a subquery that unpivots columns matching a regex into ``id, column_name, label``."""
    return f"""(
        SELECT id, column_name, label
        FROM (SELECT {id_column} AS id, COLUMNS('{columns}')::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (label FOR column_name IN (COLUMNS('{columns}')))
    )"""


def schema(table: str) -> str:
    """Build a subquery of ``column_name, position, role, data_type`` for each column."""
    return f"""(
        SELECT column_name, position, coalesce(column_role, 'none') AS role,
            CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(column_type) END AS data_type
        FROM (SELECT *, row_number() OVER () - 1 AS position FROM (DESCRIBE {table}))
        LEFT JOIN (
            FROM column_roles
            WHERE column_role IN ('drop', 'number', 'date', 'category') AND column_name ^@ 'var_'
        ) USING (column_name)
    )"""


def rank_labels_sql(cells: str, order_by: str = "count(*)") -> str:
    """Build a subquery of ``column_name, label, n, idx``, ranked by ascending count by default."""
    return f"""(
        SELECT column_name, label, count(*) AS n,
            row_number() OVER (PARTITION BY column_name ORDER BY {order_by}, label NULLS FIRST) - 1
                AS idx
        FROM {cells} GROUP BY column_name, label
    )"""


def numeric_columns_sql(schema_query: str) -> str:
    """Build a subquery of ``column_name, is_date`` for the numeric features in a ``schema``."""
    return f"""(
        SELECT column_name, role = 'date' AS is_date FROM {schema_query}
        WHERE column_name ^@ 'var_'
            AND (role IN ('number', 'date') OR (role = 'none' AND data_type IN ('int', 'double')))
    )"""


LEAD_NUMERIC_COLUMNS = f"""(
    SELECT column_name, {IS_DATE_COLUMN} AS is_date FROM (DESCRIBE leads)
    WHERE {IS_NUMBER_COLUMN} OR {IS_DATE_COLUMN} OR {IS_TYPED_NUMBER_COLUMN}
)"""


def cleaned_values_sql(cells: str, columns: str) -> str:
    """Build a subquery of ``id, column_name, value`` for numeric features before normalization."""
    return f"""(
        SELECT id, column_name,
            CASE WHEN is_date THEN {months_since_1900_sql("label")} ELSE coalesce({number("label")}, 0) END
                AS value
        FROM {cells} JOIN {columns} USING (column_name)
    )"""


def numeric_cells_sql(cells: str, columns: str = LEAD_NUMERIC_COLUMNS) -> str:
    """Build a subquery of ``id, slot, value`` for the non-zero, L2-normalized numeric features."""
    return f"""(
        SELECT id, slot::INT AS slot, value / norm AS value
        FROM (
            SELECT id, value, sqrt(sum(value * value) OVER (PARTITION BY id)) AS norm,
                row_number() OVER (PARTITION BY id ORDER BY column_name) - 1 AS slot
            FROM {cleaned_values_sql(cells, columns)}
        ) WHERE value <> 0
    )"""


def first_slots(vocabulary: str) -> str:
    """Build a subquery of ``n_slots`` and the ``first_slot`` offset for each vocabulary column."""
    return f"""(
        SELECT column_name, max(idx) + 1 AS n_slots,
            sum(max(idx) + 1) OVER (ORDER BY column_name) - max(idx) - 1 AS first_slot
        FROM {vocabulary} GROUP BY column_name
    )"""


def width(vocabulary: str) -> str:
    """Build a scalar subquery for the size of a vocabulary's one-hot vector."""
    return f"(SELECT coalesce(sum(n_slots), 0)::INT FROM {first_slots(vocabulary)})"


def one_hot_cells_sql(cells: str, vocabulary: str) -> str:
    """Build a subquery of ``id, slot, value`` for the one-hot encoded categorical features."""
    return f"""(
        SELECT c.id, (f.first_slot + v.idx)::INT AS slot, 1::DOUBLE AS value
        FROM {cells} c
        JOIN {vocabulary} v
            ON c.column_name = v.column_name AND c.label IS NOT DISTINCT FROM v.label
        JOIN {first_slots(vocabulary)} f ON c.column_name = f.column_name
    )"""


def feature_cells_sql(
    cells: str, vocabulary: str, columns: str = LEAD_NUMERIC_COLUMNS
) -> str:
    """Build a subquery of ``id, slot, value`` for the non-zero categorical and numeric features."""
    return f"""(
        FROM {one_hot_cells_sql(cells, vocabulary)}
        UNION ALL
        SELECT id, slot + {width(vocabulary)}, value FROM {numeric_cells_sql(cells, columns)}
    )"""


def cleaned_columns_sql(*extra_replacements: str) -> str:
    """Build the select list of cleaned lead columns, applying any ``extra_replacements``."""
    names = [f"var_{n:04d}" for n in range(51)]
    replacements = [
        *(f"coalesce({number(name)}, 0) AS {name}" for name in names[13:23]),
        *(f"{months_since_1900_sql(name)} AS {name}" for name in names[23:27]),
        *(
            f"if(isfinite({name}), {name}, 0) AS {name}"
            for name in ["branch_id", *names[29:42]]
        ),
        *extra_replacements,
    ]
    return f"* EXCLUDE (var_0027, var_0028) REPLACE ({', '.join(replacements)})"


def auc_sql(scores: str, group_by: str, score_column: str = "probability") -> str:
    """Build a subquery of the class counts, rank-sum ``auc`` and ``n_distinct`` per group."""
    return f"""(
        SELECT {group_by},
            count(*) FILTER (positive) AS n_positive,
            count(*) FILTER (NOT positive) AS n_negative,
            (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
                / nullif(n_positive * n_negative, 0) AS auc,
            count(DISTINCT {score_column}) AS n_distinct
        FROM (
            SELECT *, target IS NOT DISTINCT FROM 1 AS positive,
                rank() OVER (PARTITION BY {group_by} ORDER BY {score_column})
                    + (count(*) OVER (PARTITION BY {group_by}, {score_column}) - 1) / 2 AS mid_rank
            FROM {scores}
        ) GROUP BY {group_by}
    )"""


LEAD_CELLS = unpivot_sql("leads")
LEAD_VOCABULARY = rank_labels_sql(f"(FROM {LEAD_CELLS} WHERE {IS_CATEGORY_COLUMN})")
WIDE_CELLS = unpivot_sql("wide_leads")
WIDE_SCHEMA = schema("wide_leads")

DEDUPLICATED_MESSAGES = "(SELECT DISTINCT ON (message_id) * FROM new_leads)"
MESSAGE_CELLS = unpivot_sql(DEDUPLICATED_MESSAGES, "message_id")
LATEST_MESSAGES = """(
    FROM new_leads
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY sent_at DESC, message_id DESC) = 1
)"""

VALID_SCORES = """(
    SELECT DISTINCT ON (score_id) * FROM score_log WHERE isfinite(probability) AND target IN (0, 1)
)"""

SAVED_POSITIONS = """(
    SELECT column_name, unnest(labels) AS label, generate_subscripts(labels, 1)::INT - 1 AS idx,
        len(labels)::INT AS n_positions
    FROM (
        SELECT split_part(line, ',', 1) AS column_name,
            string_split(line[length(column_name) + 4 : -2], ',') AS labels
        FROM vocabulary_lines WHERE regexp_full_match(line, '(?s)[^,]+, ".*"')
        QUALIFY line_no = max(line_no) OVER (PARTITION BY column_name)
    )
)"""
SAVED_VOCABULARY = f"""(
    FROM {SAVED_POSITIONS} QUALIFY idx = max(idx) OVER (PARTITION BY column_name, label)
)"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|),'


def csv_lines(table: str) -> str:
    """Build a subquery that parses non-empty, non-header lines; malformed ones get null fields."""
    return f"""(
        SELECT line_id, file_name,
            CASE WHEN regexp_full_match(line || ',', '({_CSV_FIELD})*') THEN [
                if(field ^@ '"', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD}', 1)
            ] END AS fields
        FROM {table}
        WHERE line <> ''
            AND line <> (SELECT string_agg(column_name, ',' ORDER BY position) FROM {WIDE_SCHEMA})
    )"""


def csv_cells_sql(table: str) -> str:
    """Build a subquery that unpivots CSV records into ``id, column_name, label``."""
    return f"""(
        SELECT id, column_name, coalesce(label, '') AS label
        FROM (
            SELECT line_id AS id, unnest(names) AS column_name, unnest(fields) AS label
            FROM (
                SELECT *, (SELECT list(column_name ORDER BY position) FROM {WIDE_SCHEMA}) AS names
                FROM {csv_lines(table)} WHERE fields IS NOT NULL
            )
        ) WHERE column_name IS NOT NULL
    )"""


CSV_LINES = csv_lines("csv_lines")
CSV_CELLS = csv_cells_sql("csv_lines")


def matches_type_sql(expr: str, data_type: str) -> str:
    """Build a check that a CSV field is empty or a valid ``INT``, ``BIGINT`` or ``DOUBLE``."""
    if data_type == "DOUBLE":
        return f"({expr} = '' OR {number(expr)} IS NOT NULL)"
    is_integer = rf"regexp_full_match({expr}, '[+-]?\d+')"
    return f"({expr} = '' OR ({is_integer} AND TRY_CAST({expr} AS {data_type}) IS NOT NULL))"


def inferred_schema_sql(cells: str) -> str:
    """Build a subquery like ``schema``, with types inferred from the values in the CSV extract."""
    return f"""(
        SELECT column_name, position, role, coalesce(inferred, 'string') AS data_type
        FROM {WIDE_SCHEMA} LEFT JOIN (
            SELECT column_name, CASE
                WHEN bool_and({matches_type_sql("label", "INT")}) THEN 'int'
                WHEN bool_and({matches_type_sql("label", "BIGINT")}) THEN 'bigint'
                WHEN bool_and({matches_type_sql("label", "DOUBLE")}) THEN 'double'
            END AS inferred
            FROM {cells} WHERE label <> '' GROUP BY column_name
        ) USING (column_name)
    )"""


SVM_LINES = rf"""(
    SELECT line_id, file_name, label, indexes, numbers, CASE
        WHEN coalesce(len(tokens), 0) = 0 OR tokens[1] ^@ '#' THEN 'skipped'
        WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label'
        WHEN list_count(indexes) + list_count(numbers) < 2 * (len(tokens) - 1) THEN 'bad_pair'
        WHEN indexes[1] = 0 OR indexes <> list_sort(list_distinct(indexes)) THEN 'bad_order'
        ELSE 'ok'
    END AS status
    FROM (
        SELECT *, {number("tokens[1]")} AS label,
            [TRY_CAST(regexp_extract(pair, '^(\d{{1,6}}):', 1) AS INT) FOR pair IN tokens[2:]]
                AS indexes,
            [{number("substr(pair, strpos(pair, ':') + 1)")} FOR pair IN tokens[2:]] AS numbers
        FROM (SELECT *, [t FOR t IN string_split(line, ' ') IF t <> ''] AS tokens FROM svm_lines)
    )
)"""
SVM_EXAMPLES = f"(FROM {SVM_LINES} WHERE status = 'ok')"
