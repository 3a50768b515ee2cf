"""DuckDB SQL equivalents of the queries in ``features``."""

from broadsheet.queries import lead_tables_sql as sql

_WITH_LEAD_VOCABULARY = f"WITH vocabulary AS MATERIALIZED {sql.LEAD_VOCABULARY}"
_WIDE_NUMERIC_COLUMNS = sql.numeric_columns_sql(sql.WIDE_SCHEMA)


def _labelled_cells_sql(vector_cells: str, table: str = "leads") -> str:
    return f"""
    SELECT lead_id, slot, coalesce(target, 0)::DOUBLE AS target, value
    FROM {vector_cells} JOIN {table} ON id = lead_id
    """


PREPROCESS = f"""
WITH cells AS MATERIALIZED {sql.CSV_CELLS},
attributes AS MATERIALIZED (
    FROM {sql.inferred_schema_sql("cells")} WHERE column_name ^@ 'var_' AND role <> 'drop'
),
vocabulary AS MATERIALIZED (FROM {sql.SAVED_VOCABULARY} SEMI JOIN attributes USING (column_name))
SELECT id AS line_id, slot, coalesce({sql.number("label")}, 0) AS label, value
FROM {sql.feature_cells_sql("cells", "vocabulary", sql.numeric_columns_sql("attributes"))}
JOIN (FROM cells WHERE column_name = 'target') USING (id)
"""

PREPROCESS_FIT_VOCABULARY = f"""
{_WITH_LEAD_VOCABULARY} {_labelled_cells_sql(sql.feature_cells_sql(sql.LEAD_CELLS, "vocabulary"))}
"""

PREPROCESS_WIDE = f"""
WITH cells AS MATERIALIZED {sql.WIDE_CELLS},
labels AS (FROM cells JOIN {sql.WIDE_SCHEMA} USING (column_name) WHERE role = 'category'),
vocabulary AS MATERIALIZED {sql.rank_labels_sql("labels")}
{_labelled_cells_sql(sql.feature_cells_sql("cells", "vocabulary", _WIDE_NUMERIC_COLUMNS), "wide_leads")}
"""

PREPROCESS_NUMERIC_TABLE = _labelled_cells_sql(sql.numeric_cells_sql(sql.LEAD_CELLS))

WRITE_FEATURES = PREPROCESS_FIT_VOCABULARY

TRAINING_TABLE = f"""
{_WITH_LEAD_VOCABULARY} {_labelled_cells_sql(sql.one_hot_cells_sql(sql.LEAD_CELLS, "vocabulary"))}
"""

ENCODE_NUMERICAL = (
    f"SELECT id AS lead_id, slot, value FROM {sql.numeric_cells_sql(sql.LEAD_CELLS)}"
)

ASSEMBLE = f"""
{_WITH_LEAD_VOCABULARY}
SELECT id AS lead_id, slot, value FROM {sql.one_hot_cells_sql(sql.LEAD_CELLS, "vocabulary")}
UNION ALL
SELECT id, {sql.width("vocabulary")} + column_name[5:]::INT - 29, {sql.number("label")} AS value
FROM {sql.LEAD_CELLS} WHERE {sql.IS_TYPED_NUMBER_COLUMN} AND value <> 0
"""

FIT_TRANSFORM = f"""
{_WITH_LEAD_VOCABULARY}
SELECT id AS lead_id, slot FROM {sql.feature_cells_sql(sql.LEAD_CELLS, "vocabulary")} WHERE value > 0.5
"""

ONE_HOT = f"""
WITH labels AS (
    SELECT id, column_name, coalesce(label, '') AS label
    FROM {sql.LEAD_CELLS} WHERE {sql.IS_CATEGORY_COLUMN}
),
vocabulary AS (
    SELECT *, max(idx) OVER (PARTITION BY column_name)::INT AS size
    FROM {sql.rank_labels_sql("labels", "count(*) DESC")}
)
SELECT id AS lead_id, column_name, size, nullif(idx, size)::INT AS hot_slot,
    CASE WHEN idx = size THEN NULL WHEN label = '' THEN 'default' ELSE label END AS slot_name
FROM labels JOIN vocabulary USING (column_name, label) WHERE size > 0
"""

ONE_HOT_INDEXED = f"""
WITH saved AS MATERIALIZED {sql.SAVED_VOCABULARY},
coded AS (
    SELECT id, column_name, coalesce(label, '') AS label
    FROM {sql.unpivot_sql("leads", columns="^var_00(0[2356789]|11)")}
),
learned AS {sql.unpivot_sql("leads", columns="^(var_0048|branch_id)")},
ranks AS (
    SELECT *, count(*) OVER (PARTITION BY column_name) AS size
    FROM {sql.rank_labels_sql("learned", "count(*) DESC")}
)
SELECT id AS lead_id, column_name, n_positions AS size, idx AS hot_slot,
    if(label = '', 'default', label) AS slot_name
FROM coded JOIN saved USING (column_name, label)
UNION ALL
SELECT id, c.column_name, size::INT, idx::INT,
    if(c.column_name = 'branch_id', idx::VARCHAR, coalesce(nullif(c.label, ''), 'default'))
FROM learned c JOIN ranks r
    ON c.column_name = r.column_name AND c.label IS NOT DISTINCT FROM r.label
"""

UNLISTED_LABELS = f"""
WITH listed AS MATERIALIZED (
    FROM {sql.SAVED_VOCABULARY} JOIN {sql.WIDE_SCHEMA} USING (column_name)
    WHERE column_name ^@ 'var_' AND role <> 'drop'
)
SELECT column_name, label, count(*) AS n_records, min(id) AS first_line_id,
    min_by(file_name, id) AS file_name
FROM {sql.csv_cells_sql("later_csv_lines")}
SEMI JOIN listed known USING (column_name) ANTI JOIN listed USING (column_name, label)
JOIN later_csv_lines ON id = line_id
GROUP BY column_name, label
"""

LATER_SLOTS = f"""
WITH cells AS MATERIALIZED {sql.csv_cells_sql("later_csv_lines")},
attributes AS MATERIALIZED (
    FROM {sql.inferred_schema_sql(sql.CSV_CELLS)} WHERE column_name ^@ 'var_' AND role <> 'drop'
),
vocabulary AS MATERIALIZED (FROM {sql.SAVED_VOCABULARY} SEMI JOIN attributes USING (column_name)),
unlisted AS (
    FROM cells SEMI JOIN vocabulary known USING (column_name)
    ANTI JOIN vocabulary USING (column_name, label)
),
vectors AS (
    SELECT id, list(slot ORDER BY slot) AS slots
    FROM {sql.feature_cells_sql("cells", "vocabulary", sql.numeric_columns_sql("attributes"))}
    ANTI JOIN unlisted USING (id) GROUP BY id
)
SELECT id AS line_id, label AS lead_id, if(slots IS NULL, 'unseen_label', 'scored') AS status, slots
FROM cells LEFT JOIN vectors USING (id) WHERE column_name = 'lead_id'
"""

ENCODE_CATEGORICAL = f"""
WITH labels AS (
    FROM {sql.LEAD_CELLS} WHERE {sql.IS_CATEGORY_COLUMN} OR column_name IN ('var_0048', 'var_0049')
),
vocabulary AS MATERIALIZED {sql.rank_labels_sql("labels")}
SELECT id AS lead_id, {sql.width("vocabulary")} AS size, list(slot ORDER BY slot) AS slots
FROM {sql.one_hot_cells_sql("labels", "vocabulary")} GROUP BY id
"""

NORMALIZE = """
SELECT vec_id, slot::INT AS slot,
    coalesce(x / nullif(sqrt(sum(x * x) OVER (PARTITION BY vec_id)), 0), 0) AS value
FROM (
    SELECT vec_id, generate_subscripts(embedding, 1) - 1 AS slot, unnest(embedding)::DOUBLE AS x
    FROM embeddings WHERE len([e FOR e IN embedding IF isfinite(e)]) = len(embedding)
)
"""

FEATURE_LAYOUT = f"""
WITH cells AS MATERIALIZED {sql.WIDE_CELLS},
positions AS MATERIALIZED (
    SELECT *, idx = max(idx) OVER (PARTITION BY column_name, label) AS is_index
    FROM {sql.SAVED_POSITIONS} JOIN {sql.WIDE_SCHEMA} USING (column_name)
    WHERE column_name ^@ 'var_' AND role <> 'drop'
),
label_counts AS (
    SELECT column_name, coalesce(label, '') AS label, count(*) AS n FROM cells GROUP BY ALL
)
SELECT (first_slot + idx)::INT AS slot, 'categorical' AS block, column_name, label,
    if(label = '', 'default', label) AS slot_name, if(is_index, coalesce(n, 0), 0) AS n_nonzero
FROM positions
JOIN {sql.first_slots("positions")} USING (column_name)
LEFT JOIN label_counts USING (column_name, label)
UNION ALL
SELECT ({sql.width("positions")} + row_number() OVER (ORDER BY column_name) - 1)::INT,
    'numeric', column_name, NULL, column_name, count(*) FILTER (value <> 0)
FROM {_WIDE_NUMERIC_COLUMNS}
LEFT JOIN {sql.cleaned_values_sql("cells", _WIDE_NUMERIC_COLUMNS)} USING (column_name)
GROUP BY column_name
"""

NORM_SHARE_BY_COLUMN = f"""
SELECT column_name, avg(share) AS mean_share, count(*) FILTER (share > 0.75) AS n_dominated
FROM {_WIDE_NUMERIC_COLUMNS} LEFT JOIN (
    SELECT column_name,
        value * value / nullif(sum(value * value) OVER (PARTITION BY id), 0) AS share
    FROM {sql.cleaned_values_sql(sql.WIDE_CELLS, _WIDE_NUMERIC_COLUMNS)}
) USING (column_name)
GROUP BY column_name
"""

ENCODE_NEW_LEADS = f"""
{_WITH_LEAD_VOCABULARY}, messages AS MATERIALIZED {sql.LATEST_MESSAGES}
SELECT lead_id, slot, message_id, value
FROM {sql.feature_cells_sql(sql.unpivot_sql("messages"), "vocabulary")} JOIN messages ON id = lead_id
QUALIFY count(*) FILTER (slot < {sql.width("vocabulary")}) OVER (PARTITION BY id) = 12
"""
