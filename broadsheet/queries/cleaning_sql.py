"""DuckDB SQL equivalents of the queries in ``cleaning``."""

from broadsheet.queries import lead_tables_sql as sql
from broadsheet.queries.lead_tables import DATE_COLUMNS, NUMBER_COLUMNS, attributes

_STORED_AS_NUMBERS = ["branch_id", *attributes(28, 41), "target"]

# SQL cannot look up its column list in a table, so the two drop-role columns are hardcoded.
DROP_COLUMNS = "SELECT * EXCLUDE (var_0027, var_0028) FROM leads"

SELECT_BY_TYPE = (
    f"SELECT lead_id, branch_id, {', '.join(attributes(29, 41))} FROM leads"
)

CAST_DOUBLES = f"""
SELECT lead_id, {", ".join(f"{sql.number(name)} AS {name}" for name in NUMBER_COLUMNS)},
    target::DOUBLE AS target
FROM leads
"""

FILL_MISSING = f"""
SELECT lead_id, {", ".join(f"if(isfinite({c}), {c}, 0) AS {c}" for c in _STORED_AS_NUMBERS)}
FROM leads
"""

MONTH_ORDINAL = f"""
SELECT lead_id, {", ".join(f"{sql.months_since_1900_sql(name)} AS {name}" for name in DATE_COLUMNS)} FROM leads
"""

ENCODE_DATES = f"""
SELECT id AS lead_id, column_name, moment IS NOT NULL AS parsed,
    coalesce(date_diff('month', DATE '1900-01-01', moment), 0)::DOUBLE AS month_ordinal,
    coalesce(moment::DATE - DATE '1970-01-01', 0)::DOUBLE AS epoch_day,
    coalesce(epoch(moment::TIME), 0)::DOUBLE AS second_of_day
FROM (SELECT *, {sql.parse_timestamp_sql("label")} AS moment FROM {sql.LEAD_CELLS} WHERE {sql.IS_DATE_COLUMN})
"""

CLEAN_TABLE = f"SELECT {sql.cleaned_columns_sql('coalesce(target, 0)::DOUBLE AS target')} FROM leads"

TEXT_COLUMN_AUDIT = f"""
WITH texts AS (
    SELECT column_name, label, count(*) AS n, CASE
        WHEN label IS NULL THEN 'null'
        WHEN label = '' THEN 'empty'
        WHEN {sql.number("label")} IS NOT NULL THEN 'number'
        WHEN {sql.parse_timestamp_sql("label")} IS NOT NULL THEN 'date'
        ELSE 'other'
    END AS content
    FROM {sql.WIDE_CELLS} GROUP BY column_name, label
)
SELECT column_name,
    sum(if(content = 'null', n, 0))::BIGINT AS n_null,
    sum(if(content = 'empty', n, 0))::BIGINT AS n_empty,
    sum(if(content = 'number', n, 0))::BIGINT AS n_number,
    sum(if(content = 'date', n, 0))::BIGINT AS n_date,
    sum(if(content = 'other', n, 0))::BIGINT AS n_other,
    first(label ORDER BY n DESC, label) FILTER (content = 'other') AS top_other
FROM {sql.WIDE_SCHEMA} LEFT JOIN texts USING (column_name)
WHERE data_type = 'string' GROUP BY column_name
"""

CAST_FAILURE_COUNTS = f"""
SELECT column_name, label AS raw_text, count(*) AS n, n / (SELECT count(*) FROM leads) AS share
FROM {sql.LEAD_CELLS}
WHERE ({sql.IS_NUMBER_COLUMN} AND {sql.number("label")} IS NULL)
    OR ({sql.IS_DATE_COLUMN} AND {sql.parse_timestamp_sql("label")} IS NULL)
GROUP BY column_name, label
"""

FILL_MISSING_REPORT = f"""
SELECT column_name,
    count(id) - count(value) AS n_filled,
    count(*) FILTER (value = 0) AS n_zero,
    min(coalesce(value, 0)) FILTER (id IS NOT NULL) AS min_value,
    max(coalesce(value, 0)) FILTER (id IS NOT NULL) AS max_value
FROM {sql.WIDE_SCHEMA} LEFT JOIN (
    SELECT *, {sql.number("label")} AS value
    FROM {sql.unpivot_sql("wide_leads", columns="^var_|branch_id|target")}
) USING (column_name)
WHERE column_name <> 'lead_id' AND role <> 'drop' AND (role = 'number' OR data_type <> 'string')
GROUP BY column_name
"""

DATE_MONTH_COUNTS = f"""
SELECT column_name, {sql.months_since_1900_sql("label")}::INT AS month_ordinal,
    count(*) AS n, count(*) FILTER (target = 1) AS n_positive
FROM {sql.LEAD_CELLS} JOIN leads ON id = lead_id
WHERE {sql.IS_DATE_COLUMN} GROUP BY ALL
"""
