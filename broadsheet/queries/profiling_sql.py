"""DuckDB reference SQL for the queries in ``profiling``."""

from broadsheet.queries import lead_tables_sql as sql
from broadsheet.queries.cleaning_sql import TEXT_COLUMN_AUDIT

_PROFILED_CELLS = f"""(
    FROM {sql.LEAD_CELLS} JOIN {sql.schema("leads")} USING (column_name)
    WHERE data_type = 'string' AND NOT ({sql.IS_DATE_COLUMN})
)"""

PROFILE_TEXT = f"""
WITH cells AS MATERIALIZED {sql.CSV_CELLS}
SELECT column_name, least(count(DISTINCT label), 100) AS n_distinct,
    {sql.cardinality_class_sql("n_distinct")} AS kind
FROM {sql.inferred_schema_sql("cells")} LEFT JOIN cells USING (column_name)
WHERE data_type = 'string' AND role <> 'date' GROUP BY column_name
"""

VALUE_COUNTS = f"""
SELECT column_name, label, count(*) AS n
FROM {sql.unpivot_sql("leads", columns="^var_|branch_id|target")}
JOIN {sql.schema("leads")} USING (column_name)
WHERE data_type <> 'double' GROUP BY column_name, label
"""

CAPPED_DISTINCT = f"""
SELECT column_name, data_type,
    least(count(DISTINCT [value]) FILTER (id IS NOT NULL), 100) AS n_distinct,
    {sql.cardinality_class_sql("n_distinct")} AS kind
FROM (
    SELECT *, if(data_type = 'double' AND label IN ('-0.0', '-nan'), label[2:], label) AS value
    FROM {sql.WIDE_SCHEMA} LEFT JOIN {sql.WIDE_CELLS} USING (column_name)
)
WHERE column_name ^@ 'var_' GROUP BY column_name, data_type
"""

SUGGEST_COLUMN_ROLES = f"""
SELECT column_name, CASE
    WHEN n_distinct = 1 THEN 'drop'
    WHEN n_date > n_number + n_other THEN 'date'
    WHEN n_distinct BETWEEN 2 AND 9 THEN 'category'
    WHEN n_number > n_date + n_other THEN 'number'
END AS column_role
FROM ({CAPPED_DISTINCT}) JOIN ({TEXT_COLUMN_AUDIT}) USING (column_name)
WHERE column_role IS NOT NULL
"""

CARDINALITY_CLASS = f"""
SELECT column_name, least(count(DISTINCT [label]) FILTER (id IS NOT NULL), 100) AS n_distinct,
    {sql.cardinality_class_sql("n_distinct")} AS kind
FROM {sql.schema("leads")} LEFT JOIN {sql.LEAD_CELLS} USING (column_name)
WHERE data_type = 'string' AND NOT ({sql.IS_DATE_COLUMN}) GROUP BY column_name
"""

PROFILE_BY_BRANCH = f"""
SELECT branch_id, column_name, count(*) AS n_rows,
    least(count(DISTINCT [label]), 100) AS n_distinct, {sql.cardinality_class_sql("n_distinct")} AS kind,
    overall_kind
FROM {_PROFILED_CELLS}
JOIN leads ON id = lead_id
JOIN (SELECT column_name, kind AS overall_kind FROM ({CARDINALITY_CLASS})) USING (column_name)
GROUP BY branch_id, column_name, overall_kind
"""

VALUE_COUNTS_BY_TARGET = f"""
SELECT column_name, label, count(*) FILTER (target = 1) AS n_positive,
    count(*) - n_positive AS n_negative, n_positive / count(*) AS positive_rate
FROM {sql.LEAD_CELLS} JOIN leads ON id = lead_id
WHERE {sql.IS_CATEGORY_COLUMN} OR column_name = 'var_0048' GROUP BY column_name, label
"""

VALUE_COUNTS_COMPARE = f"""
SELECT column_name, label, count(*) FILTER (is_train) AS n_train, count(*) - n_train AS n_new,
    n_train / (SELECT nullif(count(*), 0) FROM leads) AS share_train,
    n_new / (SELECT nullif(count(DISTINCT lead_id), 0) FROM new_leads) AS share_new
FROM (
    SELECT *, true AS is_train FROM {sql.LEAD_CELLS}
    UNION ALL SELECT *, false FROM {sql.unpivot_sql(sql.LATEST_MESSAGES)}
)
WHERE {sql.IS_CATEGORY_COLUMN} GROUP BY column_name, label
"""

LIBSVM_SLOT_PROFILE = f"""
WITH examples AS MATERIALIZED {sql.SVM_EXAMPLES},
dense AS (
    SELECT slot::INT AS slot, coalesce(numbers[list_position(indexes, slot + 1)], 0) AS value
    FROM (
        SELECT *, unnest(range((SELECT max(list_max(indexes)) FROM examples))) AS slot FROM examples
    )
)
SELECT slot, count(*) FILTER (value <> 0) AS n_nonzero,
    least(count(DISTINCT value), 100) AS n_distinct, {sql.cardinality_class_sql("n_distinct")} AS kind,
    min(value) AS min_value, max(value) AS max_value
FROM dense GROUP BY slot
"""
