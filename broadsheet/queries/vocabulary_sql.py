"""DuckDB reference SQL for the queries in ``vocabulary``."""

from broadsheet.queries import lead_tables_sql as sql
from broadsheet.queries.evaluation_sql import KEYED_SPLIT_FOLDS

EXTRACT_VOCABULARY = rf"""
WITH labels AS (
    SELECT column_name, coalesce(label, '') AS label
    FROM {sql.WIDE_CELLS} JOIN {sql.WIDE_SCHEMA} USING (column_name) WHERE role = 'category'
)
SELECT column_name, count(*) AS n_labels,
    CASE WHEN NOT bool_or(regexp_matches(label, '[,\r\n]'))
        THEN column_name || ', "' || string_agg(label, ',' ORDER BY idx) || '"' END AS line
FROM {sql.rank_labels_sql("labels")} GROUP BY column_name
"""

BUILD_VOCABULARY = f"""
WITH labels AS (FROM {sql.LEAD_CELLS} WHERE {sql.IS_CATEGORY_COLUMN} OR column_name >= 'var_0048')
SELECT * FROM {sql.rank_labels_sql("labels")}
"""

PROFILE_TO_VOCABULARY = f"""
WITH labels AS (
    FROM {sql.WIDE_CELLS} JOIN {sql.WIDE_SCHEMA} USING (column_name)
    WHERE data_type = 'string' AND role NOT IN ('date', 'drop')
)
SELECT column_name, label, n, idx::INT AS idx,
    (row_number() OVER (ORDER BY column_name, idx) - 1)::INT AS slot
FROM (FROM {sql.rank_labels_sql("labels")} QUALIFY count(*) OVER (PARTITION BY column_name) BETWEEN 3 AND 9)
"""

INDEX_BY_FREQUENCY = f"""
WITH renamed AS (
    SELECT lead_id, coalesce(target, 0) AS var_target, branch_id AS var_branch, var_0048 AS var_town
    FROM leads
),
labels AS {sql.unpivot_sql("renamed")}
SELECT id AS lead_id,
    max(idx::DOUBLE) FILTER (c.column_name = 'var_target') AS target_idx,
    max(idx::DOUBLE) FILTER (c.column_name = 'var_branch') AS branch_idx,
    max(idx::DOUBLE) FILTER (c.column_name = 'var_town') AS town_idx
FROM labels c JOIN {sql.rank_labels_sql("labels", "count(*) DESC")} v
    ON c.column_name = v.column_name AND c.label IS NOT DISTINCT FROM v.label
GROUP BY id
"""

INDEX_BY_VOCABULARY = f"""
WITH saved AS MATERIALIZED {sql.SAVED_VOCABULARY},
labels AS MATERIALIZED (SELECT id, column_name, coalesce(label, '') AS label FROM {sql.LEAD_CELLS})
SELECT id AS lead_id, column_name,
    if(idx IS NULL, error('Unseen label ' || label), idx)::DOUBLE AS idx
FROM labels SEMI JOIN saved listed USING (column_name) LEFT JOIN saved USING (column_name, label)
"""

VOCABULARY_COVERAGE = f"""
WITH listed AS (
    FROM {sql.SAVED_VOCABULARY} SEMI JOIN {sql.WIDE_SCHEMA} USING (column_name)
    WHERE column_name ^@ 'var_'
),
found AS (
    SELECT column_name, coalesce(label, '') AS label, count(*) AS n
    FROM {sql.WIDE_CELLS} SEMI JOIN listed USING (column_name) GROUP BY ALL
)
SELECT column_name, label,
    CASE WHEN idx IS NULL THEN 'unseen' WHEN n IS NULL THEN 'unused' ELSE 'known' END AS status,
    idx, coalesce(n, 0) AS n
FROM listed FULL JOIN found USING (column_name, label)
"""

SPLIT_UNSEEN_LABELS = f"""
WITH counts AS (
    SELECT column_name, label,
        count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
    FROM {sql.LEAD_CELLS} JOIN ({KEYED_SPLIT_FOLDS}) ON id = lead_id GROUP BY column_name, label
)
SELECT column_name,
    count(*) FILTER (n_train > 0) AS n_train_labels,
    count(*) FILTER (n_train = 0) AS n_unseen_labels,
    coalesce(sum(n_test) FILTER (n_train = 0), 0)::BIGINT AS n_unseen_rows,
    coalesce(sum(n_test), 0)::BIGINT AS n_test_rows
FROM {sql.schema("leads")} LEFT JOIN counts USING (column_name)
WHERE {sql.IS_CATEGORY_COLUMN} OR column_name >= 'var_0042' GROUP BY column_name
"""
