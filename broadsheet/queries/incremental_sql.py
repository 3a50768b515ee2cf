"""DuckDB SQL equivalents of the queries in ``incremental``, each written as a full recompute."""

from broadsheet.queries import lead_tables_sql as sql
from broadsheet.queries.features_sql import PREPROCESS

_CURRENT_LEADS = f"""(
    SELECT m.*, if(l.lead_id IS NULL, NULL, coalesce(l.target, 0)) AS target
    FROM {sql.LATEST_MESSAGES} m LEFT JOIN leads l ON m.lead_id = l.lead_id
    UNION ALL BY NAME
    SELECT * REPLACE (coalesce(target, 0) AS target) FROM leads ANTI JOIN new_leads USING (lead_id)
)"""

PREPROCESS_RESUME = f"""
WITH files AS (
    SELECT file_name,
        if(row_number() OVER (ORDER BY file_name) <= count(*) OVER () // 2, 1, 2) AS finished_in_run
    FROM csv_lines GROUP BY file_name
),
examples AS (
    SELECT line_id, file_name, {sql.number("label")} AS target
    FROM {sql.CSV_CELLS} JOIN csv_lines ON id = line_id WHERE column_name = 'target'
),
used AS (SELECT line_id, count(*) AS n, sum(slot) AS total FROM ({PREPROCESS}) GROUP BY line_id)
SELECT file_name, finished_in_run, count(line_id) AS n_examples,
    count(*) FILTER (target = 1) AS n_positive,
    coalesce(sum(n), 0)::BIGINT AS n_cells, coalesce(sum(total), 0)::BIGINT AS slot_sum
FROM files LEFT JOIN examples USING (file_name) LEFT JOIN used USING (line_id)
GROUP BY file_name, finished_in_run
"""

VOCABULARY_MERGE = f"""
WITH saved AS MATERIALIZED {sql.SAVED_VOCABULARY},
unseen AS (
    FROM (SELECT column_name, coalesce(label, '') AS label FROM {sql.MESSAGE_CELLS})
    ANTI JOIN saved USING (column_name, label)
)
SELECT column_name, label, idx, false AS is_new FROM saved
UNION ALL
SELECT column_name, label, (n_positions + idx)::INT, true
FROM {sql.rank_labels_sql("unseen")}
JOIN (SELECT DISTINCT column_name, n_positions FROM saved) USING (column_name)
"""

VALUE_COUNTS_MERGE = f"""
WITH labels AS (FROM {sql.unpivot_sql(_CURRENT_LEADS)} WHERE {sql.IS_CATEGORY_COLUMN})
SELECT column_name, label, n, idx::INT AS idx FROM {sql.rank_labels_sql("labels")}
"""

FEATURE_TABLE_UPSERT = f"""
WITH current_leads AS MATERIALIZED {_CURRENT_LEADS}
SELECT lead_id, slot, message_id, target::DOUBLE AS target, value
FROM {sql.numeric_cells_sql(sql.unpivot_sql("current_leads"))} JOIN current_leads ON id = lead_id
"""
