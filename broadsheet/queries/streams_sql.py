"""DuckDB reference SQL that computes the final results of ``streams`` over the full tables."""

from broadsheet.queries import lead_tables_sql as sql

_CELLS_AS_IN_CSV = f"""(
    SELECT id, column_name, coalesce(label, '') AS label FROM {sql.MESSAGE_CELLS}
)"""

STREAM_PROFILE_TEXT = f"""
SELECT column_name, least(count(DISTINCT [label]), 100) AS n_distinct,
    {sql.cardinality_class_sql("n_distinct")} AS kind
FROM {sql.MESSAGE_CELLS} JOIN {sql.schema("new_leads")} USING (column_name)
WHERE data_type = 'string' AND NOT ({sql.IS_DATE_COLUMN}) GROUP BY column_name
"""

STREAM_VALUE_COUNTS = f"""
SELECT sent_at::DATE AS sent_day, column_name, label, count(*) AS n
FROM {sql.MESSAGE_CELLS} JOIN {sql.DEDUPLICATED_MESSAGES} ON id = message_id
WHERE {sql.IS_CATEGORY_COLUMN} GROUP BY ALL
"""

STREAM_UNSEEN_LABELS = f"""
WITH saved AS MATERIALIZED {sql.SAVED_VOCABULARY}
SELECT column_name, label, count(*) AS n_messages,
    min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM {_CELLS_AS_IN_CSV}
JOIN {sql.DEDUPLICATED_MESSAGES} ON id = message_id
SEMI JOIN saved listed USING (column_name)
ANTI JOIN saved known USING (column_name, label)
GROUP BY column_name, label
"""

STREAM_PREPROCESS = f"""
WITH cells AS MATERIALIZED {_CELLS_AS_IN_CSV},
vocabulary AS MATERIALIZED (FROM {sql.SAVED_VOCABULARY} WHERE {sql.IS_CATEGORY_COLUMN})
SELECT message_id, slot, lead_id, value
FROM {sql.feature_cells_sql("cells", "vocabulary")} JOIN {sql.DEDUPLICATED_MESSAGES} ON id = message_id
QUALIFY count(*) FILTER (slot < {sql.width("vocabulary")}) OVER (PARTITION BY id)
    = (SELECT count(DISTINCT column_name) FROM vocabulary)
"""

STREAM_CLEAN_UPSERT = f"SELECT {sql.cleaned_columns_sql()} FROM {sql.LATEST_MESSAGES}"

STREAM_DAILY_AUC = f"""
WITH dated AS (SELECT *, scored_at::DATE AS scored_day FROM {sql.VALID_SCORES})
SELECT * EXCLUDE (n_distinct) FROM {sql.auc_sql("dated", "model_name, scored_day")}
"""
