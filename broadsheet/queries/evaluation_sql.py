"""DuckDB SQL equivalents of the queries in ``evaluation``."""

from broadsheet.queries import lead_tables_sql as sql

KEYED_SPLIT_FOLDS = """
SELECT lead_id,
    if(('0x' || md5('42:' || lead_id)[:8])::BIGINT % 100 < 80, 'train', 'test') AS split,
    if(split = 'train', ('0x' || md5('fold:42:' || lead_id)[:8])::BIGINT % 4, NULL)::INT AS fold
FROM leads
"""

ROC_AUC = (
    f"SELECT * EXCLUDE (n_distinct) FROM {sql.auc_sql(sql.VALID_SCORES, 'model_name')}"
)

ROC_CURVE = f"""
SELECT model_name, row_number() OVER downwards AS point, threshold,
    (sum(positives) OVER downwards)::BIGINT AS true_positives,
    (sum(negatives) OVER downwards)::BIGINT AS false_positives,
    true_positives / nullif(sum(positives) OVER (PARTITION BY model_name), 0) AS tpr,
    false_positives / nullif(sum(negatives) OVER (PARTITION BY model_name), 0) AS fpr
FROM (
    SELECT model_name, probability AS threshold,
        sum(target) AS positives, sum(1 - target) AS negatives
    FROM {sql.VALID_SCORES} GROUP BY ALL
)
WINDOW downwards AS (PARTITION BY model_name ORDER BY threshold DESC)
"""

ROC_AUC_BY_BRANCH = f"""
SELECT * EXCLUDE (n_distinct) FROM {sql.auc_sql(sql.VALID_SCORES, "model_name, branch_id")}
"""

ROC_AUC_BY_COLUMN = f"""
WITH numeric_columns AS {sql.numeric_columns_sql(sql.WIDE_SCHEMA)},
scores AS (
    SELECT column_name, value, target
    FROM {sql.cleaned_values_sql(sql.WIDE_CELLS, "numeric_columns")} JOIN wide_leads ON id = lead_id
)
SELECT column_name, auc, coalesce(n_distinct, 0) AS n_distinct
FROM numeric_columns LEFT JOIN {sql.auc_sql("scores", "column_name", "value")} USING (column_name)
"""

SELECT_BEST_MODEL = f"""
SELECT *,
    mean_auc IS NOT NULL
        AND row_number() OVER (ORDER BY round(mean_auc, 9) DESC NULLS LAST, model_name) = 1
        AS is_best
FROM (
    SELECT model_name,
        (count(auc) FILTER (fold IS NOT NULL))::INT AS n_folds,
        avg(auc) FILTER (fold IS NOT NULL) AS mean_auc,
        min(auc) FILTER (fold IS NOT NULL) AS min_auc,
        max(auc) FILTER (fold IS NOT NULL) AS max_auc,
        max(auc) FILTER (fold IS NULL) AS test_auc
    FROM {sql.auc_sql(sql.VALID_SCORES, "model_name, fold")} GROUP BY model_name
)
"""
