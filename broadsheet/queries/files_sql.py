"""DuckDB SQL equivalents of the queries in ``files``."""

from broadsheet.queries import lead_tables_sql as sql

READ_CSV = f"""
WITH cells AS MATERIALIZED {sql.CSV_CELLS}
SELECT column_name, position::INT AS position, data_type,
    count(id) AS n_rows,
    count(*) FILTER (label = '') AS n_empty,
    min({sql.number("label")}) FILTER (data_type <> 'string') AS min_value,
    max({sql.number("label")}) FILTER (data_type <> 'string') AS max_value,
    if(data_type = 'string', coalesce(max(length(label)), 0), NULL)::INT AS max_length
FROM {sql.inferred_schema_sql("cells")} LEFT JOIN cells USING (column_name)
GROUP BY column_name, position, data_type
"""

LOAD_CSV_VALIDATED = f"""
WITH first_misfits AS (
    SELECT id AS line_id, arg_min(column_name, position) AS misfit
    FROM {sql.CSV_CELLS} JOIN {sql.WIDE_SCHEMA} USING (column_name)
    WHERE NOT CASE data_type
        WHEN 'int' THEN {sql.matches_type_sql("label", "INT")}
        WHEN 'bigint' THEN {sql.matches_type_sql("label", "BIGINT")}
        WHEN 'double' THEN {sql.matches_type_sql("label", "DOUBLE")}
    END
    GROUP BY id
)
SELECT line_id, file_name, status, len(fields)::INT AS n_fields,
    if(status = 'bad_value', misfit, NULL) AS bad_column,
    if(status = 'ok', TRY_CAST(fields[1] AS BIGINT), NULL) AS lead_id,
    if(status = 'ok', fields[51], NULL) AS occupation
FROM (
    SELECT *, CASE
        WHEN fields IS NULL THEN 'broken'
        WHEN len(fields) < (SELECT count(*) FROM {sql.WIDE_SCHEMA}) THEN 'short'
        WHEN len(fields) > (SELECT count(*) FROM {sql.WIDE_SCHEMA}) THEN 'long'
        WHEN misfit IS NOT NULL THEN 'bad_value'
        ELSE 'ok'
    END AS status
    FROM {sql.CSV_LINES} LEFT JOIN first_misfits USING (line_id)
)
"""

READ_LIBSVM = f"""
WITH examples AS MATERIALIZED {sql.SVM_EXAMPLES},
pairs AS (SELECT line_id, unnest(indexes) - 1 AS slot, unnest(numbers) AS value FROM examples)
SELECT line_id, slot, label, value, (SELECT coalesce(max(slot) + 1, 0) FROM pairs) AS width
FROM examples LEFT JOIN (FROM pairs WHERE value <> 0) USING (line_id)
"""

VALIDATE_LIBSVM = f"""
SELECT file_name, status, count(*) AS n_lines, min(line_id) AS first_line_id,
    max(list_max(indexes)) FILTER (status = 'ok') AS max_index
FROM {sql.SVM_LINES} GROUP BY file_name, status
"""

WRITE_LIBSVM = """
SELECT label::DOUBLE AS label, slot::INT AS slot, count(*) AS n_values,
    min(value) AS min_value, max(value) AS max_value, sum(abs(value)) AS abs_sum
FROM (
    SELECT label, generate_subscripts(embedding, 1) - 1 AS slot, unnest(embedding)::DOUBLE AS value
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
WHERE value <> 0 GROUP BY label, slot
"""

READ_VOCABULARY = f"SELECT * FROM {sql.SAVED_VOCABULARY}"

_LEAD_LABELS = f"""(
    SELECT column_name, coalesce(label, '') AS label FROM {sql.LEAD_CELLS} WHERE {sql.IS_CATEGORY_COLUMN}
)"""

WRITE_VOCABULARY = rf"""
SELECT column_name, label, idx::INT AS idx, (count(*) OVER one_column)::INT AS n_positions
FROM {sql.rank_labels_sql(_LEAD_LABELS)}
WINDOW one_column AS (PARTITION BY column_name)
QUALIFY NOT bool_or(regexp_matches(label, '[,\r\n]')) OVER one_column
"""
