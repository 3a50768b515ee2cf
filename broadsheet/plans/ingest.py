"""Jobs that ingest CSV and LIBSVM files into tables and quarantine invalid records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from broadsheet.functions.sql import typed_literal
from broadsheet.operators.reshape import explode_cells, complete_column_summary
from broadsheet.sources.csv import CsvExtract
from broadsheet.sources.libsvm import LineValidationRules, parse_libsvm, read_libsvm
from broadsheet.sources.lines import TextFiles
from broadsheet.sources.tables import write_table
from broadsheet.sources.workspace import materialize
from broadsheet.table import column_types, columns_of_type, pack_columns


def csv_to_table(
    spark: SparkSession, input_path: str, output_path: str, header: str | None = None
) -> DataFrame:
    """Infer a CSV extract's schema from all of its records and write it as a Parquet table."""
    return write_table(CsvExtract(spark, input_path, header).table(), output_path)


def describe_columns(df: DataFrame) -> DataFrame:
    """Summarize each column's null or empty count, and its numeric range or max string length."""
    types = column_types(df)
    # Strings are measured by length, so all cells fit in one array of doubles.
    string_columns = columns_of_type(df, ["string"])
    numeric_columns = sorted(
        types.keys() - string_columns, key=lambda name: (types[name], name)
    )
    lengths_sql = (
        f"transform({pack_columns(df, string_columns)}, text -> double(length(text)))"
    )
    measures_sql = (
        f"concat({lengths_sql}, {pack_columns(df, numeric_columns, 'double')})"
    )
    summary = (
        explode_cells(
            df.selectExpr(f"{measures_sql} AS measures"), "measures", "measure"
        )
        .groupBy("position")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(measure IS NULL) AS n_null"),
            expr("count_if(measure = 0) AS n_zero"),
            expr("min(measure) AS lowest"),
            expr("max(measure) AS highest"),
        )
    )
    metadata = {
        name: {"position": i, "data_type": types[name]} for i, name in enumerate(types)
    }
    metadata_sql = typed_literal(
        metadata, "map<string, struct<position int, data_type string>>"
    )
    return (
        complete_column_summary(
            summary,
            string_columns + numeric_columns,
            zeros=["n_rows", "n_null", "n_zero"],
        )
        .selectExpr("*", f"{metadata_sql}[column_name] AS facts")
        .selectExpr(
            "column_name",
            "facts.*",
            "n_rows",
            "n_null + IF(facts.data_type = 'string', n_zero, 0) AS n_empty",
            "IF(facts.data_type = 'string', NULL, lowest) AS min_value",
            "IF(facts.data_type = 'string', NULL, highest) AS max_value",
            "IF(facts.data_type = 'string', int(coalesce(highest, 0)), NULL) AS max_length",
        )
    )


def load_csv_validated(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    types: Mapping[str, str],
    header: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Validate a CSV extract against known types and write ``table`` and ``quarantine`` outputs.

    Returns:
        Both tables, read back from storage. See ``CsvExtract.validate`` for their columns.
    """
    valid_df, rejected_df = CsvExtract(spark, input_path, header, types).validate()
    return (
        write_table(valid_df, f"{output_path}/table"),
        write_table(rejected_df, f"{output_path}/quarantine"),
    )


def libsvm_to_table(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rules: LineValidationRules = LineValidationRules(),
) -> DataFrame:
    """Write the examples in a LIBSVM directory as a table of labels and fixed-width vectors."""
    return write_table(read_libsvm(spark, input_path, rules=rules), output_path)


def validate_libsvm(
    spark: SparkSession,
    input_path: str,
    quarantine_path: str,
    rules: LineValidationRules = LineValidationRules(),
) -> DataFrame:
    """Count each file's lines by status and quarantine the malformed lines."""
    # Keep raw text only for malformed lines, so one parse is cheap to materialize for both outputs.
    parsed = materialize(
        parse_libsvm(TextFiles(spark, input_path).lines(), rules).selectExpr(
            "line_id",
            "file_name",
            "status",
            "IF(status = 'ok', array_max(indexes), NULL) AS max_index",
            "IF(status IN ('ok', 'skipped'), NULL, line) AS line",
        )
    )
    parsed.filter("line IS NOT NULL").drop("max_index").write.parquet(quarantine_path)
    return parsed.groupBy("file_name", "status").agg(
        expr("count(*) AS n_lines"),
        expr("min(line_id) AS first_line_id"),
        expr("max(max_index) AS max_index"),
    )
