"""Queries that read and write CSV, LIBSVM and vocabulary text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from broadsheet.functions.vectors import declared_width
from broadsheet.operators.reshape import explode_vectors
from broadsheet.operators.vectors import to_finite_vectors
from broadsheet.plans import explore, ingest
from broadsheet.queries import lead_tables as tables
from broadsheet.queries.lead_tables import (
    LEAD_ROLES,
    OCCUPATION,
    LIBSVM_RULES,
    table_path,
)
from broadsheet.sources import libsvm, vocabulary
from broadsheet.sources.tables import repartition_for_parallelism, write_table
from broadsheet.sources.workspace import new_scratch_path


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV extract into a table with an inferred schema and profile each column."""
    stored = ingest.csv_to_table(
        spark,
        table_path(data_dir, "csv_lines"),
        new_scratch_path(spark, "typed-extract"),
        tables.csv_header(spark, data_dir),
    )
    return ingest.describe_columns(stored)


def load_csv_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV extract with the ``wide_leads`` schema and return each line's validation status.

    Valid lines include the lead ID and occupation; quarantined lines include the failure reason.
    """
    dtypes = dict(tables.read_table(spark, data_dir, "wide_leads").dtypes)
    loaded, quarantined = ingest.load_csv_validated(
        spark,
        table_path(data_dir, "csv_lines"),
        new_scratch_path(spark, "validated-extract"),
        dtypes,
        header=",".join(dtypes),
    )
    return loaded.selectExpr(
        "line_id",
        "file_name",
        "'ok' AS status",
        f"{len(dtypes)} AS n_fields",
        "string(NULL) AS bad_column",
        "lead_id",
        f"{OCCUPATION} AS occupation",
    ).unionByName(quarantined.drop("line"), allowMissingColumns=True)


def read_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the LIBSVM examples into a table of vectors and return their non-zero slots.

    An all-zero vector produces one row with a null slot so that its example is not dropped.
    """
    stored = ingest.libsvm_to_table(
        spark,
        table_path(data_dir, "svm_lines"),
        new_scratch_path(spark, "examples"),
        LIBSVM_RULES,
    )
    return explode_vectors(stored, ["line_id", "label"], keep_empty=True).selectExpr(
        "line_id",
        "slot",
        "label",
        "value",
        f"{declared_width(stored, 'features')} AS width",
    )


def validate_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, skipped and malformed lines per LIBSVM file, and quarantine malformed lines."""
    return ingest.validate_libsvm(
        spark,
        table_path(data_dir, "svm_lines"),
        new_scratch_path(spark, "malformed-examples"),
        LIBSVM_RULES,
    )


def write_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled, finite embeddings as LIBSVM, and summarize the values read back."""
    labelled = tables.read_table(spark, data_dir, "embeddings").filter(
        "label IS NOT NULL"
    )
    output_dir = new_scratch_path(spark, "embeddings-libsvm")
    libsvm.write_libsvm(
        to_finite_vectors(repartition_for_parallelism(labelled, "vec_id"), "embedding"),
        output_dir,
    )
    return (
        explode_vectors(libsvm.read_libsvm(spark, output_dir), ["label"])
        .groupBy("label", "slot")
        .agg(
            expr("count(*) AS n_values"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("sum(abs(value)) AS abs_sum"),
        )
    )


def read_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the vocabulary text file into a table that encoding jobs can share."""
    return write_table(
        tables.load_saved_vocabulary(spark, data_dir),
        new_scratch_path(spark, "vocabulary"),
    )


def write_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the leads' category labels in the vocabulary text format and read them back."""
    output_dir = new_scratch_path(spark, "vocabulary-text")
    explore.extract_vocabulary(tables.leads(spark, data_dir), output_dir, LEAD_ROLES)
    return vocabulary.read_vocabulary(spark, output_dir)
