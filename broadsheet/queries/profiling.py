"""Cardinalities and label frequencies of the lead tables."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.sql import typed_literal
from broadsheet.functions.vectors import declared_width
from broadsheet.operators import profiling, sketches
from broadsheet.operators.reshape import explode_vectors
from broadsheet.plans import explore
from broadsheet.queries import lead_tables as tables
from broadsheet.queries.lead_tables import (
    CATEGORY_COLUMNS,
    LEAD_KEY,
    LEAD_ROLES,
    TOWN,
    table_path,
)
from broadsheet.table import column_types, columns_of_type


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each string column of the CSV extract as unary, binary, categorical or other."""
    return explore.profile_text(
        spark,
        table_path(data_dir, "csv_lines"),
        tables.wide_column_roles(spark, data_dir),
        tables.csv_header(spark, data_dir),
    )


def suggest_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest roles for the string columns of ``wide_leads`` based on their values."""
    wide_df = tables.wide_leads(spark, data_dir)
    return explore.suggest_roles(wide_df, columns_of_type(wide_df, ["string"]))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact value counts for every non-key string and integer column of the leads."""
    leads_df = tables.leads(spark, data_dir)
    columns = columns_of_type(leads_df, ["string", "int", "bigint"], exclude=LEAD_KEY)
    return profiling.value_counts(leads_df, columns)


def capped_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all ``wide_leads`` attributes by their capped distinct count.

    This reveals constant columns and integer-encoded categories.
    """
    wide_df = tables.wide_leads(spark, data_dir)
    profile_df = profiling.capped_distinct_counts(
        wide_df, LEAD_ROLES.attributes(wide_df.columns)
    )
    type_map = typed_literal(column_types(wide_df), "map<string, string>")
    return profiling.cardinality_class(
        profile_df.selectExpr(
            "column_name", f"{type_map}[column_name] AS data_type", "n_distinct"
        )
    )


def cardinality_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the non-date string columns of the leads by cardinality."""
    leads_df = tables.leads(spark, data_dir)
    columns = LEAD_ROLES.text(column_types(leads_df))
    return profiling.cardinality_class(
        profiling.capped_distinct_counts(leads_df, columns)
    )


def profile_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify string columns by cardinality per branch, to find branches with anomalous data."""
    leads_df = tables.leads(spark, data_dir)
    return profiling.profile_by_group(
        leads_df, LEAD_ROLES.text(column_types(leads_df)), "branch_id"
    )


def value_counts_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category and town labels by target. A null target is negative, as in training."""
    conditions = {"n_positive": "target <=> 1", "n_negative": "NOT target <=> 1"}
    counts_df = profiling.value_counts_where(
        tables.leads(spark, data_dir), [*CATEGORY_COLUMNS, TOWN], conditions
    )
    return counts_df.selectExpr(
        "*", "n_positive / (n_positive + n_negative) AS positive_rate"
    )


def value_counts_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare label frequencies between the training leads and new leads to detect drift."""
    datasets = {
        "train": tables.leads(spark, data_dir),
        "new": tables.latest_messages(spark, data_dir, CATEGORY_COLUMNS),
    }
    return profiling.compare_value_counts(datasets, CATEGORY_COLUMNS)


def libsvm_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the LIBSVM vector slots to identify constant, indicator and continuous features."""
    examples_df = tables.svm_examples(spark, data_dir)
    n_features = declared_width(examples_df, "features")
    return profiling.profile_slots(
        explode_vectors(examples_df, []), n_features, examples_df.count()
    )


def distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncapped distinct count of each string column, to size its vocabulary."""
    leads_df = tables.leads(spark, data_dir)
    return sketches.estimate_distinct_counts(
        leads_df, columns_of_type(leads_df, ["string"])
    )


def frequent_labels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that occur in at least 1% of the leads, without counting the long tail."""
    leads_df = tables.leads(spark, data_dir)
    return sketches.frequent_labels(
        leads_df, columns_of_type(leads_df, ["string"]), share=0.01
    )
