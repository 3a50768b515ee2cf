"""Queries that build vocabularies for the leads, apply them and check their coverage."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import indexing, vocabulary
from broadsheet.operators.splitting import keyed_split
from broadsheet.plans import explore
from broadsheet.queries import lead_tables as tables
from broadsheet.queries.lead_tables import (
    CATEGORY_COLUMNS,
    FLAG_COLUMNS,
    LEAD_KEY,
    LEAD_ROLES,
    MAILING_CODE,
    OCCUPATION,
    TOWN,
)
from broadsheet.sources.tables import write_table
from broadsheet.sources.workspace import new_scratch_path
from broadsheet.table import column_types


def extract_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vocabulary text file for the ``wide_leads`` categories and return its lines.

    A column with a label the format cannot represent gets a null line and is omitted from the file.
    """
    return explore.extract_vocabulary(
        tables.wide_leads(spark, data_dir),
        new_scratch_path(spark, "vocabulary-text"),
        tables.wide_column_roles(spark, data_dir),
    )


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and save every label of the categorical, free-text and high-cardinality columns."""
    columns = [*CATEGORY_COLUMNS, TOWN, OCCUPATION, MAILING_CODE]
    vocabulary_df = vocabulary.build_vocabulary(tables.leads(spark, data_dir), columns)
    return write_table(vocabulary_df, new_scratch_path(spark, "vocabulary"))


def profile_to_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the vocabulary and vector slots of the columns profiled as categorical."""
    wide_df = tables.wide_leads(spark, data_dir)
    roles = tables.wide_column_roles(spark, data_dir)
    vocabulary_df = vocabulary.discover_categories(
        wide_df, roles.kept(roles.text(column_types(wide_df)))
    )
    return write_table(vocabulary_df, new_scratch_path(spark, "vocabulary"))


def index_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each lead's target, branch and town by frequency. A null target is treated as 0."""
    leads_df = tables.read_table(spark, data_dir, "leads").selectExpr(
        *LEAD_KEY,
        "coalesce(target, 0) AS target",
        "branch_id AS branch",
        f"{TOWN} AS town",
    )
    columns = ["target", "branch", "town"]
    return indexing.index_by_frequency(leads_df, columns).drop(*columns)


def index_by_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each lead's labels using the saved vocabulary. An unseen label raises an error."""
    leads_df = tables.leads(spark, data_dir)
    return tables.load_saved_indexer(spark, data_dir, leads_df).index_cells(
        leads_df, LEAD_KEY
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ``wide_leads`` with the saved vocabulary to find known, unseen and unused labels."""
    wide_df = tables.wide_leads(spark, data_dir)
    return vocabulary.vocabulary_coverage(
        wide_df,
        tables.load_saved_vocabulary(spark, data_dir),
        LEAD_ROLES.attributes(wide_df.columns),
    )


def split_unseen_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the test leads whose labels are missing from the training split."""
    split_df = keyed_split(tables.leads(spark, data_dir), "lead_id")
    return vocabulary.unseen_in_test(
        split_df, [*CATEGORY_COLUMNS, *FLAG_COLUMNS, TOWN, OCCUPATION, MAILING_CODE]
    )
