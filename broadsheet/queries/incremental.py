"""Queries that resume jobs or update stored results incrementally, without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators.numeric import encode_numerical
from broadsheet.operators.ordering import get_latest_rows
from broadsheet.operators.reshape import explode_vectors
from broadsheet.operators.vocabulary import columns_in_vocabulary
from broadsheet.plans.preprocess import numeric_features
from broadsheet.plans.resume import ResumablePreprocess
from broadsheet.queries import lead_tables as tables
from broadsheet.queries.lead_tables import (
    CATEGORY_COLUMNS,
    LEAD_KEY,
    LEAD_ROLES,
    MESSAGE_ORDER,
)
from broadsheet.sources.lines import TextFiles
from broadsheet.sources.tables import repartition_for_parallelism
from broadsheet.sources.workspace import new_scratch_path
from broadsheet.stores.keyed import KeyedTable
from broadsheet.stores.label_counts import LabelCounts
from broadsheet.stores.vocabulary import StoredVocabulary
from broadsheet.table import column_types


def _with_null_message_order(leads: DataFrame) -> DataFrame:
    """Add null ordering columns to the training leads so that any message supersedes them."""
    return leads.selectExpr(
        "*", "CAST(NULL AS TIMESTAMP_NTZ) AS sent_at", "bigint(NULL) AS message_id"
    )


def _split_into_two_loads(messages: DataFrame) -> list[DataFrame]:
    """Split the messages into two batches that overlap in time: even IDs, then odd IDs."""
    return [messages.filter(f"bit_get(message_id, 0) = {parity}") for parity in (0, 1)]


def preprocess_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode half the CSV files, resume to finish the rest, then rerun as a no-op.

    Return one row per file with the run that completed it and statistics read from its output.
    """
    output_dir = new_scratch_path(spark, "resumed-examples")
    input_path = tables.table_path(data_dir, "csv_lines")
    job_args = {
        "input_path": input_path,
        "vocabulary_path": tables.table_path(data_dir, "vocabulary_lines"),
        "roles": tables.wide_column_roles(spark, data_dir),
        "header": tables.csv_header(spark, data_dir),
    }
    for max_files in (TextFiles(spark, input_path).names().count() // 2, None, None):
        ResumablePreprocess(spark, output_dir).run(**job_args, max_files=max_files)
    return ResumablePreprocess(spark, output_dir).summary()


def vocabulary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the saved vocabulary and append labels from new leads, preserving existing indexes."""
    vocab_store = StoredVocabulary.create(
        tables.load_saved_vocabulary(spark, data_dir),
        new_scratch_path(spark, "growing-vocabulary"),
    )
    messages = tables.read_table(spark, data_dir, "new_leads")
    columns = columns_in_vocabulary(
        vocab_store.read(), LEAD_ROLES.attributes(messages.columns)
    )
    vocab_store.merge(
        messages.selectExpr("message_id", *columns).distinct().drop("message_id")
    )
    return vocab_store.read().selectExpr(
        "column_name", "label", "int(idx) AS idx", "added_in > 0 AS is_new"
    )


def value_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the leads' label counts, then merge inserts and updates in two batches."""
    counts = LabelCounts(
        spark,
        new_scratch_path(spark, "label-counts"),
        CATEGORY_COLUMNS,
        LEAD_KEY,
        MESSAGE_ORDER,
    )
    counts.merge(_with_null_message_order(tables.leads(spark, data_dir)), unique=True)
    for batch in _split_into_two_loads(tables.read_table(spark, data_dir, "new_leads")):
        counts.merge(batch)
    return counts.read().selectExpr("column_name", "label", "n", "int(idx) AS idx")


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the leads' numeric features, then upsert the new leads in two batches.

    A message replaces a lead's vector but not its target, which only the training leads have.
    """
    table = KeyedTable(
        spark, new_scratch_path(spark, "current-features"), LEAD_KEY, MESSAGE_ORDER
    )
    initial = numeric_features(tables.leads(spark, data_dir), LEAD_ROLES, LEAD_KEY)
    table.upsert(_with_null_message_order(initial), unique=True)
    messages = tables.read_table(spark, data_dir, "new_leads")
    required_columns = [
        *LEAD_KEY,
        *MESSAGE_ORDER,
        *LEAD_ROLES.numeric(column_types(messages)),
    ]
    for batch in _split_into_two_loads(
        repartition_for_parallelism(messages.select(*required_columns), "lead_id")
    ):
        latest = get_latest_rows(batch, LEAD_KEY, MESSAGE_ORDER)
        encoded = encode_numerical(latest, LEAD_ROLES, output="features")
        table.upsert(encoded.select(*LEAD_KEY, *MESSAGE_ORDER, "features"), unique=True)
    return explode_vectors(table.read(), ["lead_id", "message_id", "target"]).select(
        "lead_id", "slot", "message_id", "target", "value"
    )
