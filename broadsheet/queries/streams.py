"""Streaming jobs that run until all available new leads or logged scores are processed."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators.encoding import FeatureEncoder
from broadsheet.operators.reshape import explode_vectors
from broadsheet.operators.vocabulary import filter_vocabulary
from broadsheet.plans.scoring import Scorer
from broadsheet.queries import lead_tables as tables
from broadsheet.queries.lead_tables import (
    CATEGORY_COLUMNS,
    IS_USABLE_SCORE,
    LEAD_KEY,
    LEAD_ROLES,
    MESSAGE_ORDER,
)
from broadsheet.queries.training import all_unseen
from broadsheet.sources.workspace import new_scratch_path
from broadsheet.streaming.labels import (
    DailyCountStream,
    ProfileStream,
    UnseenLabelStream,
)
from broadsheet.streaming.metrics import DailyAucStream
from broadsheet.streaming.rows import CleanUpsertStream, FeatureStream, ScoreStream
from broadsheet.table import column_types


def stream_profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the cardinality class of each string column as leads arrive, to detect changes."""
    messages_df = tables.read_table_stream(spark, data_dir, "new_leads")
    columns = LEAD_ROLES.text(column_types(messages_df))
    return ProfileStream(
        spark, new_scratch_path(spark, "live-profile"), columns
    ).catch_up(messages_df)


def stream_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category labels by send date over deduplicated messages."""
    job = DailyCountStream(
        spark, new_scratch_path(spark, "daily-counts"), CATEGORY_COLUMNS
    )
    return job.catch_up(tables.read_table_stream(spark, data_dir, "new_leads"))


def stream_unseen_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track labels missing from the saved vocabulary, with their first and last send times."""
    messages_df = tables.read_table_stream(spark, data_dir, "new_leads")
    indexer = tables.load_saved_indexer(spark, data_dir, messages_df)
    return UnseenLabelStream(
        spark, new_scratch_path(spark, "unseen-labels"), indexer
    ).catch_up(messages_df)


def stream_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero features of each incoming message the saved vocabulary can encode."""
    messages_df = tables.read_table_stream(spark, data_dir, "new_leads")
    vocabulary_df = filter_vocabulary(
        tables.load_saved_vocabulary(spark, data_dir), CATEGORY_COLUMNS
    )
    encoder = FeatureEncoder.from_vocabulary(
        vocabulary_df, LEAD_ROLES, column_types(messages_df)
    )
    job = FeatureStream(
        spark, new_scratch_path(spark, "live-features"), encoder, keep=LEAD_KEY
    )
    return explode_vectors(job.catch_up(messages_df), ["message_id", "lead_id"]).select(
        "message_id", "slot", "lead_id", "value"
    )


def stream_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest cleaned row per lead, handling updates, late messages and redeliveries."""
    job = CleanUpsertStream(
        spark,
        new_scratch_path(spark, "live-leads"),
        LEAD_ROLES,
        LEAD_KEY,
        MESSAGE_ORDER,
    )
    return job.catch_up(tables.read_table_stream(spark, data_dir, "new_leads"))


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on all leads, save it, and score each incoming message exactly once."""
    if tables.is_empty(spark, data_dir, "leads"):
        messages_df = tables.read_table(spark, data_dir, "new_leads")
        return (
            all_unseen(messages_df, ["message_id", "lead_id"])
            .drop("prediction")
            .distinct()
        )
    job_dir = new_scratch_path(spark, "live-scores")
    Scorer.fit(tables.leads(spark, data_dir), LEAD_ROLES).save(f"{job_dir}/scorer")
    job = ScoreStream(spark, job_dir, f"{job_dir}/scorer", keep=LEAD_KEY)
    return job.catch_up(tables.read_table_stream(spark, data_dir, "new_leads")).drop(
        "prediction"
    )


def stream_daily_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact daily AUC per model, updating earlier days when outcomes arrive late."""
    job = DailyAucStream(
        spark, new_scratch_path(spark, "daily-auc"), ["model_name"], label="target"
    )
    return job.catch_up(
        tables.read_table_stream(spark, data_dir, "score_log").filter(IS_USABLE_SCORE)
    )
