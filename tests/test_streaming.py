"""Test each streaming job across several micro-batches, including a restart and a batch replay."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from broadsheet.operators.encoding import FeatureEncoder
from broadsheet.operators.indexing import LabelIndexer
from broadsheet.operators.models import ForestSettings
from broadsheet.operators.numeric import NumericBlock
from broadsheet.operators.profiling import capped_distinct_counts, cardinality_class
from broadsheet.operators.reshape import explode_vectors
from broadsheet.operators.vocabulary import filter_vocabulary
from broadsheet.plans.scoring import Scorer
from broadsheet.queries import lead_tables as tables
from broadsheet.queries import streams_sql
from broadsheet.queries.lead_tables import (
    CATEGORY_COLUMNS,
    LEAD_KEY,
    LEAD_ROLES,
    MESSAGE_ORDER,
)
from broadsheet.sources.workspace import get_checkpoint_dir
from broadsheet.streaming.job import read_stream
from broadsheet.streaming.labels import (
    DailyCountStream,
    ProfileStream,
    UnseenLabelStream,
)
from broadsheet.streaming.metrics import DailyAucStream
from broadsheet.streaming.rows import CleanUpsertStream, FeatureStream, ScoreStream
from tests.compare import assert_same_rows, run_sql
from tests.support import record_lookup_skew, rows


@pytest.fixture
def run_with_restart(spark, awkward, tmp_path):
    """Stream a table as three files, simulate one crash, and return the restarted job."""

    def run(job_factory, table_name="new_leads", condition="true"):
        source_table = pq.read_table(tables.table_path(awkward, table_name))
        rows_per_file = source_table.num_rows // 3 + 1
        input_dir = tmp_path / "inbox"
        job_dir = tmp_path / "job"
        input_dir.mkdir()
        schema = tables.read_table(spark, awkward, table_name).schema
        stream_df = read_stream(
            spark, str(input_dir), schema, files_per_batch=1
        ).filter(condition)

        for part in range(2):
            pq.write_table(
                source_table.slice(part * rows_per_file, rows_per_file),
                input_dir / f"{part}.parquet",
            )
        job_factory(str(job_dir)).catch_up(stream_df)
        # Delete the second batch's commit log entry so it is replayed, as it would be after a crash.
        for commit_file in ("1", ".1.crc"):
            Path(job_dir, "checkpoint", "commits", commit_file).unlink()
        pq.write_table(source_table.slice(2 * rows_per_file), input_dir / "2.parquet")
        backdated_timestamp = time.time() - 30 * 86400
        os.utime(input_dir / "2.parquet", (backdated_timestamp, backdated_timestamp))
        job = job_factory(str(job_dir))
        job.catch_up(stream_df)
        return job

    return run


@pytest.fixture(scope="module")
def messages(spark, awkward):
    return tables.read_table(spark, awkward, "new_leads").dropDuplicates(["message_id"])


@pytest.fixture
def leaves_nothing_behind(spark):
    """Fail the test if it leaks persisted RDDs or checkpoints in the shared directory."""

    def get_checkpoints_and_cached_rdds():
        checkpoints = Path(get_checkpoint_dir(spark)).rglob("rdd-*")
        return {*checkpoints, *spark.sparkContext._jsc.getPersistentRDDs()}

    resources_before = get_checkpoints_and_cached_rdds()
    yield
    assert get_checkpoints_and_cached_rdds() <= resources_before


def test_profile_stream_matches_batch_profile(
    spark, run_with_restart, messages, leaves_nothing_behind
):
    columns = ["var_0001", "var_0004", "var_0012", "var_0013", "lead_id"]
    job = run_with_restart(
        lambda job_dir: ProfileStream(spark, job_dir, columns, cap=22)
    )
    assert rows(job.result()) == rows(
        cardinality_class(capped_distinct_counts(messages, columns, cap=22))
    )


def test_daily_counts_match_sql_with_salted_deduplication(
    spark, run_with_restart, awkward, monkeypatch
):
    monkeypatch.setattr("broadsheet.streaming.job.PARTITIONS_PER_SALT", 2)
    job = run_with_restart(
        lambda job_dir: DailyCountStream(spark, job_dir, CATEGORY_COLUMNS)
    )
    assert job.journal.state["salts"] == 4
    assert_same_rows(
        job.result().toArrow(), run_sql(streams_sql.STREAM_VALUE_COUNTS, awkward)
    )


def test_unseen_labels_match_sql_when_vocabulary_requires_join(
    spark, run_with_restart, awkward, messages
):
    indexer = LabelIndexer(
        tables.load_saved_vocabulary(spark, awkward),
        LEAD_ROLES.attributes(messages.columns),
        listed_only=True,
        null_as_empty=True,
        max_inline_labels=10,
        max_broadcast_bytes=3000,
    )
    job = run_with_restart(lambda job_dir: UnseenLabelStream(spark, job_dir, indexer))
    assert_same_rows(
        job.result().toArrow(), run_sql(streams_sql.STREAM_UNSEEN_LABELS, awkward)
    )


def test_clean_upsert_matches_sql(spark, run_with_restart, awkward):
    job = run_with_restart(
        lambda job_dir: CleanUpsertStream(
            spark, job_dir, LEAD_ROLES, LEAD_KEY, MESSAGE_ORDER
        )
    )
    assert_same_rows(
        job.result().toArrow(), run_sql(streams_sql.STREAM_CLEAN_UPSERT, awkward)
    )


def test_feature_layout_is_preserved_across_restarts(
    spark, run_with_restart, awkward, messages
):
    vocabulary = tables.load_saved_vocabulary(spark, awkward)
    encoders = (
        FeatureEncoder.from_vocabulary(
            filter_vocabulary(vocabulary, columns), LEAD_ROLES, dict(messages.dtypes)
        )
        for columns in (CATEGORY_COLUMNS, CATEGORY_COLUMNS[:1])
    )
    job = run_with_restart(
        lambda job_dir: FeatureStream(spark, job_dir, next(encoders), keep=LEAD_KEY)
    )
    exploded_df = explode_vectors(job.result(), ["message_id", "lead_id"])
    assert_same_rows(
        exploded_df.select("message_id", "slot", "lead_id", "value").toArrow(),
        run_sql(streams_sql.STREAM_PREPROCESS, awkward),
    )
    quarantined_df = job.quarantine().select("message_id").distinct()
    assert rows(quarantined_df.union(job.result().select("message_id"))) == rows(
        messages.select("message_id")
    )


def test_feature_stream_mitigates_label_skew_and_hides_uncommitted_output(
    spark, tmp_path, monkeypatch
):
    # Two hot keys each cover a third of the messages: one town in the vocabulary and one unseen.
    town_expr = (
        "CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN 'new' ELSE string(id) END AS town"
    )
    input_df = spark.range(6000).selectExpr("id AS message_id", town_expr)
    input_df.write.parquet(f"{tmp_path}/inbox")
    stream_df = read_stream(spark, f"{tmp_path}/inbox", input_df.schema)
    vocabulary = spark.range(6000).selectExpr(
        "'town' column_name", "string(id) label", "id idx"
    )
    indexer = LabelIndexer(vocabulary, ["town"], max_broadcast_bytes=0)
    skew_ratios = record_lookup_skew(monkeypatch)

    failing_job = FeatureStream(
        spark, f"{tmp_path}/job", FeatureEncoder(indexer, NumericBlock())
    )
    original_record = failing_job.journal.record

    def fail_before_commit(**changes):
        assert "last_batches" not in changes, "crash"
        original_record(**changes)

    monkeypatch.setattr(failing_job.journal, "record", fail_before_commit)
    with pytest.raises(StreamingQueryException, match="crash"):
        failing_job.catch_up(stream_df)
    assert 0 < max(skew_ratios) < 0.05
    assert failing_job.result().isEmpty()

    job = FeatureStream(spark, f"{tmp_path}/job", failing_job.encoder)
    exploded_df = explode_vectors(job.catch_up(stream_df), ["message_id"])
    assert rows(exploded_df) == [
        (i, i if i % 3 else 0, 1) for i in range(6000) if i % 3 != 1
    ]
    assert job.quarantine().count() == 2000


def test_stream_scores_match_batch_scores_from_initial_model(
    spark, run_with_restart, awkward, messages, tmp_path
):
    scorer = Scorer.fit(
        tables.leads(spark, awkward), LEAD_ROLES, ForestSettings(max_depth=3)
    )
    scorer.save(f"{tmp_path}/scorer")
    scorer_paths = iter([f"{tmp_path}/scorer", f"{tmp_path}/a-later-scorer"])
    job = run_with_restart(
        lambda job_dir: ScoreStream(spark, job_dir, next(scorer_paths))
    )
    assert rows(job.result()) == rows(
        scorer.score(messages, ["message_id"]).drop("unseen")
    )


def test_daily_auc_matches_sql(spark, run_with_restart, awkward, leaves_nothing_behind):
    job = run_with_restart(
        lambda job_dir: DailyAucStream(spark, job_dir, ["model_name"], label="target"),
        "score_log",
        tables.IS_USABLE_SCORE,
    )
    assert_same_rows(
        job.result().toArrow(), run_sql(streams_sql.STREAM_DAILY_AUC, awkward)
    )


def test_empty_source_returns_empty_result_and_preserves_session_config(
    spark, messages, tmp_path
):
    (tmp_path / "inbox").mkdir()
    conf_before = spark.conf.getAll
    stream_df = read_stream(spark, f"{tmp_path}/inbox", messages.schema)
    counts_df = DailyCountStream(spark, f"{tmp_path}/job", CATEGORY_COLUMNS).catch_up(
        stream_df
    )
    assert (counts_df.columns, rows(counts_df)) == (
        ["sent_day", "column_name", "label", "n"],
        [],
    )
    assert spark.conf.getAll == conf_before
