"""Test that task count scales with table size while task size stays bounded."""

import pytest
from pyspark import SparkContext

from broadsheet.operators import models
from broadsheet.queries import streams
from broadsheet.queries.lead_tables import read_table
from broadsheet.sources import tables
from tests.support import rows
from tests.test_models import SINGLE_STUMP, make_examples

CORES = 2


class StepReached(Exception):
    """Raised to abort a job at the step under test and capture that step's arguments."""


def stop(*arguments):
    raise StepReached(*arguments)


@pytest.fixture(autouse=True)
def few_cores(monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", CORES)


def limit_task_size(monkeypatch, df, n_partitions):
    """Cap the task size at ``1 / n_partitions`` of a stored table's estimated input bytes."""
    monkeypatch.setattr(tables, "MIN_TASK_BYTES", 1)
    monkeypatch.setattr(
        tables, "MAX_TASK_BYTES", tables.estimate_input_bytes(df) // n_partitions + 1
    )


@pytest.mark.parametrize("n_rows", [600, 3000])
def test_repartition_preserves_rows_and_bounds_partition_size(
    spark, tmp_path, monkeypatch, n_rows
):
    input_df = spark.range(n_rows, numPartitions=1).selectExpr(
        "id", "nullif(id % 7, 0) AS value"
    )
    stored_df = tables.write_table(input_df, f"{tmp_path}/one_file")
    limit_task_size(monkeypatch, stored_df, n_rows // 300)
    repartitioned_df = tables.repartition_for_parallelism(stored_df, "id")
    assert max(models.partition_sizes(repartitioned_df)) == pytest.approx(300, rel=0.2)
    assert rows(repartitioned_df) == rows(stored_df)


@pytest.mark.parametrize(
    "job, source",
    [
        (streams.stream_score, "leads"),
    ],
)
def test_forest_training_input_has_bounded_partition_size(
    spark, awkward, monkeypatch, job, source
):
    limit_task_size(monkeypatch, read_table(spark, awkward, source), 3 * CORES)
    monkeypatch.setattr(models, "training_set", stop)
    with pytest.raises(StepReached) as exc_info:
        job(spark, awkward)
    assert len(models.partition_sizes(exc_info.value.args[0])) == 3 * CORES


def test_large_dataset_with_small_partitions_uses_array_based_training(
    spark, monkeypatch
):
    monkeypatch.setattr(models, "LARGE_TRAINING_CELLS", 10_000)
    monkeypatch.setattr(models, "grow_forests", stop)
    with pytest.raises(StepReached) as exc_info:
        models.fit_random_forest(
            make_examples(spark, "a > 0.5").repartition(8), SINGLE_STUMP
        )
    assert exc_info.value.args[0].n_rows == 400
