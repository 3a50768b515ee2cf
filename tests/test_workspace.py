from types import SimpleNamespace

import pytest

from broadsheet.sources.tables import repartition_for_parallelism
from broadsheet.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    new_scratch_path,
    get_checkpoint_dir,
)


def session(master, conf):
    """Return a stub SparkSession and a list that records the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_uses_configured_checkpoint_dir():
    spark, checkpoint_dirs = session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///scratch"})
    assert new_scratch_path(spark, "output").startswith(
        "hdfs:///scratch/broadsheet/output-"
    )
    assert checkpoint_dirs == ["hdfs:///scratch"]


def test_cluster_session_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(session("yarn", {})[0])


def test_local_session_falls_back_to_local_checkpoint_dir():
    spark, checkpoint_dirs = session("local[2]", {})
    assert [get_checkpoint_dir(spark)] == checkpoint_dirs


def test_repartitions_only_when_table_has_too_few_files(spark, tmp_path):
    def create_parquet_table(n_files):
        path = f"{tmp_path}/{n_files}"
        spark.range(0, 100_000, 1, n_files).selectExpr(
            "xxhash64(id) AS id"
        ).write.parquet(path)
        return spark.read.parquet(path)

    cores = spark.sparkContext.defaultParallelism
    single_file_df = create_parquet_table(1)
    multi_file_df = create_parquet_table(cores + 1)
    assert (repartition_for_parallelism(single_file_df, "id") is single_file_df) == (
        cores == 1
    )
    assert repartition_for_parallelism(multi_file_df, "id") is multi_file_df
