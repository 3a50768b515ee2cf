"""Utilities for Parquet tables and for small DataFrames built from literals."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.sql import typed_literal, quoted

ROW_GROUP_BYTES = 128 * 2**20
MIN_TASK_BYTES = 128 * 2**10
# Rows are five to ten times larger in a shuffle than in Parquet.
MAX_TASK_BYTES = 16 * 2**20
LARGE_INPUT_BYTES = 2**30


def is_parquet(path: str) -> bool:
    """Return whether the path's extension indicates a Parquet table rather than text."""
    return path.rstrip("/").endswith(".parquet")


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of a DataFrame's sources from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_large(df: DataFrame) -> bool:
    """Return whether the input is large enough to justify an extra job to sample its first rows."""
    return estimate_input_bytes(df) > LARGE_INPUT_BYTES


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if a table has too few Parquet row groups to use every core.

    A row group is read by a single task, which would otherwise also do all the parsing and
    encoding. Tables with at least one file or row group per core are returned without a shuffle.
    Others are split into full waves of tasks, each handling at most about ``MAX_TASK_BYTES``.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    tasks_per_wave = min(n_cores, input_bytes // MIN_TASK_BYTES)
    if input_bytes >= n_cores * ROW_GROUP_BYTES or tasks_per_wave <= max(
        1, len(df.inputFiles())
    ):
        return df
    n_waves = math.ceil(input_bytes / (tasks_per_wave * MAX_TASK_BYTES))
    return df.repartition(tasks_per_wave * n_waves, quoted(key))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or metrics, without using Python workers."""
    rows_sql = typed_literal(list(rows), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).selectExpr(f"inline({rows_sql})")
