"""Shard a corpus by proportional stratified interleaving, preserving its source mixture.

Each source's rows are ordered by a seeded hash and spaced evenly over the interval from 0 to 1.
Sorting all rows by that fraction interleaves the sources proportionally, so any contiguous range,
including every shard and every shard prefix, matches the overall mixture.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct, xxhash64

from broadsheet.functions.sql import quoted
from broadsheet.llm.row_keys import with_tiebreaker
from broadsheet.operators.ordering import rank_within
from broadsheet.sources.workspace import materialize_as_parquet

OUTPUT_COLUMNS = ("shard", "slot")


def _interleave(
    keys_df: DataFrame, source_counts_df: DataFrame, seed: int
) -> DataFrame:
    """Return ``(identity, idx)``, where ``idx`` is the row's position in the interleaved order."""
    # Give each source its own offset; otherwise all single-row sources would cluster at 0.5.
    offset_expr = f"(pmod(xxhash64(stratum, {seed}L), {2**32}) + 0.5D) / {2**32}"
    hashed_df = keys_df.withColumn("draw", xxhash64(lit(seed), "identity"))
    fractions_df = (
        rank_within(hashed_df, ["stratum"], ["draw", "identity"])
        .join(source_counts_df, "stratum")
        .selectExpr("identity", f"(idx + {offset_expr}) / n_rows AS fraction")
    )
    return rank_within(
        fractions_df, [], ["fraction", "identity"], few_groups=True
    ).drop("fraction")


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    source_col: str = "source",
    key_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the consecutive zero-based row index within the shard.

    Shard sizes differ by at most one row, and the result is independent of input partitioning.
    Ranking range-partitions only the keys, so a large source spans many tasks and the other
    columns are shuffled once. Null sources and keys are treated as regular values. Rows with
    duplicate keys get distinct positions, but which row gets which may depend on partitioning.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    passthrough_cols = [
        quoted(name) for name in docs.columns if name.lower() not in OUTPUT_COLUMNS
    ]
    docs, tiebreaker_col = with_tiebreaker(docs, key_col)
    keyed_df = docs.select(
        struct(*passthrough_cols).alias("row"),
        xxhash64(quoted(source_col)).alias("stratum"),
        struct(quoted(key_col), tiebreaker_col).alias("identity"),
    )
    source_counts_df = materialize_as_parquet(
        keyed_df.groupBy("stratum").agg(count("*").alias("n_rows")), "source-sizes"
    )
    n_rows = source_counts_df.agg(F.sum("n_rows")).first()[0] or 1
    return (
        keyed_df.join(
            _interleave(keyed_df.drop("row"), source_counts_df, seed), "identity"
        )
        .withColumn("shard", expr(f"int(idx * {n_shards} DIV {n_rows}L)"))
        .selectExpr(
            "row.*",
            "shard",
            f"idx - (shard * {n_rows}L + {n_shards - 1}) DIV {n_shards} AS slot",
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard, with slots in order when files are read by name.

    The number of tasks writing a shard is proportional to its row count.
    """
    sorted_df = sharded_df.repartitionByRange(*OUTPUT_COLUMNS).sortWithinPartitions(
        *OUTPUT_COLUMNS
    )
    sorted_df.write.partitionBy("shard").parquet(path)
