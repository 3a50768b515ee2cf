"""Approximate profiling with fixed-size sketches, which avoids shuffling raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from broadsheet.functions.sql import array_of, quoted
from broadsheet.operators.reshape import complete_column_summary, with_column_names

_MERGE_GROUPS = 64


def _partial_sketches(df: DataFrame, sketch_exprs: Sequence[str]) -> DataFrame:
    """Evaluate one SQL aggregate per column, returning rows of ``position`` and ``sketch``.

    Per-task sketches are merged into a fixed number of groups, so no single task receives a sketch
    from every task of a large scan. The caller performs the final merge.
    """
    return (
        df.selectExpr(
            "*", f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS _merge_group"
        )
        .groupBy("_merge_group")
        .agg(expr(f"{array_of(sketch_exprs, 'binary')} AS sketches"))
        .selectExpr("posexplode_outer(sketches) AS (position, sketch)")
    )


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str], precision: int = 15
) -> DataFrame:
    """Return each column's ``n_distinct_estimate`` (counting null as a value) and exact ``n_null``.

    The HyperLogLog sketches use ``2 ** precision`` registers; the default gives about 0.6% error.
    """
    # Hash the values first, because the sketch would otherwise skip nulls and empty strings.
    sketch_exprs = [
        f"struct(hll_sketch_agg(xxhash64({name}), {precision}) AS registers,"
        f" count_if({name} IS NULL) AS n_null)"
        for name in map(quoted, columns)
    ]
    merged = (
        _partial_sketches(df, sketch_exprs)
        .groupBy("position")
        .agg(
            expr(
                "hll_sketch_estimate(hll_union_agg(sketch.registers)) AS n_distinct_estimate"
            ),
            expr("sum(sketch.n_null) AS n_null"),
        )
    )
    return complete_column_summary(
        merged, columns, zeros=["n_distinct_estimate", "n_null"]
    )


def frequent_labels(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return the labels that occur in at least ``share`` of the rows, with their ``n_estimate``.

    Labels with a frequency below ``share / 2`` are never reported. A frequent-items sketch tracking
    ``k`` labels has an error below ``3.5 / k`` of the row count, so ``k = 16 / share`` keeps it
    below ``share / 4``. The threshold is the midpoint between ``share / 2`` and ``share``.
    """
    max_tracked = math.ceil(16 / share)
    sketch_exprs = [
        f"struct(approx_top_k_accumulate(string({name}), {max_tracked}) AS items, count(*) AS n_rows)"
        for name in map(quoted, columns)
    ]
    combine_sql = f"approx_top_k_combine(sketch.items, {max_tracked})"
    return (
        _partial_sketches(df, sketch_exprs)
        .groupBy("position")
        .agg(
            expr(
                f"approx_top_k_estimate({combine_sql}, {math.ceil(2 / share)}) AS top"
            ),
            expr("sum(sketch.n_rows) AS n_rows"),
        )
        .selectExpr("position", "n_rows", "inline(top) AS (label, n_estimate)")
        .filter(f"n_estimate >= {0.75 * share}D * n_rows")
        .drop("n_rows")
        .transform(with_column_names, columns)
    )
