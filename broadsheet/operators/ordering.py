"""Ranks and running totals within groups of any size.

A window partitioned by group sends a whole group to one task. This module range-partitions rows
by sort order instead, so a large group spans many tasks. Each *segment*, the part of a group in
one partition, is processed independently and then offset by the totals of the preceding segments.
A group has at most one segment per partition, so the window over those totals is small.

The group and order columns together must uniquely identify a row; aggregate ties beforehand.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, expr

from broadsheet.functions.sql import quoted
from broadsheet.sources.workspace import materialize

SEGMENT_COLUMNS = ["_group", "_range"]
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def partition_into_segments(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and add the ``SEGMENT_COLUMNS``, which are never null.

    Range boundaries are sampled. A plan that reads the result twice must materialize it first,
    or the two reads could be inconsistent.
    """
    group_key = f"struct({', '.join(map(quoted, group_by))})" if group_by else "0"
    return df.repartitionByRange(*map(quoted, group_by), *order_by).selectExpr(
        "*", f"{group_key} AS _group", "spark_partition_id() AS _range"
    )


def segment_offset_sql(measure: str) -> str:
    """Return SQL summing ``measure`` over a group's earlier segments, given one row per segment."""
    return f"coalesce(sum({measure}) OVER (PARTITION BY _group ORDER BY _range {PRECEDING_ROWS_FRAME}), 0)"


def rank_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    few_groups: bool = False,
) -> DataFrame:
    """Add ``idx``, a consecutive zero-based row number within each group, in the given order.

    The segment count is at most the group count plus the partition count. Set ``few_groups`` only
    if the group count is bounded independently of the data, as column names are by a schema. The
    offsets are then broadcast, and the rows are shuffled only once.
    """
    # IDs are consecutive within a sorted partition, which avoids a second shuffle for a window.
    segmented_df = materialize(
        partition_into_segments(df, group_by, order_by)
        .sortWithinPartitions(*map(quoted, group_by), *order_by)
        .selectExpr("*", "monotonically_increasing_id() AS _row")
    )
    offsets_df = (
        segmented_df.groupBy(*SEGMENT_COLUMNS)
        .agg(expr("count(*) AS n_rows"), expr("min(_row) AS first_row"))
        .selectExpr(
            *SEGMENT_COLUMNS, f"{segment_offset_sql('n_rows')} - first_row AS _shift"
        )
    )
    return segmented_df.join(
        broadcast(offsets_df) if few_groups else offsets_df, SEGMENT_COLUMNS, "left"
    ).selectExpr(*map(quoted, df.columns), "_row + _shift AS idx")


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, str],
) -> DataFrame:
    """Compute running totals of the SQL expressions in ``measures`` within each group.

    Each name in ``measures`` adds two columns: ``<name>``, the cumulative sum up to and including
    the current row, and ``all_<name>``, the group total.
    """
    segmented_df = materialize(partition_into_segments(df, group_by, order_by))
    offsets_df = (
        segmented_df.groupBy(*SEGMENT_COLUMNS)
        .agg(*(expr(f"sum({measure}) AS {name}") for name, measure in measures.items()))
        .selectExpr(
            *SEGMENT_COLUMNS,
            *(f"{segment_offset_sql(name)} AS _before_{name}" for name in measures),
            *(
                f"sum({name}) OVER (PARTITION BY _group) AS all_{name}"
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy(*SEGMENT_COLUMNS)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals_df = segmented_df.withColumns(
        {
            name: expr(f"sum({measure})").over(running_window)
            for name, measure in measures.items()
        }
    )
    return local_totals_df.join(offsets_df, SEGMENT_COLUMNS, "left").selectExpr(
        *map(quoted, df.columns),
        *(f"{name} + _before_{name} AS {name}" for name in measures),
        *(f"all_{name}" for name in measures),
    )


def get_latest_rows(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key; nulls sort lowest.

    This uses an aggregation, so hot keys are partially aggregated before the shuffle.
    """
    value_columns_sql = ", ".join(
        quoted(name) for name in df.columns if name not in key_columns
    )
    latest_sql = f"max_by(struct({value_columns_sql}), struct({', '.join(map(quoted, order_by))})) AS _latest"
    return (
        df.groupBy(*map(quoted, key_columns))
        .agg(expr(latest_sql))
        .selectExpr(
            *(
                quoted(name) if name in key_columns else f"_latest.{quoted(name)}"
                for name in df.columns
            )
        )
    )
