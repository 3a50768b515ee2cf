"""Column cardinality and value counts. Each operator scans all of its columns together.

Values are compared exactly, as strings. Null and the empty string each count as a distinct value.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from broadsheet.functions.sql import typed_literal, quoted
from broadsheet.operators.reshape import (
    explode_cells,
    complete_column_summary,
    melt,
    with_column_names,
)
from broadsheet.sources.tables import is_large
from broadsheet.sources.workspace import materialize
from broadsheet.table import (
    Table,
    column_types,
    pack_columns,
    require_columns,
    get_base_dataframe,
)

DISTINCT_CAP = 100
CATEGORY_LIMIT = 10

_PROBE_CELLS = 4_000_000


def value_counts_by_position(
    table: Table,
    columns: Sequence[str],
    by: Sequence[str] = (),
    null_as_empty: bool = False,
) -> DataFrame:
    """Compute ``value_counts``, identifying each column by ``position`` instead of by name."""
    cells = melt(table, columns, keep=by)
    if null_as_empty:
        cells = cells.fillna("", ["label"])
    return cells.groupBy(*map(quoted, by), "position", "label").agg(
        expr("count(*) AS n")
    )


def value_counts(
    table: Table,
    columns: Sequence[str],
    by: Sequence[str] = (),
    null_as_empty: bool = False,
) -> DataFrame:
    """Return the exact count ``n`` per ``column_name`` and ``label``, optionally by group."""
    return with_column_names(
        value_counts_by_position(table, columns, by, null_as_empty), columns
    )


def value_counts_where(
    df: DataFrame, columns: Sequence[str], conditions: Mapping[str, str]
) -> DataFrame:
    """Count each label's occurrences, with one count column per named SQL row condition."""
    flagged = df.selectExpr(
        *(f"({condition}) IS TRUE AS {name}" for name, condition in conditions.items()),
        f"{pack_columns(df, columns)} AS labels",
    )
    counts = (
        explode_cells(flagged, "labels", "label")
        .groupBy("position", "label")
        .agg(*(expr(f"count_if({name}) AS {name}") for name in conditions))
    )
    return with_column_names(counts, columns)


def compare_value_counts(
    sides: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return each label's count ``n_<side>`` and fraction ``share_<side>`` per named DataFrame.

    A label missing from a side gets 0 for that side. Fractions are null for an empty side.
    """
    tagged_dfs = (
        df.selectExpr(f"'{side}' AS _side", *map(quoted, columns))
        for side, df in sides.items()
    )
    conditions = {f"n_{side}": f"_side = '{side}'" for side in sides}
    counts = materialize(
        value_counts_where(reduce(DataFrame.union, tagged_dfs), columns, conditions)
    )
    # Each row is counted once per column, so divide by the column count to get the row count.
    n_cells = counts.selectExpr(
        *(f"coalesce(sum({name}), 0)" for name in conditions)
    ).first()
    share_exprs = (
        f"try_divide(n_{side}, {n // len(columns)}) AS share_{side}"
        for side, n in zip(sides, n_cells)
    )
    return counts.selectExpr("*", *share_exprs)


def _probe_high_cardinality_columns(
    table: Table, columns: Sequence[str], cap: int
) -> set[str]:
    """Find columns with at least ``cap`` distinct hashes, and thus values, in the first rows."""
    hashes = get_base_dataframe(table).selectExpr(
        f"transform({pack_columns(table, columns)}, v -> xxhash64(v))"
    )
    rows = hashes.head(max(cap, min(100 * cap, _PROBE_CELLS // max(1, len(columns)))))
    hashes_by_column = np.array([row[0] for row in rows], dtype=np.int64).T
    return {
        name
        for name, sample in zip(columns, hashes_by_column)
        if len(np.unique(sample)) >= cap
    }


def capped_distinct_counts(
    table: Table, columns: Sequence[str], cap: int = DISTINCT_CAP
) -> DataFrame:
    """Return each column's exact distinct count, capped at ``cap``.

    Each task shuffles its distinct values, so only high-cardinality columns are expensive. On
    large inputs, columns that reach the cap within the first rows are excluded from the full scan.
    All other columns are counted over every row.
    """
    require_columns(table, columns)
    capped_columns = (
        _probe_high_cardinality_columns(table, columns, cap)
        if is_large(get_base_dataframe(table))
        else set()
    )
    sorted_columns = sorted(columns, key=column_types(table).get)
    columns_to_scan = [name for name in sorted_columns if name not in capped_columns]
    distinct_counts = (
        melt(table, columns_to_scan)
        .distinct()
        .groupBy("position")
        .agg(expr(f"least(count(*), {cap}) AS n_distinct"))
    )
    capped_counts = distinct_counts.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode({typed_literal(sorted(capped_columns), 'array<string>')})",
        f"bigint({cap})",
    )
    scanned_counts = complete_column_summary(
        distinct_counts, columns_to_scan, zeros=["n_distinct"]
    )
    return scanned_counts.union(capped_counts) if capped_columns else scanned_counts


def cardinality_class(
    profile: DataFrame,
    limit: int = CATEGORY_LIMIT,
    count: str = "n_distinct",
    output: str = "kind",
) -> DataFrame:
    """Classify each count as unary (1), binary (2), categorical (below ``limit``) or other."""
    class_sql = f"""CASE
        WHEN {count} = 1 THEN 'unary'
        WHEN {count} = 2 THEN 'binary'
        WHEN {count} > 2 AND {count} < {limit} THEN 'categorical'
        ELSE 'other'
    END"""
    return profile.selectExpr("*", f"{class_sql} AS {output}")


def profile_by_group(
    df: DataFrame, columns: Sequence[str], group_column: str, cap: int = DISTINCT_CAP
) -> DataFrame:
    """Return each column's ``n_distinct`` and ``kind`` per group, along with its ``overall_kind``.

    Pre-aggregating by group, column and value spreads a large group across tasks to reduce skew.
    """
    group_profile = (
        value_counts_by_position(df, columns, by=[group_column])
        .groupBy(quoted(group_column), "position")
        .agg(expr("sum(n) AS n_rows"), expr(f"least(count(*), {cap}) AS n_distinct"))
        .transform(with_column_names, columns)
        .transform(cardinality_class)
    )
    overall_profile = cardinality_class(
        capped_distinct_counts(df, columns, cap), output="overall_kind"
    ).drop("n_distinct")
    return group_profile.join(
        broadcast(overall_profile), "column_name", "left"
    ).selectExpr(*map(quoted, group_profile.columns), "overall_kind")


def profile_slots(
    cells: DataFrame, width: int, n_vectors: int, cap: int = DISTINCT_CAP
) -> DataFrame:
    """Profile every slot of ``n_vectors`` vectors from their non-zero ``slot`` and ``value`` cells.

    Zeros stay implicit: a slot contains zeros if and only if it has fewer than ``n_vectors`` cells.
    """
    nonzero_stats = (
        cells.groupBy("slot", "value")
        .count()
        .groupBy("slot")
        .agg(
            expr("sum(count) AS n_nonzero"),
            expr("count(*) AS n_values"),
            expr("min(value) AS lowest"),
            expr("max(value) AS highest"),
        )
    )
    slots = cells.sparkSession.range(width).selectExpr("int(id) AS slot")
    return (
        slots.join(nonzero_stats, "slot", "left")
        .fillna(0, ["n_nonzero", "n_values"])
        .selectExpr("*", f"IF(n_nonzero < {n_vectors}, 0D, NULL) AS zero")
        .selectExpr(
            "*", f"least(n_values + int(zero IS NOT NULL), {cap}) AS n_distinct"
        )
        .transform(cardinality_class)
        .selectExpr(
            "slot",
            "n_nonzero",
            "n_distinct",
            "kind",
            "least(lowest, zero) AS min_value",
            "greatest(highest, zero) AS max_value",
        )
    )
