"""Reshaping between wide format and long format (one row per cell).

In long format, a column is identified by its ``position`` in a list of names. Names are attached
after aggregation, so they are never hashed or shuffled per cell.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, unwrap_udt

from broadsheet.functions.sql import typed_literal, quoted
from broadsheet.table import Table, pack_columns, get_base_dataframe


def explode_cells(frame: DataFrame, array: str, output: str) -> DataFrame:
    """Explode an array column into one row per element, with its ``position``.

    Exploding a named column separates the wide projection from the per-cell work, so both use code
    generation. A non-outer explode would make the optimizer rebuild the array to check its size.
    """
    explode_sql = f"posexplode_outer({array}) AS (position, {output})"
    return frame.selectExpr(f"* EXCEPT ({array})", explode_sql).filter(
        "position IS NOT NULL"
    )


def melt(table: Table, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per cell: ``keep`` columns, ``position`` and the string value ``label``."""
    packed = get_base_dataframe(table).selectExpr(
        *map(quoted, keep), f"{pack_columns(table, columns)} AS _cells"
    )
    return explode_cells(packed, "_cells", "label")


def column_name_at(columns: Sequence[str], position: str = "position") -> str:
    """Return a SQL expression that looks up a column name by position."""
    return f"{typed_literal(list(columns), 'array<string>')}[{position}]"


def with_column_names(long: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``position`` with ``column_name``."""
    name_sql = f"{column_name_at(columns)} AS column_name"
    return long.selectExpr(
        *(name_sql if name == "position" else quoted(name) for name in long.columns)
    )


def complete_column_summary(
    summary: DataFrame, columns: Sequence[str], zeros: Sequence[str]
) -> DataFrame:
    """Add missing rows and column names to a summary with at most one row per ``position``.

    Missing rows get 0 for the metrics in ``zeros`` and null for the rest. The summary has at most
    one row per column, so it is safe to broadcast.
    """
    positions = summary.sparkSession.range(len(columns), numPartitions=1)
    full_summary = positions.selectExpr("int(id) AS position").join(
        broadcast(summary), "position", "left"
    )
    return with_column_names(full_summary.fillna(0, list(zeros)), columns)


def explode_vectors(
    frame: DataFrame,
    keep: Sequence[str],
    column: str = "features",
    keep_empty: bool = False,
) -> DataFrame:
    """Explode vectors to one row per non-zero slot: the ``keep`` columns, ``slot`` and ``value``.

    With ``keep_empty``, an all-zero vector produces one row with a null slot and value.
    """
    keep_columns = [quoted(name) for name in keep]
    unwrapped = frame.select(
        *map(expr, keep_columns), unwrap_udt(quoted(column)).alias("_vector")
    )
    arrays = unwrapped.selectExpr(
        *keep_columns,
        "coalesce(_vector.indices, sequence(0, size(_vector.values) - 1)) AS slot",
        "_vector.values AS value",
    )
    if keep_empty:
        return arrays.selectExpr(
            *keep_columns,
            "inline_outer(filter(arrays_zip(slot, value), cell -> cell.value != 0))",
        )
    return arrays.selectExpr(*keep_columns, "inline(arrays_zip(slot, value))").filter(
        "value != 0"
    )
