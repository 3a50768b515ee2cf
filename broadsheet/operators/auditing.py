"""Data quality reports that expose the otherwise silent effects of cleaning and scaling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from broadsheet.functions.dates import encode_date_array, is_date
from broadsheet.functions.numbers import parse_number
from broadsheet.functions.sql import quoted
from broadsheet.functions.vectors import rescale_for_norm
from broadsheet.operators.cleaning import number_array
from broadsheet.operators.numeric import NumericBlock
from broadsheet.operators.reshape import (
    explode_cells,
    complete_column_summary,
    melt,
    with_column_names,
)
from broadsheet.table import Table, pack_columns, get_base_dataframe

_CONTENT_KINDS = ("null", "empty", "number", "date", "other")


def audit_text_columns(table: Table, columns: Sequence[str]) -> DataFrame:
    """Count each column's nulls, empty strings, numbers, dates and other values.

    ``top_other`` is the most frequent "other" value, with ties broken by the lowest value. Only
    those values are shuffled; numbers and dates are counted map-side.
    """
    content_kind = f"""CASE
        WHEN label IS NULL THEN 'null'
        WHEN label = '' THEN 'empty'
        WHEN {parse_number("label")} IS NOT NULL THEN 'number'
        WHEN {is_date("label")} THEN 'date'
        ELSE 'other'
    END"""
    summary = (
        melt(table, columns)
        .selectExpr("*", f"{content_kind} AS content")
        .groupBy(
            "position", "content", expr("IF(content = 'other', label, NULL) AS other")
        )
        .count()
        .groupBy("position")
        .agg(
            *(
                expr(f"sum(IF(content = '{k}', count, 0)) AS n_{k}")
                for k in _CONTENT_KINDS
            ),
            expr(
                "min_by(other, IF(other IS NULL, NULL, struct(-count, other))) AS top_other"
            ),
        )
    )
    return complete_column_summary(
        summary, columns, zeros=[f"n_{kind}" for kind in _CONTENT_KINDS]
    )


def cast_failures(
    table: Table, numeric_columns: Sequence[str], date_columns: Sequence[str]
) -> DataFrame:
    """Report each ``raw_text`` that fails to parse as its column's type, with its frequency."""
    columns = [*numeric_columns, *date_columns]
    is_parseable = f"IF(position < {len(numeric_columns)}, {parse_number('label')} IS NOT NULL, {is_date('label')})"
    n_rows = get_base_dataframe(table).count()
    return (
        melt(table, columns)
        .filter(f"{is_parseable} IS NOT TRUE")
        .groupBy("position", "label")
        .agg(expr("count(*) AS n"))
        .selectExpr(
            "position", "label AS raw_text", "n", f"try_divide(n, {n_rows}) AS share"
        )
        .transform(with_column_names, columns)
    )


def fill_report(table: Table, columns: Sequence[str]) -> DataFrame:
    """Report each column's imputed zeros, original zeros, and value range after imputation."""
    column_order, values = number_array(table, columns)
    summary = (
        explode_cells(
            get_base_dataframe(table).select(values.alias("values")), "values", "value"
        )
        .groupBy("position")
        .agg(
            expr("count_if(value IS NULL) AS n_filled"),
            expr("count_if(value = 0) AS n_zero"),
            expr("min(coalesce(value, 0D)) + 0D AS min_value"),
            expr("max(coalesce(value, 0D)) + 0D AS max_value"),
        )
    )
    return complete_column_summary(summary, column_order, zeros=["n_filled", "n_zero"])


def month_counts(
    frame: DataFrame, date_columns: Sequence[str], target: str
) -> DataFrame:
    """Count rows and positive outcomes per date column and month; unparseable dates are month 0."""
    months = encode_date_array(pack_columns(frame, date_columns)).cast("array<int>")
    return (
        frame.select(quoted(target), months.alias("months"))
        .transform(explode_cells, "months", "month_ordinal")
        .groupBy("position", "month_ordinal")
        .agg(
            expr("count(*) AS n"), expr(f"count_if({quoted(target)} = 1) AS n_positive")
        )
        .transform(with_column_names, date_columns)
    )


def norm_shares(
    table: Table, block: NumericBlock, dominance_threshold: float = 0.75
) -> DataFrame:
    """Report each numeric column's share of the row's squared L2 norm.

    ``mean_share`` is the average over the rows that are not all zero, and ``n_dominated`` counts
    the rows in which the share exceeds ``dominance_threshold``.
    """
    column_order, values = block.values(table)
    sum_of_squares = "aggregate(values, 0D, (total, x) -> total + coalesce(x * x, 0D))"
    summary = (
        get_base_dataframe(table)
        .select(values.alias("raw"))
        .selectExpr(f"{rescale_for_norm('raw')} AS values")
        .selectExpr("values", f"{sum_of_squares} AS total")
        .transform(explode_cells, "values", "value")
        .selectExpr(
            "position",
            "IF(total > 0, coalesce(value * value, 0D) / total, NULL) AS share",
        )
        .groupBy("position")
        .agg(
            expr("avg(share) AS mean_share"),
            expr(f"count_if(share > {dominance_threshold}D) AS n_dominated"),
        )
    )
    return complete_column_summary(summary, column_order, zeros=["n_dominated"])
