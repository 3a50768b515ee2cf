"""Cleaning operators that cast and impute a raw table so its numeric columns are all valid."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, expr, lit
from pyspark.sql.types import NumericType

from broadsheet.functions.dates import (
    CENTURY_START,
    DateRule,
    encode_date,
    encode_date_array,
    month_ordinal,
    parse_date,
)
from broadsheet.functions.numbers import finite_or_null, parse_number
from broadsheet.functions.sql import quoted
from broadsheet.operators.reshape import melt, with_column_names
from broadsheet.roles import ColumnRoles
from broadsheet.table import (
    Table,
    column_types,
    columns_of_type,
    pack_columns,
    pack_converted_columns,
    require_columns,
)

_DATE_TEXT_TYPE = "date text"
_FLOAT_TYPES = ("float", "double")


def _replace_columns(
    frame: DataFrame, columns: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Select ``columns`` in one projection, substituting the SQL ``expressions`` where given."""
    return frame.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in columns
        )
    )


def _unpack_array(
    frame: DataFrame, columns: Sequence[str], values: Column
) -> DataFrame:
    """Replace each of ``columns`` with the corresponding element of the array ``values``."""
    elements = {name: f"_values[{i}]" for i, name in enumerate(columns)}
    return _replace_columns(
        frame.withColumn("_values", values), frame.columns, elements
    )


def drop_columns(frame: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the given columns, ignoring any that do not exist."""
    return frame.drop(*columns)


def select_by_type(
    frame: DataFrame, types: Collection[str], exclude: Collection[str] = ()
) -> DataFrame:
    """Select the columns of the given SQL types, such as ``int``, in schema order."""
    return frame.selectExpr(*map(quoted, columns_of_type(frame, types, exclude)))


def number_array(
    table: Table, columns: Sequence[str], date_columns: Collection[str] = ()
) -> tuple[list[str], Column]:
    """Pack the columns into an array of doubles and return their order along with the array.

    Columns are grouped by type so each conversion appears in the query plan once. ``date_columns``
    are encoded as month ordinals. Elsewhere, anything that is not a finite number becomes null.
    """
    require_columns(table, columns)
    types = column_types(table)
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[
            _DATE_TEXT_TYPE if name in date_columns else types[name]
        ].append(name)

    def to_doubles(dtype: str, names: Sequence[str]) -> Column:
        if dtype == _DATE_TEXT_TYPE:
            return encode_date_array(pack_columns(table, names))
        if dtype == "string":
            return expr(pack_converted_columns(table, names, parse_number))
        if dtype in _FLOAT_TYPES:
            return expr(
                f"transform({pack_columns(table, names, 'double')}, x -> {finite_or_null('x')})"
            )
        return expr(pack_columns(table, names, "double"))

    arrays = [to_doubles(dtype, names) for dtype, names in columns_by_type.items()] or [
        to_doubles("int", [])
    ]
    return [name for names in columns_by_type.values() for name in names], concat(
        *arrays
    )


def cast_target(table: Table, target: str) -> Column:
    """Cast the target to double, defaulting to 0 where it is missing or invalid."""
    _, values = number_array(table, [target])
    return coalesce(values[0], lit(0.0))


def cast_doubles(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double in place. Anything that is not a finite number becomes null."""
    return _unpack_array(frame, *number_array(frame, columns))


def fill_missing(frame: DataFrame, value: float = 0.0) -> DataFrame:
    """Replace null, NaN and infinite values in every numeric column, preserving its type."""
    expressions = {}
    for field in frame.schema:
        if isinstance(field.dataType, NumericType):
            name = quoted(field.name)
            dtype = field.dataType.simpleString()
            finite_value = finite_or_null(name) if dtype in _FLOAT_TYPES else name
            expressions[field.name] = (
                f"coalesce({finite_value}, CAST({value!r} AS {dtype}))"
            )
    return _replace_columns(frame, frame.columns, expressions)


def encode_dates(
    frame: DataFrame,
    columns: Sequence[str],
    rule: DateRule = month_ordinal,
    century_start: int = CENTURY_START,
) -> DataFrame:
    """Encode date strings in place as numbers using ``rule``; unparseable values become 0."""
    return _unpack_array(
        frame,
        columns,
        encode_date_array(pack_columns(frame, columns), rule, century_start),
    )


def date_encodings(
    table: Table,
    columns: Sequence[str],
    rules: Mapping[str, DateRule],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per date, with a ``parsed`` flag and its encoding under each named rule."""
    return (
        melt(table, columns, keep)
        .selectExpr("* EXCEPT (label)", f"{parse_date('label')} AS moment")
        .selectExpr("*", "moment IS NOT NULL AS parsed")
        .withColumns(
            {name: encode_date(expr("moment"), rule) for name, rule in rules.items()}
        )
        .drop("moment")
        .transform(with_column_names, columns)
    )


def clean(
    frame: DataFrame, roles: ColumnRoles, date_rule: DateRule = month_ordinal
) -> DataFrame:
    """Drop excluded columns, convert numbers, dates and target to doubles, and fill nulls with 0.

    A missing target therefore becomes class 0. Sentinel values such as -99999 are left unchanged.
    """
    retained_columns = roles.kept(frame.columns)
    target_columns = [roles.target] if roles.target in frame.columns else []
    return (
        frame.transform(drop_columns, roles.having("drop", frame.columns))
        .transform(
            cast_doubles, roles.having("number", retained_columns) + target_columns
        )
        .transform(fill_missing)
        .transform(encode_dates, roles.having("date", retained_columns), date_rule)
    )
