"""Bulk column access for both DataFrames and parsed text records.

Operators pack the columns they need into one array and apply a single expression to its
elements. This keeps the query plan small at any table width and reads all columns in one scan.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame

from broadsheet.functions.sql import array_of, typed_literal, quoted


@dataclass(frozen=True)
class TextRecords:
    """Rows that store their named text fields in one array column, ``fields``.

    A record may be shorter than the header; missing fields are read as empty strings.
    """

    rows: DataFrame
    columns: Sequence[str]

    def with_columns(self, names: Sequence[str]) -> "TextRecords":
        """Add the named fields as top-level columns so that jobs can pass them through."""
        field_exprs = (
            f"{pack_columns(self, [name])}[0] AS {quoted(name)}" for name in names
        )
        return TextRecords(self.rows.selectExpr("*", *field_exprs), self.columns)


Table = DataFrame | TextRecords


def get_base_dataframe(table: Table) -> DataFrame:
    """Return the DataFrame that ``pack_columns`` expressions resolve against."""
    return table.rows if isinstance(table, TextRecords) else table


def column_types(table: Table) -> dict[str, str]:
    """Return each column's SQL type, in schema order."""
    if isinstance(table, TextRecords):
        return dict.fromkeys(table.columns, "string")
    return dict(table.dtypes)


def columns_of_type(
    table: Table, types: Collection[str], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of columns with one of the given SQL types (e.g. ``int``), in schema order."""
    return [
        name
        for name, dtype in column_types(table).items()
        if dtype in types and name not in exclude
    ]


def require_columns(table: Table, columns: Sequence[str]) -> None:
    """Fail fast with the missing column names, rather than deep inside a generated expression."""
    missing = set(columns).difference(table.columns)
    if missing:
        raise ValueError(f"The table has no columns named {sorted(missing)}")


def pack_columns(
    table: Table, columns: Sequence[str], element_type: str = "string"
) -> str:
    """Build SQL for an array of the given columns, each cast to ``element_type``."""
    if isinstance(table, TextRecords):
        if element_type == "string":
            return pack_converted_columns(
                table, columns, lambda field: f"coalesce({field}, '')"
            )
        cast_template = "IF({0} != '', try_cast({0} AS " + element_type + "), NULL)"
        return pack_converted_columns(table, columns, cast_template.format)
    require_columns(table, columns)
    types = column_types(table)
    arrays = [
        _cast_adjacent_columns(names, dtype, element_type)
        for dtype, names in groupby(columns, types.get)
    ]
    if len(arrays) > 1:
        return f"concat({', '.join(arrays)})"
    return arrays[0] if arrays else array_of([], element_type)


def pack_converted_columns(
    table: Table, columns: Sequence[str], convert: Callable[[str], str]
) -> str:
    """Build SQL for an array of ``convert`` applied to each column's text (null if missing)."""
    if not isinstance(table, TextRecords):
        return f"transform({pack_columns(table, columns)}, text -> {convert('text')})"
    require_columns(table, columns)
    index_by_name = {name: i for i, name in enumerate(table.columns)}
    indices = typed_literal([index_by_name[name] for name in columns], "array<int>")
    return f"transform({indices}, i -> {convert('get(fields, i)')})"


def _cast_adjacent_columns(
    names: Iterable[str], source_type: str, target_type: str
) -> str:
    """Cast adjacent columns of the same type as one array, so codegen emits a single loop."""
    values = map(quoted, names)
    if source_type in ("float", "double"):
        # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
        values = (f"{value} + {source_type}(0)" for value in values)
    array = array_of(values, source_type)
    return (
        array
        if source_type == target_type
        else f"CAST({array} AS ARRAY<{target_type}>)"
    )
