"""Conversions between arrays and MLlib vectors that never densify a sparse vector."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import ArrayType

from broadsheet.functions.sql import let

MAX_WIDTH = 2**31 - 1


def width_metadata(width: int) -> dict:
    """Return column metadata declaring the vector size, so MLlib need not infer it from data."""
    return {"ml_attr": {"num_attrs": width}}


def declared_width(df: DataFrame, column: str) -> int | None:
    """Return the vector size from a column's metadata, or None if it is not set."""
    return df.schema[column].metadata.get("ml_attr", {}).get("num_attrs")


def indicator_vector(width: int, indices: str) -> Column:
    """Build a sparse vector with ones at ``indices``, a SQL array in ascending order.

    Spark has no built-in function for this, but ``from_json`` can deserialize a vector from its
    storage format, and an integer array cast to string is valid JSON.
    """
    if width > MAX_WIDTH:
        raise ValueError(f"A vector holds at most {MAX_WIDTH} slots, not {width}")
    vector_json = f"""concat(
        '[{{"type": 0, "size": {width}, "indices": ', string({indices}),
        ', "values": ', string(array_repeat('1', size({indices}))), '}}]'
    )"""
    return from_json(expr(vector_json), ArrayType(VectorUDT()), {"mode": "FAILFAST"})[0]


def rescale_for_norm(column: str) -> str:
    """Return SQL that rescales a double array only if squaring would overflow or underflow."""
    max_abs = f"greatest(array_max({column}), -array_min({column}))"
    rescaled = let(
        "peak", max_abs, f"IF(peak > 0, transform({column}, x -> x / peak), {column})"
    )
    return f"IF(abs(log10({max_abs})) < 150, {column}, {rescaled})"
