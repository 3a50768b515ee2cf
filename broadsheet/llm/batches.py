"""Helpers for running NumPy and Arrow code in Spark tasks, on slices of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.types import DataType, StructType

from broadsheet.functions.sql import quoted
from broadsheet.llm.arrays import lengths_to_offsets
from broadsheet.sources.package import distribute_package

# Intermediate arrays are many times larger than the input text, so these limits cap worker memory.
SLICE_BYTES = 4 * 2**20
SLICE_ROWS = 4096


def release_memory() -> None:
    """Release freed memory to the OS. A reused worker would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of a string or list array, limited by ``SLICE_BYTES`` and ``SLICE_ROWS``.

    A value larger than ``SLICE_BYTES`` gets its own slice.
    """
    if isinstance(values, (pa.ListArray, pa.LargeListArray)):
        sizes = values.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        sizes *= values.type.value_type.byte_width
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(values):
        byte_limit_stop = (
            np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right") - 1
        )
        stop = int(np.clip(byte_limit_stop, start + 1, start + SLICE_ROWS))
        yield values[start:stop]
        start = stop


def sliced_udf(
    spark: SparkSession, compute: Callable[[pa.Array], pa.Array], result: DataType | str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``compute`` to its input one slice at a time."""
    distribute_package(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, iter_slices(batch))
            release_memory()

    return arrow_udf(process_batches, result)


def sanitize_text(text: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(quoted(text)).cast("string")), lit(""))


def with_computed_fields(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], pa.StructArray],
    schema_ddl: str,
) -> DataFrame:
    """Add the fields that ``compute`` derives from ``source``, replacing columns of the same name.

    Only ``source`` is serialized to Python. The fields, declared in ``schema_ddl``, are emitted by
    a generator, so a downstream filter on them does not make Spark evaluate the UDF twice.
    """
    schema = StructType.fromDDL(schema_ddl)
    computed = sliced_udf(df.sparkSession, compute, schema)(source)
    passthrough_cols = [
        quoted(name) for name in df.columns if name.lower() not in schema.names
    ]
    return df.select(*passthrough_cols, inline(array(computed)))
