"""Conversion of labelled vectors to NumPy matrices in balanced partitions of bounded size."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id, unwrap_udt

from broadsheet.sources.package import distribute_package

PARTITION_BYTES = 192 * 2**20


def _to_dense_matrix(vectors: pa.StructArray, width: int) -> np.ndarray:
    if vectors.null_count:
        raise ValueError("A vector is null")
    vector_type, size, indices, values = vectors.flatten()
    is_dense = vector_type.to_numpy() == 1
    lengths = values.value_lengths().to_numpy()
    flat_values = values.flatten().to_numpy()
    if (np.where(is_dense, lengths, size.fill_null(0).to_numpy()) != width).any():
        raise ValueError(f"Not every vector has {width} slots")
    if not np.isfinite(flat_values).all():
        raise ValueError("A vector holds NaN or infinity")
    column_indices = np.empty(len(flat_values), np.intp)
    dense_mask = is_dense.repeat(lengths)
    column_indices[dense_mask] = np.tile(np.arange(width), is_dense.sum())
    column_indices[~dense_mask] = indices.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(len(vectors)).repeat(lengths), column_indices] = flat_values
    return matrix


def iter_matrix_slices(
    batches: Iterable[pa.RecordBatch], width: int, slice_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batch slices, each with a dense matrix of its unwrapped ``features`` vectors."""
    for batch in batches:
        for start in range(0, batch.num_rows, slice_rows):
            batch_slice = batch.slice(start, slice_rows)
            yield batch_slice, _to_dense_matrix(batch_slice["features"], width)


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training data and its dimensions.

    Attributes:
        rows: A DataFrame with a ``label`` of 0 or 1 and a ``features`` vector.
        width: The length of every feature vector.
        sizes: The row count of each non-empty partition, keyed by partition ID.
    """

    rows: DataFrame
    width: int
    sizes: Mapping[int, int]

    @classmethod
    def measure(cls, df: DataFrame, width: int) -> "TrainingSet":
        """Build a training set by counting the rows in each partition."""
        partition_counts = df.groupBy(spark_partition_id()).count().collect()
        return cls(df, width, dict(sorted(partition_counts)))

    @property
    def n_rows(self) -> int:
        """The total row count."""
        return sum(self.sizes.values())

    def packed(
        self,
        pack_fn: Callable[[np.ndarray, np.ndarray], tuple],
        slice_rows: int,
        row_bytes: int,
        cores: int,
    ) -> RDD:
        """Return an RDD of ``pack_fn(matrix, labels)`` for each slice, preserving row order.

        The partition count is a multiple of ``cores``. Assuming ``row_bytes`` per packed row, no
        partition is much larger than ``PARTITION_BYTES``, regardless of the input partitioning.
        """
        distribute_package(self.rows.sparkSession)
        n_rows, width = self.n_rows, self.width
        n_partitions = cores * math.ceil(n_rows * row_bytes / (cores * PARTITION_BYTES))
        partition_offsets = dict(
            zip(self.sizes, accumulate(self.sizes.values(), initial=0))
        )

        def pack_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            row_offset = partition_offsets.get(TaskContext.get().partitionId(), 0)
            for batch_slice, matrix in iter_matrix_slices(batches, width, slice_rows):
                packed_slice = pack_fn(
                    matrix, batch_slice["label"].to_numpy().astype(np.uint8)
                )
                yield pa.record_batch(
                    {"position": [row_offset], "piece": [pickle.dumps(packed_slice)]}
                )
                row_offset += batch_slice.num_rows

        return (
            self.rows.select("label", unwrap_udt("features").alias("features"))
            .mapInArrow(pack_slices, "position bigint, piece binary")
            .repartitionById(
                n_partitions, expr(f"int(position * {n_partitions} DIV {n_rows})")
            )
            .sortWithinPartitions("position")
            .rdd.map(lambda row: pickle.loads(row.piece))
        )
