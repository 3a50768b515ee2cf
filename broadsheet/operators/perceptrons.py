"""Distributed training of a binary MLP classifier with one sigmoid hidden layer on large datasets.

Each step is one Spark job that sums the loss and its gradient over all rows. Tasks multiply
matrices small enough to fit in the CPU cache. Weights use the same layout as MLlib.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import chain
from operator import add

import numpy as np
from pyspark import StorageLevel

from broadsheet.functions.lbfgs import minimize
from broadsheet.operators.matrices import TrainingSet

_SORTED_CELLS = 2**21
_SLICE_CELLS = 2**16
_MIN_SLICE_ROWS = 32
_SINGLE_PRECISION_LIMIT = 100
_DIRECTLY_SUMMED_BYTES = 32 * 2**20


def _pack_matrix(matrix: np.ndarray, labels: np.ndarray) -> tuple:
    """Append a bias column and encode the matrix as a bitmap of ones plus other nonzero entries.

    Values are stored in single precision if they are all small in magnitude.
    """
    flat_inputs = np.column_stack([matrix, np.ones(len(matrix))]).ravel()
    ones_mask = flat_inputs == 1
    positions = np.flatnonzero((flat_inputs != 0) & ~ones_mask)
    values = flat_inputs[positions]
    if np.abs(values).max(initial=0) <= _SINGLE_PRECISION_LIMIT:
        values = values.astype(np.float32)
    return (
        np.packbits(ones_mask),
        positions.astype(np.min_scalar_type(len(flat_inputs) - 1)),
        values,
        labels,
    )


def _build_compact_slices(matrix: np.ndarray, labels: np.ndarray) -> list[tuple]:
    """Split the rows into packed slices, each storing only its nonzero features and the bias.

    Rows that share rare features are grouped together so that most slices can omit those features.
    """
    nonzero_mask, width = matrix != 0, matrix.shape[1]
    nonzero_counts = nonzero_mask.sum(axis=0)
    slots_by_frequency = np.argsort(nonzero_counts, kind="stable")[
        -max(1, np.count_nonzero(nonzero_counts)) :
    ]
    row_order = np.lexsort(
        np.packbits(nonzero_mask[:, slots_by_frequency], axis=1).T[::-1]
    )
    slices = []
    slice_rows = max(_MIN_SLICE_ROWS, _SLICE_CELLS // (width + 1))
    for row_indices in np.array_split(
        row_order, math.ceil(len(row_order) / slice_rows)
    ):
        active_slots = np.flatnonzero(nonzero_mask[row_indices].any(axis=0))
        slices.append(
            (
                np.append(active_slots, width),
                *_pack_matrix(
                    matrix[row_indices][:, active_slots], labels[row_indices]
                ),
            )
        )
    return slices


def _partition_loss_and_gradient(
    weights: np.ndarray, width: int, units: int, pieces: Iterable
) -> Iterator[np.ndarray]:
    """Yield an array of a partition's cross-entropy loss and gradient, summed in double precision.

    The sigmoid is computed as ``(1 + tanh(x / 2)) / 2``, with the constants folded into the weights.
    This needs fewer passes and keeps saturated units from producing subnormal floats, which are
    slow to multiply.
    """
    hidden_weights, output_weights = np.split(weights, [(width + 1) * units])
    hidden_weights, margin_weights = (
        hidden_weights.reshape(-1, units),
        output_weights[1::2] - output_weights[::2],
    )
    get_scaled_weights = cache(
        lambda dtype: [
            (w / 2).astype(dtype) for w in (hidden_weights, margin_weights[:-1])
        ]
    )
    margin_bias = margin_weights[-1] + margin_weights[:-1].sum() / 2
    loss = 0.0
    hidden_grad = np.zeros_like(hidden_weights)
    margin_grad = np.zeros_like(margin_weights)
    for active_slots, ones_bitmap, positions, values, labels in chain.from_iterable(
        pieces
    ):
        scaled_hidden_weights, scaled_margin_weights = get_scaled_weights(values.dtype)
        flat_inputs = np.unpackbits(
            ones_bitmap, count=len(labels) * len(active_slots)
        ).astype(values.dtype)
        flat_inputs[positions.astype(np.intp)] = values
        inputs = flat_inputs.reshape(len(labels), -1)
        hidden = inputs @ scaled_hidden_weights.take(active_slots, axis=0)
        np.tanh(hidden, out=hidden)
        margins = (hidden @ scaled_margin_weights).astype(np.float64) + margin_bias
        log_normalizers = np.maximum(margins, 0) + np.log1p(np.exp(-np.abs(margins)))
        loss += (log_normalizers - labels * margins).sum()
        errors = (np.exp(margins - log_normalizers) - labels).astype(values.dtype)
        margin_grad[:-1] += errors @ hidden
        margin_grad[-1] += errors.sum()
        np.square(hidden, out=hidden)
        np.subtract(1, hidden, out=hidden)
        inputs *= errors[:, None]
        hidden_grad[active_slots] += inputs.T @ hidden
    margin_grad[:-1] = (margin_grad[:-1] + margin_grad[-1]) / 2
    output_grad = np.column_stack([-margin_grad, margin_grad])
    yield np.concatenate(
        [[loss], (hidden_grad * margin_weights[:-1] / 4).ravel(), output_grad.ravel()]
    )


def fit_weights(
    examples: TrainingSet,
    units: int,
    start: np.ndarray,
    max_iterations: int,
    tolerance: float,
) -> tuple[np.ndarray, list[float]]:
    """Return the fitted weights and the mean cross-entropy at ``start`` and after each iteration."""
    cores = examples.rows.sparkSession.sparkContext.defaultParallelism
    sort_batch_rows = max(_MIN_SLICE_ROWS, _SORTED_CELLS // (examples.width + 1))
    packed_rdd = examples.packed(
        _build_compact_slices, sort_batch_rows, 4 * (examples.width + 1), cores
    )
    reduce_depth = (
        1
        if packed_rdd.getNumPartitions() * start.nbytes <= _DIRECTLY_SUMMED_BYTES
        else 2
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        partition_sums = packed_rdd.mapPartitions(
            partial(_partition_loss_and_gradient, weights, examples.width, units)
        )
        means = partition_sums.treeReduce(add, reduce_depth) / examples.n_rows
        return float(means[0]), means[1:]

    packed_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        return minimize(objective, start, max_iterations, tolerance)
    finally:
        packed_rdd.unpersist()
