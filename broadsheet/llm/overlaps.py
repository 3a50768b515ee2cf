"""Exact set intersection sizes and connected components for inputs that fit in a single task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from broadsheet.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    segment_ids,
    concat_ranges,
)

# An item is frequent if it occurs in multiple sets and in over 1 / FREQUENT_ITEM_RATIO of all sets.
FREQUENT_ITEM_RATIO = 32
TILE_ROWS = 64


def intersection_sizes(
    sets: pa.ListArray, n_left: int, first_right: int
) -> Iterator[np.ndarray]:
    """For each of the first ``n_left`` sets, yield intersection sizes with ``sets[first_right:]``.

    Frequent items are counted with a matrix product and the rest with an inverted index. This caps
    the matrix at ``FREQUENT_ITEM_RATIO`` entries per input item and keeps posting lists short.
    """
    items, offsets = flatten_lists(sets)
    codes = pd.factorize(items.to_numpy())[0]
    rows = segment_ids(offsets)
    is_frequent = np.bincount(codes) > max(len(sets) // FREQUENT_ITEM_RATIO, 1)
    is_dense = is_frequent[codes]
    exact_dtype = np.float32 if len(codes) <= 2**24 else np.float64
    matrix = np.zeros((len(sets), is_frequent.sum()), exact_dtype)
    matrix[rows[is_dense], lengths_to_offsets(is_frequent)[codes[is_dense]]] = 1

    codes, rows = codes[~is_dense], rows[~is_dense]
    is_right = rows >= first_right
    postings = rows[is_right][np.argsort(codes[is_right])] - first_right
    posting_counts = np.bincount(codes[is_right], minlength=len(is_frequent))
    posting_offsets = lengths_to_offsets(posting_counts)

    for start in range(0, n_left, TILE_ROWS):
        stop = min(start + TILE_ROWS, n_left)
        counts = (matrix[start:stop] @ matrix[first_right:].T).astype(np.int64)
        tile = slice(*np.searchsorted(rows, [start, stop]))
        n_matches = posting_counts[codes[tile]]
        matches = postings[concat_ranges(posting_offsets[codes[tile]], n_matches)]
        flat_indices = (
            np.repeat((rows[tile] - start) * counts.shape[1], n_matches) + matches
        )
        yield from counts + np.bincount(flat_indices, minlength=counts.size).reshape(
            counts.shape
        )


def find_component_roots(
    overlaps: Iterable[np.ndarray],
    overlap_weight: int,
    thresholds: np.ndarray,
    component_ids: np.ndarray,
) -> np.ndarray:
    """Merge linked components and return the lowest connected component id for each.

    Two sets are linked if ``overlap_weight`` times their overlap (from ``intersection_sizes``) is
    at least the sum of their ``thresholds``. ``component_ids`` holds each set's initial zero-based
    component id, shared by sets already known to be connected.
    """
    roots = np.arange(component_ids.max() + 1)
    for row, counts in enumerate(overlaps):
        right = slice(len(thresholds) - len(counts), None)
        is_linked = overlap_weight * counts >= thresholds[row] + thresholds[right]
        root = roots[component_ids[row]]
        linked_roots = roots[component_ids[right][is_linked]]
        if len(other_roots := linked_roots[linked_roots != root]):
            roots[np.isin(roots, [root, *other_roots])] = min(root, other_roots.min())
    return roots
