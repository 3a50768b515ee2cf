"""Shingling and tensored MinHash keys for locality-sensitive hashing (LSH).

Standard banding needs separate minhashes for every hash table. Tensoring (Andoni and Indyk, 2006)
builds two small collections of *half keys* and uses each left-right pair as the key of a table.
With the defaults, 192 minhashes produce 576 tables, which would otherwise require 4,608.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from broadsheet.llm.arrays import (
    to_list_array,
    matrix_to_lists,
    to_struct_array,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)
from broadsheet.llm.words import Words

SIGNATURE_SCHEMA = "n_shingles long, digest binary, halves array<long>"
# Shingles are hashed in batches of this size so that they fit in the CPU cache.
CACHED_SHINGLES = 2**16


@dataclass(frozen=True)
class MinHashLSH:
    """Similarity threshold and LSH scheme for finding near-duplicate candidates.

    Each text is represented as a set of ``shingle_words``-word shingles after ASCII lowercasing; a
    shorter text is a single shingle. Two sets are linked if their Jaccard similarity is at least
    ``percent / 100``. Shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80
    halves_per_side: int = 24
    hashes_per_half: int = 4
    seed: int = 0

    def miss_chance(self, similarity: float) -> float:
        """Return the false-negative probability at this similarity (by default, 6e-6 at 0.8)."""
        side_match_prob = (
            1 - (1 - similarity**self.hashes_per_half) ** self.halves_per_side
        )
        return 1 - side_match_prob**2

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
        words = Words.split(pc.ascii_lower(texts))
        lengths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        hashes = words.window_hashes(
            concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
        )
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets):
            hashes[start:stop].sort()
        is_new = hashes != np.roll(hashes, 1)
        is_new[offsets[:-1][counts > 0]] = True
        return hashes[is_new], lengths_to_offsets(is_new)[offsets]

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        """Return ``shingle_sets`` as lists of signed integers for compatibility with Spark."""
        shingles, offsets = self.shingle_sets(texts)
        return to_list_array(shingles.view(np.int64), offsets)

    def half_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return half keys indexed by (set, side, half). A key's lowest bit encodes its side."""
        n_halves = 2 * self.halves_per_side
        n_hashes = n_halves * self.hashes_per_half
        factors = (
            mix64(np.arange(n_hashes) + self.seed * n_hashes).astype(np.uint32) | 1
        )
        minhashes = np.full((n_hashes, len(offsets) - 1), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), CACHED_SHINGLES):
            batch = shingles[start : start + CACHED_SHINGLES].astype(np.uint32)
            batch_offsets = np.clip(offsets - start, 0, len(batch))
            set_indices = np.flatnonzero(np.diff(batch_offsets))
            batch_minhashes = [
                np.minimum.reduceat(batch * factor, batch_offsets[set_indices])
                for factor in factors
            ]
            minhashes[:, set_indices] = np.minimum(
                minhashes[:, set_indices], batch_minhashes
            )

        keys = mix64(np.arange(n_halves))[:, None]
        for hashes in minhashes.reshape(self.hashes_per_half, n_halves, -1):
            keys = mix64(keys ^ hashes)
        keys = keys.view(np.int64).T.reshape(-1, 2, self.halves_per_side)
        return keys & ~1 | np.arange(2)[:, None]

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``SIGNATURE_SCHEMA`` struct per text. Equal sets have equal 128-bit digests."""
        shingles, offsets = self.shingle_sets(texts)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets)
        ]
        half_keys = self.half_keys(shingles, offsets).reshape(len(texts), -1)
        return to_struct_array(
            n_shingles=np.diff(offsets),
            digest=digests,
            halves=matrix_to_lists(half_keys),
        )
