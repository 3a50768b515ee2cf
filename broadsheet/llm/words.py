"""Dictionary-encode the words in a batch of texts so costly work runs once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from broadsheet.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    flatten_lists,
    mix64,
    concat_ranges,
    segment_sums,
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text i is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace: space, tab and the four line breaks."""
        return cls.of(*flatten_lists(pc.ascii_split_whitespace(texts)))

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode words that are already split, dropping empty strings."""
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(non_empty)[offsets],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def distinct_strings(self) -> list[str]:
        """Return the distinct words as a list. Going via numpy is ten times as fast as to_pylist."""
        return self.distinct.to_numpy(zero_copy_only=False).tolist()

    def total(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum the values of each text's words, given one value per distinct word."""
        return segment_sums(np.asarray(word_values)[self.codes], self.bounds)

    def spell(self, word_values: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
        """Concatenate the lists of each text's words, given one list per distinct word."""
        values, word_offsets = flatten_lists(word_values.take(self.codes))
        return values, word_offsets[self.bounds]

    def window_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit hash of each word window. Hashes are stable across batches."""
        data, offsets = flatten_strings(self.distinct)
        byte_positions = concat_ranges(
            np.zeros(len(self.distinct), np.int64), np.diff(offsets)
        )
        word_hashes = segment_sums(
            mix64(byte_positions << 8 | data), offsets, np.uint64
        )[self.codes]
        hashes = np.zeros(len(starts), np.uint64)
        for step in range(np.max(lengths, initial=0) if len(starts) else 0):
            next_hashes = mix64(hashes ^ word_hashes.take(starts + step, mode="clip"))
            np.copyto(hashes, next_hashes, where=step < lengths)
        return hashes
