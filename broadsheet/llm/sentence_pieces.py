"""SentencePiece BPE encoding and decoding using vectorised merge rounds.

The distinct words in a batch are concatenated into one symbol array. Each round finds every word's
best pair with a segmented minimum, merges all those pairs at once, and compacts the array, until
no mergeable pairs remain. The sentencepiece library is only used to load and validate the model.
"""

import heapq
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col

from broadsheet.functions.sql import quoted
from broadsheet.llm.arrays import (
    to_list_array,
    to_string_array,
    to_struct_array,
    lengths_to_offsets,
    flatten_strings,
    flatten_lists,
)
from broadsheet.llm.batches import sanitize_text, with_computed_fields
from broadsheet.llm.words import Words

SPACE_MARK = "▁"
NO_PAIR = np.iinfo(np.int32).max
# Each round applies one merge per word, which is quadratic on long words without the heap fallback.
ROUNDS_BEFORE_HEAP = 64
# Test input for detecting models that normalize, trim whitespace or lack byte fallback.
PROBE_TEXT = "  The ﬁrst\tＡ½ étude,  of 2024\n\x00𓀀 unbelievable "
ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class SentencePieceModel:
    """A BPE model with byte fallback, a dummy prefix space and no input normalization.

    Other model types are rejected. During merging, a symbol is either a piece id or, for an
    out-of-vocabulary character, ``-1 - code_point``.
    """

    def __init__(self, path: str):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = len(processor)
        ids = range(self.size)
        self.is_control = np.array([processor.is_control(i) for i in ids])
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "int32"
        )
        vocab = {
            processor.id_to_piece(i).replace(SPACE_MARK, " "): i
            for i in ids
            if not (
                processor.is_control(i)
                or processor.is_byte(i)
                or processor.is_unknown(i)
            )
        }
        self._index_merges(vocab, np.array([processor.get_score(i) for i in ids]))
        self._index_surfaces(
            vocab, processor.unk_id(), processor.decode([processor.unk_id()])
        )
        has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in vocab)
        if has_multiword_pieces or self.encode(pa.array([PROBE_TEXT]))[
            0
        ].as_py() != processor.encode(PROBE_TEXT):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalization"
            )

    def _index_merges(self, vocab: dict[str, int], scores: np.ndarray) -> None:
        code_point_to_id = {
            ord(piece): i for piece, i in vocab.items() if len(piece) == 1
        }
        self.characters = pd.Index(list(code_point_to_id))
        self.character_ids = np.array(list(code_point_to_id.values()), np.int32)
        merges = {
            vocab[piece[:split]] << 32 | vocab[piece[split:]]: i
            for piece, i in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self.pairs = pd.Index(list(merges), dtype=np.int64)
        # Both tables end with a sentinel, selected when a failed lookup returns index -1.
        self.merged = np.array([*merges.values(), -1], np.int32)
        self.rank = np.append(np.unique(-scores, return_inverse=True)[1], NO_PAIR)

    def _index_surfaces(
        self, vocab: dict[str, int], unk_id: int, unk_text: str
    ) -> None:
        surfaces = {i: piece.encode() for piece, i in vocab.items()}
        initial_surfaces = {
            i + self.size: surface.removeprefix(b" ") for i, surface in surfaces.items()
        }
        surfaces |= {int(i): bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        surfaces[unk_id] = unk_text.encode()
        # The second half holds each piece's start-of-text surface form, without the prefix space.
        self.surfaces = pa.array(
            [
                initial_surfaces.get(i, surfaces.get(i % self.size, b""))
                for i in range(2 * self.size)
            ]
        )

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each symbol pair, or -1 if it cannot be merged."""
        return self.merged[self.pairs.get_indexer(left.astype(np.int64) << 32 | right)]

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array with one symbol per character, and the length of each word."""
        text = flatten_strings(words)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
        char_indices = self.characters.get_indexer(code_points)
        symbols = np.where(
            char_indices >= 0, self.character_ids[char_indices], -1 - code_points
        )
        return symbols, pc.utf8_length(words).to_numpy()

    def _merge_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Apply BPE merges within each word until none remain, and return each word's symbols."""
        word_ids = np.arange(len(lengths))
        merge_ids = self._merge_of(symbols, np.roll(symbols, -1))
        finished_word_ids, finished_symbols = [], []
        for _ in range(ROUNDS_BEFORE_HEAP):
            if not len(word_ids):
                break
            offsets = lengths_to_offsets(lengths)
            merge_ids[offsets[1:] - 1] = -1
            # Pack the position into the low bits so that rank ties resolve to the leftmost pair.
            keys = self.rank[merge_ids] << 32 | np.arange(len(symbols))
            best_keys = np.minimum.reduceat(keys, offsets[:-1])
            has_merge = best_keys >> 32 != NO_PAIR
            keep_mask = np.repeat(has_merge, lengths)
            finished_word_ids.append(word_ids[~has_merge])
            finished_symbols.append(
                to_list_array(
                    symbols[~keep_mask], lengths_to_offsets(lengths[~has_merge])
                )
            )

            left = best_keys[has_merge] & 0xFFFFFFFF
            symbols[left] = merge_ids[left]
            keep_mask[left + 1] = False
            symbols = symbols[keep_mask]
            merge_ids = merge_ids[keep_mask]
            word_ids = word_ids[has_merge]
            lengths = lengths[has_merge] - 1
            left += lengths_to_offsets(lengths)[:-1] - offsets[:-1][has_merge]
            for pair_starts in (left - 1, left):
                merge_ids[pair_starts] = self._merge_of(
                    symbols[pair_starts], symbols.take(pair_starts + 1, mode="wrap")
                )

        unfinished = to_list_array(symbols, lengths_to_offsets(lengths)).to_pylist()
        merges = (
            dict(zip(self.pairs, self.merged.tolist(), strict=False))
            if unfinished
            else {}
        )
        heap_results = [_merge_by_heap(word, merges, self.rank) for word in unfinished]
        merged_words = pa.concat_arrays(
            [*finished_symbols, pa.array(heap_results, pa.list_(pa.int32()))]
        )
        return merged_words.take(
            np.argsort(np.concatenate([*finished_word_ids, word_ids]))
        )

    def _spell_unknown(self, words: pa.ListArray) -> pa.ListArray:
        """Apply byte fallback, replacing out-of-vocabulary characters with UTF-8 byte pieces."""
        values, offsets = flatten_lists(words)
        symbols = values.to_numpy()
        code_points = -1 - symbols[symbols < 0]
        widths = np.ones(len(symbols), np.int64)
        widths[symbols < 0] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(symbols, widths)
        utf8_bytes = code_points.tobytes().decode("utf-32-le").encode()
        ids[ids < 0] = self.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return to_list_array(ids, lengths_to_offsets(widths)[offsets])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must not be null."""
        words = _pretokenize(texts)
        pieces = self._spell_unknown(self._merge_rounds(*self._symbols(words.distinct)))
        return to_list_array(*words.spell(pieces))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        values, offsets = flatten_lists(id_lists)
        ids = values.to_numpy().copy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError(f"Piece ids must lie between 0 and {self.size - 1}")
        # A control token ends a byte sequence, so a UTF-8 continuation byte after it is invalid.
        after_control = np.flatnonzero(self.is_control[ids[:-1]]) + 1
        invalid_positions = after_control[
            np.isin(ids[after_control], self.byte_ids[0x80:0xC0])
        ]
        ids[invalid_positions] = self.byte_ids[0xFF]

        non_control_positions = np.append(
            np.flatnonzero(~self.is_control[ids]), len(ids)
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += self.size
        joined = pc.binary_join(to_list_array(self.surfaces.take(ids), offsets), b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = (
                text.decode(errors="surrogateescape") for text in joined.to_pylist()
            )
            return pa.array([ESCAPED_BYTE_PATTERN.sub("�", text) for text in texts])


def _pretokenize(texts: pa.Array) -> Words:
    """Prepend a space to each non-empty text and split before each run of spaces."""
    data, offsets = flatten_strings(pc.replace_substring(texts, SPACE_MARK, " "))
    is_non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
    offsets = offsets + lengths_to_offsets(is_non_empty)
    is_word_start = data == ord(" ")
    is_word_start[1:] &= ~is_word_start[:-1]
    is_word_start[offsets[:-1][is_non_empty]] = True
    word_offsets = np.append(np.flatnonzero(is_word_start), len(data))
    return Words.of(
        to_string_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
    )


def _merge_by_heap(
    word: list[int], merges: dict[int, int], rank: np.ndarray
) -> list[int]:
    """Apply the remaining merges in O(n log n) time, in the same order as the vectorised rounds."""
    symbols: list[int | None] = [-1, *word, -1]
    prev_pos = list(range(-1, len(word) + 1))
    next_pos = list(range(1, len(word) + 3))
    heap = []

    def lookup_merge(left: int) -> int | None:
        return merges.get(symbols[left] << 32 | symbols[next_pos[left]])

    def push_candidate(left: int) -> None:
        if (piece_id := lookup_merge(left)) is not None:
            heapq.heappush(heap, (int(rank[piece_id]), left, piece_id))

    for position in range(1, len(word)):
        push_candidate(position)
    while heap:
        _, left, piece_id = heapq.heappop(heap)
        if symbols[left] is not None and lookup_merge(left) == piece_id:
            right = next_pos[left]
            symbols[left], symbols[right] = piece_id, None
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            push_candidate(prev_pos[left])
            push_candidate(left)
    return [symbol for symbol in symbols[1:-1] if symbol is not None]


def encode_pieces(
    docs: DataFrame, model: SentencePieceModel, text_col: str = "text"
) -> DataFrame:
    """Add ``ids``, matching the sentencepiece library's encoding of the full text without BOS/EOS.

    Null and empty texts produce an empty list. Texts and words may be any length. Does not shuffle.
    """
    return with_computed_fields(
        docs,
        sanitize_text(text_col),
        lambda texts: to_struct_array(ids=model.encode(texts)),
        "ids array<int>",
    )


def decode_pieces(
    df: DataFrame, model: SentencePieceModel, ids_col: str = "ids"
) -> DataFrame:
    """Add ``decoded``, matching the sentencepiece library's decoding of the token ids.

    Null lists are treated as empty, null ids are skipped, and out-of-range ids raise an error.
    """
    non_null_ids = array_compact(col(quoted(ids_col)).cast("array<int>"))
    return with_computed_fields(
        df,
        non_null_ids,
        lambda id_lists: to_struct_array(decoded=model.decode(id_lists)),
        "decoded string",
    )


def round_trip(
    docs: DataFrame, model: SentencePieceModel, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded`` like ``encode_pieces`` and ``decode_pieces``, in one Python pass."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = model.encode(texts)
        return to_struct_array(ids=ids, decoded=model.decode(ids))

    return with_computed_fields(
        docs,
        sanitize_text(text_col),
        encode_and_decode,
        "ids array<int>, decoded string",
    )
