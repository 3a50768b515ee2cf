"""Tokenize documents and split the token ids into chunks that fit a training sequence.

Ids are stored as binary values of little-endian unsigned 32-bit integers, which is how training
code reads them and much cheaper for Spark to transfer than arrays.
"""

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType
from tokenizers import Tokenizer

from broadsheet.functions.sql import quoted
from broadsheet.llm.arrays import to_list_array, to_string_array, flatten_strings
from broadsheet.llm.batches import sanitize_text, sliced_udf
from broadsheet.llm.words import Words

ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = "start long, length long, doc_tokens long, ids binary"
WORD_CACHE_SIZE = 2**19
# Sample text used to detect whether whitespace between words affects a tokenizer's output.
PROBE_TEXT = " It's  one\ttext,\r\nof 24 words, e.g. these... \n\n"


def _detach_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a lowercase letter and a comma or period to reduce distinct words."""
    data, offsets = flatten_strings(texts)
    positions = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    positions = positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]
    return to_string_array(
        np.insert(data, positions, ord(" ")),
        offsets + np.searchsorted(positions, offsets),
    )


class TextEncoder:
    """Wrapper around a ``tokenizers`` tokenizer that adds no special tokens.

    If the tokenizer ignores whitespace, each distinct word is encoded once, and the first
    ``WORD_CACHE_SIZE`` words are cached for later batches. Otherwise texts are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered: dict[str, bytes] = {}

        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            self.ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True

        probe = " ".join(
            [PROBE_TEXT, *map(str, self.tokenizer.get_added_tokens_decoder().values())]
        )
        self.by_word = self._encode_each([probe]) == self._encode_by_word(
            pa.array([probe])
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text."""
        return (
            self._encode_by_word(texts)
            if self.by_word
            else self._encode_each(texts.to_pylist())
        )

    def _encode_each(self, texts: Sequence[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _encode_together(self, words: Sequence[str]) -> list[bytes]:
        """Encode words as one text and split at end-of-word tokens, or else use ``_encode_each``.

        An alphabetic word yields at least one such token, so equal counts imply one per word.
        """
        if all(map(str.isalpha, words)):
            [ids] = self._encode_each([" ".join(words)])
            word_ends = np.flatnonzero(self.ends_word[np.frombuffer(ids, ID_TYPE)]) + 1
            if len(word_ends) == len(words):
                offsets = [0, *(word_ends * ID_TYPE.itemsize).tolist()]
                return [ids[start:stop] for start, stop in pairwise(offsets)]
        return self._encode_each(words)

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        words = Words.split(_detach_punctuation(texts))
        distinct = words.distinct_strings()
        ids = list(map(self.remembered.get, distinct))
        cache_misses = [i for i, cached in enumerate(ids) if cached is None]
        for batch in batched(
            sorted(cache_misses, key=lambda i: distinct[i].isalpha()), 128
        ):
            new_words = [distinct[i] for i in batch]
            new_ids = self._encode_together(new_words)
            if len(self.remembered) < WORD_CACHE_SIZE:
                self.remembered.update(zip(new_words, new_ids, strict=True))
            for i, encoded in zip(batch, new_ids, strict=True):
                ids[i] = encoded
        ids_by_text = to_list_array(
            pa.array(ids, pa.binary()).take(words.codes), words.bounds
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> TextEncoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    # Spark already runs a worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def _chunk_token_ids(ids: bytes, max_tokens: int) -> list[tuple[int, int, int, bytes]]:
    id_size = ID_TYPE.itemsize
    n_tokens = len(ids) // ID_TYPE.itemsize
    offsets = [*range(0, n_tokens, max_tokens), n_tokens]
    return [
        (start, stop - start, n_tokens, ids[start * id_size : stop * id_size])
        for start, stop in pairwise(offsets)
    ]


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int,
    text: str = "text",
) -> DataFrame:
    """Replace each text with one row per chunk: ``start``, ``length``, ``doc_tokens`` and ``ids``.

    The whole text is tokenized, ``end_id`` is appended, and the ids are split every ``max_tokens``.
    A null or empty text therefore yields one chunk containing only the end id.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    end_id_bytes = np.array([end_id], ID_TYPE).tobytes()
    chunk_schema = StructType.fromDDL(PIECE_SCHEMA)
    arrow_type = to_arrow_type(ArrayType(chunk_schema))

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        encoded = _get_cached_encoder(definition).encode(texts)
        return pa.array(
            [_chunk_token_ids(ids + end_id_bytes, max_tokens) for ids in encoded],
            arrow_type,
        )

    chunks = sliced_udf(docs.sparkSession, tokenize_batch, ArrayType(chunk_schema))(
        sanitize_text(text)
    )
    replaced_columns = {text.lower(), *chunk_schema.names}
    other_columns = [
        quoted(name) for name in docs.columns if name.lower() not in replaced_columns
    ]
    return docs.select(*other_columns, inline(chunks))
