"""Test that packing preserves tokens, respects limits and follows the dot-product heuristic."""

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit
from tokenizers import Tokenizer

from broadsheet.llm import queries
from broadsheet.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    fill_sequences,
    pack_documents,
    pack_examples,
)
from broadsheet.llm.token_ids import TextEncoder, tokenize_and_chunk
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import rows


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.tokenizer_file(queries.PACKING_TOKENIZER)


def assert_contiguous_spans(spans):
    """Assert that (start, length) spans are contiguous from 0 and return their total length."""
    offset = 0
    for start, length in sorted(spans):
        assert start == offset
        offset += length
    return offset


def test_packs_each_token_once_with_little_padding(
    spark, mixed_corpus, texts, tokenizer_path
):
    encoded = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encoded]
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for chunk in queries.packed_sequences(spark, mixed_corpus).collect():
        token_ids = ids[chunk.doc_id]
        assert chunk.doc_tokens == len(token_ids)
        assert chunk.ids_crc32 == crc32(
            token_ids[chunk.start : chunk.start + chunk.length].tobytes()
        )
        spans_by_doc[chunk.doc_id].append((chunk.start, chunk.length))
        spans_by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert [assert_contiguous_spans(spans_by_doc[i]) for i in range(len(ids))] == list(
        map(len, ids)
    )
    sequence_lengths = [
        assert_contiguous_spans(spans) for spans in spans_by_sequence.values()
    ]
    assert max(sequence_lengths) <= 4096
    assert sum(sequence_lengths) > 0.99 * 4096 * len(sequence_lengths)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(f"{name}.json"))
    encoder = TextEncoder(tokenizer.to_str())
    texts = EDGE_CASE_TEXTS[1:-1]
    expected = [np.array(tokenizer.encode(text).ids, "<u4").tobytes() for text in texts]
    assert encoder.by_word == by_word
    assert [encoder.encode(pa.array([text]))[0] for text in texts] == expected
    assert encoder.encode(pa.array(texts)) == expected


@pytest.fixture(scope="module")
def word_encoder(tokenizer_path):
    return TextEncoder(Tokenizer.from_file(tokenizer_path).to_str())


@given(
    st.lists(
        st.text()
        | st.text(st.characters(categories=["L", "Zs"]))
        | st.text("as'.,!1 É")
    )
)
@settings(max_examples=200, deadline=None, database=None)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, texts):
    actual = word_encoder.encode(pa.array(texts, pa.string()))
    expected = [word_encoder.tokenizer.encode(text).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected


def test_greedy_packing_selects_largest_dot_product():
    rng = random.Random(0)
    limits = SequenceLimits(128, 4, 64)
    demands = [
        (n, 1, rng.randint(0, min(n, 64))) for n in rng.choices(range(100), k=200)
    ]
    pending = dict(enumerate(demands))
    expected = {}
    sequence_id = 0
    while pending:
        capacity = np.array(limits)
        while candidates := [
            i for i, demand in pending.items() if (demand <= capacity).all()
        ]:
            best = max(
                candidates,
                key=lambda i: np.divide(pending[i], limits) @ (capacity / limits),
            )
            expected[best] = (sequence_id, limits.tokens - capacity[0])
            capacity -= pending.pop(best)
        sequence_id += 1
    actual = zip(*fill_sequences(np.array(demands), limits), strict=True)
    assert dict(enumerate(actual)) == expected


def test_conversation_packing_respects_all_limits(spark, corpus, tokenizer_path):
    turns = spark.read.parquet(f"{corpus}/conversations.parquet")
    chunks = (
        tokenize_and_chunk(turns, tokenizer_path, end_id=2, max_tokens=256)
        .withColumn("answer_tokens", expr("if(role = 'assistant', length, NULL)"))
        .drop("ids")
    )
    limits = SequenceLimits(tokens=512, segments=6, loss_tokens=256)
    key = ["conv_id", "turn", "start"]
    packed = pack_examples(
        chunks, key, "length", "answer_tokens", limits, pool_size=300
    )
    totals = packed.groupBy("sequence_id").agg(
        F.sum("length"), count("*"), coalesce(F.sum("answer_tokens"), lit(0))
    )
    usage = np.array(rows(totals))[:, 1:]
    assert tuple(usage.max(axis=0)) == limits
    assert usage[:, 1].sum() == chunks.count()
    assert len(usage) < 1.25 * (usage.sum(axis=0) / limits).max()
    repacked = pack_examples(
        chunks.repartition(5), key, "length", "answer_tokens", limits, 300
    )
    assert rows(repacked) == rows(packed)


def test_duplicate_rows_are_distributed_across_pools(frame, tokenizer_path):
    duplicates = frame([(1, "a")] * 400, "doc_id long, text string")
    packed = pack_documents(duplicates, tokenizer_path, end_id=2, pool_size=20)
    sizes = [size for _, size in packed.groupBy("sequence_id").count().collect()]
    assert sum(sizes) == 400
    assert max(sizes) < 50


def test_rejects_example_exceeding_limit():
    with pytest.raises(ValueError, match="does not fit"):
        fill_sequences(np.array([[10, 1, 9]]), SequenceLimits(10, 2, 8))


def test_sequences_preserve_chunk_order_and_are_right_padded(documents, tokenizer_path):
    docs = documents(["a b c d e f g h i j", None, "k"])
    packed = pack_documents(
        docs, tokenizer_path, end_id=2, limits=SequenceLimits(8, 8, 8)
    )
    letter_ids = Tokenizer.from_file(tokenizer_path).encode("a b c d e f g h i j k").ids
    sequences = rows(assemble_sequences(packed, length=8, pad_id=7))
    assert [
        (np.frombuffer(ids, "<u4").tolist(), lengths) for _, ids, lengths in sequences
    ] == [
        (letter_ids[:8], [8]),
        ([*letter_ids[8:10], 2, letter_ids[10], 2, 2, 7, 7], [3, 2, 1]),
    ]
