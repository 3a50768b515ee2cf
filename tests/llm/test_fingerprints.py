"""Tests for Order MinHash: reference parity and sensitivity to edits, order and repetition."""

import random
import struct
import textwrap
from collections import Counter

import pytest
import xxhash

from broadsheet.llm.fingerprints import fingerprint_similarity, order_minhash
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text
from tests.support import rows

HIGH_BITS_MASK = 2**63 - 2**31


def spark_hash(*parts: bytes) -> int:
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value


def reference_fingerprint(symbols, k, tuple_size, n_slots):
    counts, items = Counter(), []
    for position in range(len(symbols)):
        kmer = spark_hash(*symbols[position : position + k]) & HIGH_BITS_MASK
        occurrence_hash = (
            spark_hash(struct.pack("<q", kmer), struct.pack("<i", counts[kmer]))
            & HIGH_BITS_MASK
        )
        items.append((position, occurrence_hash if counts[kmer] else kmer))
        counts[kmer] += 1
    if not items:
        return ["0000"] * n_slots
    items_by_slot = [{} for _ in range(n_slots)]
    round_index = 0
    while min(map(len, items_by_slot)) < min(tuple_size, len(items)):
        for item in sorted(items, key=lambda item: item[1]):
            slot = (
                spark_hash(struct.pack("<q", item[1]), struct.pack("<q", round_index))
                % n_slots
            )
            items_by_slot[slot].setdefault(item)
        round_index += 1
    slot_hashes = []
    for slot, slot_items in enumerate(items_by_slot):
        parts = [
            struct.pack("<q", value)
            for _, value in sorted(list(slot_items)[:tuple_size])
        ]
        slot_hashes.append(
            f"{spark_hash(struct.pack('<i', slot), *parts) & 0xFFFF:04x}"
        )
    return slot_hashes


@pytest.mark.parametrize("unit, k, tuple_size", [("word", 2, 2), ("character", 4, 3)])
def test_fingerprints_match_reference_implementation(documents, unit, k, tuple_size):
    texts = [*EDGE_CASE_TEXTS[:-1], generate_text(2000)]
    result = order_minhash(
        documents(texts), k=k, unit=unit, tuple_size=tuple_size, n_slots=16
    )
    matches = []
    for _, text, fingerprint in result.collect():
        content = text or ""
        symbols = (
            content.encode().split()
            if unit == "word"
            else [c.encode() for c in content]
        )
        expected = reference_fingerprint(symbols, k, tuple_size, 16)
        matches += [
            a == b for a, b in zip(textwrap.wrap(fingerprint, 4), expected, strict=True)
        ]
    # The operator uses a fixed number of hashing rounds, so a slot is occasionally underfilled.
    assert sum(matches) > 0.99 * len(matches)


def compute_similarities(frame, original, variants, **options):
    input_rows = [(i, original, text) for i, text in enumerate(variants)]
    pairs_df = frame(input_rows, "i int, a string, b string")
    fingerprints_df = order_minhash(
        order_minhash(pairs_df, "a", "a", **options), "b", "b", **options
    )
    return [
        value
        for _, value in rows(
            fingerprints_df.select("i", fingerprint_similarity("a", "b"))
        )
    ]


def test_similarity_decreases_with_edit_rate(frame):
    rng = random.Random(1)
    words = generate_text(2000, rng).split()
    edited = [
        " ".join(
            generate_text(1, rng) if rng.random() < rate else word for word in words
        )
        for rate in (0, 0.02, 0.1, 0.3, 1)
    ]
    similarities = compute_similarities(frame, " ".join(words), edited)
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1, 0)


def test_reordering_and_repetition_reduce_similarity_despite_same_kmers(frame):
    first = generate_text(1000)
    second = generate_text(1000)
    variants = [f"{second} {first}", f"{first} {second} " * 3]
    swapped, tripled = compute_similarities(
        frame, f"{first} {second}", variants, n_slots=256
    )
    assert 0.35 < swapped < 0.65
    assert 0.03 < tripled < 0.25


def test_slots_remain_independent_for_short_texts(frame):
    rng = random.Random(2)
    prefix = generate_text(8, rng)
    variants = [f"{prefix} {generate_text(4, rng)}" for _ in range(60)]
    similarities = compute_similarities(
        frame, f"{prefix} {generate_text(4, rng)}", variants
    )
    # The texts share 7 of 17 k-mers, so a slot matches with probability 7/17 * 6/16.
    assert all(0.03 < value < 0.3 for value in similarities)


def test_plan_has_no_python_udfs_or_shuffles(spark, corpus):
    result = order_minhash(spark.read.parquet(f"{corpus}/documents.parquet"))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
