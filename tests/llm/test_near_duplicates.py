"""Test near-duplicate components against a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from broadsheet.llm import large_groups, queries
from broadsheet.llm import near_duplicates as search
from broadsheet.llm.components import connected_components
from broadsheet.llm.minhash import MinHashLSH
from broadsheet.llm.near_duplicates import drop_near_duplicates, near_duplicates
from broadsheet.llm.overlaps import intersection_sizes
from tests.llm.texts import generate_text
from tests.support import rows


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    }


def brute_force_near_duplicates(texts, shingle_size):
    sets = [shingles(text, shingle_size) for text in texts]
    component_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)):
            overlap = len(a & b)
            if 5 * overlap >= 4 * (len(a) + len(b) - overlap):
                low, high = sorted([component_ids[i], component_ids[j]])
                component_ids = [
                    low if label == high else label for label in component_ids
                ]
    return [
        (i, len(sets[i]), label, label == i) for i, label in enumerate(component_ids)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_text(1, rng)
    return " ".join(words)


def record_cell_sizes(monkeypatch, module, function_name):
    """Patch a partitioning function to record the row count of each cell it produces."""
    sizes = []
    partition_fn = getattr(module, function_name)

    def spy(*args):
        cells = partition_fn(*args)
        sizes.extend(
            row["count"] for row in cells.groupBy("group", "cell").count().collect()
        )
        return cells

    monkeypatch.setattr(module, function_name, spy)
    return sizes


def test_near_duplicate_query_matches_brute_force(spark, mixed_corpus, texts):
    assert rows(
        queries.near_duplicate_groups(spark, mixed_corpus)
    ) == brute_force_near_duplicates(texts, 2)


def test_groups_exceeding_block_size_match_brute_force(documents, many_partitions):
    rng = random.Random(3)
    base = generate_text(150, rng)
    passage = generate_text(100, rng)
    texts = [base] * 100 + [
        apply_random_edits(base, rng.randint(1, 4), rng) for _ in range(200)
    ]
    # Each outlier is too dissimilar to join the main cluster and links only to its own variant.
    for _ in range(15):
        outlier = apply_random_edits(base, 4, rng)
        texts += [outlier, apply_random_edits(outlier, 2, rng)]
    texts += [f"{passage} {generate_text(rng.randint(5, 60), rng)}" for _ in range(150)]
    rng.shuffle(texts)
    assert rows(
        near_duplicates(documents(texts), block_bytes=30_000)
    ) == brute_force_near_duplicates(texts, 5)


def find_group_components(frame, texts, lsh):
    """Return the connected components of a single group of texts with no known links."""
    members = [(0, i, i, text) for i, text in enumerate(texts)]
    group = frame(members, "group long, member long, id long, text string")
    known_components = frame([], "id long, component long")
    links = large_groups.find_remaining_links(
        group, known_components, lsh, block_bytes=25_000
    )
    return rows(connected_components(links))


def test_variants_similar_only_to_original_are_linked_without_block_comparisons(
    frame, documents, monkeypatch
):
    rng = random.Random(6)
    original = generate_text(200, rng)
    texts = [apply_random_edits(original, 4, rng) for _ in range(300)] + [original]
    assert rows(
        near_duplicates(documents(texts), block_bytes=30_000)
    ) == brute_force_near_duplicates(texts, 5)

    sizes = record_cell_sizes(monkeypatch, large_groups, "_block_pairs")
    assert find_group_components(frame, texts, MinHashLSH()) == [
        (i, 0) for i in range(1, len(texts))
    ]
    assert sizes == []


@pytest.mark.parametrize("n_originals", [1, 3])
def test_remaining_links_are_exact_with_or_without_consensus(frame, n_originals):
    rng = random.Random(n_originals)
    originals = [generate_text(40, rng).split() for _ in range(n_originals)]
    texts = [
        " ".join(rng.sample(rng.choice(originals), rng.randint(24, 34)))
        for _ in range(240)
    ]
    expected = [
        (i, label)
        for i, _, label, kept in brute_force_near_duplicates(texts, 1)
        if not kept
    ]
    assert 20 < len(expected) < len(texts) - 20
    assert find_group_components(frame, texts, MinHashLSH(shingle_words=1)) == expected


@pytest.mark.parametrize("n_left, first_right", [(300, 0), (130, 130), (299, 299)])
def test_intersection_sizes_with_frequent_and_rare_items(n_left, first_right):
    rng = random.Random(8)
    sets = [
        {int(rng.paretovariate(0.4)) % 2**40 for _ in range(i % 50)} for i in range(300)
    ]
    actual = intersection_sizes(
        pa.array(map(list, sets), pa.list_(pa.int64())), n_left, first_right
    )
    expected = [
        [len(left & right) for right in sets[first_right:]] for left in sets[:n_left]
    ]
    assert [counts.tolist() for counts in actual] == expected


def test_intersection_sizes_with_empty_sets():
    actual = intersection_sizes(pa.array([[], []], pa.list_(pa.int64())), 1, 1)
    assert [counts.tolist() for counts in actual] == [[0]]


def test_threshold_is_inclusive_and_links_are_transitive(documents):
    words = generate_text(130).split()
    texts = [" ".join(words[:n]) for n in (125, 100, 80, 63)] + ["Éa B", "éa b", "ÉA b"]
    actual = rows(near_duplicates(documents(texts), MinHashLSH(shingle_words=1)))
    assert [component for _, _, component, _ in actual] == [0, 0, 0, 3, 4, 5, 4]


def test_deduplication_handles_duplicate_and_null_keys(frame):
    first = generate_text(50)
    second = generate_text(50)
    third = generate_text(50)
    data = [(1, first), (1, first), (2, second), (3, second), (3, third), (4, third)]
    data += [(5, "a"), (5, "b"), (6, None), (None, first), (None, first), (None, "c")]
    docs = frame(
        [(*row, "x") for row in data], "doc_id long, text string, identity string"
    )
    expected = [
        (None, first),
        (None, "c"),
        (1, first),
        (2, second),
        (5, "b"),
        (6, None),
    ]
    result = rows(drop_near_duplicates(docs))
    assert len(result) == len(expected)
    assert set(result) == {(*row, "x") for row in expected}


def test_skewed_key_is_split_across_small_cells(frame, monkeypatch):
    rng = random.Random(4)
    base = generate_text(150, rng)
    other = generate_text(150, rng)
    data = (
        [(7, base)] * 300
        + [(7, apply_random_edits(base, 1, rng)) for _ in range(300)]
        + [(7, other)]
    )
    data += [
        (3, apply_random_edits(other, 1, rng)),
        (9, apply_random_edits(base, 1, rng)),
        (11, generate_text(9, rng)),
    ]
    sizes = record_cell_sizes(monkeypatch, search, "_own_blocks")
    actual = near_duplicates(
        frame(data, "doc_id long, text string"), block_bytes=60_000
    )
    expected = sorted((key, 11 if key == 11 else 3) for key, _ in data)
    assert rows(actual.select("doc_id", "component_id")) == expected
    assert max(sizes) < 80


def test_tensored_lsh_collision_rate_matches_theory():
    lsh = MinHashLSH(shingle_words=1, halves_per_side=6)
    rng = random.Random(5)
    pairs = [generate_text(100, rng).split() for _ in range(1500)]
    texts = pa.array(
        [" ".join(part) for words in pairs for part in (words[:80], words[20:])]
    )
    half_keys = lsh.half_keys(*lsh.shingle_sets(texts))
    has_collision = (half_keys[::2] == half_keys[1::2]).any(axis=2).all(axis=1)
    assert np.mean(~has_collision) == pytest.approx(lsh.miss_chance(0.6), abs=0.04)
    assert MinHashLSH().miss_chance(0.8) < 1e-5


def test_signatures_are_independent_of_batching():
    texts = pa.array([generate_text(50_000), "", generate_text(90_000), "short"])
    unbatched = [
        MinHashLSH().signatures(texts[i : i + 1])[0] for i in range(len(texts))
    ]
    assert list(MinHashLSH().signatures(texts)) == unbatched


def test_connected_components_on_shuffled_path_and_star_graphs(frame):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (None, 1),
    ]
    expected = [(i, 0) for i in range(1, 60)] + [
        (i, 100) for i in [*range(101, 400), 999]
    ]
    assert (
        rows(connected_components(frame(edges * 2, "id long, other long"))) == expected
    )
