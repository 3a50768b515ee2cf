import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from broadsheet.operators.ordering import get_latest_rows
from broadsheet.stores import keyed
from broadsheet.stores.keyed import KeyedTable
from broadsheet.stores.label_counts import LabelCounts
from broadsheet.stores.vocabulary import StoredVocabulary
from tests.support import nulls_first, rows

SCHEMA = "key int, version int, colour string"


def open_table(spark, path):
    return KeyedTable(spark, str(path), ["key"], ["version"])


def generate_random_loads(n_loads):
    """Return out-of-order loads with a hot key and a null key, plus the latest row per key."""
    rng = random.Random(5)
    keys = [None, 0, 0, 0, *range(15)]
    messages = [
        (rng.choice(keys), version, rng.choice([None, "", "red", f"c{version}"]))
        for version in range(60)
    ]
    latest_rows = sorted(
        {message[0]: message for message in messages}.values(), key=nulls_first
    )
    rng.shuffle(messages)
    return [messages[i::n_loads] + messages[:3] for i in range(n_loads)], latest_rows


@pytest.mark.parametrize("lazily", [False, True])
@pytest.mark.parametrize("rewrite_at_share", [0, 100])
def test_out_of_order_upserts_keep_latest_rows_across_compactions(
    spark, frame, tmp_path, monkeypatch, rewrite_at_share, lazily
):
    monkeypatch.setattr(keyed, "MAX_CHANGE_FOLDERS", 2)
    monkeypatch.setattr(keyed, "REWRITE_AT_SHARE", rewrite_at_share)
    loads, latest_rows = generate_random_loads(5)
    for load in loads:
        table = open_table(spark, tmp_path)
        if lazily:
            table.upsert_lazily(
                get_latest_rows(frame(load, SCHEMA), table.key, table.order)
            )
        else:
            table.upsert(frame(load, SCHEMA))
    table = open_table(spark, tmp_path)
    assert rows(table.read()) == latest_rows
    assert len(table.journal.state["changes"]) <= 2

    version = table.journal.version
    table.upsert(frame(loads[1], SCHEMA))
    assert table.journal.version == version


def test_upsert_preserves_stored_values_for_missing_columns(spark, frame, tmp_path):
    table = open_table(spark, tmp_path)
    table.upsert(frame([(1, None, "red")], SCHEMA))
    table.upsert(frame([(1, 1), (2, 1)], "key int, version int"))
    assert rows(table.read()) == [(1, 1, "red"), (2, 1, None)]


def test_interrupted_upsert_leaves_table_unchanged(spark, frame, tmp_path):
    table = open_table(spark, tmp_path)
    table.upsert(frame([(1, 1, "red")], SCHEMA))
    update_df = frame([(1, 2, "blue")], SCHEMA)
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(update_df.filter("assert_true(version < 2, 'lost') IS NULL"))
    assert table.stage(update_df) is not None
    assert rows(open_table(spark, tmp_path).read()) == [(1, 1, "red")]


def test_incremental_counts_match_full_recount(spark, frame, tmp_path):
    loads, latest_rows = generate_random_loads(2)
    counts = LabelCounts(spark, str(tmp_path), ["colour"], ["key"], ["version"])
    for load in [*loads, loads[0]]:
        counts.merge(frame(load, SCHEMA))
    expected_counts = Counter(colour for _, _, colour in latest_rows)
    ranked = sorted(
        ((n, label) for label, n in expected_counts.items()), key=nulls_first
    )
    assert rows(counts.read().select("idx", "n", "label")) == [
        (i, *row) for i, row in enumerate(ranked)
    ]


def test_vocabulary_merge_appends_new_labels_and_is_idempotent(frame, tmp_path):
    initial_df = frame(
        [("x", "a", 4), ("y", "b", 0)], "column_name string, label string, idx int"
    )
    vocabulary = StoredVocabulary.create(initial_df, str(tmp_path))
    incoming_df = frame(
        [("a", "q"), ("b,c", "q"), (None, "q"), ("", "q")], "x string, unlisted string"
    )
    for _ in range(2):
        vocabulary.merge(incoming_df)
        assert vocabulary.journal.version == 2
    assert rows(vocabulary.read()) == [
        ("x", "", 6, 1),
        ("x", "a", 4, 0),
        ("x", "b,c", 5, 1),
        ("y", "b", 0, 0),
    ]
    with pytest.raises(FileExistsError):
        StoredVocabulary.create(initial_df, str(tmp_path))
