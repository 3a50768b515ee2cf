import pytest
from pyspark.errors import PySparkException

from broadsheet.operators.indexing import (
    LabelIndexer,
    index_by_frequency,
    index_by_vocabulary,
)
from broadsheet.operators.vocabulary import build_vocabulary
from broadsheet.sources.workspace import materialize
from tests.support import record_lookup_skew, rows

VOCABULARY_SCHEMA = "column_name string, label string, idx int"
LOOKUP_STRATEGIES = {
    "literal": {"max_inline_labels": 10_000},
    "broadcast": {"max_inline_labels": 4},
    "shuffle": {"max_inline_labels": 4, "max_broadcast_bytes": 0},
}


@pytest.fixture(scope="module")
def towns(spark):
    """A skewed column (two hot labels, one of them null, plus a long tail) and a binary column."""
    town_expr = "CASE id % 3 WHEN 0 THEN 'capital' WHEN 1 THEN NULL ELSE string(id) END"
    df = spark.range(0, 6000, 1, 16).selectExpr(
        "id", f"{town_expr} AS town", "id % 2 AS flag"
    )
    return df, materialize(build_vocabulary(df.filter("id != 2"), ["town", "flag"]))


@pytest.mark.parametrize("route", LOOKUP_STRATEGIES)
def test_lookup_strategies_return_same_indexes(towns, route, many_partitions):
    df, vocabulary = towns
    idx = {(name, label): idx for name, label, _, idx in rows(vocabulary)}
    expected = [
        (i, [idx["flag", str(flag)], idx.get(("town", town))])
        for i, town, flag in rows(df)
    ]
    indexer = LabelIndexer(vocabulary, ["flag", "town"], **LOOKUP_STRATEGIES[route])
    assert rows(indexer.index(df, ["id"], strict=False).drop("_labels")) == expected


def test_indexes_multiple_high_cardinality_columns(spark):
    names = ["a", "b", "small", "c"]
    exprs = (
        f"nullif(id % {n}, 7) AS {name}" for name, n in zip(names, [200, 300, 3, 400])
    )
    df = spark.range(0, 1000, 1, 4).selectExpr("id", *exprs)
    vocabulary = materialize(build_vocabulary(df.filter("id % 400 != 399"), names))
    idx = {(name, label): idx for name, label, _, idx in rows(vocabulary)}
    expected = [
        (
            i,
            [
                idx.get((name, None if v is None else str(v)))
                for name, v in zip(names, values)
            ],
        )
        for i, *values in rows(df.union(df))
    ]
    indexed_df = LabelIndexer(vocabulary, names).index(
        df.union(df), ["id"], strict=False
    )
    assert rows(indexed_df.drop("_labels")) == expected


def test_hot_labels_do_not_skew_shuffle_join(towns, monkeypatch):
    df, vocabulary = towns
    task_shares = record_lookup_skew(monkeypatch)
    LabelIndexer(vocabulary, ["town"], **LOOKUP_STRATEGIES["shuffle"]).index(
        df, [], strict=False
    )
    assert 0 < max(task_shares) < 0.05


def test_most_frequent_label_gets_index_zero(frame):
    indexed_df = index_by_frequency(frame([(1,), (1,), (0,)], "target int"), ["target"])
    assert rows(indexed_df) == [(0, 1.0), (1, 0.0), (1, 0.0)]
    assert indexed_df.schema["target_idx"].metadata["ml_attr"] == {
        "type": "nominal",
        "num_vals": 2,
    }


def test_unseen_label_error_includes_label_and_column(frame):
    vocabulary = frame([("x", "a", 0), ("x", "1", 1)], VOCABULARY_SCHEMA)
    with pytest.raises(PySparkException, match=r"Unseen label: 01 \(column x\)"):
        index_by_vocabulary(frame([("a",), ("01",)], "x string"), vocabulary).collect()
    with pytest.raises(PySparkException, match=r"Unseen label: null \(column x\)"):
        index_by_vocabulary(frame([(None,)], "x string"), vocabulary).collect()


def test_skips_vocabulary_columns_missing_from_input(frame):
    df = frame([("a",)], "other string")
    assert rows(index_by_vocabulary(df, frame([("x", "a", 0)], VOCABULARY_SCHEMA))) == [
        ("a",)
    ]
