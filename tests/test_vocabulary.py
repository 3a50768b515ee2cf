from collections import Counter

import pytest

from broadsheet.operators.vocabulary import build_vocabulary, vocabulary_coverage
from broadsheet.sources.tables import write_table
from tests.support import nulls_first, rows


def labels_in_order(vocabulary):
    return [label for _, label in rows(vocabulary.select("idx", "label"))]


def test_labels_are_ranked_by_count_then_null_first_then_code_point(frame):
    df = frame([("🛒",), ("Ｓ",), ("c",), ("c",), ("",), (None,)], "x string")
    assert labels_in_order(build_vocabulary(df, ["x"])) == [None, "", "Ｓ", "🛒", "c"]
    descending_vocabulary = build_vocabulary(df, ["x"], rarest_first=False)
    assert labels_in_order(descending_vocabulary) == ["c", None, "", "Ｓ", "🛒"]


def test_high_cardinality_column_is_ranked_correctly_across_partitions(
    spark, many_partitions
):
    df = spark.range(30_000).selectExpr("IF(id = 9000, NULL, string(id % 25000)) AS x")
    counts = Counter(label for (label,) in df.collect())
    expected = sorted(counts, key=lambda label: nulls_first([-counts[label], label]))
    assert labels_in_order(build_vocabulary(df, ["x"], rarest_first=False)) == expected


def test_coverage_can_treat_null_as_distinct_label(frame):
    vocabulary = frame(
        [("x", None, 0), ("x", "a", 1)], "column_name string, label string, idx int"
    )
    df = frame([(None, "q"), ("", "q")], "x string, unlisted string")
    assert rows(
        vocabulary_coverage(df, vocabulary, df.columns, null_as_empty=False)
    ) == [
        ("x", None, "known", 0, 1),
        ("x", "", "unseen", None, 1),
        ("x", "a", "unused", 1, 0),
    ]
