from collections import Counter
from math import nan

import pytest

from broadsheet.operators.profiling import (
    capped_distinct_counts,
    cardinality_class,
    value_counts,
)
from broadsheet.operators.sketches import estimate_distinct_counts, frequent_labels
from tests.support import rows


def test_null_and_empty_string_count_as_distinct_values(frame):
    df = frame([("", -1), (None, -1), ("null", None)], "s string, i int")
    assert rows(value_counts(df, ["s", "i"])) == [
        ("i", None, 1),
        ("i", "-1", 2),
        ("s", None, 1),
        ("s", "", 1),
        ("s", "null", 1),
    ]


def test_distinct_counts_normalize_signed_zeros_and_nans(frame):
    df = frame([(0.0,), (-0.0,), (nan,), (-nan,), (None,)], "x double")
    assert rows(capped_distinct_counts(df, ["x"])) == [("x", 3)]


def test_capped_counts_are_exact_when_first_rows_are_unrepresentative(
    spark, small_and_large
):
    df = spark.range(30_000).selectExpr(
        "id AS unique",
        "id % 99 AS below",
        "id % 100 AS at",
        "greatest(id, 29500) AS varies_late",
    )
    profile_df = capped_distinct_counts(df, df.columns)
    assert dict(rows(profile_df)) == {
        "unique": 100,
        "below": 99,
        "at": 100,
        "varies_late": 100,
    }


def test_cardinality_class_boundaries(frame):
    counts_df = frame(zip([0, 1, 2, 3, 9, 10]), "n_distinct bigint")
    classes = [class_name for _, class_name in rows(cardinality_class(counts_df))]
    assert classes == [
        "other",
        "unary",
        "binary",
        "categorical",
        "categorical",
        "other",
    ]


@pytest.fixture(scope="module")
def long_tail(spark):
    """A hot label on a third of the rows, a few at the frequency thresholds, the rest unique."""
    label_expr = """CASE
        WHEN id < 1000 THEN NULL WHEN id < 2000 THEN '' WHEN id < 2499 THEN 'just too rare'
        WHEN id >= 99000 THEN 'comes last' WHEN id % 3 = 0 THEN 'hot' ELSE string(id)
    END"""
    df = spark.range(100_000).selectExpr(f"{label_expr} AS x")
    return df, Counter(df.toArrow()["x"].to_pylist())


def test_distinct_estimates_are_within_tolerance_and_null_counts_are_exact(long_tail):
    df, counts = long_tail
    expected = ("x", pytest.approx(len(counts), rel=0.03), counts[None])
    assert rows(estimate_distinct_counts(df, ["x"])) == [expected]


def test_finds_frequent_labels_in_long_tail_distribution(long_tail):
    df, counts = long_tail
    estimates = {
        label: n for _, label, n in rows(frequent_labels(df, ["x"], share=0.01))
    }
    assert estimates.keys() == {None, "", "hot", "comes last"}
    assert all(abs(n - counts[label]) <= 250 for label, n in estimates.items())
