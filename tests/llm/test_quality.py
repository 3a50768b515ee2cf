"""Test text statistics, the isolation forest and the boosted classifier."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from broadsheet.llm import queries, queries_sql
from broadsheet.llm.boosting import Boosting, sigmoid
from broadsheet.llm.labels import sample_labelled_docs
from broadsheet.llm.quality_rules import (
    SCORE_BINS,
    IsolationForest,
    min_error_threshold,
)
from broadsheet.llm.text_statistics import measure
from broadsheet.llm.trees import FlatForest, Split
from tests.compare import assert_same_rows, run_sql
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import rows


def with_labels(df, corpus_dir):
    return (
        df.toArrow().to_pandas().merge(pd.read_parquet(f"{corpus_dir}/labels.parquet"))
    )


def test_rule_statistics_match_reference_sql(spark, mixed_corpus):
    result = queries.quality_rules(spark, mixed_corpus).toArrow()
    expected = run_sql(queries_sql.RULE_STATISTICS, mixed_corpus)
    assert_same_rows(result.select(expected.column_names), expected)
    # No document in this corpus is labelled low quality, so the forest rejects none.
    assert (result["kept"].to_numpy() != result["base_failed"].to_numpy()).all()


def test_additional_statistics_match_expected_counts():
    counts = measure(pa.array(["GO GO now, A 12 | now. ÉTÉ!\n\nend"]))
    expected = {
        "n_digits": 2,
        "n_stops": 1,
        "n_exclamations": 1,
        "n_commas": 1,
        "n_lines": 2,
        "n_distinct_words": 8,
        "n_doubled_words": 1,
        "n_upper_words": 3,
        "n_short_words": 6,
        "n_letterless_words": 2,
    }
    assert {name: counts[name][0] for name in expected} == expected


def test_statistics_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c",
        "d e",
        "a b c d e",
        "e",
        "e",
        "",
    ]
    batched = measure(pa.array(texts))
    for i, text in enumerate(texts):
        unbatched = measure(pa.array([text]))
        assert all(unbatched[name][0] == batched[name][i] for name in unbatched), text


def test_flat_forest_matches_reference_traversal():
    trees = [
        0.5,
        Split(0, 0, 1, Split(1, 1, Split(0, 1, 2, 4), 8)),
        Split(1, 0, 16, 32),
    ]

    def find_leaf(node, row):
        while isinstance(node, Split):
            node = node.right if row[node.feature] > node.threshold else node.left
        return node

    features = np.random.default_rng(0).integers(-1, 4, (100, 2))
    expected = [sum(find_leaf(tree, row) for tree in trees) for row in features]
    assert FlatForest(trees).total(features).tolist() == expected


def test_isolation_forest_detects_unseen_anomalies():
    inliers = np.random.default_rng(0).uniform(0, [0.1, 0.1, 0], size=(1000, 3))
    forest = IsolationForest(inliers, 100, 256, seed=0)
    mild_score, severe_score = forest.anomaly(
        np.array([[0.05, 0.05, 0.3], [0.05, 0.05, 2.0]])
    )
    assert forest.anomaly(inliers).max() < mild_score < severe_score < 1
    duplicates = np.zeros((50, 3))
    assert IsolationForest(duplicates, 10, 256, seed=0).anomaly(
        duplicates
    ) == pytest.approx(0.5)


def test_threshold_is_midpoint_between_classes():
    good_counts, bad_counts = np.zeros((2, SCORE_BINS + 1), int)
    good_counts[399], good_counts[900], bad_counts[600] = 100, 1, 20
    assert min_error_threshold(good_counts, bad_counts) == 0.5
    assert min_error_threshold(good_counts, 0 * bad_counts) == math.inf


def test_rules_reject_low_quality_docs_that_pass_fixed_thresholds(spark, large_corpus):
    result = with_labels(queries.quality_rules(spark, large_corpus), large_corpus)
    assert not result[result.base_failed].kept.any()
    keep_rate = result[~result.base_failed].groupby("quality").kept.mean()
    assert keep_rate[0] < 0.02
    assert keep_rate[1] > 0.998


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > -0.2)).astype(int)
    trees = Boosting().fit(features[:3000], labels[:3000])
    assert (
        np.mean((sigmoid(trees.total(features[3000:])) > 0.5) == labels[3000:]) > 0.97
    )


def test_classifier_is_accurate_on_held_out_documents(spark, large_corpus):
    result = with_labels(queries.quality_scores(spark, large_corpus), large_corpus)
    positive_rate = result[result.held_out].groupby("quality").predicted.mean()
    assert positive_rate[0] < 0.02
    assert positive_rate[1] > 0.99
    assert (result.predicted == (result.score >= 0.7)).all()


def test_sample_respects_row_limit_and_ignores_invalid_labels(frame):
    docs = frame(
        [(i % 6, f"text {i}") for i in range(8)] + [(None, "x")], "k long, body string"
    )
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (9, 1),
        (None, 1),
    ]
    labels = frame(label_rows, "k long, good int")
    sample = sample_labelled_docs(docs, labels, "good", 10, "k", "body", seed=0)
    assert rows(sample) == [(0, 1, "text 6"), (1, 0, "text 7")]
    assert (
        sample_labelled_docs(docs, labels, "good", 1, "k", "body", seed=0).count() == 1
    )
