"""Check queries that have no SQL equivalent against brute-force results and held-out accuracy."""

import math
from collections import Counter
from itertools import product

import pandas as pd
import pyarrow.parquet as pq
import pytest

from broadsheet.queries import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    profiling,
    streams,
)
from broadsheet.queries import lead_tables_sql as sql
from tests.compare import assert_same_rows, run_sql

LEARNABLE = "learnable_tables"
LEARNABLE_WIDE = "learnable_wide_tables"
ALL_TABLES = (LEARNABLE, "awkward", "empty_tables")


def parametrize_queries(*queries, on=ALL_TABLES, extra_cases=()):
    return pytest.mark.parametrize(
        "query, tables", [*product(queries, on), *extra_cases]
    )


@pytest.fixture
def folder(tables, request):
    return request.getfixturevalue(tables)


@pytest.fixture
def found(result):
    return result.to_pandas()


def run_sql_to_pandas(statement, folder):
    return run_sql(statement, folder).to_pandas()


def pairs(df, *columns):
    return sorted(zip(*(df[name] for name in columns)))


def assert_all_examples(actual, folder):
    expected = run_sql_to_pandas(
        f"SELECT line_id, label FROM {sql.SVM_EXAMPLES}", folder
    )
    assert pairs(actual, "line_id", "label") == pairs(expected, "line_id", "label")
    assert actual.probability.between(0, 1).all()


def assert_train_split_ratio(df):
    assert abs((df.split == "train").sum() - 0.8 * len(df)) <= 2 * math.sqrt(len(df))


def count_text_values(folder):
    leads = pq.read_table(f"{folder}/leads.parquet")
    string_columns = [field.name for field in leads.schema if field.type == "string"]
    return {
        name: Counter(leads[name].to_pylist()) for name in string_columns
    }, leads.num_rows


@parametrize_queries(
    features.preprocess_unseen_label, on=("supplied_tables", "awkward", "empty_tables")
)
def test_reports_all_unseen_labels_and_error_names_one(result, folder, tables):
    assert_same_rows(
        result.drop_columns("error"), run_sql(features_sql.UNLISTED_LABELS, folder)
    )
    if tables != "empty_tables":
        (error,) = set(result["error"].to_pylist())
        error_template = "Unseen label: {label} (column {column_name})"
        assert error in {error_template.format(**row) for row in result.to_pylist()}


@parametrize_queries(streams.stream_score)
def test_each_message_is_scored_once_and_worse_grades_score_higher(
    found, folder, tables
):
    messages = run_sql_to_pandas(
        f"SELECT message_id, lead_id, var_0002 AS grade FROM {sql.DEDUPLICATED_MESSAGES}",
        folder,
    )
    assert pairs(found, "message_id", "lead_id") == pairs(
        messages, "message_id", "lead_id"
    )
    if tables == LEARNABLE:
        mean_by_grade = pd.merge(found, messages).groupby("grade").probability.mean()
        assert mean_by_grade["A"] < mean_by_grade["C"] < mean_by_grade["E"]


@parametrize_queries(evaluation.random_split)
def test_written_splits_contain_each_lead_exactly_once(found, folder):
    leads = run_sql_to_pandas(
        "SELECT lead_id, coalesce(target, -1) AS target FROM leads", folder
    )
    found = found.fillna({"target": -1})
    assert pairs(found, "lead_id", "target") == pairs(leads, "lead_id", "target")
    for group_key in (found.target, found.lead_id.rank(pct=True) > 0.5):
        for _, group in found.groupby(group_key):
            assert_train_split_ratio(group)


@parametrize_queries(evaluation.roc_auc_approx)
def test_approximate_auc_is_within_tolerance(found, folder):
    exact = run_sql_to_pandas(evaluation_sql.ROC_AUC, folder)
    count_columns = ["model_name", "n_positive", "n_negative"]
    assert pairs(found, *count_columns) == pairs(exact, *count_columns)
    assert dict(pairs(found, "model_name", "auc_estimate")) == pytest.approx(
        dict(pairs(exact, "model_name", "auc")), abs=0.004, nan_ok=True
    )


@parametrize_queries(profiling.distinct_approx)
def test_approximate_cardinality_is_within_tolerance(found, folder):
    counts, _ = count_text_values(folder)
    assert pairs(found, *found.columns) == [
        (name, pytest.approx(len(labels), rel=0.05, abs=2), labels[None])
        for name, labels in counts.items()
    ]


@parametrize_queries(profiling.frequent_labels_approx)
def test_reports_all_frequent_labels_and_excludes_rare_labels(result, folder):
    counts, n_rows = count_text_values(folder)
    estimates = {
        (row["column_name"], row["label"]): row["n_estimate"]
        for row in result.to_pylist()
    }
    assert len(estimates) == result.num_rows
    for (name, label), estimate in estimates.items():
        assert (
            counts[name][label] >= 0.005 * n_rows >= abs(estimate - counts[name][label])
        )
    for name, labels in counts.items():
        assert all(
            (name, label) in estimates
            for label, n in labels.items()
            if n >= 0.01 * n_rows
        )
