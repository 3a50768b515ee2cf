"""Tests for random forests fitted on large training sets."""

import numpy as np
import pytest
from broadsheet.operators import matrices
from broadsheet.operators.models import fit_random_forest, score, training_set
from broadsheet.plans.scoring import Scorer
from broadsheet.roles import ColumnRoles
from tests.support import rows
from tests.test_models import SINGLE_STUMP, make_examples


def collect_probabilities(scores_df):
    return [
        probability
        for _, probability in rows(scores_df.select("line_id", "probability"))
    ]


@pytest.mark.parametrize("n_rows", [200, 800])
def test_partition_size_is_independent_of_training_set_size(spark, monkeypatch, n_rows):
    monkeypatch.setattr(matrices, "PARTITION_BYTES", 200)
    train = training_set(make_examples(spark, "a > 0.5", n_rows), "label")
    slice_sizes = train.packed(
        lambda matrix, _: len(matrix), slice_rows=10, row_bytes=2, cores=2
    )
    assert slice_sizes.glom().map(sum).collect() == [100] * (n_rows // 100)


def test_reloaded_large_scorer_scores_and_ranks_columns(
    spark, frame, large_training_sets, tmp_path
):
    schema = "id bigint, colour string, size string, target int"
    df = frame([(i, ["red", None][i % 2], "S", i % 2) for i in range(40)], schema)
    Scorer.fit(df, ColumnRoles(category=["colour", "size"]), SINGLE_STUMP).save(
        f"{tmp_path}/s"
    )
    scorer = Scorer.load(spark, f"{tmp_path}/s")
    assert rows(scorer.column_importance()) == [("colour", 2, 1), ("size", 1, 0)]
    assert scorer.score(df, ["target"]).filter("probability = target").count() == 40
