import json
from types import SimpleNamespace

import numpy as np
import pytest

from broadsheet.operators.models import (
    ForestSettings,
    column_importances,
    loss_history,
    fit_multilayer_perceptron,
    fit_random_forest,
    score,
)
from broadsheet.operators.vectors import assemble
from broadsheet.plans.scoring import Scorer, score_new_rows
from broadsheet.roles import ColumnRoles
from broadsheet.sources.workspace import materialize
from tests.support import pairwise_auc, rows

STUMP_FOREST = ForestSettings(max_depth=1, n_trees=3)
SINGLE_STUMP = ForestSettings(max_depth=1, n_trees=1)
DEEP_FOREST = ForestSettings(max_depth=4, n_trees=3)
OVERFIT_FOREST = ForestSettings(max_depth=12, max_bins=32)


def make_examples(spark, label_expr, n_rows=400):
    """Generate uniform features ``a`` and ``b``, labelled by SQL over them and ``noise``."""
    uniform_exprs = [
        f"pmod(xxhash64(id, '{name}'), 1000) / 1000 AS {name}"
        for name in ("a", "b", "noise")
    ]
    df = spark.range(0, n_rows, 1, 2).selectExpr("id AS line_id", *uniform_exprs)
    labelled_df = assemble(df, ["a", "b"]).selectExpr(
        "line_id", f"double({label_expr}) AS label", "features"
    )
    return materialize(labelled_df)


def compute_auc(scores_df, label_column="label"):
    return pairwise_auc(*zip(*rows(scores_df.select("probability", label_column))))


def test_rows_with_unseen_labels_are_quarantined_and_not_scored(spark, frame, tmp_path):
    schema = "id bigint, colour string, size string, target int"
    df = frame([(i, ["red", None][i % 2], "S", i % 2) for i in range(40)], schema)
    Scorer.fit(df, ColumnRoles(category=["colour", "size"]), SINGLE_STUMP).save(
        f"{tmp_path}/s"
    )
    new_df = frame([(1, None, "S", None), (2, "Red", None, None)], schema)
    scores_df = score_new_rows(new_df, f"{tmp_path}/s", str(tmp_path), ["id"])
    assert rows(scores_df) == [(1, "scored", 1, 1), (2, "unseen_label", None, None)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert rows(quarantined_df) == [(2, "colour", "Red"), (2, "size", None)]


def test_importance_is_normalized_impurity_decrease_across_trees(spark):
    model = fit_random_forest(
        make_examples(spark, "a + b / 2 + noise > 1.2"), DEEP_FOREST
    )
    impurity_decrease = np.zeros(2)

    def weighted_impurity(node):
        """Return the node's weighted impurity and accumulate its subtree's decrease per feature."""
        node_impurity = node.impurity() * node.impurityStats().count()
        if node.numDescendants():
            left = weighted_impurity(node.leftChild())
            right = weighted_impurity(node.rightChild())
            impurity_decrease[node.split().featureIndex()] += (
                node_impurity - left - right
            )
        return node_impurity

    for tree in model.trees:
        weighted_impurity(tree._java_obj.rootNode())
    actual = column_importances(spark, model, [("a", range(1)), ("b", range(1, 2))])
    assert actual == pytest.approx(
        impurity_decrease / impurity_decrease.sum(), rel=1e-9
    )


@pytest.mark.parametrize("n_rows", [1301, 300_007])
def test_final_loss_is_mean_over_examples_with_skewed_partitions(spark, n_rows):
    # Seven tiny partitions contain only examples that contradict the main labelling rule.
    outliers_df = make_examples(spark, "a < 0.5", 21).repartition(7)
    skewed_df = materialize(
        make_examples(spark, "a + noise > 1", n_rows).union(outliers_df)
    )
    model = fit_multilayer_perceptron(skewed_df, hidden_units=2, max_iterations=8)
    scores = score(skewed_df, model).select("probability", "label").toArrow()
    probability, label = (column.to_numpy() for column in scores.columns)
    cross_entropy = -np.mean(np.log(np.where(label == 1, probability, 1 - probability)))
    losses = loss_history(model)
    assert len(losses) <= 9
    assert losses[0] > losses[-1] == pytest.approx(cross_entropy, rel=1e-4)


def test_loss_history_keeps_iterations_with_unchanged_loss():
    summary = SimpleNamespace(objectiveHistory=[0.7, 0.5, 0.5, 0.4])
    assert loss_history(SimpleNamespace(summary=lambda: summary)) == [
        0.7,
        0.5,
        0.5,
        0.4,
    ]
