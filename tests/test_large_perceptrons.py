"""Tests for the multilayer perceptron on large training sets, with MLlib as the reference."""

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.linalg import Vectors

from broadsheet.functions.lbfgs import minimize
from broadsheet.operators import models, perceptrons
from broadsheet.operators.models import loss_history, fit_multilayer_perceptron, score
from tests.support import rows
from tests.test_models import make_examples


def mean_cross_entropy(df, model):
    probability, label = np.array(
        rows(score(df, model).select("probability", "label"))
    ).T
    return -np.mean(np.log(np.where(label == 1, probability, 1 - probability)))


def test_large_training_set_matches_mllib_losses_and_weights(
    spark, monkeypatch, tmp_path
):
    df = make_examples(spark, "a + noise > 1", 512)
    expected = fit_multilayer_perceptron(df, hidden_units=5, max_iterations=8)
    monkeypatch.setattr(models, "LARGE_TRAINING_CELLS", 0)
    model = fit_multilayer_perceptron(df, hidden_units=5, max_iterations=8)
    assert (
        model.losses
        == loss_history(model)
        == pytest.approx(loss_history(expected), rel=1e-4)
    )
    assert model.weights.toArray() == pytest.approx(
        expected.weights.toArray(), abs=1e-2
    )

    model.save(f"{tmp_path}/model")
    loaded = MultilayerPerceptronClassificationModel.load(f"{tmp_path}/model")
    assert loaded.getMaxIter() == 8
    assert mean_cross_entropy(df, loaded) == pytest.approx(model.losses[-1], rel=1e-6)


def test_loss_includes_sparse_dense_and_large_magnitude_vectors(
    spark, large_training_sets
):
    vectors = [
        Vectors.sparse(3, {}),
        Vectors.dense(1, 0, -2),
        Vectors.sparse(3, {1: 1e60}),
    ]
    examples = [(float(i % 4 == 0), vectors[i % 3]) for i in range(50)]
    df = spark.createDataFrame(examples, ["label", "features"])
    model = fit_multilayer_perceptron(df, hidden_units=3, max_iterations=2)
    assert loss_history(model)[-1] == pytest.approx(
        mean_cross_entropy(df, model), rel=1e-6
    )


def test_minimize_stops_at_convergence_or_max_iterations():
    def rosenbrock(point):
        x, y = point
        gradient = np.array([2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)])
        return 1 + (1 - x) ** 2 + 100 * (y - x * x) ** 2, gradient

    start = np.array([-1.2, 1.0])
    point, losses = minimize(rosenbrock, start, max_iterations=500, tolerance=1e-5)
    assert point == pytest.approx([1, 1], abs=1e-4)
    assert len(losses) < 100
    assert losses == sorted(losses, reverse=True)
    assert (
        minimize(rosenbrock, start, max_iterations=5, tolerance=1e-5)[1] == losses[:6]
    )


def test_compact_slices_keep_all_rows_and_drop_unused_slots(monkeypatch):
    monkeypatch.setattr(perceptrons, "_SLICE_CELLS", 0)
    row_patterns = np.array([[1, 0, 0.5, 0], [0, 1, 0, 0], [0, 0, 0, 0]])
    labels = np.tile(np.array([1, 0, 0], np.uint8), 32)
    slices = perceptrons._build_compact_slices(np.tile(row_patterns, (32, 1)), labels)
    actual = sorted(
        (slots.tolist(), len(targets), targets.sum()) for slots, *_, targets in slices
    )
    assert actual == [([0, 2, 4], 32, 32), ([1, 4], 32, 0), ([4], 32, 0)]


@pytest.mark.parametrize("scale", [1, 200])
def test_gradient_matches_finite_differences_and_saturated_units_do_not_underflow(
    scale,
):
    rng = np.random.default_rng(0)
    matrix = rng.choice([0, 0, 1, -0.25], (200, 3))
    labels = rng.integers(2, size=200)
    weights = np.concatenate([scale * rng.normal(size=4 * 5), rng.normal(size=6 * 2)])

    def loss(params):
        w_hidden = params[:20].reshape(4, 5)
        w_output = params[20:].reshape(6, 2)
        hidden = np.exp(-np.logaddexp(0, -(matrix @ w_hidden[:-1] + w_hidden[-1])))
        logits = hidden @ w_output[:-1] + w_output[-1]
        return (np.logaddexp(*logits.T) - logits[np.arange(200), labels]).sum()

    gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-5
        for step in 1e-5 * np.eye(32)
    ]
    with np.errstate(under="raise"):
        (actual,) = perceptrons._partition_loss_and_gradient(
            weights, 3, 5, [perceptrons._build_compact_slices(matrix, labels)]
        )
    assert actual == pytest.approx([loss(weights), *gradient], rel=1e-5, abs=1e-4)
