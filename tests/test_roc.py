import random

import pytest
from broadsheet.plans.scoring import select_best_model
from tests.support import pairwise_auc, rows

SCHEMA = "model string, probability double, label int"
SAMPLE_SCORES = [
    ("m", 0.9, 1),
    ("m", 0.8, 1),
    ("m", 0.8, 0),
    ("m", 0.4, 1),
    ("m", 0.0, 0),
    ("m", -0.0, None),
]


@pytest.fixture(scope="module")
def models():
    """Continuous, binary, constant, tightly clustered and single-class scores, with their AUCs."""
    rng = random.Random(4)
    transforms = {
        "smooth": lambda x: x,
        "coarse": lambda x: float(x > 0.7),
        "constant": lambda x: 0.23,
        "crowded": lambda x: 0.5 - x * 1e-12,
        None: lambda x: x**9,
    }
    scores = [("one class", rng.random(), 0) for _ in range(10)]
    for name, transform in transforms.items():
        labels = rng.choices([0, 0, 1], k=6000 if name == "smooth" else 700)
        scores += [(name, transform(rng.gauss(label, 1)), label) for label in labels]
    scores_by_model = {
        name: [row[1:] for row in scores if row[0] == name]
        for name in [*transforms, "one class"]
    }
    return scores, {
        name: pairwise_auc(*zip(*pairs)) for name, pairs in scores_by_model.items()
    }


def test_model_selection_ignores_test_scores_and_breaks_ties_by_name(frame):
    def make_scores(model, fold, is_correct):
        return [
            (model, fold, 0.9, int(is_correct)),
            (model, fold, 0.1, int(not is_correct)),
        ]

    scores = make_scores("a", 0, True) + make_scores("b", 0, True)
    scores += make_scores("a", None, False) + make_scores("A", None, True)
    df = frame(scores, "model_name string, fold int, probability double, label int")
    assert rows(
        select_best_model(df).select("model_name", "mean_auc", "test_auc", "is_best")
    ) == [
        ("A", None, 1, False),
        ("a", 1, 0, True),
        ("b", 1, None, False),
    ]
