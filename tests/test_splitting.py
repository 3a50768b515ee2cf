import hashlib

import pytest

from broadsheet.operators.splitting import keyed_split, random_folds, random_split
from tests.support import rows


def test_random_split_depends_only_on_key_and_seed(spark):
    split = rows(random_split(spark.range(500), ["id"]))
    assert rows(random_split(spark.range(900).repartition(3), ["id"]))[:500] == split
    assert rows(random_split(spark.range(500), ["id"], seed=1)) != split


def test_splits_and_folds_are_independent_with_expected_proportions(spark):
    assigned_df = random_folds(random_split(spark.range(0, 10**6, 10), ["id"]), ["id"])
    assert rows(assigned_df.groupBy("split", "fold").count()) == [
        (split, fold, pytest.approx(size, rel=0.05))
        for split, size in [("test", 5_000), ("train", 20_000)]
        for fold in range(4)
    ]


def test_keyed_split_is_reproducible_outside_spark(spark):
    def split_in_python(key):
        split_hash, fold_hash = (
            int(hashlib.md5(f"{prefix}{key}".encode()).hexdigest()[:8], 16)
            for prefix in ("42:", "fold:42:")
        )
        return (
            (key, "train", fold_hash % 4)
            if split_hash % 100 < 80
            else (key, "test", None)
        )

    assert rows(keyed_split(spark.range(-100, 100), "id")) == list(
        map(split_in_python, range(-100, 100))
    )
