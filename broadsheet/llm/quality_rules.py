"""Quality filtering with two fixed base rules and an isolation forest on text statistics.

Random splits isolate an outlier in few steps, so a short mean path length indicates an anomaly
(Liu et al., "Isolation Forest", 2008). The forest is trained only on good documents, because a
common type of low-quality text would otherwise look normal. The rejection threshold is tuned on
both good and bad documents.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, floor, lit

from broadsheet.functions.sql import quoted
from broadsheet.llm.arrays import lists_to_matrix, to_struct_array
from broadsheet.llm.batches import with_computed_fields
from broadsheet.llm.labels import sample_rows, get_valid_labels
from broadsheet.llm.text_statistics import STATISTICS
from broadsheet.llm.trees import FlatForest, Split

BASE_RULES_FAILED = (
    "coalesce(n_words < 10 OR 100 * n_repeat_words > 20 * n_words, true)"
)
# Counts that are near zero in normal prose; each is divided by the word count to form a feature.
DEFECT_COLUMNS = (
    "n_symbols",
    "n_digits",
    "n_exclamations",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled_words",
    "n_upper_words",
    "n_letterless_words",
)
# Added to every word count so that one stray character does not make a short text an outlier.
SMOOTHING_WORDS = 20
MAX_DEPTH = 24
SCORE_BINS = 1000


def _defect_ratios(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[name] / (counts["n_words"] + SMOOTHING_WORDS)
            for name in DEFECT_COLUMNS
        ]
    )


def _extract_features(count_lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    columns = lists_to_matrix(count_lists, len(STATISTICS)).T
    return _defect_ratios(dict(zip(STATISTICS, columns, strict=True)))


def _statistics_array() -> Column:
    return array(*(coalesce(name, lit(0)).cast("long") for name in STATISTICS))


def expected_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    return sum(2 / i for i in range(2, n_rows + 1))


def _build_isolation_tree(
    samples: np.ndarray, bounds: np.ndarray, depth: int, rng: np.random.Generator
):
    """Build a random tree whose leaves store path lengths, estimated at the depth limit.

    ``bounds`` holds the lower and upper corners of the node's bounding box. Thresholds are drawn
    from the whole box, not just the sample range, so they also isolate defects unseen in training.
    """
    if len(samples) < 2 or depth == MAX_DEPTH:
        return depth + expected_path_length(len(samples))
    widths = bounds[1] - bounds[0]
    feature = rng.choice(len(widths), p=widths / widths.sum())
    threshold = rng.uniform(*bounds[:, feature])
    left_bounds = bounds.copy()
    right_bounds = bounds.copy()
    left_bounds[1, feature] = right_bounds[0, feature] = threshold
    right_mask = samples[:, feature] > threshold
    left = _build_isolation_tree(samples[~right_mask], left_bounds, depth + 1, rng)
    return Split(
        feature,
        threshold,
        left,
        _build_isolation_tree(samples[right_mask], right_bounds, depth + 1, rng),
    )


class IsolationForest:
    """Isolation trees over features in [0, 1], each built from its own random subsample."""

    def __init__(
        self, features: np.ndarray, n_trees: int, samples_per_tree: int, seed: int
    ):
        rng = np.random.default_rng(seed)
        sample_size = min(samples_per_tree, len(features))
        unit_cube = np.repeat([[0.0], [1.0]], features.shape[1], axis=1)
        self.trees = FlatForest(
            _build_isolation_tree(
                rng.choice(features, sample_size, replace=False), unit_cube, 0, rng
            )
            for _ in range(n_trees)
        )
        self.usual_path = (
            self.trees.total(features[:sample_size]).mean() / n_trees
            if sample_size > 1
            else 1.0
        )

    def anomaly(self, features: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]: about 0.5 for a typical row and near 1 for an outlier."""
        return 2.0 ** (
            -self.trees.total(features) / self.trees.n_trees / self.usual_path
        )


def min_error_threshold(good: np.ndarray, bad: np.ndarray) -> float:
    """Return the rejection threshold that minimizes errors, given good and bad score histograms.

    Ties are broken by taking the middle candidate. Returns infinity, which rejects nothing, if
    there are no bad rows or no threshold does better than keeping every row.
    """
    errors = good.sum() + np.concatenate(([0], np.cumsum(bad - good)))
    best_bins = np.flatnonzero(errors == errors.min())
    return (
        math.inf
        if errors[-1] == errors.min()
        else float(best_bins[len(best_bins) // 2]) / SCORE_BINS
    )


@dataclass(frozen=True)
class QualityRules:
    """A fitted isolation forest and the anomaly score threshold for rejecting documents."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        key_col: str = "doc_id",
        n_trees: int = 100,
        samples_per_tree: int = 256,
        seed: int = 0,
    ) -> "QualityRules":
        """Fit on the output of ``text_statistics``, which is scanned twice. Label 1 means good.

        The forest is trained on up to ``n_trees * samples_per_tree`` good rows that pass the base
        rules. The threshold is chosen from a score histogram of all labelled rows that pass them.
        """
        labelled_df = (
            stats_df.filter(f"NOT {BASE_RULES_FAILED}")
            .select(col(quoted(key_col)).alias("id"), *STATISTICS)
            .join(get_valid_labels(labels, label_col, key_col), "id")
        )
        sample_df = sample_rows(
            labelled_df.filter("label = 1"), n_trees * samples_per_tree, seed
        )
        counts = sample_df.select(_statistics_array()).toArrow()[0]
        forest = IsolationForest(
            _extract_features(counts), n_trees, samples_per_tree, seed
        )

        histogram = np.zeros((2, SCORE_BINS + 1), np.int64)
        scored_df = cls(forest, math.inf).apply(labelled_df)
        bin_counts_df = scored_df.groupBy(
            "label", floor(col("anomaly") * SCORE_BINS)
        ).count()
        for label, score_bin, n_rows in bin_counts_df.collect():
            histogram[label, score_bin] = n_rows
        return cls(forest, min_error_threshold(good=histogram[1], bad=histogram[0]))

    def apply(self, stats_df: DataFrame) -> DataFrame:
        """Add ``anomaly``, ``base_failed`` and ``kept`` to the output of ``text_statistics``.

        A text fails the base rules if it has fewer than 10 words (including null and empty texts)
        or more than 20% of its words are in repeated n-grams. The remaining texts are kept if
        their anomaly score is below the threshold.
        """

        def score_batch(counts: pa.Array) -> pa.StructArray:
            return to_struct_array(
                anomaly=self.forest.anomaly(_extract_features(counts))
            )

        return with_computed_fields(
            stats_df, _statistics_array(), score_batch, "anomaly double"
        ).withColumns(
            {
                "base_failed": expr(BASE_RULES_FAILED),
                "kept": ~expr(BASE_RULES_FAILED) & (col("anomaly") < self.threshold),
            }
        )
