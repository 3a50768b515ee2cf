"""Quality classifier using histogram-based gradient-boosted trees on text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from broadsheet.llm.arrays import lists_to_matrix, matrix_to_lists, to_struct_array
from broadsheet.llm.batches import sanitize_text, with_computed_fields
from broadsheet.llm.boosting import Boosting, sigmoid
from broadsheet.llm.labels import sample_labelled_docs
from broadsheet.llm.text_statistics import STATISTICS, measure
from broadsheet.llm.trees import FlatForest


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return each text's log word count and its other statistics normalized by word count."""
    counts = measure(texts)
    n_words = counts.pop("n_words")
    ratios = [count / np.maximum(n_words, 1) for count in counts.values()]
    return np.column_stack([np.log1p(n_words), *ratios])


@dataclass(frozen=True)
class QualityClassifier:
    """Tree ensemble that predicts the log-odds that a text is high quality."""

    trees: FlatForest

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        key_col: str = "doc_id",
        text_col: str = "text",
        max_rows: int = 20_000,
        boosting: Boosting = Boosting(),
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on up to ``max_rows`` labelled documents, collecting their features but not text.

        Null and conflicting labels are ignored. If there are no labels, every score is 0.5.
        """
        sample_df = sample_labelled_docs(
            docs, labels, label_col, max_rows, key_col, text_col, seed
        )

        def featurize_batch(texts: pa.Array) -> pa.StructArray:
            return to_struct_array(features=matrix_to_lists(_extract_features(texts)))

        features_df = with_computed_fields(
            sample_df, sanitize_text("text"), featurize_batch, "features array<double>"
        )
        table = features_df.drop("text").toArrow().sort_by("id")
        features = lists_to_matrix(table["features"], len(STATISTICS))
        return cls(boosting.fit(features, table["label"].to_numpy(), seed))

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1 given the full text, without a shuffle.

        Null and blank texts get the same score, since all their statistics are 0.
        """

        def predict_batch(texts: pa.Array) -> pa.StructArray:
            return to_struct_array(
                score=sigmoid(self.trees.total(_extract_features(texts)))
            )

        return with_computed_fields(
            docs, sanitize_text(text_col), predict_batch, "score double"
        )
