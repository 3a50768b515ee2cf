"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs) over hashed byte
n-grams. The SVM for two related languages is trained on those two alone, so all its weights go to
the features that distinguish them. Each SVM is trained in its own task.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    row_number,
    when,
    xxhash64,
)

from broadsheet.functions.sql import quoted
from broadsheet.llm.arrays import lists_to_matrix, matrix_to_lists, to_struct_array
from broadsheet.llm.batches import sanitize_text, with_computed_fields
from broadsheet.llm.boosting import sigmoid
from broadsheet.llm.labels import uniform
from broadsheet.sources.package import distribute_package
from broadsheet.sources.tables import create_literal_table
from broadsheet.sources.workspace import materialize_as_parquet

# ISO 639-1 codes by family. Unlisted languages are grouped into one additional family.
LANGUAGE_FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-iranian": "bn fa gu hi ku mr ne pa ps ur",
    "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
    "austronesian": "id jv ms su tl",
}
UNDETERMINED = "und"
MAX_LANGUAGES = 128

HASH_BITS = 13
# The extra feature is a constant that provides each SVM's intercept.
N_FEATURES = 2**HASH_BITS + 1
INTERCEPT = 0.1
NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Training data is augmented with excerpts of these word counts to improve accuracy on short texts.
EXCERPT_WORDS = (2, 5, 12)

SparseVector = tuple[np.ndarray, np.ndarray]


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()


def ngram_vector(text: bytes) -> SparseVector:
    """Return hashed 1- to 4-byte n-gram indices and the square roots of their relative counts."""
    padded = b" " + b" ".join(text.translate(LETTER_TRANSLATION_TABLE).split()) + b"   "
    windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=1).copy()
    counts = np.zeros(N_FEATURES, np.int64)
    for start in range(0, len(windows), 2**16):
        hashes = (windows[start : start + 2**16] & NGRAM_MASKS) * np.uint32(0x9E3779B1)
        counts += np.bincount(
            (hashes >> (32 - HASH_BITS)).ravel(), minlength=N_FEATURES
        )
    counts[-1] = 1
    indices = np.flatnonzero(counts > 0)
    values = np.sqrt(
        counts[indices] / (len(NGRAM_MASKS) * len(windows)), dtype=np.float32
    )
    values[-1] = INTERCEPT
    return indices, values


def fit_svm(
    vectors: Sequence[SparseVector],
    labels: Sequence[int],
    cost: float = 1.0,
    epochs: int = 20,
) -> np.ndarray:
    """Fit a linear SVM with hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(N_FEATURES, np.float32)
    duals = [0.0] * len(vectors)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_step = 0.0
        for i in rng.permutation(len(vectors)).tolist():
            indices, values = vectors[i]
            neg_gradient = 1 - labels[i] * float(weights[indices] @ values)
            step = min(
                max(neg_gradient / (1 + INTERCEPT**2), -duals[i]), cost - duals[i]
            )
            if step:
                duals[i] += step
                weights[indices] += step * labels[i] * values
                max_step = max(max_step, abs(step))
        if max_step < 0.05:
            break
    return weights


def _train_pairwise_svm(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("draw", "ascending"), ("sign", "ascending")])
    rng = np.random.default_rng(0)
    vectors = []
    labels = []
    for text, label in zip(
        _to_lowercase_bytes(rows["text"]), rows["sign"].to_pylist(), strict=True
    ):
        words = text.split()
        starts = {
            n: rng.integers(len(words) - n) for n in EXCERPT_WORDS if n < len(words)
        }
        examples = [
            text,
            *(b" ".join(words[start : start + n]) for n, start in starts.items()),
        ]
        vectors += map(ngram_vector, examples)
        labels += [label] * len(examples)
    weights = matrix_to_lists(fit_svm(vectors, labels)[None])
    return pa.table(
        {"vote": rows["vote"][:1], "pair": rows["pair"][:1], "weights": weights}
    )


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Linear SVMs with one weight row per class pair. A positive margin favours the first class."""

    n_classes: int
    weights: np.ndarray

    def decide(self, vectors: Sequence[SparseVector]) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and a confidence based on its smallest margin."""
        margins = np.array(
            [self.weights.take(indices, 1) @ values for indices, values in vectors]
        )
        votes = np.zeros((self.n_classes, len(vectors)))
        min_margins = np.full(votes.shape, np.inf)
        for pair, margin in zip(
            combinations(range(self.n_classes), 2), margins.T, strict=True
        ):
            for class_id, class_margin in zip(pair, (margin, -margin), strict=True):
                votes[class_id] += class_margin > 0
                min_margins[class_id] = np.minimum(min_margins[class_id], class_margin)
        confidence = sigmoid(4 * min_margins)
        predictions = (votes + confidence / 2).argmax(axis=0)
        return predictions, confidence[predictions, np.arange(len(vectors))]


def _sample_per_language(
    docs: DataFrame, lang: str, text: str, per_language: int, seed: int
) -> DataFrame:
    """Sample at most ``per_language`` distinct texts per language, numbered from 1 in ``turn``."""
    lang_col = col(quoted(lang)).cast("string").alias("lang")
    labelled = docs.select(lang_col, sanitize_text(text).alias("text")).filter(
        "lang IS NOT NULL"
    )
    has_letters = col("text").rlike(r"\p{L}")
    n_texts = count_distinct(when(has_letters, xxhash64("text")))
    lang_counts = (
        labelled.groupBy("lang").agg(n_texts).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang} holds more than {MAX_LANGUAGES} languages")
    # Prefilter by hash so each window partition has about 2 * per_language rows at any input size.
    rate_rows = (
        {"lang": name, "rate": 2 * per_language / n} for name, n in lang_counts if n
    )
    rates = create_literal_table(
        docs.sparkSession, rate_rows, "lang string, rate double"
    )
    return (
        labelled.join(broadcast(rates), "lang")
        .withColumn("draw", uniform("text", seed))
        .filter((col("draw") < col("rate")) & has_letters)
        .distinct()
        .withColumn(
            "turn",
            row_number().over(Window.partitionBy("lang").orderBy("draw", "text")),
        )
        .filter(col("turn") <= per_language)
    )


def _train_classifiers(
    sample: DataFrame, class_lists: list[list[list[str]]], per_class: int
) -> list[OneVsOneClassifier]:
    """Train one classifier per class list, all in parallel. Each class is a list of languages."""
    assignments = [
        {
            "vote": classifier_id,
            "pair": pair_id,
            "sign": label,
            "lang": name,
            "quota": -(-per_class // len(languages)),
        }
        for classifier_id, classes in enumerate(class_lists)
        for pair_id, class_pair in enumerate(combinations(classes, 2))
        for label, languages in zip((1, -1), class_pair, strict=True)
        for name in languages
    ]
    schema = "vote int, pair int, sign int, lang string, quota int"
    distribute_package(sample.sparkSession)
    svms = (
        sample.join(
            broadcast(create_literal_table(sample.sparkSession, assignments, schema)),
            "lang",
        )
        .filter("turn <= quota")
        .groupBy("vote", "pair")
        .applyInArrow(_train_pairwise_svm, "vote int, pair int, weights array<float>")
        .toArrow()
        .sort_by("pair")
    )
    weights = lists_to_matrix(svms["weights"], N_FEATURES)
    classifier_ids = svms["vote"].to_numpy()
    return [
        OneVsOneClassifier(len(classes), weights[classifier_ids == i])
        for i, classes in enumerate(class_lists)
    ]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Hierarchical model with a family classifier and one language classifier per family."""

    languages: list[list[str]]
    family_vote: OneVsOneClassifier
    language_votes: list[OneVsOneClassifier]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        lang: str = "lang",
        text: str = "text",
        families: Mapping[str, str] = LANGUAGE_FAMILIES,
        per_language: int = 1000,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Train on at most ``per_language`` texts per language, sampled by seeded hash.

        Rows with a null language or no letters are ignored, and texts are deduplicated. Raises
        ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
        """
        sample = materialize_as_parquet(
            _sample_per_language(docs, lang, text, per_language, seed),
            "language-sample",
        )
        family_by_language = {
            name: family for family, names in families.items() for name in names.split()
        }
        languages_by_family = defaultdict(list)
        for (name,) in sorted(sample.select("lang").distinct().collect()):
            languages_by_family[family_by_language.get(name)].append(name)
        languages = list(languages_by_family.values())
        language_classes = [[[name] for name in family] for family in languages]
        family_classifier, *language_classifiers = _train_classifiers(
            sample, [languages, *language_classes], per_language
        )
        return cls(languages, family_classifier, language_classifiers)

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        names = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and len(valid_indices):
            vectors = list(
                map(ngram_vector, _to_lowercase_bytes(texts.take(valid_indices)))
            )
            families, scores[valid_indices] = self.family_vote.decide(vectors)
            for family in np.unique(families):
                rows = np.flatnonzero(families == family)
                predictions, confidence = self.language_votes[family].decide(
                    [vectors[i] for i in rows]
                )
                names[valid_indices[rows]] = np.array(self.languages[family], object)[
                    predictions
                ]
                scores[valid_indices[rows]] *= confidence
        return to_struct_array(lang_pred=pa.array(names, pa.string()), score=scores)

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, predicted from the full text, and a confidence ``score`` from 0 to 1.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the
        model has no languages. Tied votes are broken by the larger margin. Requires no shuffle.
        """
        return with_computed_fields(
            docs, sanitize_text(text), self._predict, "lang_pred string, score double"
        )
