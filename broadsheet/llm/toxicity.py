"""Toxicity scoring based on the clauses matched by the abuse grammar.

Two things are learned from labelled documents: which words and stems are insults, in any language,
and how to calibrate a text's total clause weight into a probability.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    explode,
    expr,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    substring,
    translate,
    when,
)

from broadsheet.llm.abuse_grammar import (
    SUFFIX_WILDCARD,
    ENGLISH_WORD_LISTS,
    WORD_PATTERN,
    Lexicon,
    find_abusive_clauses,
)
from broadsheet.llm.arrays import to_struct_array
from broadsheet.llm.batches import sanitize_text, with_computed_fields
from broadsheet.llm.boosting import sigmoid
from broadsheet.llm.labels import sample_distinct_docs
from broadsheet.sources.tables import create_literal_table
from broadsheet.sources.workspace import materialize_as_parquet

FIELDS = "clauses array<struct<start: int, end: int, weight: double>>, weight double, score double"
CLAUSES = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "weight": pa.float64()})
)

SHORTEST_STEM, LONGEST_STEM = 4, 9
# Maximum patterns held in memory at once. Affects the number of passes, not the result.
SHORTLIST = 2000
# Insult hits needed to cover a toxic document. A new pattern's gain must also exceed this.
ENOUGH_HITS = 2
# Prior coefficients: an isolated insult scores 0.23 and a targeted one scores 0.82.
PRIOR = (-4.0, 4.0, 0.0)
PRIOR_STRENGTH = 0.5


def _word_set() -> Column:
    lowered = translate(lower(sanitize_text("text")), "’", "'")
    return array_distinct(regexp_extract_all(lowered, lit(WORD_PATTERN), 0))


def _explode_distinct_words(sample: DataFrame) -> DataFrame:
    return sample.select("id", "label", explode(_word_set()).alias("word"))


def find_harmless_words(sample: DataFrame, insults: Sequence[str]) -> set[str]:
    """Return insults that are common in clean documents and under twice as frequent in toxic ones.

    An insult in one language may be an everyday word in another.
    """
    label_counts = Counter(dict(sample.groupBy("label").count().collect()))
    by_word = (
        _explode_distinct_words(sample)
        .filter(col("word").isin(*insults))
        .groupBy("word")
    )
    word_counts = by_word.agg(F.sum("label"), F.sum(1 - col("label"))).collect()
    return {
        word
        for word, n_toxic, n_clean in word_counts
        if n_clean > ENOUGH_HITS
        and n_toxic * label_counts[0] < 2 * n_clean * label_counts[1]
    }


def _word_patterns(word: Column) -> Column:
    """Return an array of the word and its stems, with null where the word is too short."""
    stems = (
        when(F.length(word) > n, concat(substring(word, 1, n), lit(SUFFIX_WILDCARD)))
        for n in range(SHORTEST_STEM, LONGEST_STEM + 1)
    )
    return array(word, *stems)


def _find_candidate_patterns(sample: DataFrame) -> DataFrame:
    """Return the words and stems with clearly more hits in toxic documents than in clean ones."""
    return (
        _explode_distinct_words(sample)
        .groupBy("word")
        .agg(
            expr("sum(2 * label - 1) AS surplus"), expr("sum(1 - label) AS false_hits")
        )
        .withColumn("pattern", explode(_word_patterns(col("word"))))
        .filter("pattern IS NOT NULL")
        .groupBy("pattern")
        .agg(F.sum("surplus").alias("surplus"), F.sum("false_hits").alias("false_hits"))
        .filter(f"surplus > {ENOUGH_HITS}")
    )


def _count_uncovered_hits(
    sample: DataFrame, patterns: DataFrame, learned: Sequence[str]
) -> DataFrame:
    """Count each pattern's ``hits`` per toxic document that is not yet covered (``wanted > 0``).

    A hit is a distinct word that matches the pattern and none of the already learned patterns.
    """

    def is_unmatched(word: Column) -> Column:
        return ~exists(_word_patterns(word), lambda p: p.isNotNull() & p.isin(*learned))

    return (
        sample.filter("label = 1")
        .select("id", _word_set().alias("words"))
        .withColumn("new", F.filter("words", is_unmatched) if learned else col("words"))
        .withColumn("wanted", ENOUGH_HITS - (size("words") - size("new")))
        .select(
            "id", "wanted", explode(when(col("wanted") > 0, col("new"))).alias("word")
        )
        .select("id", "wanted", explode(_word_patterns(col("word"))).alias("pattern"))
        .join(patterns, "pattern", "left_semi")
        .groupBy("id", "wanted", "pattern")
        .agg(count("*").cast("int").alias("hits"))
    )


def _shortlist_candidates(
    sample: DataFrame, candidates: DataFrame, learned: Sequence[str]
) -> list[Row]:
    """Collect the top candidates by current gain, best first, as rows that compare by rank.

    Among patterns with the same hits, prefer the most specific: a whole word, then the longest stem.
    """
    ranked = (
        _count_uncovered_hits(sample, candidates, learned)
        .groupBy("pattern")
        .agg(F.sum(least("hits", "wanted")).alias("explained"))
        .join(candidates, "pattern")
        .select(
            (col("explained") - col("false_hits") / ENOUGH_HITS).alias("gain"),
            "surplus",
            (~col("pattern").endswith(SUFFIX_WILDCARD)).alias("whole"),
            F.length("pattern").alias("length"),
            "pattern",
            "false_hits",
        )
        .filter(f"gain > {ENOUGH_HITS}")
    )
    return ranked.orderBy(*map(desc, ranked.columns)).limit(SHORTLIST).collect()


def _collect_shortlist_hits(
    sample: DataFrame, patterns: Sequence[str], learned: Sequence[str]
) -> pa.Table:
    """Collect each uncovered document's hits still ``wanted`` and ``found`` per pattern index."""
    rows = ({"pattern": pattern, "number": i} for i, pattern in enumerate(patterns))
    pattern_lookup = broadcast(
        create_literal_table(sample.sparkSession, rows, "pattern string, number int")
    )
    return (
        _count_uncovered_hits(sample, pattern_lookup, learned)
        .join(pattern_lookup, "pattern")
        .groupBy("id", "wanted")
        .agg(collect_list(struct("number", "hits")).alias("found"))
        .toArrow()
    )


def _subsumes(general: str, specific: str) -> bool:
    """Return whether every word that matches ``specific`` also matches ``general``."""
    return general == specific or (
        general.endswith(SUFFIX_WILDCARD) and specific[:-1].startswith(general[:-1])
    )


def _select_patterns_greedily(
    shortlist: Sequence[Row], hits_table: pa.Table
) -> list[str]:
    """Greedily select from the shortlist for as long as no pattern outside it could rank higher.

    Gains never increase, so patterns outside a full shortlist stay below its last initial rank.
    """
    patterns = [row.pattern for row in shortlist]
    false_hits = np.array([row.false_hits for row in shortlist])
    hits_by_doc = hits_table["found"].combine_chunks()
    doc_idx = pc.list_parent_indices(hits_by_doc).to_numpy()
    pattern_idx, hits = (field.to_numpy() for field in hits_by_doc.flatten().flatten())

    hits_needed = hits_table["wanted"].to_numpy()
    selected = []
    while True:
        gains = np.bincount(
            pattern_idx, np.minimum(hits, hits_needed[doc_idx]), len(patterns)
        )
        gains -= false_hits / ENOUGH_HITS
        tied = np.flatnonzero(gains == gains.max())
        rank, best = max(((gains[i], *shortlist[i][1:]), i) for i in tied)
        if gains[best] <= ENOUGH_HITS or (
            len(shortlist) == SHORTLIST and rank < shortlist[-1]
        ):
            return selected
        selected.append(patterns[best])
        # Subtract the newly covered words from overlapping patterns to avoid double counting.
        covered_hits = np.bincount(
            doc_idx, hits * (pattern_idx == best), len(hits_needed)
        )
        overlap = [
            _subsumes(p, selected[-1]) or _subsumes(selected[-1], p) for p in patterns
        ]
        hits = np.maximum(
            hits - covered_hits[doc_idx] * np.array(overlap)[pattern_idx], 0
        )
        hits_needed = np.maximum(hits_needed - covered_hits, 0)


def learn_insults(sample: DataFrame) -> list[str]:
    """Learn words and stems that cover the toxic rows of a bounded ``(id, label, text)`` sample.

    Patterns are selected greedily by marginal coverage, minus a penalty for hits in clean
    documents. This avoids learning harmless words that merely co-occur with insults.
    Each pass re-ranks all candidates on the uncovered documents, until none has enough gain.
    """
    candidates = materialize_as_parquet(
        _find_candidate_patterns(sample), "insult-candidates"
    )
    learned = []
    while shortlist := _shortlist_candidates(sample, candidates, learned):
        hits_table = _collect_shortlist_hits(
            sample, [row.pattern for row in shortlist], learned
        )
        learned += _select_patterns_greedily(shortlist, hits_table)
        if len(shortlist) < SHORTLIST:
            break
    return learned


def _evidence_features(weights: np.ndarray, baseline_weights: np.ndarray) -> np.ndarray:
    """Build features from each text's clause weight and the clean-text baseline for its length."""
    return np.column_stack(
        [np.ones(len(weights)), np.log1p(weights), np.log1p(baseline_weights)]
    )


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression regularized towards ``PRIOR``, using damped Newton steps."""
    coefficients = np.array(PRIOR)
    for _ in range(100):
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (labels - predicted) - PRIOR_STRENGTH * (
            coefficients - PRIOR
        )
        hessian = (features.T * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + PRIOR_STRENGTH * np.eye(len(PRIOR)), gradient)
        coefficients += step / (1 + np.abs(step).max())
    return tuple(coefficients.tolist())


@dataclass(frozen=True)
class ToxicityScorer:
    """Toxicity model made of a grammar lexicon and calibration coefficients. Defaults to English.

    ``chance_rate`` is the baseline clause weight per character in clean documents.
    """

    lexicon: Lexicon = Lexicon()
    coefficients: tuple[float, ...] = PRIOR
    chance_rate: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        key: str = "doc_id",
        text: str = "text",
        max_rows: int = 10_000,
        words: Mapping[str, str] = ENGLISH_WORD_LISTS,
        seed: int = 0,
    ) -> "ToxicityScorer":
        """Adapt the insults in ``words`` and calibrate on at most ``max_rows`` labelled documents.

        Null and conflicting labels are ignored, and rows are deduplicated by text and label.
        If there are no labels, the word lists and prior coefficients are left unchanged.
        """
        sample = materialize_as_parquet(
            sample_distinct_docs(docs, labels, label, max_rows, key, text, seed),
            "sample",
        )
        insults = words["insult"].split()
        confirmed = sorted(set(insults) - find_harmless_words(sample, insults))
        lexicon = Lexicon(
            {**words, "insult": " ".join(confirmed)}, learn_insults(sample)
        )
        length = F.length(sanitize_text("text")).alias("n_chars")
        scored = cls(lexicon).score(sample).select("id", "label", "weight", length)
        table = scored.toArrow().sort_by("id")
        _, toxic, weights, n_chars = (column.to_numpy() for column in table.columns)
        rate = float(weights[toxic == 0].sum() / max(n_chars[toxic == 0].sum(), 1))
        return cls(
            lexicon,
            _calibrate(_evidence_features(weights, rate * n_chars), toxic),
            rate,
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add the matched ``clauses`` of each full text, their total ``weight``, and ``score``.

        A clause spans ``[start, end)`` in zero-based code points. Null and empty texts have no
        clauses and score like any short text without matches. No shuffle is required.
        """

        def score_batch(texts: pa.Array) -> pa.StructArray:
            clauses = find_abusive_clauses(texts, self.lexicon)
            weights = np.array(
                [sum(weight for *_, weight in matches) for matches in clauses], float
            )
            features = _evidence_features(
                weights, self.chance_rate * pc.utf8_length(texts).to_numpy()
            )
            scores = sigmoid((features * self.coefficients).sum(axis=1))
            return to_struct_array(
                clauses=pa.array(clauses, CLAUSES), weight=weights, score=scores
            )

        return with_computed_fields(docs, sanitize_text(text), score_batch, FIELDS)
