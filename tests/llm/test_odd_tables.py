"""Test all operators and stages on nulls, duplicates, column name collisions and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

import corpus_pipeline
from broadsheet.llm import batches, queries
from broadsheet.llm.fingerprints import order_minhash
from broadsheet.llm.languages import LanguageIdentifier
from broadsheet.llm.near_duplicates import near_duplicates
from broadsheet.llm.packing import pack_documents
from broadsheet.llm.quality_classifier import QualityClassifier
from broadsheet.llm.quality_rules import QualityRules
from broadsheet.llm.sentence_pieces import SentencePieceModel, round_trip
from broadsheet.llm.sharding import assign_shards
from broadsheet.llm.text_statistics import text_statistics
from broadsheet.llm.token_counts import PieceAutomaton, count_tokens
from broadsheet.llm.toxicity import ToxicityScorer
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import rows

# Column names that the operators use for outputs and intermediate results.
OUTPUT_COLUMN_NAMES = (
    "n_words Score fingerprint kept shard ids start offset weight lang_pred".split()
)
INTERNAL_COLUMN_NAMES = (
    "id row draw place pool label group turn dealt symbols items document a.b".split()
)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, "word"),
    (4, "word"),
    (None, "no id"),
    (None, None),
]


def apply_rules(docs, labels):
    statistics = text_statistics(docs)
    return QualityRules.fit(statistics, labels).apply(statistics)


def pack_first_pieces(docs, labels):
    tokenizer_path = queries.tokenizer_file(queries.PACKING_TOKENIZER)
    return pack_documents(docs, tokenizer_path, end_id=2).filter("start = 0")


def piece_model():
    return queries.tokenizer_file(queries.SENTENCEPIECE_MODEL_FILE)


OPERATORS = {
    "near_duplicates": lambda docs, _: near_duplicates(docs),
    "token_counts": lambda docs, _: count_tokens(
        docs, PieceAutomaton(["w"], ["o", "rd"])
    ),
    "fingerprints": lambda docs, _: order_minhash(docs),
    "quality_rules": apply_rules,
    "shards": lambda docs, _: assign_shards(docs, 3),
    "sentence_pieces": lambda docs, _: round_trip(
        docs, SentencePieceModel(piece_model())
    ),
    "quality_classifier": lambda docs, labels: QualityClassifier.fit(
        docs, labels
    ).score(docs),
    "packing": pack_first_pieces,
    "toxicity": lambda docs, labels: ToxicityScorer.fit(docs, labels).score(docs),
    "languages": lambda docs, _: LanguageIdentifier.fit(docs).identify(docs),
}


@pytest.fixture(scope="module")
def odd_docs(frame):
    extra_columns = OUTPUT_COLUMN_NAMES + INTERNAL_COLUMN_NAMES
    schema = ", ".join(
        f"`{name}` string" for name in ["text", "lang", "source", *extra_columns]
    )
    data = [
        (i, text, text and "en", text and "web", *extra_columns) for i, text in ROWS
    ]
    return frame(data, f"doc_id long, {schema}")


@pytest.fixture(scope="module")
def outcomes(spark, frame, odd_docs, corpus):
    """Run each operator and stage concurrently on edge-case and empty inputs, yielding futures."""
    label_rows = [(i, int(i > 3), int(i == 6)) for i in range(20)] + [
        (None, 1, 1),
        (4, None, None),
    ]
    labels = frame(label_rows, "doc_id long, quality int, toxic int")
    stages = {
        f"stage {name}": lambda docs, _, stage=stage: stage(spark, docs, corpus)
        for name, stage in corpus_pipeline.STAGES
    }

    def run_step(step, docs):
        return step(docs, labels).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: [
                pool.submit(run_step, step, docs)
                for docs in (odd_docs, odd_docs.limit(0))
            ]
            for name, step in (stages | OPERATORS).items()
        }


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_filter_stage_returns_unmodified_rows(outcomes, odd_docs, name):
    result, empty_result = (future.result() for future in outcomes[f"stage {name}"])
    input_rows = odd_docs.toArrow().to_pylist()
    assert result.num_rows > 0
    assert all(row in input_rows for row in result.to_pylist())
    assert (empty_result.num_rows, empty_result.column_names) == (0, odd_docs.columns)


def test_packing_stage_includes_every_row(outcomes):
    result, empty_result = (future.result() for future in outcomes["stage packing"])
    packed_doc_ids = [row["doc_id"] for row in result.to_pylist() if row["start"] == 0]
    assert Counter(packed_doc_ids) == Counter(i for i, _ in ROWS)
    assert empty_result.num_rows == 0


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # The input is deliberately invalid UTF-8.
    docs = spark.sql("SELECT string(X'61FF2062') AS text")
    assert rows(text_statistics(docs).select("n_words", "word_chars")) == [(2, 3)]


def test_slices_respect_size_limits_and_cover_all_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    monkeypatch.setattr(batches, "SLICE_ROWS", 3)
    texts = pa.array(["12345", "12345", "1", "a text beyond the bound", "", "", "", ""])
    assert [len(part) for part in batches.iter_slices(texts)] == [2, 1, 1, 3, 1]
