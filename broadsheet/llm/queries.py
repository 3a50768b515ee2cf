"""Predefined jobs over a corpus directory, each taking ``(spark, data_dir)``.

``documents.parquet`` has ``doc_id``, ``text``, ``lang`` and ``source``. ``labels.parquet`` has
0/1 ``quality`` and ``toxic`` labels for some documents. Jobs that train a model hold out a fixed
fold of the ids and flag it as ``held_out``, so accuracy can be evaluated from their output.
Tokenizer files are read from the directory in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from broadsheet.llm.languages import LanguageIdentifier
from broadsheet.llm.minhash import MinHashLSH
from broadsheet.llm.near_duplicates import near_duplicates
from broadsheet.llm.packing import pack_documents
from broadsheet.llm.quality_classifier import QualityClassifier
from broadsheet.llm.quality_rules import QualityRules
from broadsheet.llm.sentence_pieces import SentencePieceModel, round_trip
from broadsheet.llm.sharding import assign_shards
from broadsheet.llm.text_statistics import text_statistics
from broadsheet.llm.token_counts import PieceAutomaton, count_tokens
from broadsheet.llm.toxicity import ToxicityScorer
from broadsheet.sources.tables import repartition_for_parallelism
from broadsheet.sources.workspace import materialize_as_parquet

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 2
N_SHARDS = 16
GOOD_FROM, TOXIC_FROM = 0.7, 0.3
# Each pair is (number of folds, index of the held-out fold).
LABEL_FOLD, LANGUAGE_FOLD = (4, 2), (5, 0)


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning so that even a single small file uses all cores."""
    return repartition_for_parallelism(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~_is_held_out(*LABEL_FOLD)
    )


def _apply_threshold(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", _is_held_out(*LABEL_FOLD), "score", predicted)


def fit_quality(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a quality classifier on the corpus, excluding held-out labels."""
    return QualityClassifier.fit(
        read_documents(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityScorer:
    """Fit a toxicity scorer on the corpus, excluding held-out labels."""
    return ToxicityScorer.fit(
        read_documents(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's token ids and checksum."""
    texts_df = docs.select("doc_id", "text")
    chunks_df = pack_documents(texts_df, tokenizer_file(PACKING_TOKENIZER), END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, greedy WordPiece tokens and unknown words per document for token budgeting."""
    automaton = PieceAutomaton.from_sentencepiece(
        tokenizer_file(SENTENCEPIECE_MODEL_FILE)
    )
    counts_df = count_tokens(read_documents(spark, data_dir), automaton)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and isolation forest."""
    texts_df = read_documents(spark, data_dir).select("doc_id", "text")
    stats_df = materialize_as_parquet(
        text_statistics(texts_df).drop("text"), "statistics"
    )
    scored_df = QualityRules.fit(
        stats_df, _read_training_labels(spark, data_dir)
    ).apply(stats_df)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 80% similarity on two-word shingles."""
    return near_duplicates(read_documents(spark, data_dir), MinHashLSH(shingle_words=2))


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 16 shards, balanced by row count and stratified by source.

    ``size`` is the text length in bytes plus a separator. ``law`` is the balancing criterion.
    ``grown_shard``, a row's target when a shard is added, is always null because adding a shard
    recomputes all shard boundaries.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", "text"
    )
    return assign_shards(docs, N_SHARDS).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "source",
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests to verify both steps."""
    model = SentencePieceModel(tokenizer_file(SENTENCEPIECE_MODEL_FILE))
    return round_trip(read_documents(spark, data_dir), model).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicting 1 at 0.7 or above."""
    return _apply_threshold(
        fit_quality(spark, data_dir).score(read_documents(spark, data_dir)), GOOD_FROM
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within the packed 4,096-token sequences."""
    return pack_for_training(read_documents(spark, data_dir)).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, predicting 1 at 0.3 or above."""
    scored_df = fit_toxicity(spark, data_dir).score(read_documents(spark, data_dir))
    return _apply_threshold(scored_df, TOXIC_FROM)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on ``lang`` for 80% of the corpus."""
    docs = read_documents(spark, data_dir)
    identifier = LanguageIdentifier.fit(docs.filter(~_is_held_out(*LANGUAGE_FOLD)))
    predictions_df = identifier.identify(docs)
    return predictions_df.select(
        "doc_id", _is_held_out(*LANGUAGE_FOLD), "lang_pred", "score"
    )
