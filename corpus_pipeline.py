"""Turn raw documents into training sequences: quality and toxicity filters, near-dedup, packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory whose labelled
documents train the classifiers. Every stage but the last filters rows and preserves the input
schema. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from broadsheet.functions.sql import quoted
from broadsheet.llm import queries
from broadsheet.llm.near_duplicates import drop_near_duplicates
from broadsheet.sources.workspace import materialize_as_parquet


def _nest_documents(docs: DataFrame) -> DataFrame:
    """Select the text plus the full row as a struct, so scoring cannot overwrite input columns."""
    return docs.select("text", struct(*map(quoted, docs.columns)).alias("document"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier predicts to be good."""
    scored_df = queries.fit_quality(spark, sf_dir).score(_nest_documents(docs))
    return scored_df.filter(col("score") >= queries.GOOD_FROM).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the abuse grammar predicts to be toxic."""
    scored_df = queries.fit_toxicity(spark, sf_dir).score(_nest_documents(docs))
    return scored_df.filter(col("score") < queries.TOXIC_FROM).select("document.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by 80% five-word shingle overlap."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence."""
    return queries.pack_for_training(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet in the shared directory."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
