"""Label validation and sampling of labelled documents for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from broadsheet.functions.sql import quoted
from broadsheet.sources.workspace import materialize_as_parquet


def get_valid_labels(labels: DataFrame, label: str, key: str) -> DataFrame:
    """Return one ``(id, label)`` per document labelled 0 or 1, dropping ids that have both."""
    return (
        labels.select(col(quoted(key)).alias("id"), col(quoted(label)).alias("label"))
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def uniform(column: str, seed: int) -> Column:
    """Hash the column value and seed to a deterministic, uniformly distributed number in [0, 1)."""
    return pmod(xxhash64(column, lit(seed)), lit(2**52)) / 2**52


def sample_rows(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` rows using a seeded hash of ``id``.

    Rows are counted and prefiltered, so the task that applies the final limit receives about
    ``2 * max_rows`` rows regardless of the number of partitions.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    prefiltered = df.filter(uniform("id", seed) < fraction)
    return prefiltered.orderBy(uniform("id", seed), *df.columns).limit(max_rows)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    key: str,
    text: str,
    seed: int,
) -> DataFrame:
    """Sample at most ``max_rows`` labelled documents by seeded hash, as ``(id, label, text)``.

    Ids are sampled first and then broadcast, so only the selected texts are shuffled. Duplicate
    ids resolve to the maximum text value.
    """
    texts = docs.select(col(quoted(key)).alias("id"), col(quoted(text)).alias("text"))
    matched_labels = get_valid_labels(labels, label, key).join(
        texts.select("id"), "id", "left_semi"
    )
    return (
        texts.join(broadcast(sample_rows(matched_labels, max_rows, seed)), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )


def sample_distinct_docs(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    key: str,
    text: str,
    seed: int,
) -> DataFrame:
    """Sample like ``sample_labelled_docs``, keeping only the lowest id per text and label.

    Texts are deduplicated by hash before sampling, so duplicates do not count towards ``max_rows``.
    """
    texts = docs.select(col(quoted(key)).alias("id"), col(quoted(text)).alias("text"))
    deduped_labels = (
        get_valid_labels(labels, label, key)
        .join(texts.select("id", xxhash64("text").alias("hash")), "id")
        .groupBy("hash", "label")
        .agg(F.min("id").alias("id"))
        .drop("hash")
    )
    return sample_labelled_docs(
        texts,
        materialize_as_parquet(deduped_labels, "labels"),
        "label",
        max_rows,
        "id",
        "text",
        seed,
    )
