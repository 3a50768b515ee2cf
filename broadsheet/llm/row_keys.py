"""Helpers for uniquely identifying rows that have duplicate keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from broadsheet.functions.sql import quoted
from broadsheet.sources.files import generate_unique_name
from broadsheet.sources.workspace import materialize_as_parquet


def has_duplicate_keys(docs: DataFrame, key_col: str) -> bool:
    """Return whether any key, including null, occurs more than once. Reads only the key column."""
    key_counts_df = (
        docs.select(col(quoted(key_col)).alias("key")).groupBy("key").count()
    )
    return not key_counts_df.filter("count > 1").isEmpty()


def with_tiebreaker(docs: DataFrame, key_col: str) -> tuple[DataFrame, str]:
    """Add a tiebreaker column and return the DataFrame and the generated column name.

    The key and tiebreaker together uniquely identify a row. If the keys are already unique, which
    is checked by scanning only the key column, the tiebreaker is constant. Otherwise rows get
    unique ids and are materialized, which avoids skew however many rows share a key.
    """
    tiebreaker_col = generate_unique_name("tiebreak")
    if not has_duplicate_keys(docs, key_col):
        return docs.withColumn(tiebreaker_col, lit(0)), tiebreaker_col
    return (
        materialize_as_parquet(
            docs.withColumn(tiebreaker_col, monotonically_increasing_id()), "numbered"
        ),
        tiebreaker_col,
    )
