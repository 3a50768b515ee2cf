"""An append-only vocabulary with stable label indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from broadsheet.functions.sql import typed_literal
from broadsheet.operators.profiling import value_counts
from broadsheet.operators.vocabulary import (
    join_on_label,
    filter_vocabulary,
    rank_labels,
)
from broadsheet.sources.files import generate_unique_name
from broadsheet.sources.journal import Journal
from broadsheet.sources.tables import write_table
from broadsheet.table import Table

_SCHEMA = "column_name string, label string, idx bigint, added_in int"


class StoredVocabulary:
    """Stores ``column_name, label, idx`` and ``added_in``, the version that added the label.

    Labels in the initial vocabulary have ``added_in`` 0.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.journal = Journal(spark, path)

    @classmethod
    def create(cls, vocabulary: DataFrame, path: str) -> "StoredVocabulary":
        """Store a new vocabulary. Fails if the path already contains one."""
        store = cls(vocabulary.sparkSession, path)
        if store.journal.state:
            raise FileExistsError(f"{path} already holds a vocabulary")
        store._append(vocabulary)
        return store

    def read(self) -> DataFrame:
        """Return the full vocabulary."""
        paths = map(self.journal.path, self.journal.state["parts"])
        return self.journal.spark.read.schema(_SCHEMA).parquet(*paths)

    def merge(self, table: Table, null_as_empty: bool = True) -> None:
        """Append the table's unseen labels for columns that are already in the vocabulary.

        Only new labels are written, indexed by ascending frequency after the column's last index.
        """
        existing = filter_vocabulary(self.read(), table.columns)
        offsets = dict(
            existing.groupBy("column_name").agg(expr("max(idx) + 1")).collect()
        )
        counts = value_counts(table, list(offsets), null_as_empty=null_as_empty)
        unseen = join_on_label(counts, existing, "left_anti")
        index_expr = (
            f"idx + {typed_literal(offsets, 'map<string, bigint>')}[column_name]"
        )
        self._append(rank_labels(unseen).withColumn("idx", expr(index_expr)))

    def _append(self, labels: DataFrame) -> None:
        parts = self.journal.state.get("parts", [])
        folder = generate_unique_name("labels")
        rows = labels.selectExpr(
            "column_name", "label", "bigint(idx) AS idx", f"{len(parts)} AS added_in"
        )
        written = write_table(rows, self.journal.path(folder))
        if not parts or not written.isEmpty():
            self.journal.record(parts=[*parts, folder])
