"""Incrementally maintained label counts and ranks for a changing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from broadsheet.functions.sql import quoted
from broadsheet.operators.reshape import melt, with_column_names
from broadsheet.operators.vocabulary import rank_labels
from broadsheet.sources.files import generate_unique_name
from broadsheet.stores.keyed import KeyedTable

_SCHEMA = "column_name string, label string, n bigint, idx bigint"


class LabelCounts:
    """Counts the labels in ``columns`` over the latest row for each ``key``.

    Each key's labels are also stored. A batch increments the counts for its upserted rows and
    decrements them for the rows they replace. Rows and counts are committed atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str],
        key: Sequence[str],
        order: Sequence[str],
    ):
        self.columns = list(columns)
        self._rows = KeyedTable(spark, path, key, order)

    def read(self) -> DataFrame:
        """Return the stored ``column_name, label, n, idx`` rows, ranked by ascending frequency."""
        journal = self._rows.journal
        return journal.spark.read.schema(_SCHEMA).parquet(
            journal.path(journal.state["counts"])
        )

    def merge(self, batch: DataFrame, unique: bool = False) -> None:
        """Upsert a batch and update the counts; see ``KeyedTable.upsert``."""
        table = self._rows
        projected = batch.selectExpr(
            *map(quoted, [*table.key, *table.order, *self.columns])
        )
        staged = table.stage(projected, unique)
        if staged is None:
            return
        deltas = staged.added.selectExpr("*", "1L AS n").union(
            staged.replaced.selectExpr("*", "-1L AS n")
        )
        partials = with_column_names(
            melt(deltas, self.columns, keep=["n"]), self.columns
        )
        if table.is_loaded:
            partials = partials.unionByName(self.read().drop("idx"))
        counts = (
            partials.groupBy("column_name", "label")
            .agg(expr("sum(n) AS n"))
            .filter("n > 0")
        )
        folder = generate_unique_name("counts")
        rank_labels(counts).write.parquet(table.journal.path(folder))
        table.commit(staged, counts=folder)
