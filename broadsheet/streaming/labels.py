"""Streaming jobs that monitor the labels in incoming rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from broadsheet.functions.sql import quoted
from broadsheet.operators.indexing import LabelIndexer
from broadsheet.operators.profiling import DISTINCT_CAP, cardinality_class, value_counts
from broadsheet.operators.reshape import melt, with_column_names
from broadsheet.operators.vocabulary import join_on_label, filter_vocabulary
from broadsheet.sources.files import generate_unique_name
from broadsheet.sources.tables import create_literal_table
from broadsheet.sources.workspace import cached
from broadsheet.stores.keyed import KeyedTable
from broadsheet.streaming.job import StreamJob


class ProfileStream(StreamJob):
    """Maintains each column's capped ``n_distinct`` and its cardinality class, ``kind``.

    Values are stored only for columns still under the cap, so the state is bounded. Columns that
    reach the cap are skipped in later batches. Duplicate values do not affect the result, so
    redeliveries and replayed batches need no special handling.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Sequence[str],
        cap: int = DISTINCT_CAP,
    ):
        super().__init__(spark, root)
        self.columns = list(columns)
        self.cap = cap

    def result(self) -> DataFrame:
        if not self.journal.state:
            return self._profile({})
        return self.spark.read.parquet(self._stored("profile"))

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.selectExpr(*map(quoted, self.columns)).writeStream.foreachBatch(
            self._absorb
        )

    def _absorb(self, batch: DataFrame, _batch_id: int) -> None:
        stored_counts = self.journal.state.get("n_distinct", {})
        under_cap = [
            name for name in self.columns if stored_counts.get(name, 0) < self.cap
        ]
        values = with_column_names(melt(batch, under_cap), under_cap)
        if stored_counts:
            stored_values = self.spark.read.schema(values.schema).parquet(
                self._stored("values")
            )
            values = values.union(stored_values)
        with cached(values.distinct()) as distinct_values:
            self._remember(distinct_values, stored_counts)

    def _remember(self, values: DataFrame, stored_counts: dict[str, int]) -> None:
        capped_counts = values.groupBy("column_name").agg(
            expr(f"least(count(*), {self.cap})")
        )
        n_distinct = {**stored_counts, **dict(capped_counts.collect())}
        if n_distinct == stored_counts:
            return
        folder = generate_unique_name("profile")
        under_cap = [name for name, count in n_distinct.items() if count < self.cap]
        filter_vocabulary(values, under_cap).write.parquet(
            self.journal.path(f"{folder}/values")
        )
        self._profile(n_distinct).write.parquet(self.journal.path(f"{folder}/profile"))
        self.journal.record(folder=folder, n_distinct=n_distinct)

    def _profile(self, n_distinct: dict[str, int]) -> DataFrame:
        rows = (
            {"column_name": name, "n_distinct": n} for name, n in n_distinct.items()
        )
        return cardinality_class(
            create_literal_table(
                self.spark, rows, "column_name string, n_distinct bigint"
            )
        )

    def _stored(self, table_name: str) -> str:
        return self.journal.path(f"{self.journal.state['folder']}/{table_name}")


class _AggregateStream(StreamJob):
    """Stores a streaming aggregate by upserting the groups updated in each batch."""

    def __init__(self, spark: SparkSession, root: str, group_columns: Sequence[str]):
        super().__init__(spark, root)
        self._table = KeyedTable(
            spark, self.journal.path("table"), group_columns, ["_batch"]
        )

    def result(self) -> DataFrame:
        return self._table.read().drop("_batch")

    def _upserting(self, aggregate: DataFrame) -> DataStreamWriter:
        self._table.declare(aggregate.selectExpr("*", "0L AS _batch").schema)

        def upsert_batch(updates: DataFrame, batch_id: int) -> None:
            filtered = self._reported(updates)
            self._table.upsert_lazily(
                filtered.selectExpr("*", f"{batch_id}L AS _batch")
            )

        return aggregate.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def _reported(self, updates: DataFrame) -> DataFrame:
        """Return the updated groups to write to the table (all of them by default)."""
        return updates


class DailyCountStream(_AggregateStream):
    """Counts the labels in ``columns`` per ``sent_day``, using event time even for late data."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Sequence[str],
        message_id: str = "message_id",
        sent_at: str = "sent_at",
    ):
        super().__init__(spark, root, ["sent_day", "column_name", "label"])
        self.columns = list(columns)
        self.message_id = message_id
        self.sent_at = sent_at

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        with_day = stream.selectExpr(
            *map(quoted, [self.message_id, *self.columns]),
            f"date({quoted(self.sent_at)}) AS sent_day",
        )
        deduplicated = self._first_deliveries(with_day, self.message_id)
        return self._upserting(
            value_counts(deduplicated, self.columns, by=["sent_day"])
        )


class UnseenLabelStream(_AggregateStream):
    """Reports out-of-vocabulary labels with their message counts and first and last sent times.

    Small vocabularies are checked first, so messages that pass them need no shuffle or state.
    Labels in the remaining columns are aggregated before the lookup, so a single join checks each
    label once per batch, regardless of its frequency.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        indexer: LabelIndexer,
        message_id: str = "message_id",
        sent_at: str = "sent_at",
    ):
        super().__init__(spark, root, ["column_name", "label"])
        self.indexer = indexer
        self.message_id = message_id
        self.sent_at = sent_at

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        sent_at = quoted(self.sent_at)
        candidates = self.indexer.suspects(stream, [self.message_id, self.sent_at])
        label_stats = (
            self._first_deliveries(
                candidates.filter("size(unseen) > 0"), self.message_id
            )
            .selectExpr(sent_at, "inline(unseen)")
            .groupBy("column_name", "label")
            .agg(
                expr("count(*) AS n_messages"),
                expr(f"min({sent_at}) AS first_sent_at"),
                expr(f"max({sent_at}) AS last_sent_at"),
            )
        )
        return self._upserting(label_stats)

    def _reported(self, updates: DataFrame) -> DataFrame:
        if not self.indexer.joined_columns:
            return updates
        known_labels = filter_vocabulary(
            self.indexer.vocabulary, self.indexer.joined_columns
        )
        return join_on_label(updates, known_labels, "left_anti")
