"""A streaming job that tracks model quality as labelled predictions arrive."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from broadsheet.functions.sql import quoted
from broadsheet.operators.roc import histogram_auc, score_histogram
from broadsheet.sources.files import generate_unique_name
from broadsheet.sources.tables import write_table
from broadsheet.sources.workspace import cached
from broadsheet.stores.keyed import KeyedTable
from broadsheet.streaming.job import StreamJob


class DailyAucStream(StreamJob):
    """Maintains the exact AUC of ``probability`` per group and day. Every score needs a timestamp.

    An exact AUC requires all of a day's distinct scores, which is too much for a single state
    store entry. Each day's score histogram is therefore stored as Parquet, with its location in the
    journal. A batch reads, merges and ranks only the affected days, including those with late data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        group_columns: Sequence[str] = (),
        label: str = "label",
        score_id: str = "score_id",
        scored_at: str = "scored_at",
    ):
        super().__init__(spark, root)
        self.groups = [*group_columns, "scored_day"]
        self.label = label
        self.score_id = score_id
        self.scored_at = scored_at
        self._table = KeyedTable(
            spark, self.journal.path("table"), self.groups, ["_batch"]
        )

    def result(self) -> DataFrame:
        return self._table.read().drop("_batch")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        with_day = stream.selectExpr(
            "*", f"date({quoted(self.scored_at)}) AS scored_day"
        )
        metric_exprs = [
            "0L AS n_positive",
            "0L AS n_negative",
            "0D AS auc",
            "0L AS _batch",
        ]
        self._table.declare(
            with_day.selectExpr(*map(quoted, self.groups), *metric_exprs).schema
        )
        scores = with_day.selectExpr(
            *map(quoted, [self.score_id, *self.groups, self.label]), "probability"
        )
        return self._first_deliveries(scores, self.score_id).writeStream.foreachBatch(
            self._revise
        )

    def _revise(self, batch: DataFrame, batch_id: int) -> None:
        # Replayed batches must still be computed, because that commits the deduplication state.
        with cached(
            score_histogram(batch, self.groups, label=self.label)
        ) as batch_histogram:
            if batch_id > self._table.journal.state.get("batch", -1):
                self._merge(batch_histogram, batch_id)

    def _merge(self, batch_histogram: DataFrame, batch_id: int) -> None:
        journal = self._table.journal
        affected_days = batch_histogram.selectExpr(
            "string(unix_date(scored_day))"
        ).distinct()
        days = [day for (day,) in affected_days.collect()]
        if not days:
            return
        folder = generate_unique_name("histograms")
        merged = self._with_earlier_scores(batch_histogram, days).sortWithinPartitions(
            "scored_day"
        )
        histogram = write_table(merged, journal.path(folder))
        metrics = histogram_auc(histogram, self.groups).selectExpr(
            "* EXCEPT (n_distinct)", f"{batch_id}L AS _batch"
        )
        folder_by_day = {
            **journal.state.get("histograms", {}),
            **dict.fromkeys(days, folder),
        }
        self._table.upsert_lazily(metrics, batch=batch_id, histograms=folder_by_day)

    def _with_earlier_scores(
        self, batch_histogram: DataFrame, days: Sequence[str]
    ) -> DataFrame:
        journal = self._table.journal
        folder_by_day = journal.state.get("histograms", {})
        days_by_folder = defaultdict(list)
        for day in folder_by_day.keys() & days:
            days_by_folder[folder_by_day[day]].append(f"date_from_unix_date({day})")
        if not days_by_folder:
            return batch_histogram
        stored_histograms = (
            self.spark.read.schema(batch_histogram.schema)
            .parquet(journal.path(folder))
            .filter(f"scored_day IN ({', '.join(day_exprs)})")
            for folder, day_exprs in days_by_folder.items()
        )
        return (
            reduce(DataFrame.union, stored_histograms)
            .union(batch_histogram)
            .groupBy(*map(quoted, self.groups), "score")
            .agg(
                expr("sum(n_positive) AS n_positive"),
                expr("sum(n_negative) AS n_negative"),
            )
        )
