"""Streaming jobs that clean, encode or score incoming rows with the same code as the batch jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from broadsheet.functions.sql import typed_literal, quoted
from broadsheet.operators.cleaning import clean
from broadsheet.operators.encoding import FeatureEncoder
from broadsheet.operators.ordering import get_latest_rows
from broadsheet.plans.scoring import Scorer
from broadsheet.roles import ColumnRoles
from broadsheet.sources.files import generate_unique_name
from broadsheet.stores.keyed import KeyedTable
from broadsheet.streaming.job import StreamJob


class CleanUpsertStream(StreamJob):
    """Upserts one cleaned row per ``key``, taken from the message with the highest ``order``.

    A late or redelivered message never overwrites the stored row, so the stream is stateless.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        roles: ColumnRoles,
        key: Sequence[str],
        order: Sequence[str],
    ):
        super().__init__(spark, root)
        self.roles = roles
        self._table = KeyedTable(spark, self.journal.path("table"), key, order)

    def result(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self._table.declare(clean(stream_df, self.roles).schema)
        return stream_df.writeStream.foreachBatch(self._upsert)

    def _upsert(self, batch_df: DataFrame, _batch_id: int) -> None:
        latest_df = get_latest_rows(batch_df, self._table.key, self._table.order)
        self._table.upsert_lazily(clean(latest_df, self.roles))


class _AppendStream(StreamJob):
    """Appends one row per message, transforming each micro-batch with the batch jobs' plan.

    As in those jobs, a large vocabulary needs a fixed number of joins, with the micro-batch's
    frequent labels salted. Output is written to ``table/_start=<id>/_batch=<number>/status=<status>``,
    where the id is unique to each run of the job. A micro-batch is committed once the journal
    records its number, so its results and quarantined rows become visible atomically.
    """

    def __init__(
        self, spark: SparkSession, root: str, message_id: str, keep: Sequence[str]
    ):
        super().__init__(spark, root)
        self.message_id = message_id
        self.keep = [message_id, *keep]

    def quarantine(self) -> DataFrame:
        """Return one row per quarantined message and unseen (``column_name``, ``label``) pair."""
        quarantined_df = self._read().filter("status = 'unseen_label'")
        return quarantined_df.selectExpr(*map(quoted, self.keep), "inline(unseen)")

    def _read(self) -> DataFrame:
        schema = StructType.fromJson(self.journal.state["schema"])
        last_batches = self.journal.state.get("last_batches", {})
        if not last_batches:
            return self.spark.read.schema(schema).parquet()
        is_committed = (
            f"_batch <= {typed_literal(last_batches, 'map<string, bigint>')}[_start]"
        )
        schema = schema.add("_start", "string").add("_batch", "long")
        df = self.spark.read.schema(schema).parquet(self.journal.path("table"))
        return df.filter(is_committed).drop("_start", "_batch")

    def _appending(
        self, stream_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataStreamWriter:
        empty_df = self.spark.read.schema(stream_df.schema).parquet()
        self.journal.pin("schema", transform(empty_df).schema.jsonValue())
        run_id = generate_unique_name("start")

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_batches = self.journal.state.get("last_batches", {})
            if batch_id <= max(last_batches.values(), default=-1):
                # A replayed batch is already committed, but its ids must still reach the state store.
                batch_df.write.format("noop").mode("append").save()
                return
            batch_path = self.journal.path(f"table/_start={run_id}/_batch={batch_id}")
            transform(batch_df).write.parquet(batch_path, partitionBy="status")
            self.journal.record(last_batches={**last_batches, run_id: batch_id})

        return self._first_deliveries(
            stream_df, self.message_id
        ).writeStream.foreachBatch(append_batch)


class FeatureStream(_AppendStream):
    """Appends each message's ``features``, or quarantines the message if it has an unseen label.

    The encoder is saved under the root on the first run. A restart loads the saved encoder and
    ignores the one passed in, so all vectors in the table share one layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        encoder: FeatureEncoder,
        message_id: str = "message_id",
        keep: Sequence[str] = (),
    ):
        super().__init__(spark, root, message_id, keep)
        self.encoder = encoder

    def result(self) -> DataFrame:
        encoded_df = self._read().filter("status = 'encoded'")
        return encoded_df.selectExpr(*map(quoted, self.keep), "features")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        if "encoder" in self.journal.state:
            encoder_path = self.journal.path(self.journal.state["encoder"])
            self.encoder = FeatureEncoder.load(encoder_path, self.spark)
        else:
            encoder_dir = generate_unique_name("encoder")
            self.encoder.save(self.journal.path(encoder_dir))
            self.journal.record(encoder=encoder_dir)
        return self._appending(stream_df, self._encode)

    def _encode(self, batch_df: DataFrame) -> DataFrame:
        return self.encoder.encode(batch_df, self.keep, strict=False).selectExpr(
            *map(quoted, self.keep),
            "IF(size(unseen) = 0, features, NULL) AS features",
            "unseen",
            "IF(size(unseen) = 0, 'encoded', 'unseen_label') AS status",
        )


class ScoreStream(_AppendStream):
    """Appends each message's ``status``, ``probability`` and ``prediction``.

    The scorer path is recorded on the first run. A restart uses the recorded path and ignores the
    one passed in, so a new model needs a new root.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        scorer_path: str,
        message_id: str = "message_id",
        keep: Sequence[str] = (),
    ):
        super().__init__(spark, root, message_id, keep)
        self.scorer_path = self.journal.state.get("scorer", scorer_path)

    def result(self) -> DataFrame:
        return self._read().selectExpr(
            *map(quoted, self.keep), "status", "probability", "prediction"
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        scorer = Scorer.load(self.spark, self.scorer_path)
        self.journal.pin("scorer", self.scorer_path)
        return self._appending(
            stream_df, lambda batch_df: scorer.score(batch_df, self.keep)
        )
