"""Shared source, checkpointing and query lifecycle logic for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from broadsheet.sources.files import is_file
from broadsheet.sources.journal import Journal

MAX_BATCH_BYTES = 4 * 2**30

# Salting doubles the state size, so it is only worthwhile when there are many partitions.
PARTITIONS_PER_SALT = 16

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving under a path in micro-batches of bounded size."""
    if is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    # By default a file that arrives with a modification time over a week old would be ignored.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(path)


def deduplicate_messages(
    stream: DataFrame, id_column: str, n_salts: int = 1
) -> DataFrame:
    """Deduplicate messages by ID, no matter how late a duplicate arrives.

    No watermark is set, because it would drop late messages. Only the IDs are kept in state.
    Streaming deduplication has no map-side reduction, so a heavily duplicated message would skew
    a single task. With ``n_salts`` above 1, it is first deduplicated across that many salt buckets.
    """
    if n_salts > 1:
        salted = stream.selectExpr("*", f"spark_partition_id() % {n_salts} AS _salt")
        stream = salted.dropDuplicates([id_column, "_salt"]).drop("_salt")
    return stream.dropDuplicates([id_column])


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the partition count. Local mode defaults to one per core, as each opens a store."""
    if spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, None
    ) is None and spark.sparkContext.master.startswith("local"):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset state store settings to queries started within the block.

    State is stored in RocksDB, because the IDs of all past messages do not fit on the heap.
    """
    with _settings_lock:
        defaults = {
            **_STATE_STORE_DEFAULTS,
            _SHUFFLE_PARTITIONS_KEY: str(_get_state_partition_count(spark)),
        }
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint, journal and tables under ``root``.

    Restarting a job with the same root resumes it. Replaying a batch after a failure is
    idempotent, so no message is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.journal = Journal(spark, root)

    def start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the job, passing any options to ``DataStreamWriter.trigger``."""
        writer = self._writer(stream).option(
            "checkpointLocation", self.journal.path("checkpoint")
        )
        with _apply_state_defaults(stream.sparkSession):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the ``result``."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def _first_deliveries(self, stream: DataFrame, id_column: str) -> DataFrame:
        n_salts = self.journal.pin(
            "salts", _get_state_partition_count(self.spark) // PARTITIONS_PER_SALT
        )
        return deduplicate_messages(stream, id_column, n_salts)
