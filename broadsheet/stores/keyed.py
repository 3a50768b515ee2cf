"""A merge-on-read table that stores the latest row for each key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from broadsheet.functions.sql import quoted
from broadsheet.operators.ordering import get_latest_rows
from broadsheet.sources.files import generate_unique_name
from broadsheet.sources.journal import Journal
from broadsheet.sources.tables import estimate_input_bytes
from broadsheet.sources.workspace import materialize

MAX_CHANGE_FOLDERS = 8
REWRITE_AT_SHARE = 0.2


@dataclass(frozen=True)
class StagedUpsert:
    """An upsert that has been written but not yet committed.

    Attributes:
        added: The incoming rows that have a new key or are newer than the stored row.
        replaced: The stored rows that they supersede.
        state: The journal state to record on commit.
    """

    added: DataFrame
    replaced: DataFrame
    state: dict


class KeyedTable:
    """Stores the row with the highest ``order`` for each ``key`` across all batches.

    Upserts are idempotent, and the result does not depend on batch order. Each upsert writes a
    delta instead of rewriting the table. Deltas are merged with the base table on read, until they
    are large enough to be worth compacting into it.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], order: Sequence[str]
    ):
        self.spark = spark
        self.journal = Journal(spark, path)
        self.key = list(key)
        self.order = list(order)

    @property
    def is_loaded(self) -> bool:
        """Whether the initial load has been committed."""
        return "base" in self.journal.state

    def declare(self, schema: StructType) -> None:
        """Register the schema if none is set, so the table can be read before its initial load."""
        if "schema" not in self.journal.state:
            self.journal.record(schema=schema.jsonValue())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        state = self.journal.state
        if "schema" not in state:
            raise FileNotFoundError(f"There is no table under {self.journal.root}")
        base = self._read([state["base"]] if self.is_loaded else [])
        if not state.get("changes"):
            return base
        deltas = self._changed()
        if state.get("may_hold_losers"):
            deltas = self._winners(deltas, base)
        return self._match(base, deltas, "left_anti").union(deltas)

    def upsert(self, batch: DataFrame, unique: bool = False) -> None:
        """Upsert a batch. Missing columns keep their stored value, or are null for a new key.

        Only new or newer rows are written, which requires a scan of the stored keys. Set ``unique``
        if the batch is already unique by key to skip the deduplication shuffle.
        """
        staged = self.stage(batch, unique)
        if staged:
            self.commit(staged)

    def upsert_lazily(self, batch: DataFrame, **extra_state) -> None:
        """Upsert a batch of complete rows, unique by key, without reading the stored rows.

        Conflicts are resolved on read, so the cost does not grow with the table. This suits
        frequent streaming micro-batches. Any ``extra_state`` is committed atomically with the rows.
        """
        self.declare(batch.schema)
        folder = self._write(batch)
        if self.is_loaded:
            delta_folders = [*self.journal.state["changes"], folder]
            self._publish(changes=delta_folders, may_hold_losers=True, **extra_state)
        else:
            self._publish(base=folder, changes=[], **extra_state)

    def stage(self, batch: DataFrame, unique: bool = False) -> StagedUpsert | None:
        """Write a batch's new or newer rows without committing. Return None for a no-op upsert."""
        incoming = batch if unique else get_latest_rows(batch, self.key, self.order)
        self.declare(batch.schema)
        stored = self.read()
        if not self.is_loaded:
            folder = self._write(incoming)
            return StagedUpsert(
                self._read([folder]), stored, {"base": folder, "changes": []}
            )

        folder = self._write(self._winners(materialize(incoming), stored))
        added = self._read([folder])
        if added.isEmpty():
            return None
        state = {"changes": [*self.journal.state["changes"], folder]}
        return StagedUpsert(added, self._match(stored, added, "left_semi"), state)

    def commit(self, staged: StagedUpsert, **extra_state) -> None:
        """Commit a staged upsert atomically with any ``extra_state``."""
        self._publish(**staged.state, **extra_state)

    def _publish(self, **state) -> None:
        self.journal.record(**state)
        if len(self.journal.state["changes"]) > MAX_CHANGE_FOLDERS:
            self._compact()

    def _compact(self) -> None:
        deltas = self._changed()
        base = self._read([self.journal.state["base"]])
        if estimate_input_bytes(deltas) < REWRITE_AT_SHARE * estimate_input_bytes(base):
            self.journal.record(changes=[self._write(deltas)])
        else:
            self.journal.record(
                base=self._write(self.read()), changes=[], may_hold_losers=False
            )

    def _changed(self) -> DataFrame:
        folders = self.journal.state["changes"]
        deltas = self._read(folders)
        return (
            get_latest_rows(deltas, self.key, self.order)
            if len(folders) > 1
            else deltas
        )

    def _winners(self, incoming: DataFrame, stored: DataFrame) -> DataFrame:
        # Semi join first so that a small batch can filter the table without shuffling it.
        matched = self._match(stored, incoming, "left_semi")
        sort_key = f"struct({', '.join(map(quoted, self.order))})"
        missing = [
            quoted(name) for name in stored.columns if name not in incoming.columns
        ]
        return (
            self._match(
                incoming,
                matched,
                "left",
                bring=[f"{sort_key} AS _stored_order", *missing],
            )
            .filter(f"_stored_order IS NULL OR {sort_key} > _stored_order")
            .selectExpr(*map(quoted, stored.columns))
        )

    def _match(
        self, left: DataFrame, right: DataFrame, how: str, bring: Sequence[str] = ()
    ) -> DataFrame:
        """Null-safe join on the key, selecting only the key and ``bring`` from the right side."""
        right_keys = [f"{quoted(name)} AS _key_{i}" for i, name in enumerate(self.key)]
        condition = " AND ".join(
            f"{quoted(name)} <=> _key_{i}" for i, name in enumerate(self.key)
        )
        return left.join(right.selectExpr(*right_keys, *bring), expr(condition), how)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self.journal.state["schema"])
        return self.spark.read.schema(schema).parquet(*map(self.journal.path, folders))

    def _write(self, df: DataFrame) -> str:
        folder = generate_unique_name("rows")
        df.write.parquet(self.journal.path(folder))
        return folder
