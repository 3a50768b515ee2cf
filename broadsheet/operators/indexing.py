"""Label indexing against a vocabulary of any size."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, expr

from broadsheet.functions.sql import typed_literal, evaluate_once, quoted
from broadsheet.operators.reshape import (
    explode_cells,
    column_name_at,
    with_column_names,
)
from broadsheet.operators.vocabulary import build_vocabulary, filter_vocabulary
from broadsheet.sources.workspace import materialize
from broadsheet.table import (
    Table,
    pack_columns,
    pack_converted_columns,
    get_base_dataframe,
)

MAX_INLINE_LABELS = 128
MAX_INLINE_LABEL_BYTES = 128
MAX_BROADCAST_BYTES = 64 * 2**20

EMPTY_LABEL_NAME = "default"

_MAX_DIRECT_JOINS = 2
_ENTRY_OVERHEAD_BYTES = 64
_HOT_LABEL_SHARE = 0.001
_SALTS = 512


class UnseenLabelError(ValueError):
    """Raised when a label is missing from the vocabulary."""


@contextmanager
def naming_unseen_labels() -> Iterator[None]:
    """Unwrap the Spark error from a failed strict lookup and re-raise it as ``UnseenLabelError``."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as exc:
        if match := re.search(r"(Unseen label: .*?) SQLSTATE", str(exc), re.DOTALL):
            raise UnseenLabelError(match[1]) from exc
        raise


def slot_name(label: str) -> str:
    """Return SQL for a label's slot name, replacing empty names because MLlib rejects them."""
    return f"IF({label} = '', '{EMPTY_LABEL_NAME}', {label})"


class LabelIndexer:
    """Looks up the labels of several columns in a vocabulary of ``column_name, label, idx``.

    Vocabulary statistics are computed once. Columns with a few short labels are inlined in the
    plan as a literal map. The remaining columns need at most two joins in total:

    * If there are one or two and they fit in ``max_broadcast_bytes``, each uses a broadcast join,
      which avoids shuffling the rows.
    * Otherwise they are exploded, looked up in one join, regrouped, and joined back to their rows.
      The vocabulary is broadcast if it fits; if not, a shuffle join with salted hot keys is used.

    Args:
        vocabulary: One row per column and label.
        columns: The columns to index, in slot order.
        listed_only: Skip columns that are missing from the vocabulary. Otherwise every label of
            such a column is unseen.
        null_as_empty: Treat null as the empty label, for vocabularies that cannot represent null.
    """

    def __init__(
        self,
        vocabulary: DataFrame,
        columns: Sequence[str],
        listed_only: bool = False,
        null_as_empty: bool = False,
        max_inline_labels: int = MAX_INLINE_LABELS,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        label_bytes = "coalesce(octet_length(label), 0)"
        can_inline = (
            f"idx < {max_inline_labels} AND {label_bytes} <= {MAX_INLINE_LABEL_BYTES}"
        )
        stats_df = (
            filter_vocabulary(vocabulary, columns)
            .groupBy("column_name")
            .agg(
                expr("max(idx) + 1 AS n_slots"),
                expr("count(*) AS n_labels"),
                expr(f"sum({label_bytes} + {_ENTRY_OVERHEAD_BYTES}) AS n_bytes"),
                expr(
                    f"collect_list(IF({can_inline}, struct(label, idx), NULL)) AS small_entries"
                ),
            )
        )
        stats = {row.column_name: row for row in stats_df.collect()}

        self.vocabulary = vocabulary
        self.null_as_empty = null_as_empty
        self.columns = [name for name in columns if name in stats or not listed_only]
        self.sizes = [
            stats[name].n_slots if name in stats else 0 for name in self.columns
        ]
        self._inline = {name: {} for name in self.columns if name not in stats}
        for row in stats.values():
            if len(row.small_entries) == row.n_labels:
                # A literal map is searched in order, and high indexes tend to be frequent labels.
                entries = sorted(row.small_entries, key=lambda entry: -entry.idx)
                self._inline[row.column_name] = dict(entries)
        self.joined_columns = [
            name for name in self.columns if name not in self._inline
        ]
        joined_bytes = sum(stats[name].n_bytes for name in self.joined_columns)
        self._fits_broadcast = joined_bytes <= max_broadcast_bytes

    @classmethod
    def fit(
        cls,
        table: Table,
        columns: Sequence[str],
        rarest_first: bool = True,
        null_as_empty: bool = False,
    ) -> "LabelIndexer":
        """Build a vocabulary from the table and return an indexer for it."""
        vocabulary = materialize(
            build_vocabulary(table, columns, rarest_first, null_as_empty)
        )
        return cls(vocabulary, columns, null_as_empty=null_as_empty)

    @property
    def width(self) -> int:
        """The total number of one-hot slots across all columns."""
        return sum(self.sizes)

    @property
    def first_slots(self) -> list[int]:
        """The offset of each column's first one-hot slot."""
        return list(accumulate(self.sizes, initial=0))[:-1]

    def labels(self, table: Table) -> str:
        """Return SQL for the array of a row's labels, as used for lookup keys."""
        if self.null_as_empty:
            return pack_converted_columns(
                table, self.columns, lambda label: f"coalesce({label}, '')"
            )
        return pack_columns(table, self.columns)

    def index(
        self, table: Table, keep: Sequence[str], strict: bool = True
    ) -> DataFrame:
        """Return the ``keep`` columns plus ``_labels`` and ``_indexes`` arrays; see ``look_up``."""
        labels_df = get_base_dataframe(table).selectExpr(
            *map(quoted, keep), f"{self.labels(table)} AS _labels"
        )
        return self.look_up(labels_df, strict)

    def index_cells(self, table: Table, keep: Sequence[str]) -> DataFrame:
        """Return one row per cell: the ``keep`` columns, ``column_name`` and ``idx`` (double)."""
        return (
            explode_cells(self.index(table, keep).drop("_labels"), "_indexes", "idx")
            .withColumn("idx", expr("double(idx)"))
            .transform(with_column_names, self.columns)
        )

    def look_up(self, df: DataFrame, strict: bool = True) -> DataFrame:
        """Add ``_indexes`` to a batch DataFrame that has the ``labels`` array in ``_labels``.

        If ``strict``, an unseen label fails the job with an error naming it; otherwise it is null.
        """
        input_columns = [quoted(name) for name in df.columns]
        lookup_exprs = [self._inline_index()]
        if self.joined_columns:
            use_direct_joins = (
                self._fits_broadcast and len(self.joined_columns) <= _MAX_DIRECT_JOINS
            )
            df = self._join_rows(df) if use_direct_joins else self._join_cells(df)
            positions = {name: i for i, name in enumerate(self.joined_columns)}
            positions_sql = typed_literal(
                [positions.get(name) for name in self.columns], "array<int>"
            )
            lookup_exprs.append(f"get(_joined, {positions_sql}[i])")
        if strict:
            column = column_name_at(self.columns, "i")
            message = f"concat('Unseen label: ', nvl(label, 'null'), ' (column ', {column}, ')')"
            lookup_exprs.append(f"raise_error({message})")
        indexes_sql = (
            f"transform(_labels, (label, i) -> coalesce({', '.join(lookup_exprs)}))"
        )
        return df.selectExpr(
            *input_columns, f"{evaluate_once(indexes_sql)} AS _indexes"
        )

    def suspects(self, table: Table, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``unseen``, avoiding joins to support streaming.

        All labels in ``joined_columns`` are reported as unseen; the caller must verify them later.
        """
        indexes_sql = f"transform(_labels, (label, i) -> {self._inline_index()})"
        return (
            get_base_dataframe(table)
            .selectExpr(*map(quoted, keep), f"{self.labels(table)} AS _labels")
            .selectExpr("*", f"{evaluate_once(indexes_sql)} AS _indexes")
            .selectExpr(*map(quoted, keep), f"{self.unseen()} AS unseen")
        )

    def _inline_index(self) -> str:
        """Return SQL for the index of ``label`` in column ``i``, if its vocabulary is inlined."""
        inline = [self._inline.get(name, {}) for name in self.columns]
        maps = [
            {k: idx for k, idx in entries.items() if k is not None}
            for entries in inline
        ]
        null_indexes_sql = typed_literal(
            [entries.get(None) for entries in inline], "array<bigint>"
        )
        maps_sql = typed_literal(maps, "array<map<string, bigint>>")
        return f"IF(label IS NULL, {null_indexes_sql}[i], try_element_at({maps_sql}[i], label))"

    def _join_rows(self, df: DataFrame) -> DataFrame:
        """Add ``_joined``, the indexes of ``joined_columns``, with one broadcast join per column."""
        index_columns = [f"_index_{i}" for i in range(len(self.joined_columns))]
        for name, index_column in zip(self.joined_columns, index_columns):
            entries = self.vocabulary.filter(col("column_name") == name)
            entries = broadcast(
                entries.selectExpr("label AS _listed", f"idx AS {index_column}")
            )
            join_condition = expr(f"_labels[{self.columns.index(name)}] <=> _listed")
            df = df.join(entries, join_condition, "left").drop("_listed")
        return df.withColumn("_joined", array(*index_columns))

    def _join_cells(self, df: DataFrame) -> DataFrame:
        """Add ``_joined`` with one join on exploded cells, materializing to keep row IDs stable."""
        df = materialize(df.selectExpr("*", "monotonically_increasing_id() AS _row"))
        source_positions = typed_literal(
            list(map(self.columns.index, self.joined_columns)), "array<int>"
        )
        cells = df.selectExpr(
            "_row", f"transform({source_positions}, i -> _labels[i]) AS cells"
        )
        cells = explode_cells(cells, "cells", "label")
        position_sql = f"array_position({typed_literal(self.joined_columns, 'array<string>')}, column_name)"
        entries = filter_vocabulary(self.vocabulary, self.joined_columns).selectExpr(
            f"int({position_sql}) - 1 AS place", "label AS listed", "idx"
        )
        join_condition = "position = place AND label <=> listed"
        if self._fits_broadcast:
            entries = broadcast(entries)
        else:
            cells, entries = _salted(cells, entries)
            join_condition += " AND salt = copy"
        indexes_df = (
            cells.join(entries, expr(join_condition), "left")
            .groupBy("_row")
            .agg(expr("sort_array(collect_list(struct(position, idx))).idx AS _joined"))
        )
        return df.join(indexes_df.hint("merge"), "_row")

    def slots(self) -> str:
        """Return SQL for an indexed row's ascending one-hot slots, with null for unseen labels."""
        offsets_sql = typed_literal(self.first_slots, "array<bigint>")
        return f"transform(_indexes, (idx, i) -> idx + {offsets_sql}[i])"

    def unseen(self) -> str:
        """Return SQL for the ``column_name`` and ``label`` of an indexed row's unseen labels."""
        unseen_struct = f"named_struct('column_name', {column_name_at(self.columns, 'i')}, 'label', _labels[i])"
        return f"array_compact(transform(_indexes, (idx, i) -> IF(idx IS NULL, {unseen_struct}, NULL)))"


def _salted(cells: DataFrame, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt hot labels, including unseen ones, and replicate their vocabulary entries per salt.

    A single-pass frequent-items sketch finds the hot labels, at most ``1 / _HOT_LABEL_SHARE``.
    """
    hashes_df = cells.selectExpr("xxhash64(position, label) AS hash")
    hot_hashes = hashes_df.freqItems(["hash"], _HOT_LABEL_SHARE).first()[0] or [0]
    is_hot = f"IN ({', '.join(map(str, hot_hashes))})"
    salt = f"IF(xxhash64(position, label) {is_hot}, pmod(hash(_row), {_SALTS}), 0)"
    salt_range = f"sequence(0, IF(xxhash64(place, listed) {is_hot}, {_SALTS - 1}, 0))"
    return (
        cells.selectExpr("*", f"{salt} AS salt"),
        entries.selectExpr("*", f"explode({salt_range}) AS copy").hint("merge"),
    )


def add_indexes(
    df: DataFrame, indexer: LabelIndexer, suffix: str = "_idx"
) -> DataFrame:
    """Add the index of each indexed column as a double. An empty ``suffix`` replaces the labels."""
    index_columns = {
        name
        + suffix: expr(f"double(_indexes[{i}])").alias(
            name + suffix, metadata={"ml_attr": {"type": "nominal", "num_vals": size}}
        )
        for i, (name, size) in enumerate(zip(indexer.columns, indexer.sizes))
    }
    passthrough_columns = [name for name in df.columns if name not in index_columns]
    return (
        indexer.index(df, passthrough_columns)
        .select("*", *index_columns.values())
        .drop("_labels", "_indexes")
    )


def index_by_frequency(
    df: DataFrame, columns: Sequence[str], suffix: str = "_idx"
) -> DataFrame:
    """Add each label's frequency rank within its column as a double, 0 for the most frequent."""
    return add_indexes(df, LabelIndexer.fit(df, columns, rarest_first=False), suffix)


def index_by_vocabulary(
    df: DataFrame,
    vocabulary: DataFrame,
    null_as_empty: bool = False,
    suffix: str = "_idx",
) -> DataFrame:
    """Add each label's index in an existing vocabulary as a double, without fitting on the data.

    Vocabulary columns missing from ``df`` are skipped. An unseen label fails the job.
    """
    indexer = LabelIndexer(
        vocabulary, df.columns, listed_only=True, null_as_empty=null_as_empty
    )
    return add_indexes(df, indexer, suffix)
