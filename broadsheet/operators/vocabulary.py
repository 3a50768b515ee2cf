"""Build vocabularies from data and validate data against them."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from broadsheet.functions.sql import typed_literal
from broadsheet.operators.ordering import rank_within
from broadsheet.operators.profiling import (
    CATEGORY_LIMIT,
    capped_distinct_counts,
    value_counts_by_position,
    value_counts,
    value_counts_where,
)
from broadsheet.operators.reshape import complete_column_summary, with_column_names
from broadsheet.sources.workspace import materialize
from broadsheet.table import Table

# Up to this many labels in total, range partitioning costs more than it saves.
_SMALL_VOCABULARY_LIMIT = 5_000


def rank_labels(counts: DataFrame, rarest_first: bool = True) -> DataFrame:
    """Add ``idx``, each label's rank by ``n`` in its column. Break ties by label, nulls first."""
    sort_keys = ["n" if rarest_first else desc("n"), "label"]
    counts = materialize(counts)
    if counts.offset(_SMALL_VOCABULARY_LIMIT).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("column_name").orderBy(*sort_keys)
        )
        return counts.withColumn("idx", (row_number - 1).cast("bigint"))
    return rank_within(counts, ["column_name"], sort_keys, few_groups=True)


def build_vocabulary(
    table: Table,
    columns: Sequence[str],
    rarest_first: bool = True,
    null_as_empty: bool = False,
) -> DataFrame:
    """Return all labels in the columns as ``column_name, label, n, idx``, with no size limit."""
    return rank_labels(
        value_counts(table, columns, null_as_empty=null_as_empty), rarest_first
    )


def discover_categories(
    table: Table, candidates: Sequence[str], limit: int = CATEGORY_LIMIT
) -> DataFrame:
    """Build a vocabulary for the categorical columns in ``candidates``, with a ``slot`` per label.

    Distinct counts are capped at ``limit``, and labels are counted only for categorical columns.
    These have fewer than ``limit`` labels each, so a simple window is enough to rank them.
    """
    n_labels = dict(capped_distinct_counts(table, candidates, cap=limit).collect())
    categorical_columns = [name for name in candidates if 2 < n_labels[name] < limit]
    slot_offsets = list(
        accumulate((n_labels[name] for name in categorical_columns), initial=0)
    )
    return (
        value_counts_by_position(table, categorical_columns)
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY position ORDER BY n, label) - 1 AS idx",
        )
        .selectExpr(
            "*", f"{typed_literal(slot_offsets, 'array<int>')}[position] + idx AS slot"
        )
        .transform(with_column_names, categorical_columns)
    )


def columns_in_vocabulary(
    vocabulary: DataFrame, candidates: Sequence[str]
) -> list[str]:
    """Return the candidate columns that appear in the vocabulary, preserving their order."""
    names_df = (
        filter_vocabulary(vocabulary, candidates).select("column_name").distinct()
    )
    vocabulary_columns = {row.column_name for row in names_df.collect()}
    return [name for name in candidates if name in vocabulary_columns]


def filter_vocabulary(vocabulary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter a vocabulary to the entries for the given columns."""
    names_sql = typed_literal(list(columns), "array<string>")
    return vocabulary.filter(f"array_contains({names_sql}, column_name)")


def join_on_label(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join two DataFrames on ``column_name`` and ``label`` using null-safe equality."""
    keyed_dfs = [
        df.selectExpr(
            "struct(column_name, label) AS _key", "* EXCEPT (column_name, label)"
        )
        for df in (left, right)
    ]
    return (
        keyed_dfs[0]
        .join(keyed_dfs[1], "_key", how)
        .selectExpr("_key.*", "* EXCEPT (_key)")
    )


def vocabulary_coverage(
    table: Table,
    vocabulary: DataFrame,
    candidates: Sequence[str],
    null_as_empty: bool = True,
) -> DataFrame:
    """Mark labels as ``known``, ``unseen`` or ``unused`` for candidate columns in the vocabulary.

    Unseen labels would fail an encoding job; unused labels would leave their slot empty.
    """
    columns = columns_in_vocabulary(vocabulary, candidates)
    counts = value_counts(table, columns, null_as_empty=null_as_empty)
    vocabulary_labels = filter_vocabulary(vocabulary, columns).select(
        "column_name", "label", "idx"
    )
    return join_on_label(counts, vocabulary_labels, "full").selectExpr(
        "column_name",
        "label",
        "IF(idx IS NULL, 'unseen', IF(n IS NULL, 'unused', 'known')) AS status",
        "idx",
        "coalesce(n, 0) AS n",
    )


def unseen_in_test(split_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, per column, the test labels and rows not covered by the train split's vocabulary."""
    counts = value_counts_where(
        split_df, columns, {"n_train": "split = 'train'", "n_test": "split = 'test'"}
    )
    positions_sql = typed_literal(
        {name: i for i, name in enumerate(columns)}, "map<string, int>"
    )
    metrics = {
        "n_train_labels": "count_if(n_train > 0)",
        "n_unseen_labels": "count_if(n_train = 0)",
        "n_unseen_rows": "sum(IF(n_train = 0, n_test, 0))",
        "n_test_rows": "sum(n_test)",
    }
    summary = (
        counts.groupBy("column_name")
        .agg(*(expr(f"{metric_sql} AS {name}") for name, metric_sql in metrics.items()))
        .selectExpr(f"{positions_sql}[column_name] AS position", *metrics)
    )
    return complete_column_summary(summary, columns, zeros=list(metrics))
