"""One-hot encoding of category index columns, with a name for every vector slot."""

import logging
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from broadsheet.functions.sql import typed_literal, quoted
from broadsheet.functions.vectors import indicator_vector, width_metadata
from broadsheet.operators.indexing import slot_name
from broadsheet.operators.reshape import column_name_at
from broadsheet.operators.vocabulary import filter_vocabulary
from broadsheet.table import column_types, require_columns

logger = logging.getLogger(__name__)


class OneHotResult(NamedTuple):
    """The result of ``one_hot``.

    Attributes:
        rows: The input DataFrame plus a vector column for each encoded column.
        slots: The ``column_name``, ``slot`` and ``slot_name`` of every slot. Names are stored in a
            DataFrame rather than column metadata, so their number and length are unlimited.
        refused: The columns skipped because their vectors would have no slots.
    """

    rows: DataFrame
    slots: DataFrame
    refused: list[str]


def _get_ml_attribute(df: DataFrame, column: str) -> dict:
    return df.schema[column].metadata.get("ml_attr", {})


def _validate_columns(df: DataFrame, columns: Sequence[str], suffix: str) -> None:
    require_columns(df, columns)
    types = column_types(df)
    existing_names = {name.lower() for name in df.columns}
    for name in columns:
        if types[name] != "double":
            raise TypeError(
                f"Column {name} must hold its indexes as double, not {types[name]}"
            )
        if (
            _get_ml_attribute(df, name)
            and _get_ml_attribute(df, name).get("type", "numeric") == "numeric"
        ):
            raise TypeError(
                f"Column {name} is declared numeric rather than categorical"
            )
        if (name + suffix).lower() in existing_names:
            raise ValueError(f"The output column {name + suffix} already exists")


def _category_counts(
    df: DataFrame, columns: Sequence[str], labels: DataFrame | None
) -> dict[str, int]:
    """Return each column's category count from metadata, then ``labels``, then one shared scan."""
    counts = {name: _get_ml_attribute(df, name).get("num_vals") for name in columns}
    counts |= {
        name: len(vals)
        for name in columns
        if (vals := _get_ml_attribute(df, name).get("vals"))
    }
    if labels is not None and (
        unresolved := [name for name in columns if counts[name] is None]
    ):
        counts_df = (
            filter_vocabulary(labels, unresolved)
            .groupBy("column_name")
            .agg(F.max("idx") + 1)
        )
        counts.update(counts_df.collect())
    if unresolved := [name for name in columns if counts[name] is None]:
        count_exprs = (
            f"coalesce(int(max({quoted(name)})) + 1, 0)" for name in unresolved
        )
        counts.update(zip(unresolved, df.selectExpr(*count_exprs).first()))
    return counts


def _build_slot_table(
    df: DataFrame, widths: dict[str, int], labels: DataFrame | None
) -> DataFrame:
    offsets = list(accumulate(widths.values(), initial=0))
    offsets_sql = typed_literal(offsets, "array<bigint>")
    metadata_labels = [_get_ml_attribute(df, name).get("vals", []) for name in widths]
    slots_df = (
        df.sparkSession.range(offsets[-1])
        .selectExpr(
            "id", f"size(filter({offsets_sql}, start -> start <= id)) - 1 AS position"
        )
        .selectExpr("position", f"int(id - {offsets_sql}[position]) AS slot")
        .selectExpr(
            f"{column_name_at(list(widths))} AS column_name",
            "slot",
            f"nvl(get({typed_literal(metadata_labels, 'array<array<string>>')}[position], slot), string(slot))"
            " AS slot_name",
        )
    )
    if labels is not None:
        lookup_df = labels.selectExpr(
            "column_name", "idx AS slot", "coalesce(label, '') AS label"
        )
        slots_df = slots_df.join(lookup_df, ["column_name", "slot"], "left")
        slots_df = slots_df.withColumn("slot_name", coalesce("label", "slot_name"))
    return slots_df.selectExpr(
        "column_name", "slot", f"{slot_name('slot_name')} AS slot_name"
    )


def one_hot(
    df: DataFrame,
    columns: Sequence[str],
    labels: DataFrame | None = None,
    drop_last: bool = True,
    suffix: str = "_vec",
) -> OneHotResult:
    """Add a one-hot vector for each column of zero-based category indexes, stored as doubles.

    A slot is named after its label, or ``default`` if that is null or empty. The label comes from
    ``labels``, a table of ``column_name, label, idx``, or from MLlib metadata. A slot with no label
    is named by its index. With ``drop_last``, the last category has no slot and is encoded as all
    zeros. Columns left with no slots are skipped. An invalid category index fails the job.

    Raises:
        TypeError: A column is not of type double, or is declared numeric.
        ValueError: An output column already exists.
    """
    _validate_columns(df, columns, suffix)
    counts = _category_counts(df, columns, labels)
    widths = {
        name: counts[name] - drop_last for name in columns if counts[name] > drop_last
    }
    skipped_columns = [name for name in columns if name not in widths]
    if skipped_columns:
        logger.warning(
            "Columns %s have too few labels to be one-hot encoded", skipped_columns
        )

    def encode_column(name: str, width: int):
        index = quoted(name)
        is_valid = (
            f"{index} >= 0 AND {index} < {counts[name]} AND {index} = rint({index})"
        )
        index_str = f"nvl(string({index}), 'null')"
        error_message = (
            f"concat({index_str}, ' is no index of ', {column_name_at([name], '0')})"
        )
        validated_index = f"IF({is_valid}, int({index}), raise_error({error_message}))"
        vector = indicator_vector(
            width, f"array_remove(array({validated_index}), {width})"
        )
        return vector.alias(name + suffix, metadata=width_metadata(width))

    encoded_df = df.select(
        "*", *(encode_column(name, width) for name, width in widths.items())
    )
    return OneHotResult(
        encoded_df, _build_slot_table(df, widths, labels), skipped_columns
    )
