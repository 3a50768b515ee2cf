"""Pack training examples into sequences using vector bin packing.

Each example uses capacity in three dimensions: tokens, one segment, and loss tokens (such as the
responses in instruction data). Sequences are filled with the dot-product heuristic (Panigrahy et
al., "Heuristics for Vector Bin Packing", 2011): among the examples that still fit, pick the one
whose demand has the largest dot product with the remaining capacity, both normalized by the limits.

Examples are partitioned into pools by seeded hash, and each pool is packed independently. No
examples are dropped, and a pool's overhead is at most the padding in its last, partial sequences.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from broadsheet.functions.sql import quoted
from broadsheet.llm.row_keys import with_tiebreaker
from broadsheet.llm.token_ids import ID_TYPE, tokenize_and_chunk
from broadsheet.sources.package import distribute_package

PLACEMENT_COLUMNS = ("sequence_id", "offset")


class SequenceLimits(NamedTuple):
    """Capacity limits for a single packed sequence."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096

    @property
    def longest_piece(self) -> int:
        """Maximum chunk length that fits even if every token contributes to the loss."""
        return min(self.tokens, self.loss_tokens)


def fill_sequences(
    demands: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each row of ``demands`` a sequence and token offset. Ties go to the earlier row."""
    capacity = np.array(limits)
    if ((demands < 0) | (demands > capacity)).any():
        raise ValueError(
            f"An example has a negative size or does not fit {limits}; cut it first"
        )
    demands_by_dim = np.ascontiguousarray(demands.T)
    weighted = demands_by_dim / capacity[:, None] ** 2
    sequences = np.full(len(demands), -1)
    offsets = np.zeros(len(demands), np.int64)
    sequence = 0
    while len(candidates := np.flatnonzero(sequences < 0)):
        remaining = capacity[:, None].copy()
        while len(candidates):
            best = candidates[
                (weighted.take(candidates, 1) * remaining).sum(0).argmax()
            ]
            sequences[best], offsets[best] = sequence, limits.tokens - remaining[0, 0]
            remaining[:, 0] -= demands_by_dim[:, best]
            candidates = candidates[
                (demands_by_dim.take(candidates, 1) <= remaining).all(0)
                & (candidates != best)
            ]
        sequence += 1
    return sequences, offsets


def pack_examples(
    examples: DataFrame,
    key_cols: Sequence[str],
    tokens_col: str,
    loss_tokens_col: str,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 2048,
    n_examples: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each example's ``sequence_id`` and token ``offset``, packing contiguously from 0.

    ``tokens_col`` and ``loss_tokens_col`` name the size columns; nulls count as 0. An example that
    exceeds a limit on its own raises an error. ``key_cols`` determine the pool and break ties, so
    the result is independent of partitioning. Rows with duplicate keys are all packed, but in the
    same pool; use ``with_tiebreaker`` if keys may be skewed. Sequence ids are not consecutive. Pass
    ``n_examples``, an upper bound on the row count, to skip counting the input.
    """
    if min(*limits, pool_size) < 1:
        raise ValueError("The limits and the pool size must be positive")
    distribute_package(examples.sparkSession)
    n_pools = (
        math.ceil((examples.count() if n_examples is None else n_examples) / pool_size)
        or 1
    )
    passthrough_cols = [
        quoted(name)
        for name in examples.columns
        if name.lower() not in PLACEMENT_COLUMNS
    ]
    hashed = examples.select(
        struct(*passthrough_cols).alias("row"),
        xxhash64(lit(seed), *map(quoted, key_cols)).alias("draw"),
        expr(f"coalesce(bigint({quoted(tokens_col)}), 0) AS tokens"),
        expr(f"coalesce(bigint({quoted(loss_tokens_col)}), 0) AS loss"),
    )

    def pack_pool(pool_key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("draw", "tokens", "loss")]
        )
        demands = np.column_stack(
            [pool["tokens"], np.ones(len(pool), np.int64), pool["loss"]]
        )
        sequences, offsets = fill_sequences(demands, limits)
        sequence_ids = sequences * n_pools + pool_key[0].as_py()
        return pa.table(
            [pool["row"], sequence_ids, offsets], ["row", *PLACEMENT_COLUMNS]
        )

    output_schema = (
        StructType([hashed.schema["row"]])
        .add(PLACEMENT_COLUMNS[0], "long")
        .add(PLACEMENT_COLUMNS[1], "long")
    )
    return (
        hashed.withColumn("pool", pmod("draw", lit(n_pools)))
        .groupBy("pool")
        .applyInArrow(pack_pool, output_schema)
        .select("row.*", *PLACEMENT_COLUMNS)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    key: str = "doc_id",
    text: str = "text",
    pool_size: int = 2048,
) -> DataFrame:
    """Tokenize whole documents, split those too long for one sequence, and pack the chunks.

    Returns the rows of ``tokenize_and_chunk`` with ``sequence_id`` and ``offset``. Every token
    contributes to the loss. Null or empty text produces only ``end_id``, and rows with null or
    duplicate keys are all packed. Texts are tokenized once, and their token ids are shuffled once.
    """
    max_chunk_length = limits.longest_piece
    # A token covers roughly one byte or more, so size the pools by bytes to avoid tokenizing twice.
    max_chunks_expr = (
        f"sum(1 + coalesce(octet_length({quoted(text)}), 0) DIV {max_chunk_length})"
    )
    max_chunks = docs.selectExpr(max_chunks_expr).first()[0] or 0
    docs, tiebreaker = with_tiebreaker(docs, key)
    chunks = tokenize_and_chunk(docs, tokenizer_path, end_id, max_chunk_length, text)
    key_cols = [key, tiebreaker, "start"]
    packed = pack_examples(
        chunks, key_cols, "length", "length", limits, pool_size, max_chunks
    )
    return packed.drop(tiebreaker)


def concat_binaries(array_expr: str) -> str:
    """Return a SQL expression that concatenates an array of binary values."""
    return f"aggregate({array_expr}, X'', (so_far, more) -> concat(so_far, more))"


def assemble_sequences(
    packed: DataFrame, length: int, pad_id: int, masks: Sequence[str] = ()
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``length`` and its ``segment_lengths``.

    ``masks`` names array columns with one flag per token, which are also concatenated and are
    padded with false. The packing limits bound the amount of data collected per sequence.
    """
    bytes_per_id = ID_TYPE.itemsize
    pad_hex = np.array([pad_id], ID_TYPE).tobytes().hex()
    mask_cols = list(map(quoted, masks))
    mask_padding = f"array_repeat(false, {length})"
    return (
        packed.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "ids", *mask_cols))).alias(
                "segments"
            )
        )
        .selectExpr(
            "sequence_id",
            f"rpad({concat_binaries('segments.ids')}, {length * bytes_per_id}, X'{pad_hex}') AS ids",
            f"transform(segments.ids, ids -> length(ids) DIV {bytes_per_id}) AS segment_lengths",
            *(
                f"slice(flatten(segments.{mask}) || {mask_padding}, 1, {length}) AS {mask}"
                for mask in mask_cols
            ),
        )
    )
