"""Sequence packing for instruction data: one example per conversation, with loss on responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, sha2

from broadsheet.functions.sql import quoted
from broadsheet.llm.packing import SequenceLimits, concat_binaries, pack_examples
from broadsheet.llm.token_ids import ID_TYPE, tokenize_and_chunk
from broadsheet.operators.ordering import running_totals
from broadsheet.sources.workspace import materialize_as_parquet


def _build_examples(chunks: DataFrame, limits: SequenceLimits) -> DataFrame:
    """Concatenate each conversation's chunks in order, splitting it only if it exceeds a limit.

    Positions are running totals over range partitions, so no task has to collect more than one
    example into a group.
    """
    sum_exprs = {"reached": "length", "loss": "if(bears_loss, length, 0)"}
    order_cols = ["turn", "digest", "bears_loss", "start"]
    within_limits = (
        f"all_reached <= {limits.tokens} AND all_loss <= {limits.loss_tokens}"
    )
    bytes_per_id = ID_TYPE.itemsize
    return (
        running_totals(chunks, ["conversation"], order_cols, sum_exprs)
        .selectExpr(
            "*",
            "reached - length AS begun",
            f"if({within_limits}, {limits.tokens}, {limits.longest_piece}) AS stride",
        )
        .selectExpr(
            "*", "explode(sequence(begun - begun % stride, reached - 1, stride)) AS cut"
        )
        .selectExpr(
            "conversation",
            "cut",
            "bears_loss",
            "greatest(begun, cut) AS position",
            "int(least(reached, cut + stride) - position) AS size",
            f"substring(ids, int(position - begun) * {bytes_per_id} + 1, size * {bytes_per_id}) AS part",
        )
        .groupBy("conversation", "cut")
        .agg(
            expr("sum(size) AS length"),
            expr("sum(if(bears_loss, size, 0)) AS loss_tokens"),
            expr(
                "sort_array(collect_list(struct(position, size, bears_loss, part))) AS parts"
            ),
        )
        .selectExpr(
            "conversation",
            "cut AS start",
            "length",
            "loss_tokens",
            f"{concat_binaries('parts.part')} AS ids",
            "flatten(transform(parts, it -> array_repeat(it.bears_loss, it.size))) AS loss_mask",
        )
    )


def pack_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    loss_roles: Sequence[str] = ("assistant",),
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Tokenize each turn, append ``end_id``, and pack the conversations into sequences.

    Returns one row per example with its key, ``start`` within the conversation, ``length``,
    ``loss_tokens``, ``ids``, a ``loss_mask`` marking tokens from ``loss_roles``, ``sequence_id``
    and ``offset``. A conversation within the limits is one example; longer ones are split.

    Null keys form one conversation. Null turn numbers sort first, null roles are excluded from the
    loss, and null or empty text produces only ``end_id``. Duplicate turns are dropped, and distinct
    turns with the same number are ordered by text digest. Empty input produces no examples.
    """
    distinct_turns = turns.select(
        col(quoted(key)).alias("conversation"),
        col(quoted(turn)).alias("turn"),
        col(quoted(role)).isin(*loss_roles).eqNullSafe(True).alias("bears_loss"),
        sha2(quoted(text), 256).alias("digest"),
        col(quoted(text)).alias("text"),
    ).distinct()
    chunks = tokenize_and_chunk(
        distinct_turns, tokenizer_path, end_id, limits.longest_piece
    )
    examples = materialize_as_parquet(
        _build_examples(materialize_as_parquet(chunks, "turn-pieces"), limits),
        "examples",
    )
    packed = pack_examples(
        examples, ["conversation", "start"], "length", "loss_tokens", limits
    )
    return packed.withColumnRenamed("conversation", key)
