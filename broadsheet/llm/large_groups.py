"""Find the remaining near-duplicate links in candidate groups too large for one task.

Blockwise comparison connects most of a large group. Three exact steps find the remaining links,
each processing only what the previous step left unresolved:

1. Drop members with too many unique shingles to reach the similarity threshold.
2. Encode each remaining member as its *deviation*: the symmetric difference between its shingles
   and the group's consensus. Two sets have the same symmetric difference as their deviations, so
   each gets an *excess* score, and they are linked if the weighted overlap of their deviations
   reaches the sum of their scores. Pairs whose scores sum to 0 or less need no comparison, which
   links a text to all its close copies in linear time.
3. Compare members still outside the main component with all others, in cells of two bounded blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    size,
    struct,
)

from broadsheet.llm.batches import sliced_udf
from broadsheet.llm.minhash import MinHashLSH
from broadsheet.llm.overlaps import intersection_sizes, find_component_roots
from broadsheet.sources.workspace import materialize_as_parquet

# Deviation size in bytes plus a fixed per-row overhead, which bounds the row count of a block.
WEIGHT = "8L * size(deviation) + 256"


def _with_shingles(members: DataFrame, lsh: MinHashLSH) -> DataFrame:
    """Replace ``text`` with its ``shingles`` and their count, ``size``."""
    shingles = sliced_udf(members.sparkSession, lsh.shingle_lists, "array<long>")(
        "text"
    )
    shingled = members.withColumn("shingles", explode(array(shingles)))
    return shingled.drop("text").withColumn("size", size("shingles"))


def _filter_linkable_members(members: DataFrame, lsh: MinHashLSH) -> DataFrame:
    """Drop members that share too few shingles with their group, e.g. only a quoted passage."""
    unlinkable = (
        _with_shingles(members, lsh)
        .select("group", "member", "size", explode("shingles").alias("shingle"))
        .groupBy("group", "shingle")
        .agg(
            *map(
                expr,
                ["count(*) AS n_holders", "min(member) AS member", "min(size) AS size"],
            )
        )
        .filter("n_holders = 1")
        .groupBy("group", "member", "size")
        .agg(count("*").alias("n_own"))
        .filter(f"100L * (size - n_own) < {lsh.percent}L * size")
    )
    return members.join(
        materialize_as_parquet(unlinkable, "unlinkable"),
        ["group", "member"],
        "left_anti",
    )


def _compute_deviations(members: DataFrame, lsh: MinHashLSH) -> DataFrame:
    """Compute each member's ``deviation`` and ``excess``, given its group size in ``n_members``.

    The consensus is the set of shingles found in a majority of members, so it is at most twice the
    mean set size.
    """
    shingle_sets = _with_shingles(members, lsh)
    consensus = (
        shingle_sets.select("group", "n_members", explode("shingles").alias("shingle"))
        .groupBy("group", "n_members", "shingle")
        .count()
        .filter("2 * count > n_members")
        .groupBy("group")
        .agg(collect_list("shingle").alias("consensus"))
    )
    deviation_expr = (
        "concat(array_except(shingles, consensus), array_except(consensus, shingles))"
    )
    # At a threshold of p percent, sets A and B that differ in d shingles are linked if
    # (100 + p) * d <= (100 - p) * (|A| + |B|).
    excess_expr = (
        f"{100 + lsh.percent}L * size(deviation) - {100 - lsh.percent}L * size"
    )
    return (
        shingle_sets.join(
            materialize_as_parquet(consensus, "consensus"), "group", "left"
        )
        .withColumn("consensus", expr("nvl(consensus, array())"))
        .withColumn("deviation", expr(deviation_expr))
        .selectExpr(
            "group", "member", "component", "deviation", f"{excess_expr} AS excess"
        )
    )


def _link_to_hubs(deviations: DataFrame) -> DataFrame:
    """Return guaranteed links ``(group, component, other)`` to each group's min-excess member."""
    min_excess = deviations.groupBy("group", "component").agg(
        F.min("excess").alias("excess")
    )
    hubs = deviations.groupBy("group").agg(
        F.min(struct("excess", "component")).alias("hub")
    )
    return (
        min_excess.join(materialize_as_parquet(hubs, "hubs"), "group")
        .filter("excess + hub.excess <= 0 AND component != hub.component")
        .selectExpr("group", "component", "hub.component AS other")
    )


def _block_pairs(deviations: DataFrame, block_bytes: int) -> DataFrame:
    """Build cells that pair each member outside its group's main component with all others."""
    layout = (
        deviations.groupBy("group", "component")
        .agg(expr(f"sum({WEIGHT}) AS weight"))
        .groupBy("group")
        .agg(
            expr("max_by(component, struct(weight, component)) AS main"),
            expr(f"ceil(max(weight) / {block_bytes}) AS main_blocks"),
            expr(f"ceil((sum(weight) - max(weight)) / {block_bytes}) AS stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )
    main_block_expr = "stray_blocks + pmod(member, main_blocks)"
    return (
        deviations.join(materialize_as_parquet(layout, "block-layout"), "group")
        .selectExpr(
            "*",
            f"if(component = main, {main_block_expr}, pmod(member, stray_blocks)) AS block",
            "explode(sequence(0, stray_blocks + if(component = main, 0, main_blocks) - 1)) AS met",
        )
        .selectExpr(
            "*", "shiftleft(least(block, met), 32) + greatest(block, met) AS cell"
        )
    )


def _compare_blocks(cells: DataFrame, threshold_percent: int) -> DataFrame:
    """Compare each cell's blocks and return spanning links ``(id, other)`` between components."""

    def find_spanning_links(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("block")
        blocks = cell["block"].to_numpy()
        # If the cell has only one block, compare that block with itself.
        n_left = (blocks == blocks[0]).sum()
        first_right = (blocks != blocks[-1]).sum()
        overlaps = intersection_sizes(
            cell["deviation"].combine_chunks(), n_left, first_right
        )
        encoded = cell["component"].combine_chunks().dictionary_encode()
        excess = cell["excess"].to_numpy()
        component_ids = encoded.indices.to_numpy()
        roots = find_component_roots(
            overlaps, 2 * (100 + threshold_percent), excess, component_ids
        )
        links = pa.table(
            {"id": encoded.dictionary, "other": encoded.dictionary.take(roots)}
        )
        return links.filter(roots != np.arange(len(roots)))

    return (
        cells.select("group", "cell", "block", "component", "deviation", "excess")
        .groupBy("group", "cell")
        .applyInArrow(
            find_spanning_links,
            cells.selectExpr("component AS id", "component AS other").schema,
        )
    )


def find_remaining_links(
    members: DataFrame, components: DataFrame, lsh: MinHashLSH, block_bytes: int
) -> DataFrame:
    """Return links ``(id, other)`` that merge components with near duplicates in the same group.

    ``members`` has the columns ``group``, ``member`` (a row hash), ``id`` and ``text``.
    ``components`` maps an ``id`` to its current ``component``; unmapped ids are their own component.
    """
    with_components = _filter_linkable_members(members, lsh).join(
        components, "id", "left"
    )
    columns = "group", "member", "text", "nvl(component, id) AS component"
    members = materialize_as_parquet(
        with_components.selectExpr(*columns).repartition("member"), "large-groups"
    )
    disconnected_groups = (
        members.groupBy("group")
        .agg(
            count("*").alias("n_members"),
            expr("min(component) < max(component) AS divided"),
        )
        .filter("divided")
    )
    disconnected_groups = materialize_as_parquet(disconnected_groups, "divided-groups")
    if disconnected_groups.isEmpty():
        return components.selectExpr("id", "component AS other").limit(0)

    deviations = materialize_as_parquet(
        _compute_deviations(members.join(disconnected_groups, "group"), lsh),
        "deviations",
    )
    hub_links = materialize_as_parquet(_link_to_hubs(deviations), "hub-links")
    merged = deviations.join(hub_links, ["group", "component"], "left")
    merged = merged.withColumn("component", coalesce("other", "component"))
    block_links = _compare_blocks(_block_pairs(merged, block_bytes), lsh.percent)
    return materialize_as_parquet(
        block_links.unionByName(hub_links.selectExpr("component AS id", "other")),
        "links",
    )
