"""Near-duplicate detection using tensored MinHash LSH, verified against the full shingle sets.

1. Deduplicate documents with identical shingle sets by aggregation.
2. Drop half keys that occur in only one set, and pair the rest into table keys.
3. Merge overlapping buckets into *groups*, so each text is shuffled once or twice instead of once
   per table. Every bucket is fully contained in one group.
4. Compare each group's members within tasks, in *cells* of bounded size. Cells emit spanning links
   rather than all matching pairs. Nearly every group fits in one cell.
5. Partition larger groups into overlapping blocks, which connects large clusters of near duplicates
   at linear cost. ``large_groups`` then finds all remaining links across blocks.

Buckets and candidate lists are never truncated, and the block size does not affect the result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    row_number,
    sha2,
    struct,
    when,
    xxhash64,
)

from broadsheet.functions.sql import quoted
from broadsheet.llm.batches import (
    SLICE_BYTES,
    sanitize_text,
    release_memory,
    with_computed_fields,
)
from broadsheet.llm.components import connected_components
from broadsheet.llm.large_groups import find_remaining_links
from broadsheet.llm.minhash import SIGNATURE_SCHEMA, MinHashLSH
from broadsheet.llm.overlaps import intersection_sizes, find_component_roots
from broadsheet.llm.row_keys import has_duplicate_keys, with_tiebreaker
from broadsheet.sources.workspace import materialize_as_parquet

# Text size in bytes plus a fixed per-row overhead, which bounds the number of short texts per block.
WEIGHT = "octet_length(text) + 1024L"
# A group's blocks form a tree. One in BRIDGE_ODDS members is replicated to its parent block.
BRIDGE_ODDS = 8
CHILD_BLOCKS = 4


def _build_bucket_keys(signatures: DataFrame) -> DataFrame:
    """Return ``(member, table_key)`` for every LSH table where a set could collide with another."""
    half_keys = signatures.select("member", explode("halves").alias("half"))
    # Half keys shared by the same sets produce identical buckets, so identify them by a hash of
    # their members. For two near duplicates, this yields one table key instead of hundreds.
    half_key_stats = half_keys.groupBy("half").agg(
        count("*").alias("n_sets"), bit_xor(xxhash64("member")).alias("holders")
    )
    shared_keys = materialize_as_parquet(
        half_key_stats.filter("n_sets > 1").drop("n_sets"), "shared-halves"
    )
    keys_by_side = (
        half_keys.join(shared_keys, "half")
        .groupBy("member")
        .agg(
            expr("collect_set(holders) FILTER (WHERE (half & 1) = 0) AS lefts"),
            expr("collect_set(holders) FILTER (WHERE (half & 1) = 1) AS rights"),
        )
        .filter("size(lefts) > 0 AND size(rights) > 0")
    )
    return (
        materialize_as_parquet(keys_by_side, "sides")
        .select("member", "rights", explode("lefts").alias("left_half"))
        .select("member", "left_half", explode("rights").alias("right_half"))
        .select("member", xxhash64("left_half", "right_half").alias("table_key"))
    )


def _assign_candidate_groups(bucket_keys: DataFrame) -> DataFrame:
    """Merge overlapping buckets into groups and return ``(member, groups)``.

    A bucket's ``head`` is its lowest member. Its group is the lowest member that shares any bucket
    with that head.
    """
    min_max_aggs = F.min("member").alias("head"), F.max("member").alias("last")
    shared_buckets = (
        bucket_keys.groupBy("table_key")
        .agg(*min_max_aggs)
        .filter("head < last")
        .drop("last")
    )
    with_heads = bucket_keys.join(
        materialize_as_parquet(shared_buckets, "buckets"), "table_key"
    )
    heads = materialize_as_parquet(
        with_heads.groupBy("member").agg(collect_set("head").alias("heads")), "heads"
    )
    return (
        heads.select("member", explode("heads").alias("head"))
        .join(heads.selectExpr("member AS head", "array_min(heads) AS group"), "head")
        .groupBy("member")
        .agg(collect_set("group").alias("groups"))
    )


def _verify_candidates(cells: DataFrame, lsh: MinHashLSH) -> DataFrame:
    """Check exact Jaccard similarity within each cell and return spanning links ``(id, other)``."""

    def find_spanning_links(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        shingle_sets = lsh.shingle_lists(cell["text"].combine_chunks())
        if cell.nbytes > SLICE_BYTES // 4:
            release_memory()
        # Jaccard similarity is at least p percent if (100 + p) * |A & B| >= p * (|A| + |B|).
        thresholds = lsh.percent * shingle_sets.value_lengths().to_numpy().astype(
            np.int64
        )
        overlaps = intersection_sizes(
            shingle_sets, n_left=len(shingle_sets), first_right=0
        )
        roots = find_component_roots(
            overlaps, 100 + lsh.percent, thresholds, np.arange(len(shingle_sets))
        )
        links = pa.table({"id": cell["id"], "other": cell["id"].take(roots)})
        return links.filter(roots != np.arange(len(roots)))

    return (
        cells.select("group", "cell", "id", "text")
        .groupBy("group", "cell")
        .applyInArrow(find_spanning_links, cells.selectExpr("id", "id AS other").schema)
    )


def _own_blocks(members: DataFrame) -> DataFrame:
    """Build one cell per block, containing its members and a sample from its child blocks."""
    is_bridge = f"block > 0 AND pmod(xxhash64(member, 'bridge'), {BRIDGE_ODDS}) = 0"
    parent_block = f"(block - 1) DIV {CHILD_BLOCKS}"
    return members.selectExpr(
        "*", "pmod(member, nvl(n_blocks, 1)) AS block"
    ).selectExpr(
        "*",
        f"explode(if({is_bridge}, array(block, {parent_block}), array(block))) AS cell",
    )


def _find_duplicate_components(
    texts: DataFrame, signatures: DataFrame, lsh: MinHashLSH, block_bytes: int
) -> DataFrame:
    """Return ``(id, component)`` for each document connected to a lower id."""
    valid_signatures = signatures.filter("id IS NOT NULL AND n_shingles > 0")
    agg_exprs = [
        "min(id) AS id",
        "min(member) AS member",
        "count(*) AS n_copies",
        "first(halves) AS halves",
    ]
    distinct_sets = materialize_as_parquet(
        valid_signatures.groupBy("digest").agg(*map(expr, agg_exprs)), "sets"
    )
    duplicated_sets = distinct_sets.filter("n_copies > 1").selectExpr(
        "digest", "id AS other"
    )
    exact_links = valid_signatures.join(duplicated_sets, "digest").select("id", "other")

    candidates = materialize_as_parquet(
        texts.join(
            _assign_candidate_groups(_build_bucket_keys(distinct_sets)), "member"
        ),
        "candidates",
    )
    members = candidates.select(
        "member", "id", "text", explode("groups").alias("group")
    )
    group_sizes = members.groupBy("group").agg(
        expr(f"ceil(sum({WEIGHT}) / {block_bytes}) AS n_blocks")
    )
    large_groups = materialize_as_parquet(
        group_sizes.filter("n_blocks > 1"), "group-sizes"
    )
    links = _verify_candidates(
        _own_blocks(members.join(large_groups, "group", "left")), lsh
    )
    components = connected_components(exact_links.unionByName(links))
    if large_groups.isEmpty():
        return components

    large_group_members = members.join(large_groups, "group", "left_semi")
    remaining_links = find_remaining_links(
        large_group_members, components, lsh, block_bytes
    )
    if remaining_links.isEmpty():
        return components
    return connected_components(
        remaining_links.unionByName(components.selectExpr("id", "component AS other"))
    )


def near_duplicates(
    docs: DataFrame,
    lsh: MinHashLSH = MinHashLSH(),
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each row's key, ``n_shingles``, near-duplicate ``component_id`` and ``kept`` flag.

    The component id is the smallest key in the connected component, and that document is kept.
    Texts that are null or have no words are never linked. Neither are rows with a null key, which
    are kept and have a null component. Any number of rows sharing a key count as one document, with
    the links of all their texts. Each task holds about ``2 * block_bytes`` of text, or more if a
    single text is larger.
    """
    texts = docs.select(col(quoted(key)).alias("id"), sanitize_text(text).alias("text"))
    texts, tiebreaker = with_tiebreaker(texts, "id")
    # Identify rows by a member hash instead of their key to avoid skew from heavily repeated keys.
    texts = texts.select("id", xxhash64("id", tiebreaker).alias("member"), "text")
    with_signatures = with_computed_fields(
        texts, col("text"), lsh.signatures, SIGNATURE_SCHEMA
    )
    signatures = materialize_as_parquet(with_signatures.drop("text"), "signatures")
    components = _find_duplicate_components(texts, signatures, lsh, block_bytes)
    return signatures.join(components, "id", "left").select(
        col("id").alias(key),
        "n_shingles",
        coalesce("component", "id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def _deduplicate_by_key(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Keep one row with the maximum text value per key. Spark prunes rows before the shuffle."""
    fallback_key = when(
        col(quoted(key)).isNull(), sha2(sanitize_text(text), 256)
    ).alias("unkeyed")
    dedup_key = struct(col(quoted(key)).alias("key"), fallback_key).alias("identity")
    window = Window.partitionBy("identity").orderBy(col("row")[text].desc())
    return (
        docs.select(struct(*map(quoted, docs.columns)).alias("row"), dedup_key)
        .withColumn("turn", row_number().over(window))
        .filter("turn = 1")
        .select("row.*")
    )


def drop_near_duplicates(
    docs: DataFrame,
    lsh: MinHashLSH = MinHashLSH(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents that ``near_duplicates`` keeps, with their columns unchanged.

    Rows with the same key are deduplicated to one with the maximum text value. Rows with a null
    key are deduplicated by text.
    """
    flagged = near_duplicates(docs, lsh, key, text)
    duplicate_ids = materialize_as_parquet(
        flagged.filter("NOT kept").select(col(quoted(key)).alias("id")), "losers"
    )
    deduped_docs = (
        _deduplicate_by_key(docs, key, text) if has_duplicate_keys(docs, key) else docs
    )
    return deduped_docs.join(
        duplicate_ids, deduped_docs[quoted(key)] == duplicate_ids["id"], "left_anti"
    )
