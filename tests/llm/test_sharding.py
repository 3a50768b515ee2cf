"""Test that shards are balanced, preserve the source mixture and do not depend on partitioning."""

from collections import Counter
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq

from broadsheet.llm import queries
from broadsheet.llm.sharding import assign_shards, write_shards
from tests.support import rows


def assert_balanced_contiguous_shards(assignments, n_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (s, slot) for s in range(n_shards) for slot in range(sizes[s])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1


def test_manifest_describes_every_document(spark, mixed_corpus, texts):
    manifest = rows(queries.mixture_shards(spark, mixed_corpus))
    encoded = [(text or "").encode() for text in texts]
    assert [row[:4] for row in manifest] == [
        (i, len(text) + 1, crc32(text), "rows") for i, text in enumerate(encoded)
    ]
    assert_balanced_contiguous_shards([row[4:6] for row in manifest], 16)


def test_shards_preserve_source_mixture_regardless_of_partitioning(
    spark, many_partitions
):
    source_expr = "CASE WHEN id < 1500 THEN 'hot' WHEN id < 2400 THEN string(id % 5) END AS source"
    docs = spark.range(2503).selectExpr("id AS doc_id", source_expr)
    assignments = rows(assign_shards(docs, 7))
    assert_balanced_contiguous_shards([row[2:] for row in assignments], 7)
    source_shard_counts = Counter(row[1:3] for row in assignments)
    for source, total in Counter(row[1] for row in assignments).items():
        assert all(
            abs(source_shard_counts[source, shard] - total / 7) <= 2.5
            for shard in range(7)
        )
    assert rows(assign_shards(docs.repartition(3), 7)) == assignments
    assert rows(assign_shards(docs, 7, seed=1)) != assignments


def test_single_row_sources_are_distributed_across_shards(spark):
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", "if(id < 1600, -1, id) AS source"
    )
    counts = Counter(
        row.shard for row in assign_shards(docs, 4).filter("source > 0").collect()
    )
    assert all(70 < counts[shard] < 130 for shard in range(4))


def test_duplicate_rows_get_unique_slots_and_are_written_in_order(frame, tmp_path):
    data = [(None, None), (None, None), (1, "a"), (1, "a"), (1, "b")] * 9
    write_shards(
        assign_shards(frame(data, "doc_id long, source string"), 4), f"{tmp_path}/out"
    )
    for shard, size in enumerate([12, 11, 11, 11]):
        files = sorted(Path(tmp_path, f"out/shard={shard}").glob("part-*"))
        assert [s for f in files for s in pq.read_table(f)["slot"].to_pylist()] == list(
            range(size)
        )
