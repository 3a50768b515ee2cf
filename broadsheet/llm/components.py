"""Join-based connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from broadsheet.sources.workspace import materialize_as_parquet


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for every connected node except each component's minimum id.

    ``pairs_df`` is an edge list with columns ``id`` and ``other``. Each iteration attaches a node
    and its smaller neighbours to the smallest of them, and applies pointer jumping to move each
    node to its grandparent, as in Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014. The edge count never grows. High-degree nodes are only aggregated, or joined between
    materialized tables, where adaptive query execution splits the skewed partitions.
    """
    edges_df = materialize_as_parquet(
        pairs_df.filter("id != other").selectExpr(
            "greatest(id, other) AS id", "least(id, other) AS lower", "true AS moved"
        ),
        "edges",
    )
    while not edges_df.filter("moved").isEmpty():
        parent_aggs = (
            F.min("lower").alias("parent"),
            expr("min(lower) < max(lower) AS forked"),
        )
        parents_df = materialize_as_parquet(
            edges_df.groupBy("id").agg(*parent_aggs), "parents"
        )
        sibling_edges_df = (
            edges_df.join(parents_df.filter("forked"), "id")
            .filter("lower != parent")
            .selectExpr("lower AS id", "parent AS lower", "true AS moved")
        )
        shortcut_edges_df = parents_df.join(
            parents_df.selectExpr("id AS parent", "parent AS grandparent"),
            "parent",
            "left",
        ).selectExpr(
            "id",
            "nvl(grandparent, parent) AS lower",
            "grandparent IS NOT NULL AS moved",
        )
        edges_df = materialize_as_parquet(
            sibling_edges_df.unionByName(shortcut_edges_df), "edges"
        )
    return edges_df.selectExpr("id", "lower AS component")
