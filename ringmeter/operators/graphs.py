"""Connected components and chain resolution, in a number of iterations logarithmic in the longest path."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, struct

from ringmeter.operators.keyed import left_join_null_safe
from ringmeter.sources.scratch import materialize_checkpoint


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.min(least("node", "other")).alias("least")
    )
    return left_join_null_safe(edges, min_neighbours, ["node"])


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("low"))
    )
    return degrees.filter("low < node AND degree > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(node, other)`` to ``root``, the smallest node in its component.

    Roots themselves have no row. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increase the edge count.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize_checkpoint(oriented_edges.filter("node != other").distinct())
    while not _is_star_forest(edges):
        large_star = _with_min_neighbour(_symmetrise_edges(edges)).filter(
            "other > node"
        )
        small_star = _with_min_neighbour(
            large_star.selectExpr("other AS node", "least AS other")
        )
        relinked = small_star.selectExpr(
            "explode(array(node, other)) AS node", "least AS other"
        )
        edges = materialize_checkpoint(relinked.filter("node != other").distinct())
    return edges.withColumnRenamed("other", "root")


def resolve_chains(
    links: DataFrame, key: str, merge_exprs: Mapping[str, str]
) -> DataFrame:
    """Follow each row's ``onward`` pointer, which references another row's key, until it is null.

    Each row represents a segment of its chain. ``merge_exprs`` maps a column to the SQL that merges it with the
    same column of the next segment, ``rest``. Pointer jumping doubles the segment length on every iteration.
    Chains may converge but must not contain cycles.
    """
    merged_cols = [
        f"if(rest IS NULL, {name}, {sql}) AS {name}"
        for name, sql in merge_exprs.items()
    ]
    segments = materialize_checkpoint(links.select(key, "onward", *merge_exprs))
    resolved = segments.filter("onward IS NULL")
    while not (unresolved := segments.filter("onward IS NOT NULL")).isEmpty():
        next_segments = resolved.unionByName(unresolved).select(
            col(key).alias("onward"), struct("onward", *merge_exprs).alias("rest")
        )
        joined = left_join_null_safe(unresolved, next_segments, ["onward"])
        segments = materialize_checkpoint(
            joined.selectExpr(key, "rest.onward AS onward", *merged_cols)
        )
        resolved = resolved.unionByName(segments.filter("onward IS NULL"))
    return resolved
