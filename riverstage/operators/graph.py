"""Graph algorithms as iterative joins over an edge table with ``origin`` and ``target``.

River networks are long chains, so traversing one edge per iteration would take hundreds of
iterations. Each algorithm here doubles the distance covered per iteration. None has a depth limit,
and all handle duplicate edges, self-loops and cycles. Every iteration is materialized to the
shared scratch directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from riverstage.operators.dedup import first_per_key
from riverstage.operators.joins import LookupJoin, join_lookup, choose_lookup_join
from riverstage.scratch import materialize_as_parquet

# Maximum size of the multi-hop jump table, as a multiple of the edge table's size.
JUMP_TABLE_GROWTH = 8


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``origin`` to every other reachable node."""
    paths = materialize_as_parquet(_simplify_edges(edges).withColumn("hops", lit(1)))
    # Invariant: all shortest paths of up to ``stride`` hops are known. Any longer one starts with
    # a shortest path of exactly that length, so only those need extending.
    stride = 1
    while not (frontier := paths.filter(col("hops") == stride)).isEmpty():
        extended = _compose_paths(frontier, paths).withColumn(
            "hops", col("hops") + stride
        )
        paths = materialize_as_parquet(
            paths.unionByName(extended)
            .groupBy("origin", "target")
            .agg(F.min("hops").alias("hops"))
        )
        stride *= 2
    return paths


def nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and the ``hops`` from it for each reachable ``node``.

    ``sources`` has a ``node`` column; ties go to the lowest source. This is a breadth-first search
    that advances ``stride`` edges per iteration. The stride doubles only while the jump table stays
    small, so a high-degree node costs extra iterations instead of a cross product of its
    neighbours.
    """
    visited = materialize_as_parquet(
        sources.select(
            "node", col("node").alias("source"), lit(0).alias("hops")
        ).distinct()
    )
    jumps = materialize_as_parquet(_exclude_edges_into(_simplify_edges(edges), visited))
    max_jump_rows = JUMP_TABLE_GROWTH * jumps.count()
    stride, visited_count = 1, visited.count()
    while True:
        origins = visited.withColumnRenamed("node", "origin")
        candidates = join_lookup(
            jumps, origins, ["origin"], spread_by=["target"]
        ).select(
            col("target").alias("node"), "source", (col("hops") + stride).alias("hops")
        )
        nearest = first_per_key(candidates, ["node"], ["hops", "source"])
        visited = materialize_as_parquet(visited.unionByName(nearest).hint("rebalance"))
        previous_count = visited_count
        visited_count = visited.count()
        if visited_count == previous_count:
            return visited
        next_jumps = _exclude_edges_into(jumps, visited)
        if _count_composed_paths(jumps, next_jumps) <= max_jump_rows:
            next_jumps = _compose_paths(jumps, next_jumps).distinct()
            stride *= 2
        jumps = materialize_as_parquet(next_jumps)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with ``component``, the lowest node in its component.

    Edges are treated as undirected. Uses the alternating large-star and small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), under which the edge
    table never grows. The root of a large component becomes a hot key, so the joins are
    skew-safe lookup joins.
    """
    endpoints = ("origin", "target")
    oriented = edges.select(
        greatest(*endpoints).alias("origin"), least(*endpoints).alias("target")
    )
    current_edges = materialize_as_parquet(_simplify_edges(oriented))
    join = choose_lookup_join(current_edges)
    while not _is_star_forest(current_edges):
        current_edges = materialize_as_parquet(
            _small_star(_large_star(current_edges, join), join)
        )
    node = explode(array(*endpoints)).alias("node")
    return current_edges.select(node, col("target").alias("component")).distinct()


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.select("origin", "target")
        .filter(col("origin") != col("target"))
        .distinct()
    )


def _compose_paths(first: DataFrame, second: DataFrame) -> DataFrame:
    """Join paths in ``first`` to the paths in ``second`` that continue them, dropping self-loops.

    The result takes ``origin`` from ``first`` and all other columns from ``second``.
    """
    incoming = first.select("origin", col("target").alias("via"))
    outgoing = second.withColumnRenamed("origin", "via")
    joined = join_lookup(incoming, outgoing, ["via"], spread_by=["origin"])
    return joined.filter(col("origin") != col("target")).drop("via")


def _count_composed_paths(first: DataFrame, second: DataFrame) -> float:
    """Compute the row count of the join in ``_compose_paths`` without running that join."""
    in_degrees = first.groupBy(col("target").alias("via")).agg(
        count("*").alias("arriving")
    )
    out_degrees = second.groupBy(col("origin").alias("via")).agg(
        count("*").alias("leaving")
    )
    path_count = col("arriving").cast("double") * col("leaving")
    return in_degrees.join(out_degrees, "via").agg(F.sum(path_count)).first()[0] or 0


def _exclude_edges_into(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return edges.join(nodes.select(col("node").alias("target")), "target", "left_anti")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("origin").agg(F.min("target").alias("lowest"))


def _large_star(edges: DataFrame, join: LookupJoin) -> DataFrame:
    """Redirect each edge to its target's lowest neighbour, if that is lower than the target."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("origin", "target")
    return join(edges, min_neighbours, ["target"], ["origin"], "left").select(
        "origin", coalesce("lowest", "target").alias("target")
    )


def _small_star(edges: DataFrame, join: LookupJoin) -> DataFrame:
    """Connect each node and its other lower neighbours to its lowest neighbour."""
    is_min_edge = col("target") == col("lowest")
    origin = when(is_min_edge, col("origin")).otherwise(col("target"))
    return (
        join(edges, _min_neighbours(edges), ["origin"], ["target"], "inner")
        .select(origin.alias("origin"), col("lowest").alias("target"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edge."""
    endpoints = edges.unpivot([], ["origin", "target"], "role", "node")
    has_extra_edges = bool_or(col("role") == "origin") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
