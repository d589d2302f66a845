"""Connected components using only DataFrame operations.

Every step is either an aggregation with a partial phase or an equi-join that Spark can split, so
skew is tolerated: a single component or bucket may hold any fraction of the nodes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftloom.llm.tables import Materializer
from shiftloom.operators.combine import join_lookup

_TILE_NODES = 256
_LARGE_BUCKET_NODES = 32


def connected_components(edges: DataFrame, keep: Materializer) -> DataFrame:
    """Compute the connected components of an edge list with columns ``a`` and ``b``.

    Returns ``node`` and ``component``, the smallest node it is connected to. The smallest node of
    each component gets no row of its own. ``keep`` materializes the edges of each iteration.

    In each iteration, every node picks its smallest neighbour as its parent, the edge to the parent
    is redirected to the grandparent, and all other edges move to the parents of their endpoints.
    This is Liu and Tarjan's connect, shortcut and alter scheme, which converges in a
    polylogarithmic number of iterations.
    """
    ordered_endpoints = [
        F.greatest("a", "b").alias("node"),
        F.least("a", "b").alias("lower"),
    ]
    edges = keep(edges.filter("a != b").select(ordered_endpoints).distinct())
    while not _is_star_forest(edges):
        parents = edges.groupBy("node").agg(F.min("lower").alias("parent"))
        with_parents = join_lookup(
            join_lookup(edges, parents, ["node"]),
            parents.toDF("lower", "above"),
            ["lower"],
        )
        updated_edges = with_parents.select(
            F.expr("if(lower = parent, node, parent)").alias("a"),
            F.coalesce("above", "lower").alias("b"),
        )
        edges = keep(
            updated_edges.filter("a != b").select(ordered_endpoints).distinct()
        )
    return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, lower, false) AS (node, is_upper)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_upper) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def find_bucket_components(
    nodes: DataFrame,
    is_similar: Callable[[Column, Column], Column],
    keep: Materializer,
    prefilter: Callable[[Column, Column], Column] = lambda left, right: F.lit(True),
) -> DataFrame:
    """Run :func:`connected_components` on node pairs that share a bucket and pass ``is_similar``.

    ``nodes`` is a materialized table of distinct ``node``, its ``content`` and a ``buckets`` array.

    The result is the same as comparing all pairs in every bucket. However, members are first
    compared only with their bucket's most central member, which connects a group of near-duplicates
    in linear time. Only members outside the bucket's largest component are then compared with the
    rest, once per pair, no matter how many buckets the pair shares.

    For buckets that also collect unrelated nodes, ``prefilter`` cheaply checks whether two contents
    form a candidate pair. It applies to the remaining pairs that share only large buckets.
    """
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = keep(join_lookup(members, bucket_sizes, ["bucket"], "inner"))
    contents = nodes.select("node", "content")
    initial_components = connected_components(
        _find_edges_to_centres(members, contents, is_similar), keep
    )
    unresolved = keep(
        _find_unresolved_nodes(members.filter("size > 2"), initial_components).join(
            contents, "node"
        )
    )
    cross_edges = keep(_find_cross_component_edges(unresolved, is_similar, prefilter))
    if cross_edges.isEmpty():
        return initial_components
    merged = connected_components(cross_edges, keep)
    relabelled = with_components(initial_components.toDF("follower", "node"), merged)
    return keep(merged.union(relabelled.select("follower", "component")))


def _find_edges_to_centres(
    members: DataFrame, contents: DataFrame, is_similar: Callable
) -> DataFrame:
    centrality = members.groupBy("node").agg(F.sum("size").alias("centrality"))
    centre = F.max(F.struct("centrality", "node"))["node"].alias("b")
    centres = members.join(centrality, "node").groupBy("bucket").agg(centre)
    pairs = join_lookup(members, centres, ["bucket"]).select(
        F.col("node").alias("a"), "b"
    )
    pairs = pairs.filter("a != b").distinct()
    with_contents = pairs.join(contents.toDF("a", "first"), "a").join(
        contents.toDF("b", "second"), "b"
    )
    return with_contents.filter(is_similar(F.col("first"), F.col("second"))).select(
        "a", "b"
    )


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Collect each node's memberships in multi-component buckets as ``places``, smallest bucket first.

    ``stray`` marks memberships where the node is outside the bucket's largest component.
    """
    labelled = with_components(members, components)
    component_sizes = labelled.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.count("*").alias("components"),
    )
    membership = F.struct(
        "size",
        "bucket",
        (F.col("component") != F.col("largest")).alias("stray"),
        F.ceil(F.col("size") / _TILE_NODES).alias("tiles"),
    )
    unresolved = join_lookup(
        labelled, bucket_stats.filter("components > 1"), ["bucket"], "inner"
    )
    memberships = F.sort_array(F.collect_list(membership)).alias("places")
    return unresolved.groupBy("node", "component").agg(memberships)


def _find_cross_component_edges(
    unresolved: DataFrame, is_similar: Callable, prefilter: Callable
) -> DataFrame:
    """Compare nodes outside a bucket's largest component with members of its other components.

    Large buckets are split into tiles to spread the work across tasks. A pair appears in every
    bucket it shares, but is compared only in the smallest one.
    """
    members = unresolved.select(
        "*", F.posexplode("places").alias("number", "place")
    ).selectExpr(
        "node",
        "component",
        "content",
        "place.*",
        "slice(places.bucket, 1, number) AS earlier",
    )
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    minority_members = members.filter("stray").withColumn("tile", all_tiles).alias("x")
    salted_members = members.withColumn(
        "tile", F.pmod(F.xxhash64("node"), "tiles")
    ).alias("y")
    is_cross_component = F.expr("if(y.stray, x.component < y.component, true)")
    contents = F.col("x.content"), F.col("y.content")
    is_candidate = (F.col("x.size") <= _LARGE_BUCKET_NODES) | prefilter(*contents)
    should_compare = (
        is_cross_component & is_candidate & ~F.arrays_overlap("x.earlier", "y.earlier")
    )
    matches = minority_members.join(salted_members, ["bucket", "tile"]).filter(
        F.when(should_compare, is_similar(*contents))
    )
    return matches.select("x.component", "y.component").toDF("a", "b").distinct()
