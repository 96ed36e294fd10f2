"""Connected components and shortest paths for nodes linked by a shared key.

Input is a table of distinct ``(node, key)`` memberships with bigint nodes. A key's nodes are never
expanded into all pairs, so even a key shared by a third of all nodes costs one row per node.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import salted_join, skew_join
from tillroll.workspace import materialize

# Pointer jumping would never terminate on a cycle, so stop at a length that exceeds any int.
_INFINITE_DISTANCE = 2**31


def find_shared_memberships(
    memberships: DataFrame, join: Callable = skew_join
) -> DataFrame:
    """Return memberships of keys with multiple nodes, adding the key's lowest node as ``hub``."""
    hubs = (
        memberships.groupBy("key")
        .agg(F.min("node").alias("hub"), F.max("node").alias("_highest"))
        .filter(F.col("hub") < F.col("_highest"))
        .drop("_highest")
    )
    return join(memberships, hubs, ["key"])


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each linked ``node`` with ``component`` (lowest node id) and ``component_size``."""
    memberships = materialize(memberships, "memberships")
    edges = find_shared_memberships(memberships, salted_join).withColumnRenamed(
        "hub", "neighbour"
    )
    return connected_components_from_edges(edges, memberships.count())


def connected_components_from_edges(
    edges: DataFrame, rows: int | None = None
) -> DataFrame:
    """Compute ``connected_components`` from an edge list of ``node`` and ``neighbour``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each step merges nodes that
    choose the same label. The graph shrinks by a constant factor per step, so a chain of any length
    takes a logarithmic number of steps, and the first step dominates the cost. Intermediate tables
    use fewer files as the graph shrinks; ``rows``, the estimated edge count, sizes the first one.
    """
    edges = materialize(_normalize_edges(edges), "edges", rows)
    mappings: list[DataFrame] = []
    while (num_edges := edges.count()) or not mappings:
        mappings.append(
            materialize(_choose_labels(edges, step=len(mappings)), "merges", num_edges)
        )
        edges = materialize(_contract_edges(edges, mappings[-1]), "edges", num_edges)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = skew_join(
            mapping, labels.toDF("label", "later"), ["label"], "left"
        ).select("node", F.coalesce("later", "label").alias("label"))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return skew_join(labels, components, ["label"]).drop("label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("node", "neighbour"), F.greatest("node", "neighbour")
    return (
        edges.filter("node <> neighbour")
        .select(*endpoints)
        .toDF("node", "neighbour")
        .distinct()
    )


def _choose_labels(edges: DataFrame, step: int) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours under this step's ordering.

    Any of these labels would be correct. A random ordering contracts chains quickly but large
    stars slowly, so the first step orders by id, which puts hubs first, and on odd steps a leaf
    is labelled with its only neighbour.
    """

    def priority(column: str) -> Column:
        return F.xxhash64(F.lit(step), column) if step else F.col(column)

    own_label = F.when(priority("node") < priority("neighbour"), F.col("node"))
    label = F.min_by("label", priority("label"))
    if step % 2:
        label = F.when(F.count("*") == 1, F.min("neighbour")).otherwise(label)
    return (
        edges.union(edges.select("neighbour", "node"))
        .withColumn("label", own_label.otherwise(F.col("neighbour")))
        .groupBy("node")
        .agg(label.alias("label"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract the graph by replacing both endpoints of each edge with their labels."""
    half = (
        skew_join(edges, labels, ["node"])
        .select("neighbour", "label")
        .toDF("node", "neighbour")
    )
    full = (
        skew_join(half, labels, ["node"])
        .select("label", "neighbour")
        .toDF("node", "neighbour")
    )
    return _normalize_edges(full)


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node``, ``hops`` and ``source`` for every node reachable from ``sources``.

    ``hops`` is the shortest distance to any source, and ``source`` is the lowest source id at that
    distance. In each step, nodes whose distance changed propagate it through their keys, until
    convergence. Chains also use pointer jumping, with jumps doubling in length each step until
    they reach the chain's ends. The step count therefore grows with the number of branch points on
    a shortest path, but only logarithmically with the length of the chains between them.
    """
    shared = find_shared_memberships(
        materialize(memberships, "memberships"), salted_join
    )
    links = materialize(shared.select("node", "key"), "links")
    jumps = materialize(_build_chain_jumps(links), "jumps")
    seeds = sources.distinct().selectExpr(
        "node", "0L AS hops", "node AS source", "true AS is_new"
    )
    distances = materialize(seeds, "distances")
    while not distances.filter("is_new").isEmpty():
        if not jumps.filter("onward IS NOT NULL").isEmpty():
            jumps = materialize(_double_jumps(jumps), "jumps")
        distances = materialize(_relaxed(distances, links, jumps), "distances")
    return distances.select("node", F.col("hops").cast("int"), "source")


def _build_chain_jumps(links: DataFrame) -> DataFrame:
    """Build single-hop jump pointers into and out of every node with exactly two neighbours.

    A jump starts at ``node``, goes through ``first`` and ends at ``far`` after ``length`` hops.
    ``onward`` is the node after ``far``, or null at the end of the chain.
    """
    key_stats = links.groupBy("key").agg(F.min("node"), F.max("node"), F.count("*"))
    neighbour = F.expr("CASE WHEN holders = 2 THEN if(node = low, high, low) END")
    chain_nodes = (
        skew_join(links, key_stats.toDF("key", "low", "high", "holders"), ["key"])
        .select("node", neighbour.alias("partner"))
        .distinct()
        .groupBy("node")
        .agg(F.min("partner"), F.max("partner"), F.count("*"))
        .toDF("middle", "one", "other", "partners")
        .filter("partners = 2 AND one < other")
    )
    initial_jumps = F.expr(
        "stack(4, one, middle, other, other, middle, one, middle, one, NULL, middle, other, NULL)"
    )
    return (
        chain_nodes.select(initial_jumps.alias("node", "first", "onward"))
        .groupBy("node", "first")
        .agg(F.max("onward").alias("onward"))
        .selectExpr("node", "first", "first AS far", "onward", "1L AS length")
    )


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Run one pointer-doubling step, extending each jump by the one starting at its endpoint."""
    next_jumps = jumps.toDF("far", "onward", "next_far", "next_onward", "next_length")
    length = F.col("length") + F.zeroifnull("next_length")
    return skew_join(jumps, next_jumps, ["far", "onward"], "left").select(
        "node",
        "first",
        F.coalesce("next_far", "far").alias("far"),
        F.when(length < _INFINITE_DISTANCE, F.col("next_onward")).alias("onward"),
        length.alias("length"),
    )


def _relaxed(known: DataFrame, links: DataFrame, jumps: DataFrame) -> DataFrame:
    """Relax the ``known`` distances over links and jumps, setting ``is_new`` where they improve."""
    nearest = F.min(F.struct("hops", "source")).alias("nearest")
    key_distances = (
        skew_join(links, known.filter("is_new"), ["node"]).groupBy("key").agg(nearest)
    )
    via_keys = skew_join(links, key_distances, ["key"]).selectExpr(
        "node", "nearest.hops + 1 AS hops", "nearest.source"
    )
    via_jumps = skew_join(
        jumps, known.withColumnRenamed("node", "far"), ["far"]
    ).selectExpr("node", "hops + length AS hops", "source")
    candidates = via_keys.unionByName(via_jumps).withColumn("is_new", F.lit(True))
    return (
        candidates.unionByName(known.withColumn("is_new", F.lit(False)))
        .groupBy("node")
        .agg(F.min(F.struct("hops", "source", "is_new")).alias("best"))
        .select("node", "best.*")
    )
