"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.lookup import join_aggregate
from quayside.workspace import Scratch


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_aggregate(edges, _find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_aggregate(edges, _find_min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("max(is_high) = 1 AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each connected ``doc_id`` to its ``component_id``, the component's minimum node, which itself gets no row.

    ``pairs`` has two columns of node ids. Alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) converge in logarithmically many iterations, even on long chains.
    Neighbours are aggregated and joined rather than collected into lists, and every iteration is materialised.
    """
    oriented = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    edges = scratch.store(oriented.filter("high != low").distinct(), "links")
    while not _is_star_forest(edges):
        edges, previous_edges = (
            scratch.store(_small_star(_large_star(edges)), "links"),
            edges,
        )
        scratch.release(previous_edges)
    return edges.toDF("doc_id", "component_id")
