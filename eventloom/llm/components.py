"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from eventloom.operators.frames import aggregate
from eventloom.operators.skew import lookup
from eventloom.sources.scratch import ScratchSpace


def find_connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` must be distinct pairs with `high` > `low`. The iteration count grows with the logarithm
    of a component's size, not with its diameter, and the edge count never increases. Adjacency
    lists are never collected: the minimum neighbor is aggregated and joined back.
    """
    edges = scratch.keep(edges)
    while not _has_converged(edges):
        edges = scratch.keep(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["high"], "min(low) AS least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = lookup(
        edges, _min_neighbors(edges).withColumnRenamed("high", "low"), "low"
    )
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    joined = lookup(edges, _min_neighbors(edges), "high")
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = aggregate(
        endpoints, ["node"], "bool_or(is_high) AND count(*) > 1 AS is_inner"
    )
    return nodes.filter("is_inner").count() == 0
