"""Connected components of a graph given by its edges, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import written


def _toward_lowest(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with ``low``, the least of the node and all its others."""
    lowest = edges.groupBy("node").agg(F.min("other").alias("low"))
    return edges.join(lowest, "node").select("node", "other", F.least("node", "low").alias("low"))


def _contract(edges: DataFrame) -> DataFrame:
    """One round: hang larger neighbours, then smaller ones, on each node's least neighbour."""
    both = edges.union(edges.select("other", "node"))
    large = _toward_lowest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
    small = _toward_lowest(large)
    return small.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other")).where("node > other").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Rows (node, component): the least id reachable from each node that isn't itself the least.

    ``edges`` holds two id columns of one type; direction, repeats and loops don't
    matter, and edges with a null end are ignored. Nodes without edges, and the least
    node of each component, have no row: their component is their own id. Every round
    is written to the shared folder, and the number of rounds grows with the logarithm
    of the longest path. The hubs that form are joined by sort-merge joins, which
    adaptive execution splits.
    """
    a, b = F.col(left), F.col(right)
    now = written(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "components")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now.select("node", F.col("other").alias("component"))
        before = state
        now = written(_contract(now), "components")
