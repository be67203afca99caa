"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one orderable type; direction, repeats and self-links do
    not matter, links with a null end are ignored. Returns ``node`` and ``root``, one row
    per node that has a link to another node; nodes that are their own root are left out.

    Alternates two star operations until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest of them. Neighbour lists are never
    gathered; each step is a minimum per node and a join, which combine before the shuffle
    and split hubs, so the number of rounds grows with the logarithm of the longest chain.
    """
    a, b = (links[c] for c in links.columns)
    edges = saved(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    state = _signature(edges)
    while state[0]:
        edges = saved(_small_star(_large_star(edges)))
        before, state = state, _signature(edges)
        if state == before:
            break
    return edges


def _signature(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.explode(F.array(
        F.struct(F.col("node").alias("at"), F.col("root").alias("to")),
        F.struct(F.col("root").alias("at"), F.col("node").alias("to")))).alias("e")).select("e.*")
    lowest = both.groupBy("at").agg(F.min("to").alias("low")).select("at", F.least("at", "low").alias("low"))
    return both.where("to > at").join(lowest, "at").select(F.col("to").alias("node"), F.col("low").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("node").agg(F.min("root").alias("low"))
    moved = edges.join(lowest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.unionByName(lowest.withColumnRenamed("low", "root")).distinct()
