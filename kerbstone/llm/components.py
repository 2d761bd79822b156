"""Distributed connected components in pure Spark SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from kerbstone.llm.corpus import join_group_aggregates
from kerbstone.operators.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Given (``node``, ``other``) edges, map each ``node`` to ``root``, the smallest node in its component.

    Roots are omitted from the output. Large-star and small-star steps alternate until the graph is a star
    forest (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), which takes a roughly
    logarithmic number of iterations. A node's neighbours are aggregated to their minimum and never collected.
    """
    edges = scratch.table(_orient_edges(edges, "node", "other").distinct())
    while not _is_star_forest(edges):
        edges = scratch.table(_small_star(_large_star(edges, scratch), scratch))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    ).where("high > low")


def _large_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if the neighbour is smaller."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return join_group_aggregates(
        edges, min_neighbours, ["low"], scratch, "left"
    ).select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    endpoints = join_group_aggregates(edges, min_neighbours, ["high"], scratch).select(
        explode(array("high", "low")).alias("end"), "least"
    )
    return _orient_edges(endpoints, "end", "least").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_lower"), count("*").alias("degree")
    )
    return nodes.where("has_lower = 1 and degree > 1").isEmpty()
