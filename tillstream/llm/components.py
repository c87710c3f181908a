"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Each step is one per-node
minimum, partially aggregated before the shuffle, and one join, so no task has to collect a node's
adjacency list.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.shuffles import checkpoint_and_cleanup


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in an edge list with its component's minimum id, as ``component_id``.

    The minimum id itself gets no row. The result is also an edge list with the same components.
    """
    endpoints = id_pairs.toDF("a", "b").where("a <> b")
    edges = endpoints.select(F.greatest("a", "b"), F.least("a", "b"))
    for step in cycle([_large_stars, _small_stars]):
        edges = checkpoint_and_cleanup(edges.toDF("high", "low").distinct())
        smaller_neighbours = edges.select(F.col("high").alias("node"), "low")
        nodes = checkpoint_and_cleanup(
            smaller_neighbours.union(edges.select("low", F.lit(None)))
            .groupBy("node")
            .agg(F.min("low").alias("lowest"), F.count("*").alias("degree"))
            .where("lowest IS NOT NULL")
        )
        if nodes.where("degree > 1").isEmpty():
            break
        edges = step(edges, nodes)
    return edges.toDF("doc_id", "component_id")


def _large_stars(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(nodes.withColumnRenamed("node", "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low"))


def _small_stars(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(nodes.withColumnRenamed("node", "high"), "high")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high, "lowest")
