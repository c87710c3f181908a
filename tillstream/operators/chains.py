"""Contraction of chains in a flow graph, such as a crawler's path through unvisited pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import sum_where
from tillstream.operators.lookup import lookup_join
from tillstream.session import materialize

# Below this edge weight, flow decays within a few steps even without contraction.
MIN_CHAIN_WEIGHT = 1e-3


def contract_chains(
    edges_df: DataFrame, seeds_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return edges and seeds that give the same ``accumulate_flow`` totals in far fewer steps.

    A node with in-degree 1 only forwards flow, so its outgoing edges can be rewired to start at
    its predecessor and its seed propagated to their targets. Each pass halves every chain without
    adding edges. A cycle contracted to a self-loop is summed as a geometric series.
    """
    weight = F.col("weight")
    while True:
        chain_nodes_df = materialize(
            edges_df.groupBy(F.col("target").alias("node"))
            .agg(
                F.count("*").alias("ways"),
                F.min("source"),
                F.min(weight).alias("share"),
            )
            .where((F.col("ways") == 1) & (F.col("share") >= MIN_CHAIN_WEIGHT))
            .join(seeds_df.select("node", "seed"), "node")
            .toDF("source", "ways", "origin", "share", "seed")
        )
        joined_df = lookup_join(edges_df, chain_nodes_df, ["source"])
        if joined_df.where("origin IS NOT NULL").isEmpty():
            return edges_df, seeds_df

        rewired_df = joined_df.groupBy(
            F.coalesce("origin", "source").alias("source"), "target"
        ).agg(
            F.sum(weight * F.coalesce("share", F.lit(1))).alias("weight"),
            F.sum(weight * F.col("seed")).alias("gain"),
        )
        is_self_loop = F.col("source") == F.col("target")
        adjustments_df = rewired_df.groupBy(F.col("target").alias("node")).agg(
            F.sum("gain").alias("gain"),
            (1 - sum_where(is_self_loop, "weight")).alias("escape"),
        )
        nodes_df = materialize(
            seeds_df.join(adjustments_df, "node", "left").fillna(
                {"gain": 0, "escape": 1}
            )
        )
        seeds_df = nodes_df.selectExpr("node", "(seed + gain) / escape AS seed")
        escape_rates_df = nodes_df.selectExpr("node AS target", "escape")
        non_loop_edges_df = lookup_join(
            rewired_df.where(~is_self_loop), escape_rates_df, ["target"]
        )
        edges_df = materialize(
            non_loop_edges_df.selectExpr(
                "source", "target", "weight / escape AS weight"
            )
        )
