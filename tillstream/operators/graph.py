"""Iterative algorithms on weighted, directed graphs, implemented as repeated joins.

Edges are rows of ``source``, ``target`` and ``weight``. They are partitioned and sorted by join
key up front, with high-degree nodes salted, so that each step shuffles and sorts only the nodes.
Results are checkpointed to shared storage, so losing an executor only reruns the current steps.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import AbstractContextManager
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import alias_columns
from tillstream.operators.acceleration import anderson_mix
from tillstream.operators.chains import contract_chains
from tillstream.operators.lookup import lookup_join
from tillstream.session import cached, materialize

STEPS_PER_ITERATION = 6
HISTORY_SIZE = 60
SWEEPS_BEFORE_SHORT_CUTS = 16
# Fraction of a node's value retained at each step, to damp oscillation caused by cycles.
ITERATION_DAMPING = 0.2
EDGES_PER_SALT = 200_000
MIN_PARTITIONS = 4
LEVELS_PER_REPARTITION = 4
# Rounding error prevents comparing sums of doubles to a tighter tolerance than this.
ROUNDING_TOLERANCE = 1e-11

_SALTED_KEY = ["source", "lane"]


def get_nodes(edges_df: DataFrame) -> DataFrame:
    return edges_df.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()


def breadth_first_search(
    edges_df: DataFrame, root: str, edges_per_lane: int = EDGES_PER_SALT
) -> DataFrame:
    """Return each reachable ``node`` with its ``depth`` and smallest predecessor ``via``.

    Edges into visited nodes are pruned every few levels.
    """
    skewed_nodes_df = _find_skewed_nodes(edges_df, edges_per_lane)
    with_salt_counts_df = lookup_join(
        edges_df, skewed_nodes_df.withColumnRenamed("node", "source"), ["source"]
    )
    salted_edges_df = with_salt_counts_df.select("source", _edge_salt(), "target")
    root_cols = {
        "node": F.lit(root),
        "depth": F.lit(0),
        "via": F.lit(None).cast("string"),
    }
    frontier_df = recent_df = edges_df.sparkSession.range(1, numPartitions=1).select(
        alias_columns(root_cols)
    )
    visited_dfs = []
    for first_depth in count(1, LEVELS_PER_REPARTITION):
        joined_df = lookup_join(
            salted_edges_df, recent_df.selectExpr("node AS target", "depth"), ["target"]
        )
        salted_edges_df = materialize(
            joined_df.where("depth IS NULL").select(*_SALTED_KEY, "target")
        )
        visited_dfs = [*visited_dfs, recent_df]
        recent_df = recent_df.limit(0)
        with _repartition_and_cache(salted_edges_df, edges_per_lane) as cached_edges_df:
            for depth in range(first_depth, first_depth + LEVELS_PER_REPARTITION):
                frontier_df = materialize(
                    cached_edges_df.join(
                        _explode_salts(_with_salt_counts(frontier_df, skewed_nodes_df)),
                        _SALTED_KEY,
                    )
                    .groupBy(F.col("target").alias("node"))
                    .agg(F.lit(depth).alias("depth"), F.min("source").alias("via"))
                    .join(recent_df.select("node"), "node", "left_anti")
                )
                if frontier_df.isEmpty():
                    return reduce(DataFrame.union, [*visited_dfs, recent_df])
                recent_df = recent_df.union(frontier_df)


def accumulate_flow(
    edges_df: DataFrame,
    seeds_df: DataFrame,
    tolerance: float,
    horizon: float,
    edges_per_lane: int = EDGES_PER_SALT,
) -> DataFrame:
    """Solve ``total[node] = seed[node] + sum(weight * total[source])`` over incoming edges.

    ``seeds_df`` has ``node`` and a non-negative ``seed`` for every node. The flow must eventually
    decay to zero, and flow reaching a node must have an average path length of at most ``horizon``.
    Each iteration applies the equation a few times, and Anderson acceleration chooses the next
    starting point. Slowly decaying cycles therefore cost a few more iterations, not a step per hop.
    If convergence is still slow, the graph's chains are contracted and the solver restarts.

    There is no iteration limit. Errors propagate as far as the flow does, so the loop ends when no
    node's relative change per iteration, times the number of iterations in the horizon, exceeds
    ``tolerance``. A node unreachable from any seed gets exactly 0.
    """
    threshold = max(
        tolerance / (1 + horizon / (1 - ITERATION_DAMPING) / STEPS_PER_ITERATION),
        ROUNDING_TOLERANCE,
    )
    totals_df = _solve(
        edges_df, seeds_df, threshold, edges_per_lane, range(SWEEPS_BEFORE_SHORT_CUTS)
    )
    if totals_df is None:
        totals_df = _solve(
            *contract_chains(edges_df, seeds_df), threshold, edges_per_lane, count()
        )
    return totals_df


def _solve(
    edges_df: DataFrame,
    seeds_df: DataFrame,
    threshold: float,
    edges_per_lane: int,
    iterations: Iterable[int],
) -> DataFrame | None:
    """Return the totals once no relative change exceeds ``threshold``, or None if not converged."""
    with_salt_counts_df = _with_salt_counts(
        seeds_df, _find_skewed_nodes(edges_df, edges_per_lane)
    ).withColumnRenamed("node", "name")
    nodes_df = materialize(
        with_salt_counts_df.withColumn("node", F.monotonically_increasing_id())
    )
    total = F.col("total")
    guess = F.col("guess")
    empty_array = F.array().cast("array<double>")
    initial_cols = {
        "guess": F.col("seed"),
        "totals": empty_array,
        "changes": empty_array,
    }
    state_df = nodes_df.drop("name").withColumns(initial_cols)
    history_cols = {
        "totals": _append_history("totals", total),
        "changes": _append_history("changes", total - guess),
    }
    magnitude = F.greatest(F.abs(total), F.abs(guess))
    relative_changes = F.transform(
        "changes", lambda change: F.nvl(F.try_divide(change, magnitude), F.lit(0.0))
    )

    with _repartition_and_cache(
        materialize(_index_edges(edges_df, nodes_df)), edges_per_lane
    ) as cached_edges_df:
        for _ in iterations:
            updated_df = materialize(
                state_df.join(
                    _run_iteration(state_df, cached_edges_df), "node"
                ).withColumns(history_cols)
            )
            max_change, reached_new_nodes = updated_df.agg(
                F.max(F.abs(F.element_at(relative_changes, -1))),
                F.bool_or((guess == 0) & (total != 0)),
            ).first()
            if not max_change or max_change <= threshold:
                with_names_df = updated_df.join(nodes_df.select("node", "name"), "node")
                return with_names_df.select(F.col("name").alias("node"), "total")
            # Relative changes are not meaningful until flow has propagated to every reachable node.
            next_guess = (
                total
                if reached_new_nodes
                else anderson_mix(updated_df, relative_changes, F.col("totals"))
            )
            state_df = updated_df.withColumn("guess", next_guess).drop("total")
    return None


def _append_history(history_col: str, value: Column) -> Column:
    start_index = F.greatest(F.size(history_col) - HISTORY_SIZE + 2, F.lit(1))
    return F.slice(F.array_append(history_col, value), start_index, HISTORY_SIZE)


def _run_iteration(state_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each node's ``total`` after a few damped propagation steps from its ``guess``."""
    salt_count, seed = (
        F.max(F.when(F.col("home"), F.col(name))) for name in ("lanes", "seed")
    )
    weight = F.when(F.col("home"), ITERATION_DAMPING).otherwise(
        (1 - ITERATION_DAMPING) * F.col("weight")
    )
    total = (1 - ITERATION_DAMPING) * seed + F.sum(weight * F.col("total"))
    agg_exprs = [salt_count.alias("lanes"), seed.alias("seed"), total.alias("total")]
    nodes_df = state_df.select("node", "lanes", "seed", F.col("guess").alias("total"))
    for _ in range(STEPS_PER_ITERATION):
        messages_df = edges_df.join(_explode_salts(nodes_df), _SALTED_KEY)
        nodes_df = messages_df.groupBy(F.col("target").alias("node")).agg(*agg_exprs)
    return nodes_df.select("node", "total")


def _index_edges(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Map edges to numeric node IDs, adding a self-loop (``home``) to carry each node's state."""
    sources_df = nodes_df.selectExpr("name AS source", "node AS start", "lanes")
    targets_df = nodes_df.selectExpr("name AS target", "node AS end")
    indexed_df = lookup_join(
        lookup_join(edges_df, sources_df, ["source"]), targets_df, ["target"]
    )
    return (
        indexed_df.select("start", _edge_salt(), "end", "weight", F.lit(False))
        .union(nodes_df.select("node", F.lit(0), "node", F.lit(0.0), F.lit(True)))
        .toDF(*_SALTED_KEY, "target", "weight", "home")
    )


def _find_skewed_nodes(edges_df: DataFrame, edges_per_lane: int) -> DataFrame:
    salt_count = F.ceil(F.count("*") / edges_per_lane).cast("int").alias("lanes")
    return materialize(
        edges_df.groupBy(F.col("source").alias("node"))
        .agg(salt_count)
        .where("lanes > 1")
    )


def _with_salt_counts(nodes_df: DataFrame, skewed_nodes_df: DataFrame) -> DataFrame:
    return lookup_join(nodes_df, skewed_nodes_df, ["node"]).fillna({"lanes": 1})


def _edge_salt() -> Column:
    return F.coalesce(F.pmod(F.hash("target"), "lanes"), F.lit(0)).alias("lane")


def _explode_salts(nodes_df: DataFrame) -> DataFrame:
    return nodes_df.selectExpr(
        "*", "node AS source", "explode(sequence(0, lanes - 1)) AS lane"
    )


def _repartition_and_cache(
    edges_df: DataFrame, edges_per_lane: int
) -> AbstractContextManager[DataFrame]:
    num_partitions = max(edges_df.count() // edges_per_lane, MIN_PARTITIONS)
    return cached(
        edges_df.repartition(num_partitions, *_SALTED_KEY).sortWithinPartitions(
            *_SALTED_KEY
        )
    )
