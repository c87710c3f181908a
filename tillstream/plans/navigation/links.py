"""Referrer-based traffic flows between pages, and the resulting link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.events import (
    VIEW_EVENTS,
    count_distinct_users,
    is_event_type,
    strip_query_string,
)
from tillstream.operators.graph import accumulate_flow, breadth_first_search, get_nodes
from tillstream.operators.lookup import lookup_join
from tillstream.session import materialize
from tillstream.sources.dataset import read_table

HOME_PAGE = "/"


def compute_traffic_flows(events: DataFrame) -> DataFrame:
    """Count hits and users per (referrer, page) pair, with each pair's share of the referrer's hits."""
    from_page = F.when(
        F.col("referrer") != "", strip_query_string("referrer")
    ).otherwise("direct")
    transitions = events.where(
        is_event_type(*VIEW_EVENTS) & F.col("url").isNotNull()
    ).select(
        from_page.alias("from_page"),
        strip_query_string("url").alias("to_page"),
        "user_id",
    )
    flows = transitions.groupBy("from_page", "to_page").agg(
        F.count("*").alias("hits"), count_distinct_users().alias("users")
    )
    return _with_share(materialize(flows), "from_page", "hits")


def build_link_graph(events: DataFrame) -> DataFrame:
    """Return a materialized edge list with the ``count`` of transitions between distinct internal pages."""
    is_internal = F.col("referrer").startswith("/") & F.col("url").startswith("/")
    links = events.where(is_event_type(*VIEW_EVENTS) & is_internal).select(
        strip_query_string("referrer").alias("source"),
        strip_query_string("url").alias("target"),
    )
    return materialize(
        links.where("source != target").groupBy("source", "target").count()
    )


def compute_pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute weighted PageRank.

    Teleportation, including from dangling nodes, is uniform over all pages. The ranks are therefore
    proportional to the expected visits of one random walk per page that stops instead of teleporting.
    """
    edges = _with_share(links, "source", "count").withColumn(
        "weight", damping * F.col("share")
    )
    seeds = get_nodes(links).withColumn("seed", F.lit(1.0))
    # The probability that a walk continues past this horizon is below 1e-12.
    visits = accumulate_flow(edges, seeds, tolerance, horizon=28 / (1 - damping))
    total_visits = visits.agg(F.sum("total")).first()[0] or 1.0
    in_degrees = links.groupBy(F.col("target").alias("node")).agg(
        F.sum("count").alias("links_in")
    )
    return visits.join(in_degrees, "node", "left").select(
        F.col("node").alias("page"),
        (F.col("total") / total_visits).alias("score"),
        F.coalesce("links_in", F.lit(0)).alias("links_in"),
    )


def compute_click_depths(links: DataFrame, start: str = HOME_PAGE) -> DataFrame:
    """Return each page's click depth from ``start`` and its predecessor, both null if unreachable."""
    pages = get_nodes(links).join(breadth_first_search(links, start), "node", "left")
    return pages.withColumnRenamed("node", "page")


def _with_share(df: DataFrame, group_column: str, value_column: str) -> DataFrame:
    """Add each row's ``share`` of its group total, using a join since a window would skew on the home page."""
    totals = df.groupBy(group_column).agg(F.sum(value_column).alias("total"))
    share = (F.col(value_column) / F.col("total")).alias("share")
    return lookup_join(df, totals, [group_column]).select(*df.columns, share)


def page_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from each page or external source to each page, for a flow diagram.

    Includes page and product views, with query strings stripped. ``share`` is the row's fraction of
    all transitions from the same source.
    """
    return compute_traffic_flows(read_table(spark, data_dir, "raw_events"))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page's centrality by running PageRank on visitors' clicks.

    Every click from one internal page to another counts as a link. The scores sum to 1.
    """
    return compute_pagerank(build_link_graph(read_table(spark, data_dir, "raw_events")))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from the home page, to find pages that are hard to reach.

    Only links that were clicked are included. ``via`` is the predecessor on a shortest path. The
    depth and ``via`` are both null for unreachable pages.
    """
    return compute_click_depths(
        build_link_graph(read_table(spark, data_dir, "raw_events"))
    )
