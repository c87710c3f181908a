"""Users' daily navigation paths as a Markov chain with two absorbing states: checkout and exit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import hour_of_day, utc_day
from tillstream.functions.columns import sum_where
from tillstream.functions.events import (
    CHECKOUT,
    VIEW_EVENTS,
    is_identified,
    is_event_type,
    strip_query_string,
)
from tillstream.operators.graph import accumulate_flow
from tillstream.operators.lookup import lookup_join
from tillstream.session import materialize
from tillstream.sources.dataset import read_table

_PATH_KEY = ["user_id", "day"]


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from ``page`` to ``next_page`` before each user's first checkout of the day.

    A path's final transition has a null ``next_page``, and ``buys`` marks whether it ends in a checkout.
    """
    identified_events = events.where(is_identified()).withColumn("day", utc_day())
    views = (
        identified_events.where(is_event_type(*VIEW_EVENTS) & F.col("url").isNotNull())
        .select(*_PATH_KEY, "timestamp", strip_query_string("url").alias("page"))
        .distinct()
        .withColumn("hour", hour_of_day("timestamp"))
    )
    # Partition paths by hour and replicate the first checkout to each hour, to reduce skew from heavy users.
    first_checkouts = (
        identified_events.where(is_event_type(CHECKOUT))
        .groupBy(_PATH_KEY)
        .agg(F.min("timestamp").alias("bought_at"))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    has_checkout = F.col("bought_at").isNotNull()
    is_before_checkout = ~has_checkout | (F.col("timestamp") < F.col("bought_at"))
    path_views = views.join(first_checkouts, [*_PATH_KEY, "hour"], "left").where(
        is_before_checkout
    )

    hour_window = Window.partitionBy(*_PATH_KEY, "hour").orderBy("timestamp", "page")
    hourly_transitions = path_views.withColumns(
        {
            "next_page": F.lead("page").over(hour_window),
            "hour_opens_at": F.first("page").over(hour_window),
        }
    )
    # The last view of each hour gets a null key, so these share one window partition per path and can be
    # linked across hours. All other views stay partitioned by hour.
    hour_key = F.when(F.col("next_page").isNotNull(), F.col("hour"))
    next_hour_first_page = F.lead("hour_opens_at").over(
        Window.partitionBy(*_PATH_KEY, hour_key).orderBy("hour")
    )
    transitions = hourly_transitions.withColumn(
        "next_page", F.coalesce("next_page", next_hour_first_page)
    )
    ends_in_checkout = (has_checkout & F.col("next_page").isNull()).alias("buys")
    return transitions.groupBy("page", "next_page", ends_in_checkout).count()


def compute_checkout_probability(
    transitions: DataFrame, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the probability that a random walk over ``transitions`` from each page ends in a checkout."""
    transitions = materialize(transitions)
    # Self-loops only delay the outcome, so exclude them from the transition probabilities.
    leaves_page = ~F.col("page").eqNullSafe(F.col("next_page"))
    page_totals = transitions.groupBy("page").agg(
        F.sum("count").alias("moves"),
        sum_where(leaves_page, "count").alias("leaving"),
        sum_where(F.col("buys"), "count").alias("buying"),
    )
    # Reverse the edges so that probability propagates from a page to its predecessors.
    edges = lookup_join(
        transitions.where("page != next_page"), page_totals, ["page"]
    ).select(
        F.col("next_page").alias("source"),
        F.col("page").alias("target"),
        (F.col("count") / F.col("leaving")).alias("weight"),
    )
    seeds = page_totals.selectExpr("page AS node", "buying / leaving AS seed")
    # Every observed cycle was exited at least once, so the transition count bounds the expected walk length.
    horizon = transitions.agg(sum_where(leaves_page, "count")).first()[0] or 0
    probabilities = accumulate_flow(edges, seeds, tolerance, horizon).withColumnRenamed(
        "node", "page"
    )
    probability = F.least("total", F.lit(1.0)).alias("probability")
    return page_totals.join(probabilities, "page").select("page", "moves", probability)


def checkout_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page by the probability of reaching a checkout from it.

    Each user's daily views, up to their first checkout, are modelled as a Markov chain. ``moves``
    is the number of observed transitions behind a page's estimate.
    """
    return compute_checkout_probability(
        count_page_transitions(read_table(spark, data_dir, "raw_events"))
    )
