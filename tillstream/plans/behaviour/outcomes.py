"""Conversion and attribution reports, each built on a single as-of join by user."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    month_key,
    utc_day,
)
from tillstream.functions.columns import sum_where
from tillstream.functions.events import (
    ADD_TO_CART,
    ADD_TO_WISHLIST,
    CHECKOUT,
    NO_CATEGORY,
    REMOVE_FROM_CART,
    SEARCH,
    count_distinct_users,
    has_user_and_product,
    is_identified,
    is_event_type,
    price_or_zero,
)
from tillstream.operators.asof import asof_join
from tillstream.operators.ranking import exact_median, top_n_per_group
from tillstream.session import materialize
from tillstream.sources.dataset import read_table

_USER_PRODUCT_KEY = ["user_id", "product_id"]


def compute_cart_outcomes(
    events: DataFrame, within: timedelta = timedelta(days=1)
) -> DataFrame:
    """Count cart adds purchased, removed or abandoned within the window, per day and category."""
    user_product_events = events.where(has_user_and_product())
    cart_adds = (
        user_product_events.where(is_event_type(ADD_TO_CART))
        .fillna({"category_id": NO_CATEGORY})
        .groupBy(*_USER_PRODUCT_KEY, "timestamp", "category_id")
        .agg(F.count("*").alias("adds"), F.sum(price_or_zero()).alias("worth"))
    )
    # False sorts first, so a checkout takes precedence over a removal with the same timestamp.
    outcome_events = user_product_events.where(
        is_event_type(CHECKOUT, REMOVE_FROM_CART)
    )
    outcome_events = outcome_events.withColumn(
        "is_removal", is_event_type(REMOVE_FROM_CART)
    )
    joined = asof_join(
        cart_adds,
        outcome_events,
        _USER_PRODUCT_KEY,
        "is_removal",
        forward=True,
        within=within,
    )

    is_removal = F.col("is_removal")
    return joined.groupBy(utc_day().alias("event_date"), "category_id").agg(
        F.sum("adds").alias("cart_adds"),
        sum_where(~is_removal, "adds").alias("bought"),
        sum_where(is_removal, "adds").alias("removed"),
        sum_where(is_removal.isNull(), "adds").alias("abandoned"),
        sum_where(is_removal.isNull(), "worth").alias("abandoned_value"),
    )


def attribute_sales_to_sources(
    events: DataFrame, within: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute purchases to each buyer's latest external referrer and aggregate by month."""
    referrer = F.col("referrer")
    touchpoints = events.where(
        is_identified()
        & (referrer.startswith("http://") | referrer.startswith("https://"))
    ).withColumn("source", F.lower(F.regexp_extract(referrer, "://([^/?#]*)", 1)))
    checkouts = (
        events.where(is_event_type(CHECKOUT))
        .groupBy("user_id", "timestamp")
        .agg(F.count("*").alias("purchases"), F.sum(price_or_zero()).alias("revenue"))
    )
    attributed = _asof_join_by_user(checkouts, touchpoints, "source", within=within)
    source = F.coalesce("source", F.lit("direct")).alias("source")
    return attributed.groupBy(month_key(utc_day()).alias("month_key"), source).agg(
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")
    )


def get_top_searches(
    events: DataFrame, top_n: int = 100, within: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return each month's top search phrases and conversions, normalising case and whitespace."""
    phrase = F.trim(F.regexp_replace(F.lower("search_query"), r"[ \t\r\n]+", " "))
    searches = (
        events.where(is_event_type(SEARCH))
        .withColumn("phrase", phrase)
        .where(F.col("phrase") != "")
        .groupBy("user_id", "timestamp", "phrase")
        .count()
    )
    checkouts = events.where(is_event_type(CHECKOUT) & is_identified()).withColumn(
        "bought", F.lit(True)
    )
    joined = _asof_join_by_user(
        searches, checkouts, "bought", forward=True, strict=True, within=within
    )
    phrase_stats = joined.groupBy(
        month_key(utc_day()).alias("month_key"), "phrase"
    ).agg(
        F.sum("count").alias("searches"),
        count_distinct_users().alias("users"),
        sum_where(F.col("bought"), "count").alias("converted"),
    )
    top_phrases = top_n_per_group(
        phrase_stats, ["month_key"], [F.desc("searches"), "phrase"], top_n
    )
    return top_phrases.select(
        "month_key", "place", "phrase", "searches", "users", "converted"
    )


def _asof_join_by_user(
    left: DataFrame, right: DataFrame, value_col: str, **join_options: object
) -> DataFrame:
    """Run an as-of join by user, salting anonymous rows (which never match) to avoid skew."""
    salt = F.when(is_identified(), 0).otherwise(F.unix_micros("timestamp"))
    left, right = (df.withColumn("lane", salt) for df in (left, right))
    return asof_join(left, right, ["user_id", "lane"], value_col, **join_options).drop(
        "lane"
    )


def compute_wishlist_conversion(events: DataFrame) -> DataFrame:
    """Compute wishlist user counts, conversions and median time to purchase per product."""
    user_product_events = events.where(has_user_and_product())
    wishlist_adds = (
        user_product_events.where(is_event_type(ADD_TO_WISHLIST))
        .groupBy(_USER_PRODUCT_KEY)
        .agg(F.min("timestamp").alias("timestamp"))
    )
    checkouts = user_product_events.where(is_event_type(CHECKOUT)).withColumn(
        "bought_at", F.col("timestamp")
    )
    joined = asof_join(
        wishlist_adds,
        checkouts,
        _USER_PRODUCT_KEY,
        "bought_at",
        forward=True,
        strict=True,
    )
    time_to_purchase = micros_between("timestamp", "bought_at").alias("wait")
    conversion_times = materialize(joined.select("product_id", time_to_purchase))

    counts = conversion_times.groupBy("product_id").agg(
        F.count("*").alias("wishes"), F.count("wait").alias("fulfilled")
    )
    medians = exact_median(
        conversion_times, ["product_id"], "wait", band_width=to_micros(10 * MINUTE)
    )
    return counts.join(medians, "product_id", "left").select(
        *counts.columns,
        (F.col("fulfilled") / F.col("wishes")).alias("conversion_rate"),
        (F.col("median") / to_micros(SECOND)).alias("median_seconds"),
    )


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cart abandonment per day and category.

    Each cart add is matched to the user's next checkout or removal of that product within 24 hours.
    Unmatched adds count as abandoned, and their prices are summed in ``abandoned_value``.
    """
    return compute_cart_outcomes(read_table(spark, data_dir, "raw_events"))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales by external referrer using last-touch attribution.

    Each checkout is attributed once, to the host of the user's latest external referrer within a
    seven-day lookback window, or to 'direct' if there is none.
    """
    return attribute_sales_to_sources(read_table(spark, data_dir, "raw_events"))


def top_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 100 search phrases per month.

    Case and extra whitespace are ignored. A search counts as ``converted`` if the user checks out
    within the next 30 minutes. Frequent phrases that do not convert suggest catalogue gaps.
    """
    return get_top_searches(read_table(spark, data_dir, "raw_events"))


def wishlist_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wishlist conversion rate and time to purchase per product.

    A user's first wishlist add for a product is matched to their next checkout of that product,
    with no time limit.
    """
    return compute_wishlist_conversion(read_table(spark, data_dir, "raw_events"))
