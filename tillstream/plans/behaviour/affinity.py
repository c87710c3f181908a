"""Product co-views and brand audience overlap."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import utc_day
from tillstream.functions.events import (
    PRODUCT_VIEW,
    has_user_and_product,
    is_identified,
    is_event_type,
)
from tillstream.functions.sketches import user_theta_sketch
from tillstream.operators.cooccurrence import get_top_cooccurrences
from tillstream.session import materialize
from tillstream.sources.dataset import read_table

BRANDS_PER_BLOCK = 64


def find_coviewed_products(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most frequently co-viewed products for each product.

    A basket is the set of products one user viewed on one day. ``confidence`` is the fraction of
    baskets containing the product that also contain the co-viewed product.
    """
    views = events.where(is_event_type(PRODUCT_VIEW) & has_user_and_product())
    basket_id = F.concat_ws(" ", F.unix_date(utc_day()), "user_id").alias("basket")
    basket_items = materialize(
        views.select(basket_id, F.col("product_id").alias("item")).distinct()
    )
    return (
        get_top_cooccurrences(basket_items, top_n)
        .join(basket_items.groupBy("item").count(), "item")
        .select(
            F.col("item").alias("product_id"),
            "place",
            F.col("partner").alias("partner_id"),
            "together",
            (F.col("together") / F.col("count")).alias("confidence"),
        )
    )


def estimate_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate audience sizes and overlap for every brand pair using theta sketches.

    Events are scanned once to build a bounded-size sketch per brand, avoiding a user-level
    self-join. The output has one row per brand pair, so brands are hashed into blocks and each
    block pair is a separate join key.
    """
    brand_events = events.where(is_identified() & F.col("brand").isNotNull())
    sketches = materialize(
        brand_events.groupBy("brand").agg(user_theta_sketch().alias("audience"))
    )
    num_blocks = max(math.ceil(sketches.count() / BRANDS_PER_BLOCK), 1)

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return sketches.select(
            F.col("brand").alias(f"brand_{suffix}"),
            F.col("audience").alias(f"audience_{suffix}"),
            F.theta_sketch_estimate("audience").alias(f"users_{suffix}"),
            F.pmod(F.hash("brand"), F.lit(num_blocks)).alias(f"block_{suffix}"),
            F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias(
                f"block_{other_suffix}"
            ),
        )

    pairs = (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["block_a", "block_b"])
        .where("brand_a < brand_b")
    )
    overlap = F.theta_sketch_estimate(F.theta_intersection("audience_a", "audience_b"))
    shared_users = F.least(overlap, "users_a", "users_b").alias("shared_users")
    return pairs.select("brand_a", "brand_b", "users_a", "users_b", shared_users)


def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's top ten co-viewed products for "also viewed" recommendations.

    ``together`` counts the user-days on which both products were viewed. All identified users are
    included, with no cap on views per user.
    """
    return find_coviewed_products(read_table(spark, data_dir, "raw_events"))


def brand_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience overlap for each brand pair to identify competitors and partners.

    A brand's audience is the set of identified users with any event for that brand. Pairs with no
    overlap are included.
    """
    return estimate_audience_overlap(read_table(spark, data_dir, "raw_events"))
