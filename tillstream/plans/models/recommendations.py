"""Product recommendations based on user-category affinity.

The probability that a user interacts with a product is modeled as the share of the user's
interactions in its category times the product's share of all interactions in that category. User
shares are smoothed towards the global distribution, so cold-start users get the most popular
products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.defaults import TRAINING_CUTOFF
from tillstream.functions.clock import start_of_day
from tillstream.functions.events import NO_CATEGORY, has_user_and_product
from tillstream.operators.lookup import lookup_join
from tillstream.operators.ranking import running_total, top_n_per_group
from tillstream.session import materialize
from tillstream.sources.dataset import read_table

# The global prior has the same weight as this many of a user's own interactions.
PRIOR_INTERACTIONS = 3.0
_OVERALL = "overall"
_TIE_BANDS = 64


def recommend_products(events: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each user's ``top_k`` highest-scoring products that they have not interacted with.

    Users are not scored against the full catalog. Within a category, and across the categories a
    user has no interactions in, products are ordered by popularity. A user with n interactions in
    such a ranking therefore needs only its top n + ``top_k`` products, and the result is still
    exact. Each user's scores are proportional to the probabilities.
    """
    by_product_user = events.where(has_user_and_product()).groupBy(
        "product_id", "user_id"
    )
    interactions = materialize(
        by_product_user.agg(F.max("category_id").alias("category_id"))
    )
    modal_category = F.coalesce(
        F.mode("category_id", deterministic=True), F.lit(NO_CATEGORY)
    )
    products = materialize(
        interactions.groupBy("product_id").agg(
            modal_category.alias("category_id"), F.count("*").alias("contacts")
        )
    )

    seen_products = interactions.select("user_id", "product_id")
    affinities = _explode_ranking_scopes(
        lookup_join(seen_products, products, ["product_id"])
    )
    affinities = affinities.groupBy("user_id", "chart").agg(F.count("*").alias("own"))
    rankings = materialize(_build_popularity_rankings(products, interactions.count()))

    # A candidate from both rankings keeps the higher score, which includes the user's affinity.
    candidates = (
        _generate_candidates(affinities, rankings, top_k)
        .unionByName(seen_products, allowMissingColumns=True)
        .groupBy("user_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.isnull("score")).alias("is_known"),
        )
        .where(~F.col("is_known"))
    )
    top_products = top_n_per_group(
        candidates, ["user_id"], [F.desc("score"), "product_id"], top_k
    )
    return top_products.select("user_id", "place", "product_id", "score")


def _generate_candidates(
    affinities: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return scored candidates for each user's ``top_k``, including products already seen.

    Any ranking that reaches ``max_rank`` contains enough unseen products by itself, so candidates
    from other rankings that score below the product at that rank can be pruned.
    """
    score = F.col("prior") + F.col("own") * F.col("share")
    max_rank = F.col("own") + top_k

    def lookup_by_rank(df: DataFrame, rank: Column) -> DataFrame:
        return lookup_join(df.withColumn("rank", rank), rankings, ["chart", "rank"])

    threshold = F.max(F.coalesce(score, F.lit(0.0))).over(Window.partitionBy("user_id"))
    with_threshold = lookup_by_rank(affinities, max_rank).select(
        *affinities.columns, threshold.alias("floor")
    )
    candidates = lookup_by_rank(
        with_threshold, F.explode(F.sequence(F.lit(1), max_rank))
    )
    scored = candidates.withColumn("score", score).where("score >= floor")
    return scored.select("user_id", "product_id", "score")


def _explode_ranking_scopes(df: DataFrame) -> DataFrame:
    """Explode each row into two ranking scopes (``chart``): its category and overall."""
    scopes = F.array(F.concat(F.lit("in "), "category_id"), F.lit(_OVERALL))
    return df.withColumn("chart", F.explode(scopes))


def _build_popularity_rankings(
    products: DataFrame, total_interactions: int
) -> DataFrame:
    """Compute each product's ``rank`` per scope, its ``prior``, and its category ``share``."""
    scoped_products = _explode_ranking_scopes(products)
    scope_totals = scoped_products.groupBy("chart").agg(
        F.sum("contacts").alias("chart_contacts")
    )
    ranked = running_total(
        scoped_products, ["chart"], _popularity_band(), ["product_id"], F.lit(1)
    )
    share = F.col("contacts") / F.col("chart_contacts")
    return lookup_join(ranked, scope_totals, ["chart"]).select(
        "chart",
        F.col("running").alias("rank"),
        "product_id",
        (PRIOR_INTERACTIONS * F.col("contacts") / total_interactions).alias("prior"),
        F.when(F.col("chart") == _OVERALL, 0.0).otherwise(share).alias("share"),
    )


def _popularity_band() -> Column:
    """Salt ties across several bands to avoid skew, as most products share a few low counts."""
    return -F.col("contacts") * _TIE_BANDS + F.pmod(
        F.hash("product_id"), F.lit(_TIE_BANDS)
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten products to each user that they have not interacted with yet.

    Only events before ``cutoff`` are used, so later events can serve as a holdout set for
    evaluation.
    """
    events = read_table(spark, data_dir, "raw_events")
    return recommend_products(events.where(F.col("timestamp") < start_of_day(cutoff)))
