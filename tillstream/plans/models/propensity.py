"""Purchase propensity model: logistic regression on each user's recent activity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.defaults import TRAINING_CUTOFF
from tillstream.functions.clock import start_of_day, in_date_range, utc_day
from tillstream.functions.events import (
    ADD_TO_CART,
    CHECKOUT,
    count_events,
    is_identified,
    is_event_type,
)
from tillstream.session import materialize
from tillstream.sources.dataset import read_table

HORIZON_DAYS = 30
LOOKBACK_DAYS = (7, 30, 60)


def score_purchase_propensity(
    events: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Estimate each identified user's checkout probability in the ``horizon_days`` from ``cutoff``.

    The model is trained on features as of one horizon earlier, where labels are already known, and
    then scores the same features as of the cutoff. If most users have less than two horizons of
    history, the label window is half of that history and probabilities are extrapolated to the
    full horizon. If the training data has only one class, users are ranked by activity instead.
    """
    user_days = materialize(
        events.where(is_identified() & (F.col("timestamp") < start_of_day(cutoff)))
        .groupBy("user_id", F.datediff(F.lit(cutoff), utc_day()).alias("days_ago"))
        .agg(
            F.count("*").alias("events"),
            count_events(ADD_TO_CART).alias("adds"),
            count_events(CHECKOUT).alias("buys"),
        )
    )
    days_ago = F.col("days_ago")
    user_tenure = user_days.groupBy("user_id").agg(F.max(days_ago).alias("age"))
    history_days = user_tenure.agg(F.percentile("age", 0.9)).first()[0] or 0
    label_window_days = max(min(horizon_days, int(history_days) // 2), 1)
    has_purchase = F.bool_or((days_ago <= label_window_days) & (F.col("buys") > 0))
    user_features = materialize(
        user_days.groupBy("user_id").agg(
            _build_features(days_ago).alias("now"),
            _build_features(days_ago - label_window_days).alias("then"),
            (F.max(days_ago) > label_window_days).alias("known_then"),
            has_purchase.cast("double").alias("label"),
        )
    )
    train_df = user_features.where("known_then").select(
        array_to_vector("then").alias("features"), "label"
    )
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        activity = F.aggregate(
            F.slice("now", 1, F.size("now") - 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return user_features.select(
            "user_id", (activity / (activity + F.size("now"))).alias("score")
        )
    model = LogisticRegression(regParam=0.05, tol=1e-5).fit(train_df)
    scored = model.transform(
        user_features.select("user_id", array_to_vector("now").alias("features"))
    )
    no_purchase_prob = vector_to_array("probability")[0] ** (
        horizon_days / label_window_days
    )
    return scored.select("user_id", (1 - no_purchase_prob).alias("score"))


def _build_features(days_ago: Column) -> Column:
    """Aggregate a user's daily activity into features, using only rows with ``days_ago`` >= 1."""
    measures = (F.col("events"), F.col("adds"), F.col("buys"), F.lit(1))
    totals = [
        F.sum(F.when(days_ago.between(1, lookback), measure).otherwise(0))
        for lookback in LOOKBACK_DAYS
        for measure in measures
    ]
    recency_days = F.least(
        F.min(F.when(days_ago >= 1, days_ago)), F.lit(max(LOOKBACK_DAYS))
    )
    return F.array(*map(F.log1p, [*totals, recency_days]))


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Score identified users by their purchase probability in the 30 days from ``cutoff``.

    Scores are intended for targeting and use only events before the cutoff. ``bought`` is the
    observed outcome, for evaluation.
    """
    events = read_table(spark, data_dir, "raw_events")
    in_horizon = in_date_range(cutoff, cutoff + timedelta(HORIZON_DAYS - 1))
    buyers = (
        events.where(is_event_type(CHECKOUT) & in_horizon).groupBy("user_id").count()
    )
    joined = score_purchase_propensity(events, cutoff).join(buyers, "user_id", "left")
    return joined.select("user_id", "score", F.col("count").isNotNull().alias("bought"))
