"""Model tests covering holdout accuracy, data leakage and very small inputs."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    timestamp_at,
    get_data_dir,
    make_event,
    create_events_df,
    create_df,
    collect_records,
    read_input_rows,
    collect_tuples,
)
from tillstream.defaults import FORECAST_START, TRAINING_CUTOFF
from tillstream.functions.clock import HOUR, start_of_day
from tillstream.plans.models.forecast import forecast_hours, traffic_forecast
from tillstream.plans.models.propensity import (
    purchase_propensity,
    score_purchase_propensity,
)
from tillstream.plans.models.recommendations import (
    PRIOR_INTERACTIONS,
    product_recommendations,
    recommend_products,
)
from tillstream.plans.models.segments import ACTIVITY_FEATURES, segments, user_segments
from tillstream.sources.dataset import read_table

EDGE_CASE_CUTOFF = date(2026, 2, 14)


@pytest.fixture(scope="module")
def large_data():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="module")
def events(large_data):
    return pd.read_parquet(f"{large_data}/raw_events.parquet")


def area_under_curve(predictions):
    num_buyers = predictions.bought.sum()
    return (
        predictions.score.rank()[predictions.bought].mean() - (num_buyers + 1) / 2
    ) / (len(predictions) - num_buyers)


def test_propensity_ranks_buyers_above_non_buyers(spark, large_data, events):
    predictions = purchase_propensity(spark, large_data).toArrow().to_pandas()

    cutoff = start_of_day(TRAINING_CUTOFF)
    train_users = set(events.user_id[events.timestamp < cutoff]) - {""}
    in_horizon = events.timestamp.between(
        cutoff, cutoff + 30 * 24 * HOUR, inclusive="left"
    )
    buyers = train_users & set(
        events.user_id[in_horizon & (events.event_type == "checkout")]
    )
    assert sorted(predictions.user_id) == sorted(train_users)
    assert set(predictions.user_id[predictions.bought]) == buyers
    assert predictions.score.between(0, 1).all()
    assert area_under_curve(predictions) >= 0.68


def test_propensity_trains_on_history_shorter_than_horizon(spark, events, tmp_path):
    recent_events = events[
        events.timestamp >= start_of_day(TRAINING_CUTOFF) - 29 * 24 * HOUR
    ]
    recent_events.to_parquet(tmp_path / "raw_events.parquet", index=False)

    predictions = purchase_propensity(spark, str(tmp_path)).toArrow().to_pandas()

    assert (
        predictions.score.between(0, 1).all() and area_under_curve(predictions) >= 0.68
    )


def test_propensity_falls_back_to_activity_without_training_data(spark):
    event_types = {
        "a": ["search"],
        "b": ["search"] * 3,
        "c": ["search", "add_to_cart", "checkout"],
    }
    rows = [
        make_event(event_type, user=user)
        for user in event_types
        for event_type in event_types[user]
    ]
    single_day_df = create_events_df(spark, rows)

    scores = dict(
        collect_tuples(
            score_purchase_propensity(single_day_df, timestamp_at(days=1).date())
        )
    )

    assert 0 < scores["a"] < scores["b"] < scores["c"] < 1


def test_recommendations_outperform_popularity_baseline(spark, large_data, events):
    rows = collect_records(product_recommendations(spark, large_data))

    first_seen = (
        events[events.user_id != ""].groupby(["user_id", "product_id"]).timestamp.min()
    )
    is_train = first_seen < start_of_day(TRAINING_CUTOFF)
    train_pairs = set(first_seen.index[is_train])
    holdout_pairs = set(first_seen.index[~is_train])
    popularity = Counter(product for _, product in train_pairs)
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    users = {user for user, _ in train_pairs}
    baseline_pairs = {
        (user, product)
        for user in users
        for product in islice(
            (
                candidate
                for candidate in ranked_products
                if (user, candidate) not in train_pairs
            ),
            10,
        )
    }
    recommended_pairs = {(row["user_id"], row["product_id"]) for row in rows}
    assert len(rows) == len(recommended_pairs) == len(baseline_pairs)
    assert not recommended_pairs & train_pairs
    assert len(recommended_pairs & holdout_pairs) >= 1.2 * len(
        baseline_pairs & holdout_pairs
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(8)
    categories = {f"p{n}": [None, "overall", "c1", "c2"][n % 4] for n in range(40)}
    viewed_by_user = {
        "all": set(categories),
        "nearly all": set(categories) - {"p3", "p8"},
    }
    viewed_by_user |= {
        f"u{n}": {f"p{k % 40}" for k in rng.zipf(1.3, 6)} for n in range(40)
    }
    rows = [
        make_event(
            "product_view",
            user=user,
            product_id=product,
            category_id=categories[product],
        )
        for user in viewed_by_user
        for product in viewed_by_user[user]
    ]
    popularity = Counter(row["product_id"] for row in rows)
    category_views = Counter(row["category_id"] for row in rows)

    def compute_score(user, product):
        user_category_views = sum(
            categories[viewed] == categories[product] for viewed in viewed_by_user[user]
        )
        affinity = user_category_views / category_views[categories[product]]
        return popularity[product] * (PRIOR_INTERACTIONS / len(rows) + affinity)

    actual_scores = defaultdict(list)
    for row in collect_records(
        recommend_products(create_events_df(spark, rows * 2)).orderBy("place")
    ):
        assert row["score"] == pytest.approx(
            compute_score(row["user_id"], row["product_id"])
        )
        actual_scores[row["user_id"]].append(row["score"])
    for user in viewed_by_user:
        candidate_scores = [
            compute_score(user, product)
            for product in categories.keys() - viewed_by_user[user]
        ]
        assert actual_scores[user] == pytest.approx(
            sorted(candidate_scores, reverse=True)[:10]
        )


def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(
    spark, large_data, events
):
    users = (
        user_segments(spark, large_data)
        .toArrow()
        .to_pandas()
        .set_index("user_id")
        .sort_index()
    )

    counts = pd.crosstab(events.user_id, events.event_type).drop("")
    counts = counts[["page_view", "product_view", "add_to_cart", "checkout"]]
    assert np.array_equal(users[list(ACTIVITY_FEATURES)], counts)
    features = np.log1p(counts.to_numpy())
    labels = users.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert ((features - centroids[labels]) ** 2).sum() <= 0.3 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95


def test_segmentation_handles_fewer_distinct_feature_vectors_than_clusters(spark):
    rows = [
        make_event("search", user="a"),
        make_event("search", user="b"),
        make_event("checkout", user="c"),
    ]

    segment_by_user = dict(
        collect_tuples(
            segments(create_events_df(spark, rows)).select("user_id", "segment")
        )
    )

    assert segment_by_user["a"] == segment_by_user["b"] != segment_by_user["c"]


def test_forecast_outperforms_mean_baseline(spark, large_data, events):
    predictions = traffic_forecast(spark, large_data).toArrow().to_pandas()

    start = start_of_day(FORECAST_START)
    train_timestamps = events.timestamp[events.timestamp < start]
    hourly_mean = len(train_timestamps) / (
        (start - train_timestamps.min().floor("h")) / HOUR
    )
    assert sorted(predictions.event_hour) == [
        start + offset * HOUR for offset in range(336)
    ]
    assert (
        predictions.actual.sum()
        == events.timestamp.between(start, start + 336 * HOUR, "left").sum()
    )
    assert (predictions.forecast >= 0).all()
    assert (predictions.forecast - predictions.actual).abs().mean() <= 0.85 * (
        hourly_mean - predictions.actual
    ).abs().mean()


def test_forecast_learns_seasonality_despite_spike_and_epoch_timestamp(spark):
    def get_seasonal_count(hour):
        return (1 + hour.hour) * (3 if hour.weekday() == 5 else 1)

    counts = {
        hour: get_seasonal_count(hour)
        for offset in range(20 * 168)
        for hour in [timestamp_at(hours=-1 - offset)]
    }
    counts |= {timestamp_at(hours=-5): 10_000, start_of_day(date(1970, 1, 1)): 1}
    rows = [{"event_hour": hour, "events": count} for hour, count in counts.items()]
    hourly_df = create_df(spark, {"event_hour": "timestamp", "events": "bigint"}, rows)

    predictions = dict(
        collect_tuples(forecast_hours(hourly_df, timestamp_at().date(), days=7))
    )

    assert predictions == pytest.approx(
        {
            timestamp_at(hours=n): get_seasonal_count(timestamp_at(hours=n))
            for n in range(168)
        }
    )


def weekly_propensity(spark, data_dir, cutoff):
    return score_purchase_propensity(
        read_table(spark, data_dir, "raw_events"), cutoff, horizon_days=7
    )


@pytest.mark.parametrize(
    "model", [weekly_propensity, product_recommendations, traffic_forecast]
)
def test_holdout_rows_do_not_leak_into_predictions(spark, any_data, tmp_path, model):
    rows = read_input_rows(any_data, "raw_events")
    append_parquet_file(
        tmp_path,
        "raw_events",
        [r for r in rows if r["timestamp"] < start_of_day(EDGE_CASE_CUTOFF)],
    )

    with_holdout_df, without_holdout_df = (
        model(spark, data_dir, EDGE_CASE_CUTOFF)
        for data_dir in (any_data, str(tmp_path))
    )

    assert_same_rows(with_holdout_df.drop("actual"), without_holdout_df.drop("actual"))
