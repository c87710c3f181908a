"""User segmentation by activity: k-means on four log-transformed event counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.events import FUNNEL_STEPS, count_events, is_identified
from tillstream.session import materialize
from tillstream.sources.dataset import read_table

ACTIVITY_FEATURES = ("page_views", "product_views", "cart_adds", "purchases")


def segments(events: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return the activity counts and ``segment`` of each identified user.

    Many users have identical counts, so the model is fitted on the distinct feature vectors,
    weighted by user count. This solves the same problem on far fewer rows.
    """
    counts = [
        count_events(step).alias(name)
        for step, name in zip(FUNNEL_STEPS, ACTIVITY_FEATURES)
    ]
    users = materialize(events.where(is_identified()).groupBy("user_id").agg(*counts))
    points = materialize(
        users.groupBy(*ACTIVITY_FEATURES)
        .count()
        .sortWithinPartitions(*ACTIVITY_FEATURES)
    )
    num_clusters = min(num_segments, points.count())
    if num_clusters < 2:
        return users.withColumn("segment", F.lit(0))
    features = array_to_vector(F.array(*map(F.log1p, ACTIVITY_FEATURES)))
    k_means = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="segment",
        # An outlier such as a crawler can consume a whole init step, leaving too few initial centroids.
        initSteps=num_clusters - 1,
        maxIter=100,
        tol=1e-3,
        seed=seed,
    )
    model = k_means.fit(points.withColumn("features", features))
    return model.transform(users.withColumn("features", features)).drop("features")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster identified users into five segments by browsing and purchase activity.

    Each row includes the four counts used as features. Segment ids are arbitrary labels.
    """
    return segments(read_table(spark, data_dir, "raw_events"))
