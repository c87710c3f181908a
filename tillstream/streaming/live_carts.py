"""Streaming tables of current cart contents and cart-to-checkout matches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.defaults import KEY_BUCKETS
from tillstream.functions.clock import (
    to_micros,
    micros_between,
    seconds_between,
    time_bucket_index,
)
from tillstream.functions.events import (
    ADD_TO_CART,
    CHECKOUT,
    REMOVE_FROM_CART,
    has_user_and_product,
    is_event_type,
)
from tillstream.sources.dataset import stream_table
from tillstream.storage.layout import Layout, partition_by_day, partition_by_hash
from tillstream.storage.table import Table
from tillstream.streaming.live import (
    LiveTable,
    once_per_batch,
    resolve_paths,
    start_upsert_stream,
    deduplicate_before_join,
)
from tillstream.streaming.runner import CONTINUOUS, UNTIL_DRAINED, Pace, start_stream

OPEN_CARTS = Layout(
    {
        "user_id": "string",
        "product_id": "string",
        "added_at": "timestamp",
        "price": "double",
    },
    order=("user_id", "product_id"),
    split=partition_by_hash("bucket", ["user_id", "product_id"], KEY_BUCKETS),
)
_MATCH_COLUMNS = {
    "cart_event_id": "string",
    "checkout_event_id": "string",
    "user_id": "string",
    "product_id": "string",
    "seconds": "double",
}
CART_MATCHES = Layout(
    {**_MATCH_COLUMNS, "bought_at": "timestamp"},
    order=("user_id", "product_id", "bought_at"),
    split=partition_by_day("checkout_date", "bought_at"),
)


def track_carts(
    events: DataFrame, root: str | None, pace: Pace = CONTINUOUS
) -> LiveTable:
    """Maintain the cart items that were last added after their latest removal or checkout.

    Only those two timestamps matter. Both are maxima, so the result is independent of arrival order.
    """
    is_add = is_event_type(ADD_TO_CART)
    addition = F.struct(F.col("timestamp").alias("added_at"), "price")
    updates = (
        events.where(
            is_event_type(ADD_TO_CART, REMOVE_FROM_CART, CHECKOUT)
            & has_user_and_product()
        )
        .groupBy("user_id", "product_id")
        .agg(
            F.max(F.when(is_add, addition)).alias("addition"),
            F.max(F.when(~is_add, F.col("timestamp"))).alias("left_at"),
        )
        .where(F.col("addition").isNotNull())
        .select("user_id", "product_id", "addition.*", "left_at")
    )
    is_deleted = F.coalesce(F.col("left_at") >= F.col("added_at"), F.lit(False))
    paths = resolve_paths(events.sparkSession, root, "open_carts")
    return start_upsert_stream(updates, paths, OPEN_CARTS, pace, deleted=is_deleted)


def track_cart_matches(
    actions: DataFrame,
    root: str | None,
    pace: Pace = CONTINUOUS,
    within: timedelta = timedelta(hours=1),
    lanes: int = 16,
) -> LiveTable:
    """Join cart additions to checkouts at most ``within`` later and append the matches.

    The join key includes a time bucket as well as the user and product, so a checkout is compared
    only with additions in the same or previous bucket, however long the user's history is. To
    reduce skew, additions are salted with ``lanes`` values and the less frequent checkouts are
    replicated for each salt, which spreads one user's matches across tasks. ``lanes`` must not
    change over the lifetime of a stream.
    """

    def prepare_join_side(event_type: str, id_col: str, ts_col: str) -> DataFrame:
        filtered = actions.where(is_event_type(event_type) & has_user_and_product())
        renamed = filtered.withColumnsRenamed({"event_id": id_col, "timestamp": ts_col})
        return deduplicate_before_join(
            renamed.select(id_col, "user_id", "product_id", ts_col), id_col
        )

    additions = prepare_join_side(ADD_TO_CART, "cart_event_id", "added_at")
    checkouts = prepare_join_side(CHECKOUT, "checkout_event_id", "bought_at")
    time_bucket = time_bucket_index("bought_at", within)
    bucketed_checkouts = checkouts.withColumn(
        "slot", F.explode(F.array(time_bucket, time_bucket - 1))
    )
    salted_checkouts = bucketed_checkouts.withColumn(
        "lane", F.explode(F.lit(list(range(lanes))))
    )
    salt = F.pmod(F.hash("cart_event_id"), F.lit(lanes))
    matches = (
        additions.withColumns(
            {"slot": time_bucket_index("added_at", within), "lane": salt}
        )
        .join(salted_checkouts, ["user_id", "product_id", "slot", "lane"])
        .where(micros_between("added_at", "bought_at").between(0, to_micros(within)))
        .withColumn("seconds", seconds_between("added_at", "bought_at"))
    )
    paths = resolve_paths(actions.sparkSession, root, "cart_matches")
    table = Table(actions.sparkSession, paths.table, CART_MATCHES)
    query = start_stream(
        matches, once_per_batch(table, table.append), paths.progress, pace
    )
    return LiveTable(query, lambda: table.read().select(*_MATCH_COLUMNS), (table,))


def stream_open_carts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each identified user's current cart contents, e.g. for cart reminders.

    A product is in the cart if it was last added after its last removal and checkout. Each row
    holds the timestamp and price of that addition.
    """
    return track_carts(
        stream_table(spark, data_dir, "raw_events"), out_dir, UNTIL_DRAINED
    ).result()


def stream_cart_to_checkout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match checkouts to cart additions from the preceding hour.

    Events are joined on user and product, and ``seconds`` is the time from addition to checkout.
    They may arrive in either order, and duplicate events do not produce duplicate matches.
    """
    actions = stream_table(spark, data_dir, "site_actions")
    return track_cart_matches(actions, out_dir, UNTIL_DRAINED).result()
