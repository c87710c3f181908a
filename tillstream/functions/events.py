"""Clickstream event types and the predicates and measures built on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAGE_VIEW = "page_view"
PRODUCT_VIEW = "product_view"
ADD_TO_CART = "add_to_cart"
ADD_TO_WISHLIST = "add_to_wishlist"
REMOVE_FROM_CART = "remove_from_cart"
CHECKOUT = "checkout"
SEARCH = "search"

VIEW_EVENTS = (PAGE_VIEW, PRODUCT_VIEW)
PRODUCT_EVENTS = (
    PRODUCT_VIEW,
    ADD_TO_CART,
    ADD_TO_WISHLIST,
    REMOVE_FROM_CART,
    CHECKOUT,
)
FUNNEL_STEPS = (PAGE_VIEW, PRODUCT_VIEW, ADD_TO_CART, CHECKOUT)

# Report placeholders for a missing category and for a rolled-up dimension in a subtotal.
NO_CATEGORY = "(none)"
ALL = "(all)"


def is_event_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def is_identified() -> Column:
    """Check whether the row has an identified user; the raw table stores '' for anonymous users."""
    return F.col("user_id") != ""


def has_user_and_product() -> Column:
    return is_identified() & F.col("product_id").isNotNull()


def count_events(event_type: str) -> Column:
    return F.count_if(is_event_type(event_type))


def count_distinct_users() -> Column:
    """Return the exact distinct count of identified users."""
    return F.count_distinct(F.when(is_identified(), F.col("user_id")))


def price_or_zero() -> Column:
    return F.coalesce("price", F.lit(0.0))


def amount_paid() -> Column:
    """Return the revenue for a row, counting each checkout as one item at its price."""
    return F.when(is_event_type(CHECKOUT), price_or_zero()).otherwise(0.0)


def sales_measures() -> list[Column]:
    """Return the four aggregates reported per category, brand and product."""
    return [
        count_events(PRODUCT_VIEW).alias("views_count"),
        count_events(ADD_TO_CART).alias("cart_adds"),
        count_events(CHECKOUT).alias("purchases"),
        F.sum(amount_paid()).alias("total_revenue"),
    ]


def strip_query_string(url: Column | str) -> Column:
    """Remove the query string from a URL."""
    return F.substring_index(url, "?", 1)
