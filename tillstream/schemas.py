"""Input table schemas, as mappings from column name to data type in column order."""

from collections.abc import Mapping

Columns = Mapping[str, str]

RAW_EVENTS = {
    "event_id": "string",
    "event_type": "string",
    "timestamp": "timestamp",
    "user_id": "string",
    "session_id": "string",
    "product_id": "string",
    "product_name": "string",
    "category_id": "string",
    "category_name": "string",
    "brand": "string",
    "price": "double",
    "url": "string",
    "referrer": "string",
    "search_query": "string",
    "device": "string",
    "processed_at": "timestamp",
}

TOPIC_MESSAGES = {
    "msg_offset": "bigint",
    "msg_partition": "int",
    "topic": "string",
    "broker_ts": "timestamp",
    "message_key": "binary",
    "payload": "binary",
}

SITE_ACTIONS = {
    "event_id": "string",
    "event_type": "string",
    "timestamp": "timestamp",
    "user_id": "string",
    "session_id": "string",
    "device": "string",
    "product_id": "string",
    "url": "string",
    "referrer": "string",
    "search_query": "string",
}

PRODUCT = "struct<id: string, name: string, brand: string, price: bigint, url: string>"

CATALOG_ENTRIES = {
    "entry_no": "bigint",
    "category_id": "string",
    "category_name": "string",
    "products": f"array<{PRODUCT}>",
}

SALES_MEASURES = {
    "views_count": "bigint",
    "cart_adds": "bigint",
    "purchases": "bigint",
    "total_revenue": "double",
}

FUNNEL_MEASURES = {
    "page_views": "bigint",
    "product_views": "bigint",
    "add_to_cart": "bigint",
    "checkouts": "bigint",
}

METRIC_SAMPLES = {
    "metric": "string",
    "labels": "map<string, string>",
    "ts": "timestamp",
    "value": "double",
}

INPUT_TABLES: Mapping[str, Columns] = {
    "raw_events": RAW_EVENTS,
    "topic_messages": TOPIC_MESSAGES,
    "site_actions": SITE_ACTIONS,
    "catalog_entries": CATALOG_ENTRIES,
    "metric_samples": METRIC_SAMPLES,
    "daily_increments": {
        "batch_id": "bigint",
        "event_date": "date",
        "event_type": "string",
        "device": "string",
        "event_count": "bigint",
        "user_ids": "array<string>",
    },
    "category_increments": {
        "batch_id": "bigint",
        "event_date": "date",
        "category_id": "string",
        "category_name": "string",
        **SALES_MEASURES,
    },
    "brand_increments": {
        "batch_id": "bigint",
        "event_date": "date",
        "brand": "string",
        **SALES_MEASURES,
    },
    "funnel_increments": {
        "batch_id": "bigint",
        "event_hour": "timestamp",
        **FUNNEL_MEASURES,
    },
    "scrape_pages": {
        "scrape_id": "bigint",
        "job": "string",
        "instance": "string",
        "scraped_at": "timestamp",
        "body": "string",
    },
    "upload_files": {
        "upload_id": "bigint",
        "file_name": "string",
        "uploaded_at": "timestamp",
        "body": "string",
    },
    "insert_files": {"load_id": "bigint", "received_at": "timestamp", "body": "string"},
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
