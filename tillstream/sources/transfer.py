"""Load tables from a data directory into a warehouse without recomputing aggregates."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.marts import DAILY_EVENTS, sketch_user_lists
from tillstream.session import run_concurrently
from tillstream.warehouse import Warehouse

# The raw table and the four marts.
STORED_INPUTS = (
    "raw_events",
    "daily_increments",
    "category_increments",
    "brand_increments",
    "funnel_increments",
)
_ARRIVAL_TIME_COLUMNS = {"raw_events": "processed_at", "metric_samples": "ts"}


def store_inputs(
    warehouse: Warehouse, inputs: Mapping[str, DataFrame], num_appends: int = 1
) -> Warehouse:
    """Append each input in ``num_appends`` batches. Rows that arrived together share a batch."""
    for append_index in range(num_appends):
        writes = []
        for name, df in inputs.items():
            arrival_hash = F.xxhash64(_ARRIVAL_TIME_COLUMNS.get(name, "batch_id"))
            batch = df.where(F.pmod(arrival_hash, F.lit(num_appends)) == append_index)
            sketched = sketch_user_lists(batch, "batch_id", *DAILY_EVENTS.key)
            writes.append(partial(warehouse.as_inputs()[name].append, sketched))
        run_concurrently(warehouse.spark, writes)
    return warehouse
