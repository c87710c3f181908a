"""SQL access to the raw table and the marts, for ad-hoc queries and saved reports."""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.clock import utc_day
from tillstream.marts import MARTS
from tillstream.plans.budgets.revenue_plans import RevenuePlanStore
from tillstream.sources.dataset import read_table
from tillstream.warehouse import Warehouse, is_warehouse

BRAND_SHARE_SQL = """
WITH sales AS (
    SELECT year(event_date) * 100 + month(event_date) AS month_key, brand,
           sum(purchases) AS purchases, sum(total_revenue) AS revenue
    FROM marts_brand_stats
    WHERE purchases > 0
    GROUP BY ALL
), buyers AS (
    SELECT year(event_date) * 100 + month(event_date) AS month_key, brand,
           count(DISTINCT nullif(user_id, '')) AS buyers
    FROM dwh_raw_events
    WHERE event_type = 'checkout' AND brand IS NOT NULL
    GROUP BY ALL
)
SELECT month_key, brand, purchases, revenue,
       purchases / sum(purchases) OVER (PARTITION BY month_key) AS purchase_share,
       coalesce(buyers, 0) AS buyers
FROM sales LEFT JOIN buyers USING (month_key, brand)
"""

DEVICE_REPORT_SQL = """
SELECT event_date, device,
       count(*) AS events,
       count(DISTINCT nullif(user_id, '')) AS users,
       count_if(event_type = 'checkout') AS purchases,
       sum(if(event_type = 'checkout', coalesce(price, 0), 0)) AS revenue
FROM dwh_raw_events
WHERE event_date BETWEEN :first_day AND :last_day
  -- The same period again, so that files which are not split by day can be skipped too.
  AND timestamp >= timestamp(:first_day || 'T00:00:00Z')
  AND timestamp < timestamp(date_add(:last_day, 1) || 'T00:00:00Z')
  AND array_contains(:devices, device)
  AND (brand IS NULL OR brand IS DISTINCT FROM :excluded_brand)
GROUP BY ALL
"""


class Workbench:
    """Exposes tables under stable view names: ``dwh_raw_events``, and ``marts_<name>`` merged per key."""

    # Temp view names are shared by all workbenches in a session, so lock while registering and resolving them.
    _naming = threading.Lock()

    def __init__(self, spark: SparkSession, views: Mapping[str, DataFrame]):
        self._spark = spark
        self._views = views

    @classmethod
    def on_folder(
        cls,
        spark: SparkSession,
        path: str,
        date_range: tuple[date, date] = (date.min, date.max),
    ) -> Workbench:
        """Create a workbench over a warehouse's tables within ``date_range``, or a data directory's events."""
        if is_warehouse(spark, path):
            return cls.on_warehouse(Warehouse(spark, path), date_range)
        return cls.on_events(read_table(spark, path, "raw_events"))

    @classmethod
    def on_warehouse(
        cls, warehouse: Warehouse, date_range: tuple[date, date] = (date.min, date.max)
    ) -> Workbench:
        """Create a workbench over a snapshot of the stored tables; create a new one to see later batches.

        ``date_range`` is a dashboard's inclusive date filter, applied to all tables except the
        revenue plan. Day and month partitions outside it are not listed or read. A query's own
        filter on ``event_date``, or on the funnel's ``event_hour``, prunes additional files.
        """
        views = {
            "dwh_raw_events": warehouse.raw.read_days(*date_range),
            "dwh_rejected_messages": warehouse.quarantine.read_days(*date_range),
            "dwh_rejected_lines": warehouse.bad_lines.read_days(*date_range),
            **{
                f"marts_{mart.name}": warehouse.mart(mart).view(*date_range)
                for mart in MARTS
            },
            "monitoring_metric_samples": warehouse.metrics.read_days(*date_range),
            "monitoring_stage_counters": warehouse.counters.read(*date_range),
            "uploads_revenue_plan": RevenuePlanStore(
                warehouse.spark, warehouse.root
            ).plan.read(),
        }
        return cls(warehouse.spark, views)

    @classmethod
    def on_events(cls, events: DataFrame) -> Workbench:
        """Create a workbench over events without a warehouse; marts are computed at query time."""
        views = {
            "dwh_raw_events": events.withColumn("event_date", utc_day()),
            **{f"marts_{mart.name}": mart.of(events) for mart in MARTS},
        }
        return cls(events.sparkSession, views)

    def sql(self, text: str, /, **parameters: object) -> DataFrame:
        """Run a SQL statement. Parameters are bound to its ``:name`` markers, never interpolated."""
        with self._naming:
            for name, df in self._views.items():
                df.createOrReplaceTempView(name)
            return self._spark.sql(text, args=parameters)


def adhoc_sql_brand_share(
    spark: SparkSession, data_dir: str, text: str = BRAND_SHARE_SQL
) -> DataFrame:
    """Run an analyst's SQL ``text`` on the raw events and the marts.

    The default query returns each brand's share of monthly purchases, from the brand mart, and its
    distinct buyers, available only in the raw table. For a warehouse, the stored marts are queried,
    so months whose raw rows have expired keep their purchase counts.
    """
    return Workbench.on_folder(spark, data_dir).sql(text)


def templated_sql_report(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 2, 15),
    last_day: date = date(2026, 4, 15),
    devices: Sequence[str] = ("mobile", "tablet"),
    excluded_brand: str | None = "x' OR '1'='1",
    text: str = DEVICE_REPORT_SQL,
) -> DataFrame:
    """Run a saved SQL report, parameterized by a dashboard's filter values.

    The default query reports events, users and sales per day and device. Values are bound rather
    than interpolated, so quotes in them cannot cause SQL injection.
    """
    return Workbench.on_folder(spark, data_dir, (first_day, last_day)).sql(
        text,
        first_day=first_day,
        last_day=last_day,
        devices=list(devices),
        excluded_brand=excluded_brand,
    )
