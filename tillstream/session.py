"""Spark session defaults and the shared directory for intermediate results."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Performance and housekeeping settings; none of them affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A few months of sketches by day, type and device fit in memory, so avoid the sort fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Unlike the INT96 default, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across micro-batches. No job adds session artifacts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Number of active ``unless_chosen`` contexts using each (session, config key) pair.
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = threading.Lock()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session in local mode if ``local_cores`` is set, else on the spark-submit master."""
    config = dict(SETTINGS)
    if local_cores:
        config |= {
            "spark.master": f"local[{local_cores}]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": str(local_cores),
            # On local disk, listing on the driver is faster than running one task per directory.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        }
    config |= settings or {}
    return SparkSession.builder.appName("tillstream").config(map=config).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillstream-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for the tables of one job run."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return _with_bounded_size_estimate(rows.checkpoint())


def _with_bounded_size_estimate(df: DataFrame) -> DataFrame:
    """Reset the DataFrame's size estimate to unknown if it has grown unrealistically large.

    Spark estimates a join's size as the product of its inputs, and checkpoints keep that estimate.
    In a loop, its digit count doubles each iteration until planning takes longer than execution.
    """
    query_execution = df._jdf.queryExecution()
    if len(str(query_execution.analyzed().stats().sizeInBytes())) <= len(
        str(sys.maxsize)
    ):
        return df
    spark, schema = df.sparkSession, df._jdf.schema()
    jdf = spark._jsparkSession.internalCreateDataFrame(
        query_execution.toRdd(), schema, False
    )
    return DataFrame(jdf, spark)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on entry and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def unless_chosen(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` as defaults for keys that the session has not set.

    If contexts overlap across threads, each setting stays in effect until the last one exits.
    """
    with _ref_counts_lock:
        keys = [
            k
            for k in settings
            if _ref_counts[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in keys:
            spark.conf.set(key, settings[key])
            _ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently; raise the first failure after all finish."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        # Each thread needs its own copy of the caller's Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
