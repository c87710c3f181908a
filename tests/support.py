"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.schemas import INPUT_TABLES, Columns, to_ddl
from tillstream.statements import statement
from tillstream.storage.table import Table

START = datetime(2026, 3, 2, tzinfo=UTC)


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``, which is a Monday."""
    return START + timedelta(**offset)


def make_event(
    event_type: str, event_time: datetime = START, user: str = "u1", **fields
) -> dict:
    """Build a synthetic ``raw_events`` row."""
    defaults = {
        "event_id": "",
        "session_id": "s",
        "device": "mobile",
        "processed_at": event_time,
    }
    return {
        **defaults,
        "event_type": event_type,
        "timestamp": event_time,
        "user_id": user,
        **fields,
    }


def make_message(
    payload: bytes | str | Mapping | None, offset: int = 0, **fields
) -> dict:
    """Build a synthetic topic message. A mapping payload is serialized as JSON."""
    if isinstance(payload, Mapping):
        payload = json.dumps(payload, ensure_ascii=False, default=datetime.isoformat)
    if isinstance(payload, str):
        payload = payload.encode()
    defaults = {"msg_partition": 0, "topic": "raw_events", "broker_ts": START}
    return {**defaults, "msg_offset": offset, "payload": payload, **fields}


def create_arrow_table(columns: Columns, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
    )


def create_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(columns, rows), to_ddl(columns))


def create_events_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, INPUT_TABLES["raw_events"], rows)


def read_input_rows(data_dir: str | Path, name: str) -> list[dict]:
    """Read an input table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def list_data_files(table: Table) -> list[Path]:
    """List all Parquet files under a table's path, including those it no longer references."""
    return sorted(Path(table.path.removeprefix("file:")).rglob("*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. ``explain`` only prints it, which threads can't capture."""
    return df._jdf.queryExecution().executedPlan().toString()


def append_parquet_file(
    data_dir: Path, name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append a Parquet file to an input table, simulating an upstream writer."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else create_arrow_table(INPUT_TABLES[name], rows)
    )
    # Write to a temporary file and rename it, so a running stream never sees a partial file.
    target_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / ".draft"
    pq.write_table(table, temp_path)
    temp_path.rename(target_path)


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(conn.sql(query))


def run_reference_sql(data_dir: str | Path, name: str) -> pa.Table:
    """Run the named reference SQL statement in DuckDB against a data directory."""
    return run_sql(data_dir, statement(name))


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        f.with_type(utc_type) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in collect_records(result)), key=_sort_key
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order and float error from summation order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows = collect_tuples(actual)
    expected_rows = collect_tuples(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(value: object, wanted: object) -> bool:
    if isinstance(value, float) and wanted is not None:
        both_nan = math.isnan(value) and math.isnan(wanted)
        return both_nan or math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]
