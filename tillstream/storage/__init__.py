"""Idempotent, crash-safe writes to partitioned Parquet."""
