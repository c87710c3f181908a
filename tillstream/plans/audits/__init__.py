"""Ingestion audits: topic partitions, payload fields, latency and heavy hitters."""
