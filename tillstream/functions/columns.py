"""Helpers for building column and aggregate expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def with_pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Wrap columns in a ``select`` expression that blocks predicate pushdown.

    Spark pushes a filter down by inlining the expressions it references, so an expensive parse
    would be re-evaluated for every predicate. These filters cannot be pushed through a generator.
    """
    return F.inline(F.array(F.struct(*alias_columns(columns))))


def sum_where(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def literal_map(mapping: Mapping[str, str]) -> Column:
    return F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))
