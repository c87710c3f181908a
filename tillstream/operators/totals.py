"""Aggregate metrics from multiple DataFrames by a shared key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_and_sum(key: Column | str, *dfs: DataFrame) -> DataFrame:
    """Sum each DataFrame's metric columns by ``key``, using 0 where it has no rows for that key.

    The inputs must share only their first column, from which ``key`` is derived. A single union
    and aggregation replaces a chain of outer joins.
    """
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in unioned.columns[1:]
    ]
    return unioned.groupBy(key).agg(*sums)
