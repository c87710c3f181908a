"""Mergeable sketches for approximate distinct user counts.

IDs are hashed first because the sketch library skips empty strings, and '' counts as a user.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**15 registers or entries give a standard error below 0.6%; small sets are counted exactly.
SKETCH_PRECISION = 15


def user_hll_sketch(user_col: str = "user_id") -> Column:
    """Aggregate users into a HyperLogLog sketch of at most 32 KiB."""
    return F.hll_sketch_agg(_hash_user(user_col), SKETCH_PRECISION)


def user_theta_sketch(user_col: str = "user_id") -> Column:
    """Aggregate users into a theta sketch, which is larger than HLL but supports intersection."""
    return F.theta_sketch_agg(_hash_user(user_col), SKETCH_PRECISION)


def _hash_user(user_col: str) -> Column:
    return F.when(F.col(user_col).isNotNull(), F.xxhash64(user_col))
