"""Anderson acceleration of a fixed-point iteration whose vector is a DataFrame column.

The next iterate is the combination of recent results that minimizes the residual (Walker and Ni,
"Anderson Acceleration for Fixed-Point Iterations", 2011). For a linear problem this is a Krylov
method, which eliminates a slowly decaying error mode in a few iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_QR_FACTORS = 256


def anderson_mix(df: DataFrame, residuals: Column, iterates: Column) -> Column:
    """Combine the ``iterates`` array using weights that sum to 1 and minimize ``residuals``.

    Each task reduces its rows to the R factor of a QR decomposition, which preserves the inner
    products between columns. Only these small matrices are collected to the driver.
    """

    def compute_r_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r_factors = []
        for batch in batches:
            block = batch["row"].flatten().to_numpy().reshape(len(batch), -1)
            r_factors = [np.linalg.qr(np.vstack([*r_factors, block]), mode="r")]
        yield from (pa.record_batch({"row": list(matrix)}) for matrix in r_factors)

    factors_df = df.select(residuals.alias("row")).mapInArrow(
        compute_r_factor, "row array<double>"
    )
    if df.rdd.getNumPartitions() > MAX_QR_FACTORS:
        factors_df = factors_df.repartition(MAX_QR_FACTORS).mapInArrow(
            compute_r_factor, factors_df.schema
        )
    matrix = np.array([row for (row,) in factors_df.collect()])

    # Solve on differences from the latest residual, so the weights sum to 1 by construction.
    latest_residual = matrix[:, -1]
    differences = matrix[:, :-1] - matrix[:, -1:]
    norms = np.linalg.norm(differences, axis=0) + np.finfo(float).tiny
    weights = (
        np.linalg.lstsq(differences / norms, -latest_residual, rcond=1e-13)[0] / norms
    )
    latest_iterate = F.element_at(iterates, -1)
    terms = F.zip_with(
        F.lit([*weights.tolist(), 0.0]), iterates, lambda w, x: w * (x - latest_iterate)
    )
    return latest_iterate + F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
