"""LOESS smoothing of timelines for charting.

The curve is a local regression (Cleveland, "Robust Locally Weighted Regression and Smoothing
Scatterplots", 1979): at each point, a quadratic is fitted to the nearest fraction of the observations with
tricube weights. Spark first downsamples each timeline to hourly means, so the input size of the fit is bounded
by the length of the period rather than by the number of snapshots.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import (
    HOUR,
    epoch_micros,
    from_epoch_micros,
    timedelta_to_micros,
)


def smooth_curve(
    timeline: DataFrame, span: float, points: int, clip: bool = False
) -> DataFrame:
    """Return ``points`` evenly spaced smoothed values per database, from its first ``end_time`` to its last.

    ``span`` is the fraction of the observations used in each local fit. A quadratic can overshoot badly across a
    long gap; ``clip`` limits the curve to the range of the hourly means. A timeline with a single timestamp yields
    one point.
    """
    if not 0 < span <= 1 or points < 2:
        raise ValueError("span must be above 0 and at most 1, and points at least 2")
    hourly = (
        timeline.withColumn("at", epoch_micros("end_time"))
        .groupBy("dbid", F.expr(f"at div {timedelta_to_micros(HOUR)}"))
        .agg(
            F.expr(
                "struct(avg(at) AS at, avg(vcpu) AS vcpu, count(*) AS weight) AS hour"
            ),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
    )
    series = hourly.groupBy("dbid").agg(
        F.sort_array(F.collect_list("hour")).alias("hours"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    normalized_times = F.expr(
        "transform(hours.at, at -> (at - first) / greatest(last - first, 1))"
    )
    curve = _local_regression(
        normalized_times, "hours.vcpu", "hours.weight", span, points, clip
    )
    curve_time = from_epoch_micros(
        F.expr(f"first + bigint(round((last - first) * (pos / {points - 1})))")
    )
    return (
        series.select("dbid", "first", "last", F.posexplode(curve))
        .where("pos = 0 OR first < last")
        .select(
            "dbid",
            F.expr("pos + 1 AS point_no"),
            curve_time.alias("curve_time"),
            F.expr("col AS smooth_vcpu"),
        )
    )


def _local_regression(
    positions: Column, values: str, weights: str, span: float, points: int, clip: bool
) -> Column:
    """Fit arrays of weighted observations and evaluate the curve at ``points`` evenly spaced positions in [0, 1]."""
    grid = np.linspace(0, 1, points)

    def fit(x: np.ndarray, y: np.ndarray, sample_weight: np.ndarray) -> np.ndarray:
        offset = x[None, :] - grid[:, None]
        neighbor_order = np.argsort(np.abs(offset), axis=1, kind="stable")
        distance = np.take_along_axis(np.abs(offset), neighbor_order, axis=1)
        last_neighbor = (
            sample_weight[neighbor_order].cumsum(axis=1)
            < np.floor(span * sample_weight.sum())
        ).sum(axis=1)
        # A quadratic fit needs three observations with nonzero weight, however small the span.
        min_bandwidth = 1.1 * distance[:, min(2, len(x) - 1)] + 1e-12
        scaled = (
            offset
            / np.maximum(distance[np.arange(points), last_neighbor], min_bandwidth)[
                :, None
            ]
        )
        local_weight = sample_weight * np.clip(1 - np.abs(scaled) ** 3, 0, None) ** 3
        basis = np.stack(
            [np.ones_like(scaled), scaled, scaled * scaled][: len(x)], axis=1
        )
        weighted_basis = basis * local_weight[:, None, :]
        coefficients = (
            np.linalg.pinv(weighted_basis @ basis.transpose(0, 2, 1), hermitian=True)
            @ (weighted_basis @ y)[..., None]
        )
        return (
            np.clip(coefficients[:, 0, 0], y.min(), y.max())
            if clip
            else coefficients[:, 0, 0]
        )

    @F.pandas_udf("array<double>")
    def fit_udf(
        positions: pd.Series, values: pd.Series, weights: pd.Series
    ) -> pd.Series:
        return pd.Series(list(map(fit, positions, values, weights)))

    return fit_udf(positions, values, weights)
