"""Forecast each instance's vCPU usage from its daily and weekly seasonality.

Spark aggregates an instance's history into at most 168 buckets, one per hour of the week. A small ridge
regression on those buckets produces the instance's weekly profile. The model is fitted in log space because
load scales multiplicatively and isolated spikes should not inflate the forecast.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.primitives.joins import lookup_join
from fleetlens.sources.schemas import INSTANCE_KEY, SNAPSHOT_KEY

_HOURS_PER_WEEK = 168
_HOUR_OF_WEEK = "weekday(begin_time) * 24 + hour(begin_time)"
# Offset added before the log transform to avoid ln(0) for idle hours.
_IDLE_VCPU = 0.01


def fit_weekly_seasonality(readings: DataFrame, min_readings: int) -> DataFrame:
    """Fit a model for each instance with at least ``min_readings`` readings.

    ``baseline_vcpu`` is the mean of the readings and ``week`` is an array of 168 hourly estimates.
    """
    # Negative readings come from a counter decrease rather than real load, so exclude them from the fit.
    log_vcpu = f"IF(vcpu >= 0, ln(vcpu + {_IDLE_VCPU}), NULL)"
    hourly_stats = readings.groupBy(
        *INSTANCE_KEY, F.expr(_HOUR_OF_WEEK).alias("hour")
    ).agg(
        F.count("*").alias("readings"),
        F.sum("vcpu").alias("total"),
        F.expr(f"count({log_vcpu}) AS usable"),
        F.expr(f"coalesce(sum({log_vcpu}), 0) AS log_total"),
    )
    return (
        hourly_stats.groupBy(*INSTANCE_KEY)
        .agg(
            F.sum("readings").alias("reading_count"),
            F.expr("sum(total) / sum(readings) AS baseline_vcpu"),
            F.collect_list(F.struct("hour", "usable", "log_total")).alias("cells"),
        )
        .where(F.col("reading_count") >= min_readings)
        .withColumn(
            "week", _fit_weekly_profile("cells.hour", "cells.usable", "cells.log_total")
        )
        .drop("cells")
    )


def predict(model: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each reading of a modeled instance with the baseline and the prediction for its hour of the week."""
    return lookup_join(readings, model, INSTANCE_KEY).selectExpr(
        *SNAPSHOT_KEY,
        "vcpu",
        "baseline_vcpu",
        f"week[{_HOUR_OF_WEEK}] AS predicted_vcpu",
    )


def compute_forecast_errors(predictions: DataFrame) -> DataFrame:
    """Return a single row with the mean absolute error of the model and of the baseline."""
    return predictions.selectExpr(
        "count(*) AS reading_count",
        "avg(abs(predicted_vcpu - vcpu)) AS model_mae",
        "avg(abs(baseline_vcpu - vcpu)) AS baseline_mae",
    )


def _build_weekly_design_matrix() -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix, with one row per hour of the week, and the ridge penalty for each feature.

    A penalty is roughly the number of readings at which a coefficient is shrunk by half. Broad patterns
    are learned from a day of history, while effects for individual weekdays and hours need weeks.
    """
    day, hour = np.divmod(np.arange(_HOURS_PER_WEEK), 24)
    angle = 2 * np.pi * hour / 24
    terms = [(np.ones(_HOURS_PER_WEEK), 1e-9), (day >= 5, 0.25)]
    terms += [
        (trig_fn(harmonic * angle), harmonic**4)
        for harmonic in (1, 2, 3)
        for trig_fn in (np.sin, np.cos)
    ]
    terms += [(day == day_of_week, 48) for day_of_week in range(7)]
    terms += [(hour == hour_of_day, 16) for hour_of_day in range(24)]
    features, penalties = zip(*terms)
    return np.column_stack(features), np.array(penalties)


def _fit_weekly_profile(hours_col: str, counts_col: str, log_totals_col: str) -> Column:
    design_matrix, penalties = _build_weekly_design_matrix()

    @F.pandas_udf("array<double>")
    def fit(hours: pd.Series, counts: pd.Series, log_totals: pd.Series) -> pd.Series:
        weights, totals = np.zeros((2, len(hours), _HOURS_PER_WEEK))
        indices = np.repeat(np.arange(len(hours)), hours.map(len)), np.concatenate(
            hours.to_list()
        )
        weights[indices], totals[indices] = np.concatenate(
            counts.to_list()
        ), np.concatenate(log_totals.to_list())
        normal_matrices = np.tensordot(
            weights, design_matrix[:, :, None] * design_matrix[:, None, :], axes=1
        ) + np.diag(penalties)
        coefficients = np.linalg.solve(
            normal_matrices, (totals @ design_matrix)[:, :, None]
        )[:, :, 0]
        # Round so that the estimates do not depend on floating-point summation order.
        profiles = np.maximum(
            np.exp(coefficients @ design_matrix.T) - _IDLE_VCPU, 0
        ).round(6)
        return pd.Series(list(profiles * weights.any(axis=1, keepdims=True)))

    return fit(hours_col, counts_col, log_totals_col)
