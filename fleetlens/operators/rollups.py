"""Daily and monthly counter rollups, small enough to retain long after their snapshots are purged.

A snapshot is assigned to the day on which it begins.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import MICROS_PER_SECOND
from fleetlens.operators.counters import compute_database_increases
from fleetlens.primitives.joins import lookup_join
from fleetlens.sources.schemas import INSTANCE_KEY, SNAPSHOT_KEY, STATISTIC_KEY

DAY_KEY = (*INSTANCE_KEY, "day")
SERIES_KEY = (*INSTANCE_KEY, *STATISTIC_KEY)


def compute_daily_totals(counters: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate counter deltas per instance, statistic and day: snapshot count, total, covered time and peak rate."""
    return (
        compute_database_increases(counters, snapshots, "begin_time")
        .groupBy(*SERIES_KEY, F.expr("date(begin_time) AS day"))
        .agg(
            F.count("*").alias("snapshots"),
            F.expr("sum(CAST(amount_delta AS DECIMAL(19))) AS amount"),
            F.sum("length_micros").alias("covered_micros"),
            F.expr(
                f"max(double(amount_delta) / (length_micros / {MICROS_PER_SECOND})) AS peak_rate"
            ),
        )
    )


def compute_monthly_growth(daily_totals: DataFrame) -> DataFrame:
    """Roll up :func:`compute_daily_totals` into each month's ``rate`` per covered second, peak rate and busiest day.

    ``growth`` is the ratio of the rate to the previous calendar month's, or null if that rate is missing or zero.
    The busiest day is the one with the largest amount, with ties going to the earliest.
    """
    monthly_totals = daily_totals.groupBy(
        *SERIES_KEY, F.trunc("day", "month").alias("month")
    ).agg(
        F.count("*").alias("days"),
        F.expr(
            f"double(sum(amount)) / (sum(covered_micros) / {MICROS_PER_SECOND}) AS rate"
        ),
        F.max("peak_rate").alias("peak_rate"),
        F.expr("min(struct(-amount, day)).day AS busiest_day"),
    )
    previous = F.lag(F.struct("month", "rate")).over(
        Window.partitionBy(*SERIES_KEY).orderBy("month")
    )
    is_consecutive = F.add_months(previous["month"], 1) == F.col("month")
    return monthly_totals.withColumn(
        "growth", F.when(is_consecutive, F.try_divide("rate", previous["rate"]))
    )


def find_affected_days(new_rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the instances and days whose totals may be affected by the snapshot keys in ``new_rows``.

    A counter value contributes to both its own delta and the next snapshot's, which may fall on another day.
    """
    return (
        _filter_by_snapshot_ids(
            _select_snapshot_days(snapshots), new_rows, "snap_id", "snap_id + 1"
        )
        .select(*DAY_KEY)
        .distinct()
    )


def get_required_snapshots(days: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the snapshots needed to aggregate the given instances and days, including each one's predecessor."""
    return _filter_by_snapshot_ids(
        snapshots,
        lookup_join(_select_snapshot_days(snapshots), days, DAY_KEY, "left_semi"),
        "snap_id",
        "snap_id - 1",
    )


def _select_snapshot_days(snapshots: DataFrame) -> DataFrame:
    return snapshots.selectExpr(*SNAPSHOT_KEY, "date(begin_interval_time) AS day")


def _filter_by_snapshot_ids(
    snapshots: DataFrame, keys: DataFrame, *id_exprs: str
) -> DataFrame:
    distinct_keys = keys.select(*SNAPSHOT_KEY).distinct()
    target_keys = distinct_keys.selectExpr(
        *INSTANCE_KEY, f"explode(array({', '.join(id_exprs)})) AS snap_id"
    )
    return lookup_join(snapshots, target_keys, SNAPSHOT_KEY, "left_semi")
