"""Daily totals of all counters, updated as snapshots and counters arrive and kept beyond their retention period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import Period
from fleetlens.operators.counters import DATABASE_GROUPS
from fleetlens.operators.rollups import (
    DAY_KEY,
    SERIES_KEY,
    compute_daily_totals,
    find_affected_days,
    get_required_snapshots,
)
from fleetlens.operators.snapshots import filter_healthy_snapshots
from fleetlens.primitives.joins import lookup_join
from fleetlens.sinks.buckets import PartitionScheme, Reach
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sources.schemas import SNAPSHOT_KEY
from fleetlens.sources.tables import FleetTables
from fleetlens.storage import materialize, release

_SCHEMA = """
    dbid bigint, instance_number int, stat_group string, stat_name string, day date,
    snapshots bigint, amount decimal(29, 0), covered_micros bigint, peak_rate double"""
# Compact a month partition into one layer after this many writes have left it unchanged.
_COMPACTION_THRESHOLD = 24


class DailyRollup:
    """Maintains one row per instance, statistic and day, partitioned by month.

    The stream only identifies which snapshots have new data. The affected days are recomputed from the history, using
    zone maps to skip other data. No streaming state is needed, and out-of-order, late or duplicate rows are harmless.

    Appending to the history never lowers a day's snapshot count. If a new row has a lower count than the stored one,
    part of that day has been purged, so the stored row is kept.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark,
            f"{folder}/days",
            _SCHEMA,
            [*SERIES_KEY, "day"],
            precedence=["snapshots"],
            parts=PartitionScheme("month", F.trunc("day", "month")),
            settle_after=_COMPACTION_THRESHOLD,
        )

    @staticmethod
    def prepare(counters: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Return the snapshot key of every incoming row that can affect the totals."""
        database_counters = counters.where(F.col("stat_group").isin(*DATABASE_GROUPS))
        return database_counters.select(*SNAPSHOT_KEY).union(
            filter_healthy_snapshots(snapshots).select(*SNAPSHOT_KEY)
        )

    def apply(self, batch_df: DataFrame, history: FleetTables) -> None:
        """Recompute the days affected by a prepared micro-batch. ``history`` must already contain its rows."""
        snapshots = filter_healthy_snapshots(history["db_snapshots"])
        affected_days = materialize(find_affected_days(batch_df, snapshots))
        required_snapshots = materialize(
            get_required_snapshots(affected_days, snapshots)
        )
        totals = compute_daily_totals(
            history.around(required_snapshots)["counters"], required_snapshots
        )
        # A snapshot included only as a baseline may also produce a delta, but the total for its day is incomplete.
        self.table.upsert(lookup_join(totals, affected_days, DAY_KEY, "left_semi"))
        release(affected_days, required_snapshots)

    def read(self, period: Period = Period()) -> DataFrame:
        """Return the totals for days that begin within ``period``, pruning the partitions of other months."""
        start_date = period.start.date().replace(day=1) if period.start else date.min
        end_date = period.stop.date() if period.stop else date.max
        months = frozenset(
            month
            for month in self.table.stored_parts()
            if str(start_date) <= month <= str(end_date)
        )
        totals = self.table.read(reach=Reach(months, "true"))
        return (
            totals.withColumn("at", F.col("day").cast("timestamp_ntz"))
            .where(period.holds("at"))
            .drop("at")
        )
