"""Counter deltas and daily vCPU peaks from out-of-order and arbitrarily late counters and snapshots.

A delta needs a counter's values at two consecutive snapshots. Before any join, each incoming value is therefore
assigned by its snapshot key to two pairs: as the later value for its own snapshot and as the earlier value for the
next. A pair stays pending until both values and both snapshots have arrived, and is then retired. Pending pairs are
stored in a table because no watermark could bound them in streaming state. The ids of retired pairs are stored as
ranges, so that a redelivered value does not create a pending pair that can never complete.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.actions import cached, run_concurrently
from fleetlens.functions.times import (
    micros_between,
    timedelta_to_micros,
    seconds_between,
)
from fleetlens.operators.capacity import compute_daily_peaks
from fleetlens.operators.counters import with_statistic_columns
from fleetlens.operators.cpu import CPU_STATISTICS, to_vcpu_readings
from fleetlens.operators.snapshots import (
    compute_id_bounds,
    select_snapshot_times,
    with_duration,
    filter_within_id_bounds,
)
from fleetlens.primitives.joins import lookup_join
from fleetlens.primitives.series import join_consecutive_rows
from fleetlens.sinks.append_tables import AppendTable
from fleetlens.sinks.buckets import DatabaseBuckets, Reach
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sources.schemas import INSTANCE_KEY, SNAPSHOT_KEY, STATISTIC_KEY
from fleetlens.streaming.id_ranges import IdRanges

STREAMED_GROUPS = ("time_model", "sysstat")

_SNAPSHOT_FIELDS = "dbid bigint, instance_number int, snap_id bigint"


class PendingPairs:
    """Stores pairs still missing a value or a snapshot, keyed by their later snapshot and ``series_cols``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        series_cols: Sequence[str],
        values: Sequence[str],
    ) -> None:
        self._spark = spark
        self.buckets = DatabaseBuckets.of_folder(spark, folder)
        self._key = [*SNAPSHOT_KEY, *series_cols]
        self._values = values
        fields = [_SNAPSHOT_FIELDS, *[f"{name} string" for name in series_cols]]
        for side in ("earlier", "later"):
            fields += [
                f"{side}_{name} bigint, {side}_has_{name} boolean" for name in values
            ]
        self.table = KeyedTable(
            spark, f"{folder}/waiting", ", ".join(fields), self._key, parts=self.buckets
        )
        self.retired = IdRanges(spark, f"{folder}/retired", series_cols, self.buckets)

    @contextmanager
    def completed_by(
        self, batch_df: DataFrame, snapshots: DataFrame
    ) -> Iterator[tuple[DataFrame, Reach]]:
        """Yield the pairs completed by ``batch_df``, with their times and ``<value>_rise``, and the pruning scope.

        Input rows have ``<value>`` and ``has_<value>`` columns; a row with neither set marks a snapshot's arrival.
        State is updated only after the ``with`` block succeeds, so a batch that fails in it sees the same pairs on retry.
        """
        presence_cols = [name for name in self.table.columns if "_has_" in name]
        with cached(self._halves(batch_df)) as incoming_pairs:
            scope = self.buckets.reach(incoming_pairs, snapshots_around=1)
            candidates = incoming_pairs.where(" OR ".join(presence_cols)).withColumn(
                "was_waiting", F.lit(False)
            )
            if not self.table.is_new():
                pending = self.table.read(
                    incoming_pairs.select(*SNAPSHOT_KEY).distinct(), scope
                )
                candidates = self._merged(
                    candidates.unionByName(
                        pending.withColumn("was_waiting", F.lit(True))
                    )
                )
            candidates = self.retired.marked(candidates, "is_retired", scope)

            times = filter_within_id_bounds(
                select_snapshot_times(snapshots).where(scope.bounds),
                compute_id_bounds(incoming_pairs),
            ).distinct()
            times = join_consecutive_rows(
                times, INSTANCE_KEY, "snap_id", ["startup_time", "end_time"]
            )
            is_complete = F.expr(
                f"({' AND '.join(presence_cols)} AND startup_time IS NOT NULL) IS TRUE"
            )
            with cached(
                lookup_join(candidates, times, SNAPSHOT_KEY, "left").withColumn(
                    "is_complete", is_complete
                )
            ) as pairs:
                delta_cols = {
                    f"{name}_rise": F.expr(f"later_{name} - earlier_{name}")
                    for name in self._values
                }
                completed = pairs.where("is_complete AND NOT is_retired")
                yield completed.where("startup_time = prev_startup_time").withColumns(
                    delta_cols
                ), scope
                self._retire(pairs, completed, scope)

    def _retire(self, pairs: DataFrame, completed: DataFrame, scope: Reach) -> None:
        """Record completed pairs as retired before deleting their pending rows, which a retry needs until then."""
        is_done = F.expr("is_complete OR is_retired")
        commits = run_concurrently(
            self._spark,
            lambda: self.retired.prepare(completed, scope),
            lambda: self.table.prepare(
                pairs.where(F.col("was_waiting") | ~is_done), delete_when=is_done
            ),
        )
        for commit in commits:
            commit()

    def _halves(self, batch_df: DataFrame) -> DataFrame:
        side_exprs = [
            f"IF(step = {step}, {name}, NULL) AS {side}_{name}"
            for step, side in enumerate(("later", "earlier"))
            for value in self._values
            for name in (value, f"has_{value}")
        ]
        exploded = batch_df.withColumn("step", F.expr("explode(array(0, 1))"))
        return self._merged(
            exploded.withColumn("snap_id", F.expr("snap_id + step")).selectExpr(
                *self._key, *side_exprs
            )
        )

    def _merged(self, partial_pairs: DataFrame) -> DataFrame:
        """Merge partial pairs into one row per key. Duplicates do not affect the result."""
        agg_exprs = [
            F.expr(f"max({name}) AS {name}")
            for name in partial_pairs.columns
            if name not in self._key
        ]
        return partial_pairs.groupBy(self._key).agg(*agg_exprs)


class CounterDeltas:
    """Appends each counter delta exactly once, as soon as both of its values and snapshots have arrived."""

    _SCHEMA = f"""{_SNAPSHOT_FIELDS}, stat_group string, stat_name string,
        end_time timestamp_ntz, stat_delta bigint, secs double"""

    def __init__(self, spark: SparkSession, folder: str, max_gap: timedelta) -> None:
        """Snapshots that end more than ``max_gap`` apart produce no delta."""
        self._max_gap = max_gap
        self.waiting = PendingPairs(spark, folder, STATISTIC_KEY, ["stat_value"])
        key_cols = [*SNAPSHOT_KEY, *STATISTIC_KEY]
        self._deltas = AppendTable(
            spark,
            f"{folder}/table",
            self._SCHEMA,
            key_cols,
            buckets=self.waiting.buckets,
        )

    @staticmethod
    def prepare(counters: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Union the values of the streamed statistics with the snapshot keys."""
        streamed = counters.where(F.col("stat_group").isin(*STREAMED_GROUPS))
        values = streamed.selectExpr(
            *SNAPSHOT_KEY, *STATISTIC_KEY, "stat_value", "true AS has_stat_value"
        )
        return _union_snapshot_keys(values, snapshots)

    def apply(self, batch_df: DataFrame, snapshots: DataFrame) -> None:
        """Append the deltas completed by a prepared micro-batch. ``snapshots`` must hold all snapshots so far."""
        with self.waiting.completed_by(batch_df, snapshots) as (pairs, scope):
            within_gap = pairs.where(
                micros_between("prev_end_time", "end_time").between(
                    0, timedelta_to_micros(self._max_gap)
                )
            )
            delta_cols = {
                "stat_delta": F.col("stat_value_rise"),
                "secs": seconds_between("begin_time", "end_time"),
            }
            self._deltas.append_new(within_gap.withColumns(delta_cols), scope)

    def read(self) -> DataFrame:
        """Return all deltas written so far."""
        return self._deltas.read()


class VcpuDailyPeaks:
    """Maintains each instance's daily mean and peak vCPU, recomputing the days that receive a new reading."""

    _KEY = (*INSTANCE_KEY, "usage_day")
    _PEAK_SCHEMA = """
        dbid bigint, instance_number int, usage_day date, reading_count bigint, mean_vcpu double, peak_vcpu double"""
    _READING_SCHEMA = (
        f"{_SNAPSHOT_FIELDS}, usage_day date, begin_time timestamp_ntz, vcpu double"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.waiting = PendingPairs(spark, folder, [], list(CPU_STATISTICS))
        reading_key = ["usage_day", *SNAPSHOT_KEY]
        buckets = self.waiting.buckets
        self._readings = KeyedTable(
            spark,
            f"{folder}/readings",
            self._READING_SCHEMA,
            reading_key,
            parts=buckets,
        )
        self._peaks = KeyedTable(
            spark, f"{folder}/table", self._PEAK_SCHEMA, self._KEY, parts=buckets
        )

    @staticmethod
    def prepare(counters: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Union the values of the two CPU statistics with the snapshot keys."""
        return _union_snapshot_keys(
            with_statistic_columns(counters, CPU_STATISTICS), snapshots
        )

    def apply(self, batch_df: DataFrame, snapshots: DataFrame) -> None:
        """Upsert readings and daily peaks from a prepared micro-batch. ``snapshots`` must hold all snapshots so far."""
        with self.waiting.completed_by(batch_df, snapshots) as (pairs, scope):
            readings = to_vcpu_readings(with_duration(pairs)).withColumn(
                "usage_day", F.to_date("begin_time")
            )
            incoming = readings.select(self._readings.columns)
            existing = self._same_days(incoming, scope)
            new_readings = lookup_join(incoming, existing, SNAPSHOT_KEY, "left_anti")
            run_concurrently(
                self._spark,
                lambda: self._readings.upsert(new_readings),
                lambda: self._peaks.upsert(
                    compute_daily_peaks(new_readings.union(existing))
                ),
            )

    def read(self) -> DataFrame:
        """Return the current vCPU aggregates for each instance and day."""
        return self._peaks.read()

    def _same_days(self, incoming: DataFrame, scope: Reach) -> DataFrame:
        """Read the stored readings for the incoming instances and days, even outside the batch's snapshot id range."""
        if self._readings.is_new():
            return self._readings.read()
        date_filter = F.col("usage_day").between(
            *incoming.select(F.min("usage_day"), F.max("usage_day")).first()
        )
        return self._readings.read(
            incoming.select(*self._KEY).distinct(), scope._replace(bounds=date_filter)
        )


def _union_snapshot_keys(values: DataFrame, snapshots: DataFrame) -> DataFrame:
    return values.unionByName(snapshots.select(*SNAPSHOT_KEY), allowMissingColumns=True)
