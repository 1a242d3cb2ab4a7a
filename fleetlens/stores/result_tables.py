"""Keyed vCPU and redo tables, updated incrementally.

Both converge to the same state regardless of how their input is batched, ordered or replayed.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.actions import run_concurrently
from fleetlens.functions.numbers import MIB, MICROS_PER_SECOND, round_ratio
from fleetlens.functions.times import epoch_micros, format_time, from_epoch_micros
from fleetlens.operators.constraints import check_text_lengths, check_unique
from fleetlens.operators.counters import with_statistic_columns, with_increases
from fleetlens.operators.cpu import CPU_STATISTICS, DB_TIME, HEADROOM
from fleetlens.operators.revisions import find_corrections
from fleetlens.operators.snapshots import (
    filter_healthy_snapshots,
    compute_id_bounds,
    with_duration,
    with_run_names,
    filter_within_id_bounds,
)
from fleetlens.primitives.joins import lookup_join
from fleetlens.sinks.append_tables import AppendTable
from fleetlens.sinks.buckets import DatabaseBuckets, Reach
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sources.pieces import explode_lines
from fleetlens.sources.records import RecordFormat
from fleetlens.sources.schemas import INSTANCE_KEY, RUN_KEY, SCHEMAS, SNAPSHOT_KEY
from fleetlens.storage import exists, materialize, release

_NAME_LENGTHS = {"host_name": 25, "instance_name": 25}


def split_by_arrival_time(
    df: DataFrame, time_column: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split a backlog into at most ``num_batches`` batches of similar size, oldest first.

    Every row belongs to exactly one batch. Rows with a null arrival time go in the last.
    """
    if num_batches < 1:
        raise ValueError(f"the number of batches must be at least 1, got {num_batches}")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.select(
            F.percentile_approx(epoch_micros(time_column), quantiles, 100)
        ).first()[0]
        if quantiles
        else None
    )
    for lower_bound, upper_bound in pairwise(
        [None, *sorted(set(boundaries or [])), None]
    ):
        batch = df
        if lower_bound is not None:
            above_lower_bound = F.col(time_column) > from_epoch_micros(
                F.lit(lower_bound)
            )
            batch = batch.where(above_lower_bound | F.isnull(time_column))
        if upper_bound is not None:
            batch = batch.where(
                F.col(time_column) <= from_epoch_micros(F.lit(upper_bound))
            )
        yield batch


class VcpuTable:
    """vCPU and DB time between consecutive healthy snapshots, by host and instance name.

    A pair's two snapshots, their counters and their run's host and instance names can all arrive in different batches,
    and a cloned database can collide with an already published key. Partial snapshot state is therefore stored in
    ``samples`` and the names in ``runs``. Each batch recomputes the keys adjacent to its new data, for every instance
    with the same name, and retracts rows whose key is no longer unique.
    """

    KEY = ("host_name", "instance_name", "begin_snap", "end_snap")
    SCHEMA = """
        host_name string, instance_name string, begin_snap bigint, end_snap bigint,
        snap_interval_ms bigint, snap_date string, vcpu double, dbtime_min double"""
    _SAMPLE_SCHEMA = """
        dbid bigint, instance_number int, snap_id bigint, startup_time timestamp_ntz,
        begin_time timestamp_ntz, end_time timestamp_ntz, foreground bigint, background bigint, db_time bigint"""
    _STATISTICS = CPU_STATISTICS | {"db_time": DB_TIME}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._buckets = DatabaseBuckets.of_folder(spark, folder)
        self._samples = AppendTable(
            spark, f"{folder}/samples", self._SAMPLE_SCHEMA, buckets=self._buckets
        )
        self._runs = AppendTable(
            spark, f"{folder}/runs", SCHEMAS["db_instances"], RUN_KEY
        )
        self.table = KeyedTable(spark, f"{folder}/table", self.SCHEMA, self.KEY)
        self.rejected = KeyedTable(
            spark,
            f"{folder}/rejected",
            f"dbid bigint, instance_number int, {self.SCHEMA}, reject_reason string",
            [*INSTANCE_KEY, "end_snap"],
            parts=self._buckets,
        )

    @classmethod
    def prepare(cls, snapshots: DataFrame, counters: DataFrame) -> DataFrame:
        """Return one row per snapshot key with the delivered fields: times and ``received_at``, counters, or both."""
        column_renames = {
            "begin_interval_time": "begin_time",
            "end_interval_time": "end_time",
        }
        snapshot_times = filter_healthy_snapshots(snapshots).withColumnsRenamed(
            column_renames
        )
        partial_samples = with_statistic_columns(counters, cls._STATISTICS).unionByName(
            snapshot_times, allowMissingColumns=True
        )
        value_columns = [
            "startup_time",
            "begin_time",
            "end_time",
            *cls._STATISTICS,
            "received_at",
        ]
        return _merge_snapshot_rows(
            partial_samples.select(*SNAPSHOT_KEY, *value_columns)
        )

    def apply(self, samples: DataFrame, instances: DataFrame) -> None:
        """Ingest a batch of prepared samples and instance runs. Rows already stored trigger no recomputation."""
        incoming = samples.select(self._samples.schema.names)
        existing_runs = self._runs.read()
        new_runs = lookup_join(
            instances.distinct(), existing_runs, RUN_KEY, "left_anti"
        )
        new_samples, new_run_samples = run_concurrently(
            self._spark,
            lambda: materialize(self._unknown(incoming)),
            lambda: self._stored_of(new_runs),
        )
        changed_samples = new_samples.union(new_run_samples)
        runs = existing_runs.unionByName(new_runs)
        stored_samples, scope = self._stored_around(changed_samples, runs)
        pairs = materialize(
            check_text_lengths(
                self._pairs(
                    _find_affected_samples(changed_samples, stored_samples, runs)
                ),
                _NAME_LENGTHS,
            )
        )
        self._publish(check_unique(pairs, self.KEY), scope)
        # Write the state last, so an interrupted batch is still treated as new when it is retried.
        run_concurrently(
            self._spark,
            lambda: self._samples.append(new_samples),
            lambda: self._runs.append(new_runs),
        )
        release(new_samples, pairs)

    def _unknown(self, incoming: DataFrame) -> DataFrame:
        """Return the incoming samples that are not stored yet."""
        stored_samples = self._samples.read(self._reach(incoming, snapshots_around=0))
        return lookup_join(
            incoming, stored_samples, incoming.columns, "left_anti", nulls_match=True
        )

    def _stored_of(self, runs: DataFrame) -> DataFrame:
        return lookup_join(
            self._samples.read(self._reach(runs)), runs, RUN_KEY, "left_semi"
        )

    def _stored_around(
        self, changed_samples: DataFrame, runs: DataFrame
    ) -> tuple[DataFrame, Reach | None]:
        """Return stored samples in the changed id range of their instance or same-named ones, and the pruning scope."""
        name_columns = list(_NAME_LENGTHS)
        bound_aggregates = [F.min("low").alias("low"), F.max("high").alias("high")]
        instance_bounds = compute_id_bounds(changed_samples)
        name_bounds = (
            lookup_join(runs, instance_bounds, INSTANCE_KEY)
            .groupBy(name_columns)
            .agg(*bound_aggregates)
        )
        id_bounds = (
            instance_bounds.union(
                lookup_join(runs, name_bounds, name_columns).select(
                    instance_bounds.columns
                )
            )
            .groupBy(*INSTANCE_KEY)
            .agg(*bound_aggregates)
        )
        scope = self._reach(
            id_bounds.selectExpr("dbid", "explode(array(low, high)) AS snap_id"),
            snapshots_around=0,
        )
        return filter_within_id_bounds(self._samples.read(scope), id_bounds), scope

    def _reach(
        self, df: DataFrame, snapshots_around: int | None = None
    ) -> Reach | None:
        """Return the pruning scope for ``df``, or ``None`` if there are no stored samples to prune yet."""
        return (
            self._buckets.reach(df, snapshots_around)
            if exists(self._spark, self._samples.path)
            else None
        )

    def _publish(self, validated: DataFrame, scope: Reach | None) -> None:
        is_rejected = F.isnotnull("reject_reason")
        accepted = validated.where(~is_rejected)
        rejected = validated.where(is_rejected)
        retractions = rejected.select(*self.KEY, "reject_reason").distinct()
        changes = accepted.unionByName(retractions, allowMissingColumns=True)
        previously_rejected = self.rejected.read(
            reach=scope and scope._replace(bounds="true")
        )
        resolved = lookup_join(
            accepted,
            previously_rejected.select(self.rejected.key),
            self.rejected.key,
            "left_semi",
        )
        run_concurrently(
            self._spark,
            lambda: self.rejected.upsert(
                rejected.union(resolved), delete_when=~is_rejected
            ),
            lambda: self.table.upsert(changes, delete_when=is_rejected),
        )

    def _pairs(self, samples: DataFrame) -> DataFrame:
        return with_increases(samples, self._STATISTICS).select(
            *INSTANCE_KEY,
            *_NAME_LENGTHS,
            F.expr("snap_id - 1 AS begin_snap"),
            F.expr("snap_id AS end_snap"),
            F.expr(
                "(length_micros - pmod(length_micros, 1000)) div 1000 AS snap_interval_ms"
            ),
            format_time("end_time", "yyyy-MM-dd HH:mm").alias("snap_date"),
            round_ratio(
                "foreground_rise + background_rise", "length_micros", factor=HEADROOM
            ).alias("vcpu"),
            round_ratio(
                "db_time_rise", factor=Fraction(1, 60 * MICROS_PER_SECOND)
            ).alias("dbtime_min"),
        )


class RedoTable:
    """Redo rates in MiB per second by host, instance name and snapshot, loaded from spool files.

    Each row records its source file and line, so a later spool file takes precedence over an earlier one
    regardless of load order.
    """

    KEY = ("host_name", "instance_name", "end_snap")
    _VALUES = ("dbid", "snap_date", "snap_interval_s", "redo_mo_s")
    _ORIGIN = ("mtime", "file_path", "line_no")
    _SCHEMA = """
        host_name string, instance_name string, end_snap int, dbid bigint, snap_date string,
        snap_interval_s int, redo_mo_s double, mtime timestamp_ntz, file_path string, line_no int"""
    _FORMAT = RecordFormat(
        """host_name string, end_snap int NOT NULL, dbid bigint NOT NULL, instance_name string,
        snap_date string, snap_interval_s int NOT NULL, redo_bytes_s double""",
        separator="|",
        trim=True,
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.table = KeyedTable(
            spark, f"{folder}/table", self._SCHEMA, self.KEY, precedence=self._ORIGIN
        )
        self.rejected = AppendTable(
            spark,
            f"{folder}/rejected",
            "file_path string, line_no int, line string, reject_reason string",
        )

    def apply(self, spools: DataFrame) -> None:
        """Ingest a batch of whole or chunked spool files."""
        validated = materialize(self._checked(spools))
        latest_records = (
            self._accepted(validated)
            .groupBy(*self.KEY)
            .agg(F.max(F.struct(*self._ORIGIN, *self._VALUES)).alias("latest"))
            .select(*self.KEY, "latest.*")
        )
        run_concurrently(
            self._spark,
            lambda: self.rejected.append_new(
                validated.where("reject_reason IS NOT NULL")
            ),
            lambda: self.table.upsert(latest_records),
        )
        release(validated)

    def read(self) -> DataFrame:
        """Return the current rows without their lineage columns."""
        return self.table.read().select(*self.KEY, *self._VALUES)

    @classmethod
    def corrections_in(cls, spools: DataFrame) -> DataFrame:
        """Return the accepted records in ``spools`` that overwrite an earlier record with different values."""
        return find_corrections(
            cls._accepted(cls._checked(spools)), cls.KEY, cls._VALUES, cls._ORIGIN
        )

    @classmethod
    def _checked(cls, spools: DataFrame) -> DataFrame:
        lines = explode_lines(spools, "file_path", "mtime")
        records = cls._FORMAT.read_strictly(
            lines.where(cls._FORMAT.has_all_fields(cls._FORMAT.split("line")))
        )
        return check_text_lengths(records, _NAME_LENGTHS | {"snap_date": 14})

    @staticmethod
    def _accepted(validated: DataFrame) -> DataFrame:
        return validated.where("reject_reason IS NULL").withColumn(
            "redo_mo_s", F.col("redo_bytes_s") / MIB
        )


def _find_affected_samples(
    changed_samples: DataFrame, stored_samples: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the samples within one snapshot id of a changed sample with the same host and instance name."""
    partial_samples = stored_samples.withColumn("is_new", F.lit(False)).union(
        changed_samples.withColumn("is_new", F.lit(True))
    )
    named_samples = with_run_names(
        with_duration(_merge_snapshot_rows(partial_samples)).where(
            "startup_time IS NOT NULL"
        ),
        runs,
        "left",
    )
    adjacent_ids_expr = "explode(sequence(snap_id - 1, snap_id + 1)) AS snap_id"
    affected_keys = (
        named_samples.where("is_new")
        .selectExpr(adjacent_ids_expr, *_NAME_LENGTHS)
        .distinct()
    )
    return lookup_join(
        named_samples,
        affected_keys,
        affected_keys.columns,
        "left_semi",
        nulls_match=True,
    )


def _merge_snapshot_rows(partial_samples: DataFrame) -> DataFrame:
    """Merge partial samples into one row per snapshot key, taking the maximum of each column."""
    aggregates = [
        F.max(name).alias(name)
        for name in partial_samples.columns
        if name not in SNAPSHOT_KEY
    ]
    return partial_samples.groupBy(*SNAPSHOT_KEY).agg(*aggregates)
