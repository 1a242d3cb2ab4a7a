"""The central workload repository, into which staged exports are merged."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.actions import run_concurrently
from fleetlens.functions.columns import null_aware_hash
from fleetlens.primitives.joins import broadcast_if_small, lookup_join
from fleetlens.sinks.append_tables import AppendTable
from fleetlens.sinks.buckets import DatabaseBuckets, Reach
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sinks.snapshot_days import SnapshotDays
from fleetlens.sources.schemas import (
    FACT_TABLES,
    KEYS,
    RUN_KEY,
    SCHEMAS,
    SNAPSHOT_KEY,
    table_path,
)
from fleetlens.sources.zones import FileZoneMap
from fleetlens.storage import materialize, release

# Maps each table to its row count column in reports.
ROW_COUNT_COLUMNS = {
    "db_snapshots": "snapshot_rows",
    "counters": "counter_rows",
    "io_counters": "io_rows",
    "sql_stats": "sql_rows",
}
_LEDGER_SCHEMA = """
    export_id bigint, digest bigint, dbid_count bigint, outcome string,
    snapshot_rows bigint, counter_rows bigint, io_rows bigint, sql_rows bigint"""
_REJECT_REASON = """
    CASE WHEN export_id IS NULL THEN 'no snapshot' WHEN dbid_count > 1 THEN 'export holds several databases' END"""


class Repository:
    """Five deduplicated tables that use the data folder layout, so every workload job can read them.

    Snapshots and facts are partitioned by database, and a load reads only the partitions and snapshot ids of its
    exports. Fact files are sorted by time and indexed in a zone map. Rows that cannot be loaded are quarantined in
    ``set_aside`` with a ``reject_reason``.

    The ``ledger`` records each export's digest and report from its latest load. The entry with a null ``export_id``
    covers facts without a snapshot, as well as instance runs, which are shared across exports.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._buckets = DatabaseBuckets.of_folder(spark, folder)
        buckets_by_table = dict.fromkeys(ROW_COUNT_COLUMNS, self._buckets)
        self.tables = {
            name: AppendTable(
                spark,
                table_path(folder, name),
                SCHEMAS[name],
                key,
                buckets=buckets_by_table.get(name),
            )
            for name, key in KEYS.items()
        }
        self.set_aside = {
            name: AppendTable(
                spark,
                table_path(f"{folder}/set_aside", name),
                f"{SCHEMAS[name]}, reject_reason string",
                [*key, "reject_reason"],
            )
            for name, key in KEYS.items()
        }
        self.ledger = KeyedTable(
            spark, f"{folder}/ledger", _LEDGER_SCHEMA, ["export_id"]
        )
        self._zones = FileZoneMap(spark, folder)

    def load(self, staged: Mapping[str, DataFrame]) -> DataFrame:
        """Merge every staged export that contains exactly one database, and return a report on all staged exports.

        An export whose digest is already in the ledger is only scanned: its facts are not written, and are shuffled
        only if they fall between new snapshots of their instance. The other exports are recorded in the ledger in a
        single commit, after all five tables are written. An interrupted load can be resumed by rerunning it, since
        existing rows are skipped.
        """
        summary = materialize(_summarize_staged_snapshots(staged))
        exports = _export_digests(summary)
        ledger = self.ledger.read()
        pending = materialize(
            lookup_join(
                exports, ledger, ["export_id", "digest"], "left_anti", nulls_match=True
            )
        )
        if not pending.isEmpty():
            reject_reasons = pending.selectExpr(
                "export_id", f"{_REJECT_REASON} AS reject_reason"
            )
            counts = self._merge(
                staged,
                lookup_join(summary, reject_reasons, ["export_id"], nulls_match=True),
                summary,
            )
            outcomes = pending.withColumn(
                "outcome", F.expr("IF(dbid_count = 1, 'loaded', 'rejected')")
            )
            entries = outcomes.join(counts, "export_id", "left").fillna(
                0, list(ROW_COUNT_COLUMNS.values())
            )
            commit, _ = run_concurrently(
                self._spark, lambda: self.ledger.prepare(entries), self._zones.refresh
            )
            commit()
        release(pending)
        return self.ledger.read(exports.select("export_id")).drop("digest")

    def _merge(
        self,
        staged: Mapping[str, DataFrame],
        validated_keys: DataFrame,
        summary: DataFrame,
    ) -> DataFrame:
        """Append or quarantine the rows for ``validated_keys``, and return stored row counts per accepted export."""
        accepted, rejected = run_concurrently(
            self._spark,
            lambda: materialize(
                validated_keys.where("reject_reason IS NULL").select(
                    *SNAPSHOT_KEY, "export_id", "day"
                )
            ),
            lambda: materialize(
                validated_keys.where("reject_reason IS NOT NULL").select(
                    *SNAPSHOT_KEY, "reject_reason"
                )
            ),
        )
        scope, days, reject_reasons = run_concurrently(
            self._spark,
            lambda: self._buckets.reach(accepted, snapshots_around=0),
            lambda: SnapshotDays.of(accepted),
            lambda: broadcast_if_small(rejected),
        )

        def append_accepted(name: str) -> None:
            self.tables[name].append_by_day(staged[name], days, scope)

        def quarantine_rejected(name: str) -> None:
            self.set_aside[name].append_new(
                lookup_join(staged[name], reject_reasons, SNAPSHOT_KEY).distinct()
            )

        run_concurrently(
            self._spark,
            *[partial(append_accepted, name) for name in FACT_TABLES],
            *[partial(quarantine_rejected, name) for name in ROW_COUNT_COLUMNS],
            lambda: self._merge_runs(staged["db_instances"], summary),
        )
        # Jobs see facts only through their snapshots, so writing snapshots last keeps partial exports invisible.
        append_accepted("db_snapshots")
        release(rejected, days.spans)
        return self._stored_rows_by_export(accepted, scope)

    def _merge_runs(self, instances: DataFrame, summary: DataFrame) -> None:
        """Append the runs that have a snapshot in any accepted export, new or not, and quarantine the rest."""
        with_dbid_count = lookup_join(
            summary, _export_digests(summary).drop("digest"), ["export_id"]
        )
        per_run = with_dbid_count.groupBy(*RUN_KEY).agg(
            *[F.min(name).alias(name) for name in ("export_id", "dbid_count")]
        )
        runs = lookup_join(instances.distinct(), per_run, RUN_KEY, "left")
        validated_runs = materialize(
            runs.withColumn("reject_reason", F.expr(_REJECT_REASON))
        )
        self.tables["db_instances"].append_new(
            validated_runs.where("reject_reason IS NULL")
        )
        self.set_aside["db_instances"].append_new(
            validated_runs.where("reject_reason IS NOT NULL")
        )
        release(validated_runs)

    def _stored_rows_by_export(self, snapshots: DataFrame, scope: Reach) -> DataFrame:
        """Count each table's stored rows for the given snapshots, grouped by export."""
        table_dfs = [
            self.tables[name]
            .read(scope)
            .selectExpr(*SNAPSHOT_KEY, f"'{name}' AS source")
            for name in ROW_COUNT_COLUMNS
        ]
        counts = [
            F.expr(f"count_if(source = '{name}') AS {column}")
            for name, column in ROW_COUNT_COLUMNS.items()
        ]
        per_snapshot = (
            reduce(DataFrame.union, table_dfs).groupBy(*SNAPSHOT_KEY).agg(*counts)
        )
        return (
            lookup_join(
                per_snapshot, snapshots.select(*SNAPSHOT_KEY, "export_id"), SNAPSHOT_KEY
            )
            .groupBy("export_id")
            .agg(
                *[F.sum(column).alias(column) for column in ROW_COUNT_COLUMNS.values()]
            )
        )


def _summarize_staged_snapshots(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Return each staged snapshot key with a digest of its rows and, if the snapshot exists, its export, run and day.

    Row hashes are summed map-side. Instance runs are grouped under a key with a null ``snap_id``.
    """
    snapshot_attributes = {
        "export_id": "export_id",
        "startup_time": "startup_time",
        "day": "date(begin_interval_time)",
    }

    def hash_rows(name: str) -> DataFrame:
        df = staged[name]
        key = [column for column in SNAPSHOT_KEY if column in df.columns]
        extra_columns = [
            F.expr(expression).alias(column)
            for column, expression in snapshot_attributes.items()
            if name == "db_snapshots"
        ]
        return df.select(
            *key,
            null_aware_hash(F.lit(name), *df.columns).alias("hash"),
            *extra_columns,
        )

    row_hashes = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), map(hash_rows, KEYS)
    )
    aggregates = [
        _sum_of_hashes().alias("digest"),
        *[F.max(name).alias(name) for name in snapshot_attributes],
    ]
    return row_hashes.groupBy(*SNAPSHOT_KEY).agg(*aggregates)


def _sum_of_hashes() -> Column:
    """Combine hashes by summing the 32-bit halves separately to avoid overflow. XOR would cancel duplicate rows."""
    return F.expr(f"xxhash64(sum(shiftright(hash, 32)), sum(hash & {2**32 - 1}))")


def _export_digests(summary: DataFrame) -> DataFrame:
    aggregates = [
        F.bit_xor("digest").alias("digest"),
        F.count_distinct("dbid").alias("dbid_count"),
    ]
    return summary.groupBy("export_id").agg(*aggregates)
