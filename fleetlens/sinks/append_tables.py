"""Append-only Parquet tables, loaded in batches by one writer at a time.

Each Parquet file is committed atomically and ``append_new`` skips existing keys, so loads are idempotent
and an interrupted load can safely be rerun.
"""

import secrets
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.primitives.joins import lookup_join
from fleetlens.primitives.sizing import estimate_num_partitions
from fleetlens.sinks.buckets import DatabaseBuckets, Reach
from fleetlens.sinks.snapshot_days import SnapshotDays
from fleetlens.sources.schemas import BUCKET, SNAPSHOT_KEY
from fleetlens.storage import list_child_names, exists, literal_glob


class AppendTable:
    """An append-only table with one row per key. ``key`` defaults to all columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] | None = None,
        *,
        buckets: DatabaseBuckets | None = None,
    ) -> None:
        self._spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key = list(key or self.schema.names)
        self._buckets = buckets

    def read(self, reach: Reach | None = None) -> DataFrame:
        """Read the table. For a bucketed table, ``reach`` optionally prunes the scan."""
        if reach is None:
            return scan_parquet(
                self._spark,
                [self.path] if exists(self._spark, self.path) else [],
                self.schema,
            )
        partitions = {f"{BUCKET}={bucket}" for bucket in reach.parts}
        paths = [
            f"{self.path}/{name}"
            for name in list_child_names(self._spark, self.path)
            if name in partitions
        ]
        return scan_parquet(self._spark, paths, self.schema).where(reach.bounds)

    def append_new(self, df: DataFrame, reach: Reach | None = None) -> None:
        """Append rows whose key is not yet in the table. ``df`` must have unique keys and fall within ``reach``."""
        self.append(
            lookup_join(df, self.read(reach), self.key, "left_anti", nulls_match=True)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        df = df.select(self.schema.names)
        # Sorted files let readers skip row groups by the leading columns.
        if self._buckets:
            _append_parquet(
                self._buckets.gathered(df, ["dbid", "snap_id"]).write.partitionBy(
                    BUCKET
                ),
                self.path,
            )
        else:
            _append_parquet(df.sortWithinPartitions(self.key).write, self.path)

    def append_by_day(self, df: DataFrame, days: SnapshotDays, reach: Reach) -> None:
        """Append new rows to a bucketed table, like :meth:`append_new` but allowing duplicate input rows.

        Only rows with a snapshot in ``days`` are appended. A single shuffle range-partitions the rows by estimated day.
        It co-locates them with their snapshots, deduplicates them and clusters the files by time for zone map pruning.
        """
        range_cols = [BUCKET, "estimated_day", "dbid", "snap_id"]
        incoming = days.estimate(df.select(self.schema.names))
        new_rows = lookup_join(incoming, self.read(reach), self.key, "left_anti")
        snapshots = days.estimate(
            days.snapshots.selectExpr(*SNAPSHOT_KEY, "day", "true AS is_snapshot")
        )
        combined = new_rows.unionByName(snapshots, allowMissingColumns=True).withColumn(
            BUCKET, self._buckets.value
        )
        deduplicated = combined.repartitionByRange(
            estimate_num_partitions(incoming), *range_cols
        ).distinct()
        window = Window.partitionBy(*range_cols, "instance_number")
        snapshot_cols = {
            "day": F.max("day").over(window),
            "has_snapshot": F.max("is_snapshot").over(window),
        }
        matched = deduplicated.withColumns(snapshot_cols).where(
            "has_snapshot AND is_snapshot IS NULL"
        )
        sorted_df = matched.sortWithinPartitions(BUCKET, "day", "dbid", "snap_id")
        _append_parquet(
            sorted_df.select(*self.schema.names, BUCKET).write.partitionBy(BUCKET),
            self.path,
        )


class DayPartitionedTable:
    """A table of distinct rows, partitioned by its ``day`` column so that a batch touches only its own partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: str, day: str) -> None:
        self._spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.day = day

    def stored_days_in(self, df: DataFrame) -> list[date]:
        """Return the partition dates to check for duplicates of ``df``. Collects only one row per calendar day."""
        return (
            [row[0] for row in df.select(self.day).distinct().collect()]
            if exists(self._spark, self.path)
            else []
        )

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the partitions for ``days``, or all by default. Files in other partitions are not listed."""
        partitions = {
            name
            for name in list_child_names(self._spark, self.path)
            if name.startswith(f"{self.day}=")
        }
        if days is not None:
            partitions &= {f"{self.day}={day}" for day in days}
        if not partitions:
            return empty_dataframe(self._spark, self.schema)
        reader = self._spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *[literal_glob(f"{self.path}/{name}") for name in partitions]
        ).select(self.schema.names)

    def append_new(self, df: DataFrame, days: Sequence[date]) -> None:
        """Append rows that are not yet in the partitions for ``days``. ``df`` must already be deduplicated."""
        columns = self.schema.names
        new_rows = lookup_join(
            df.select(columns), self.read(days), columns, "left_anti", nulls_match=True
        )
        # Rebalancing coalesces a small day partition into one file and splits a large one across tasks.
        _append_parquet(
            new_rows.hint("rebalance", self.day).write.partitionBy(self.day), self.path
        )


def scan_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet files and directories recursively."""
    if not paths:
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(
        *map(literal_glob, paths), recursiveFileLookup=True
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _append_parquet(writer: DataFrameWriter, path: str) -> None:
    # Hadoop's output committer commits every task file staged under its attempt ID, which is normally 0.
    # A random ID prevents this write from committing files left behind by a killed job.
    writer.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    ).parquet(path, mode="append")
