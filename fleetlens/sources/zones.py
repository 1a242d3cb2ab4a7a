"""Zone maps for data skipping: prune fact tables to the files, pages and rows relevant to a period's snapshots.

Fact rows have a snapshot id but no timestamp, and each database has its own id sequence, so a time filter is first
converted to an id range per instance. These ranges prune a fact table at three levels, none of which drops matching
rows: files using a persisted index, row groups and pages using Parquet statistics, and individual rows before any
shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.primitives.joins import lookup_join
from fleetlens.sinks.append_tables import scan_parquet
from fleetlens.sinks.buckets import PartitionScheme, Reach
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sources.schemas import FACT_TABLES, INSTANCE_KEY, SCHEMAS, table_path
from fleetlens.storage import exists

# Hashing instances into this many slots caps the range table at 10 MB. Instances that collide share one id range.
_SLOTS = 2**18
# Spark compiles pushed-down filters into the scan loop, which must stay small enough for the JVM to JIT-compile.
_MAX_BOUNDING_BOXES = 8


@dataclass(frozen=True)
class SnapshotZoneFilter:
    """Snapshot id ranges (``spans``) and a coarse predicate covering them (``bounds``) for Parquet pushdown."""

    spans: DataFrame
    bounds: str

    @classmethod
    def of(cls, snapshots_df: DataFrame) -> Self:
        """Build a filter from any DataFrame with the snapshot key columns."""
        agg_exprs = [
            "min(snap_id) AS low",
            "max(snap_id) AS high",
            "min(dbid) AS first",
            "max(dbid) AS last",
        ]
        ranges = (
            snapshots_df.groupBy(_slot().alias("slot"))
            .agg(*map(F.expr, agg_exprs))
            .toArrow()
        )
        return cls(
            snapshots_df.sparkSession.createDataFrame(
                ranges.select(["slot", "low", "high"])
            ),
            _bounding_box_predicate(ranges),
        )

    def narrow(self, facts_df: DataFrame) -> DataFrame:
        """Filter facts to the snapshot id ranges. All matching rows are kept, but false positives may remain."""
        return self.overlapping(facts_df.where(self.bounds), "snap_id", "snap_id")

    def overlapping(self, df: DataFrame, min_col: str, max_col: str) -> DataFrame:
        """Return rows whose inclusive id range from ``min_col`` to ``max_col`` overlaps their instance's range."""
        ranges_df = F.broadcast(self.spans.toDF("_slot", "_low", "_high"))
        overlaps = (_slot() == F.col("_slot")) & F.expr(
            f"{max_col} >= _low AND {min_col} <= _high"
        )
        return df.join(ranges_df, overlaps, "left_semi")


class FileZoneMap:
    """A persisted index of snapshot id ranges per file and instance for a data folder's fact tables.

    Files are identified by path, size and modification time. Unindexed files are always read, so a stale index
    affects performance but not correctness.
    """

    _FILE = ("table_name", "file_path", "file_size", "file_modification_time")
    _SCHEMA = """
        table_name string, file_path string, file_size bigint, file_modification_time timestamp,
        dbid bigint, instance_number int, first_snap bigint, last_snap bigint, row_count bigint"""

    def __init__(
        self, spark: SparkSession, data_dir: str, index_dir: str | None = None
    ) -> None:
        """Open the index at ``<index_dir>/zones``. ``index_dir`` defaults to ``data_dir``, where jobs look for it."""
        self._spark, self._data_dir = spark, data_dir
        path = f"{index_dir or data_dir}/zones"
        partition_scheme = PartitionScheme("facts", F.col("table_name"))
        self.table = KeyedTable(
            spark,
            path,
            self._SCHEMA,
            [*self._FILE, *INSTANCE_KEY],
            parts=partition_scheme,
        )

    def refresh(self) -> None:
        """Index new and modified files, and delete stale index entries."""
        names = [
            name
            for name in FACT_TABLES
            if exists(self._spark, table_path(self._data_dir, name))
        ]
        if not names:
            return
        files_df = self._files(names)
        index_df = self.table.read()
        unindexed_files = (
            lookup_join(files_df, index_df, self._FILE, "left_anti")
            .select("table_name", "path")
            .collect()
        )
        new_zone_dfs = [
            self._zones_in(
                name, [path for table, path in unindexed_files if table == name]
            )
            for name in names
        ]
        stale_df = lookup_join(index_df, files_df, self._FILE, "left_anti").withColumn(
            "row_count", F.lit(0)
        )
        self.table.upsert(
            reduce(DataFrame.unionByName, new_zone_dfs, stale_df),
            delete_when=F.col("row_count") == 0,
        )

    def files_within(self, name: str, zone_filter: SnapshotZoneFilter) -> list[str]:
        """Return the paths of a fact table's files that may match ``zone_filter``, including all unindexed files."""
        index_df = self.table.read(reach=Reach(frozenset([name]), "true"))
        files_df = self._files([name])
        matched_df = lookup_join(
            files_df,
            zone_filter.overlapping(index_df, "first_snap", "last_snap"),
            self._FILE,
            "left_semi",
        )
        unindexed_df = lookup_join(
            files_df, index_df.select(*self._FILE).distinct(), self._FILE, "left_anti"
        )
        return [
            row.path for row in matched_df.union(unindexed_df).select("path").collect()
        ]

    def _files(self, names: Sequence[str]) -> DataFrame:
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listings = {
            name: reader.load(table_path(self._data_dir, name)) for name in names
        }
        return reduce(
            DataFrame.union,
            [listings[name].select(*self._identity(name), "path") for name in names],
        )

    def _zones_in(self, name: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.table.read().limit(0)
        agg_exprs = [
            "min(snap_id) AS first_snap",
            "max(snap_id) AS last_snap",
            "count(*) AS row_count",
        ]
        facts_df = scan_parquet(self._spark, paths, StructType.fromDDL(SCHEMAS[name]))
        return facts_df.groupBy(*self._identity(name), *INSTANCE_KEY).agg(
            *map(F.expr, agg_exprs)
        )

    def _identity(self, name: str) -> list[Column]:
        return [
            F.lit(name).alias("table_name"),
            *[F.col(f"_metadata.{field}").alias(field) for field in self._FILE[1:]],
        ]


def _slot() -> Column:
    return F.pmod(
        F.xxhash64(*[F.col(name).cast("bigint") for name in INSTANCE_KEY]),
        F.lit(_SLOTS),
    )


def _bounding_box_predicate(ranges: pa.Table) -> str:
    """Build a SQL predicate on ``snap_id`` and ``dbid`` covering all ranges, split at the largest snapshot id gaps."""
    if not ranges.num_rows:
        return "false"
    min_snap, max_snap, min_dbid, max_dbid = (
        column.to_numpy()
        for column in ranges.drop_columns("slot").sort_by("low").columns
    )
    gaps = min_snap[1:].astype(float) - np.maximum.accumulate(max_snap)[:-1]
    groups = np.split(
        np.arange(len(min_snap)),
        np.sort(np.argsort(-gaps)[: _MAX_BOUNDING_BOXES - 1]) + 1,
    )
    return " OR ".join(
        f"snap_id >= {min_snap[group[0]]} AND snap_id <= {max_snap[group].max()} "
        f"AND dbid >= {min_dbid[group].min()} AND dbid <= {max_dbid[group].max()}"
        for group in groups
    )
