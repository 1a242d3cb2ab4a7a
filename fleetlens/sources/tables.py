"""Read a data folder's input tables as batch or streaming DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens.functions.times import Period
from fleetlens.primitives.joins import lookup_join
from fleetlens.sinks.append_tables import scan_parquet
from fleetlens.sources.bundles import BundleReader
from fleetlens.sources.files import filter_by_file_name, read_folder
from fleetlens.sources.listings import list_folder
from fleetlens.sources.pieces import as_file_chunks, read_file_chunks
from fleetlens.sources.schemas import (
    BUCKET,
    FACT_TABLES,
    SCHEMAS,
    SNAPSHOT_KEY,
    table_path,
)
from fleetlens.sources.zones import FileZoneMap, SnapshotZoneFilter
from fleetlens.storage import exists

# Process large backlogs in micro-batches of this size, so only the last batch is reprocessed after a failure.
_BATCH_BYTES = 64 * 2**30
# By default Spark ignores files a week older than the newest one, and moved or restored files keep their old mtimes.
_MAX_FILE_AGE = "36500d"

# The ``dbid`` values a job should process. None selects the whole fleet.
DbidFilter = Sequence[int] | None


@dataclass(frozen=True)
class FleetTables:
    """Reads ``<folder>/<table>.parquet`` with the table's declared schema, e.g. ``tables["counters"]``.

    If ``dbids`` is set, tables with a ``dbid`` column are filtered to those databases.
    """

    spark: SparkSession
    folder: str
    dbids: DbidFilter = None
    zones: SnapshotZoneFilter | None = None
    period: Period | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if self.period and name == "db_snapshots":
            return self.chosen(self._whole(name)).where(
                self.period.holds("begin_interval_time")
            )
        if self.zones is None or name not in FACT_TABLES:
            return self.chosen(self._whole(name))
        zone_map = FileZoneMap(self.spark, self.folder)
        if zone_map.table.is_new():
            facts_df = self._whole(name)
        else:
            facts_df = scan_parquet(
                self.spark,
                zone_map.files_within(name, self.zones),
                StructType.fromDDL(SCHEMAS[name]),
            )
        return self.zones.narrow(self.chosen(facts_df))

    def around(self, snapshots_df: DataFrame) -> Self:
        """Return a copy that prunes fact tables to the id ranges of ``snapshots_df``, skipping most other rows."""
        return replace(self, zones=SnapshotZoneFilter.of(snapshots_df))

    def during(self, period: Period | None) -> Self:
        """Return a copy limited to snapshots that begin in ``period``, with fact tables pruned to their id ranges."""
        period_tables = replace(self, period=period)
        return period_tables.around(period_tables["db_snapshots"]) if period else self

    def exactly(self, name: str) -> DataFrame:
        """Read a fact table filtered exactly to the period, for jobs that do not join to the snapshots themselves."""
        if self.period is None:
            return self[name]
        return lookup_join(
            self[name],
            self["db_snapshots"].select(*SNAPSHOT_KEY),
            SNAPSHOT_KEY,
            "left_semi",
        )

    def chosen(self, df: DataFrame) -> DataFrame:
        """Apply the ``dbids`` filter, if it is set and ``df`` has a ``dbid`` column."""
        if self.dbids is None or "dbid" not in df.columns:
            return df
        return df.where(df["dbid"].isin(list(self.dbids)))

    def files(self, *patterns: str) -> DataFrame:
        """Read host files with matching names from the ``host_files`` table, falling back to the folder itself."""
        if self._has_collected_files():
            return filter_by_file_name(self["host_files"], *patterns)
        return read_folder(self.spark, self.folder, *patterns)

    def pieces(self, *patterns: str, with_empty: bool = False) -> DataFrame:
        """Read matching host files as chunks to support any file size. Bundles are unpacked into their original files.

        The ``host_files`` table always includes empty files. For a plain folder, finding them requires an extra
        recursive listing, enabled by ``with_empty``.
        """
        if self._has_collected_files():
            return as_file_chunks(self.files(*patterns))
        if BundleReader.are_in(self.spark, self.folder):
            bundle_reader = BundleReader(self.spark, self.folder)
            return bundle_reader.pieces(
                filter_by_file_name(bundle_reader.index.read(), *patterns)
            )
        chunks_df = read_file_chunks(self.spark, self.folder, *patterns)
        if not with_empty:
            return chunks_df
        empty_files_df = (
            filter_by_file_name(self.listing(), *patterns)
            .where("size_bytes = 0")
            .selectExpr("*", "'' AS file_text")
        )
        return chunks_df.unionByName(as_file_chunks(empty_files_df))

    def listing(self) -> DataFrame:
        """List the metadata of all host files, including empty and hidden ones."""
        if self._has_collected_files():
            return self["host_files"].drop("file_text")
        return list_folder(self.spark, self.folder)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that processes each file once, as it arrives."""
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": _BATCH_BYTES}
        )
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            recursiveFileLookup=True, **rate_limit
        )
        # The streaming file source requires a folder or a glob; a single-name glob also works for single-file tables.
        return reader.option("maxFileAge", _MAX_FILE_AGE).parquet(
            table_path(self.folder, f"{{{name}}}")
        )

    def _whole(self, name: str) -> DataFrame:
        return (
            self.spark.read.schema(SCHEMAS[name])
            .parquet(table_path(self.folder, name))
            .drop(BUCKET)
        )

    def _has_collected_files(self) -> bool:
        return exists(self.spark, table_path(self.folder, "host_files"))
