"""An incrementally updated index of HTML reports by database, instance and snapshot range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.actions import cached, run_concurrently
from fleetlens.operators.reports import report_key
from fleetlens.sinks.append_tables import AppendTable
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sources.files import filter_by_file_name


class ReportIndex:
    """Lists every report file by key and recomputes the index entries for the keys in each batch.

    Counts are recomputed from the listing rather than incremented, so replaying a batch is idempotent.
    Reports whose title cannot be parsed into a key are written to ``unkeyed``.
    """

    _FILE_FIELDS = "file_path string, mtime timestamp_ntz"
    _INDEX_SCHEMA = "report_key string, file_count bigint, first_mtime timestamp_ntz, latest_path string"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._index = KeyedTable(
            spark, f"{folder}/table", self._INDEX_SCHEMA, ["report_key"]
        )
        self._listing = KeyedTable(
            spark,
            f"{folder}/listing",
            f"report_key string, {self._FILE_FIELDS}",
            ["report_key", "file_path"],
        )
        self.unkeyed = AppendTable(
            spark, f"{folder}/unkeyed", self._FILE_FIELDS, ["file_path"]
        )

    @staticmethod
    def prepare(files: DataFrame) -> DataFrame:
        """Select the report key, path and modification time of each HTML file, dropping its content."""
        return filter_by_file_name(files, "*.html").select(
            report_key().alias("report_key"), "file_path", "mtime"
        )

    def apply(self, reports: DataFrame) -> None:
        """Update the index, listing and ``unkeyed`` tables from a prepared micro-batch."""
        with cached(_latest_per_file(reports)) as incoming:
            keyed = incoming.where("report_key IS NOT NULL")
            entries = (
                _latest_per_file(
                    keyed.unionByName(
                        self._listing.read(keyed.select("report_key").distinct())
                    )
                )
                .groupBy("report_key")
                .agg(
                    F.count("*").alias("file_count"),
                    F.min("mtime").alias("first_mtime"),
                    F.expr("max(struct(mtime, file_path)).file_path AS latest_path"),
                )
            )
            run_concurrently(
                self._spark,
                lambda: self._index.upsert(entries),
                lambda: self._listing.upsert(keyed),
                lambda: self.unkeyed.append_new(incoming.where("report_key IS NULL")),
            )

    def read(self) -> DataFrame:
        """Return the current index."""
        return self._index.read()


def _latest_per_file(reports: DataFrame) -> DataFrame:
    return reports.groupBy("report_key", "file_path").agg(F.max("mtime").alias("mtime"))
