"""CSV exports with arbitrary schemas, stored as typed values in long format and pivoted to tables on read."""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.actions import run_concurrently
from fleetlens.functions.text import plain_decimal
from fleetlens.functions.times import parse_time
from fleetlens.operators import headed_csv
from fleetlens.primitives.joins import lookup_join
from fleetlens.sinks.append_tables import scan_parquet
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sources.files import filter_by_file_name
from fleetlens.sources.pieces import as_file_chunks, content_digest
from fleetlens.storage import list_child_names, materialize, release

_CATALOG_SCHEMA = """
    file_path string, digest bigint, header string, load_id string,
    columns array<struct<place: int, name: string, type: string>>"""
_STORED_SCHEMAS = {
    "values": """
        file_path string, line_no bigint, column_name string, column_type string,
        number_value double, time_value timestamp_ntz, text_value string""",
    "ragged": "file_path string, line_no bigint, field_count int, header_fields int, line string",
}


class MetricExportStore:
    """Writes each run's new and changed files to a folder under ``loads``, then registers them in ``catalog``.

    Reads use only the load that the catalog references for a file, so repeated or interrupted runs add no duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._loads = f"{folder}/loads"
        self.catalog = KeyedTable(
            spark, f"{folder}/catalog", _CATALOG_SCHEMA, ["file_path"]
        )

    def load(self, files: DataFrame) -> None:
        """Ingest whole or chunked CSV files. A changed file replaces its previous version, including column types."""
        chunks = as_file_chunks(files)
        load_id = uuid4().hex
        aggregates = [
            content_digest().alias("digest"),
            headed_csv.header_line().alias("header"),
        ]
        versions = chunks.groupBy("file_path").agg(*aggregates).dropna(subset="digest")
        new_versions = materialize(
            lookup_join(
                versions, self.catalog.read(), ["file_path", "digest"], "left_anti"
            )
        )
        if not new_versions.isEmpty():
            records = materialize(
                headed_csv.parse_csv_records(
                    lookup_join(chunks, new_versions, ["file_path"])
                )
            )
            file_schemas = materialize(
                headed_csv.infer_column_schemas(new_versions, records)
            )

            def write_dataset(name: str, df: DataFrame) -> None:
                df.withColumn("load_id", F.lit(load_id)).write.parquet(
                    f"{self._loads}/{load_id}/{name}"
                )

            commit, *_ = run_concurrently(
                self._spark,
                lambda: self.catalog.prepare(
                    file_schemas.withColumn("load_id", F.lit(load_id))
                ),
                lambda: write_dataset(
                    "values", headed_csv.to_typed_values(records, file_schemas)
                ),
                lambda: write_dataset("ragged", headed_csv.ragged_records(records)),
            )
            commit()
            release(records, file_schemas)
        release(new_versions)

    def values(self, *patterns: str) -> DataFrame:
        """Return one row per record and column of the loaded files, optionally filtered by file name ``patterns``."""
        return self._current("values", patterns)

    def ragged_records(self, *patterns: str) -> DataFrame:
        """Return the records that have too few or too many fields, with their file path and line number."""
        return self._current("ragged", patterns)

    def table(
        self, columns: Sequence[str] | Mapping[str, str], *patterns: str
    ) -> DataFrame:
        """Return ``file_path``, ``line_no`` and the requested ``columns`` for each record of the matching files.

        A column is null for files that lack it. Its type is the one those files share, or text if they conflict.
        Pass a mapping to cast each column to ``number``, ``time`` or ``text`` instead; unparseable values become null.
        """
        types = (
            columns
            if isinstance(columns, Mapping)
            else self._common_types(columns, patterns)
        )
        pivot_columns = [
            F.max(F.when(F.col("column_name") == name, _cast_value(types[name]))).alias(
                name
            )
            for name in columns
        ]
        return (
            self.values(*patterns).groupBy("file_path", "line_no").agg(*pivot_columns)
        )

    def superseded(self) -> list[str]:
        """Return the paths of loads that the catalog no longer references. Deleting them is left to the caller."""
        unreferenced = set(list_child_names(self._spark, self._loads)).difference(
            _collect_load_ids(self.catalog.read())
        )
        return [f"{self._loads}/{name}" for name in sorted(unreferenced)]

    def _files(self, patterns: Sequence[str]) -> DataFrame:
        return filter_by_file_name(self.catalog.read(), *(patterns or ["*"]))

    def _current(self, name: str, patterns: Sequence[str]) -> DataFrame:
        files = self._files(patterns)
        schema = StructType.fromDDL(f"{_STORED_SCHEMAS[name]}, load_id string")
        stored = scan_parquet(
            self._spark,
            [f"{self._loads}/{load_id}/{name}" for load_id in _collect_load_ids(files)],
            schema,
        )
        return lookup_join(stored, files, ["file_path", "load_id"], "left_semi").drop(
            "load_id"
        )

    def _common_types(
        self, columns: Sequence[str], patterns: Sequence[str]
    ) -> dict[str, str]:
        catalog_columns = (
            self._files(patterns)
            .selectExpr("inline(columns)")
            .where(F.col("name").isin(*columns))
        )
        common_type = F.when(F.min("type") == F.max("type"), F.min("type")).otherwise(
            "text"
        )
        types = dict(catalog_columns.groupBy("name").agg(common_type).collect())
        if missing_columns := [name for name in columns if name not in types]:
            raise ValueError(f"None of these files has the columns {missing_columns}.")
        return types


def _collect_load_ids(files: DataFrame) -> list[str]:
    return [row.load_id for row in files.select("load_id").distinct().collect()]


def _cast_value(target_type: str) -> Column:
    text = F.col("text_value")
    return {
        "number": F.coalesce("number_value", plain_decimal(text)),
        "time": F.coalesce("time_value", parse_time(text)),
        "text": F.coalesce(
            *[F.col(name).cast("string") for name in headed_csv.VALUE_COLUMNS.values()]
        ),
    }[target_type]
