"""Reads source files back from monthly gzip bundles, so that logs can still be queried after they are purged."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.primitives.joins import lookup_join
from fleetlens.sinks.gzip_files import (
    GzipFileStore,
    decompress_members,
    member_owner_id,
)
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sources.files import decode_utf8
from fleetlens.sources.pieces import count_line_feeds
from fleetlens.storage import exists, materialize

_LOCATION_FIELDS = """
    file_path string, host_name string, file_kind string, bundle_month string, byte_count bigint, line_count bigint,
    bytes_before bigint, lines_before bigint, content_sha256 string"""
_METADATA_FIELDS = """
    bundle_path string, mtime timestamp_ntz, bundled_bytes bigint, piece_count bigint, digest bigint,
    staged_in string"""
_SOURCE_FILE_COLUMNS = [
    "file_path",
    "host_name",
    "mtime",
    "byte_count",
    "bundled_bytes",
    "bundle_path",
]


class BundleReader:
    """Reads a folder's ``bundles`` and their ``index``, which has one entry per source file."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.index = KeyedTable(
            spark,
            f"{folder}/index",
            f"{_LOCATION_FIELDS}, {_METADATA_FIELDS}",
            ["file_path"],
        )
        self._bundles = GzipFileStore(spark, folder, "bundles", self.index)

    @staticmethod
    def are_in(spark: SparkSession, folder: str) -> bool:
        """Return True if ``folder`` contains bundles and their index."""
        return exists(spark, f"{folder}/bundles") and exists(spark, f"{folder}/index")

    def read(self) -> DataFrame:
        """Return the location of each source file within its bundle."""
        return self.index.read().select(
            self.index.columns[: self.index.columns.index("bundle_path")]
        )

    def pieces(self, entries_df: DataFrame) -> DataFrame:
        """Read the source files for the given index entries, byte for byte, in the chunks they were bundled in.

        Only the relevant bundles are opened, and only these files' members are decompressed, once each. The job fails
        if a source file is missing or incomplete in its bundle.
        """
        single_chunk_df = self._unpacked(entries_df.where("piece_count = 1"))
        df = single_chunk_df.selectExpr(
            "*",
            "0L AS lines_before",
            "length(content) AS bytes_found",
            "true AS is_whole",
        )
        if not (multi_chunk_df := entries_df.where("piece_count > 1")).isEmpty():
            chunks_df = materialize(self._unpacked(multi_chunk_df))
            chunk_key = ["file_path", "position"]
            sizes_df = chunks_df.select(
                *chunk_key,
                count_line_feeds("content").alias("lines"),
                F.length("content").alias("bytes"),
            )
            file_window = Window.partitionBy("file_path")
            offsets_df = sizes_df.select(
                *chunk_key,
                (
                    F.sum("lines").over(file_window.orderBy("position"))
                    - F.col("lines")
                ).alias("lines_before"),
                F.sum("bytes").over(file_window).alias("bytes_found"),
            )
            df = df.unionByName(
                lookup_join(chunks_df, offsets_df, chunk_key).withColumn(
                    "is_whole", F.lit(False)
                )
            )
        # Trim to the source file's length to drop the trailing line feed that bundling may have added.
        original_bytes = F.expr(
            "substring(content, 1, int(least(length(content), byte_count - position)))"
        )
        validated_bytes = F.when(
            F.expr("bytes_found = bundled_bytes"), original_bytes
        ).otherwise(raise_incomplete_file_error())
        return df.withColumn("content", validated_bytes).select(
            "file_path",
            "host_name",
            "mtime",
            F.col("byte_count").alias("size_bytes"),
            decode_utf8("content").alias("file_text"),
            "content",
            "lines_before",
            F.col("position").alias("bytes_before"),
            "is_whole",
        )

    def _unpacked(self, entries_df: DataFrame) -> DataFrame:
        members_df = self._bundles.members(entries_df.select("bundle_path"))
        joined_df = entries_df.select(
            *_SOURCE_FILE_COLUMNS, member_owner_id("file_path").alias("owner")
        ).join(members_df, "owner", "left")
        return decompress_members(
            joined_df.drop("owner").withColumn(
                "member", F.coalesce("member", raise_incomplete_file_error())
            )
        )


def with_bundle_locations(lines_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Join numbered source file lines to their index entries, adding each line's bundle and ``bundle_line_no``."""
    offsets_df = entries_df.select(
        "file_path",
        "host_name",
        "file_kind",
        "bundle_month",
        "bundle_path",
        "lines_before",
    )
    joined_df = lookup_join(lines_df, offsets_df, ["file_path"])
    return joined_df.withColumn(
        "bundle_line_no", F.expr("lines_before + line_no")
    ).drop("lines_before")


def raise_incomplete_file_error() -> Column:
    """Return an expression that fails the job, reporting the row's ``file_path`` and ``bundle_path``."""
    return F.raise_error(
        F.format_string("%s is not whole in %s.", "file_path", "bundle_path")
    )
