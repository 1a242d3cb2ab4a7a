"""Compressed monthly archives of listener logs, built incrementally and retained after the daily logs are deleted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.listener_logs import ARCHIVE_KEY, line_stat_columns
from fleetlens.primitives.joins import lookup_join
from fleetlens.sinks.gzip_files import (
    GzipFileStore,
    compress_members,
    host_folder_name,
    decompress_members,
    member_owner_id,
)
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sources.pieces import aggregate_line_hashes, line_hashes
from fleetlens.storage import materialize, release

PART_BYTES = 256 * 2**20

_VERSION_KEY = ["file_path", "digest"]
_MEMBER_KEY = ["owner", "position"]
# ``digest`` and ``file_lines`` describe the whole log file. The other columns describe the chunk that starts at line
# offset ``position`` in that file, and ``lines_ahead`` is the chunk's line offset in its archive.
_LISTING_SCHEMA = """
    host_name string, file_path string, digest bigint, position bigint, file_lines bigint, owner string,
    log_month string, log_day timestamp_ntz, delivery_no int, part bigint, lines_ahead bigint, byte_count bigint,
    line_count int, char_count int, first_line string, last_line string, staged_in string"""


class ListenerArchive:
    """Stores numbered gzip part files per host and month, with a ``listing`` that indexes every log chunk.

    Decompressing an archive's parts in file name order yields its lines. Logs added at the end create new parts of
    about ``part_bytes`` uncompressed, while a log that sorts earlier is inserted into the part covering its position.
    Maintain an archive with either :meth:`roll` or :meth:`append`, not both.
    """

    def __init__(
        self, spark: SparkSession, folder: str, part_bytes: int = PART_BYTES
    ) -> None:
        self._part_bytes = part_bytes
        self.listing = KeyedTable(
            spark,
            f"{folder}/listing",
            _LISTING_SCHEMA,
            ["host_name", *_VERSION_KEY, "position"],
        )
        self._parts = GzipFileStore(spark, folder, "archives", self.listing)

    def roll(self, logs: DataFrame) -> None:
        """Archive new or changed ``logs``, inserting each after the lines already archived for its date.

        If a log has only grown, just its new lines are added. A rewritten log is added in full.
        """
        listing = self.listing.read()
        latest = listing.groupBy("file_path").agg(
            F.expr("max(struct(delivery_no, file_lines, digest)) AS known")
        )
        prefix_hashes = F.expr(
            "filter(hashes, (one, place) -> lines_before + place < known.file_lines)"
        )
        prefix_matches = aggregate_line_hashes(prefix_hashes) == F.max("known.digest")
        archived_lines = (
            F.when(prefix_matches, F.max("known.file_lines"))
            .otherwise(0)
            .alias("archived_lines")
        )
        versions = _aggregate_file_versions(
            lookup_join(_hash_log_lines(logs), latest, ["file_path"], "left"),
            archived_lines,
        )
        self._add(
            logs,
            lookup_join(versions, listing, _VERSION_KEY, "left_anti"),
            ["log_day", "delivery_no"],
        )

    def append(self, logs: DataFrame, delivery_no: int | None = None) -> None:
        """Append ``logs`` with new file paths to their archives, leaving existing line numbers unchanged."""
        versions = _aggregate_file_versions(
            _hash_log_lines(logs), F.lit(0).alias("archived_lines")
        )
        new_versions = lookup_join(
            versions, self.listing.read(), ["file_path"], "left_anti"
        )
        self._add(logs, new_versions, ["delivery_no", "log_day"], delivery_no)

    def removable(self, logs: DataFrame) -> DataFrame:
        """Return the host and path of each log whose current lines exactly match an archived version."""
        archived = lookup_join(
            _aggregate_file_versions(_hash_log_lines(logs)),
            self.listing.read(),
            [*_VERSION_KEY, "file_lines"],
            "left_semi",
        )
        return archived.select("host_name", "file_path")

    def lines(self) -> DataFrame:
        """Return every line with its archive ``line_no`` and ``delivery_no``, scanning the gzip files once."""
        listing = self.listing.read().where("line_count > 0")
        offsets = listing.select(
            *_MEMBER_KEY, *ARCHIVE_KEY, "lines_ahead", "delivery_no"
        )
        chunks = decompress_members(
            lookup_join(
                self._parts.members(listing.select(_part_file_path())),
                offsets,
                _MEMBER_KEY,
            )
        )
        lines = F.regexp_extract_all(
            F.col("content").cast("string"), F.lit(r"([^\n]*+)\n"), 1
        )
        return chunks.select(
            *ARCHIVE_KEY, "lines_ahead", "delivery_no", F.posexplode(lines)
        ).selectExpr(
            *ARCHIVE_KEY,
            "lines_ahead + pos + 1 AS line_no",
            "col AS line",
            "delivery_no",
        )

    def _add(
        self,
        logs: DataFrame,
        new_versions: DataFrame,
        order_by: Sequence[str],
        delivery_no: int | None = None,
    ) -> None:
        """Archive the lines past ``archived_lines`` for each file in ``new_versions``, sorted by ``order_by``."""
        self._parts.resume()
        if delivery_no is None:
            delivery_no = 1 + (
                self.listing.read().select(F.max("delivery_no")).first()[0] or 0
            )
        new_versions = materialize(
            new_versions.withColumn("delivery_no", F.lit(delivery_no))
        )
        new_members = materialize(
            compress_members(
                _drop_archived_lines(
                    lookup_join(logs, new_versions.drop("host_name"), ["file_path"])
                )
            )
        )
        entries = materialize(
            self._placed(
                new_members.drop("member"), [*order_by, "file_path", "position"]
            )
        )
        if not entries.isEmpty():
            entries_to_write = entries.where("is_written")
            existing_members = self._parts.members(
                entries_to_write.where("NOT is_new").select(_part_file_path())
            )
            members = lookup_join(
                new_members.select(existing_members.columns).union(existing_members),
                entries_to_write,
                _MEMBER_KEY,
            )
            self._parts.replace(
                members,
                _part_file_path(),
                ["lines_ahead"],
                lambda _: entries.where("has_moved"),
            )
        release(new_versions, new_members, entries)

    def _placed(self, new_entries: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return all entries of the affected archives with their updated ``part`` and ``lines_ahead``."""
        listing = self.listing.read(new_entries.select("host_name").distinct())
        listing = lookup_join(
            listing,
            new_entries.select(*ARCHIVE_KEY).distinct(),
            ARCHIVE_KEY,
            "left_semi",
        )
        entries = listing.unionByName(new_entries, allowMissingColumns=True).withColumn(
            "is_new", F.isnull("lines_ahead")
        )

        archive_window = Window.partitionBy(*ARCHIVE_KEY)
        asc_window = archive_window.orderBy(*order_by)
        desc_window = archive_window.orderBy(*map(F.desc, order_by))
        trailing_bytes = F.when(F.isnull("next_part"), F.col("byte_count")).otherwise(0)
        parts_filled = F.call_function(
            "div",
            F.sum(trailing_bytes).over(asc_window) - trailing_bytes,
            F.lit(self._part_bytes),
        )
        new_part = (
            F.coalesce(F.max("part").over(archive_window), F.lit(0)) + 1 + parts_filled
        )
        line_offset = F.sum("line_count").over(asc_window) - F.col("line_count")
        location_columns = {
            "part": F.when(F.col("line_count") > 0, F.coalesce("next_part", new_part)),
            "lines_ahead": line_offset,
            "has_moved": ~line_offset.eqNullSafe(F.col("lines_ahead")),
        }
        needs_write = F.isnotnull("part") & F.bool_or("is_new").over(
            Window.partitionBy(*ARCHIVE_KEY, "part")
        )
        with_next_part = entries.withColumn(
            "next_part", F.min("part").over(desc_window)
        )
        return with_next_part.withColumns(location_columns).withColumn(
            "is_written", needs_write
        )


def _part_file_path() -> Column:
    return F.format_string(
        "%s/listener_%s.%06d.log.gz", host_folder_name(), "log_month", "part"
    )


def _hash_log_lines(logs: DataFrame) -> DataFrame:
    return logs.select(
        "host_name", "file_path", "lines_before", line_hashes("lines").alias("hashes")
    )


def _aggregate_file_versions(
    hashed_chunks: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    aggregates = [
        aggregate_line_hashes("hashes").alias("digest"),
        F.sum(F.size("hashes")).alias("file_lines"),
    ]
    return hashed_chunks.groupBy("host_name", "file_path").agg(
        *aggregates, *extra_aggregates
    )


def _drop_archived_lines(logs: DataFrame) -> DataFrame:
    """Drop archived lines from each chunk. A log's first chunk is kept even if empty, so it gets a listing entry."""
    new_lines = F.expr(
        "filter(lines, (line, place) -> lines_before + place >= archived_lines)"
    )
    content = F.array_join(F.array_append("lines", ""), "\n").cast("binary")
    return (
        logs.withColumn("lines", new_lines)
        .where("lines_before = 0 OR size(lines) > 0")
        .withColumns(
            {
                "owner": member_owner_id(*_VERSION_KEY),
                "position": F.col("lines_before"),
                "content": content,
            }
        )
        .withColumns(
            {"byte_count": F.length("content").cast("bigint"), **line_stat_columns()}
        )
        .drop("lines", "lines_before", "archived_lines")
    )
