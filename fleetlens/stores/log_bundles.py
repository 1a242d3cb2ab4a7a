"""One gzip bundle per host, file type and month, with an index that locates each source file within it."""

import gzip
import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import format_time
from fleetlens.primitives.joins import lookup_join
from fleetlens.primitives.ranking import with_exclusive_running_totals
from fleetlens.sinks.gzip_files import (
    compress_members,
    host_folder_name,
    member_owner_id,
)
from fleetlens.sources.bundles import BundleReader, raise_incomplete_file_error
from fleetlens.sources.pieces import as_file_chunks, content_digest, count_line_feeds
from fleetlens.storage import materialize, release

_BUNDLE_SORT_COLUMNS = ["mtime", "file_path"]
_FILE = ["host_name", "file_kind", "bundle_month", "bundle_path", *_BUNDLE_SORT_COLUMNS]
_VERSION_KEY = ["file_path", "host_name", "mtime", "byte_count", "digest"]


class LogBundleStore(BundleReader):
    """Maintains ``bundles`` and their ``index``. Files are stored byte for byte, sorted by modification time and path.

    A line feed is appended to any file that does not end in one. Source files can be deleted once bundled: a bundle is
    rewritten only when one of its files is new or changed, and the other files are copied from the existing bundle.
    """

    def consolidate(self, files: DataFrame) -> None:
        """Bundle whole or chunked files that have text content. A changed file replaces its previous version."""
        self._bundles.resume()
        chunks = _assign_chunks_to_bundles(files)
        index = self.index.read()
        new_versions = materialize(
            lookup_join(_aggregate_file_stats(chunks), index, _VERSION_KEY, "left_anti")
        )
        if not new_versions.isEmpty():
            previous_bundles = lookup_join(
                index, new_versions, ["file_path"], "left_semi"
            ).select("bundle_path")
            affected_bundles = previous_bundles.union(
                new_versions.select("bundle_path")
            ).distinct()
            unchanged_files = lookup_join(
                lookup_join(index, affected_bundles, ["bundle_path"], "left_semi"),
                new_versions,
                ["file_path"],
                "left_anti",
            )
            self._rewrite(
                affected_bundles,
                lookup_join(chunks, new_versions, ["file_path"], "left_semi"),
                new_versions,
                unchanged_files.select(new_versions.columns),
            )
        release(new_versions)

    def _rewrite(
        self,
        bundles: DataFrame,
        chunks: DataFrame,
        new_versions: DataFrame,
        unchanged_files: DataFrame,
    ) -> None:
        owner = member_owner_id("file_path").alias("owner")
        location_columns = ["bundle_path", *_BUNDLE_SORT_COLUMNS]
        new_members = compress_members(
            chunks.select(
                *location_columns,
                owner,
                F.col("bytes_before").alias("position"),
                "content",
            )
        )
        existing_members = lookup_join(
            self._bundles.members(unchanged_files.select("bundle_path")),
            unchanged_files.select(*location_columns, owner),
            ["owner"],
        )
        # If a bundle's only file has moved to another month, the bundle is still rewritten, as an empty one.
        members = new_members.unionByName(existing_members).unionByName(
            bundles, allowMissingColumns=True
        )
        running_totals = {"bytes_before": "bundled_bytes", "lines_before": "line_count"}
        entries = with_exclusive_running_totals(
            new_versions.union(unchanged_files),
            ["bundle_path"],
            _BUNDLE_SORT_COLUMNS,
            **running_totals,
        ).select("*", owner)

        def build_index_entries(written_members: DataFrame) -> DataFrame:
            digest = F.expr("IF(byte_count = bundled_bytes, of_all, of_all_but_last)")
            validated_digest = F.when(
                F.expr("bytes_found = bundled_bytes"), digest
            ).otherwise(raise_incomplete_file_error())
            return entries.join(
                _compute_owner_digests(written_members), "owner", "left"
            ).withColumn("content_sha256", validated_digest)

        self._bundles.replace(
            members,
            F.col("bundle_path"),
            [*_BUNDLE_SORT_COLUMNS, "position"],
            build_index_entries,
        )


def _assign_chunks_to_bundles(files: DataFrame) -> DataFrame:
    """Assign each chunk to a bundle and add any missing final line feed. Only a file's last chunk can lack one."""
    terminator = F.when(
        F.substring("content", -1, 1).isin(b"", b"\n"), F.lit(b"")
    ).otherwise(F.lit(b"\n"))
    return (
        as_file_chunks(files)
        .withColumn("file_kind", F.substring_index("file_path", ".", -1))
        .withColumn("bundle_month", format_time("mtime", "yyyy-MM"))
        .withColumn(
            "bundle_path",
            F.format_string(
                "%s/%s.%s.gz", host_folder_name(), "bundle_month", "file_kind"
            ),
        )
        .withColumns(
            {
                "byte_count": F.length("content"),
                "content": F.concat("content", terminator),
            }
        )
    )


def _aggregate_file_stats(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy(_FILE).agg(
        F.sum("byte_count").alias("byte_count"),
        F.sum(F.length("content")).alias("bundled_bytes"),
        F.sum(count_line_feeds("content")).alias("line_count"),
        F.count("*").alias("piece_count"),
        content_digest().alias("digest"),
    )


def _compute_owner_digests(members: DataFrame) -> DataFrame:
    """Compute each owner's byte count and SHA-256, with and without the last byte, hashing one member at a time."""

    def hash_owner(owner: str, owner_members: Iterator[dict]) -> dict:
        hasher = hashlib.sha256()
        last_byte = b""
        byte_count = 0
        for row in owner_members:
            content = gzip.decompress(row["member"])
            hasher.update(last_byte + content[:-1])
            last_byte = content[-1:]
            byte_count = byte_count + len(content)
        prefix_digest = hasher.hexdigest()
        hasher.update(last_byte)
        return {
            "owner": owner,
            "bytes_found": byte_count,
            "of_all": hasher.hexdigest(),
            "of_all_but_last": prefix_digest,
        }

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (hash_owner(*group) for group in groupby(rows, itemgetter("owner")))
        while output_rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(output_rows)

    sorted_members = members.repartition("owner").sortWithinPartitions(
        "owner", "position"
    )
    return sorted_members.mapInArrow(
        hash_partition,
        "owner string, bytes_found long, of_all string, of_all_but_last string",
    )
