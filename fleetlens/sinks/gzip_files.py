"""Gzip files that are compressed in parallel and kept consistent with their index table.

A gzip file can consist of multiple members, which any tool decompresses as one stream. Each chunk of text is therefore
compressed by the task that reads it, only compressed bytes are shuffled, and the task that writes a file just
concatenates its members. Each member stores its ``owner`` and its ``position`` within that owner in its header, and is
followed by an empty member as a separator. This lets Spark read and write members as delimited records, and copy them
to a new file without decompressing them.
"""

import gzip
import os
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.sinks.append_tables import empty_dataframe
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sinks.mounted_files import (
    read_small_file_records,
    resolve_mounted_path,
    move_mounted,
    stage_records,
    staged_in,
)
from fleetlens.storage import (
    OwnedPath,
    list_child_names,
    exists,
    literal_glob,
    make_folder,
    move_file,
    release,
)

# Member headers without and with a comment, and the body and trailer of an empty member (RFC 1952).
_PLAIN_HEADER = bytes.fromhex("1f8b 08 00 00000000 00 ff")
_COMMENTED_HEADER = bytes.fromhex("1f8b 08 10 00000000 00 ff")
_SEPARATOR = _PLAIN_HEADER + bytes.fromhex("0300 00000000 00000000")
_MEMBER_READ_OPTIONS = {
    "lineSep": _SEPARATOR.decode("latin-1"),
    "encoding": "ISO-8859-1",
}
# Make Hadoop read ``.gz`` files without decompressing them. Spark's bundled Hadoop uses the shaded config key.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}
_OWNER_DIGITS, _POSITION_DIGITS = 32, 16
# File moves are I/O-bound.
_MAX_CONCURRENT_MOVES = 8
# Up to this many files, Spark's reader lists them without launching a task per file, and needs no scratch copy.
_FILE_COUNT_THRESHOLD = 32


def member_owner_id(*key_columns: Column | str) -> Column:
    """Hash the key columns into the ``owner`` id shared by all members of one source file."""
    return F.substring(F.sha2(F.to_json(F.struct(*key_columns)), 256), 1, _OWNER_DIGITS)


def host_folder_name() -> Column:
    """Build a folder name that is unique per ``host_name`` and valid on any file system."""
    encoded = F.translate(
        F.replace(F.url_encode("host_name"), F.lit("*"), F.lit("%2A")), "%", "~"
    )
    shortened = F.concat(
        F.left(encoded, F.lit(64)), F.lit("~~"), F.sha2("host_name", 256)
    )
    return F.concat(
        F.lit("host_name="),
        F.when(F.length(encoded) > 128, shortened).otherwise(encoded),
    )


def compress_members(df: DataFrame) -> DataFrame:
    """Replace each row's binary ``content`` with a gzip ``member`` tagged with its ``owner`` and ``position``."""

    def compress_content(content: bytes) -> bytes:
        member = gzip.compress(content, 6, mtime=0)
        # Incompressible bytes are stored verbatim and may contain the separator. If so, split the content and retry.
        if member.find(_SEPARATOR, 1) < 0:
            return member
        return compress_content(content[: len(content) // 2]) + compress_content(
            content[len(content) // 2 :]
        )

    def build_member(owner: str, position: int, content: bytes) -> bytes:
        comment = f"{owner}{position:0{_POSITION_DIGITS}}\0".encode()
        return (
            _COMMENTED_HEADER
            + comment
            + compress_content(content)[len(_PLAIN_HEADER) :]
        )

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [
                build_member(**row)
                for row in batch.select(["owner", "position", "content"]).to_pylist()
            ]
            yield batch.drop_columns("content").append_column(
                "member", pa.array(members, pa.binary())
            )

    return df.mapInArrow(
        compress_batches, df.drop("content").schema.toNullable().add("member", "binary")
    )


def decompress_members(df: DataFrame) -> DataFrame:
    """Replace each gzip ``member`` with its ``content``; the inverse of :func:`compress_members`.

    Each task decompresses one member at a time, which limits memory use even at high compression ratios.
    """

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            other_columns = batch.drop_columns("member")
            for i, member in enumerate(batch["member"]):
                yield other_columns.slice(i, 1).append_column(
                    "content", pa.array([gzip.decompress(member.as_py())])
                )

    return df.mapInArrow(
        decompress_batches,
        df.drop("member").schema.toNullable().add("content", "binary"),
    )


class GzipFileStore:
    """Manages the gzip files in ``<folder>/<name>`` and their ``index`` table. Supports one writer at a time.

    New files are staged, committed to the index, and only then moved into place. A run that fails before the commit
    changes nothing; if it fails afterwards, :meth:`resume` completes the pending moves. Replaced files are kept under
    ``superseded`` for their owner to clean up.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, index: KeyedTable
    ) -> None:
        """``index`` must have a ``staged_in`` column, which this class populates."""
        self._spark = spark
        self._index = index
        self._name = name
        self._path, self._staging, self._superseded = (
            f"{folder}/{child}" for child in (name, "staging", "superseded")
        )
        self._mounted = resolve_mounted_path(spark, folder)

    def members(self, df: DataFrame) -> DataFrame:
        """Read ``owner``, ``position`` and ``member`` from the files in ``df``, a single column of relative paths."""
        if self._mounted and df.distinct().count() > _FILE_COUNT_THRESHOLD:
            paths = df.toDF("file").select(
                F.concat(F.lit(f"{self._mounted}/{self._name}/"), "file").alias("path")
            )
            return self._members_of(
                read_small_file_records(
                    self._dealt(paths, "path").distinct(), _SEPARATOR
                )
            )
        paths = [f"{self._path}/{row[0]}" for row in df.distinct().collect()]
        return self._members_in(paths)

    def replace(
        self,
        df: DataFrame,
        file_path: Column,
        order_by: Sequence[str],
        build_entries: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite each relative ``file_path`` from its members in ``df``, sorted by ``order_by``, and upsert the index.

        ``build_entries`` derives the index entries from the members read back from the written files. Null members
        add no content.
        """
        attempt_id = uuid4().hex
        staging_dir = OwnedPath(self._spark, f"{self._staging}/{attempt_id}")

        def build_records(path_column: Column) -> DataFrame:
            sorted_df = self._dealt(
                df.withColumn("file", path_column), "file"
            ).sortWithinPartitions("file", *order_by)
            return sorted_df.select("file", F.col("member").alias("record"))

        def upsert_index(written_df: DataFrame) -> None:
            self._index.upsert(
                build_entries(written_df).withColumn("staged_in", F.lit(attempt_id))
            )

        if self._mounted:
            paths_df = stage_records(
                build_records(file_path),
                f"{self._mounted}/staging/{attempt_id}",
                _SEPARATOR,
            )
            records_df = read_small_file_records(
                self._dealt(paths_df, "path"), _SEPARATOR
            )
            upsert_index(self._members_of(records_df))
            release(paths_df, records_df)
        else:
            lines_df = build_records(F.concat(file_path, F.lit(".new"))).withColumn(
                "record", F.col("record").cast("string")
            )
            writer = lines_df.write.partitionBy("file")
            writer.options(
                **_MEMBER_READ_OPTIONS, compression="none", maxRecordsPerFile=0
            ).text(staging_dir.path)
            upsert_index(self._members_in([staging_dir.path]))
        self._publish(attempt_id)
        staging_dir.remove()

    def resume(self) -> None:
        """Publish any staged files that an interrupted run had already committed to the index."""
        if attempts := [
            name
            for name in list_child_names(self._spark, self._staging)
            if self._staged_folders(name)
        ]:
            committed_df = (
                self._index.read()
                .where(F.col("staged_in").isin(attempts))
                .select("staged_in")
                .distinct()
            )
            for row in committed_df.collect():
                self._publish(row.staged_in)

    def _dealt(self, df: DataFrame, path_column: str) -> DataFrame:
        """Repartition by path into a fixed number of tasks, as data size understates the cost of many small files."""
        return df.repartition(
            int(self._spark.conf.get("spark.sql.shuffle.partitions")), path_column
        )

    def _publish(self, attempt_id: str) -> None:
        def publish_folder(folder: str) -> None:
            (self._publish_share if folder.startswith("task=") else self._publish_file)(
                attempt_id, folder
            )

        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(publish_folder, self._staged_folders(attempt_id)))

    def _publish_share(self, attempt_id: str, folder: str) -> None:
        for rel_path, staged_path in staged_in(
            f"{self._mounted}/staging/{attempt_id}/{folder}"
        ).items():
            if os.path.exists(
                target_path := f"{self._mounted}/{self._name}/{rel_path}"
            ):
                move_mounted(
                    target_path,
                    f"{self._mounted}/superseded/{attempt_id}/{rel_path}.old",
                )
            move_mounted(staged_path, target_path)

    def _publish_file(self, attempt_id: str, folder: str) -> None:
        def move_to(source: str, target: str) -> None:
            make_folder(self._spark, target.rpartition("/")[0])
            move_file(self._spark, source, target)

        rel_path = unquote(folder.removeprefix("file=").removesuffix(".new"))
        staging_dir = f"{self._staging}/{attempt_id}/{folder}"
        for part_file in list_child_names(self._spark, staging_dir):
            if exists(self._spark, f"{self._path}/{rel_path}"):
                move_to(
                    f"{self._path}/{rel_path}",
                    f"{self._superseded}/{attempt_id}/{rel_path}.old",
                )
            move_to(f"{staging_dir}/{part_file}", f"{self._path}/{rel_path}")

    def _staged_folders(self, attempt_id: str) -> list[str]:
        """List an attempt's staging folders: one per task on mounted storage, or one per file from Spark's writer."""
        names = list_child_names(self._spark, f"{self._staging}/{attempt_id}")
        return [name for name in names if name.startswith(("task=", "file="))]

    def _members_of(self, records_df: DataFrame) -> DataFrame:
        large_paths = [
            f"file:{row.large_path}"
            for row in records_df.select("large_path").dropna().collect()
        ]
        return _parse_member_headers(records_df.select("record").dropna()).union(
            self._members_in(large_paths)
        )

    def _members_in(self, paths: Sequence[str]) -> DataFrame:
        if paths:
            reader = self._spark.read.options(
                **_MEMBER_READ_OPTIONS,
                **_PASSTHROUGH_CODEC_OPTIONS,
                recursiveFileLookup=True,
            )
            lines_df = reader.text([literal_glob(path) for path in paths])
        else:
            lines_df = empty_dataframe(self._spark, StructType.fromDDL("value string"))
        return _parse_member_headers(
            lines_df.where("value != ''").select(
                F.col("value").cast("binary").alias("record")
            )
        )


def _parse_member_headers(records_df: DataFrame) -> DataFrame:
    """Return each ``record`` as ``member``, with the ``owner`` and ``position`` parsed from its header."""
    comment_start = len(_COMMENTED_HEADER) + 1
    position = F.substring(
        "record", comment_start + _OWNER_DIGITS, _POSITION_DIGITS
    ).cast("string")
    return records_df.select(
        F.substring("record", comment_start, _OWNER_DIGITS)
        .cast("string")
        .alias("owner"),
        position.try_cast("bigint").alias("position"),
        F.col("record").alias("member"),
    )
