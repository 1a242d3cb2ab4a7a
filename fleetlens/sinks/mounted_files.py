"""Reads and writes large numbers of small files in a mounted folder that every executor can access directly.

Spark's built-in reader and writer add milliseconds of overhead per file, regardless of size: Hadoop spawns a process to
set its permissions, and the driver commits, lists and plans it. This module instead distributes the files as rows, and
each task opens its files sequentially.
"""

import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fleetlens.storage import materialize, qualify_path

# At this size and above, the cost of reading a file outweighs the per-file overhead of Spark's reader.
_LARGE_BYTES = 4 * 2**20


def resolve_mounted_path(spark: SparkSession, folder: str) -> str | None:
    """Return a folder's local file system path, or None if it is on HDFS or in an object store."""
    scheme, _, path = qualify_path(spark, folder).partition(":")
    return path.rstrip("/") if scheme == "file" else None


def stage_records(
    records_df: DataFrame, staging_dir: str, delimiter: bytes
) -> DataFrame:
    """Stage each ``file`` with its binary ``record``s, and return a scratch table with the ``path`` of each.

    A file's rows must be contiguous within one partition. Each row writes its record, unless null, then ``delimiter``.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_dir = f"{staging_dir}/task={TaskContext.get().partitionId()}"
        paths = []
        # Another attempt of this task may run concurrently, so write to a temporary file and rename it when complete.
        temp_path = f"{task_dir}/.{uuid4().hex}"
        for rel_path, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
        ):
            os.makedirs(task_dir, exist_ok=True)
            with open(temp_path, "xb") as stream:
                stream.writelines((row["record"] or b"") + delimiter for row in rows)
            paths.append(f"{task_dir}/{quote(rel_path, safe='')}.new")
            os.replace(temp_path, paths[-1])
        yield pa.record_batch({"path": pa.array(paths, pa.string())})

    return materialize(records_df.mapInArrow(write_files, "path string"))


def staged_in(task_dir: str) -> dict[str, str]:
    """Map the relative target path of each file in a ``task=N`` folder to its staged path."""
    names = [name for name in os.listdir(task_dir) if name.endswith(".new")]
    return {unquote(name.removesuffix(".new")): f"{task_dir}/{name}" for name in names}


def read_small_file_records(paths_df: DataFrame, delimiter: bytes) -> DataFrame:
    """Return a scratch table with each ``record`` of the small files and the ``large_path`` of each large file.

    The result is materialized because Spark would otherwise estimate its size from ``paths_df`` and broadcast it.
    """
    schema = pa.schema({"record": pa.binary(), "large_path": pa.string()})
    threshold_bytes = _LARGE_BYTES

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for path in batch.column(0).to_pylist():
                if (size := os.path.getsize(path)) >= threshold_bytes:
                    rows.append({"large_path": path})
                    continue
                rows += [
                    {"record": record}
                    for record in Path(path).read_bytes().split(delimiter)
                    if record
                ]
                if (buffered_bytes := buffered_bytes + size) >= threshold_bytes:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return materialize(
        paths_df.mapInArrow(read_files, "record binary, large_path string")
    )


def move_mounted(source: str, target: str) -> None:
    """Move a file along with its Hadoop checksum file, if any. Raise ``OSError`` if ``target`` already exists."""
    if os.path.lexists(target):
        raise OSError(f"Cannot move {source} to {target}.")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    source_crc, target_crc = (
        "{}/.{}.crc".format(*os.path.split(path)) for path in (source, target)
    )
    # Move the checksum first: if a crash left it behind, the next file with that name would fail verification.
    if os.path.exists(source_crc):
        os.rename(source_crc, target_crc)
    os.rename(source, target)
