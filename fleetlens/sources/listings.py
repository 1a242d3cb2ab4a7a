"""Complete recursive file listings for any storage backend.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, but retention must include them.
"""

import logging
import os
import re
import stat
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, SubTreeFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.times import from_epoch_micros
from fleetlens.shipping import ship_package
from fleetlens.sources.files import decode_utf8, host_name_from_path
from fleetlens.storage import exists, files_below, materialize, qualify_path, release

logger = logging.getLogger(__name__)

_LOCAL_FS_SCHEME = "file:"
_ENTRY_SCHEMA = "path binary, is_folder boolean, modified long, size_bytes long"
_ENTRIES_PER_BATCH = 10_000


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's regular files, returning all ``host_files`` columns except ``file_text``.

    Executors traverse the folder breadth-first and skip entries deleted during the traversal. On mounted file systems,
    symbolic links are neither listed nor followed. HDFS and object stores are accessed through Arrow. If Arrow cannot
    open the folder, the driver falls back to listing it with Hadoop and writes the entries in bounded batches.
    """
    root = qualify_path(spark, folder)
    if not exists(spark, root):
        raise FileNotFoundError(f"There is no folder {folder}.")
    if root.startswith(_LOCAL_FS_SCHEME):
        scratch_dfs = _walk(
            spark,
            partial(_list_mounted_folder, root.removeprefix(_LOCAL_FS_SCHEME).encode()),
        )
    elif store := _open_arrow_filesystem(root):
        scratch_dfs = _walk(spark, partial(_list_arrow_folder, store))
    else:
        scratch_dfs = [_list_with_hadoop(spark, root)]
    path = F.concat(F.lit(root), decode_utf8("path"))
    files_df = reduce(DataFrame.union, scratch_dfs).where("NOT is_folder")
    listing_df = materialize(
        files_df.select(
            path.alias("file_path"),
            host_name_from_path(root, path).alias("host_name"),
            from_epoch_micros(F.col("modified")).alias("mtime"),
            "size_bytes",
        )
    )
    release(*scratch_dfs)
    return listing_df


def _walk(
    spark: SparkSession, list_children: Callable[[bytes], Iterator[dict]]
) -> list[DataFrame]:
    """Traverse a folder tree breadth-first and return one materialized DataFrame of entries per level.

    ``list_children`` yields a folder's direct children. All paths are relative to the root.
    """

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return _to_record_batches(
            entry for path in paths for entry in list_children(path)
        )

    ship_package(spark)
    level_dfs = []
    folders_df = spark.range(1).select(F.lit(b"").alias("path"))
    while not folders_df.isEmpty():
        level_dfs.append(
            materialize(folders_df.mapInArrow(list_partition, _ENTRY_SCHEMA))
        )
        folders_df = (
            level_dfs[-1]
            .where("is_folder")
            .select("path")
            .repartition(spark.sparkContext.defaultParallelism)
        )
    return level_dfs


def _list_mounted_folder(root: bytes, folder: bytes) -> Iterator[dict]:
    try:
        entries = os.scandir(root + folder)
    except FileNotFoundError:
        return
    for entry in entries:
        try:
            status = entry.stat(follow_symlinks=False)
        except FileNotFoundError:
            continue
        if (is_folder := stat.S_ISDIR(status.st_mode)) or stat.S_ISREG(status.st_mode):
            yield _make_entry(
                entry.path.removeprefix(root),
                is_folder,
                status.st_mtime_ns,
                status.st_size,
            )


def _open_arrow_filesystem(root: str) -> FileSystem | None:
    """Return a serializable Arrow file system rooted at ``root``, or None if Arrow cannot open the folder."""
    try:
        store, path = FileSystem.from_uri(
            re.sub("^s3a:", "s3:", quote(root.rstrip("/"), safe=":/@"))
        )
        if store.get_file_info(path).type != FileType.Directory:
            raise NotADirectoryError(path)
    except (OSError, pa.ArrowException) as exc:
        logger.warning("The driver lists %s, since Arrow cannot open it: %s", root, exc)
        return None
    return SubTreeFileSystem(path, store)


def _list_arrow_folder(store: FileSystem, folder: bytes) -> Iterator[dict]:
    for info in store.get_file_info(
        FileSelector(folder.decode(), allow_not_found=True)
    ):
        if info.type in (FileType.File, FileType.Directory):
            yield _make_entry(
                info.path.encode(), not info.is_file, info.mtime_ns or 0, info.size or 0
            )


def _list_with_hadoop(spark: SparkSession, root: str) -> DataFrame:
    entries = (
        _make_entry(
            path.removeprefix(root).encode(), False, mtime_ms * 10**6, size_bytes
        )
        for path, size_bytes, mtime_ms in files_below(spark, root)
    )
    batch_dfs = (
        spark.createDataFrame(pa.table(batch), _ENTRY_SCHEMA)
        for batch in _to_record_batches(entries)
    )
    return materialize(spark.createDataFrame([], _ENTRY_SCHEMA), batch_dfs)


def _make_entry(path: bytes, is_folder: bool, mtime_ns: int, size_bytes: int) -> dict:
    return {
        "path": path,
        "is_folder": is_folder,
        "modified": mtime_ns // 1000,
        "size_bytes": size_bytes,
    }


def _to_record_batches(entries: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch)
