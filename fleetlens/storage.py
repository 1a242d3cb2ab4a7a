"""Shared storage utilities: file system operations and scratch tables that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each DataFrame returned by ``materialize`` to its scratch folder.
_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    It may be unset only in local mode, where it defaults to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlens-"))
    return context.getCheckpointDir()


def unique_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a path in the shared folder that is unique across runs."""
    return f"{shared_folder(spark)}/fleetlens/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, extra_dfs: Iterable[DataFrame] = ()) -> DataFrame:
    """Write ``df`` to a scratch table, append ``extra_dfs`` sequentially, and return a DataFrame that reads it.

    Each input is computed once, and lineage is truncated in a way that survives executor loss. The table is deleted
    by :func:`release`, or otherwise when the application exits.
    """
    spark = df.sparkSession
    path = unique_scratch_path(spark, "scratch")
    df.write.parquet(path)
    file_system, hadoop_path = _locate(spark, path)
    file_system.deleteOnExit(hadoop_path)
    for batch_df in extra_dfs:
        batch_df.write.parquet(path, mode="append")
    scratch_df = spark.read.schema(df.schema).parquet(path)
    _SCRATCH_FOLDERS[scratch_df] = path
    return scratch_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables created by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        file_system, hadoop_path = _locate(df.sparkSession, _SCRATCH_FOLDERS.pop(df))
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


def write_scratch_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Write ``content`` to a new file in the shared folder and return its qualified path. It is deleted on exit."""
    file_system, hadoop_path = _locate(
        spark, unique_scratch_path(spark, "file") + suffix
    )
    _create_file(file_system, hadoop_path, content)
    file_system.deleteOnExit(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


class OwnedPath:
    """A file or folder that the current run will create and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was made by another run. Is a second writer at work?"
            )
        self._spark = spark
        self.path = path

    def write_whole(self, content: bytes) -> None:
        """Write the file atomically by renaming a temporary file, so readers never see partial content."""
        temp_path = f"{self.path}.{uuid.uuid4().hex}"
        _create_file(*_locate(self._spark, temp_path), content)
        move_file(self._spark, temp_path, self.path)

    def remove(self, child: str = "") -> None:
        """Recursively delete the path, or only ``child`` if given."""
        file_system, hadoop_path = _locate(self._spark, f"{self.path}/{child}")
        file_system.delete(hadoop_path, True)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into driver memory."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file without overwriting. ``target`` must not exist, but its parent folder must."""
    (file_system, source_path), (_, target_path) = _locate(spark, source), _locate(
        spark, target
    )
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Cannot move {source} to {target}.")


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def folder_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the total size in bytes of each direct subfolder, keyed by name."""
    file_system, hadoop_path = _locate(spark, path)
    folders = [
        status.getPath()
        for status in file_system.listStatus(hadoop_path)
        if status.isDirectory()
    ]
    return {
        folder.getName(): file_system.getContentSummary(folder).getLength()
        for folder in folders
    }


def files_below(spark: SparkSession, path: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield ``(path, size_bytes, mtime_ms)`` for every file under a folder, using paginated listings."""
    file_system, hadoop_path = _locate(spark, path)
    iterator_stack = [file_system.listStatusIterator(hadoop_path)]
    while iterator_stack:
        if not iterator_stack[-1].hasNext():
            iterator_stack.pop()
        elif (status := iterator_stack[-1].next()).isFile():
            yield status.getPath().toString(), status.getLen(), status.getModificationTime()
        elif status.isDirectory():
            iterator_stack.append(file_system.listStatusIterator(status.getPath()))


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_inside(spark: SparkSession, path: str, folder: str) -> bool:
    """Check whether ``path`` is ``folder`` or one of its descendants, comparing fully qualified paths."""
    return qualify_path(spark, path).startswith(qualify_path(spark, folder))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a folder's fully qualified path, with its scheme and a trailing slash."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"


def _create_file(file_system, hadoop_path, content: bytes) -> None:
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def _locate(spark: SparkSession, path: str):
    """Resolve ``path`` to a Hadoop ``FileSystem`` and ``Path``, so that any storage scheme is supported."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )
