"""Reads host files from a folder and filters them by name.

Every text operator takes rows with the ``host_files`` schema, so the same code handles both files
ingested into Parquet and raw files in a folder.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import any_of
from fleetlens.functions.text import file_name, matches_glob
from fleetlens.functions.times import from_epoch_micros
from fleetlens.storage import literal_glob, qualify_path


def read_folder(spark: SparkSession, folder: str, *patterns: str) -> DataFrame:
    """Read one ``host_files`` row per file under ``folder``, optionally filtered by name, with ``mtime`` in UTC.

    Spark skips empty files and names that start with ``_`` or ``.``. A file is opened only if the query uses
    its ``file_text``, and must then fit in a task's memory; see ``pieces`` for larger files.
    """
    return read_binary_files(spark, folder, *patterns).drop("uri", "content")


def read_binary_files(spark: SparkSession, folder: str, *patterns: str) -> DataFrame:
    """Read ``host_files`` rows plus each file's binary ``content`` and the ``uri`` that Spark's other readers use."""
    return (
        folder_reader(spark, *patterns)
        .load(folder, format="binaryFile")
        .select(
            F.col("path").alias("file_path"),
            host_name_from_path(qualify_path(spark, folder), F.col("path")).alias(
                "host_name"
            ),
            from_epoch_micros(F.unix_micros("modificationTime")).alias("mtime"),
            F.col("length").alias("size_bytes"),
            decode_utf8("content").alias("file_text"),
            F.col("_metadata.file_path").alias("uri"),
            "content",
        )
    )


def folder_reader(spark: SparkSession, *patterns: str) -> DataFrameReader:
    """Create a recursive file reader, optionally limited to file names that match any of ``patterns``."""
    globs = [
        "*".join(map(literal_glob, pattern.split("*"))).replace(",", r"\,")
        for pattern in patterns or ["*"]
    ]
    return spark.read.options(
        pathGlobFilter=f"{{{','.join(globs)}}}", recursiveFileLookup=True
    )


def decode_utf8(column_name: str) -> Column:
    """Decode a binary column as UTF-8, substituting the replacement character for invalid sequences."""
    return F.make_valid_utf8(F.col(column_name).cast("string"))


def host_name_from_path(root: str, path: Column) -> Column:
    """Extract a file's host name: its top-level subfolder under the qualified ``root``, or else the root's own name."""
    segments = F.split(path, "/")
    return segments[F.least(F.lit(root.count("/")), F.size(segments) - 2)]


def read_metrics_csv(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read well-formed CSV with a header and ``NA`` for nulls. Without a ``schema``, an extra pass infers one."""
    return spark.read.csv(
        path, schema=schema, header=True, inferSchema=schema is None, nullValue="NA"
    )


def filter_by_file_name(files_df: DataFrame, *patterns: str) -> DataFrame:
    """Keep the files whose name matches any of ``patterns``, in which ``*`` is the only wildcard."""
    # The suffix filter is redundant, but unlike the glob match it can be pushed down to the scan.
    has_suffix = any_of(
        F.col("file_path").endswith(pattern.rpartition("*")[2]) for pattern in patterns
    )
    return files_df.where(
        has_suffix
        & any_of(matches_glob(file_name("file_path"), pattern) for pattern in patterns)
    )
