"""Read text files of any size as line-aligned chunks for parallel processing.

A chunk is a ``host_files``-style row holding complete lines of a file, both decoded (``file_text``) and as raw bytes
(``content``). ``lines_before`` and ``bytes_before`` are its offsets in the file, and ``is_whole`` is true when it is
known to be the file's only chunk. Line-based transformations return the same rows for chunks as for whole files.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import split_lines
from fleetlens.primitives.joins import lookup_join
from fleetlens.sources.files import decode_utf8, read_binary_files, folder_reader
from fleetlens.storage import materialize

_CHUNKS_PER_SPLIT = 16
_RAW_CHUNK_SCHEMA = "uri string, split long, lines_before long, bytes_before long, lines long, bytes long, content binary"


def as_file_chunks(files_df: DataFrame) -> DataFrame:
    """Convert each file to a single chunk. Input that is already chunked is returned unchanged."""
    if "lines_before" in files_df.columns:
        return files_df
    zero_offsets = dict.fromkeys(
        ["lines_before", "bytes_before"], F.lit(0).cast("bigint")
    )
    content = (
        F.col("content")
        if "content" in files_df.columns
        else F.col("file_text").cast("binary")
    )
    return files_df.withColumns(
        {"content": content, **zero_offsets, "is_whole": F.lit(True)}
    )


def read_file_chunks(spark: SparkSession, folder: str, *patterns: str) -> DataFrame:
    """Read the files under a folder as chunks. Files can be any size, provided each line fits in a task.

    A small file becomes one chunk. Larger files are read as Spark input splits: each split counts its own lines and
    bytes, and a prefix sum over the splits gives each chunk's offsets. These chunks are materialized so that counts
    and content come from the same read, since the file may still be growing.
    """
    chunk_bytes = _get_split_size_bytes(spark) // _CHUNKS_PER_SPLIT + 1
    files_df = read_binary_files(spark, folder, *patterns)
    small_df = as_file_chunks(files_df.where(F.col("size_bytes") <= chunk_bytes)).drop(
        "uri"
    )
    large_df = files_df.where(F.col("size_bytes") > chunk_bytes).drop(
        "file_text", "content"
    )
    if large_df.isEmpty():
        return small_df
    lines_df = (
        folder_reader(spark, *patterns)
        .text(folder, lineSep="\n")
        .where(F.col("_metadata.file_size") > chunk_bytes)
    )
    chunks_df = materialize(_group_lines_into_chunks(lines_df, chunk_bytes))
    splits_df = materialize(_compute_split_offsets(chunks_df, large_df))
    return small_df.unionByName(
        _restore_original_bytes(
            lookup_join(chunks_df, splits_df, ["uri", "split"])
        ).select(small_df.columns)
    )


def explode_lines(
    files_df: DataFrame, *keep_cols: str, number_type: str = "int"
) -> DataFrame:
    """Explode files or chunks into one row per line, with ``keep_cols``, a 1-based ``line_no`` and ``line``."""
    lines_df = as_file_chunks(files_df).select(
        *keep_cols,
        "lines_before",
        F.posexplode(split_lines("file_text")).alias("place", "line"),
    )
    return lines_df.select(
        *keep_cols,
        F.expr("lines_before + place + 1").cast(number_type).alias("line_no"),
        "line",
    )


def count_line_feeds(content_col: str) -> Column:
    """Count the line feeds in a binary column."""
    return F.length(content_col) - F.octet_length(
        F.replace(F.col(content_col).cast("string"), F.lit("\n"))
    )


def line_hashes(lines: Column | str) -> Column:
    """Hash each of a chunk's ``lines`` together with its line index in the file."""
    return F.transform(
        lines, lambda line, index: F.xxhash64(F.col("lines_before") + index, line)
    )


def aggregate_line_hashes(hashes: Column | str) -> Column:
    """XOR the :func:`line_hashes` of a file's chunks. The result is independent of chunk boundaries."""
    return F.bit_xor(
        F.aggregate(hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x))
    )


def content_digest() -> Column:
    """Aggregate a file's text, including line endings, into a digest that is independent of chunk boundaries."""
    return aggregate_line_hashes(
        line_hashes(F.regexp_extract_all("file_text", F.lit(r"[^\n]*+\n|[^\n]++"), 0))
    )


def _group_lines_into_chunks(lines_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Concatenate each split's lines into chunks with split-relative offsets, appending a line feed to every line."""

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = None
        lines_before = 0
        bytes_before = 0
        for batch in batches:
            uris, splits, lines = batch.columns
            line_ends = np.cumsum(pc.binary_length(lines).to_numpy(), dtype=np.int64)
            chunk_keys = np.stack(
                [uris.dictionary_encode().indices, splits, line_ends // chunk_bytes]
            )
            for start, stop in pairwise(
                [
                    *np.flatnonzero(np.diff(chunk_keys, prepend=-1).any(axis=0)),
                    len(line_ends),
                ]
            ):
                split_key = {"uri": uris[start].as_py(), "split": splits[start].as_py()}
                if split_key != current_key:
                    current_key = split_key
                    lines_before = 0
                    bytes_before = 0
                content = b"".join(lines[start:stop].to_numpy(zero_copy_only=False))
                offsets = {"lines_before": lines_before, "bytes_before": bytes_before}
                size = {"lines": stop - start, "bytes": len(content)}
                yield pa.RecordBatch.from_pylist(
                    [split_key | offsets | size | {"content": content}]
                )
                lines_before = lines_before + size["lines"]
                bytes_before = bytes_before + size["bytes"]

    terminated_line = F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias(
        "line"
    )
    return lines_df.select(
        "_metadata.file_path", "_metadata.file_block_start", terminated_line
    ).mapInArrow(build_chunks, _RAW_CHUNK_SCHEMA)


def _compute_split_offsets(chunks_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return one row per split with its file metadata, line and byte offsets, and the file's total bytes read."""
    sizes_df = chunks_df.groupBy("uri", "split").agg(
        F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes")
    )
    running_window = Window.partitionBy("uri").orderBy("split")
    offsets = [
        (F.sum(name).over(running_window) - F.col(name)).alias(f"{name}_ahead")
        for name in ("lines", "bytes")
    ]
    offsets_df = sizes_df.select(
        "uri",
        "split",
        *offsets,
        F.sum("bytes").over(Window.partitionBy("uri")).alias("bytes_read"),
    )
    return lookup_join(offsets_df, files_df, ["uri"])


def _restore_original_bytes(chunks_df: DataFrame) -> DataFrame:
    """Restore each chunk's original bytes and make its offsets relative to the file.

    The text reader strips the byte order mark (BOM) and does not report whether the last line was terminated. Both are
    inferred from the file size: relative to the bytes read, a BOM adds three and a missing final line feed removes one.
    """
    size_diff = F.expr("size_bytes - bytes_read")
    offset = F.expr("bytes_ahead + bytes_before")
    bom = F.when(size_diff.isin(2, 3), F.lit(BOM_UTF8)).otherwise(F.lit(b""))
    has_extra_newline = size_diff.isin(-1, 2) & (
        offset + F.col("bytes") == F.col("bytes_read")
    )
    content = F.substring(
        "content", 1, (F.col("bytes") - has_extra_newline.cast("int")).cast("int")
    )
    restored_cols = {
        "content": F.when(offset == 0, F.concat(bom, content)).otherwise(content),
        "lines_before": F.expr("lines_ahead + lines_before"),
        "bytes_before": F.when(offset == 0, offset).otherwise(offset + F.length(bom)),
        "is_whole": F.lit(False),
    }
    return chunks_df.withColumns(restored_cols).withColumn(
        "file_text", decode_utf8("content")
    )


def _get_split_size_bytes(spark: SparkSession) -> int:
    number, unit = re.match(
        r"(\d+)([kmgt]?)", spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)
