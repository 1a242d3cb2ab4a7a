"""Parse database client output from terminal captures and spool files.

Each input row is a whole file or a chunk of one. Lines are numbered and labeled within their row. For files with
multiple chunks, only one small summary row per chunk is compared across chunks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import any_of
from fleetlens.functions.text import split_lines, is_full_match
from fleetlens.operators.catalog import is_storage_manager
from fleetlens.primitives.joins import lookup_join
from fleetlens.sources.pieces import as_file_chunks, explode_lines
from fleetlens.sources.records import RecordFormat

# Substrings that identify a spool line as a repeated column header or echoed SQL.
NOISE_MARKERS = ("instance_name", "'")

# Error codes from the database (ORA), network layer (TNS), backup tool (RMAN) and client (SP2).
ERROR_CODE_PATTERN = "(?:ORA|TNS|RMAN|SP2)-[0-9]+"

_BANNER_PATTERN = "------ ([^ ]+) ------"


def parse_tagged_records(
    captures: DataFrame, marker: str, record_format: RecordFormat
) -> DataFrame:
    """Return one row per line containing ``marker``, with the text after it parsed into a typed record.

    A malformed record keeps its raw line, gets a ``reject_reason``, and has all its fields set to null.
    """
    lines = explode_lines(captures, "file_path").where(F.col("line").contains(marker))
    records = record_format.read_strictly(
        lines, F.substr("line", F.instr("line", marker) + len(marker))
    )
    return records.withColumns(
        {
            name: F.when(F.isnull("reject_reason"), F.col(name))
            for name in record_format.names
        }
    )


def summarize_errors(captures: DataFrame, marker: str) -> DataFrame:
    """Return, per capture, the number of lines containing the error marker and the first such line."""
    first_line_no = (
        "int(lines_before + nullif(array_position(lines, get(errors, 0)), 0))"
    )
    chunk_summaries = (
        as_file_chunks(captures)
        .withColumn("lines", split_lines("file_text"))
        .withColumn("errors", F.filter("lines", lambda line: line.contains(marker)))
        .selectExpr(
            "file_path",
            "host_name",
            "is_whole",
            "bigint(size(errors)) AS error_lines",
            f"{first_line_no} AS first_error_line_no",
            "get(errors, 0) AS first_error",
        )
    )
    aggregations = [
        F.sum("error_lines"),
        F.min("first_error_line_no"),
        F.min_by("first_error", "first_error_line_no"),
    ]
    split_file_summaries = (
        chunk_summaries.where("NOT is_whole")
        .groupBy("file_path", "host_name", "is_whole")
        .agg(*aggregations)
    )
    file_summaries = (
        chunk_summaries.where("is_whole")
        .union(split_file_summaries)
        .withColumn("failed", F.col("error_lines") > 0)
    )
    return file_summaries.select(
        "file_path",
        "host_name",
        "error_lines",
        "failed",
        "first_error_line_no",
        "first_error",
    )


def find_matching_lines(files: DataFrame, pattern: str) -> DataFrame:
    """Return the lines that contain a match for the regex ``pattern``, with their line numbers."""
    return explode_lines(files, "file_path", number_type="bigint").where(
        F.col("line").rlike(pattern)
    )


def count_error_codes(lines: DataFrame, pattern: str) -> DataFrame:
    """Return the line count, file count and first occurrence per bundle and error code matched by ``pattern``."""
    bundle_key = ["host_name", "file_kind", "bundle_month"]
    location = "struct(bundle_line_no, file_path, line_no)"
    error_lines = lines.withColumn(
        "error_code",
        F.explode(F.array_distinct(F.regexp_extract_all("line", F.lit(pattern), 0))),
    )
    return (
        error_lines.groupBy(*bundle_key, "error_code", "file_path")
        .agg(F.count("*").alias("lines"), F.expr(f"min({location}) AS first"))
        .groupBy(*bundle_key, "error_code")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("file_count"),
            F.min("first").alias("first"),
        )
        .withColumns(
            {
                f"first_{name}": F.col("first")[name]
                for name in ("file_path", "line_no", "bundle_line_no")
            }
        )
        .drop("first")
    )


def clean_lines(
    spools: DataFrame, noise_markers: Sequence[str] = NOISE_MARKERS
) -> DataFrame:
    """Return each spool's numbered lines, excluding those that are empty or contain a noise marker."""
    return explode_lines(spools, "file_path").where(~_is_noise(noise_markers))


def label_lines_by_source(
    spools: DataFrame, noise_markers: Sequence[str] = NOISE_MARKERS
) -> DataFrame:
    """Return each spool's data lines, labeled with the database name from the nearest preceding banner."""
    banner_line_numbers = F.transform(
        "lines", lambda line, i: F.when(is_full_match(line, _BANNER_PATTERN), i + 1)
    )
    # Lines before a chunk's first banner also form a section, using the banner inherited from earlier chunks.
    sections = """inline(transform(banners, (banner_no, i) -> struct(
        banner_no,
        coalesce(get(lines, banner_no - 1), inherited) AS banner,
        slice(lines, banner_no + 1, coalesce(get(banners, i + 1) - 1, size(lines)) - banner_no) AS body)))"""
    line_no = "int(lines_before + banner_no + offset + 1) AS line_no"
    return (
        _with_inherited_banner(as_file_chunks(spools))
        .withColumn("lines", split_lines("file_text"))
        .withColumn("banners", F.array_prepend(F.array_compact(banner_line_numbers), 0))
        .selectExpr("file_path", "host_name", "lines_before", sections)
        .withColumn("source_name", F.regexp_extract("banner", _BANNER_PATTERN, 1))
        .where(F.isnotnull("banner") & ~is_storage_manager("source_name"))
        .selectExpr("*", "posexplode_outer(body) AS (offset, line)")
        .where(~_is_noise(noise_markers) & ~is_full_match("line", "-++"))
        .selectExpr("file_path", line_no, "host_name", "source_name", "line")
    )


def _with_inherited_banner(chunks: DataFrame) -> DataFrame:
    """Add ``inherited``, the last banner forward-filled from earlier chunks of the same file."""
    split_file_chunks = chunks.where("NOT is_whole")
    chunk_key = ["file_path", "lines_before"]
    banners = F.filter(
        split_lines("file_text"), lambda line: is_full_match(line, _BANNER_PATTERN)
    )
    previous_banner = F.expr("lag(last_banner) IGNORE NULLS").over(
        Window.partitionBy("file_path").orderBy("lines_before")
    )
    last_banners = split_file_chunks.select(
        *chunk_key, F.try_element_at(banners, F.lit(-1)).alias("last_banner")
    )
    filled_chunks = lookup_join(
        split_file_chunks,
        last_banners.select(*chunk_key, previous_banner.alias("inherited")),
        chunk_key,
    )
    return chunks.where("is_whole").unionByName(filled_chunks, allowMissingColumns=True)


def _is_noise(noise_markers: Sequence[str]) -> Column:
    line = F.col("line")
    return any_of([line == "", *[line.contains(marker) for marker in noise_markers]])
