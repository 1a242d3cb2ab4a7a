"""Parse connections from daily listener logs and build manifests for their monthly archives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import with_columns_no_pushdown
from fleetlens.functions.text import file_name, split_lines
from fleetlens.functions.times import format_time, parse_time
from fleetlens.sources.files import filter_by_file_name
from fleetlens.sources.pieces import as_file_chunks

DAILY_LOG_GLOB = "listener_*.log"
ARCHIVE_KEY = ("host_name", "log_month")

_MONTHS = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split()
_CONNECTION_PATTERN = (
    r"\A(\d\d)-([A-Z]{3})-(\d{4}) (\d\d:\d\d:\d\d)"
    r" \* \(SERVICE=([^()]++)\) \* \(ADDRESS=([^()]++)\) \* establish \* (\d{1,9})\z"
)


def select_daily_logs(files: DataFrame) -> DataFrame:
    """Select chunks of ``listener_YYYYMMDD.log`` files with a valid date, adding the day, month and ``lines``."""
    date_string = F.regexp_extract(
        file_name("file_path"), r"\Alistener_([0-9]{8})\.log\z", 1
    )
    return (
        filter_by_file_name(as_file_chunks(files), DAILY_LOG_GLOB)
        .withColumn("log_day", parse_time(date_string, "yyyyMMdd"))
        .where("log_day IS NOT NULL")
        .withColumns(
            {
                "log_month": format_time("log_day", "yyyy-MM"),
                "lines": split_lines("file_text"),
            }
        )
        .select(*ARCHIVE_KEY, "log_day", "file_path", "lines_before", "lines")
    )


def line_stat_columns() -> dict[str, Column]:
    """Return the column expressions that summarize a chunk's ``lines`` in an archive listing."""
    return {
        "line_count": F.size("lines"),
        "char_count": F.length(F.array_join("lines", "")),
        "first_line": F.expr("try_element_at(lines, 1)"),
        "last_line": F.expr("try_element_at(lines, -1)"),
    }


def build_archive_manifest(listing: DataFrame) -> DataFrame:
    """Summarize each archive with its file, line and character counts and its first and last line."""
    line_offset = F.when(F.col("line_count") > 0, F.col("lines_ahead"))
    return listing.groupBy(*ARCHIVE_KEY).agg(
        F.count_distinct("file_path").alias("file_count"),
        F.sum("line_count").alias("line_count"),
        F.sum("char_count").alias("char_count"),
        F.min_by("first_line", line_offset).alias("first_line"),
        F.max_by("last_line", line_offset).alias("last_line"),
    )


def parse_connections(logs: DataFrame) -> DataFrame:
    """Parse each connection line with a valid timestamp into a typed row. All other lines are dropped."""
    lines = logs.select(
        "host_name",
        "file_path",
        "lines_before",
        F.posexplode("lines").alias("position", "line"),
    )
    # Lines never contain a newline, so it is a safe delimiter for extracting all groups with a single regex match.
    delimited_fields = F.regexp_replace(
        "line", _CONNECTION_PATTERN, "\n".join(f"${group}" for group in range(1, 8))
    )
    matched_lines = with_columns_no_pushdown(
        lines, {"fields": F.split(delimited_fields, "\n")}
    ).where("size(fields) > 1")
    day, month_name, year, time_of_day, service, address, return_code = (
        F.get("fields", index) for index in range(7)
    )
    month = F.array_position(F.lit(_MONTHS), month_name)
    connected_at = parse_time(
        F.format_string("%s-%02d-%s %s", year, month, day, time_of_day)
    )
    return (
        with_columns_no_pushdown(matched_lines, {"connected_at": connected_at})
        .where("connected_at IS NOT NULL")
        .select(
            "host_name",
            "file_path",
            F.expr("lines_before + position + 1 AS line_no"),
            "connected_at",
            service.alias("service_name"),
            address.alias("client_address"),
            return_code.cast("int").alias("return_code"),
        )
    )


def build_client_inventory(connections: DataFrame) -> DataFrame:
    """Aggregate connection counts, active days and first and last seen times per host, service and client."""
    return connections.groupBy("host_name", "service_name", "client_address").agg(
        F.count("*").alias("connection_count"),
        F.expr("count_if(return_code != 0) AS refused_count"),
        F.count_distinct(F.to_date("connected_at")).alias("active_days"),
        F.min("connected_at").alias("first_seen"),
        F.max("connected_at").alias("last_seen"),
    )
