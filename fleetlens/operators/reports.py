"""Extract typed metrics from HTML workload reports.

The extraction functions take rows with ``file_path`` and ``file_text`` and parse each report independently, so
extraction runs in a single stage without a shuffle. Values missing from a malformed report become null.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import html
from fleetlens.functions.columns import any_of, with_columns_no_pushdown
from fleetlens.functions.text import is_full_match, plain_decimal, parse_unsigned_int
from fleetlens.functions.times import parse_time

# Captions and headers used to classify a report's tables.
STOP_CAPTION = "Tablespace IO Stats"
ACTIVITY_CAPTIONS = (
    "This table displays Instance activity statistics",
    "This table displays non-key Instance activity statistics",
)
SECTION_HEADERS = {
    "database": ("DB Name", "Inst num", "Startup Time"),
    "host": ("Host Name", "Platform", "CPUs", "Cores", "Sockets"),
    "snapshot": ("Snap Id", "Snap Time", "Sessions", "Cursors/Session"),
}
MEMORY_LABELS = ("Host Mem", "SGA use", "PGA use")

# Memory rows and activity statistics included in the exports, keyed by output column.
MEMORY_ROWS = {"sga_mb": "SGA use (MB):", "pga_mb": "PGA use (MB):"}
TRAFFIC_STATISTICS = {
    "read_bytes": "physical read total bytes",
    "write_bytes": "physical write total bytes",
    "sent_bytes": "bytes sent via SQL*Net to client",
}
OFFLOAD_STATISTICS = {
    "eligible_bytes": "cell physical IO bytes eligible for predicate offload",
    "saved_bytes": "cell physical IO bytes saved by storage index",
    "partial_writes": "cell partial writes in flash cache",
}

# Titles look like "... DB: x, Inst: y, Snaps: 10-11". Each group captures one value, up to a comma or colon.
_TITLE_VALUES_PATTERN = r"\A[^:]*+:([^:,]*+)[^:]*+:([^:,]*+)[^:]*+:([^:,]*+)"


def report_key(text: Column | str = "file_text") -> Column:
    """Build a ``database_instance_snapshots`` key from the title on the first line, or null if it does not match."""
    title = html.extract_title(text)
    values = [
        F.trim(F.regexp_extract(title, _TITLE_VALUES_PATTERN, group))
        for group in (1, 2, 3)
    ]
    return F.when(title.rlike(_TITLE_VALUES_PATTERN), F.concat_ws("_", *values))


def cells(reports: DataFrame) -> DataFrame:
    """Return one row per table cell, with 1-based table, row and cell numbers."""
    return (
        reports.select(
            "file_path",
            F.posexplode(html.extract_tables("file_text")).alias("t", "markup"),
        )
        .select(
            "file_path",
            "t",
            F.posexplode(html.extract_rows("markup")).alias("r", "markup"),
        )
        .select(
            "file_path",
            "t",
            "r",
            F.posexplode(html.extract_cells("markup")).alias("c", "markup"),
        )
        .withColumn("cell_text", html.cell_text("markup"))
        .selectExpr(
            "file_path",
            "t + 1 AS table_no",
            "r + 1 AS row_no",
            "c + 1 AS cell_no",
            "cell_text",
        )
    )


def extract_sections(reports: DataFrame) -> DataFrame:
    """Return one row per table, with its section kind and whether it is read during extraction."""
    return (
        _classify_tables(reports)
        .select(
            "file_path",
            "read_count",
            F.posexplode_outer("kinds").alias("t", "section_kind"),
        )
        .where("t IS NOT NULL")
        .selectExpr(
            "file_path",
            "t + 1 AS table_no",
            "section_kind",
            "t < read_count AS is_read",
        )
    )


def extract_activity_statistics(reports: DataFrame) -> DataFrame:
    """Return one typed row per statistic in each report's activity table."""
    activity_rows = F.posexplode(html.extract_rows(_activity_table())).alias(
        "r", "markup"
    )
    rows = with_columns_no_pushdown(
        _classify_tables(reports).select("file_path", activity_rows),
        {"row": html.texts_of("markup")},
    )
    return rows.where(_is_statistic_row(F.col("row"))).select(
        "file_path",
        F.expr("r + 1 AS row_no"),
        F.get("row", 0).alias("stat_name"),
        F.get("row", 1).try_cast("bigint").alias("total"),
        F.get("row", 2).try_cast("double").alias("per_second"),
        F.get("row", 3).try_cast("double").alias("per_trans"),
    )


def extract_activity_totals(
    reports: DataFrame, statistics: Mapping[str, str]
) -> DataFrame:
    """Return one row per report with its key and the total of each given statistic (null if missing)."""
    totals = [
        _statistic_total(name).alias(column) for column, name in statistics.items()
    ]
    activity = _classify_tables(reports).withColumn("activity", _activity_grid())
    return activity.select("file_path", report_key().alias("report_key"), *totals)


def summarize_reports(reports: DataFrame) -> DataFrame:
    """Return each report's database, host, period, memory and traffic fields. ``parse_ok`` is true if none is null."""
    tables_to_read = F.slice("tables", 1, F.col("read_count"))
    memory_table = F.get(
        F.filter(
            tables_to_read, lambda table: _contains_any(table, *MEMORY_ROWS.values())
        ),
        0,
    )
    parsed_tables = _classify_tables(reports).select(
        "file_path",
        report_key().alias("report_key"),
        *[
            html.parse_table(_section_html(kind)).alias(kind)
            for kind in SECTION_HEADERS
        ],
        html.parse_table(memory_table).alias("memory"),
        _activity_grid().alias("activity"),
    )
    fields = {
        "db_name": _text(html.get_cell_by_header("database", "DB Name")),
        "dbid": parse_unsigned_int(html.get_cell_by_header("database", "DB Id")),
        "instance_name": _text(html.get_cell_by_header("database", "Instance")),
        "instance_number": parse_unsigned_int(
            html.get_cell_by_header("database", "Inst num"), "int"
        ),
        "startup_time": parse_time(
            html.get_cell_by_header("database", "Startup Time"), "dd-MMM-yy HH:mm"
        ),
        "host_name": _text(_host_cell("Host Name")),
        "platform": _text(_host_cell("Platform")),
        "cpus": parse_unsigned_int(_host_cell("CPUs"), "int"),
        "cores": parse_unsigned_int(_host_cell("Cores"), "int"),
        "sockets": parse_unsigned_int(_host_cell("Sockets"), "int"),
        "memory_gb": plain_decimal(_host_cell("Memory (GB)")),
        "begin_snap": parse_unsigned_int(_snapshot_cell("Begin Snap:", 1)),
        "begin_time": parse_time(
            _snapshot_cell("Begin Snap:", 2), "dd-MMM-yy HH:mm:ss"
        ),
        "end_snap": parse_unsigned_int(_snapshot_cell("End Snap:", 1)),
        "end_time": parse_time(_snapshot_cell("End Snap:", 2), "dd-MMM-yy HH:mm:ss"),
        "elapsed_min": _parse_minutes("Elapsed:"),
        "db_time_min": _parse_minutes("DB Time:"),
        **{column: _memory_in_use(label) for column, label in MEMORY_ROWS.items()},
        **{
            column: _statistic_total(name)
            for column, name in TRAFFIC_STATISTICS.items()
        },
    }
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in ("report_key", *fields)
    )
    return with_columns_no_pushdown(parsed_tables, fields).selectExpr(
        "file_path", "report_key", *fields, f"{is_complete} AS parse_ok"
    )


def compute_host_sizing(report_summaries: DataFrame) -> DataFrame:
    """Compute peak load, peak I/O and memory per host from fully parsed reports, deduplicated by report key."""
    metrics = F.expr("""struct(
        file_path, host_name, dbid, instance_number, cpus,
        db_time_min / elapsed_min AS sessions,
        (double(read_bytes) + write_bytes) / (elapsed_min * 60) AS io_bytes_sec,
        sga_mb + pga_mb AS memory_mb)""")
    unique_reports = (
        report_summaries.where("parse_ok AND elapsed_min > 0")
        .groupBy("report_key")
        .agg(F.min(metrics).alias("report"))
        .select("report.*")
    )
    instance_peaks = unique_reports.groupBy("host_name", "dbid", "instance_number").agg(
        F.count("*").alias("reports"),
        *[
            F.max(name).alias(name)
            for name in ("cpus", "sessions", "io_bytes_sec", "memory_mb")
        ],
    )
    return instance_peaks.groupBy("host_name").agg(
        F.sum("reports").alias("report_count"),
        F.count("*").alias("instance_count"),
        F.max("cpus").alias("cpus"),
        F.max("sessions").alias("peak_active_sessions"),
        F.max("io_bytes_sec").alias("peak_io_bytes_sec"),
        F.sum("memory_mb").alias("memory_mb"),
    )


def _classify_tables(reports: DataFrame) -> DataFrame:
    """Add the ``tables`` and ``kinds`` arrays, and ``read_count``, the number of leading tables to read.

    Later tables reuse statistic names in other breakdowns, so extraction stops after the first activity
    table, or before the tablespace section if that comes first.
    """
    read_count = """int(least(
        size(kinds), nullif(array_position(kinds, 'activity'), 0), nullif(array_position(kinds, 'stop'), 0) - 1))"""
    return (
        reports.withColumn("tables", html.extract_tables("file_text"))
        .withColumn("kinds", F.transform("tables", _table_kind))
        .withColumn("read_count", F.expr(read_count))
    )


def _table_kind(table: Column) -> Column:
    def contains_in_order(keywords: tuple[str, ...], gap: str) -> Column:
        # The cheap substring check short-circuits the regex for most tables.
        return table.contains(keywords[0]) & table.rlike(
            keywords[0] + "".join(f"(?>{gap}{keyword})" for keyword in keywords[1:])
        )

    kind = F.when(table.contains(STOP_CAPTION), "stop")
    for name, headers in SECTION_HEADERS.items():
        kind = kind.when(contains_in_order(headers, gap=r"[^\n]*?"), name)
    return (
        kind.when(contains_in_order(MEMORY_LABELS, gap="(?s:.*?)"), "memory")
        .when(_contains_any(table, *ACTIVITY_CAPTIONS), "activity")
        .otherwise("other")
    )


def _section_html(kind: str) -> Column:
    """Return the HTML of the first table of the given kind, or null if it is not within ``read_count``."""
    position = f"int(array_position(kinds, '{kind}'))"
    return F.expr(f"IF({position} <= read_count, get(tables, {position} - 1), NULL)")


def _activity_table() -> Column:
    """Return the HTML of the first table with an activity caption, or null if the tablespace section comes first."""
    candidates = F.filter(
        "tables", lambda table: _contains_any(table, STOP_CAPTION, *ACTIVITY_CAPTIONS)
    )
    return F.get(
        F.filter(
            F.slice(candidates, 1, 1), lambda table: ~table.contains(STOP_CAPTION)
        ),
        0,
    )


def _contains_any(table: Column, *substrings: str) -> Column:
    return any_of(table.contains(substring) for substring in substrings)


def _is_statistic_row(row: Column) -> Column:
    """Check that a row is a name, a total and two rates. Cells contain no commas, so one regex can check them all."""
    return is_full_match(
        F.array_join(row, ","), r"[^,]*+,[0-9]++(?:,[0-9]++\.[0-9]++){2}"
    )


def _activity_grid() -> Column:
    return F.filter(html.parse_table(_activity_table()), _is_statistic_row)


def _statistic_total(statistic: str) -> Column:
    return F.get(html.find_row_by_label("activity", statistic), 1).try_cast("bigint")


def _text(cell: Column) -> Column:
    return F.when(cell != "", cell)


def _host_cell(header: str) -> Column:
    return F.replace(html.get_cell_by_header("host", header), F.lit(" "))


def _snapshot_cell(label: str, index: int) -> Column:
    return F.get(html.find_row_by_label("snapshot", label), index)


def _parse_minutes(label: str) -> Column:
    return plain_decimal(
        F.regexp_replace(_snapshot_cell(label, 2), r" *\(mins\)\z", "")
    )


def _memory_in_use(label: str) -> Column:
    """Return the larger of the period's begin and end values, ignoring any that cannot be parsed."""
    return F.array_max(
        F.transform(
            F.slice(html.find_row_by_label("memory", label), 2, 2), plain_decimal
        )
    )
