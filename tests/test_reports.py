"""Tests for HTML report parsing, using one manually verified report."""

from datetime import datetime

import pytest

from fleetlens.operators.reports import summarize_reports
from fleetlens.plans import reports
from fleetlens.sources.tables import FleetTables
from tests.compare import assert_same_rows
from tests.data import make_host_file, read_output_csv, read_output_lines
from tests.plans import get_physical_plan

# Synthetic workload report.
REPORT = """<html><head><title>Workload Report for DB: SALES, Inst: sales1, Snaps: 10-11</title></head><body>
<table summary="database">
<tr><th>DB Name</th><th>DB Id</th><th>Instance</th><th>Inst num</th><th>Startup Time</th></tr>
<tr><td>SALES</td><td>1000</td><td>sales1</td><td>1</td><td>01-Jan-24 00:00</td></tr>
</table><table summary="host">
<tr><th>Host Name</th><th>Platform</th><th>CPUs</th><th>Cores</th><th>Sockets</th><th>Memory (GB)</th></tr>
<tr><td>host|0</td><td>Linux x86 64-bit</td><td> 16</td><td> 8</td><td> 2</td><td>1,024.00</td></tr>
</table><table summary="snapshots">
<tr><th></th><th>Snap Id</th><th>Snap Time</th><th>Sessions</th><th>Cursors/Session</th></tr>
<tr><td>Begin Snap:</td><td>10</td><td>02-Jan-24 10:00:00</td><td>40</td><td>1.5</td></tr>
<tr><td>End Snap:</td><td>11</td><td>02-Jan-24 11:00:00</td><td>42</td><td>1.6</td></tr>
<tr><td>Elapsed:</td><td>&#160;</td><td> 60.00 (mins)</td><td></td><td></td></tr>
<tr><td>DB Time:</td><td>&#160;</td><td> 1,234.50 (mins)</td><td></td><td></td></tr>
</table><table summary="memory">
<tr><th></th><th>Begin</th><th>End</th></tr>
<tr><td>Host Mem (MB):</td><td>1,048,576.0</td><td>1,048,576.0</td></tr>
<tr><td>SGA use (MB):</td><td>16,384.0</td><td>16,000.0</td></tr>
<tr><td>PGA use (MB):</td><td>900.5</td><td>1,200.5</td></tr>
</table><table summary="This table displays Instance activity statistics.">
<tr><th>Statistic</th><th>Total</th><th>per Second</th><th>per Trans</th></tr>
<tr><td>bytes sent via SQL*Net to client</td><td>3,600</td><td>1.00</td><td>3.60</td></tr>
<tr><td>cell physical IO bytes saved by storage index</td><td>9</td><td>0.00</td><td>0.01</td></tr>
<tr><td>physical read total bytes optimized</td><td>36</td><td>0.01</td><td>0.04</td></tr>
<tr><td>physical read total bytes</td><td>####</td><td>2,000.00</td><td>7,200.00</td></tr>
<tr><td>physical read total bytes</td><td>7,200,000</td><td>2,000.00</td><td>7,200.00</td></tr>
<tr><td>physical read total bytes</td><td>1</td><td>0.00</td><td>0.00</td></tr>
<tr><td>physical write total bytes</td><td>360,000</td><td>100.00</td><td>360.00</td></tr>
</table><table summary="Tablespace IO Stats"></table></body></html>
"""

SUMMARY = {
    "report_key": "SALES_sales1_10-11",
    "db_name": "SALES",
    "dbid": 1000,
    "instance_name": "sales1",
    "instance_number": 1,
    "startup_time": datetime(2024, 1, 1),
    "host_name": "host|0",
    "platform": "Linuxx8664-bit",
    "cpus": 16,
    "cores": 8,
    "sockets": 2,
    "memory_gb": 1024,
    "begin_snap": 10,
    "begin_time": datetime(2024, 1, 2, 10),
    "end_snap": 11,
    "end_time": datetime(2024, 1, 2, 11),
    "elapsed_min": 60,
    "db_time_min": 1234.5,
    "sga_mb": 16384,
    "pga_mb": 1200.5,
    "read_bytes": 7_200_000,
    "write_bytes": 360_000,
    "sent_bytes": 3600,
    "parse_ok": True,
}


def test_parses_summary_and_nulls_only_missing_fields_in_malformed_reports(
    spark, data_folder
):
    io_columns = ["read_bytes", "write_bytes", "sent_bytes"]
    cases = {
        "/whole.html": (REPORT, []),
        "/crlf.html": (REPORT.replace("\n", "\r\n"), []),
        "/late_title.html": ("\n" + REPORT, ["report_key"]),
        "/unreadable.html": (
            REPORT.replace("<td> 2</td>", "<td>&#160;</td>"),
            ["sockets"],
        ),
        "/key_statistics.html": (
            REPORT.replace("displays Instance", "displays key Instance"),
            io_columns,
        ),
        "/early_stop.html": (
            REPORT.replace('"memory"', '"Tablespace IO Stats"'),
            ["sga_mb", "pga_mb", *io_columns],
        ),
        "/cut.html": (REPORT[: REPORT.index("360.00")], ["write_bytes"]),
        "/sign_in.html": ("<title>Sign in</title>", list(SUMMARY)),
    }
    files = [make_host_file(path, text) for path, (text, _) in cases.items()]
    input_dir = data_folder(
        host_files=[
            *files,
            make_host_file("/empty.html", ""),
            make_host_file("/copy.html.bak", REPORT),
        ]
    )
    assert {
        row.file_path: row.asDict()
        for row in reports.report_folder_to_csv(spark, input_dir).collect()
    } == {
        path: {"file_path": path}
        | SUMMARY
        | dict.fromkeys(null_columns)
        | {"parse_ok": not null_columns}
        for path, (_, null_columns) in cases.items()
    }


def test_exports_report_directory_to_csv_with_key_column_first(spark, tmp_path, out):
    input_dir = tmp_path / "reports"
    (input_dir / "nested").mkdir(parents=True)
    (input_dir / "nested" / "one.html").write_text(REPORT)
    # Synthetic bytes that are not valid UTF-8.
    (input_dir / "binary.html").write_bytes(b"\xff\xfe<table \x00")
    (input_dir / "notes.txt").write_text(REPORT)
    reports.report_folder_to_csv(spark, str(input_dir), output_dir=out)

    invalid_row, valid_row = sorted(read_output_csv(f"{out}/csv", delimiter="|"))
    assert len(invalid_row) == len(valid_row) == len(SUMMARY) + 1
    assert (invalid_row[0], invalid_row[-1]) == ("", "false")
    assert (valid_row[0], valid_row[7], valid_row[-1]) == (
        "SALES_sales1_10-11",
        "host|0",
        "true",
    )


def test_offload_export_leaves_missing_totals_blank(spark, data_folder, out):
    reports.report_cell_offload_export(
        spark,
        data_folder(host_files=[make_host_file("/a.html", REPORT)]),
        output_dir=out,
    )
    assert read_output_lines(f"{out}/lines") == ["SALES_sales1_10-11,,9,"]


def test_host_sizing_ignores_duplicate_reports(spark, data_folder):
    input_dir = data_folder(
        host_files=[make_host_file(f"/{name}.html", REPORT) for name in "abc"]
    )
    assert_same_rows(
        reports.report_host_sizing(spark, input_dir).collect(),
        [("host|0", 1, 1, 16, 20.575, 2100, 17584.5)],
    )


@pytest.mark.parametrize(
    "job",
    [reports.report_cells, reports.report_sections, reports.report_activity_stats],
)
def test_extraction_avoids_shuffle_and_splits_each_report_once(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert "Exchange" not in plan
    assert plan.count("split(file_text") == 1


def test_filtering_summaries_does_not_reparse_reports(spark, sample_dir):
    valid_df = summarize_reports(FleetTables(spark, sample_dir).files("*.html")).where(
        "parse_ok"
    )
    assert get_physical_plan(valid_df).count("split(file_text") == 1


def test_large_report_parses_in_linear_time(spark, data_folder):
    repeats = 100_000
    stat_row = "<tr><td>user calls</td><td>1</td><td>0.1</td><td>0.1</td></tr>\n"
    text = (
        REPORT.replace("<tr><td>bytes sent", stat_row * repeats + "<tr><td>bytes sent")
        + "<table >" * repeats
    )
    input_dir = data_folder(host_files=[make_host_file("/long.html", text)])
    assert (
        reports.report_sections(spark, input_dir).where("NOT is_read").count()
        == repeats + 1
    )
    assert (
        reports.report_activity_stats(spark, input_dir)
        .where("stat_name = 'user calls'")
        .count()
        == repeats
    )
    assert (
        reports.report_cells(spark, input_dir).where("cell_text = 'user calls'").count()
        == repeats
    )
    assert reports.report_folder_to_csv(spark, input_dir).first().parse_ok
