"""Tests for CSV metric exports with header rows. All file contents are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from fleetlens.operators.headed_csv import split_csv_fields
from fleetlens.plans import hosts
from fleetlens.plans.definitions import definition
from fleetlens.sinks.layers import LayeredFolder
from fleetlens.stores.metric_exports import MetricExportStore
from tests.compare import assert_matches_sql, assert_same_rows
from tests.data import make_host_file, write_tables

HEADER = 'at, "rate, kB" ,note,at,none'
EXPORT = f"""\r
{HEADER}\r
2024-03-10 02:30:00,.5,"say ""hi"", twice",ignored,NA

{HEADER}
NA,"-12"
,"NA", 7 ,,,surplus
"""


def test_split_csv_fields_splits_outside_quotes_then_trims_and_unquotes(spark):
    cases = {
        ",a,": ["", "a", ""],
        ' " a " ,"",""""': [" a ", "", '"'],
        'a"b,c"d,\te': ['a"b,c"d', "\te"],
        'x,"open, end': ["x", '"open, end'],
        '"': ['"'],
        '""' * 100_000: ['"' * 99_999],
    }
    lines_df = spark.createDataFrame([(line,) for line in cases], "line string")
    assert dict(lines_df.select("line", split_csv_fields("line")).collect()) == cases


def test_ingest_reports_ragged_records_and_builds_typed_table(spark, data_folder, out):
    mixed_type_csv = "at,rate\n2024-02-30 00:00:00,1e3\n2024-01-01 00:00:00,1"
    other_files = [
        make_host_file("/rw_stats_b.csv", mixed_type_csv),
        make_host_file("/rw_stats_c.csv"),
        make_host_file("/rw_stats_d.csv", "\n"),
    ]
    input_dir = data_folder(
        host_files=[make_host_file("/rw_stats_a.csv", EXPORT), *other_files]
    )
    values_df = hosts.metric_exports_ingest(spark, input_dir, output_dir=out)
    assert (
        assert_matches_sql(values_df, input_dir, definition("metric_exports_ingest"))
        == 16
    )
    assert {
        row.column_type
        for row in values_df.where("file_path = '/rw_stats_b.csv'").collect()
    } == {"text"}
    ragged_df = spark.read.parquet(f"{out}/ragged").select(
        "file_path", "line_no", "field_count", "header_fields"
    )
    assert sorted(ragged_df.collect()) == [
        ("/rw_stats_a.csv", 6, 2, 5),
        ("/rw_stats_a.csv", 7, 6, 5),
    ]

    table_df = hosts.metric_export_table(
        spark, out, columns=["note", "rate, kB", "at", "none"], patterns=["*_a.csv"]
    )
    assert [dtype for _, dtype in table_df.dtypes[2:]] == [
        "string",
        "double",
        "timestamp_ntz",
        "string",
    ]
    assert [row[1:] for row in sorted(table_df.collect())] == [
        (3, 'say "hi", twice', 0.5, datetime(2024, 3, 10, 2, 30), None),
        (6, None, -12.0, None, None),
        (7, "7", None, None, None),
    ]
    assert hosts.metric_export_table(spark, out, columns=["at"]).dtypes[-1] == (
        "at",
        "string",
    )
    with pytest.raises(ValueError, match="Rate"):
        hosts.metric_export_table(spark, out, columns=["Rate"])


def test_ingest_is_idempotent_and_replaces_values_of_changed_files(
    spark, tmp_path_factory, monkeypatch, out
):
    def ingest_files(**contents: str) -> list[tuple]:
        files = [
            make_host_file(f"/{name}.txt", text) for name, text in contents.items()
        ]
        input_dir = write_tables(tmp_path_factory.mktemp("files"), host_files=files)
        values_df = hosts.metric_exports_ingest(
            spark, input_dir, patterns=["*.txt"], output_dir=out
        )
        return sorted(
            values_df.select(
                "file_path", "line_no", "number_value", "text_value"
            ).collect()
        )

    def fail_commit(*_):
        raise InterruptedError

    assert (
        ingest_files(a="x\n1\n2", b="x\n3") == ingest_files(a="x\n1\n2")
        and len(list(Path(out, "loads").iterdir())) == 1
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(LayeredFolder, "commit", fail_commit)
        ingest_files(a="x\nlow")
    assert ingest_files(a="x\nlow") == [
        ("/a.txt", 2, None, "low"),
        ("/b.txt", 2, 3.0, None),
    ]
    assert len(MetricExportStore(spark, out).superseded()) == 1


def test_nfs_export_summary_is_independent_of_column_order(spark, tmp_path):
    samples = [
        ("read", 10, 80, 8, 1),
        ("write", 5, 9, 16, 3),
        ("read", 20, 90, 4, "NA"),
        ("write", "?", 9, 2, 5),
    ]
    samples += [("other", 1, 1, 1, 1), ("read", 1, 70, 1, 4)]
    rows = [("type", "op_s", "kB_s", "kB_op", "avg_exe_ms"), *samples]

    def write_export(name: str, row_format: str) -> str:
        text = "\n".join(row_format.format(*row) for row in rows)
        return write_tables(
            tmp_path / name, host_files=[make_host_file("/nfsiostats_1.csv", text)]
        )

    expected = hosts.nfs_io_summary(
        spark, write_export("usual", "{},{},{},{},{}")
    ).collect()
    assert len(expected) == 4
    reordered_dir = write_export("other", '{4},"/a,b", {3},"{0}",{2},{1}')
    assert_same_rows(hosts.nfs_export_summary(spark, reordered_dir).collect(), expected)
