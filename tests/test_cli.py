"""Test the command-line interface."""

from datetime import datetime

import pytest

from fleetlens.cli import build_parser, main
from fleetlens.plans.registry import JOBS
from tests.data import make_host_file, read_rows, snapshot


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_help(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert "--output-dir" in capsys.readouterr().out


def test_options_are_converted_to_signature_types():
    command = "fleet_vcpu_collect data --as-of 2024-02-01T06:00 --days 1.5 --dbids 7 8"
    options = build_parser().parse_args(command.split())
    assert (options.as_of, options.days, options.dbids) == (
        datetime(2024, 2, 1, 6),
        1.5,
        [7, 8],
    )


def test_purge_audit_trails_requires_days_option(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["purge_audit_trails", "data"])
    assert "--days" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("job", "option"),
    [("snapshot_retention", "--as-of"), ("stay_history_merge", "--new-since")],
)
def test_timestamp_options_are_required(capsys, job, option):
    with pytest.raises(SystemExit, match="2"):
        main([job, "data"])
    assert option in capsys.readouterr().err.splitlines()[-1]


def test_report_with_custom_rules_is_printed_and_saved(
    spark, data_folder, tmp_path, out, capsys
):
    rules_path = tmp_path / "rules.csv"
    rules_path.write_text("rule_id,folder,pattern,days,action\n5,tmp,*.bin,3,delete\n")
    data_dir = data_folder(host_files=[make_host_file("/tmp/a.bin")])
    main(
        [
            "file_retention_counts",
            data_dir,
            "--rules",
            str(rules_path),
            "--as-of",
            "now",
            "--output-dir",
            out,
        ]
    )
    assert "files_before" in capsys.readouterr().out
    assert spark.read.parquet(f"{out}/table").collect() == [(5, 1, 0, 10)]


def test_purge_requests_are_read_from_parquet(spark, data_folder, tmp_path, out):
    data_dir = data_folder(
        db_snapshots=[snapshot(1), snapshot(2)],
        counters=[],
        io_counters=[],
        sql_stats=[],
    )
    requests_path = str(tmp_path / "requests")
    spark.createDataFrame(
        [(1, 1, 1)], "dbid bigint, low_snap bigint, high_snap bigint"
    ).write.parquet(requests_path)
    main(
        [
            "purge_snapshot_ranges",
            data_dir,
            "--requests",
            requests_path,
            "--output-dir",
            out,
            "--show",
            "0",
        ]
    )
    assert [
        row["snap_id"] for row in read_rows(f"{out}/survivors", "db_snapshots")
    ] == [2]
