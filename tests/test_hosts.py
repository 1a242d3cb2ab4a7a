"""Tests for jobs that process captures, spools, sampler files and logs. All file contents are synthetic."""

import gzip
from datetime import datetime
from pathlib import Path

import pytest

from fleetlens.plans import hosts
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sources.files import read_metrics_csv
from fleetlens.sources.tables import FleetTables
from fleetlens.stores.listener_archive import ListenerArchive
from tests.compare import assert_same_rows
from tests.data import make_host_file, write_tables, read_output_csv
from tests.plans import get_physical_plan


def test_capture_supports_custom_marker_and_schema_and_quarantines_bad_records(
    spark, data_folder, out
):
    capture = "SQL> exit\n>> ##a##b,.5,-.25\n##,1,2\n##c,x,1\n##d,1"
    folder = data_folder(host_files=[make_host_file("/run.cap", capture)])
    schema = "name string NOT NULL, low double, high double"
    records = hosts.capture_to_csv(
        spark, folder, marker="##", record_schema=schema, output_dir=out
    )

    assert records.where("parse_ok").collect() == [
        ("/run.cap", 2, True, "a##b", 0.5, -0.25)
    ]
    assert read_output_csv(f"{out}/csv") == [["a##b", "0.5", "-0.25"]]
    assert_same_rows(
        spark.read.parquet(f"{out}/rejected").collect(),
        [
            ("/run.cap", 3, "##,1,2", "name is missing"),
            ("/run.cap", 4, "##c,x,1", "low is unreadable"),
            ("/run.cap", 5, "##d,1", "expected 3 fields"),
        ],
    )


def test_record_schema_with_unsupported_type_raises(spark, sample_dir):
    with pytest.raises(ValueError, match="unsupported type"):
        hosts.capture_to_csv(spark, sample_dir, record_schema="tags array<string>")


def test_spool_cleanup_preserves_order_and_is_idempotent(spark, data_folder, out):
    spool = "z\n\ninstance_name\n \nselect 'x'\na\r\nz"
    hosts.spool_cleanup(
        spark,
        data_folder(host_files=[make_host_file("/raw.lst", spool)]),
        output_dir=out,
    )
    lines = [
        row.line
        for row in spark.read.parquet(f"{out}/table")
        .orderBy("file_path", "line_no")
        .collect()
    ]
    assert lines == ["z", " ", "a", "z"]

    second_pass = hosts.spool_cleanup(
        spark, data_folder(host_files=[make_host_file("/clean.lst", "\n".join(lines))])
    )
    assert second_pass.where("file_path = '/clean.lst'").count() == len(lines)


def test_spool_lines_inherit_source_from_preceding_banner(spark, data_folder):
    spool = "lost\n------ A ------\none\n-----\n------ +ASM ------\nskipped\n------ B ------\n------ C ------\ntwo"
    lines = hosts.fleet_spool_union(
        spark, data_folder(host_files=[make_host_file("/all.lst", spool)])
    )
    assert_same_rows(
        lines.select("line_no", "source_name", "line").collect(),
        [(3, "A", "one"), (9, "C", "two")],
    )


def test_ingest_deduplicates_and_partitions_by_sample_day(spark, data_folder, out):
    late_line = "2024-01-05 23:55:00,NA" + ",1" * 9
    on_time_line = "2024-01-06 00:00:00" + ",2" * 10
    folder = data_folder(
        host_files=[
            make_host_file(
                "/dstat_20240106.csv", f"{late_line}\nwarning\n\n{late_line}"
            )
        ]
    )
    assert hosts.host_metrics_ingest(spark, folder, output_dir=out).count() == 1

    data_folder(
        host_files=[
            make_host_file("/dstat_20240107.csv", f"{late_line}\n{on_time_line}")
        ]
    )
    samples = hosts.host_metrics_ingest(spark, folder, output_dir=out)
    assert_same_rows(
        samples.select("cpu_usr", "cpu_sys").collect(), [(None, 1.0), (2.0, 2.0)]
    )
    partitions = sorted(path.name for path in Path(out, "table").glob("sample_day=*"))
    assert partitions == ["sample_day=2024-01-05", "sample_day=2024-01-06"]
    assert spark.read.parquet(f"{out}/rejected").collect() == [
        ("/dstat_20240106.csv", 2, "warning")
    ]


def test_unpaired_nfs_samples_are_dropped(spark, data_folder):
    csv_text = (
        "type,op_s,kB_s,kB_op,avg_exe_ms\nread,10,0,8,1\nread,20,0,4,NA\nwrite,5,0,16,3"
    )
    folder = data_folder(host_files=[make_host_file("/nfsiostats_1.csv", csv_text)])
    assert hosts.nfs_total_throughput(spark, folder).collect() == [
        ("/nfsiostats_1.csv", 1, 80, 80, 160)
    ]


@pytest.mark.parametrize(("part_bytes", "part_count"), [(2**20, 1), (250, 3)])
def test_archives_store_all_lines_in_order_in_size_bounded_parts(
    spark, data_folder, out, part_bytes, part_count
):
    text_by_day = {
        day: f"day {day}\r\n\nday {day}\nopen end" for day in range(31, 0, -1)
    }
    logs = [
        make_host_file(f"/{99 - day}/listener_202401{day:02}.log", text)
        for day, text in text_by_day.items()
    ]
    logs += [
        make_host_file("/listener_20240201.log", "\n"),
        make_host_file("/listener_20240301.log"),
    ]
    folder = data_folder(host_files=logs)
    for _ in range(2):
        manifest = hosts.listener_log_archive(
            spark, folder, part_bytes=part_bytes, output_dir=out
        )

    def read_parts(month: str) -> list[bytes]:
        return [
            part.read_bytes()
            for part in sorted(
                Path(out, "archives", "host_name=host1").glob(f"*_{month}.*.gz")
            )
        ]

    assert len(read_parts("2024-01")) == part_count
    expected = "".join(
        f"day {day}\n\nday {day}\nopen end\n" for day in sorted(text_by_day)
    )
    assert gzip.decompress(b"".join(read_parts("2024-01"))).decode() == expected
    assert gzip.decompress(b"".join(read_parts("2024-02"))) == b"\n"
    assert {row.log_month: row.line_count for row in manifest.collect()} == {
        "2024-01": 124,
        "2024-02": 1,
        "2024-03": 0,
    }


def test_archives_retain_logs_removed_from_source(spark, tmp_path, out):
    for days in (["1130", "1201", "1231"], ["1231", "1001"], ["1001", "1002"]):
        logs = [make_host_file(f"/listener_2023{day}.log", day) for day in days]
        hosts.listener_log_archive(
            spark, write_tables(tmp_path / days[0], host_files=logs), output_dir=out
        )
    lines = [row.value for row in spark.read.text(f"{out}/archives").collect()]
    assert sorted(lines) == ["1001", "1002", "1130", "1201", "1231"]


def read_archived_text(output_dir: str) -> str:
    return gzip.decompress(
        b"".join(part.read_bytes() for part in sorted(Path(output_dir).rglob("*.gz")))
    ).decode()


def test_incremental_runs_build_monthly_archive_in_date_order(spark, tmp_path, out):
    for run_no, (day, text) in enumerate(
        [(1, "a"), (3, "c"), (2, "b\n"), (2, "b\n"), (1, "a\ngrown"), (1, "a")]
    ):
        logs = [make_host_file(f"/listener_2024010{day}.log", text)]
        folder = write_tables(tmp_path / str(run_no), host_files=logs)
        manifest = hosts.listener_log_archive(spark, folder, output_dir=out)
    assert read_archived_text(out) == "a\ngrown\nb\nc\n"
    assert manifest.collect() == [("host1", "2024-01", 3, 4, 8, "a", "c")]
    lines = ListenerArchive(spark, out).lines()
    assert sorted(lines.select("line_no", "line").collect()) == list(
        enumerate(["a", "grown", "b", "c"], 1)
    )
    assert get_physical_plan(lines).count("FileScan text") == 1


def test_appended_lines_are_not_reordered_or_duplicated_after_crash(
    spark, tmp_path, monkeypatch, out
):
    def append_logs(batch_name: str, text_by_day: dict[int, str]):
        logs = [
            make_host_file(f"/listener_2024010{day}.log", text)
            for day, text in text_by_day.items()
        ]
        delivery = FleetTables(
            spark, write_tables(tmp_path / batch_name, host_files=logs)
        )["host_files"]
        return hosts.append_listener_logs(spark, out, delivery=delivery)

    def simulate_crash(*_):
        raise InterruptedError

    assert append_logs("none", {}).isEmpty()
    append_logs("first", {2: "b\r\n\nb"})
    initial_parts = set(Path(out).rglob("*.gz"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", simulate_crash)
        append_logs("stopped", {3: "c"})
    lines = append_logs("second", {3: "c", 1: "late", 2: "changed since"}).select(
        "line_no", "line", "delivery_no"
    )
    assert_same_rows(
        lines.collect(),
        [(1, "b", 1), (2, "", 1), (3, "b", 1), (4, "late", 2), (5, "c", 2)],
    )
    assert read_archived_text(out) == "b\n\nb\nlate\nc\n"
    assert initial_parts < set(Path(out).rglob("*.gz"))
    removable = {
        row.file_path for row in spark.read.parquet(f"{out}/removable").collect()
    }
    assert removable == {"/listener_20240101.log", "/listener_20240103.log"}


def test_client_inventory_ignores_malformed_lines(spark, data_folder, out):
    def make_line(timestamp: str, return_code: str = "0") -> str:
        return f"{timestamp} * (SERVICE=sales) * (ADDRESS=10.0.0.1) * establish * {return_code}"

    lines = [make_line("02-JAN-2024 13:05:09")] * 2 + [
        make_line("31-DEC-2023 23:59:59", "12514"),
        "",
    ]
    lines += [
        make_line("02-Jan-2024 13:05:09"),
        make_line("30-FEB-2024 00:00:00"),
        make_line("02-JAN-2024 13:05:09", "0 "),
    ]
    folder = data_folder(
        host_files=[make_host_file("/listener_20240102.log", "\r\n".join(lines))]
    )
    first_and_last_seen = datetime(2023, 12, 31, 23, 59, 59), datetime(
        2024, 1, 2, 13, 5, 9
    )
    inventory = hosts.listener_client_inventory(spark, folder, output_dir=out)
    assert inventory.collect() == [
        ("host1", "sales", "10.0.0.1", 3, 1, 2, *first_and_last_seen)
    ]
    assert sorted(
        row.line_no for row in spark.read.parquet(f"{out}/connections").collect()
    ) == [1, 2, 3]


@pytest.mark.parametrize(
    "job", [hosts.nfs_io_summary, hosts.nfs_total_throughput, hosts.capture_error_scan]
)
def test_per_file_jobs_avoid_shuffle_and_split_each_file_once(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize("schema", [None, "instance string, rate double"])
def test_reads_well_formed_metrics_csv(spark, tmp_path, schema):
    (tmp_path / "rates.csv").write_text("instance,rate\nA,1.5\nB,NA\n")
    assert read_metrics_csv(spark, str(tmp_path), schema).collect() == [
        ("A", 1.5),
        ("B", None),
    ]


def test_host_name_is_derived_from_directory_path(spark, tmp_path):
    for path in ("all hosts/db 1/captures/a.cap", "all hosts/b.cap"):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("ORA-00001")
    runs = hosts.capture_error_scan(spark, f"{tmp_path}/all hosts/")
    assert_same_rows(
        runs.select("host_name", "failed").collect(),
        [("db 1", True), ("all hosts", True)],
    )


def test_large_file_is_processed_in_linear_time(spark, data_folder):
    repeats = 100_000
    folder = data_folder(
        host_files=[
            make_host_file("/all.lst", "------ DB ------\nline\n" * repeats),
            make_host_file(
                "/nfsiostats_1.csv", "read,1,1,1,1\nwrite,1,1,1,1\n" * repeats
            ),
        ]
    )
    assert hosts.fleet_spool_union(spark, folder).count() == repeats
    assert {
        row.value_count for row in hosts.nfs_io_summary(spark, folder).collect()
    } == {repeats}
