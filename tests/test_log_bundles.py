"""Tests that standard tools can read log bundles after reruns, incremental runs and crashes. Files are synthetic."""

import gzip
import hashlib
import os
from codecs import BOM_UTF8
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from fleetlens import storage
from fleetlens.plans.hosts import (
    bundled_error_codes,
    capture_error_scan,
    monthly_log_bundles,
    search_log_bundles,
)
from fleetlens.sinks.gzip_files import _SEPARATOR, GzipFileStore
from fleetlens.sinks.keyed_table import KeyedTable
from fleetlens.sinks.mounted_files import move_mounted
from fleetlens.sources.tables import FleetTables
from fleetlens.stores.log_bundles import LogBundleStore
from tests.data import START, make_host_file, write_tables
from tests.plans import task_totals

LATER = START + timedelta(hours=1)
NEXT_MONTH = START + timedelta(days=5)


@pytest.fixture
def deliver(spark, tmp_path_factory, out):
    def run(*files: dict):
        folder = write_tables(tmp_path_factory.mktemp("files"), host_files=files)
        return monthly_log_bundles(spark, folder, output_dir=out)

    return run


def decompress_bundles(out: str) -> dict[str, bytes]:
    root = Path(out, "bundles")
    return {
        str(file.relative_to(root)): gzip.decompress(file.read_bytes())
        for file in Path(out).rglob("*.gz")
    }


def extract_original_files(spark, out: str) -> dict[str, bytes]:
    """Extract each file from its bundle at the indexed byte offset, verifying its checksum and line offset."""
    bundles, extracted = decompress_bundles(out), {}
    for row in LogBundleStore(spark, out).index.read().collect():
        bundle = bundles[row.bundle_path]
        content = extracted[Path(row.file_path).name] = bundle[
            row.bytes_before : row.bytes_before + row.byte_count
        ]
        assert row.content_sha256 == hashlib.sha256(content).hexdigest()
        assert row.lines_before == bundle[: row.bytes_before].count(b"\n")
    return extracted


def test_bundle_concatenates_files_in_order_into_single_gzip(spark, deliver, out):
    files = [
        make_host_file("/a.log", "last é", mtime=LATER),
        make_host_file("/b.log", "one\r\n\n"),
        make_host_file("/c.log", ""),
    ]
    files += [
        make_host_file("/d.log", "one\r\n\n"),
        make_host_file("/e.log"),
        make_host_file("/f.LOG", "no"),
        make_host_file("/g.cap", ""),
    ]
    files += [
        make_host_file("/h.lst", "\r", host_name="../é *"),
        make_host_file("/i.lst", "x", host_name="", mtime=NEXT_MONTH),
    ]
    index = deliver(*files)
    assert decompress_bundles(out) == {
        "host_name=host1/2024-01.log.gz": "one\r\n\none\r\n\nlast é\n".encode(),
        "host_name=host1/2024-01.cap.gz": b"",
        "host_name=..~2F~C3~A9+~2A/2024-01.lst.gz": b"\r\n",
        "host_name=/2024-02.lst.gz": b"x\n",
    }
    sizes_and_offsets = [row[4:8] for row in sorted(index.collect())]
    assert sizes_and_offsets[:4] == [
        (7, 1, 12, 4),
        (6, 2, 0, 0),
        (0, 0, 6, 2),
        (6, 2, 6, 2),
    ]
    assert extract_original_files(spark, out)["a.log"] == "last é".encode()
    assert spark.read.text(f"{out}/bundles/host_name=host1").count() == 5

    mtimes_before = {file: file.stat().st_mtime_ns for file in Path(out).rglob("*")}
    deliver(*files)
    assert {
        file: file.stat().st_mtime_ns for file in Path(out).rglob("*")
    } == mtimes_before


def test_incremental_runs_retain_deleted_files_and_update_changed_files(
    spark, deliver, out
):
    deliver(
        make_host_file("/a.log", "a"),
        make_host_file("/c.log", "c"),
        make_host_file("/d.lst", "d"),
        make_host_file("/e.cap", "e"),
    )
    mtime_before = (
        Path(out, "bundles/host_name=host1/2024-01.cap.gz").stat().st_mtime_ns
    )
    deliver(
        make_host_file("/b.log", "b\n"),
        make_host_file("/c.log", "C"),
        make_host_file("/d.lst", "d\nd", mtime=NEXT_MONTH),
    )
    assert extract_original_files(spark, out) == {
        "a.log": b"a",
        "b.log": b"b\n",
        "c.log": b"C",
        "d.lst": b"d\nd",
        "e.cap": b"e",
    }
    assert sorted(decompress_bundles(out).values()) == [
        b"",
        b"a\nb\nC\n",
        b"d\nd\n",
        b"e\n",
    ]
    assert (
        Path(out, "bundles/host_name=host1/2024-01.cap.gz").stat().st_mtime_ns
        == mtime_before
    )
    assert len(list(Path(out, "superseded").rglob("2024*.old"))) == 2


@pytest.mark.parametrize(
    "step",
    [(KeyedTable, "upsert"), (GzipFileStore, "_publish")],
    ids=["before", "after"],
)
def test_crash_before_or_after_commit_causes_no_data_loss_or_duplicates(
    spark, deliver, monkeypatch, out, step
):
    def simulate_crash(*_):
        raise InterruptedError

    deliver(make_host_file("/a.log", "a"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*step, simulate_crash)
        deliver(make_host_file("/b.log", "b"))
    assert list(decompress_bundles(out).values()) == [b"a\n"]
    deliver(make_host_file("/b.log", "b"))
    assert list(decompress_bundles(out).values()) == [
        b"a\nb\n"
    ] and extract_original_files(spark, out) == {"a.log": b"a", "b.log": b"b"}


def test_corrupt_bundle_raises_on_update_and_read(spark, deliver, out):
    deliver(make_host_file("/a.log", "a"))
    bundle = Path(out, "bundles/host_name=host1/2024-01.log.gz")
    bundle.write_bytes(b"")
    with pytest.raises(PySparkException, match="/a.log is not whole"):
        deliver(make_host_file("/b.log", "b"))
    assert bundle.read_bytes() == b""
    with pytest.raises(Exception, match="/a.log is not whole"):
        search_log_bundles(spark, out, pattern="a").collect()


def test_purged_logs_remain_queryable_in_bundles(spark, deliver, tmp_path, out):
    initial_files = [
        make_host_file("/a.cap", "fine\r\nORA-1 ORA-1 TNS-2"),
        make_host_file("/empty.cap", ""),
    ]
    deliver(*initial_files, make_host_file("/other.log", "ORA-1", host_name="host2"))
    second_batch_dir = write_tables(
        tmp_path / "later",
        host_files=[make_host_file("/b.cap", "ORA-1\nORA-1\n", mtime=LATER)],
    )
    assert sorted(
        bundled_error_codes(spark, second_batch_dir, output_dir=out).collect()
    ) == [
        ("host1", "cap", "2024-01", "ORA-1", 3, 2, "/a.cap", 2, 2),
        ("host1", "cap", "2024-01", "TNS-2", 1, 1, "/a.cap", 2, 2),
        ("host2", "log", "2024-01", "ORA-1", 1, 1, "/other.log", 1, 1),
    ]

    # Corrupt host2's bundle to verify that neither query below reads it.
    Path(out, "bundles/host_name=host2/2024-01.log.gz").write_bytes(b"spoiled")
    error_counts = capture_error_scan(spark, out).select("file_path", "error_lines")
    assert sorted(error_counts.collect()) == [
        ("/a.cap", 1),
        ("/b.cap", 2),
        ("/empty.cap", 0),
    ]
    matches = search_log_bundles(
        spark, out, pattern="ORA-1$", host_names=["host1"], months=["2024-01"]
    )
    match_locations = matches.select("file_path", "line_no", "bundle_line_no")
    assert sorted(match_locations.collect()) == [("/b.cap", 1, 3), ("/b.cap", 2, 4)]


def test_large_empty_and_binary_files_round_trip_on_remote_storage(
    spark, tmp_path, in_a_store, settings, out
):
    settings({"spark.sql.files.maxPartitionBytes": "64k"})
    random_bytes = Random(0).randbytes(100_000).replace(b"\n", b" ")
    contents = {
        "large.log": BOM_UTF8
        + b"".join(b"line %d\r\n" % i for i in range(50_000))
        + b"open",
        "empty.log": b"",
        "binary.log": random_bytes + _SEPARATOR + random_bytes[::-1],
    }
    (host_dir := tmp_path / "hosts" / ("long" * 50)).mkdir(parents=True)
    for name, content in contents.items():
        (host_dir / name).write_bytes(content)
        os.utime(host_dir / name, (0, 0))
    monthly_log_bundles(spark, in_a_store(host_dir.parent), output_dir=in_a_store(out))
    assert (
        extract_original_files(spark, out) == contents
        and len(decompress_bundles(out)) == 1
    )
    assert {file.name: file.read_bytes() for file in host_dir.iterdir()} == contents

    restored = dict.fromkeys(contents, b"")
    for chunk in (
        FleetTables(spark, in_a_store(out))
        .pieces("*.log")
        .orderBy("bytes_before")
        .collect()
    ):
        prefix = restored[name := Path(chunk.file_path).name]
        assert (chunk.bytes_before, chunk.lines_before) == (
            len(prefix),
            prefix.count(b"\n"),
        )
        restored[name] += chunk.content
    assert restored == contents


def test_bundling_avoids_per_bundle_tasks_and_hadoop_calls(
    spark, deliver, monkeypatch, out
):
    locate_calls = []
    original_locate = storage._locate
    monkeypatch.setattr(
        storage,
        "_locate",
        lambda session, path: locate_calls.append(path)
        or original_locate(session, path),
    )
    with task_totals(spark) as metrics:
        deliver(
            *[
                make_host_file(f"/{i}.log", str(i), host_name=f"host{i}")
                for i in range(400)
            ]
        )
    assert metrics["tasks"] < 200 and len(locate_calls) < 200
    assert extract_original_files(spark, out) == {
        f"{i}.log": b"%d" % i for i in range(400)
    }
    assert len(decompress_bundles(out)) == 400


def test_small_and_large_bundles_written_via_hadoop_can_be_updated_via_mount(
    spark, deliver, tmp_path, in_a_store, monkeypatch, out
):
    monkeypatch.setattr("fleetlens.sinks.mounted_files._LARGE_BYTES", 500)
    large_text = Random(0).randbytes(1000).hex()
    first_batch_dir = write_tables(
        tmp_path / "first",
        host_files=[
            make_host_file("/a.log", large_text),
            make_host_file("/c.cap", "c"),
        ],
    )
    monthly_log_bundles(spark, first_batch_dir, output_dir=in_a_store(out))
    deliver(make_host_file("/b.log", "b"), make_host_file("/d.cap", "d"))
    assert extract_original_files(spark, out) == {
        "a.log": large_text.encode(),
        "b.log": b"b",
        "c.cap": b"c",
        "d.cap": b"d",
    }
    assert {row.value for row in spark.read.text(f"{out}/bundles").collect()} == {
        large_text,
        "b",
        "c",
        "d",
    }


def test_next_run_recovers_from_crash_between_file_moves(
    spark, deliver, monkeypatch, out
):
    def move_then_crash(source: str, target: str):
        move_mounted(source, target)
        raise InterruptedError

    deliver(make_host_file("/a.log", "a"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("fleetlens.sinks.gzip_files.move_mounted", move_then_crash)
        deliver(make_host_file("/b.log", "b"))
    deliver(make_host_file("/b.log", "b"))
    assert list(decompress_bundles(out).values()) == [b"a\nb\n"]
    assert [
        gzip.decompress(file.read_bytes())
        for file in Path(out, "superseded").rglob("*.old")
    ] == [b"a\n"]


def test_search_avoids_per_bundle_tasks(spark, data_folder, out):
    files = [
        make_host_file(f"/{i}.log", f"ORA-{i}", host_name=f"host{i}")
        for i in range(400)
    ]
    with task_totals(spark) as metrics:
        rows = bundled_error_codes(
            spark, data_folder(host_files=files), output_dir=out
        ).collect()
    assert metrics["tasks"] < 200
    assert sorted(rows) == sorted(
        (f"host{i}", "log", "2024-01", f"ORA-{i}", 1, 1, f"/{i}.log", 1, 1)
        for i in range(400)
    )
