"""Tests that chunked reads of large files match reads from a one-row-per-file table. All file contents are synthetic."""

from collections import defaultdict
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import hosts
from fleetlens.sources.files import read_folder
from fleetlens.sources.pieces import read_file_chunks
from fleetlens.stores.listener_archive import ListenerArchive
from tests.data import read_rows


@pytest.fixture(scope="module")
def long_files(spark, sample_dir, tmp_path_factory) -> tuple[str, str]:
    """Concatenate the sample files by type and return directories holding them as raw files and as a table."""
    files_dir = tmp_path_factory.mktemp("files")
    table_dir = tmp_path_factory.mktemp("table")
    path_markers = {
        "all.cap": ".cap",
        "all.lst": ".lst",
        "listener_20240101.log": "/listener_",
    }
    path_markers |= {
        f"{prefix}_all.csv": f"/{prefix}_"
        for prefix in ("dstat", "nfsiostats", "rw_stats")
    }
    files = read_rows(sample_dir, "host_files")
    for name, marker in path_markers.items():
        texts = [
            file["file_text"] or "" for file in files if marker in file["file_path"]
        ]
        (files_dir / name).write_bytes(("\n" * 3000 + "".join(texts)).encode())
    read_folder(spark, str(files_dir)).write.parquet(
        str(table_dir / "host_files.parquet")
    )
    return str(files_dir), str(table_dir)


def test_chunks_reassemble_to_original_file_bytes(
    spark, tmp_path, in_a_store, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "2k"})
    rng = Random(1)
    fragments = [
        b"\n",
        b"\r\n",
        b"\r",
        b"\n\n",
        b"\xff",
        "é😀".encode(),
        b"word " * 9,
        b"\0",
    ]
    body = b"".join(rng.choices(fragments, k=500))
    contents = {
        "a b%20[1].log": body + b"\n",
        "b.log": body + b"open\r",
        "small.log": b"\xef\xbb\xbfx\r",
    }
    contents |= {
        "marked.log": b"\xef\xbb\xbf" + body + b"\n",
        "line.log": b"\xef\xbb\xbf" + b"x" * 5000 + b"\ny",
    }
    for name, content in (contents | {"other.txt": body}).items():
        (tmp_path / name).write_bytes(content)

    chunks_df = read_file_chunks(spark, in_a_store(tmp_path), "*.log", "*.cap")
    reassembled = defaultdict(bytes)
    rows = sorted(
        chunks_df.withColumn("task", F.spark_partition_id()).collect(),
        key=lambda row: row.bytes_before,
    )
    for row in rows:
        preceding_bytes = reassembled[name := Path(row.file_path).name]
        assert (row.bytes_before, row.lines_before) == (
            len(preceding_bytes),
            preceding_bytes.count(b"\n"),
        )
        assert row.is_whole == (name == "small.log")
        reassembled[name] += row.content
    assert reassembled == contents
    assert len({row.task for row in rows if row.file_path.endswith("/b.log")}) > 1


def test_archive_appends_only_new_lines_when_large_log_grows(
    spark, tmp_path, settings, out
):
    log_path = tmp_path / "logs" / "listener_20240101.log"
    log_path.parent.mkdir()
    for line_count, split_size in ((700, "4k"), (1000, "3k")):
        settings({"spark.sql.files.maxPartitionBytes": split_size})
        log_path.write_text(
            "".join(f"line {line_no}\n" for line_no in range(1, line_count + 1))
        )
        hosts.listener_log_archive(spark, str(log_path.parent), output_dir=out)
    lines_df = (
        ListenerArchive(spark, out).lines().select("line_no", "line", "delivery_no")
    )
    assert sorted(lines_df.collect()) == [
        (line_no, f"line {line_no}", 1 + (line_no > 700)) for line_no in range(1, 1001)
    ]
