"""Builders for small synthetic inputs, and readers for job output."""

import csv
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.sources.schemas import BUCKET, SCHEMAS

START = datetime(2024, 1, 30, 1)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table. Columns missing from a row are null."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read one table from a data directory as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


@contextmanager
def only_bucket_of(dbid: int, folder: str) -> Iterator[None]:
    """Fail if the block reads or writes any bucket of the stored tables other than the one containing ``dbid``."""
    files = list(Path(folder).rglob(f"{BUCKET}=*/*.parquet"))
    (target_bucket,) = {
        file.parent.name
        for file in files
        if dbid in pq.ParquetFile(file).read()["dbid"].to_pylist()
    }
    other_bucket_files = {
        file: file.read_bytes() for file in files if file.parent.name != target_bucket
    }
    assert other_bucket_files

    def overwrite_preserving_timestamps(file: Path, content: bytes) -> None:
        original_stat = file.stat()
        file.write_bytes(content)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    # Zero out these files while the block runs so that any read fails. Their sizes and timestamps stay the same.
    for file, content in other_bucket_files.items():
        overwrite_preserving_timestamps(file, bytes(len(content)))
    yield
    assert {
        file
        for file in Path(folder).rglob(f"{BUCKET}=*/*.parquet")
        if file.parent.name != target_bucket
    } == set(other_bucket_files)
    for file, content in other_bucket_files.items():
        overwrite_preserving_timestamps(file, content)


def read_output_lines(folder: str) -> list[str]:
    """Read the lines of a directory's part files, in file name order."""
    text = "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))
    )
    return text.split("\n")[:-1]


def read_output_csv(folder: str, delimiter: str = ",") -> list[list[str]]:
    """Parse a directory's part files with the standard CSV reader."""
    records = []
    for part in sorted(Path(folder).glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            records += csv.reader(file, delimiter=delimiter)
    return records


def snapshot(snap_id: int, **changes) -> dict:
    """Build a valid one-hour snapshot row that ends ``snap_id`` hours after ``START``."""
    end_time = START + timedelta(hours=snap_id)
    return {
        "dbid": 1,
        "instance_number": 1,
        "snap_id": snap_id,
        "startup_time": START,
        "begin_interval_time": end_time - timedelta(hours=1),
        "end_interval_time": end_time,
        "error_count": 0,
        "snap_status": 0,
        "export_id": 1,
        "received_at": end_time,
    } | changes


def make_instance_run(**changes) -> dict:
    """Build the ``db_instances`` row for the instance run that :func:`snapshot` belongs to."""
    names = {"db_name": "SALES", "instance_name": "SALES", "host_name": "host1"}
    return {"dbid": 1, "instance_number": 1, "startup_time": START} | names | changes


def make_counter(
    snap_id: int, group: str, name: str, value: int | None, **changes
) -> dict:
    """Build a ``counters`` row for one statistic at a snapshot of the default instance run."""
    statistic = {"stat_group": group, "stat_name": name, "stat_value": value}
    return {"dbid": 1, "instance_number": 1, "snap_id": snap_id} | statistic | changes


def make_cpu_counters(
    snap_id: int, foreground_secs: int, background_secs: int = 0, **changes
) -> list[dict]:
    """Build the foreground and background CPU counter rows for a snapshot from values in seconds."""
    return [
        make_counter(
            snap_id, "time_model", "DB CPU", foreground_secs * 10**6, **changes
        ),
        make_counter(
            snap_id,
            "time_model",
            "background cpu time",
            background_secs * 10**6,
            **changes,
        ),
    ]


def make_host_file(path: str, text: str | None = None, **changes) -> dict:
    """Build a ``host_files`` row."""
    return {
        "file_path": path,
        "host_name": "host1",
        "mtime": START,
        "size_bytes": 10,
        "file_text": text,
    } | changes
