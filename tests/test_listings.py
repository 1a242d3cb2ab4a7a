"""Tests for on-disk directory listings and the retention plans built from them."""

import os
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow.fs import LocalFileSystem

from fleetlens.operators.retention import FileRule
from fleetlens.plans.retention import file_retention_plan
from fleetlens.sources.files import read_folder
from fleetlens.sources.listings import list_folder

MODIFIED_TIME = datetime(2024, 1, 1, 12, 30, 15)
VISIBLE_FILES = ["alpha/trace/a b%20.trc", "alpha/trace/deep/down/é.trc", "top.trc"]
HIDDEN_FILES = [
    "alpha/trace/.hidden.trc",
    "alpha/trace/_first.trc",
    "beta/.cache/trace/b.trc",
]
EMPTY_FILES = ["beta/trace/empty.trc"]


@pytest.fixture
def hosts(tmp_path) -> Path:
    for name in VISIBLE_FILES + HIDDEN_FILES + EMPTY_FILES:
        file = tmp_path / "hosts" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("" if name in EMPTY_FILES else "text")
        os.utime(file, (0, MODIFIED_TIME.replace(tzinfo=UTC).timestamp()))
    return tmp_path / "hosts"


def test_listing_includes_spark_readable_empty_and_hidden_files(spark, hosts):
    readable = set(read_folder(spark, str(hosts)).drop("file_text").collect())
    (hosts / "alpha" / "loop").symlink_to(hosts)
    listing = list_folder(spark, str(hosts)).collect()
    assert sorted(row.file_path for row in listing) == sorted(
        f"file:{hosts}/{name}" for name in VISIBLE_FILES + HIDDEN_FILES + EMPTY_FILES
    )
    assert len(readable) == len(VISIBLE_FILES) and readable < set(listing)
    assert (f"file:{hosts}/beta/trace/empty.trc", "beta", MODIFIED_TIME, 0) in listing


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert list_folder(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileNotFoundError):
        list_folder(spark, str(tmp_path / "missing"))


@pytest.mark.parametrize("is_mounted", [True, False])
def test_retention_covers_empty_and_hidden_files_on_any_storage(
    spark, hosts, in_a_store, monkeypatch, out, is_mounted
):
    monkeypatch.setattr("fleetlens.sources.listings._ENTRIES_PER_BATCH", 3)
    folder = f"file:{hosts}" if is_mounted else in_a_store(hosts)
    rules = [
        FileRule(rule_id=1, folder="trace", pattern="*.trc", days=7, action="delete")
    ]
    plan = file_retention_plan(
        spark, folder, rules=rules, as_of=datetime(2024, 1, 31), output_dir=out
    )
    paths_to_delete = {
        row.file_path for row in plan.where("planned_action = 'delete'").collect()
    }
    assert paths_to_delete == {
        f"{folder}/{name}" for name in VISIBLE_FILES[:1] + HIDDEN_FILES + EMPTY_FILES
    }


def test_remote_storage_listing_matches_mounted_listing(spark, hosts, in_a_store):
    mounted_listing, remote_listing = (
        sorted(list_folder(spark, folder).collect())
        for folder in (str(hosts), in_a_store(hosts))
    )
    assert [row[1:] for row in remote_listing] == [row[1:] for row in mounted_listing]


def test_arrow_listing_on_executors_matches_hadoop_listing(
    spark, hosts, in_a_store, monkeypatch
):
    hadoop_listing = sorted(list_folder(spark, in_a_store(hosts)).collect())
    arrow_fs_stub = SimpleNamespace(
        from_uri={in_a_store(hosts): (LocalFileSystem(), str(hosts))}.get
    )
    monkeypatch.setattr("fleetlens.sources.listings.FileSystem", arrow_fs_stub)
    monkeypatch.delattr("fleetlens.sources.listings.files_below")
    assert sorted(list_folder(spark, in_a_store(hosts)).collect()) == hadoop_listing
