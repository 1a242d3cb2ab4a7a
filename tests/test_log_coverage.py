"""Tests for backup coverage of archived logs."""

from datetime import timedelta
from random import Random

from fleetlens.plans.backups import archivelog_backup_coverage
from fleetlens.primitives.intervals import with_covering_ranges
from tests.compare import assert_same_rows
from tests.data import START, read_output_csv

HOUR = timedelta(hours=1)


def test_covering_ranges_match_brute_force_across_int64_range(spark):
    rng = Random(4)
    numbers = [
        *range(-20, 40),
        *[sign * 2**62 + offset for sign in (-1, 1) for offset in (-1, 0)],
        -(2**63),
        2**63 - 1,
    ]
    ranges = [
        (rng.randrange(2), *rng.choices(numbers, k=2), rng.randrange(1000))
        for _ in range(300)
    ]
    ranges += [(0, -(2**63), 2**63 - 1, 500), (1, 0, 2**63 - 1, 400), (2, 5, 5, 7)]
    points = [(key, number) for key in range(4) for number in numbers]
    result_df = with_covering_ranges(
        spark.createDataFrame(points, "key int, at long"),
        spark.createDataFrame(ranges, "key int, lowest long, highest long, value int"),
        ["key"],
        "at",
        "lowest",
        "highest",
        least_of="value",
    )
    values_by_point = {
        (key, pos): [
            row[3] for row in ranges if row[0] == key and row[1] <= pos <= row[2]
        ]
        for key, pos in points
    }
    expected = [
        (*point, len(values), min(values, default=None))
        for point, values in values_by_point.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_only_completed_pieces_from_same_incarnation_cover_log(spark, data_folder, out):
    thread = {"log_thread": 1, "resetlogs_time": START}
    base_log = {"dbid": 1, "file_kind": "archived_log", "applied": "YES"} | thread
    logs = [
        base_log | {"record_id": sequence, "log_sequence": sequence}
        for sequence in (1, 2, 3, 4, 5, 5)
    ]
    pieces = {
        11: (
            {"completion_time": START + 2 * HOUR},
            {"first_sequence": 2, "last_sequence": 3},
        ),
        12: (
            {"completion_time": START + HOUR},
            {"first_sequence": 3, "last_sequence": 3},
        ),
        13: ({"completion_time": None}, {}),
        14: ({"dbid": 2}, {}),
        15: ({}, {"resetlogs_time": START - HOUR}),
        16: ({}, {"last_sequence": None}),
    }
    base_piece = {"dbid": 1, "file_kind": "piece", "completion_time": START}
    log_range = {"first_sequence": 1, "last_sequence": 5}
    input_dir = data_folder(
        db_catalog=[{"dbid": dbid, "resetlogs_time": START} for dbid in (1, 2)],
        backup_files=logs
        + [
            base_piece | {"record_id": record_id} | overrides
            for record_id, (overrides, _) in pieces.items()
        ]
        * 2,
        backup_piece_logs=[
            thread | log_range | {"record_id": record_id} | overrides
            for record_id, (_, overrides) in pieces.items()
        ]
        * 2,
    )
    coverage_df = archivelog_backup_coverage(spark, input_dir, keep=1, output_dir=out)
    assert [row[3:] for row in sorted(coverage_df.collect())] == [
        (1, 0, None, True),
        (2, 1, START + 2 * HOUR, False),
        (3, 2, START + HOUR, False),
        (4, 0, None, True),
        (5, 0, None, False),
    ]
    uncovered_ranges = [record[2:] for record in read_output_csv(f"{out}/unsaved")]
    assert uncovered_ranges == [
        ["1", "1", "true"],
        ["4", "4", "true"],
        ["5", "5", "false"],
    ]
