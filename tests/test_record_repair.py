"""Tests that malformed records are restored exactly or stay rejected, using deliberately corrupted synthetic captures."""

from datetime import datetime
from random import Random

import pytest

from fleetlens.plans.hosts import capture_record_repairs
from tests.data import make_host_file, read_output_csv

RECORD = "|cpu,host1,17,SALES,2024-01-30 08:00,"
FIELDS = ("cpu", "host1", 17, "SALES", datetime(2024, 1, 30, 8))


def wrap_line(line: str, width: int) -> list[str]:
    return [line[start : start + width] for start in range(0, len(line), width)]


def test_each_corruption_type_is_repaired_or_rejected(
    spark, data_folder, written_plans, out
):
    head, tail = RECORD[:15], RECORD[15:] + "1.5"
    cases = {
        "wrapped": ([head, tail], ("unwrapped", 2, *FIELDS, 1.5)),
        "wrapped within its number": (
            wrap_line(RECORD + "1234", 19),
            ("unwrapped", 3, *FIELDS, 1234),
        ),
        "before a line of digits": ([head, tail, "42"], ("unwrapped", 2, *FIELDS, 1.5)),
        "comma": ([f"SQL> {RECORD}-,5 "], ("decimal comma", 1, *FIELDS, -0.5)),
        "both": (
            wrap_line(RECORD + "2,25", 30),
            ("unwrapped and decimal comma", 2, *FIELDS, 2.25),
        ),
        "cut off": ([head], None),
        "interrupted": ([head, "", tail], None),
        "before another record": (["|cpu", RECORD + "1"], None),
        "too many lines": (wrap_line(RECORD + "1.5", 9), None),
        "overflow": ([RECORD + "####"], None),
    }
    files = [
        make_host_file(f"/{name}.cap", "\r\n".join(lines))
        for name, (lines, _) in cases.items()
    ]
    files += [
        make_host_file("/sound.cap", RECORD + "1"),
        make_host_file("/null.cap"),
        make_host_file("/empty.cap", ""),
    ]
    rows = capture_record_repairs(
        spark, data_folder(host_files=files), output_dir=out
    ).collect()
    assert sorted(rows) == sorted(
        (f"/{name}.cap", 1, *(row or [None] * 8)) for name, (_, row) in cases.items()
    )
    assert (
        len(read_output_csv(f"{out}/csv"))
        == spark.read.parquet(f"{out}/rejected").count()
        == 5
    )
    assert not any("Exchange" in plan for plan in written_plans)


def test_ambiguous_decimal_comma_is_not_repaired(spark, data_folder):
    input_dir = data_folder(
        host_files=[make_host_file("/a.cap", "#a,1,5,2,5\n#b,1,5,2\n#c,1,5,-2")]
    )
    repairs_df = capture_record_repairs(
        spark,
        input_dir,
        marker="#",
        record_schema="t string, x double, y double",
        max_lines=1,
    )
    assert sorted(repairs_df.select("line_no", "x", "y").collect()) == [
        (1, 1.5, 2.5),
        (2, None, None),
        (3, 1.5, -2),
    ]
    with pytest.raises(ValueError, match="at least one line"):
        capture_record_repairs(spark, input_dir, max_lines=0)


def test_records_are_reassembled_across_chunk_boundaries(spark, tmp_path, settings):
    # Use chunks of about 33 bytes so that a record can span three chunks.
    settings({"spark.sql.files.maxPartitionBytes": "512"})
    rng, lines, expected = Random(1), [], []
    for number in range(150):
        wrapped_lines = wrap_line(
            f"{RECORD}{number}{rng.choice('.,')}5", rng.randrange(11, 35)
        )
        expected.append((len(lines) + 1, len(wrapped_lines), number + 0.5))
        lines += wrapped_lines + rng.choice([[], [""], ["SQL> exit"]])
    (tmp_path / "all.cap").write_text("\n".join(lines))
    repairs_df = capture_record_repairs(spark, str(tmp_path)).select(
        "line_no", "line_count", "vcpu"
    )
    assert sorted(repairs_df.collect()) == expected
