"""Test capacity sizing and migration planning against manually calculated results."""

from itertools import accumulate

import pytest

from fleetlens.plans import capacity
from tests.compare import assert_same_rows
from tests.data import (
    START,
    make_cpu_counters,
    make_instance_run,
    snapshot,
    read_output_csv,
)


@pytest.fixture
def fleet_with(data_folder):
    """Return a factory that builds one instance per host from its hourly vCPU usage, starting at 01:00."""

    def make_fleet(**hourly_vcpu: list[int]) -> str:
        for dbid, (host, loads) in enumerate(hourly_vcpu.items()):
            totals = list(accumulate(loads, initial=0))
            data_dir = data_folder(
                db_snapshots=[snapshot(i, dbid=dbid) for i in range(len(totals))],
                db_instances=[make_instance_run(dbid=dbid, host_name=host)],
                counters=[
                    row
                    for i, total in enumerate(totals)
                    for row in make_cpu_counters(i, 3600 * total, dbid=dbid)
                ],
            )
        return data_dir

    return make_fleet


def test_sizing_profile_interpolates_percentile_and_writes_csv_header(
    spark, fleet_with, out
):
    profile_df = capacity.instance_sizing_profile(
        spark, fleet_with(a=[10, 1, 4, 2]), headroom=2, output_dir=out
    )
    assert_same_rows(
        profile_df.collect(), [(0, 1, 4, 8.5, 18.2, 20.0, None, None, None)]
    )
    header, record = read_output_csv(f"{out}/csv")
    assert (header, record[:4]) == (profile_df.columns, ["0", "1", "4", "8.5"])


def test_growth_trend_for_linear_increase_and_single_sample(spark, fleet_with):
    trend_df = capacity.vcpu_growth_trend(
        spark, fleet_with(a=[3, 4, 5], b=[7]), as_of=START
    )
    assert_same_rows(trend_df.collect(), [(0, 1, 3, 24.0, 2.0), (1, 1, 1, None, None)])


def test_pooling_hosts_with_staggered_peaks_reduces_required_capacity(
    spark, fleet_with, data_folder
):
    fleet_with(a=[4, 1], c=[1, 3], alone=[2, 2])
    db_hosts = [(7, "a"), (7, "b"), (8, "b"), (8, "c")]
    data_dir = data_folder(
        db_instances=[
            make_instance_run(dbid=dbid, instance_number=i, host_name=host)
            for i, (dbid, host) in enumerate(db_hosts)
        ]
    )
    groups_df = capacity.host_migration_groups(spark, data_dir)
    assert_same_rows(
        groups_df.collect(),
        [*[(host, "a", 3, 4) for host in "abc"], ("alone", "alone", 1, 1)],
    )
    sizing_df = capacity.migration_group_sizing(spark, data_dir, headroom=1)
    assert_same_rows(
        sizing_df.collect(), [("a", 3, 4, 7.0, 5.0), ("alone", 1, 1, 2.0, 2.0)]
    )


def test_maintenance_window_can_span_midnight_but_not_missing_hours(spark, fleet_with):
    # The last three loads correspond to 22:00, 23:00 and 00:00.
    windows_df = capacity.quiet_maintenance_windows(
        spark, fleet_with(a=[5] * 21 + [1, 2, 3], b=[1, 1]), hours=3
    )
    assert_same_rows(windows_df.collect(), [(0, 22, 1, 2.0)])
