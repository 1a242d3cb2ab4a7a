"""Tests for stay price history against hand-computed results, and for merges into the stored history."""

from datetime import datetime
from decimal import Decimal

from fleetlens.plans import stays
from fleetlens.stores.stay_history import StayHistory
from tests.compare import assert_same_rows
from tests.data import write_tables

STAY = {
    "source_stay_id": 1,
    "stay_id": 7,
    "id_source": "HM",
    "site_id": 3,
    "start_at": datetime(2024, 1, 1, 9),
}


def make_service(
    service_id: int,
    start_day: int,
    end_day: int,
    rate: int,
    price: int | None,
    **fields
) -> dict:
    return {
        "source_stay_id": 1,
        "service_type": "HOTE",
        "service_id": service_id,
        "tariff_id": 10 * service_id,
        "start_at": datetime(2024, 1, start_day),
        "end_at": datetime(2024, 1, end_day),
        "rate": Decimal(rate),
        "entered_price": None if price is None else Decimal(price),
        "inserted_at": datetime(2023, 12, 1),
    } | fields


SERVICES = [
    make_service(10, 1, 10, 50, 45),
    make_service(20, 4, 6, 80, 80),
    make_service(30, 12, 15, 60, 0),
    make_service(40, 8, 8, 7, 7),
]


def summarize_history(history_df) -> list[tuple]:
    return sorted(
        (r.start_date.day, r.end_date.day, r.service_id, r.price, r.is_current)
        for r in history_df.collect()
    )


def test_history_prefers_exact_matches_over_covering_services_and_keeps_gaps(
    spark, data_folder
):
    history_df = stays.stay_price_history(
        spark, data_folder(stays=[STAY], stay_services=SERVICES * 2, price_catalog=[])
    )
    assert summarize_history(history_df) == [
        (1, 4, 10, 45, 0),
        (4, 6, 20, 80, 0),
        (6, 10, 10, 45, 0),
        (10, 12, None, None, 0),
        (12, 15, 30, None, 1),
    ]


def test_exactly_matched_service_does_not_fill_other_segments(spark, data_folder):
    services = [*SERVICES, make_service(10, 15, 20, 50, 45)]
    history_df = stays.stay_price_history(
        spark, data_folder(stays=[STAY], stay_services=services, price_catalog=[])
    )
    changed_segments = [
        row[2:] for row in summarize_history(history_df) if row[0] in (1, 6, 15)
    ]
    assert changed_segments == [(None, None, 0), (None, None, 0), (10, 45, 1)]


def test_override_with_matching_period_replaces_codes_and_rate(spark, data_folder):
    period = {"start_at": datetime(2024, 1, 2), "end_at": datetime(2024, 1, 5)}
    override = period | {
        "service_code": "ROOM",
        "tariff_code": "T",
        "rate": Decimal(99),
    }
    tariff = {"entry_kind": "tariff", "site_id": 3, "entry_code": "T"}
    data_dir = data_folder(
        stays=[STAY | {"overrides": [override]}],
        stay_services=[
            make_service(10, 2, 5, 50, None, discount=Decimal(5)),
            make_service(10, 2, 6, 50, 40),
        ],
        price_catalog=[
            {
                "entry_id": 501,
                "entry_kind": "service",
                "site_id": 3,
                "entry_code": "ROOM",
            },
            tariff
            | {
                "entry_id": 601,
                "valid_from": datetime(2023, 1, 1),
                "valid_to": datetime(2024, 1, 2, 23),
            },
            tariff | {"entry_id": 602, "valid_from": datetime(2024, 1, 2, 23)},
        ],
    )
    resolved_df = stays.stay_intervals_resolved(spark, data_dir).select(
        "service_id", "tariff_id", "rate", "price"
    )
    assert_same_rows(resolved_df.collect(), [(501, 602, 99, 45), (10, 100, 50, 40)])


def test_overrides_are_resolved_per_stay_version(spark, data_folder):
    override = {
        "start_at": datetime(2024, 1, 2),
        "end_at": datetime(2024, 1, 5),
        "rate": Decimal(99),
    }
    shifted_override = override | {"start_at": datetime(2024, 1, 2, microsecond=1)}
    versions = [
        STAY | {"overrides": [override]},
        STAY | {"overrides": [shifted_override]},
    ]
    data_dir = data_folder(
        stays=versions, stay_services=[make_service(10, 2, 5, 50, 40)], price_catalog=[]
    )
    assert sorted(
        row.rate for row in stays.stay_intervals_resolved(spark, data_dir).collect()
    ) == [50, 99]


def test_history_merge_matches_full_rebuild_and_is_idempotent(spark, awkward_dir, out):
    report_df = stays.stay_history_merge(spark, awkward_dir, output_dir=out)
    assert "updated" in {row.change_kind for row in report_df.collect()}
    rebuilt_rows = stays.stay_price_history(spark, awkward_dir).collect()
    assert_same_rows(StayHistory(spark, out).table.read().collect(), rebuilt_rows)

    rerun_df = stays.stay_history_merge(
        spark, awkward_dir, load_time=datetime(2024, 2, 1), output_dir=out
    )
    assert {row.change_kind for row in rerun_df.collect()} == {"unchanged"}
    assert_same_rows(StayHistory(spark, out).table.read().collect(), rebuilt_rows)


def test_incremental_merge_applies_changes_from_any_date_and_source_table(
    spark, tmp_path, out
):
    override = {
        "tariff_code": "T",
        "start_at": datetime(2024, 1, 1),
        "end_at": datetime(2024, 1, 10),
    }
    tariff = {
        "entry_id": 1,
        "entry_kind": "tariff",
        "site_id": 3,
        "entry_code": "T",
        "valid_from": STAY["start_at"],
    }
    stay_rows = [
        STAY | {"source_stay_id": stay_id, "stay_id": stay_id} for stay_id in range(5)
    ]
    stay_rows[2]["overrides"] = [override]
    services = [
        make_service(10, 1, 10, 50, 45, source_stay_id=stay_id) for stay_id in range(5)
    ]
    initial_dir = write_tables(
        tmp_path / "first",
        stays=stay_rows,
        stay_services=services,
        price_catalog=[tariff],
    )
    stays.stay_history_merge(spark, initial_dir, output_dir=out)

    # Stay 0 gets a backdated service, 1 is closed, 2 changes tariff, 3 is unchanged and 4 has its service deleted.
    services = [*services[:4], make_service(20, 4, 6, 80, 80, source_stay_id=0)]
    stay_rows[1]["end_at"] = datetime(2024, 1, 5)
    catalog = [tariff | {"entry_id": 2}]
    updated_dir = write_tables(
        tmp_path / "later",
        stays=stay_rows,
        stay_services=services,
        price_catalog=catalog,
    )
    report_df = stays.stay_history_merge(spark, updated_dir, output_dir=out).select(
        "stay_id", "change_kind", "rows_after"
    )
    assert_same_rows(
        report_df.collect(),
        [(0, "updated", 3), (1, "updated", 1), (2, "updated", 1), (3, "unchanged", 1)],
    )
    assert_same_rows(
        StayHistory(spark, out).table.read().collect(),
        stays.stay_price_history(spark, updated_dir).collect(),
    )
