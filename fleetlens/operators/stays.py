"""Stay price history: flatten overlapping priced services into a slowly changing dimension."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import null_aware_hash
from fleetlens.functions.times import timestamp_lit
from fleetlens.primitives.intervals import split_into_segments, flatten_intervals
from fleetlens.primitives.joins import lookup_join

# Warehouse conventions: the unknown-member ID and the sentinel dates for open-ended periods.
UNKNOWN_ID = -2
OPEN_START = "DATE '2000-01-01'"
OPEN_END = "DATE '2999-12-31'"
LODGING_TYPE = "HOTE"
ID_SOURCE = "HM"

_STAY_VERSION_KEY = ("source_stay_id", "stay_version")


def resolve_intervals(
    services: DataFrame, stays: DataFrame, price_catalog: DataFrame
) -> DataFrame:
    """Return each lodging service with its warehouse IDs, its period clipped to the stay and its effective price.

    A stay's override applies to a service with exactly the same period. The override's codes and amounts take
    precedence, falling back to the service's values where they are null.
    """
    stays = _with_stay_version(stays)
    stay_periods = stays.selectExpr(
        *_STAY_VERSION_KEY,
        f"IF(id_source = '{ID_SOURCE}', stay_id, NULL) AS stay_id",
        "date(start_at) AS stay_start",
        "date(end_at) AS stay_end",
        "stay_class",
    )
    lodging = services.where(F.col("service_type") == LODGING_TYPE)
    clipped = (
        lookup_join(lodging, stay_periods.distinct(), ["source_stay_id"], "left")
        .where("stay_class IS DISTINCT FROM 0")
        .withColumns(
            {
                "start_date": F.expr(
                    f"greatest(nvl(date(start_at), {OPEN_START}), nvl(stay_start, {OPEN_START}))"
                ),
                "end_date": F.expr(
                    f"least(nvl(date(end_at), {OPEN_END}), nvl(stay_end, {OPEN_END}))"
                ),
            }
        )
    )

    # Despite its name, discount_pct holds the computed amount of a percentage discount, not the percentage.
    price_expr = (
        "coalesce(override_price, entered_price, rate - discount, rate - discount_pct)"
    )
    return (
        lookup_join(
            clipped,
            _resolve_overrides(stays, price_catalog),
            [*_STAY_VERSION_KEY, "start_date", "end_date"],
            "left",
        )
        .selectExpr(
            f"coalesce(stay_id, {UNKNOWN_ID}) AS stay_id",
            f"coalesce(override_service_id, service_id, {UNKNOWN_ID}) AS service_id",
            f"coalesce(override_tariff_id, tariff_id, {UNKNOWN_ID}) AS tariff_id",
            "start_date",
            "end_date",
            "coalesce(override_rate, rate) AS rate",
            f"CAST({price_expr} AS DECIMAL(18, 2)) AS price",
            "inserted_at",
            "updated_at",
            "inserted_by",
            "updated_by",
        )
        .distinct()
    )


def segments(intervals: DataFrame) -> DataFrame:
    """Split each stay into non-overlapping segments, counting the services that exactly match and that cover each.

    A segment with no covering service is a gap.
    """
    return split_into_segments(_filter_valid_intervals(intervals), "stay_id")


def build_price_history(intervals: DataFrame, load_time: datetime) -> DataFrame:
    """Return the service, tariff and price for each segment of a stay, flagging the last segment as current."""
    identity_columns = ["service_id", "tariff_id"]
    value_columns = [*identity_columns, "rate", "price", "inserted_by", "updated_by"]
    return (
        flatten_intervals(
            _filter_valid_intervals(intervals),
            "stay_id",
            identity_columns,
            value_columns,
        )
        .select(
            "stay_id",
            "start_date",
            "end_date",
            *identity_columns,
            "rate",
            F.expr("IF(price = 0, NULL, price) AS price"),
            F.expr("int(is_last) AS is_current"),
            timestamp_lit(load_time).alias("inserted_at"),
            timestamp_lit(load_time).alias("updated_at"),
            "inserted_by",
            "updated_by",
        )
        .distinct()
    )


def _with_stay_version(stays: DataFrame) -> DataFrame:
    """Add ``stay_version``, a row hash that distinguishes versions of a stay. Each version has its own overrides."""
    field_names = stays.schema["overrides"].dataType.elementType.names
    override_hashes = F.transform(
        "overrides",
        lambda override: null_aware_hash(*[override[name] for name in field_names]),
    )
    return stays.withColumn(
        "stay_version",
        null_aware_hash(*stays.drop("overrides").columns, override_hashes),
    )


def _resolve_overrides(stays: DataFrame, price_catalog: DataFrame) -> DataFrame:
    """Return the overrides that can match a service, with their codes resolved to catalog IDs for the stay's site.

    Periods are whole days, so overrides with a time component are dropped, as are those of stays with a null
    start. A tariff must be valid on the override's start date.
    """
    overrides = (
        stays.where("start_at IS NOT NULL")
        .select(*_STAY_VERSION_KEY, "site_id", F.inline(F.array_compact("overrides")))
        .where(
            "start_at <=> CAST(date(start_at) AS TIMESTAMP_NTZ) AND end_at <=> CAST(date(end_at) AS TIMESTAMP_NTZ)"
        )
        .distinct()
    )
    services = price_catalog.where("entry_kind = 'service'").selectExpr(
        "site_id", "entry_code AS service_code", "entry_id AS override_service_id"
    )
    tariffs = price_catalog.where("entry_kind = 'tariff'").selectExpr(
        "site_id",
        "entry_code AS tariff_code",
        "entry_id AS override_tariff_id",
        "valid_from",
        "valid_to",
    )
    is_valid = "date(valid_from) <= date(start_at) AND (valid_to IS NULL OR date(start_at) < date(valid_to))"
    overrides = lookup_join(overrides, services, ["site_id", "service_code"], "left")
    return lookup_join(
        overrides, tariffs, ["site_id", "tariff_code"], "left", condition=is_valid
    ).selectExpr(
        *_STAY_VERSION_KEY,
        f"nvl(date(start_at), {OPEN_START}) AS start_date",
        f"nvl(date(end_at), {OPEN_END}) AS end_date",
        "override_service_id",
        "override_tariff_id",
        "rate AS override_rate",
        "entered_price AS override_price",
    )


def _filter_valid_intervals(intervals: DataFrame) -> DataFrame:
    return intervals.where(
        f"start_date != end_date AND service_id != {UNKNOWN_ID} AND tariff_id != {UNKNOWN_ID}"
    )
