"""Arithmetic on timezone-naive (``TIMESTAMP_NTZ``) timestamps.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which
shifts wall-clock times that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

import re
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.columns import as_column
from fleetlens.functions.numbers import MICROS_PER_SECOND

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"
_ISO_LAYOUT = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class Period:
    """A half-open time interval ``[start, stop)``. Either end may be unbounded."""

    start: datetime | None = None
    stop: datetime | None = None

    def __post_init__(self) -> None:
        if self.start and self.stop and self.stop < self.start:
            raise ValueError(
                f"The period ends at {self.stop}, before its start at {self.start}."
            )

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse ``START..STOP`` in ISO format, such as ``2024-01-01..2024-01-08T12:00`` or ``2024-01-01..``."""
        start, stop = text.split("..")
        return cls(
            *[
                datetime.fromisoformat(bound) if bound else None
                for bound in (start, stop)
            ]
        )

    def holds(self, time_col: str) -> Column:
        """Return whether the timestamp in ``time_col`` falls within the period."""
        return (F.col(time_col) >= timestamp_lit(self.start or datetime.min)) & (
            F.col(time_col) < timestamp_lit(self.stop or datetime.max)
        )


def timestamp_lit(value: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal from a naive datetime."""
    if value.tzinfo is not None:
        raise ValueError(
            f"expected a wall-clock time without a zone, got {value.isoformat()}"
        )
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert a timedelta to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(_ONE_MICROSECOND)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, after truncating both timestamps to whole seconds."""
    micros = micros_between(truncate_time(start, SECOND), truncate_time(end, SECOND))
    return F.call_function("div", micros, F.lit(MICROS_PER_SECOND))


def epoch_micros(timestamp: Column | str) -> Column:
    """Return the microseconds since 1970-01-01 00:00, without time zone conversion."""
    return micros_between(timestamp_lit(_EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`epoch_micros`."""
    return timestamp_lit(_EPOCH) + F.expr(_ONE_MICROSECOND) * micros


def truncate_time(timestamp: Column | str, step: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``step``. Steps that evenly divide a day align to midnight."""
    return as_column(timestamp) - F.expr(_ONE_MICROSECOND) * F.pmod(
        epoch_micros(timestamp), timedelta_to_micros(step)
    )


def format_time(timestamp: Column | str, pattern: str) -> Column:
    """Format a timestamp using a pattern of ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm``, ``ss`` and literal characters."""
    iso = as_column(timestamp).cast("string")
    parts = [
        (
            F.substring(iso, _ISO_LAYOUT.index(field) + 1, len(field))
            if field
            else F.lit(literal)
        )
        for field, literal in re.findall("(yyyy|MM|dd|HH|mm|ss)|(.)", pattern)
    ]
    return F.concat(*parts)


def parse_time(text: Column, pattern: str = _ISO_LAYOUT) -> Column:
    """Parse ``text`` using a Spark datetime pattern. Invalid timestamps yield null."""
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    has_valid_year = F.rlike(text, F.lit(r"\A(?![+-]|0000)"))
    return F.when(has_valid_year, from_epoch_micros(F.unix_micros(instant)))
