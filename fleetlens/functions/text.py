"""String helpers for lines, paths, glob patterns, and number parsing and formatting."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.columns import as_column

PLAIN_DECIMAL = r"-?(?:[0-9]++(?:\.[0-9]++)?|\.[0-9]++)"


def split_lines(text: Column | str) -> Column:
    """Split text into lines on LF or CRLF. The trailing newline is optional; null yields an empty array."""
    unix_text = F.replace(F.coalesce(text, F.lit("")), F.lit("\r\n"), F.lit("\n"))
    return F.regexp_extract_all(unix_text, F.lit(r"(?!\z)([^\n]*+)\n?"), 1)


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Return whether a regular expression matches the entire text."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def plain_decimal(text: Column | str) -> Column:
    """Parse a decimal like ``12``, ``-0.5`` or ``.5`` as a double. Other input, like ``NA`` or ``1e3``, yields null."""
    return F.when(
        is_full_match(text, PLAIN_DECIMAL), as_column(text).try_cast("double")
    )


def parse_unsigned_int(
    text: Column | str, data_type: str = "bigint", max_digits: int | None = None
) -> Column:
    """Parse a digits-only string as an integer. Other input and out-of-range values yield null."""
    is_digits = is_full_match(text, f"[0-9]{{1,{max_digits or ''}}}")
    return F.when(is_digits, as_column(text).try_cast(data_type))


def format_two_decimals(number: Column | str) -> Column:
    """Format a number with two decimal places: ``0.50``, never ``.5``, ``-0.00`` or scientific notation."""
    return as_column(number).cast("decimal(38, 2)").cast("string")


def join_fields(separator: str, *fields: Column | str) -> Column:
    """Join values into an unquoted, delimited line. Nulls become empty fields to preserve field positions."""
    return F.concat_ws(
        separator,
        *[F.coalesce(as_column(field).cast("string"), F.lit("")) for field in fields],
    )


def file_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def folder_name(path: Column | str) -> Column:
    """Return the name of a path's parent directory, or an empty string if there is none."""
    return F.split_part(path, F.lit("/"), F.lit(-2))


def matches_glob(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches a glob pattern in which ``*`` is the only wildcard."""
    return text.like(re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%"))
