"""Skew-tolerant equi-joins that split hot keys across tasks."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tens of MB for rows with a few numeric columns.
_MAX_BROADCAST_ROWS = 2**19


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: str | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join ``left`` and ``right`` on ``keys`` and an optional SQL ``condition``.

    ``how`` is inner, left, left_semi or left_anti; the key columns of ``left`` are kept.

    No broadcast hint is used, because every table grows with the fleet: Spark broadcasts a side only
    if it is under the session's size threshold, and otherwise shuffles both. Adaptive query execution then
    splits a hot key across tasks, but only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. That fails in the most common case, a per-key aggregate
    joined back to its source rows. The join therefore adds a redundant key, a hash of the first key with a
    join-specific seed, so that no adjacent operator shares its partitioning.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    predicates = [
        f"{key} {equality_op} {right_key}" for key, right_key in aliases.items()
    ]
    first_key = keys[0]
    key_type = left.schema[keys[0]].dataType.simpleString()
    seed = zlib.crc32(" ".join(left.columns + right.columns).encode())
    predicates.append(
        f"hash({seed}L, {first_key}) = hash({seed}L, try_cast({aliases[first_key]} AS {key_type}))"
    )
    if condition:
        predicates.append(f"({condition})")
    return left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(predicates)), how
    ).drop(*aliases.values())


def salted_lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    by: str,
    condition: str | None = None,
    num_salts: int = 32,
) -> DataFrame:
    """Run an inner :func:`lookup_join` salted on the ``by`` column, without relying on Spark's skew detection.

    ``right`` is replicated once per salt, so it should be small relative to ``left``, e.g. one row per database.
    """
    salted = left.withColumn("_salt", F.expr(f"pmod(hash({by}), {num_salts})"))
    replicated = right.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {num_salts - 1}))")
    )
    return lookup_join(salted, replicated, [*keys, "_salt"], condition=condition).drop(
        "_salt"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has few enough rows. Triggers a count; expects narrow, materialized input."""
    return F.broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df
