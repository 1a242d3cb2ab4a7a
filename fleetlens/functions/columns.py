"""Helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical OR."""
    return reduce(operator.or_, conditions)


def null_aware_hash(*values: Column | str) -> Column:
    """Return a 64-bit hash that, unlike Spark's built-in hash, also depends on which values are null."""
    return F.xxhash64(*values, *map(F.isnull, values))


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown so later filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions once per reference,
    which multiplies the cost of text parsing. It never does this through a generator, so the new
    columns are emitted by a single-row generator.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(
        *[name for name in df.columns if name not in columns], F.inline(F.array(values))
    )
