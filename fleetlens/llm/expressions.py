"""Column expression helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the column as a string, with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise inlines a column expression into the lambdas that use it and re-evaluates it for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters and projections do not re-evaluate it."""
    return df.withColumn(name, F.explode(F.array(value)))


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
