"""Not-null, length and primary key constraints, checked before rows are written to a result table.

Each check sets ``reject_reason`` on the rows that violate it and preserves any existing reason.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.primitives.joins import lookup_join


def check_text_lengths(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Mark rows as rejected if any column in ``max_lengths`` is null, empty or longer than its limit."""
    reasons = [
        F.expr(
            f"""CASE
            WHEN coalesce({name}, '') = '' THEN '{name} is missing'
            WHEN length({name}) > {limit} THEN '{name} is over {limit} characters' END"""
        )
        for name, limit in max_lengths.items()
    ]
    return _with_reject_reason(df, F.coalesce(*reasons))


def check_unique(df: DataFrame, primary_key: Sequence[str]) -> DataFrame:
    """Mark every row with a duplicate primary key as rejected, since there is no way to tell which is correct."""
    duplicate_keys = (
        df.groupBy(*primary_key)
        .agg(F.count("*").alias("_holders"))
        .where("_holders > 1")
    )
    reason = F.when(F.isnotnull("_holders"), "primary key is not unique")
    return _with_reject_reason(
        lookup_join(df, duplicate_keys, primary_key, "left"), reason
    ).drop("_holders")


def _with_reject_reason(df: DataFrame, reason: Column) -> DataFrame:
    existing_reason = ["reject_reason"] if "reject_reason" in df.columns else []
    return df.withColumn("reject_reason", F.coalesce(*existing_reason, reason))
