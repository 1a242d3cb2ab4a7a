"""Change history for tables in which the latest record for a key overwrites earlier ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.primitives.ranking import with_group_row_number
from fleetlens.primitives.series import join_consecutive_rows


def find_corrections(
    records: DataFrame,
    key_columns: Sequence[str],
    value_columns: Sequence[str],
    order_columns: Sequence[str],
) -> DataFrame:
    """Return the records whose ``value_columns`` differ from the previous record with the same key.

    ``order_columns`` must order each key's records without ties. ``revision`` is the 1-based position in that order,
    ``changed_fields`` lists the columns that changed, and each value and order column is paired with a ``prev_``
    column. Comparisons are null-safe. A key may have any number of records, since a range-partitioned sort
    distributes them across tasks.
    """
    tracked_columns = [*value_columns, *order_columns]
    revisions = with_group_row_number(
        records.select(*key_columns, *tracked_columns),
        key_columns,
        order_columns,
        "revision",
    )
    changed_fields = [
        F.when(~F.col(name).eqNullSafe(F.col(f"prev_{name}")), name)
        for name in value_columns
    ]
    return (
        join_consecutive_rows(
            revisions.where("group_size > 1"), key_columns, "revision", tracked_columns
        )
        .withColumn("changed_fields", F.concat_ws(",", *changed_fields))
        .where("changed_fields != ''")
        .select(
            *key_columns,
            "revision",
            "changed_fields",
            *[column for name in tracked_columns for column in (f"prev_{name}", name)],
        )
    )
