"""Estimates the day of each fact row from its snapshot id, avoiding the shuffle that an exact lookup would need."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.primitives.joins import broadcast_if_small, lookup_join
from fleetlens.sources.schemas import INSTANCE_KEY
from fleetlens.storage import materialize


@dataclass(frozen=True)
class SnapshotDays:
    """Snapshot keys with their ``day`` (``snapshots``) and materialized id and day ranges per instance (``spans``)."""

    snapshots: DataFrame
    spans: DataFrame

    @classmethod
    def of(cls, snapshots_df: DataFrame) -> Self:
        """Aggregate the snapshot id range and day range of each instance."""
        agg_exprs = [
            "min(snap_id) AS low",
            "max(snap_id) AS high",
            "min(day) AS first_day",
            "max(day) AS last_day",
        ]
        return cls(
            snapshots_df,
            materialize(
                snapshots_df.groupBy(*INSTANCE_KEY).agg(*map(F.expr, agg_exprs))
            ),
        )

    def estimate(self, df: DataFrame) -> DataFrame:
        """Keep the rows within their instance's snapshot id range and add a linearly interpolated ``estimated_day``.

        Rows with the same snapshot key get the same day. An inaccurate estimate only increases the time overlap
        between files; it does not affect the data.
        """
        fraction = "(double(snap_id) - low) / (double(high) - low + 1)"
        day = F.expr(
            f"date_add(first_day, int({fraction} * (datediff(last_day, first_day) + 1)))"
        )
        in_range_df = lookup_join(
            df,
            self._joined_spans,
            INSTANCE_KEY,
            condition="snap_id >= low AND snap_id <= high",
        )
        return in_range_df.select(*df.columns, day.alias("estimated_day"))

    @cached_property
    def _joined_spans(self) -> DataFrame:
        return broadcast_if_small(self.spans)
