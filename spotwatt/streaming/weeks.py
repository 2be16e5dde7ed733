"""An index of a streaming time series by zone and week, used to find the weeks affected by late-arriving rows.

Lags are row-based, so the affected range depends on the zone's data density. Each micro-batch uses weekly row
counts to find the weeks it invalidates and the weeks those depend on, and recomputes only these.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lag,
    least,
    sequence,
    when,
)

from spotwatt.functions.times import WEEK_SECONDS, slot_start, time_slot
from spotwatt.sources.keyed_table import ScanScope
from spotwatt.sources.storage import materialize
from spotwatt.streaming.job import StreamJob


class WeekIndex:
    """Index of a series whose rows depend on ``lookback`` preceding rows and their forward-filled ``fill_cols``.

    If the job ``revises`` its results, retracting a value also invalidates the weeks it was forward-filled into.
    """

    def __init__(
        self,
        job: StreamJob,
        lookback: int,
        fill_cols: Sequence[str] = (),
        revises: bool = True,
    ) -> None:
        self.lookback = lookback
        self.carried = fill_cols
        self.revises = revises
        schema = ", ".join(
            [
                "zone STRING, week BIGINT, n_rows BIGINT",
                *(f"has_{name} BOOLEAN" for name in fill_cols),
            ]
        )
        self.table = job.table(
            "weeks", schema, ["zone", "week"], slot_start("week", WEEK_SECONDS)
        )

    def update(self, df: DataFrame, batch_no: int) -> None:
        """Reindex the weeks in ``df``, which must contain all rows for those weeks."""
        has_value = [(count(name) > 0).alias(f"has_{name}") for name in self.carried]
        self.table.put(
            df.groupBy("zone", week_column()).agg(
                count("*").alias("n_rows"), *has_value
            ),
            batch_no,
        )

    def weeks_to_read(self, affected_weeks_df: DataFrame) -> DataFrame:
        """Return the weeks needed for recomputation. Invalidated weeks have a non-null ``stale_from`` timestamp."""
        # These windows operate on just one row per zone and week.
        zone_window = Window.partitionBy("zone")
        week = col("week")
        index_df = (
            self.table.read()
            .join(affected_weeks_df, "zone", "semi")
            .join(affected_weeks_df, ["zone", "week"], "left")
        )
        last_changed_week = F.max(when(isnotnull("first_change"), week)).over(
            zone_window.orderBy("week")
        )
        stale_from = when(
            last_changed_week >= col("reach"),
            F.min("first_change").over(zone_window.orderBy("week")),
        )
        needed_from = F.min(when(isnotnull("stale_from"), col("reach"))).over(
            zone_window.orderBy(desc("week"))
        )
        weeks_df = (
            self._with_reach(index_df)
            .withColumn("stale_from", stale_from)
            .withColumn("needed_from", needed_from)
        )
        return materialize(
            weeks_df.where(week >= col("needed_from")).select(
                "zone", "week", "stale_from"
            ),
            "weeks",
        )

    def _with_reach(self, index_df: DataFrame) -> DataFrame:
        """Add ``reach``, the earliest week that a week's rows depend on.

        This is the first week of the preceding ``lookback`` rows, or the week those rows are forward-filled from.
        """
        zone_window = Window.partitionBy("zone")
        week = col("week")
        ordered_window = zone_window.orderBy("week")
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        fallback_week = F.min(week).over(ordered_window) if self.revises else week
        source_week = week
        for name in self.carried:
            last_non_null_week = F.max(when(col(f"has_{name}"), week)).over(
                preceding_window
            )
            source_week = least(
                source_week, coalesce(last_non_null_week, fallback_week)
            )
        lookback_window = zone_window.orderBy("rows_through").rangeBetween(
            1 - self.lookback, Window.currentRow
        )
        return (
            index_df.withColumns(
                {
                    "rows_through": F.sum("n_rows").over(ordered_window),
                    "source_week": source_week,
                }
            )
            .withColumn("tail_source", F.min("source_week").over(lookback_window))
            .withColumn(
                "reach", coalesce(lag("tail_source").over(ordered_window), week)
            )
        )


def week_column() -> Column:
    """Return the epoch week number of ``ts``, aliased as ``week``."""
    return time_slot("ts", WEEK_SECONDS).alias("week")


def get_affected_weeks(changes_df: DataFrame) -> DataFrame:
    """Return each changed ``zone`` and ``week``, with its earliest changed timestamp as ``first_change``."""
    return changes_df.groupBy("zone", week_column()).agg(
        F.min("ts").alias("first_change")
    )


def expand_weeks_to_days(weeks_df: DataFrame, days_after: int = 0) -> DataFrame:
    """Explode each week into one row per ``zone`` and ``day``, including ``days_after`` trailing days."""
    first_day = col("week") * 7
    return weeks_df.select(
        "zone", explode(sequence(first_day, first_day + 6 + days_after)).alias("day")
    )


def build_week_scope(weeks_df: DataFrame) -> ScanScope:
    """Build a scan scope covering the given zones and weeks."""
    return ScanScope.of(expand_weeks_to_days(weeks_df))
