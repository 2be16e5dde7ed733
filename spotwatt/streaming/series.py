"""Streaming jobs that keep row-based window features correct when data arrives out of order.

Each micro-batch reuses the batch operators to recompute only the weeks that it invalidates.
"""

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from spotwatt.concurrency import run_concurrently
from spotwatt.operators import features
from spotwatt.operators.lookup import join_summary
from spotwatt.operators.series import ZoneSeries
from spotwatt.sources.feeds import LOAD_FEED, PRICE_FEED
from spotwatt.streaming.feeds import FeedStream
from spotwatt.streaming.weeks import (
    WeekIndex,
    build_week_scope,
    get_affected_weeks,
    week_column,
)


class SeriesStream(FeedStream):
    """Base class for jobs that derive features from one feed, using up to ``lookback`` preceding rows per zone.

    If the job forward-fills values (``carries``), those rows also depend on the last non-null value before them.
    """

    schema: str
    lookback: int
    carries: bool

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        [self.feed] = self.feeds
        self.weeks = WeekIndex(
            self, self.lookback, [self.feed.value] if self.carries else []
        )
        self.derived = self.table("features", self.schema)

    @abstractmethod
    def derive(self, series: ZoneSeries) -> ZoneSeries:
        """Add the job's feature columns."""

    def process(self, input_dfs: Mapping[str, DataFrame], batch_no: int) -> None:
        self.merge_feeds(input_dfs, batch_no)
        feed_table = self.readings[self.feed]
        changes_df = feed_table.changes(batch_no)
        if batch_no == 0:
            run_concurrently(
                self.spark,
                lambda: self.weeks.update(changes_df, batch_no),
                lambda: self.derived.put(self._derived_from(changes_df), batch_no),
            )
            return
        affected_weeks_df = get_affected_weeks(changes_df)
        self.weeks.update(
            feed_table.read(build_week_scope(affected_weeks_df)), batch_no
        )
        weeks_df = self.weeks.weeks_to_read(affected_weeks_df)
        recomputed_df = self._derived_from(
            feed_table.read(build_week_scope(weeks_df))
        ).select("*", week_column())
        updates_df = join_summary(
            recomputed_df, weeks_df, ["zone", "week"], salt_by="ts"
        ).where(col("ts") >= col("stale_from"))
        self.derived.put(updates_df, batch_no)

    def result(self) -> DataFrame:
        return self.derived.read()

    def _derived_from(self, readings_df: DataFrame) -> DataFrame:
        return self.derive(
            ZoneSeries.of(readings_df.drop("seq"), lookback=self.lookback)
        ).rows()


class PriceFeatureStream(SeriesStream):
    """Compute lags and rolling statistics over each zone's first-delivered prices."""

    feeds = (PRICE_FEED,)
    schema = """zone STRING, ts TIMESTAMP, price DOUBLE, price_lag_24 DOUBLE, price_lag_48 DOUBLE,
        price_lag_168 DOUBLE, price_mean_24h DOUBLE, price_std_24h DOUBLE"""
    lookback = features.LOOKBACK
    carries = False

    def derive(self, series: ZoneSeries) -> ZoneSeries:
        return series.with_columns(features.price_history_columns(series))


class ForwardFilledLoadStream(SeriesStream):
    """Forward-fill each zone's load forecast across outages, adding its source timestamp and daily trend."""

    feeds = (LOAD_FEED,)
    schema = "zone STRING, ts TIMESTAMP, load_forecast DOUBLE, source_ts TIMESTAMP, load_trend_24h DOUBLE"
    lookback = features.HOURS_PER_DAY
    carries = True

    def derive(self, series: ZoneSeries) -> ZoneSeries:
        return (
            series.with_columns(
                {"source_ts": when(isnotnull("load_forecast"), col("ts"))}
            )
            .with_nearest(
                before={"load_forecast": "load_forecast", "source_ts": "source_ts"}
            )
            .with_columns({"load_forecast": coalesce("load_forecast", lit(0.0))})
            .with_columns(features.load_trend_columns(series))
        )
