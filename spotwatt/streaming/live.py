"""Streaming price forecasts computed directly from the four live feeds."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnull,
    least,
    lit,
    nullif,
    sequence,
    size,
    timestamp_micros,
    unix_micros,
    when,
)

from spotwatt.concurrency import run_concurrently
from spotwatt.functions.times import DAY_SECONDS, HOUR_SECONDS, add_seconds
from spotwatt.market import FEATURES, KEY_COLUMNS, NEIGHBORS, SUPPLY_COLUMNS
from spotwatt.models.scoring import score
from spotwatt.models.store import load_model
from spotwatt.operators import assembly, features
from spotwatt.operators.features import HOURS_PER_DAY, LOOKBACK
from spotwatt.operators.lookup import join_summary
from spotwatt.operators.series import ZoneSeries
from spotwatt.operators.splits import get_latest_rows
from spotwatt.sources.feeds import FEEDS, GENERATION_FEED, LOAD_FEED, PRICE_FEED
from spotwatt.sources.files import write_table
from spotwatt.sources.keyed_table import ScanScope
from spotwatt.sources.storage import materialize, create_small_dataframe
from spotwatt.streaming.feeds import FeedStream, WeatherStream
from spotwatt.streaming.weeks import (
    WeekIndex,
    expand_weeks_to_days,
    get_affected_weeks,
    week_column,
)

# Stop waiting for a feed once it lags a zone's prices by this much.
GRACE_PERIOD_SECONDS = DAY_SECONDS

_FORECAST_SCHEMA = """zone STRING, ts TIMESTAMP, predicted_price DOUBLE, model_id BIGINT, batch_no BIGINT,
    ahead_of_price BOOLEAN"""
_BLOCKED_SCHEMA = "zone STRING, ts TIMESTAMP, status STRING, lacks ARRAY<STRING>"
# High-water marks: the latest timestamp received from each feed, per zone.
_PROGRESS_SCHEMA = ", ".join(
    ["zone STRING", *(f"{feed.table} TIMESTAMP" for feed in FEEDS)]
)


class LiveForecaster(FeedStream):
    """Emit one immutable forecast per zone and timestamp, in the first micro-batch where its inputs are ready.

    A zone's timestamps are those of its prices plus 24 future ones, spaced at the interval between its last two
    prices, capped at one hour. Features use the same logic as the feature table on which the model was trained.
    Each timestamp has a ``status``:

    * ``waiting`` until the load and generation feeds reach it. A gap is treated as final and forward-filled once its
      feed has delivered this or a later timestamp for the zone, or the zone's prices are a day ahead;
    * ``incomplete`` while a feature is null, which late-arriving data may still resolve;
    * ``forecast`` from then on. ``ahead_of_price`` indicates whether the actual price was still unknown.

    ``lacks`` lists the feeds or features that block a timestamp.
    """

    feeds = FEEDS

    def __init__(self, spark: SparkSession, job_dir: str, model_path: str) -> None:
        super().__init__(spark, job_dir)
        self.model = load_model(spark, model_path)
        self.weather = WeatherStream(spark, job_dir)
        self.inputs += self.weather.inputs
        self.weeks = WeekIndex(self, LOOKBACK, SUPPLY_COLUMNS, revises=False)
        self.forecasts = self.table("forecasts", _FORECAST_SCHEMA)
        self.blocked = self.table("blocked", _BLOCKED_SCHEMA)

    def process(self, input_dfs: Mapping[str, DataFrame], batch_no: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.merge_feeds(input_dfs, batch_no),
            lambda: self.weather.process(input_dfs, batch_no),
        )
        prev_progress_df, progress_df = self._progress(batch_no)
        affected_weeks_df = None
        # Every row is new in the first batch, so there is no need to filter by affected days.
        if batch_no > 0:
            affected_weeks_df = materialize(
                get_affected_weeks(
                    self._changed_instants(
                        batch_no, prev_progress_df.union(progress_df)
                    )
                ),
                "touched",
            )
        market_df = self._market(affected_weeks_df, progress_df)
        self.weeks.update(market_df.where(~col("is_coming")), batch_no)
        if batch_no > 0:
            weeks_df = self.weeks.weeks_to_read(affected_weeks_df)
            market_df = join_summary(
                self._market(weeks_df, progress_df).select("*", week_column()),
                weeks_df,
                ["zone", "week"],
                "ts",
            )
        needs_scoring = (
            col("is_coming") | (col("ts") >= col("stale_from"))
            if batch_no > 0
            else lit(True)
        )
        scored_df = score(
            self.forecasts.unseen(
                _add_readiness_status(market_df).where(needs_scoring)
            ),
            self.model,
        )
        candidates_df = materialize(
            scored_df.select(
                *KEY_COLUMNS, "price", "status", "lacks", "predicted_price"
            ),
            "due",
        )
        metadata_cols = {
            "model_id": lit(self.model.model_id).cast("long"),
            "batch_no": lit(batch_no).cast("long"),
            "ahead_of_price": isnull("price"),
        }
        is_ready = col("status") == "forecast"
        self.blocked.put(candidates_df.where(~is_ready), batch_no)
        self.forecasts.put(
            candidates_df.where(is_ready).withColumns(metadata_cols), batch_no
        )

    def result(self) -> DataFrame:
        forecasts_df = self.forecasts.read().withColumns(
            {"status": lit("forecast"), "lacks": array()}
        )
        return (
            self.blocked.read()
            .join(forecasts_df, list(KEY_COLUMNS), "left_anti")
            .unionByName(forecasts_df, allowMissingColumns=True)
        )

    def _progress(self, batch_no: int) -> tuple[DataFrame, DataFrame]:
        """Update the feeds' high-water marks and return their values before and after the batch.

        Writes alternate between two directories, so a replayed batch can still read the previous values.
        """
        prev_path, current_path = (
            f"{self.folder}/progress/{n % 2}" for n in (batch_no - 1, batch_no)
        )
        timestamps_df = prev_progress_df = (
            self.spark.read.parquet(prev_path)
            if batch_no
            else create_small_dataframe(self.spark, [], _PROGRESS_SCHEMA)
        )
        for feed, table in self.readings.items():
            changes_df = table.changes(batch_no).select(
                "zone", col("ts").alias(feed.table)
            )
            timestamps_df = timestamps_df.unionByName(
                changes_df, allowMissingColumns=True
            )
        progress_df = timestamps_df.groupBy("zone").agg(
            *[F.max(feed.table).alias(feed.table) for feed in self.feeds]
        )
        return prev_progress_df, write_table(progress_df, current_path)

    def _changed_instants(self, batch_no: int, progress_df: DataFrame) -> DataFrame:
        """Return the timestamps at or after which the batch may have changed a zone's statuses."""
        tables = [*self.readings.values(), self.weather.readings]
        changes_df = reduce(
            DataFrame.union,
            [table.changes(batch_no).select(*KEY_COLUMNS) for table in tables],
        )
        # A neighbor's price affects every zone that has a row in the same week.
        neighbor_changes_df = (
            changes_df.where(_is_neighbor())
            .groupBy(week_column())
            .agg(F.min("ts").alias("ts"))
        )
        changes_df = changes_df.where(~_is_neighbor()).union(
            self.weeks.table.read()
            .join(neighbor_changes_df, "week")
            .select(*KEY_COLUMNS)
        )
        # Waiting and future rows are always at the end of the zone's time series.
        tail_bounds = explode(
            array(
                add_seconds(PRICE_FEED.table, -GRACE_PERIOD_SECONDS), PRICE_FEED.table
            )
        )
        return changes_df.union(
            progress_df.join(changes_df, "zone", "semi")
            .select("zone", tail_bounds)
            .dropna()
        )

    def _market(self, weeks_df: DataFrame | None, progress_df: DataFrame) -> DataFrame:
        """Join available feed data for the given weeks (all if None), adding future rows after a zone's last price."""
        price_scope = feed_scope = neighbor_scope = None
        if weeks_df is not None:
            days_df = materialize(
                expand_weeks_to_days(weeks_df, days_after=1).distinct(), "days"
            )
            price_scope = ScanScope.of(expand_weeks_to_days(weeks_df))
            feed_scope = ScanScope.of(days_df)
            neighbor_scope = ScanScope.of(
                days_df.withColumn("zone", explode(lit(list(NEIGHBORS))))
            )
        price_table = self.readings[PRICE_FEED]
        prices_df = assembly.exclude_neighbor_zones(
            price_table.read(price_scope)
        ).withColumn("is_coming", lit(False))
        market_df = prices_df.unionByName(
            _get_future_timestamps(prices_df, progress_df), allowMissingColumns=True
        )
        market_df = assembly.add_load(
            market_df, self.readings[LOAD_FEED].read(feed_scope)
        )
        market_df = assembly.add_generation(
            market_df, self.readings[GENERATION_FEED].read(feed_scope)
        )
        market_df = assembly.add_weather(
            market_df, self.weather.readings.read(feed_scope)
        )
        neighbor_prices_df = price_table.read(neighbor_scope)
        return materialize(
            join_summary(
                assembly.add_neighbor_prices(market_df, neighbor_prices_df),
                progress_df,
                ["zone"],
                "ts",
            ),
            "market",
        )


def _is_neighbor() -> Column:
    return col("zone").isin(*NEIGHBORS)


def _get_future_timestamps(prices_df: DataFrame, progress_df: DataFrame) -> DataFrame:
    """Generate future timestamps, as far as lag features allow, for zones whose latest price is in ``prices_df``."""
    micros = unix_micros("ts")
    spacing = least(
        nullif(F.max(micros) - F.min(micros), lit(0)), lit(HOUR_SECONDS * 10**6)
    )
    latest_df = (
        get_latest_rows(prices_df, 2)
        .groupBy("zone")
        .agg(F.max("ts").alias("ts"), spacing.alias("spacing"))
    )
    latest_df = latest_df.join(
        progress_df.select("zone", col(PRICE_FEED.table).alias("ts")),
        list(KEY_COLUMNS),
        "semi",
    )
    steps_df = latest_df.withColumn(
        "step", explode(sequence(lit(1), lit(HOURS_PER_DAY)))
    )
    future_ts = timestamp_micros(micros + col("step") * col("spacing"))
    return steps_df.select("zone", future_ts.alias("ts"), lit(True).alias("is_coming"))


def _add_readiness_status(market_df: DataFrame) -> DataFrame:
    """Return each row with its price, features, ``status`` and blocking feeds or features (``lacks``)."""
    features_df = features.with_features(
        ZoneSeries.of(market_df, lookback=LOOKBACK)
    ).rows()
    in_grace_period = add_seconds("ts", GRACE_PERIOD_SECONDS) > col(PRICE_FEED.table)
    pending_feeds = [
        when(
            in_grace_period & (isnull(feed.table) | (col(feed.table) < col("ts"))),
            feed.table,
        )
        for feed in (LOAD_FEED, GENERATION_FEED)
    ]
    null_features = [when(isnull(name), name) for name in FEATURES]
    features_df = features_df.withColumns(
        {
            "feeds": array_compact(array(*pending_feeds)),
            "nulls": array_compact(array(*null_features)),
        }
    )
    is_waiting = size("feeds") > 0
    status = (
        when(is_waiting, "waiting")
        .when(size("nulls") > 0, "incomplete")
        .otherwise("forecast")
    )
    missing_inputs = when(is_waiting, col("feeds")).otherwise(col("nulls"))
    return features_df.select(
        *KEY_COLUMNS,
        "price",
        *FEATURES,
        status.alias("status"),
        missing_inputs.alias("lacks"),
    )
