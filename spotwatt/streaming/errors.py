"""Daily forecast error metrics, updated incrementally as forecasts and prices arrive in any order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, sequence, unix_date

from spotwatt.concurrency import run_concurrently
from spotwatt.functions.metrics import mae, rmse
from spotwatt.functions.times import DAY_SECONDS, local_date, slot_start
from spotwatt.market import KEY_COLUMNS
from spotwatt.operators.evaluation import FORECAST_KEY, issued_forecasts
from spotwatt.sources.feeds import PRICE_FEED
from spotwatt.sources.keyed_table import ScanScope
from spotwatt.streaming.feeds import FeedStream

_FORECAST_SCHEMA = "model_name STRING, zone STRING, ts TIMESTAMP, forecast_id BIGINT, predicted_price DOUBLE"
_ERROR_METRICS_SCHEMA = "model_name STRING, zone STRING, local_date DATE, n_pairs BIGINT, mae DOUBLE, rmse DOUBLE"
_DAY_KEY = ("model_name", "zone", "local_date")


class DailyErrorStream(FeedStream):
    """Compute MAE and RMSE per model, zone and local date, comparing the latest forecasts with the first prices.

    A day is recomputed from its stored rows whenever one of them changes. This avoids retracting values
    by subtraction, so rounding errors cannot accumulate.
    """

    feeds = (PRICE_FEED,)

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.inputs += ("forecast_log",)
        self.prices = self.readings[PRICE_FEED]
        self.forecasts = self.table("forecasts", _FORECAST_SCHEMA, FORECAST_KEY)
        self.errors = self.table(
            "errors",
            _ERROR_METRICS_SCHEMA,
            _DAY_KEY,
            slot_start(unix_date("local_date"), DAY_SECONDS),
        )

    def process(self, input_dfs: Mapping[str, DataFrame], batch_no: int) -> None:
        forecasts_df = issued_forecasts(input_dfs["forecast_log"])
        run_concurrently(
            self.spark,
            lambda: self.merge_feeds(input_dfs, batch_no),
            lambda: self.forecasts.merge(
                forecasts_df, batch_no, ["forecast_id"], descending=True
            ),
        )
        self.errors.put(
            self._changed_figures(batch_no) if batch_no > 0 else self._figures(None),
            batch_no,
        )

    def result(self) -> DataFrame:
        return self.errors.read().where(col("n_pairs") > 0)

    def _changed_figures(self, batch_no: int) -> DataFrame:
        changes_df = (
            self.prices.changes(batch_no)
            .select(*KEY_COLUMNS)
            .union(self.forecasts.changes(batch_no).select(*KEY_COLUMNS))
        )
        affected_dates_df = changes_df.select(
            "zone", local_date("ts").alias("local_date")
        ).distinct()
        # A local date overlaps adjacent UTC days. The semi join drops other dates that are only partially scanned.
        day = unix_date("local_date")
        scope = ScanScope.of(
            affected_dates_df.select(
                "zone", explode(sequence(day - 1, day + 1)).alias("day")
            )
        )
        return self._figures(scope).join(
            affected_dates_df, ["zone", "local_date"], "semi"
        )

    def _figures(self, scope: ScanScope | None) -> DataFrame:
        """Compute metrics for each day with a forecast. Days with no pairs are kept to overwrite stale metrics."""
        error = col("predicted_price") - col("price")
        return (
            self.forecasts.read(scope)
            .join(self.prices.read(scope), list(KEY_COLUMNS), "left")
            .groupBy("model_name", "zone", local_date("ts").alias("local_date"))
            .agg(
                count(error).alias("n_pairs"),
                mae(error).alias("mae"),
                rmse(error).alias("rmse"),
            )
        )
