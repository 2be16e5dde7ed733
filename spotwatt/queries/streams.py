"""Streaming jobs that run until they have processed all available data in the landing tables."""

from pyspark.sql import DataFrame, SparkSession

from spotwatt.sources.storage import new_scratch_path
from spotwatt.sources.tables import table_path
from spotwatt.streaming.errors import DailyErrorStream
from spotwatt.streaming.feeds import FirstPriceStream, MarketStream, WeatherStream
from spotwatt.streaming.live import LiveForecaster
from spotwatt.streaming.series import ForwardFilledLoadStream, PriceFeatureStream
from spotwatt.streaming.serving import RequestHealthStream, RequestScorer


def stream_price_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of repeated and late-arriving prices, keeping the first delivery per key."""
    return FirstPriceStream(spark, new_scratch_path(spark, "first-prices")).catch_up(
        data_dir
    )


def stream_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of weather payloads, keeping one reading per zone and timestamp."""
    return WeatherStream(spark, new_scratch_path(spark, "weather")).catch_up(data_dir)


def stream_market_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the price, load and generation streams into market rows, regardless of arrival order."""
    return MarketStream(spark, new_scratch_path(spark, "market")).catch_up(data_dir)


def stream_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each zone's price lags and rolling statistics from the price stream."""
    return PriceFeatureStream(
        spark, new_scratch_path(spark, "price-features")
    ).catch_up(data_dir)


def stream_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally forward-fill each zone's load across feed outages and update its trend."""
    return ForwardFilledLoadStream(
        spark, new_scratch_path(spark, "carried-load")
    ).catch_up(data_dir)


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics per model and zone from the forecast and price streams."""
    return DailyErrorStream(spark, new_scratch_path(spark, "daily-errors")).catch_up(
        data_dir
    )


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected requests per caller and hour as they arrive."""
    return RequestHealthStream(
        spark, new_scratch_path(spark, "request-health")
    ).catch_up(data_dir)


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a predicted price or a rejection for each scoring request."""
    scorer = RequestScorer(
        spark, new_scratch_path(spark, "serving"), table_path(data_dir, "saved_models")
    )
    return scorer.catch_up(data_dir).select(
        "request_id", "status", "predicted_price", "reason"
    )


def live_feed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each priced or upcoming timestamp from the four live feeds, or report its missing inputs."""
    forecaster = LiveForecaster(
        spark, new_scratch_path(spark, "live"), table_path(data_dir, "saved_models")
    )
    return forecaster.catch_up(data_dir)
