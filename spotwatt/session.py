"""Build a Spark session with the configuration that the jobs are tuned for.

These settings never affect results, so every job also runs in an externally created session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, this encoding has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch or hyperparameter search runs more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every column expression doubles the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "spotwatt", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and its resources come from ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )
