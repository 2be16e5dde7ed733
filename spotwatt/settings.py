"""Session-level tuning settings. They affect how a job executes but never change an exact result."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that a session can override with ``--conf key=value``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows per key in a single task. The default is about 64 MB of feature rows.
TASK_ROWS = Setting("spark.spotwatt.taskRows", 250_000)

# Broadcast threshold in cells (rows times columns). Cells hold numbers and zone codes.
BROADCAST_CELLS = Setting("spark.spotwatt.broadcastCells", 4_000_000)

# Number of independent Spark jobs submitted concurrently, such as the fits in a hyperparameter search.
CONCURRENT_JOBS = Setting("spark.spotwatt.concurrentJobs", 6)
