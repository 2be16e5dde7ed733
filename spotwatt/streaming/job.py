"""Common infrastructure for streaming jobs: job directory, checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from spotwatt.functions.columns import ColumnOrName
from spotwatt.market import KEY_COLUMNS
from spotwatt.sources.keyed_table import KeyedTable
from spotwatt.sources.storage import exists, glob, temporary_scratch
from spotwatt.sources.tables import stream_table


class StreamJob(ABC):
    """Base class for jobs that stream the landing tables in ``inputs`` and store their tables under one directory.

    Each table commits a micro-batch under its batch number. On restart, Spark replays the unfinished
    batch: tables that already committed it skip it, and the others apply it.
    """

    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.folder = job_dir.rstrip("/")

    @abstractmethod
    def process(self, input_dfs: Mapping[str, DataFrame], batch_no: int) -> None:
        """Process one micro-batch, given as a mapping from input table name to its new rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self,
        data_dir: str,
        *,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job with trigger interval ``every``. If omitted, process available data and stop."""
        checkpoint_dir = f"{self.folder}/checkpoint"
        if not exists(self.spark, checkpoint_dir) and glob(
            self.spark, f"{self.folder}/*/commits=*"
        ):
            # Batch numbers would restart at 0, and the tables would skip those batches as already committed.
            raise RuntimeError(
                f"{self.folder} has tables but no checkpoint; start the job in a new folder"
            )

        # Union all inputs into one query, so that they share a checkpoint and each table has a single writer.
        streams = {
            name: stream_table(self.spark, data_dir, name, files_per_batch)
            for name in self.inputs
        }
        tagged_streams = [
            stream.withColumn("_input", lit(name)) for name, stream in streams.items()
        ]
        union_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_streams,
        )

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            # Each input rescans the batch's files, which is cheaper than caching their rows.
            input_dfs = {
                name: batch_df.where(col("_input") == name).select(*stream.columns)
                for name, stream in streams.items()
            }
            with temporary_scratch(self.spark):
                self.process(input_dfs, batch_no)

        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = union_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", checkpoint_dir).start()

    def catch_up(self, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all data that has landed since the last run and return the result."""
        self.start(data_dir, files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = KEY_COLUMNS,
        time_col: ColumnOrName = "ts",
    ) -> KeyedTable:
        """Return a keyed table stored under the job directory."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, time_col)

    def share_out(self, df: DataFrame) -> DataFrame:
        """Repartition rows that are expensive to parse if the micro-batch has fewer partitions than cores."""
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism)
            if df.rdd.getNumPartitions() < parallelism
            else df
        )
