"""A stored raw market table that supports re-ingesting selected zones without affecting the others."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    lit,
    when,
    xxhash64,
)

from spotwatt.functions.times import local_year
from spotwatt.market import KEY_COLUMNS, MEASURE_COLUMNS, YEARS
from spotwatt.operators.lookup import join_summary
from spotwatt.plans.ingest import read_market, with_all_measures
from spotwatt.sources.files import write_table
from spotwatt.sources.storage import (
    glob,
    materialize,
    read_marker,
    temporary_scratch,
    write_marker,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReingestReport:
    """The run containing the ingested rows, the row count, and the requested zones that have no prices."""

    run_no: int
    n_rows: int
    zones_without_prices: tuple[str, ...]


class MarketStore:
    """A market table partitioned by run. Each (zone, year) is read from the latest run that ingested it.

    A run becomes visible only once its completion marker is written, so an interrupted run has no effect.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def finished_runs(self) -> int:
        """Return the number of completed runs."""
        return len(glob(self.spark, f"{self.folder}/finished/run_no=*"))

    def ingest(
        self,
        data_dir: str,
        zones: Sequence[str] | None = None,
        years: Sequence[int] = YEARS,
        fetched_before: datetime | None = None,
    ) -> ReingestReport:
        """Replace the given years and zones (all zones by default) with the current feed data.

        Zones without prices are left unchanged. Nothing is written if the result matches the previous run.
        """
        zones = None if zones is None else sorted({zone.upper() for zone in zones})
        years = sorted(set(years))
        run_no = self.finished_runs()
        with temporary_scratch(self.spark):
            market_df, _ = read_market(
                self.spark, data_dir, years, zones, fetched_before
            )
            df = materialize(with_all_measures(market_df), "market")
            requested_zone = when(col("zone").isin(zones or []), col("zone"))
            n_rows, checksum, zones_with_prices = df.agg(
                count("*"),
                bit_xor(xxhash64(*KEY_COLUMNS, array(*MEASURE_COLUMNS).cast("string"))),
                collect_set(requested_zone),
            ).first()
            fingerprint = repr(
                (
                    None if zones is None else sorted(zones_with_prices),
                    years,
                    n_rows,
                    checksum,
                )
            )
            if (n_rows or not run_no) and read_marker(
                self.spark, self._part("finished", run_no)
            ) != fingerprint:
                run_no += 1
                write_table(df, self._part("rows", run_no))
                manifest_df = (
                    df.select("zone")
                    .distinct()
                    .withColumn("local_year", explode(lit(years)))
                )
                write_table(manifest_df, self._part("claims", run_no))
                write_marker(self.spark, self._part("finished", run_no), fingerprint)
        report = ReingestReport(
            run_no,
            n_rows,
            tuple(zone for zone in zones or () if zone not in zones_with_prices),
        )
        if report.zones_without_prices:
            logger.warning(
                "no prices for the zones %s", ", ".join(report.zones_without_prices)
            )
        logger.info("ingested into %s: %s", self.folder, report)
        return report

    def read(self) -> DataFrame:
        """Read the current snapshot, with the ``run_no`` that wrote each row."""
        if not self.finished_runs():
            raise FileNotFoundError(f"no market table at {self.folder}")
        latest_runs_df = (
            self._runs("claims")
            .groupBy("zone", "local_year")
            .agg(F.max("run_no").alias("owner"))
        )
        df = self._runs("rows").withColumn("local_year", local_year("ts"))
        current_df = join_summary(
            df, latest_runs_df, ["zone", "local_year"], salt_by="ts"
        ).where(col("run_no") == col("owner"))
        return current_df.select(*KEY_COLUMNS, *MEASURE_COLUMNS, "run_no")

    def _runs(self, name: str) -> DataFrame:
        partition_paths = [
            self._part(name, run_no + 1) for run_no in range(self.finished_runs())
        ]
        return self.spark.read.option("basePath", f"{self.folder}/{name}").parquet(
            *partition_paths
        )

    def _part(self, name: str, run_no: int) -> str:
        return f"{self.folder}/{name}/run_no={run_no}"
