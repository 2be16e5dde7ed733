"""Jobs that build the feature table, in full or by extending a stored one."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, timestamp_micros, unix_micros

from spotwatt.market import FEATURES, KEY_COLUMNS, get_present_columns
from spotwatt.operators import features
from spotwatt.operators.dedup import drop_null_timestamps, first_per_key
from spotwatt.operators.lookup import join_summary
from spotwatt.operators.series import ZoneSeries
from spotwatt.operators.splits import get_latest_rows
from spotwatt.sources.files import (
    Format,
    read_market_rows,
    read_rows,
    write_rows,
    write_table,
)
from spotwatt.sources.storage import (
    exists,
    glob,
    materialize,
    temporary_scratch,
    write_marker,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureReport:
    """The size of a feature table."""

    n_rows: int
    n_features: int


@dataclass(frozen=True)
class RefreshReport:
    """Counts of feature rows added and late-arriving raw rows quarantined by a refresh."""

    n_added: int
    n_late: int


def build_features(
    spark: SparkSession,
    source: str | Sequence[str],
    output: str,
    fmt: Format = "csv",
    regularize: bool = False,
) -> FeatureReport:
    """Overwrite ``output`` with the feature table of the market table at ``source``, or its first candidate.

    Price, load, solar and wind are required. The features of other absent columns are left out.
    """
    with temporary_scratch(spark):
        features_df = features.build_feature_series(
            read_market_rows(spark, source), regularize=regularize
        ).rows()
        report = FeatureReport(
            write_rows(features_df, output, fmt),
            len(get_present_columns(features_df.columns, FEATURES)),
        )
    logger.info("built features into %s: %s", output, report)
    return report


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """A stored feature table, CSV or Parquet, with its columns in the standard order."""
    df = read_rows(spark, path, "feature table")
    return df.select(*features.get_feature_table_columns(df.columns))


class FeatureStore:
    """A feature table that grows by runs, each of which computes and writes only its new rows.

    The first run fixes each zone's target cap, so that stored targets never go out of date. Every run leaves
    a tail of each zone's last rows, with carried values filled in, from which the next takes its lags.

    A raw row that belongs before a zone's last stored instant would shift the lags of stored rows, which are never
    rewritten. It is set aside until :meth:`rebuild` takes it in.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def finished_runs(self) -> int:
        """Return the number of completed runs."""
        return len(glob(self.spark, f"{self.folder}/finished/run_no=*"))

    def caps(self) -> DataFrame:
        """Return the per-zone target ``cap`` computed by the first run."""
        return self.spark.read.schema("zone STRING, cap DOUBLE").parquet(
            f"{self.folder}/caps"
        )

    def read(self) -> DataFrame:
        """Read the feature rows of all completed runs, with their ``run_no``."""
        df = self._runs("rows")
        return df.where("is_feature_row").select(
            *features.get_feature_table_columns(df.columns), "run_no"
        )

    def late_rows(self) -> DataFrame:
        """Return the quarantined late-arriving raw rows."""
        accepted_df = self._runs("raw").drop("run_no")
        path = f"{self.folder}/late"
        return (
            self.spark.read.schema(accepted_df.schema).parquet(path)
            if exists(self.spark, path)
            else accepted_df.limit(0)
        )

    def extend(self, raw_df: DataFrame) -> RefreshReport:
        """Append the raw rows newer than their zone's latest stored timestamp, and quarantine late arrivals.

        Any other row is late unless its zone and timestamp were already received with the same or a lower ``seq``.
        """
        raw_df = drop_null_timestamps(features.select_market_inputs(raw_df))
        raw_df = (
            first_per_key(raw_df)
            if "seq" in raw_df.columns
            else raw_df.withColumn("seq", lit(0).cast("long"))
        )
        run_no = self.finished_runs() + 1
        with temporary_scratch(self.spark):
            report = (
                self._first_run(raw_df)
                if run_no == 1
                else self._further_run(raw_df, run_no)
            )
        logger.log(
            logging.WARNING if report.n_late else logging.INFO,
            "refreshed %s: %s",
            self.folder,
            report,
        )
        return report

    def rebuild(self, folder: str) -> "FeatureStore":
        """Build a new store from all received raw rows, including late arrivals, with recomputed caps."""
        new_store = FeatureStore(self.spark, folder)
        if new_store.finished_runs():
            raise FileExistsError(f"there already is a feature table at {folder}")
        new_store.extend(self._delivered())
        return new_store

    def _first_run(self, raw_df: DataFrame) -> RefreshReport:
        new_df = (
            write_table(raw_df, self._part("raw", 1))
            .drop("seq")
            .withColumn("is_new", lit(True))
        )
        series = features.with_features(
            features.with_target(ZoneSeries.of(new_df, lookback=features.LOOKBACK))
        )
        return RefreshReport(self._store_run(series.rows(), 1), n_late=0)

    def _further_run(self, raw_df: DataFrame, run_no: int) -> RefreshReport:
        tail_df = self.spark.read.parquet(self._part("tails", run_no - 1))
        watermarks_df = tail_df.where(col("rows_back") == 1).select(
            "zone", col("ts").alias("stored_until")
        )
        joined_df = materialize(
            join_summary(raw_df, watermarks_df, ["zone"], salt_by="ts"), "raw-rows"
        )
        is_new = isnull("stored_until") | (col("ts") > col("stored_until"))
        n_late = self._set_aside(joined_df.where(~is_new).drop("stored_until"))
        if joined_df.where(is_new).isEmpty():
            return RefreshReport(0, n_late)
        new_df = write_table(
            joined_df.where(is_new).drop("stored_until"), self._part("raw", run_no)
        ).drop("seq")
        lookback_df = tail_df.drop("rows_back").withColumn("is_new", lit(False))
        combined_df = new_df.withColumn("is_new", lit(True)).unionByName(
            lookback_df, allowMissingColumns=True
        )
        series = features.with_features(
            ZoneSeries.of(combined_df, lookback=features.LOOKBACK)
        )
        return RefreshReport(
            self._store_run(
                features.with_target_from_caps(series.rows(), self.caps()), run_no
            ),
            n_late,
        )

    def _set_aside(self, older_df: DataFrame) -> int:
        """Quarantine and count the non-duplicate late rows. The duplicate check reads only the input's time range."""
        min_micros, max_micros = older_df.agg(
            F.min(unix_micros("ts")), F.max(unix_micros("ts"))
        ).first()
        if min_micros is None:
            return 0
        known_df = self._delivered().where(
            col("ts").between(
                *(timestamp_micros(lit(micros)) for micros in (min_micros, max_micros))
            )
        )
        is_duplicate = [
            col(f"row.{key}") == col(f"known.{key}") for key in KEY_COLUMNS
        ] + [expr("known.seq <= row.seq")]
        late_df = materialize(
            older_df.alias("row").join(
                known_df.alias("known"), is_duplicate, "left_anti"
            ),
            "late-rows",
        )
        if n_late := late_df.count():
            late_df.write.parquet(f"{self.folder}/late", mode="append")
        return n_late

    def _delivered(self) -> DataFrame:
        return self._runs("raw").drop("run_no").unionByName(self.late_rows())

    def _runs(self, name: str) -> DataFrame:
        partition_paths = [
            self._part(name, run_no + 1) for run_no in range(self.finished_runs())
        ]
        if not partition_paths:
            raise FileNotFoundError(f"no feature table at {self.folder}")
        return self.spark.read.option("basePath", f"{self.folder}/{name}").parquet(
            *partition_paths
        )

    def _store_run(self, df: DataFrame, run_no: int) -> int:
        """Write the computed rows once, including incomplete ones, and derive the caps and tail from that output."""
        flagged_df = df.withColumn(
            "is_feature_row", col("is_new") & features.is_complete(df.columns)
        )
        stored_df = write_table(flagged_df.drop("is_new"), self._part("rows", run_no))
        if run_no == 1:
            write_table(
                stored_df.select("zone", "cap").distinct(), f"{self.folder}/caps"
            )
        write_table(
            get_latest_rows(
                features.select_market_inputs(stored_df), features.LOOKBACK
            ),
            self._part("tails", run_no),
        )
        write_marker(self.spark, self._part("finished", run_no))
        return stored_df.where("is_feature_row").count()

    def _part(self, name: str, run_no: int) -> str:
        return f"{self.folder}/{name}/run_no={run_no}"
