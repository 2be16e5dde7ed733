"""Chronological splits of each zone, expressed as predicates on the ``row_no`` and ``n_rows`` of a numbered series.

Rows are numbered once. Holdouts, folds and nested splits are then plain filters.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

TRAIN_SHARE = Fraction(4, 5)
N_FOLDS = 5

_MAX_PUSHDOWN_LIMIT = 1000
_SLICES = 256


@dataclass(frozen=True, eq=False)
class RowRange:
    """A range of row numbers within each zone, from ``start`` (exclusive) to ``end`` (inclusive)."""

    start: Column
    end: Column

    @classmethod
    def everything(cls) -> RowRange:
        """Return the range covering all rows."""
        return cls(lit(0), col("n_rows"))

    @classmethod
    def training(cls) -> RowRange:
        """Return the training range: the earliest 80 percent of each zone."""
        return cls.everything().split()[0]

    @classmethod
    def holdout(cls) -> RowRange:
        """Return the holdout range: the rows after :meth:`training`."""
        return cls.everything().split()[1]

    @property
    def condition(self) -> Column:
        """A predicate that is true for rows in the range."""
        row_no = col("row_no")
        return (row_no > self.start) & (row_no <= self.end)

    @property
    def length(self) -> Column:
        """The number of rows in the range, per zone."""
        return self.end - self.start

    def of(self, numbered_df: DataFrame) -> DataFrame:
        """Filter ``numbered_df`` to the rows in the range."""
        return numbered_df.where(self.condition)

    def split(self, fraction: Fraction = TRAIN_SHARE) -> tuple[RowRange, RowRange]:
        """Split the range into its earliest ``fraction`` of rows, rounded down, and the remainder."""
        cutoff = self.start + floor(
            self.length * fraction.numerator / fraction.denominator
        )
        return RowRange(self.start, cutoff), RowRange(cutoff, self.end)

    def fold_length(self, n_folds: int = N_FOLDS) -> Column:
        """Return the number of validation rows per fold."""
        return floor(self.length / (n_folds + 1))

    def fold(
        self, fold_no: int | Column, n_folds: int = N_FOLDS
    ) -> tuple[RowRange, RowRange]:
        """Return the training and validation ranges of an expanding-window fold. ``fold_no`` is zero-based.

        The validation ranges are contiguous and cover the end of this range. Each fold trains on all rows before
        its validation range. Both ranges are empty if the zone is too short to give every fold a row.
        """
        length = self.fold_length(n_folds)
        cutoff = when(length == 0, self.start).otherwise(
            self.end - length * (n_folds - fold_no)
        )
        return RowRange(self.start, cutoff), RowRange(cutoff, cutoff + length)


def assign_holdout_roles(numbered_df: DataFrame) -> DataFrame:
    """Add each row's ``role``: ``train`` or ``holdout``."""
    return numbered_df.withColumn(
        "role", when(RowRange.training().condition, "train").otherwise("holdout")
    )


def assign_fold_roles(numbered_df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Replicate each row for every ``fold_no`` that uses it, and add its ``role``: ``train`` or ``validate``."""
    training, validation = RowRange.everything().fold(col("fold_no"), n_folds)
    replicated_df = numbered_df.withColumn(
        "fold_no", explode(lit(list(range(n_folds))))
    )
    folds_df = RowRange(training.start, validation.end).of(replicated_df)
    return folds_df.withColumn(
        "role", when(training.condition, "train").otherwise("validate")
    )


def get_latest_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` rows per zone, ranked by ``rows_back`` (1 is the most recent).

    This scales to zones of any size: Spark pushes a small limit below the shuffle, and a larger limit is first
    applied within hash buckets of the zone.
    """
    if limit > _MAX_PUSHDOWN_LIMIT:
        bucket_window = Window.partitionBy(
            "zone", pmod(xxhash64("ts"), lit(_SLICES))
        ).orderBy(desc("ts"))
        df = df.withColumn("rows_back", row_number().over(bucket_window)).where(
            col("rows_back") <= limit
        )
    rows_back = row_number().over(Window.partitionBy("zone").orderBy(desc("ts")))
    return df.withColumn("rows_back", rows_back).where(col("rows_back") <= limit)
