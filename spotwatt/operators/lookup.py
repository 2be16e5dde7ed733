"""Joins that handle skewed keys by broadcasting or salting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from spotwatt.settings import BROADCAST_CELLS, TASK_ROWS
from spotwatt.sources.storage import materialize

# The list of hot keys is broadcast, so its size is capped. Any key past this limit holds under 0.001 percent
# of the rows and is joined without salting.
_MAX_SALTED_KEYS = 100_000


def fits_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Return whether ``df``, with ``n_rows`` rows, is small enough to broadcast."""
    return n_rows * len(df.columns) <= BROADCAST_CELLS.of(df.sparkSession)


def get_row_id_column(df: DataFrame) -> str:
    """Return the column that identifies a row within a zone: ``seq`` if timestamps may be duplicated, else ``ts``."""
    return "seq" if "seq" in df.columns else "ts"


@dataclass(frozen=True)
class Summary:
    """A materialized table with one or a few rows per key, and an upper bound on its row count."""

    table: DataFrame
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame) -> "Summary":
        """Materialize ``df``, counting its rows during the write."""
        observation = Observation()
        table = materialize(
            df.observe(observation, count("*").alias("n_rows")), "summary"
        )
        return cls(table, observation.get["n_rows"])

    def attach_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        salt_by: str | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Left-join the summary to ``df``.

        A small summary is broadcast, which avoids shuffling ``df``. A large one uses a shuffle join; if the join
        key may be skewed, set ``salt_by`` to a column of ``df`` to spread hot keys across tasks.
        Pass ``keys`` to detect hot keys from a DataFrame that has the same keys but is cheaper to compute.
        """
        on = list(on)
        if fits_broadcast(self.table, self.n_rows):
            return df.join(broadcast(self.table), on, "left")
        hot_keys = find_hot_keys(df if keys is None else keys, on) if salt_by else None
        if hot_keys is None:
            return df.join(self.table, on, "left")
        replicated_df = replicate_per_salt(self.table, hot_keys, on)
        return (
            with_salt(df, hot_keys, on, salt_by)
            .join(replicated_df, [*on, "_salt"], "left")
            .drop("_salt", "_n_salts")
        )


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: Sequence[str], salt_by: str | None = None
) -> DataFrame:
    """Materialize ``summary_df`` and left-join it to ``df``. See :meth:`Summary.attach_to`."""
    return Summary.of(summary_df).attach_to(df, on, salt_by)


def join_one_to_many(
    df: DataFrame, details_df: DataFrame, on: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join ``details_df``, with any number of rows per key, to ``df``, whose keys must be unique.

    Adaptive query execution can't split the right side of a left join, so hot keys are detected eagerly and
    salted by the ``salt_by`` column of ``details_df``.
    """
    on = list(on)
    hot_keys = find_hot_keys(details_df, on)
    if hot_keys is None:
        return df.join(details_df, on, "left")
    salted_df = with_salt(details_df, hot_keys, on, salt_by).withColumn(
        "_matched", lit(True)
    )
    joined_df = replicate_per_salt(df, hot_keys, on).join(
        salted_df, [*on, "_salt"], "left"
    )
    # A hot key always has matches, so its unmatched replicas are artifacts of salting and can be dropped.
    return joined_df.where(isnull("_n_salts") | col("_matched")).drop(
        "_salt", "_n_salts", "_matched"
    )


def find_hot_keys(
    df: DataFrame, on: list[str], task_rows: int | None = None
) -> DataFrame | None:
    """Return the keys over the per-task row limit and the number of salts each needs, or None if there are none."""
    n_salts = ceil(count("*") / (task_rows or TASK_ROWS.of(df.sparkSession)))
    hot_keys = df.groupBy(*on).agg(n_salts.alias("_n_salts")).where(col("_n_salts") > 1)
    top_keys = materialize(
        hot_keys.orderBy(desc("_n_salts")).limit(_MAX_SALTED_KEYS), "hot-keys"
    )
    return None if top_keys.isEmpty() else broadcast(top_keys)


def with_salt(
    df: DataFrame, hot_keys: DataFrame, on: list[str], salt_by: str
) -> DataFrame:
    """Add ``_salt``, which distributes each hot key's rows by a hash of the ``salt_by`` column."""
    salt = pmod(xxhash64(salt_by), coalesce("_n_salts", lit(1)))
    return df.join(hot_keys, on, "left").withColumn("_salt", salt).drop("_n_salts")


def replicate_per_salt(df: DataFrame, hot_keys: DataFrame, on: list[str]) -> DataFrame:
    """Replicate each hot key's rows once per ``_salt`` value of that key."""
    salts = sequence(lit(0), coalesce("_n_salts", lit(1)) - 1)
    return df.join(hot_keys, on, "left").withColumn("_salt", explode(salts))
