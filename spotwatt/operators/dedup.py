"""Deduplicate records, keeping one entire row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, isnotnull, row_number, struct

from spotwatt.functions.columns import with_pushdown_barrier
from spotwatt.market import KEY_COLUMNS


def drop_null_timestamps(df: DataFrame) -> DataFrame:
    """Drop rows where ``ts`` is null."""
    return df.withColumn("ts", with_pushdown_barrier("ts")).where(isnotnull("ts"))


def order_keys_timestamp_first(keys: Sequence[str]) -> list[str]:
    """Reorder shuffle and sort keys so that ``ts`` comes first.

    Spark sorts faster when the first key alone resolves a comparison, which a timestamp does far more often than a
    zone. Tables shuffled with this same key order can then be joined without another shuffle.
    """
    return sorted(keys, key=lambda name: name != "ts")


def first_per_key(
    df: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    order_by: Sequence[str] = ("seq",),
    *,
    descending: bool = False,
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. The row is kept intact, including its nulls.

    Rows with the same key that tie on ``order_by`` must be exact duplicates. Spark applies the one-row limit before
    and after the shuffle, so a task receives at most one row per key and input partition, regardless of how many
    duplicates there are.
    """
    direction = desc if descending else asc
    rank = row_number().over(
        Window.partitionBy(*order_keys_timestamp_first(keys)).orderBy(
            *map(direction, order_by)
        )
    )
    return df.withColumn("_rank", rank).where(col("_rank") == 1).drop("_rank")


def first_with_count(
    df: DataFrame,
    count_col: str,
    keys: Sequence[str] = KEY_COLUMNS,
    order_by: Sequence[str] = ("seq",),
) -> DataFrame:
    """Deduplicate like :func:`first_per_key` and add the row count per key. Both use map-side partial aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min(struct(*dict.fromkeys([*order_by, *value_cols])))
    aggregated_df = df.groupBy(*order_keys_timestamp_first(keys)).agg(
        first_row.alias("_first"), count("*").alias(count_col)
    )
    return aggregated_df.select(
        *keys, *[f"_first.{name}" for name in value_cols], count_col
    )
