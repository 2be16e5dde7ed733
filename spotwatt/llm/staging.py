"""Helpers for materializing intermediate tables in shared storage and joining against them.

A materialized table survives executor loss and truncates the lineage. It also enables skew join handling: adaptive
query execution only splits a hot key across tasks if neither side of the join comes directly from an aggregation.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from spotwatt.settings import Setting
from spotwatt.sources.storage import new_scratch_path, temporary_scratch

# Broadcast threshold, applied to the estimated in-memory size of a table's rows.
BROADCAST_BYTES = Setting("spark.spotwatt.broadcastBytes", 32 * 1024**2)

_WRITE_CONF = {
    # Upstream shuffle files are never read again once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Per session and config key, a stack of the values overridden by active ``session_settings`` contexts.
_saved_settings: WeakKeyDictionary[SparkSession, defaultdict[str, list[str]]] = (
    WeakKeyDictionary()
)
_settings_lock = Lock()


def write_table(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with session_settings(spark, _WRITE_CONF):
        df.write.options(**(options or {})).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def store(
    df: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Eagerly materialize ``df`` in scratch storage and return a DataFrame that reads it back."""
    return write_table(df, new_scratch_path(df.sparkSession, label), options)


def materialize_result(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark, label)
    with temporary_scratch(spark):
        return write_table(build(), path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized table's estimated size is within ``BROADCAST_BYTES``, else sort-merge."""
    n_bytes = df.agg(F.sum(_estimate_bytes(struct("*"), df.schema))).first()[0] or 0
    return (
        broadcast(df)
        if n_bytes <= BROADCAST_BYTES.of(df.sparkSession)
        else df.hint("merge")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, but with null-safe key equality and column order preserved."""
    right_keys = {
        key: unique_column_name([*left.columns, *right.columns], key) for key in on
    }
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def unique_column_name(existing_names: Sequence[str], base_name: str) -> str:
    """Return a temporary column name that doesn't collide with ``existing_names``, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while base_name.lower() in lowercase_names:
        base_name += "_"
    return base_name


def _estimate_bytes(col: Column, dtype: DataType) -> Column:
    """Estimate an upper bound on the column's size in bytes per row."""
    if isinstance(dtype, StructType):
        n_bytes = sum(
            _estimate_bytes(col[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType):
        n_bytes = aggregate(
            col,
            lit(8).cast("long"),
            lambda acc, x: acc + _estimate_bytes(x, dtype.elementType),
        )
    elif isinstance(dtype, (StringType, BinaryType)):
        n_bytes = octet_length(col)
    else:
        return lit(8)
    return coalesce(n_bytes, lit(0)) + 16


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. If contexts overlap across threads, the last to exit restores them."""
    with _settings_lock:
        previous_values = _saved_settings.setdefault(spark, defaultdict(list))
        for key, value in settings.items():
            previous_values[key].append(spark.conf.get(key))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                spark.conf.set(key, previous_values[key].pop())
