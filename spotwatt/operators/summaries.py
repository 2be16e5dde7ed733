"""Aggregation of multiple columns into long format, with one output row per column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def summarize_each(
    df: DataFrame,
    label_column: str,
    aggregates: Mapping[str, Sequence[Column]],
    by: Sequence[str] = ("zone",),
) -> DataFrame:
    """Return one row per group and entry of ``{name: aliased aggregates}``, with the name in ``label_column``.

    The input is aggregated in one pass and only the results are unpivoted, so no input row is duplicated.
    """
    structs = [
        struct(lit(name).alias(label_column), *columns)
        for name, columns in aggregates.items()
    ]
    return (
        df.groupBy(*by)
        .agg(array(*structs).alias("records"))
        .select(*by, inline("records"))
    )
