"""Data quality reports on missing, duplicate and conflicting data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    when,
    xxhash64,
)

from spotwatt.functions.columns import count_nulls, all_not_null
from spotwatt.functions.times import local_month_start, local_year
from spotwatt.market import (
    FEATURE_GROUPS,
    FEATURES,
    KEY_COLUMNS,
    MEASURE_COLUMNS,
    get_present_columns,
)
from spotwatt.operators.features import (
    LOOKBACK,
    select_market_inputs,
    neighbor_history_columns,
    price_history_columns,
)
from spotwatt.operators.series import ZoneSeries
from spotwatt.operators.summaries import summarize_each
from spotwatt.sources.feeds import Feed

# A HyperLogLog sketch with 2**14 buckets estimates a distinct count with a standard error of 0.8 percent.
_SKETCH_BITS = 14
# Request values are rounded, so they may fall outside the observed range by this much.
_RANGE_TOLERANCE = 1e-6


def missing_cells(df: DataFrame) -> DataFrame:
    """Count total and null cells per zone and ``measure``, with zone totals under the measure ``all``."""
    measures = get_present_columns(df.columns, MEASURE_COLUMNS)

    def count_cells(names: list[str]) -> list[Column]:
        return [
            (count("*") * len(names)).alias("n_cells"),
            F.sum(count_nulls(names)).alias("n_missing"),
        ]

    return summarize_each(
        df,
        "measure",
        {name: count_cells([name]) for name in measures}
        | {"all": count_cells(measures)},
    )


def summarize_feature_table(features_df: DataFrame) -> DataFrame:
    """Per zone, the rows, features and time span of a feature table, and the range of its target."""
    return features_df.groupBy("zone").agg(
        count("*").alias("n_rows"),
        lit(len(get_present_columns(features_df.columns, FEATURES))).alias(
            "n_features"
        ),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("target").alias("min_target"),
        F.max("target").alias("max_target"),
    )


def summarize_market_by_year(market_df: DataFrame) -> DataFrame:
    """Return the row count, time range, mean price and null count of a market table per zone and ``local_year``."""
    return market_df.groupBy("zone", "local_year").agg(
        count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        avg("price").alias("mean_price"),
        F.sum(count_nulls(MEASURE_COLUMNS)).alias("missing_cells"),
    )


def find_revisions(raw_df: DataFrame, value_column: str) -> DataFrame:
    """Find timestamps whose records have conflicting values in ``value_column``. Null counts as a distinct value."""
    per_value_df = raw_df.groupBy(*KEY_COLUMNS, value_column).agg(
        count("*").alias("n"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    per_timestamp_df = per_value_df.groupBy(*KEY_COLUMNS).agg(
        F.sum("n").alias("n_deliveries"),
        count("*").alias("n_distinct"),
        min_by(value_column, "first_seq").alias(f"kept_{value_column}"),
        max_by(value_column, "last_seq").alias(f"latest_{value_column}"),
        F.min(value_column).alias(f"min_{value_column}"),
        F.max(value_column).alias(f"max_{value_column}"),
    )
    return per_timestamp_df.where(col("n_distinct") > 1)


def compute_feed_coverage(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count each feed's distinct timestamps per zone and local year. ``n_all`` counts those present in every feed."""
    feed_bits = {name: 1 << position for position, name in enumerate(feeds)}
    tagged_dfs = [
        df.select(*KEY_COLUMNS, lit(feed_bits[name]).alias("feed"))
        for name, df in feeds.items()
    ]
    timestamps_df = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*KEY_COLUMNS)
        .agg(bit_or("feed").alias("feeds"))
    )
    return timestamps_df.groupBy("zone", local_year("ts").alias("local_year")).agg(
        *[
            count_if(col("feeds").bitwiseAND(bit) > 0).alias(f"n_{name}")
            for name, bit in feed_bits.items()
        ],
        count_if(col("feeds") == sum(feed_bits.values())).alias("n_all"),
    )


def estimate_duplicate_rates(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the row count, approximate distinct key count and duplicate rate per feed and local month.

    Only fixed-size sketches are shuffled, never the keys.
    """
    hashed_dfs = [
        df.select(
            lit(feed.table).alias("feed"), "ts", xxhash64(*feed.keys).alias("key")
        )
        for feed, df in feeds.items()
    ]
    approx_distinct = hll_sketch_estimate(hll_sketch_agg("key", _SKETCH_BITS))
    return (
        reduce(DataFrame.unionByName, hashed_dfs)
        .groupBy("feed", local_month_start("ts").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            least(count("*"), approx_distinct).alias("n_keys"),
        )
        .withColumn("repeat_share", 1 - col("n_keys") / col("n_rows"))
    )


def count_rows_by_drop_reason(raw_df: DataFrame) -> DataFrame:
    """Count each zone's raw rows by the first reason that keeps them out of the feature table, if any."""
    series = ZoneSeries.of(
        select_market_inputs(raw_df), lookback=LOOKBACK, count_as="copies"
    )
    in_warm_up = series.lag("ts", LOOKBACK).isNull()
    df = series.with_columns(
        price_history_columns(series)
        | neighbor_history_columns(series)
        | {"in_warm_up": in_warm_up}
    ).rows()

    def has_nulls(group: str) -> Column:
        return ~all_not_null(get_present_columns(df.columns, FEATURE_GROUPS[group]))

    status_rules = {
        "warm_up": col("in_warm_up"),
        "no_price": isnull("price"),
        "no_history": has_nulls("price_history"),
        "no_neighbor": has_nulls("neighbors"),
        "no_weather": has_nulls("weather"),
        "kept": lit(True),
    }
    df = df.withColumn(
        "fate",
        coalesce(
            *[when(condition, status) for status, condition in status_rules.items()]
        ),
    )
    readable_counts_df = df.groupBy("zone").agg(
        F.sum("copies").alias("n_readable"),
        F.sum(col("copies") - 1).alias("n_repeated"),
        *[
            count_if(col("fate") == status).alias(f"n_{status}")
            for status in status_rules
        ],
    )
    counts_df = (
        raw_df.groupBy("zone")
        .agg(count("*").alias("n_raw"))
        .join(readable_counts_df, "zone", "left")
        .fillna(0)
    )
    n_unreadable = (col("n_raw") - col("n_readable")).alias("n_unreadable")
    return counts_df.select(
        "zone",
        "n_raw",
        n_unreadable,
        "n_repeated",
        *[f"n_{status}" for status in status_rules],
    )


def count_out_of_range_requests(
    valid_requests_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Per caller and feature, how many requests lie below or above all that the feature table has seen."""
    range_aggregates = {
        name: [
            F.min(name).cast("double").alias("seen_min"),
            F.max(name).cast("double").alias("seen_max"),
        ]
        for name in FEATURES
    }
    # Safe to broadcast: there is exactly one row per feature.
    ranges_df = broadcast(
        summarize_each(features_df, "feature", range_aggregates, by=())
    )
    return (
        valid_requests_df.unpivot("caller", list(FEATURES), "feature", "value")
        .join(ranges_df, "feature")
        .groupBy("caller", "feature", "seen_min", "seen_max")
        .agg(
            count("*").alias("n_requests"),
            count_if(col("value") < col("seen_min") - _RANGE_TOLERANCE).alias(
                "n_below"
            ),
            count_if(col("value") > col("seen_max") + _RANGE_TOLERANCE).alias(
                "n_above"
            ),
        )
    )
