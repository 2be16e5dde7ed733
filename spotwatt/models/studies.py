"""Studies that refit the model several times: yearly walk-forward validation and feature group ablation."""

from dataclasses import replace
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from spotwatt.concurrency import map_concurrently
from spotwatt.functions.prices import to_log_scale
from spotwatt.functions.times import in_local_years, local_year
from spotwatt.market import FEATURE_GROUPS, KEY_COLUMNS
from spotwatt.models.fitting import (
    BoostParams,
    fit_boosted,
    fits_at_once,
    in_waves,
    training_set,
)
from spotwatt.models.reports import compute_mean_baselines, measure
from spotwatt.models.scoring import score
from spotwatt.operators.splits import RowRange
from spotwatt.sources.storage import create_small_dataframe

_WALK_FORWARD_SCHEMA = """zone STRING, ts TIMESTAMP, local_year INT, target DOUBLE, n_train BIGINT,
    baseline_price DOUBLE, predicted_price DOUBLE"""
_ABLATION_SCHEMA = "left_out STRING, n_features INT, n_holdout BIGINT, baseline_rmse DOUBLE, rmse DOUBLE"


def walk_forward(features_df: DataFrame, params: BoostParams) -> DataFrame:
    """Predict each local year after the first with a model and a mean baseline fitted on prior years only."""
    by_year = features_df.groupBy(local_year("ts").alias("year"))
    n_labelled = count(to_log_scale("target")).alias("n_labelled")
    year_stats = sorted(
        by_year.agg(
            count("*").alias("n_rows"), F.sum("target").alias("total"), n_labelled
        ).collect()
    )
    spark = features_df.sparkSession
    train_sizes = list(accumulate(stats.n_labelled for stats in year_stats[:-1]))

    def predict_year(fold_index: int, n_concurrent_rows: int) -> DataFrame:
        *train_stats, test_stats = year_stats[: fold_index + 2]
        train_df = features_df.where(
            in_local_years("ts", [stats.year for stats in train_stats])
        )
        with training_set(train_df, train_sizes[fold_index], n_concurrent_rows) as data:
            model = fit_boosted(data, params)
        n_train = sum(stats.n_rows for stats in train_stats)
        return score(
            features_df.where(in_local_years("ts", [test_stats.year])), model
        ).select(
            *KEY_COLUMNS,
            lit(test_stats.year).alias("local_year"),
            "target",
            lit(n_train).alias("n_train"),
            lit(sum(stats.total for stats in train_stats) / n_train).alias(
                "baseline_price"
            ),
            "predicted_price",
        )

    prediction_dfs = in_waves(spark, predict_year, [[n_rows] for n_rows in train_sizes])
    return reduce(
        DataFrame.unionByName,
        prediction_dfs,
        create_small_dataframe(spark, [], _WALK_FORWARD_SCHEMA),
    )


def ablate_groups(numbered_df: DataFrame, params: BoostParams) -> DataFrame:
    """Compare holdout RMSE with all features and without each group, to estimate the impact of a feed failure."""
    spark = numbered_df.sparkSession
    training, holdout = RowRange.everything().split()
    [baseline] = compute_mean_baselines(numbered_df, [(training, holdout)])
    with training_set(training.of(numbered_df)) as data:

        def fit_without(group: str) -> dict:
            names = tuple(
                name
                for name in data.feature_names
                if name not in FEATURE_GROUPS.get(group, ())
            )
            model = fit_boosted(replace(data, feature_names=names), params)
            return {
                "left_out": group,
                "n_features": len(names),
                "n_holdout": baseline.n_test,
                "baseline_rmse": baseline.rmse,
                "rmse": measure(holdout.of(numbered_df), model)["rmse"],
            }

        results = map_concurrently(
            spark,
            fit_without,
            ["none", *FEATURE_GROUPS],
            at_most=fits_at_once(spark, data.n_rows),
        )
    return create_small_dataframe(spark, results, _ABLATION_SCHEMA).withColumn(
        "rmse_change", col("rmse") - results[0]["rmse"]
    )
