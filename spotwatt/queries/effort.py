"""Spark session settings that control the training budget of the built-in queries.

The defaults are small enough for interactive use without sampling rows. Use ``--conf`` to raise them to the full
budget that the jobs in :mod:`spotwatt.plans` use by default. Every fit records the values it used.
"""

from pyspark.sql import SparkSession

from spotwatt.models.fitting import BoostParams, ForestParams
from spotwatt.models.tuning import SearchSettings
from spotwatt.plans.training import TrainingSettings
from spotwatt.settings import Setting

TREES = Setting("spark.spotwatt.fit.trees", 30)
EARLY_STOPPING_ROUNDS = Setting("spark.spotwatt.fit.patience", 10)
FOLD_TREES = Setting("spark.spotwatt.fit.foldTrees", 60)
ZONE_TREES = Setting("spark.spotwatt.fit.zoneTrees", 15)
FOREST_TREES = Setting("spark.spotwatt.forest.trees", 50)
FOREST_DEPTH = Setting("spark.spotwatt.forest.depth", 10)
SEARCH_TRIALS = Setting("spark.spotwatt.search.trials", 2)
SEARCH_FOLDS = Setting("spark.spotwatt.search.folds", 2)
SEARCH_TREES = Setting("spark.spotwatt.search.trees", 10)
SEARCH_EARLY_STOPPING_ROUNDS = Setting("spark.spotwatt.search.patience", 4)

# Training runs one Spark job per tree level, so the search space's minimum depth gives the most trees for the same cost.
SHALLOW_TREE_DEPTH = 4


def get_boost_params(
    spark: SparkSession, trees_setting: Setting = TREES
) -> BoostParams:
    """Return the hyperparameters for a single gradient boosting fit."""
    return BoostParams(
        n_estimators=trees_setting.of(spark), max_depth=SHALLOW_TREE_DEPTH
    )


def forest(spark: SparkSession) -> ForestParams:
    """Return the tree count and depth for a random forest."""
    return ForestParams(FOREST_TREES.of(spark), FOREST_DEPTH.of(spark))


def training(spark: SparkSession) -> TrainingSettings:
    """Return the settings for the hyperparameter search and the final fit."""
    search = SearchSettings(
        *(
            setting.of(spark)
            for setting in (
                SEARCH_TRIALS,
                SEARCH_FOLDS,
                SEARCH_TREES,
                SEARCH_EARLY_STOPPING_ROUNDS,
            )
        )
    )
    return TrainingSettings(search, patience=search.patience)
