"""Trial scoring and best-trial selection for logged hyperparameter searches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    floor,
    isnotnull,
    least,
    lit,
    when,
)

from spotwatt.functions.parsing import nan_to_null
from spotwatt.operators.dedup import first_with_count
from spotwatt.operators.lookup import join_summary
from spotwatt.operators.splits import N_FOLDS
from spotwatt.settings import TASK_ROWS


def score_trials(trials_df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Deduplicate trials and add ``cv_rmse``: the unweighted mean of the fold scores, or null if any is missing."""
    total_rmse = aggregate("fold_rmse", lit(0.0), lambda acc, score: acc + score)
    mean_rmse = when(
        array_size("fold_rmse") == n_folds, nan_to_null(total_rmse / n_folds)
    )
    return trials_df.withColumn("cv_rmse", mean_rmse).drop("fold_rmse").distinct()


def with_best_so_far(scored_df: DataFrame) -> DataFrame:
    """Add ``best_so_far``: the study's lowest score up to and including the row's ``trial_no``.

    The running minimum is computed within blocks of trial numbers and then across blocks, so that no task has to
    hold a whole study.
    """
    scores_df = scored_df.groupBy("study_id", "trial_no").agg(
        F.min("cv_rmse").alias("score")
    )
    scores_df = scores_df.withColumn(
        "block", floor(col("trial_no") / TASK_ROWS.of(scored_df.sparkSession))
    )
    preceding_window = (
        Window.partitionBy("study_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_df = scores_df.groupBy("study_id", "block").agg(
        F.min(F.min("score")).over(preceding_window).alias("best_before")
    )
    best_in_block = F.min("score").over(
        Window.partitionBy("study_id", "block").orderBy("trial_no")
    )
    running_min_df = scores_df.join(blocks_df, ["study_id", "block"]).select(
        "study_id", "trial_no", least("best_before", best_in_block).alias("best_so_far")
    )
    return join_summary(
        scored_df, running_min_df, ["study_id", "trial_no"], salt_by="trial_id"
    )


def select_best_trials(scored_df: DataFrame) -> DataFrame:
    """Return each study's best complete trial and its count of complete trials. Ties go to the earliest trial."""
    complete_df = scored_df.where(isnotnull("cv_rmse"))
    return first_with_count(
        complete_df, "n_complete", ["study_id"], ["cv_rmse", "trial_no", "trial_id"]
    )
