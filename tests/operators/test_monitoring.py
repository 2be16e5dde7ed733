"""Tests for monitoring logged hyperparameter search trials."""

from spotwatt.operators import trials
from tests.support import make_df, collect_sorted_tuples

FORECAST_LOG_SCHEMA = "model_name STRING, zone STRING, ts TIMESTAMP, forecast_id LONG, predicted_price DOUBLE"
TRIAL_SCHEMA = "trial_id LONG, study_id LONG, trial_no INT, fold_rmse ARRAY<DOUBLE>"


def test_scores_only_complete_trials_and_breaks_ties_by_earliest_trial(spark, layout):
    trial_rows = [
        (1, 1, 0, [0.1] * 4),
        (2, 1, 1, [1, 2, 3, 4, 5]),
        (2, 1, 1, [1, 2, 3, 4, 5]),
        (3, 1, 5, [0, 0, 0, 0, None]),
        (4, 1, 9, [0, 0, 0, 0, float("nan")]),
        (6, 1, 9, [2] * 5),
        (5, 1, 14, [2] * 5),
        (7, 2, 0, None),
    ]
    scored_df = trials.score_trials(make_df(spark, TRIAL_SCHEMA, *trial_rows))
    progress = collect_sorted_tuples(
        trials.with_best_so_far(scored_df).select("trial_id", "cv_rmse", "best_so_far")
    )
    assert progress == [
        (1, None, None),
        (2, 3, 3),
        (3, None, 3),
        (4, None, 2),
        (5, 2, 2),
        (6, 2, 2),
        (7, None, None),
    ]
    assert collect_sorted_tuples(
        trials.select_best_trials(scored_df).select(
            "study_id", "trial_id", "n_complete"
        )
    ) == [(1, 6, 3)]
