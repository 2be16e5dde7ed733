"""End-to-end pipeline and CLI tests."""

import re

import pytest

from spotwatt import cli
from spotwatt.market import FEATURES
from spotwatt.models.store import load_model
from spotwatt.plans.retraining import retrain
from spotwatt.sources.files import read_csv, read_rows
from tests.plans.feeds import write_feeds
from tests.support import (
    collect_column,
    from_pandas,
    generate_market_data,
    collect_sorted_tuples,
)

MINIMAL_TRAINING_ARGS = ["--trials", "2", "--folds", "2", "--max-trees", "1"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a directory of source feeds with the output of a full pipeline run under ``out``."""
    data_dir = tmp_path_factory.mktemp("application")
    write_feeds(data_dir, generate_market_data({"BE": 500}))
    assert (
        cli.main(["run", str(data_dir), f"{data_dir}/out", *MINIMAL_TRAINING_ARGS]) == 0
    )
    return data_dir


def test_tune_on_all_fits_final_model_on_full_training_range(spark, folder, caplog):
    options = ["--trials", "1", "--folds", "1", "--max-trees", "1", "--tune-on-all"]
    assert (
        cli.main(
            ["train", f"{folder}/out/features", f"{folder}/tuned-on-all", *options]
        )
        == 0
    )
    # The single fold runs early stopping within half of all rows, then refits on that half.
    # The final fit uses the holdout for early stopping.
    n_rows = 500 - 168
    fit_row_counts = [
        int(count)
        for count in re.findall(r"fitting boosted trees to (\d+) rows", caplog.text)
    ]
    assert sorted(fit_row_counts) == [
        n_rows // 2 * 4 // 5,
        n_rows // 2,
        n_rows * 4 // 5,
    ]


def test_batch_scores_match_forecast(spark, folder):
    assert (
        cli.main(
            [
                "score",
                f"{folder}/out/features",
                f"{folder}/out/training/model",
                f"{folder}/scores",
            ]
        )
        == 0
    )
    scores = collect_column(spark.read.parquet(f"{folder}/scores"), "predicted_price")
    assert len(scores) == 500 - 168
    assert scores[-5:] == collect_column(
        read_rows(spark, f"{folder}/out/forecast"), "predicted_price"
    )


def test_zone_models_are_saved_with_feature_order_and_metrics(spark, folder):
    assert (
        cli.main(
            [
                "train-zones",
                f"{folder}/out/features",
                f"{folder}/zones",
                "--max-trees",
                "3",
            ]
        )
        == 0
    )
    [model] = spark.read.parquet(f"{folder}/zones/models").collect()
    assert (model.zone, model.feature_names) == ("BE", list(FEATURES))
    assert spark.read.parquet(f"{folder}/zones/accuracy").first().r2 > 0.9


def test_query_command_writes_named_report(spark, folder):
    assert cli.main(["query", "feed_coverage", str(folder), f"{folder}/coverage"]) == 0
    assert collect_sorted_tuples(spark.read.parquet(f"{folder}/coverage"))[0] == (
        "BE",
        2024,
        500,
        500,
        500,
        500,
        500,
    )


def test_retraining_publishes_only_when_history_has_grown(spark, folder):
    for _ in range(2):
        assert (
            cli.main(
                [
                    "retrain",
                    f"{folder}/out/raw",
                    f"{folder}/models",
                    f"{folder}/log",
                    "--max-trees",
                    "1",
                ]
            )
            == 0
        )
        assert load_model(spark, f"{folder}/models").model_id == 1


@pytest.mark.parametrize(
    ("command", "absent"),
    [
        ("ingest {0} {0}", "price_feed"),
        ("backfill {0} {0} --years 2024", "price_feed"),
        ("reingest {0} {0} --zones be", "price_feed"),
        ("land-generation {0} {0}", "generation_feed"),
        ("clean-generation {0} {0}", "generation table"),
        ("rebuild {0} {0}", "feature table"),
        ("fit {0} {0}", "feature table"),
        ("land-prices {0} {0}", "price_feed"),
        ("import-exports {0} {0}", "csv_exports"),
        ("merge {0} {0}", "market table"),
        ("clean {0} {0} {0}", "market table"),
        ("features {0} {0} --regularize", "market table"),
        ("refresh {0} {0}", "market table"),
        ("train {0} {0}", "feature table"),
        ("forecast {0} {0} {0}", "feature table"),
        ("validate {0} {0}", "score_requests"),
        ("serve {0} {0} {0}", "saved model"),
        ("live {0} {0} {0}", "saved model"),
        ("stream carried-load {0} {0}", "load_feed"),
    ],
)
def test_command_fails_and_logs_missing_input(spark, tmp_path, caplog, command, absent):
    assert cli.main([arg.format(tmp_path / "nothing") for arg in command.split()]) == 1
    assert f"no {absent} at {tmp_path}/nothing" in caplog.text
