"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from spotwatt.market import YEARS
from spotwatt.models.fitting import BoostParams
from spotwatt.models.tuning import SearchSettings
from spotwatt.plans import (
    application,
    cleaning,
    features,
    ingest,
    prediction,
    reingest,
    retraining,
    training,
)
from spotwatt.queries.catalog import describe, discover_queries
from spotwatt.session import build_session
from spotwatt.sources.files import read_market_rows, read_rows, write_table
from spotwatt.streaming.errors import DailyErrorStream
from spotwatt.streaming.feeds import FirstPriceStream, MarketStream, WeatherStream
from spotwatt.streaming.job import StreamJob
from spotwatt.streaming.live import LiveForecaster
from spotwatt.streaming.series import ForwardFilledLoadStream, PriceFeatureStream
from spotwatt.streaming.serving import RequestHealthStream, RequestScorer

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

_TABLE_STREAMS = {
    "prices": FirstPriceStream,
    "weather": WeatherStream,
    "market": MarketStream,
    "price-features": PriceFeatureStream,
    "carried-load": ForwardFilledLoadStream,
    "daily-errors": DailyErrorStream,
    "request-health": RequestHealthStream,
}

_ARGUMENTS = {
    "data": {"help": "folder of the landed tables"},
    "market": {
        "nargs": "+",
        "help": "market table, CSV or Parquet; of several paths, the first that exists",
    },
    "features": {"help": "feature table, CSV or Parquet"},
    "store": {"help": "feature table that refresh has been extending"},
    "generation": {"help": "generation table from land-generation"},
    "models": {"help": "table of saved models, in which the highest id is in service"},
    "run_log": {"help": "table of logged runs"},
    "output": {"help": "folder to write to"},
    "table": {"choices": list(_TABLE_STREAMS), "help": "the table to keep up to date"},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "one of the results listed below",
    },
    "--years": {
        "type": int,
        "nargs": "+",
        "default": YEARS,
        "help": "local years to take",
    },
    "--zones": {"nargs": "+", "help": "zones to take; by default, all"},
    "--format": {
        "choices": ["csv", "parquet"],
        "default": "csv",
        "help": "format of the written tables",
    },
    "--regularize": {
        "action": "store_true",
        "help": "put zones on an hourly grid, filled and clipped, first",
    },
    "--use-cleaned": {
        "action": "store_true",
        "help": "build features from the cleaned table, not the raw one",
    },
    "--trials": {
        "type": int,
        "default": SearchSettings.n_trials,
        "help": "parameter sets to try",
    },
    "--folds": {
        "type": int,
        "default": SearchSettings.n_folds,
        "help": "expanding folds per parameter set",
    },
    "--max-trees": {"type": int, "help": "cap on the trees of every fit"},
    "--patience": {
        "type": int,
        "default": training.TrainingSettings.patience,
        "help": "patience of the final fit",
    },
    "--tune-on-all": {
        "action": "store_true",
        "help": "let search and stopping see the holdout",
    },
    "--rows": {
        "type": int,
        "default": prediction.FORECAST_ROWS,
        "help": "latest rows per zone",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; by default, stop when caught up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files of each input in one micro-batch",
    },
    "--follow-models": {
        "action": "store_true",
        "help": "switch to a newer model as soon as it is published",
    },
}

_commands: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _commands[name] = (handler, arguments)
        return handler

    return register


_TRAINING_OPTIONS = (
    "--trials",
    "--folds",
    "--max-trees",
    "--patience",
    "--tune-on-all",
)
_STREAM_OPTIONS = ("--every", "--files-per-batch")


def _build_training_settings(args: Namespace) -> training.TrainingSettings:
    search_settings = SearchSettings(
        n_trials=args.trials, n_folds=args.folds, max_trees=args.max_trees
    )
    return training.TrainingSettings(search_settings, args.patience, args.tune_on_all)


def _build_boost_params(args: Namespace) -> BoostParams:
    return SearchSettings(max_trees=args.max_trees).capped(BoostParams())


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    job.start(
        args.data, every=args.every, files_per_batch=args.files_per_batch
    ).awaitTermination()


@_register_command(
    "run", "data", "output", "--years", "--format", "--use-cleaned", *_TRAINING_OPTIONS
)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Ingest, clean, build features, train and forecast; a restart reruns only the necessary stages."""
    settings = application.RunSettings(
        tuple(args.years), args.format, args.use_cleaned, _build_training_settings(args)
    )
    application.run_all(spark, args.data, args.output, settings)


@_register_command("ingest", "data", "output", "--years", "--zones", "--format")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Join the feeds into the raw market table."""
    ingest.ingest(spark, args.data, args.output, args.years, args.format, args.zones)


@_register_command("backfill", "data", "output", "--years", "--zones")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the raw market table year by year, skipping completed years."""
    ingest.backfill(spark, args.data, args.output, args.years, args.zones)


@_register_command("reingest", "data", "output", "--years", "--zones")
def _reingest(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the selected zones in an existing raw table without rewriting the others."""
    reingest.MarketStore(spark, args.output).ingest(args.data, args.zones, args.years)


@_register_command("land-prices", "data", "output", "--years")
def _land_prices(spark: SparkSession, args: Namespace) -> None:
    """Write the first-delivered prices, laid out for queries by zone and period."""
    ingest.land_prices(spark, args.data, args.output, args.years)


@_register_command("land-generation", "data", "output")
def _land_generation(spark: SparkSession, args: Namespace) -> None:
    """Write the generation forecasts for all technologies, one row per zone and timestamp."""
    ingest.land_generation(spark, args.data, args.output)


@_register_command("clean-generation", "generation", "output")
def _clean_generation(spark: SparkSession, args: Namespace) -> None:
    """Fill the gaps of every technology in a generation table."""
    cleaning.clean_generation(spark, args.generation, args.output)


@_register_command("import-exports", "data", "output")
def _import_exports(spark: SparkSession, args: Namespace) -> None:
    """Union the raw CSV exports by column name and quarantine invalid records."""
    ingest.import_exports(spark, args.data, args.output)


@_register_command("merge", "market", "output")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of raw rows into a stored market table."""
    cleaning.merge_raw_rows(read_rows(spark, args.market, "market table"), args.output)


@_register_command("clean", "market", "output", "--format")
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate rows, fill missing values and clip price outliers."""
    cleaning.clean_table(spark, args.market, args.output, args.format)


@_register_command("features", "market", "output", "--format", "--regularize")
def _features(spark: SparkSession, args: Namespace) -> None:
    """Build the feature table with the target and 26 features."""
    features.build_features(
        spark, args.market, args.output, args.format, args.regularize
    )


@_register_command("refresh", "market", "output")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Extend a stored feature table with the raw rows that are new to it."""
    features.FeatureStore(spark, args.output).extend(
        read_market_rows(spark, args.market)
    )


@_register_command("rebuild", "store", "output")
def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Build a refreshed feature table anew, with the late rows that it had to set aside."""
    features.FeatureStore(spark, args.store).rebuild(args.output)


@_register_command("train", "features", "output", *_TRAINING_OPTIONS)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Tune hyperparameters, then fit, evaluate and save the final model and write its reports."""
    training.train(spark, args.features, args.output, _build_training_settings(args))


@_register_command("fit", "features", "output", "--max-trees")
def _fit(spark: SparkSession, args: Namespace) -> None:
    """Fit and publish the production model with default hyperparameters, without tuning."""
    training.fit_final(spark, args.features, args.output, _build_boost_params(args))


@_register_command("train-zones", "features", "output", "--max-trees")
def _train_zones(spark: SparkSession, args: Namespace) -> None:
    """Fit and save one model per zone, and evaluate each on its own holdout set."""
    training.train_per_zone(
        spark, args.features, args.output, _build_boost_params(args)
    )


@_register_command(
    "retrain", "market", "models", "run_log", "--max-trees", "--patience"
)
def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain on the updated history and publish the new model if it outperforms the production model."""
    history_df = read_market_rows(spark, args.market)
    retraining.retrain(
        history_df, args.models, args.run_log, _build_boost_params(args), args.patience
    )


@_register_command("forecast", "features", "models", "output", "--rows")
def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Write price predictions for each zone's latest rows as CSV."""
    prediction.forecast(spark, args.features, args.models, args.output, args.rows)


@_register_command("score", "features", "models", "output")
def _score(spark: SparkSession, args: Namespace) -> None:
    """Write price predictions for all feature rows as Parquet."""
    prediction.score_table(spark, args.features, args.models, args.output)


@_register_command("validate", "data", "output")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the landed scoring requests and split them into accepted and quarantined records."""
    prediction.validate_and_store_requests(spark, args.data, args.output)


@_register_command(
    "serve", "data", "models", "output", "--follow-models", *_STREAM_OPTIONS
)
def _serve(spark: SparkSession, args: Namespace) -> None:
    """Respond to each incoming scoring request with a predicted price or a rejection."""
    _run_streaming_job(
        RequestScorer(spark, args.output, args.models, args.follow_models), args
    )


@_register_command("live", "data", "models", "output", *_STREAM_OPTIONS)
def _live(spark: SparkSession, args: Namespace) -> None:
    """Emit a forecast for each hour as soon as all its features are available from the four feeds."""
    _run_streaming_job(LiveForecaster(spark, args.output, args.models), args)


@_register_command("stream", "table", "data", "output", *_STREAM_OPTIONS)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as new input arrives."""
    _run_streaming_job(_TABLE_STREAMS[args.table](spark, args.output), args)


@_register_command("query", "name", "data", "output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, such as a data quality or accuracy report, and write the result as Parquet."""
    write_table(discover_queries()[args.name](spark, args.data), args.output)


def build_parser() -> ArgumentParser:
    """Build the parser for all subcommands. The parsed arguments expose the selected handler as ``run``."""
    parser = ArgumentParser(
        prog="spotwatt",
        description="Day-ahead electricity price forecasting on Apache Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (handler, arguments) in _commands.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler, job=name)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.choices["query"].epilog = describe()
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code. A missing input is logged as a one-line error; other errors propagate."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spotwatt").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"spotwatt {args.job}")
    try:
        args.run(spark, args)
    except FileNotFoundError as error:
        logger.error("%s failed: %s", args.job, error)
        return 1
    return 0
