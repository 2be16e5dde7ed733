"""Check that each stream converges to its batch SQL result regardless of arrival order or failure point."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spotwatt.queries import feeds_sql, streams_sql
from spotwatt.sources.tables import table_path
from spotwatt.streaming.errors import DailyErrorStream
from spotwatt.streaming.feeds import FirstPriceStream, MarketStream, WeatherStream
from spotwatt.streaming.series import ForwardFilledLoadStream, PriceFeatureStream
from spotwatt.streaming.serving import RequestHealthStream, RequestScorer
from tests.support import assert_same_rows, append_to_table, run_sql

# Maps each job to its equivalent batch SQL and a getter for the table it writes last in a micro-batch.
JOBS = {
    MarketStream: (streams_sql.MARKET_ROWS, lambda job: job.market),
    PriceFeatureStream: (streams_sql.PRICE_FEATURES, lambda job: job.derived),
    ForwardFilledLoadStream: (streams_sql.FORWARD_FILLED_LOAD, lambda job: job.derived),
    DailyErrorStream: (streams_sql.DAILY_ERRORS, lambda job: job.errors),
    WeatherStream: (feeds_sql.DEDUPLICATED_WEATHER, lambda job: job.readings),
    FirstPriceStream: (
        feeds_sql.DEDUPLICATED_PRICES,
        lambda job: job.readings[job.feeds[0]],
    ),
    RequestHealthStream: (streams_sql.REQUEST_HEALTH, lambda job: job.counts),
    RequestScorer: (streams_sql.SCORING_RESPONSES, lambda job: job.answers),
}
# Fraction of rows in each input batch. The last holds a few late-arriving rows that affect only some days.
BATCH_FRACTIONS = (0.6, 0.39, 0.01)


def fail(*_):
    raise OSError("stopped for the test")


def run_with_interruptions(spark, kind, source, folder):
    """Run a job on random input batches, failing one micro-batch after its final write and another before it."""
    models_path = table_path(source, "saved_models")
    append_to_table(folder, "saved_models", pq.read_table(models_path))
    create_job = partial(
        kind, spark, f"{folder}/job", *([models_path] if kind is RequestScorer else [])
    )
    input_tables = {
        name: pq.read_table(table_path(source, name)) for name in create_job().inputs
    }

    def append_batch(batch_index):
        for name, table in input_tables.items():
            append_to_table(
                folder,
                name,
                table.filter(
                    np.random.default_rng(0).choice(
                        len(BATCH_FRACTIONS), len(table), p=BATCH_FRACTIONS
                    )
                    == batch_index
                ),
            )

    def run_until_failure(job):
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job.catch_up(str(folder))

    append_batch(0)
    job_failing_after_write = create_job()
    job_failing_after_write.process = lambda *args: fail(
        kind.process(job_failing_after_write, *args)
    )
    run_until_failure(job_failing_after_write)
    create_job().catch_up(str(folder))

    append_batch(1)
    job_failing_mid_batch = create_job()
    JOBS[kind][1](job_failing_mid_batch).put = fail
    run_until_failure(job_failing_mid_batch)

    append_batch(2)
    return create_job().catch_up(str(folder)).toArrow()


@pytest.fixture(scope="module")
def results(spark, tiny_data, tmp_path_factory):
    with ThreadPoolExecutor(len(JOBS)) as pool:
        yield {
            kind: pool.submit(
                run_with_interruptions,
                spark,
                kind,
                tiny_data,
                tmp_path_factory.mktemp("stream"),
            )
            for kind in JOBS
        }


@pytest.mark.parametrize("kind", JOBS)
def test_stream_output_matches_batch_result(results, tiny_data, kind):
    expected = run_sql(JOBS[kind][0], tiny_data)
    assert_same_rows(results[kind].result().select(expected.column_names), expected)
