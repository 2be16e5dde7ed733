from datetime import timedelta

import pyarrow as pa
import pytest

from spotwatt.market import KEY_COLUMNS, MEASURE_COLUMNS, WEATHER_COLUMNS
from spotwatt.plans import ingest
from spotwatt.plans.cleaning import CleaningReport, clean_generation
from spotwatt.plans.reingest import MarketStore, ReingestReport
from spotwatt.sources.files import read_rows, rejects_path
from tests.plans.feeds import write_feeds
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    hour,
    append_to_table,
    generate_market_data,
    collect_sorted_tuples,
)


@pytest.fixture
def market():
    """Return six hourly market rows, the first two of which fall in 2023 local time."""
    market_pdf = generate_market_data({"BE": 6})
    return market_pdf.assign(ts=market_pdf["ts"] - timedelta(hours=3))[
        [*KEY_COLUMNS, *MEASURE_COLUMNS]
    ]


def test_ingest_joins_feeds_for_selected_years_and_reports_unusable_payloads(
    spark, tmp_path, market
):
    write_feeds(tmp_path, market)
    append_to_table(
        tmp_path, "weather_payloads", [{"seq": 9, "zone": "be", "body": None}]
    )
    report = ingest.ingest(spark, str(tmp_path), f"{tmp_path}/raw", years=[2024])
    assert report == ingest.IngestReport(
        n_rows=4, n_unusable_payloads=1, absent_measures=()
    )
    output_df = read_rows(spark, f"{tmp_path}/raw")
    assert_same_rows(
        output_df.drop("ts_text").toArrow(),
        pa.Table.from_pandas(market[2:], preserve_index=False),
    )
    assert collect_sorted_tuples(output_df.select("ts_text"))[0] == (
        "2024-01-01 00:00:00+01:00",
    )
    assert collect_sorted_tuples(
        spark.read.parquet(rejects_path(f"{tmp_path}/raw"))
    ) == [(9, "BE", "not_object", None)]


def test_only_price_feed_is_required(spark, tmp_path, market):
    with pytest.raises(FileNotFoundError, match="no price_feed"):
        ingest.ingest(spark, str(tmp_path), f"{tmp_path}/raw")
    write_feeds(tmp_path, market, without=["load_feed", "weather_payloads"])
    report = ingest.ingest(spark, str(tmp_path), f"{tmp_path}/raw")
    assert (report.n_rows, report.absent_measures) == (
        6,
        ("load_forecast", *WEATHER_COLUMNS),
    )


def test_interrupted_backfill_resumes_and_skips_completed_years(
    spark, tmp_path, market, monkeypatch
):
    write_feeds(tmp_path, market)
    output_dir = f"{tmp_path}/backfill"
    original_write_marker = ingest.write_marker

    def fail_on_2024_marker(spark, path, text):
        if "local_year=2024" in path:
            raise InterruptedError
        original_write_marker(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "write_marker", fail_on_2024_marker)
        ingest.backfill(spark, str(tmp_path), output_dir)
    assert collect_sorted_tuples(
        ingest.read_backfill(spark, output_dir).select("local_year")
    ) == [(2023,), (2023,)]

    mtimes_2023 = get_file_mtimes(f"{output_dir}/local_year=2023")
    assert ingest.backfill(spark, str(tmp_path), output_dir) == [2024]
    assert ingest.backfill(spark, str(tmp_path), output_dir) == []
    with pytest.raises(ValueError, match="other zones"):
        ingest.backfill(spark, str(tmp_path), output_dir, zones=["BE"])
    assert get_file_mtimes(f"{output_dir}/local_year=2023") == mtimes_2023
    assert_same_rows(
        ingest.read_backfill(spark, output_dir).drop("local_year").toArrow(),
        pa.Table.from_pandas(market),
    )


def test_single_zone_ingest_includes_neighbour_prices(spark, tmp_path):
    market_pdf = generate_market_data({"BE": 3, "DK": 3})
    write_feeds(tmp_path, market_pdf)
    ingest.ingest(spark, str(tmp_path), f"{tmp_path}/raw", fmt="parquet", zones=["be"])
    expected = pa.Table.from_pandas(market_pdf[:3][[*KEY_COLUMNS, *MEASURE_COLUMNS]])
    assert_same_rows(read_rows(spark, f"{tmp_path}/raw").toArrow(), expected)


def test_zone_reingest_is_idempotent_and_does_not_rewrite_other_zones(spark, tmp_path):
    def append_prices(*rows):
        append_to_table(
            tmp_path,
            "price_feed",
            [dict(zip(("seq", "zone", "ts", "price"), row)) for row in rows],
        )

    store = MarketStore(spark, f"{tmp_path}/store")
    append_prices((1, "BE", hour(-9), 1), (2, "BE", hour(0), 2), (3, "DK", hour(0), 3))
    assert store.ingest(str(tmp_path)) == ReingestReport(1, 3, ())
    first_run_mtimes = get_file_mtimes(store.folder)
    append_prices(
        (4, "BE", hour(1), 4),
        (5, "DK", hour(1), 5),
        (6, "FR", hour(0), 6),
        (7, "FR", hour(-9), 7),
    )
    for _ in range(2):
        assert store.ingest(
            str(tmp_path), ["be", "BE", " dk", "fr"], [2024]
        ) == ReingestReport(2, 2, (" DK", "FR"))
    assert first_run_mtimes.items() <= get_file_mtimes(store.folder).items()
    assert collect_sorted_tuples(
        store.read().select("zone", "price", "price_fr", "run_no")
    ) == [
        ("BE", 1, None, 1),
        ("BE", 2, 6, 2),
        ("BE", 4, None, 2),
        ("DK", 3, None, 1),
    ]


def test_unknown_technologies_are_ingested_and_imputed(spark, tmp_path, layout):
    forecasts = [
        ("Tidal", 0, 1),
        ("Tidal", 9, 5),
        ("tidal", 2, 7),
        *(("a.`b`", offset, None) for offset in (1, 3)),
    ]
    rows = [
        {"zone": "be", "technology": technology, "ts": hour(offset), "forecast_mw": mw}
        for technology, offset, mw in forecasts
    ]
    append_to_table(
        tmp_path,
        "generation_feed",
        [row | {"seq": seq} for seq, row in enumerate(rows)],
    )
    assert (
        ingest.land_generation(spark, str(tmp_path), f"{tmp_path}/landed").count() == 5
    )
    assert clean_generation(
        spark, f"{tmp_path}/landed", f"{tmp_path}/cleaned"
    ) == CleaningReport(15, 12, 0)
    imputed_rows = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/cleaned").select(
            "technology", "ts", "filled_mw"
        )
    )
    assert [mw for *_, mw in imputed_rows] == [1, 2, 3, 4, 5, *[None] * 5, *[7] * 5]
