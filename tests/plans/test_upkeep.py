"""Tests for cleaning, merging and incrementally refreshing stored tables."""

import pytest
from pyspark.sql.functions import col, lit

from spotwatt.operators.features import build_feature_series
from spotwatt.plans import cleaning
from spotwatt.plans.features import (
    FeatureReport,
    FeatureStore,
    RefreshReport,
    build_features,
)
from spotwatt.sources.files import read_rows, rejects_path
from tests.support import (
    assert_same_rows,
    collect_column,
    get_file_mtimes,
    from_pandas,
    hour,
    generate_market_data,
    make_df,
    collect_sorted_tuples,
)


def test_cleaning_reports_counts_and_quarantines_unparseable_rows(
    spark, tmp_path, layout
):
    (tmp_path / "raw.csv").write_text(
        "timestamp,price,load_forecast\n"
        "2024-01-01 02:00,30,\n"
        "2024-01-01 00:00,10,1\n"
        "2024-01-01 01:00+01:00,99,\n"
        "2024-01-01 01:00,,\n"
        "?,5,\n"
    )
    report = cleaning.clean_table(spark, f"{tmp_path}/raw.csv", f"{tmp_path}/cleaned")
    assert report == cleaning.CleaningReport(
        n_rows=3, n_missing_cells=3, n_unreadable=1
    )
    assert collect_column(
        read_rows(spark, f"{tmp_path}/cleaned"), "price"
    ) == pytest.approx([10, 20, 29.9])
    assert collect_sorted_tuples(
        spark.read.parquet(rejects_path(f"{tmp_path}/cleaned")).select(
            "ts_text", "price"
        )
    ) == [("?", 5)]


def test_cleaning_imputes_unknown_numeric_columns_and_preserves_non_numeric(
    spark, tmp_path
):
    (tmp_path / "raw.csv").write_text(
        "timestamp,price,gas (EUR.MWh),remark\n"
        "2024-01-01 00:00,1,10,first\n"
        "2024-01-01 01:00,1,,\n"
        "2024-01-01 02:00,1,13,last\n"
    )
    report = cleaning.clean_table(spark, f"{tmp_path}/raw.csv", f"{tmp_path}/cleaned")
    cleaned_df = read_rows(spark, f"{tmp_path}/cleaned", infer=True)
    assert (report.n_missing_cells, collect_column(cleaned_df, "gas (EUR.MWh)")) == (
        1,
        [10, 11.5, 13],
    )
    assert collect_column(cleaned_df, "remark") == ["first", None, "last"]


def test_empty_raw_table_produces_empty_outputs(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        "timestamp,price,load_forecast,solar_forecast,wind_forecast\n"
    )
    assert cleaning.clean_table(
        spark, f"{tmp_path}/raw.csv", f"{tmp_path}/cleaned"
    ) == cleaning.CleaningReport(0, 0, 0)
    assert build_features(
        spark, f"{tmp_path}/cleaned", f"{tmp_path}/features"
    ) == FeatureReport(0, 17)


def test_merge_is_independent_of_batch_order(spark, tmp_path):
    schema = "zone STRING, ts TIMESTAMP, seq LONG, price DOUBLE"
    first_df = make_df(
        spark,
        schema,
        ("a", hour(0), 1, None),
        ("a", hour(1), 4, 40),
        ("a", None, 5, 50),
    )
    second_df = make_df(spark, schema, ("a", hour(0), 2, 20), ("a", hour(1), 3, 30))
    for scenario, batches in {
        "in-order": [first_df, second_df],
        "reversed-and-repeated": [second_df, first_df, second_df],
    }.items():
        for batch_df in batches:
            cleaning.merge_raw_rows(batch_df, f"{tmp_path}/{scenario}")
        merged_df = (
            cleaning.get_market_table(spark, f"{tmp_path}/{scenario}")
            .read()
            .select("ts", "seq", "price", "price_fr")
        )
        assert collect_sorted_tuples(merged_df) == [
            (hour(0), 1, None, None),
            (hour(1), 3, 30, None),
        ]
    with pytest.raises(ValueError, match="seq"):
        cleaning.merge_raw_rows(first_df.drop("seq"), f"{tmp_path}/in-order")


def test_incremental_refresh_matches_full_build_and_keeps_initial_caps(spark, tmp_path):
    market_pdf = generate_market_data({"a": 420, "ended": 180, "new": 400})
    market_pdf.loc[5:400, "load_forecast"] = None
    market_pdf.loc[market_pdf["ts"] == hour(390), "price"] = 5000
    market_pdf.loc[market_pdf["ts"] == hour(391), "price"] = -500
    market_pdf = market_pdf[
        (market_pdf["zone"] != "new") | (market_pdf["ts"] >= hour(200))
    ]
    raw_df = from_pandas(spark, market_pdf)
    store = FeatureStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no feature table"):
        store.read()

    assert store.extend(raw_df.where(col("ts") < hour(200))) == RefreshReport(
        32 + 12, n_late=0
    )
    first_run_mtimes = get_file_mtimes(tmp_path)
    assert store.extend(
        raw_df.where(col("ts").between(hour(190), hour(209)))
    ) == RefreshReport(10, n_late=0)
    assert store.extend(raw_df) == RefreshReport(210 + 32, n_late=0)
    assert store.extend(raw_df) == RefreshReport(0, n_late=0)
    assert first_run_mtimes.items() <= get_file_mtimes(tmp_path).items()

    stored_df = store.read()
    assert_same_rows(
        stored_df.drop("target", "run_no").toArrow(),
        build_feature_series(raw_df).rows().drop("target").toArrow(),
    )
    initial_caps = (
        market_pdf[market_pdf["ts"] < hour(200)].groupby("zone")["price"].quantile(0.99)
    )
    assert dict(collect_sorted_tuples(store.caps())) == pytest.approx(
        initial_caps.to_dict()
    )
    post_warmup_pdf = market_pdf[market_pdf.groupby("zone").cumcount() >= 168]
    assert collect_column(stored_df, "target") == pytest.approx(
        list(
            post_warmup_pdf["price"].clip(
                -50, post_warmup_pdf["zone"].map(initial_caps)
            )
        )
    )


def test_late_rows_are_counted_retained_and_applied_on_rebuild(spark, tmp_path):
    base_df = from_pandas(spark, generate_market_data({"a": 300}))
    revision_df = base_df.where(col("ts") == hour(50)).withColumns(
        {"seq": lit(-1), "price": lit(7.0)}
    )
    raw_df = base_df.union(revision_df)
    store = FeatureStore(spark, f"{tmp_path}/store")
    is_late = col("ts").between(hour(200), hour(209))
    assert store.extend(
        base_df.where(~is_late & (col("ts") < hour(295)))
    ) == RefreshReport(117, n_late=0)
    assert store.extend(raw_df) == RefreshReport(5, n_late=11)
    assert store.extend(raw_df) == RefreshReport(0, n_late=0)
    assert collect_column(store.late_rows(), "ts") == [
        hour(offset) for offset in (50, *range(200, 210))
    ]
    rebuilt_store = store.rebuild(f"{tmp_path}/rebuilt")
    assert_same_rows(
        rebuilt_store.read().drop("run_no").toArrow(),
        build_feature_series(raw_df).rows().toArrow(),
    )
    assert rebuilt_store.late_rows().isEmpty()
