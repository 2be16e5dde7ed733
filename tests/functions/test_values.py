"""Tests for number, JSON and zone code parsing, price clipping, log scaling and regression metrics."""

import math

import pytest
from pyspark.sql.functions import lit

from spotwatt.functions import metrics, parsing, prices
from tests.support import evaluate_column_function, make_df


def test_finite_number_parses_decimal_notation(spark):
    texts = ["1", " -1.5\t", "+.5", "5.", "1e3", "2.5E-1"]
    assert evaluate_column_function(spark, parsing.finite_number, "STRING", texts) == [
        1,
        -1.5,
        0.5,
        5,
        1000,
        0.25,
    ]


def test_malformed_and_non_finite_numbers_parse_to_null(spark):
    texts = [
        None,
        "",
        " ",
        ".",
        "x",
        "1d",
        "1f",
        "0x1p3",
        "1,5",
        "1_0",
        "1e999",
        "NaN",
        "inf",
        "-Infinity",
        "true",
    ]
    assert set(
        evaluate_column_function(spark, parsing.finite_number, "STRING", texts)
    ) == {None}


def test_json_parser_accepts_only_a_single_valid_object(spark):
    def parse(text):
        return parsing.parse_json_object(text, "a STRING")

    assert evaluate_column_function(spark, parse, "STRING", [' {"a": 1}\n', "{}"]) == [
        {"a": "1"},
        {"a": None},
    ]
    # Synthetic, deliberately invalid JSON objects.
    texts = [
        None,
        "",
        "null",
        "1",
        '"a"',
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        "{'a': 1}",
    ]
    texts += [
        '{"a": 1},{"a": 2}',
        '{"a": 1}]}',
        '{"a": 1}],"other":[0',
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
    ]
    assert evaluate_column_function(spark, parse, "STRING", texts) == [None] * len(
        texts
    )


def test_zone_suffix(spark):
    assert evaluate_column_function(
        spark, parsing.zone_suffix, "STRING", ["DE_LU", "FR", "A_B_C"]
    ) == ["de", "fr", "a"]


@pytest.mark.parametrize(
    ("cap", "expected"),
    [
        (100.0, [-50, -50, 10, 100, None]),
        (-60.0, [-60, -55, -50, -50, None]),
        (None, [-50, -50, 10, 1000, None]),
    ],
    ids=["usual", "cap-below-floor", "no-cap"],
)
def test_clipping(spark, cap, expected):
    values = [-120, -55, 10, 1000, None]
    assert (
        evaluate_column_function(
            spark,
            lambda price: prices.clip(price, lit(cap).cast("double")),
            "DOUBLE",
            values,
        )
        == expected
    )


def test_log_scale_round_trip(spark):
    labels = evaluate_column_function(
        spark, prices.to_log_scale, "DOUBLE", [-50, 0, 120, -51, -60]
    )
    assert labels == pytest.approx([0, math.log(51), math.log(171), None, None])
    assert evaluate_column_function(
        spark, prices.from_log_scale, "DOUBLE", labels
    ) == pytest.approx([-50, 0, 120, None, None])


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(10, 12), (20, 18), (30, 33), (40, 40)], (1.75, math.sqrt(4.25), 0.966)),
        ([(0.1, 0.1)] * 3, (0, 0, 1)),
        ([(5, 6), (5, 4)], (1, 1, 0)),
        ([], (None, None, None)),
    ],
    ids=["usual", "constant-and-exact", "constant-and-missed", "no-rows"],
)
def test_regression_metrics(spark, pairs, expected):
    df = make_df(spark, "actual DOUBLE, predicted DOUBLE", *pairs)
    assert tuple(
        df.agg(*metrics.regression_metrics("actual", "predicted")).first()
    ) == pytest.approx(expected)


def test_correlation_with_a_constant_is_null(spark):
    df = make_df(
        spark,
        "x DOUBLE, falling DOUBLE, flat DOUBLE",
        (1, 6, 0.1),
        (2, 4, 0.1),
        (3, 2, 0.1),
    )
    actual = df.agg(
        metrics.correlation("x", "falling"), metrics.correlation("x", "flat")
    ).first()
    assert tuple(actual) == pytest.approx((-1, None))
