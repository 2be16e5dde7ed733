"""Tests for scoring request validation. All request bodies, including the malformed ones, are synthetic."""

import json

from spotwatt.market import FEATURES
from spotwatt.plans.prediction import validate_and_store_requests
from spotwatt.sources.requests import validate_requests
from tests.support import START, append_to_table, make_df, collect_sorted_tuples

VALID_FEATURES = dict.fromkeys(FEATURES, 1)


def make_request_body(without=(), **overrides):
    return json.dumps(
        {
            name: value
            for name, value in (VALID_FEATURES | overrides).items()
            if name not in without
        }
    )


def verdicts(spark, *bodies):
    validated_df = validate_requests(
        make_df(spark, "request_id LONG, body STRING", *enumerate(bodies))
    )
    rows = collect_sorted_tuples(
        validated_df.select(
            "request_id", "status", "missing_fields", "mistyped_fields"
        ),
        "request_id",
    )
    return [row[1:] for row in rows]


def test_accepts_coercible_values_and_json_variations(spark):
    bodies = [
        make_request_body(),
        make_request_body(remark={"nested": ["é"]}, corrupt="no", _end_of_text="x"),
        make_request_body(hour_sin=" 1.5 ", hour_cos="-2e-1"),
        make_request_body(day_of_week=3.0, is_holiday="1"),
        json.dumps(dict(reversed(VALID_FEATURES.items())), indent=2),
        '{"hour_sin": "bad", ' + make_request_body()[1:],
    ]
    assert verdicts(spark, *bodies) == [("valid", [], [])] * len(bodies)


def test_invalid_values_are_reported_as_mistyped(spark):
    bodies = [
        make_request_body(hour_sin=value)
        for value in (None, "x", "", "NaN", "1e999", True, [1], {"value": 1})
    ]
    bodies.append(make_request_body()[:-1] + ', "hour_sin": null}')
    assert verdicts(spark, *bodies) == [("invalid", [], ["hour_sin"])] * len(bodies)


def test_validation_errors_are_listed_in_feature_order(spark):
    invalid_body = make_request_body(
        without=["price_lag_24", "hour_cos"], HOUR_COS=1, is_weekend=0.5, hour_sin=None
    )
    assert verdicts(spark, invalid_body, "{}") == [
        ("invalid", ["hour_cos", "price_lag_24"], ["hour_sin", "is_weekend"]),
        ("invalid", list(FEATURES), []),
    ]


def test_body_is_malformed_unless_single_json_object(spark):
    bodies = [
        None,
        "",
        "null",
        "7",
        f"[{make_request_body()}]",
        make_request_body()[:-1],
        make_request_body() + make_request_body(),
        make_request_body(hour_sin=float("nan")),
    ]
    bodies += [
        make_request_body() + ',{"_end_of_text":true}]} junk',
        '{}],"items":[' + make_request_body(),
    ]
    assert verdicts(spark, *bodies) == [("malformed", [], [])] * len(bodies)


def test_requests_are_stored_with_typed_columns_or_quarantined_with_reason(
    spark, tmp_path
):
    requests = [(1, make_request_body(day_of_week=3.0))] * 2 + [
        (2, make_request_body(day_of_week=1e300)),
        (3, make_request_body(hour_sin="x")),
    ]
    append_to_table(
        tmp_path,
        "score_requests",
        [
            {"request_id": request_id, "sent_at": START, "body": body}
            for request_id, body in requests
        ],
    )
    validate_and_store_requests(spark, str(tmp_path), f"{tmp_path}/sorted")
    accepted_df = spark.read.parquet(f"{tmp_path}/sorted/verdict=accepted")
    assert accepted_df.select(*FEATURES).dtypes == [
        (name, "double") for name in FEATURES
    ]
    assert collect_sorted_tuples(accepted_df.select("request_id", "day_of_week")) == [
        (1, 3),
        (2, 1e300),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/sorted/verdict=quarantined")
    assert collect_sorted_tuples(
        quarantined_df.select("request_id", "body", "reason")
    ) == [(*requests[-1], "mistyped: hour_sin")]
