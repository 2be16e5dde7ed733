import json

from spotwatt.sources import weather
from tests.support import hour, make_df, collect_sorted_tuples

TIMES = ["2024-01-01T01:00", "2024-01-01T00:00"]


def make_payload_body(**hourly):
    return json.dumps({"latitude": 50.85, "hourly": hourly})


def parse_bodies(spark, *bodies):
    rows = [(seq, "be", body) for seq, body in enumerate(bodies)]
    return weather.parse_payloads(
        make_df(spark, "seq LONG, zone STRING, body STRING", *rows)
    )


def test_each_payload_gets_first_matching_status(spark):
    # Synthetic API responses, deliberately corrupted for this test.
    bodies_by_status = {
        "not_object": [
            None,
            "",
            "<html>",
            "[]",
            make_payload_body(time=TIMES)[:-1],
            make_payload_body(time=TIMES) + "}",
        ],
        "no_times": [
            '{"error": true}',
            '{"hourly": []}',
            '{"hourly": null}',
            '{"Hourly": {"time": []}}',
            json.dumps({"hourly": json.dumps({"time": TIMES})}),
            make_payload_body(time="2024-01-01T00:00"),
            make_payload_body(time=None, temperature_2m="warm"),
        ],
        "bad_lists": [
            make_payload_body(time=TIMES, temperature_2m=[1]),
            make_payload_body(time=TIMES, temperature_2m=[1, "2"]),
            make_payload_body(time=TIMES, temperature_2m=[1, "NaN"]),
            make_payload_body(time=TIMES, temperature_2m=[1, True]),
            make_payload_body(time=TIMES, temperature_2m=[1, [2]]),
            make_payload_body(temperature_2m={"time": 1}, time=TIMES),
            make_payload_body(time=TIMES, temperature_2m=None),
            make_payload_body(time=["soon"], temperature_2m=5),
        ],
        "bad_time": [
            make_payload_body(time=[TIMES[0], None]),
            make_payload_body(time=["soon"]),
            make_payload_body(time=[1704067200]),
            make_payload_body(time=[TIMES]),
        ],
        "ok": [
            make_payload_body(time=[]),
            make_payload_body(time=TIMES, temperature_2m=[None, 2]),
            make_payload_body(time=TIMES, cloud_cover="any"),
        ],
    }
    expected = [
        (body, status) for status, bodies in bodies_by_status.items() for body in bodies
    ]
    actual = collect_sorted_tuples(
        parse_bodies(spark, *[body for body, _ in expected]).select("seq", "status")
    )
    assert [(expected[seq][0], status) for seq, status in actual] == expected


def test_arrays_are_exploded_to_rows_and_short_arrays_are_rejected(spark):
    parsed_df = parse_bodies(
        spark,
        make_payload_body(
            direct_radiation=[7, 8, 9],
            time=[*TIMES, TIMES[0]],
            temperature_2m=[1.5, None, 3],
        ),
        make_payload_body(time=TIMES, temperature_2m=[1]),
        make_payload_body(time=[]),
    )
    assert collect_sorted_tuples(weather.readings(parsed_df)) == [
        (0, 0, "BE", hour(1), 1.5, None, None, 7),
        (0, 1, "BE", hour(0), None, None, None, 8),
        (0, 2, "BE", hour(1), 3, None, None, 9),
    ]
    assert collect_sorted_tuples(weather.audit_payloads(parsed_df)) == [
        (0, "BE", "ok", 3, hour(0), hour(1), 2),
        (1, "BE", "bad_lists", None, None, None, None),
        (2, "BE", "ok", 0, None, None, 4),
    ]
    assert collect_sorted_tuples(weather.get_unusable_payloads(parsed_df)) == [
        (1, "BE", "bad_lists", make_payload_body(time=TIMES, temperature_2m=[1]))
    ]
