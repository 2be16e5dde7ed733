"""Tests for drift, measured as the Kolmogorov-Smirnov distance between a zone's training and holdout sets."""

import numpy as np
import pandas as pd
import pytest

from spotwatt.operators.drift import compute_drift
from tests.support import from_pandas, collect_sorted_tuples

COLUMNS = ["constant", "noise", "rising", "ties"]


def make_zone_data(zone, n_rows):
    rng = np.random.default_rng(n_rows)
    values = {
        "constant": 1.0,
        "noise": rng.normal(size=n_rows),
        "rising": np.arange(n_rows),
    }
    values["ties"] = rng.choice([-0.0, 0.0, 1e-8, 2.0], n_rows)
    return pd.DataFrame(
        {"zone": zone, "row_no": np.arange(n_rows) + 1, "n_rows": n_rows} | values
    )


def test_ks_distances_are_exact_in_short_and_long_zones(spark, layout):
    zones = {"a": make_zone_data("a", 300), "b": make_zone_data("b", 3)}
    expected = []
    for zone, zone_data in zones.items():
        for column in COLUMNS:
            train, holdout = np.split(
                zone_data[column].round(6).to_numpy(), [len(zone_data) * 4 // 5]
            )
            distance = max(
                abs(np.mean(train <= x) - np.mean(holdout <= x))
                for x in [*train, *holdout]
            )
            expected.append(
                (zone, column, len(train), len(holdout), pytest.approx(distance))
            )
    df = from_pandas(spark, pd.concat([*zones.values(), make_zone_data("lone", 1)]))
    assert collect_sorted_tuples(compute_drift(df, COLUMNS)) == expected


def test_short_zones_are_not_unpivoted(spark, capsys):
    compute_drift(from_pandas(spark, make_zone_data("a", 300)), COLUMNS).explain()
    plan = capsys.readouterr().out
    assert "Expand" not in plan and "Aggregate" not in plan
