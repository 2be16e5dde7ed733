import numpy as np
import pandas as pd
import pytest

from spotwatt.operators.quantiles import exact_quantiles, in_memory_quantiles
from tests.support import START, from_pandas, collect_sorted_tuples

QUANTILE_LEVELS = {"lowest": 0.0, "median": 0.5, "q99": 0.99, "highest": 1.0}


def generate_edge_case_distributions():
    rng = np.random.default_rng(0)
    return {
        "constant": np.full(500, 7.0),
        "empty": np.full(3, np.nan),
        "heavy-tailed": rng.standard_cauchy(20_000),
        "jump-at-the-level": np.repeat([1.0, 1e9], [990, 10]),
        "one": np.array([3.0]),
        "ties": rng.integers(0, 4, 3000).astype(float),
        "two-and-a-null": np.array([-100.0, np.nan, -60.0]),
    }


@pytest.mark.parametrize(
    "quantiles",
    [
        in_memory_quantiles,
        exact_quantiles,
        lambda *args: exact_quantiles(*args, rank_error=0.02),
    ],
    ids=["in-memory", "bracketed", "bracketed-by-a-coarse-sketch"],
)
def test_quantiles_are_exact_for_any_distribution(spark, quantiles):
    zones = generate_edge_case_distributions()
    pdf = pd.concat(
        pd.DataFrame({"zone": zone, "ts": START, "price": values})
        for zone, values in zones.items()
    )
    actual = collect_sorted_tuples(
        quantiles(from_pandas(spark, pdf).repartition(16), ["price"], QUANTILE_LEVELS),
        "zone",
    )
    assert [row[0] for row in actual] == list(zones)
    for zone, _, n_values, *quantile_values in actual:
        non_null = zones[zone][~np.isnan(zones[zone])]
        assert n_values == len(non_null)
        assert quantile_values == pytest.approx(
            list(np.quantile(non_null, list(QUANTILE_LEVELS.values())))
            if n_values
            else [None] * 4
        )
