"""DuckDB SQL equivalents of :mod:`spotwatt.queries.history`, using simple windows partitioned by zone."""

from spotwatt.market import MEASURE_COLUMNS, PRICE_COLUMNS
from spotwatt.queries.feeds_sql import LOCAL_TS, parse_timestamp, nan_to_null

ZONE_TIME_WINDOW = "PARTITION BY zone ORDER BY ts"
_MEASURES = ", ".join(MEASURE_COLUMNS)


def clip_price(price: str, cap: str) -> str:
    """Return a SQL expression that clips a price to [-50, cap], swapping the bounds if the cap is below -50."""
    return f"if({price} IS NULL, NULL, least(greatest({price}, least(-50, {cap})), greatest(-50, {cap})))"


def _unpivot_measures(series_sql: str, measures: tuple[str, ...]) -> str:
    return f"""SELECT zone, ts, row_number() OVER (PARTITION BY zone, measure ORDER BY ts) AS row_no, measure, amount
        FROM ({series_sql}) UNPIVOT INCLUDE NULLS (amount FOR measure IN ({", ".join(measures)}))"""


def _interpolate_cells(
    series_sql: str, measures: tuple[str, ...] = MEASURE_COLUMNS
) -> str:
    return f"""
    SELECT *, coalesce(amount, v0 + (v1 - v0) * (row_no - r0) / (r1 - r0), v0, v1) AS filled FROM (
        SELECT *, count(*) OVER (PARTITION BY zone, measure) AS n_rows,
            last_value(amount IGNORE NULLS) OVER forward AS v0,
            last_value(amount IGNORE NULLS) OVER backward AS v1,
            max(if(amount IS NULL, NULL, row_no)) OVER forward AS r0,
            min(if(amount IS NULL, NULL, row_no)) OVER backward AS r1
        FROM ({_unpivot_measures(series_sql, measures)})
        WINDOW forward AS (PARTITION BY zone, measure ORDER BY ts),
            backward AS (PARTITION BY zone, measure ORDER BY ts DESC))"""


def clean_series(series_sql: str) -> str:
    """Return a query that interpolates missing values in a series and clips its prices."""
    return f"""
    SELECT zone, ts, {", ".join(f"max(result) FILTER (measure = '{m}') AS {m}" for m in MEASURE_COLUMNS)} FROM (
        SELECT *, if(measure LIKE 'price%', {clip_price("filled", "cap")}, filled) AS result FROM (
            SELECT *, quantile_cont(filled, 0.995) OVER (PARTITION BY zone, measure) AS cap
            FROM ({_interpolate_cells(series_sql)})))
    GROUP BY zone, ts"""


SERIES = f"""
SELECT zone, ts, seq, {", ".join(f"{nan_to_null(m)} AS {m}" for m in MEASURE_COLUMNS)},
    count(*) OVER (PARTITION BY zone, ts) AS copies
FROM (SELECT *, {parse_timestamp("ts_text")} AS ts FROM market_history) WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone, ts ORDER BY seq) = 1"""

NUMBERED_SERIES = f"""
SELECT zone, ts, row_number() OVER ({ZONE_TIME_WINDOW}) AS row_no, seq, price, copies FROM ({SERIES})"""

CLEANED_MARKET = clean_series(SERIES)

EXPORTED_MARKET = f"""
SELECT zone, ts,
    strftime({LOCAL_TS}, '%Y-%m-%d %H:%M:%S') || printf('+%02d:00', ((epoch({LOCAL_TS}) - epoch(ts)) / 3600)::INT)
        AS written_time,
    {_MEASURES}
FROM ({SERIES})"""

NULL_COUNTS = f"""
SELECT zone, coalesce(measure, 'all') AS measure, count(*) AS n_cells, count(*) - count(amount) AS n_missing
FROM ({_unpivot_measures(SERIES, MEASURE_COLUMNS)}) GROUP BY GROUPING SETS ((zone, measure), (zone))"""

PRICE_QUANTILES = f"""
SELECT zone, measure, count(amount) AS n_values,
    quantile_cont(amount, 0.99) AS q99, quantile_cont(amount, 0.995) AS q995
FROM ({_unpivot_measures(SERIES, PRICE_COLUMNS)}) GROUP BY ALL"""

INTERPOLATED_CELLS = f"""
SELECT zone, ts, measure,
    CASE WHEN r0 IS NOT NULL AND r1 IS NOT NULL THEN 'inner' WHEN r1 IS NOT NULL THEN 'leading'
        WHEN r0 IS NOT NULL THEN 'trailing' ELSE 'empty' END AS kind,
    count(*) OVER (PARTITION BY zone, measure, r0) AS gap_rows, filled
FROM ({_interpolate_cells(SERIES)}) WHERE amount IS NULL"""

CLIPPING_SUMMARY = f"""
WITH cells AS ({_interpolate_cells(SERIES, PRICE_COLUMNS)}), bounds AS (
    SELECT zone, measure, quantile_cont(filled, 0.995) AS cap,
        if(cap > -50, -50, cap) AS lower_bound, if(cap < -50, -50, cap) AS upper_bound
    FROM cells GROUP BY zone, measure
)
SELECT zone, measure, lower_bound, upper_bound, count(*) FILTER (filled < lower_bound - 1e-9) AS n_raised,
    count(*) FILTER (filled > upper_bound + 1e-9) AS n_lowered
FROM cells JOIN bounds USING (zone, measure) GROUP BY ALL"""

HOURLY_GRID = f"""
WITH series AS ({SERIES}), whole_hours AS (
    SELECT zone, unnest(range(ceil(epoch(min(ts)) / 3600)::BIGINT, floor(epoch(max(ts)) / 3600)::BIGINT + 1)) AS n
    FROM series GROUP BY zone
)
SELECT zone, ts, seq IS NOT NULL AS observed, {_MEASURES}
FROM (SELECT zone, to_timestamp(n * 3600) AS ts FROM whole_hours) LEFT JOIN series USING (zone, ts)"""

SERIES_GAPS = f"""
SELECT *, (ceil(epoch(after_ts) / 3600) - floor(epoch(before_ts) / 3600) - 1)::BIGINT AS missing_hours
FROM (SELECT zone, lag(ts) OVER ({ZONE_TIME_WINDOW}) AS before_ts, ts AS after_ts FROM ({SERIES}))
WHERE epoch(after_ts) - epoch(before_ts) > 3600"""
