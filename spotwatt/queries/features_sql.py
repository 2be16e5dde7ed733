"""DuckDB SQL equivalents of :mod:`spotwatt.queries.features`, using simple windows partitioned by zone."""

from spotwatt.market import FEATURE_GROUPS, FEATURES, SUPPLY_COLUMNS
from spotwatt.queries.feeds_sql import LOCAL_TS, parse_timestamp
from spotwatt.queries.history_sql import (
    HOURLY_GRID,
    ZONE_TIME_WINDOW,
    SERIES,
    clean_series,
    clip_price,
)

_FEATURES = ", ".join(FEATURES)

# Simplified Easter date formula, valid from 1900 to 2099.
_PASCHAL_MOON_OFFSET = f"((19 * (year({LOCAL_TS}) % 19) + 24) % 30)"
_PASCHAL_FULL_MOON = f"(make_date(year({LOCAL_TS}), 3, 21) + ({_PASCHAL_MOON_OFFSET} - {_PASCHAL_MOON_OFFSET} // 28)::INT)"
IS_HOLIDAY = f"""(
    strftime({LOCAL_TS}, '%m-%d') IN ('01-01', '05-01', '07-21', '08-15', '11-01', '11-11', '12-25')
    OR {LOCAL_TS}::DATE - {_PASCHAL_FULL_MOON} - (7 - dayofweek({_PASCHAL_FULL_MOON})) IN (0, 1, 39, 49, 50))"""


def with_features(series_sql: str) -> str:
    """Return a query that adds the target and feature columns to a series, keeping rows with nulls."""
    forward_fill_exprs = ", ".join(
        f"coalesce(last_value({m} IGNORE NULLS) OVER ({ZONE_TIME_WINDOW}), 0) AS {m}"
        for m in SUPPLY_COLUMNS
    )
    neighbor_lag_exprs = ", ".join(
        f"lag(price_{suffix}, 24) OVER w AS price_{suffix}_lag_24, lag(price - price_{suffix}, 24) OVER w AS spread_be_{suffix}_lag_24"
        for suffix in ("fr", "de", "nl")
    )
    return f"""
    SELECT *, {clip_price("price", "cap")} AS target, row_number() OVER w AS position,
        hour({LOCAL_TS})::INT AS local_hour, month({LOCAL_TS})::INT AS local_month,
        sin(2 * pi() * hour({LOCAL_TS}) / 24) AS hour_sin, cos(2 * pi() * hour({LOCAL_TS}) / 24) AS hour_cos,
        (isodow({LOCAL_TS}) - 1)::INT AS day_of_week, (isodow({LOCAL_TS}) > 5)::INT AS is_weekend,
        {IS_HOLIDAY}::INT AS is_holiday,
        solar_forecast + wind_forecast AS renewable_total,
        load_forecast - (solar_forecast + wind_forecast) AS net_load_forecast,
        load_forecast - (solar_forecast + wind_forecast) AS non_renewable_needed,
        load_forecast - lag(load_forecast, 24) OVER w AS load_trend_24h,
        {neighbor_lag_exprs},
        {", ".join(f"lag(price, {n}) OVER w AS price_lag_{n}" for n in (24, 48, 168))},
        if(count(price) OVER day_before = 24, avg(price) OVER day_before, NULL) AS price_mean_24h,
        if(count(price) OVER day_before = 24, stddev_samp(price) OVER day_before, NULL) AS price_std_24h
    FROM (SELECT * REPLACE ({forward_fill_exprs}), quantile_cont(price, 0.99) OVER (PARTITION BY zone) AS cap FROM ({series_sql}))
    WINDOW w AS ({ZONE_TIME_WINDOW}), day_before AS ({ZONE_TIME_WINDOW} ROWS BETWEEN 47 PRECEDING AND 24 PRECEDING)"""


def select_complete_rows(series_sql: str) -> str:
    """The feature table of a series."""
    not_null_condition = " AND ".join(
        f"{name} IS NOT NULL" for name in ("target", *FEATURES)
    )
    return f"SELECT zone, target, ts, {_FEATURES} FROM ({with_features(series_sql)}) WHERE {not_null_condition}"


def accuracy_metrics(actual: str, predicted: str) -> str:
    """Return the SQL aggregate expressions for MAE, RMSE and R-squared."""
    mse = f"avg(pow({predicted} - {actual}, 2))"
    return f"""avg(abs({predicted} - {actual})) AS mae, sqrt({mse}) AS rmse,
        if(min({actual}) = max({actual}), (sqrt({mse}) < 1e-9)::DOUBLE, 1 - {mse} / var_pop({actual})) AS r2"""


UNFILTERED_FEATURES = with_features(SERIES)
FEATURE_TABLE = select_complete_rows(SERIES)
GRID_FEATURE_TABLE = select_complete_rows(clean_series(HOURLY_GRID))

FEATURE_TABLE_SUMMARY = f"""
SELECT zone, count(*) AS n_rows, 26 AS n_features, min(ts) AS first_ts, max(ts) AS last_ts,
    min(target) AS min_target, max(target) AS max_target
FROM ({FEATURE_TABLE}) GROUP BY zone"""

CALENDAR_FIELDS = f"""
SELECT zone, ts, local_hour, day_of_week, local_month, is_weekend, is_holiday, hour_sin, hour_cos
FROM ({UNFILTERED_FEATURES})"""

SUPPLY_AND_DEMAND = f"""
SELECT zone, ts, {", ".join(SUPPLY_COLUMNS)}, renewable_total, net_load_forecast, non_renewable_needed, load_trend_24h
FROM ({UNFILTERED_FEATURES})"""

PRICE_HISTORY = f"SELECT zone, ts, {', '.join(FEATURE_GROUPS['price_history'])} FROM ({UNFILTERED_FEATURES})"
NEIGHBOR_HISTORY = f"SELECT zone, ts, {', '.join(FEATURE_GROUPS['neighbors'])} FROM ({UNFILTERED_FEATURES})"

LABEL = "ln(if(target > -51, target + 51, NULL))"
LOG_TARGET = f"SELECT zone, ts, price, target, {LABEL} AS label, exp({LABEL}) - 51 AS restored FROM ({UNFILTERED_FEATURES})"

DESIGN_MATRIX = f"""
SELECT zone, ts, [{_FEATURES}]::DOUBLE[] AS features, target, {LABEL} AS label FROM ({FEATURE_TABLE})"""

_NUMBERED = f"""
SELECT *, row_number() OVER ({ZONE_TIME_WINDOW}) AS row_no, count(*) OVER (PARTITION BY zone) AS n
FROM ({FEATURE_TABLE})"""

HOLDOUT_ROWS = f"SELECT * FROM ({_NUMBERED}) WHERE row_no > floor(0.8 * n)"

HOLDOUT_ROLES = f"""
SELECT zone, ts, row_no, if(row_no <= floor(0.8 * n), 'train', 'holdout') AS role FROM ({_NUMBERED})"""

_FOLD_ROWS = f"""
SELECT *, if(row_no <= n - (5 - fold_no) * (n // 6), 'train', 'validate') AS role
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold_no FROM ({_NUMBERED}))
WHERE n >= 6 AND row_no <= n - (4 - fold_no) * (n // 6)"""

FOLD_ROLES = f"SELECT zone, fold_no, ts, role FROM ({_FOLD_ROWS})"

BASELINE_CROSS_VALIDATION = f"""
SELECT zone, fold_rows, avg(of_mean) AS cv_rmse_mean, avg(of_lag) AS cv_rmse_lag_24 FROM (
    SELECT zone, fold_no, count(*) AS fold_rows,
        sqrt(avg(pow(target - train_mean, 2))) AS of_mean, sqrt(avg(pow(target - price_lag_24, 2))) AS of_lag
    FROM (
        SELECT *, avg(target) FILTER (role = 'train') OVER (PARTITION BY zone, fold_no) AS train_mean
        FROM ({_FOLD_ROWS}))
    WHERE role = 'validate' GROUP BY zone, fold_no)
GROUP BY zone, fold_rows"""

FEATURE_CELLS = f"""
SELECT zone, target, unnest({list(FEATURES)}) AS feature, unnest([{_FEATURES}]::DOUBLE[]) AS amount
FROM ({FEATURE_TABLE})"""

BASELINE_METRICS = f"""
SELECT zone, feature AS baseline, count(*) AS n_rows, {accuracy_metrics("target", "amount")} FROM ({FEATURE_CELLS})
WHERE feature IN ('price_lag_24', 'price_lag_48', 'price_lag_168', 'price_mean_24h') GROUP BY zone, feature"""

TARGET_CORRELATION = f"""
SELECT zone, feature, count(*) AS n_rows,
    if(least(max(amount) - min(amount), max(target) - min(target)) < 1e-9, NULL, corr(amount, target))
        AS correlation
FROM ({FEATURE_CELLS}) GROUP BY zone, feature"""

_ROW_OUTCOMES = (
    "unreadable",
    "repeated",
    "warm_up",
    "no_price",
    "no_history",
    "no_neighbor",
    "no_weather",
    "kept",
)
DROP_REASON_COUNTS = f"""
SELECT zone, count(*) AS n_raw, {", ".join(f"count(*) FILTER (fate = '{outcome}') AS n_{outcome}" for outcome in _ROW_OUTCOMES)}
FROM (
    SELECT zone, CASE
        WHEN {parse_timestamp("ts_text")} IS NULL THEN 'unreadable'
        WHEN position IS NULL THEN 'repeated'
        WHEN position <= 168 THEN 'warm_up'
        WHEN price IS NULL THEN 'no_price'
        WHEN {" + ".join(FEATURE_GROUPS["price_history"])} IS NULL THEN 'no_history'
        WHEN {" + ".join(FEATURE_GROUPS["neighbors"])} IS NULL THEN 'no_neighbor'
        WHEN {" + ".join(FEATURE_GROUPS["weather"])} IS NULL THEN 'no_weather'
        ELSE 'kept' END AS fate
    FROM (SELECT zone, seq, ts_text FROM market_history) LEFT JOIN ({UNFILTERED_FEATURES}) USING (zone, seq))
GROUP BY zone"""

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT zone, feature, round(amount, 6) + 0.0 AS amount, row_no, floor(0.8 * n)::BIGINT AS n_train, n
    FROM (SELECT zone, row_no, n, {", ".join(f"{name}::DOUBLE AS {name}" for name in ("target", *FEATURES))}
        FROM ({_NUMBERED})) UNPIVOT (amount FOR feature IN (target, {_FEATURES}))
)
SELECT zone, feature, n_train, n - n_train AS n_holdout, max(abs(gap)) AS distance FROM (
    SELECT *, count(*) FILTER (row_no <= n_train) OVER below / n_train
        - count(*) FILTER (row_no > n_train) OVER below / (n - n_train) AS gap
    FROM cells WHERE n_train > 0 WINDOW below AS (PARTITION BY zone, feature ORDER BY amount))
GROUP BY ALL"""
