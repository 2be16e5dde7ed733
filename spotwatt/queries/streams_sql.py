"""Batch DuckDB SQL for the output of :mod:`spotwatt.queries.streams` once all available data is processed."""

from spotwatt.market import FEATURES, MEASURE_COLUMNS, NEIGHBORS
from spotwatt.queries.features_sql import with_features
from spotwatt.queries.feeds_sql import (
    DEDUPLICATED_LOAD,
    DEDUPLICATED_PRICES,
    DEDUPLICATED_WEATHER,
    GENERATION_TOTALS,
    LOCAL_TS,
    NON_NEIGHBOR_PRICES,
    PRICES_WITH_GENERATION,
)
from spotwatt.queries.history_sql import ZONE_TIME_WINDOW
from spotwatt.queries.monitoring_sql import FORECASTS_WITH_ACTUALS, VALIDATED_REQUESTS
from spotwatt.queries.scoring_sql import predict_rows

MARKET_ROWS = f"""
SELECT zone, ts, price, load_forecast, solar_forecast, wind_forecast
FROM ({PRICES_WITH_GENERATION}) LEFT JOIN ({DEDUPLICATED_LOAD}) USING (zone, ts)"""

PRICE_FEATURES = f"""
SELECT zone, ts, price, {", ".join(f"lag(price, {n}) OVER w AS price_lag_{n}" for n in (24, 48, 168))},
    if(count(price) OVER day_before = 24, avg(price) OVER day_before, NULL) AS price_mean_24h,
    if(count(price) OVER day_before = 24, stddev_samp(price) OVER day_before, NULL) AS price_std_24h
FROM ({DEDUPLICATED_PRICES})
WINDOW w AS ({ZONE_TIME_WINDOW}), day_before AS ({ZONE_TIME_WINDOW} ROWS BETWEEN 47 PRECEDING AND 24 PRECEDING)"""

FORWARD_FILLED_LOAD = f"""
SELECT *, load_forecast - lag(load_forecast, 24) OVER ({ZONE_TIME_WINDOW}) AS load_trend_24h FROM (
    SELECT zone, ts, coalesce(last_value(load_forecast IGNORE NULLS) OVER ({ZONE_TIME_WINDOW}), 0) AS load_forecast,
        max(ts) FILTER (load_forecast IS NOT NULL) OVER ({ZONE_TIME_WINDOW}) AS source_ts
    FROM ({DEDUPLICATED_LOAD}))"""

DAILY_ERRORS = f"""
SELECT model_name, zone, {LOCAL_TS}::DATE AS local_date,
    count(*) AS n_pairs, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM ({FORECASTS_WITH_ACTUALS}) GROUP BY ALL"""

REQUEST_HEALTH = f"""
SELECT caller, to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start,
    count(*) FILTER (status = 'valid') AS n_valid, count(*) FILTER (status != 'valid') AS n_rejected
FROM ({VALIDATED_REQUESTS}) GROUP BY ALL"""

SCORING_RESPONSES = f"""
WITH requests AS ({VALIDATED_REQUESTS})
SELECT request_id, if(status = 'valid', 'scored', 'rejected') AS status, predicted_price,
    CASE status WHEN 'malformed' THEN 'the body is not one JSON object' WHEN 'invalid' THEN concat_ws('; ',
        'missing: ' || nullif(array_to_string(missing_fields, ', '), ''),
        'mistyped: ' || nullif(array_to_string(mistyped_fields, ', '), '')) END AS reason
FROM requests LEFT JOIN ({predict_rows("FROM requests WHERE status = 'valid'", "request_id")}) USING (request_id)"""

_NEIGHBOR_JOINS = " ".join(
    f"LEFT JOIN (SELECT ts, price AS {name} FROM ({DEDUPLICATED_PRICES}) WHERE zone = '{zone}') USING (ts)"
    for zone, name in NEIGHBORS.items()
)
_FUTURE_TIMESTAMPS = f"""
SELECT zone, to_timestamp(epoch(max(ts)) + unnest(range(1, 25)) * least(nullif(epoch(max(ts) - min(ts)), 0), 3600))
FROM (FROM ({NON_NEIGHBOR_PRICES}) QUALIFY row_number() OVER ({ZONE_TIME_WINDOW} DESC) <= 2) GROUP BY zone"""
_PROGRESS_JOINS = " ".join(
    f"LEFT JOIN (SELECT upper(zone) AS zone, max(ts) AS {feed}_until FROM {feed} GROUP BY ALL) USING (zone)"
    for feed in ("price_feed", "load_feed", "generation_feed")
)
_LIVE_MARKET_ROWS = f"""
SELECT zone, ts, {", ".join(MEASURE_COLUMNS)}, price_feed_until, load_feed_until, generation_feed_until
FROM ({NON_NEIGHBOR_PRICES} UNION ALL SELECT *, NULL FROM ({_FUTURE_TIMESTAMPS}))
LEFT JOIN ({DEDUPLICATED_LOAD}) USING (zone, ts) LEFT JOIN ({GENERATION_TOTALS}) USING (zone, ts)
LEFT JOIN ({DEDUPLICATED_WEATHER}) USING (zone, ts) {_NEIGHBOR_JOINS} {_PROGRESS_JOINS}"""
_PENDING_FEEDS = ", ".join(
    f"if({feed}_until >= ts OR epoch(price_feed_until) - epoch(ts) >= 86400, NULL, '{feed}')"
    for feed in ("load_feed", "generation_feed")
)
_MISSING_FEATURES = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in FEATURES
)

BACKLOG_FORECASTS = f"""
WITH judged AS (
    SELECT *, [name FOR name IN [{_PENDING_FEEDS}] IF name IS NOT NULL] AS feeds,
        [name FOR name IN [{_MISSING_FEATURES}] IF name IS NOT NULL] AS missing,
        CASE WHEN len(feeds) > 0 THEN 'waiting' WHEN len(missing) > 0 THEN 'incomplete' ELSE 'forecast' END AS status
    FROM ({with_features(_LIVE_MARKET_ROWS)})
)
SELECT zone, ts, status, if(status = 'waiting', feeds, missing) AS lacks, predicted_price, model_id,
    if(status = 'forecast', 0::BIGINT, NULL) AS batch_no, if(status = 'forecast', price IS NULL, NULL) AS ahead_of_price
FROM judged LEFT JOIN ({predict_rows("FROM judged WHERE status = 'forecast'")}) USING (zone, ts)"""
