"""DuckDB SQL equivalents of :mod:`spotwatt.queries.feeds`, over views named after the landed tables."""

from spotwatt.market import MEASURE_COLUMNS, WEATHER_COLUMNS


def parse_timestamp(text: str) -> str:
    """Return a SQL expression that parses a timestamp string, yielding null if it is invalid."""
    hh_mm_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d[ T]{hh_mm_pattern}(:[0-5]\d)?(Z|[+-]{hh_mm_pattern})?')
        THEN try_cast(
            {text}[:16] || if({text}[17] = ':', {text}[17:19], ':00')
            || if({text}[-6] IN ('+', '-'), {text}[-6:], '+00:00') AS TIMESTAMPTZ) END"""


def nan_to_null(expr: str) -> str:
    """Return a SQL expression that replaces NaN with null."""
    return f"if(isnan({expr}), NULL, {expr})"


def deduplicate_feed(table: str, value_column: str, keys: str = "ts") -> str:
    """Return a query that deduplicates a feed on uppercased zone and ``keys``, keeping the lowest ``seq``."""
    return f"""SELECT upper(zone) AS zone, {keys}, seq, {nan_to_null(value_column)} AS {value_column} FROM {table}
        QUALIFY row_number() OVER (PARTITION BY upper(zone), {keys} ORDER BY seq) = 1"""


LOCAL_TS = "timezone('Europe/Brussels', ts)"
DEDUPLICATED_PRICES = deduplicate_feed("price_feed", "price")
DEDUPLICATED_LOAD = deduplicate_feed("load_feed", "load_forecast")
DEDUPLICATED_GENERATION = deduplicate_feed(
    "generation_feed", "forecast_mw", "ts, technology"
)
NON_NEIGHBOR_PRICES = f"SELECT zone, ts, price FROM ({DEDUPLICATED_PRICES}) WHERE zone NOT IN ('FR', 'DE_LU', 'NL')"

LANDED_PRICES = f"""
SELECT zone, ts, year({LOCAL_TS})::INT AS local_year, lower(split_part(zone, '_', 1)) AS column_suffix, price
FROM ({DEDUPLICATED_PRICES}) WHERE year({LOCAL_TS}) BETWEEN 2022 AND 2024"""

LOAD_FORECASTS = f"SELECT zone, ts, load_forecast FROM ({DEDUPLICATED_LOAD})"

GENERATION_BY_TECHNOLOGY = f"""
SELECT zone, ts, map(list(technology ORDER BY technology), list(forecast_mw ORDER BY technology)) AS forecast_mw
FROM ({DEDUPLICATED_GENERATION}) GROUP BY zone, ts"""

INTERPOLATED_GENERATION = f"""
WITH firsts AS ({DEDUPLICATED_GENERATION}), cells AS (
    SELECT zone, ts, technology, forecast_mw, row_number() OVER (PARTITION BY zone, technology ORDER BY ts) AS row_no
    FROM (SELECT DISTINCT zone, ts FROM firsts) JOIN (SELECT DISTINCT zone, technology FROM firsts) USING (zone)
    LEFT JOIN firsts USING (zone, ts, technology)
)
SELECT zone, ts, technology, forecast_mw,
    coalesce(forecast_mw, v0 + (v1 - v0) * (row_no - r0) / (r1 - r0), v0, v1) AS filled_mw
FROM (
    SELECT *, last_value(forecast_mw IGNORE NULLS) OVER forward AS v0,
        last_value(forecast_mw IGNORE NULLS) OVER backward AS v1,
        max(if(forecast_mw IS NULL, NULL, row_no)) OVER forward AS r0,
        min(if(forecast_mw IS NULL, NULL, row_no)) OVER backward AS r1
    FROM cells
    WINDOW forward AS (PARTITION BY zone, technology ORDER BY ts),
        backward AS (PARTITION BY zone, technology ORDER BY ts DESC))"""

GENERATION_TOTALS = f"""
WITH kinds AS (
    SELECT *, CASE WHEN technology LIKE '%Wind%' THEN 'wind' WHEN technology LIKE '%Solar%' THEN 'solar' END AS kind
    FROM ({DEDUPLICATED_GENERATION})
), sums AS (
    SELECT zone, ts,
        sum(forecast_mw) FILTER (kind = 'solar') AS solar, count(*) FILTER (kind = 'solar')::INT AS n_solar,
        sum(forecast_mw) FILTER (kind = 'wind') AS wind, count(*) FILTER (kind = 'wind')::INT AS n_wind
    FROM kinds GROUP BY zone, ts
)
SELECT zone, ts, if(n_solar > 1, coalesce(solar, 0), solar) AS solar_forecast,
    if(n_wind > 1, coalesce(wind, 0), wind) AS wind_forecast, n_solar, n_wind
FROM sums"""

_HAS_INVALID_ARRAY = " OR ".join(
    f"""(json_exists(doc, '$.hourly.{m}') AND (
        json_type(doc, '$.hourly.{m}') != 'ARRAY' OR json_array_length(doc, '$.hourly.{m}') != len(instants)
        OR NOT list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], json_type(doc, '$.hourly.{m}[*]'))))"""
    for m in WEATHER_COLUMNS
)
_VALIDATED_PAYLOADS = f"""
WITH docs AS (
    SELECT seq, upper(zone) AS zone, if(json_valid(body), body, NULL) AS doc FROM weather_payloads
), timed AS (
    SELECT *, [{parse_timestamp("entry")} FOR entry IN json_extract_string(doc, '$.hourly.time[*]')] AS instants FROM docs
)
SELECT *, CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
    WHEN json_type(doc, '$.hourly.time') IS DISTINCT FROM 'ARRAY' THEN 'no_times'
    WHEN {_HAS_INVALID_ARRAY} THEN 'bad_lists'
    WHEN list_count(instants) < len(instants) THEN 'bad_time'
    ELSE 'ok' END AS status
FROM timed"""

PAYLOAD_AUDIT = f"""
WITH judged AS ({_VALIDATED_PAYLOADS}), usable AS (
    SELECT seq, len(instants)::INT AS n_entries, list_min(instants) AS first_ts, list_max(instants) AS last_ts,
        {" + ".join(f"(NOT json_exists(doc, '$.hourly.{m}'))::INT" for m in WEATHER_COLUMNS)} AS n_absent
    FROM judged WHERE status = 'ok'
)
SELECT seq, zone, status, n_entries, first_ts, last_ts, n_absent FROM judged LEFT JOIN usable USING (seq)"""

WEATHER_READINGS = f"""
SELECT seq, unnest(range(len(instants)))::INT AS entry_no, zone, unnest(instants) AS ts,
    {", ".join(f"unnest(json_extract_string(doc, '$.hourly.{m}[*]'))::DOUBLE AS {m}" for m in WEATHER_COLUMNS)}
FROM ({_VALIDATED_PAYLOADS}) WHERE status = 'ok'"""

DEDUPLICATED_WEATHER = f"""
SELECT zone, ts, seq, {", ".join(WEATHER_COLUMNS)} FROM ({WEATHER_READINGS})
QUALIFY row_number() OVER (PARTITION BY zone, ts ORDER BY seq, entry_no) = 1"""

PRICES_WITH_NEIGHBORS = f"""
WITH prices AS ({DEDUPLICATED_PRICES})
SELECT zone, ts, price, price_fr, price_de, price_nl FROM ({NON_NEIGHBOR_PRICES})
LEFT JOIN (SELECT ts, price AS price_fr FROM prices WHERE zone = 'FR') USING (ts)
LEFT JOIN (SELECT ts, price AS price_de FROM prices WHERE zone = 'DE_LU') USING (ts)
LEFT JOIN (SELECT ts, price AS price_nl FROM prices WHERE zone = 'NL') USING (ts)"""

PRICES_WITH_LOAD = f"""
SELECT zone, ts, price, load_forecast, seq IS NOT NULL AS "matched"
FROM ({NON_NEIGHBOR_PRICES}) LEFT JOIN ({DEDUPLICATED_LOAD}) USING (zone, ts)"""

PRICES_WITH_GENERATION = f"""
SELECT zone, ts, price, solar_forecast, wind_forecast
FROM ({NON_NEIGHBOR_PRICES}) LEFT JOIN ({GENERATION_TOTALS}) USING (zone, ts)"""

PRICES_WITH_WEATHER = f"""
SELECT zone, ts, price, seq AS payload_seq, entry_no, {", ".join(WEATHER_COLUMNS)}
FROM ({NON_NEIGHBOR_PRICES}) LEFT JOIN ({WEATHER_READINGS}) USING (zone, ts)"""

RAW_MARKET = f"""
SELECT zone, ts, {", ".join(MEASURE_COLUMNS)} FROM ({PRICES_WITH_NEIGHBORS})
LEFT JOIN ({DEDUPLICATED_LOAD}) USING (zone, ts)
LEFT JOIN ({GENERATION_TOTALS}) USING (zone, ts)
LEFT JOIN ({DEDUPLICATED_WEATHER}) USING (zone, ts)
WHERE year({LOCAL_TS}) BETWEEN 2022 AND 2024"""

_FEEDS_AT_INITIAL_LOAD = ", ".join(
    f"{table} AS (FROM main.{table} WHERE fetched_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')"
    for table in ("price_feed", "load_feed", "generation_feed", "weather_payloads")
)
REINGESTED_MARKET = f"""
SELECT *, 1 AS run_no FROM (WITH {_FEEDS_AT_INITIAL_LOAD} FROM ({RAW_MARKET})) WHERE zone != 'XHUB'
UNION ALL SELECT *, 2 FROM ({RAW_MARKET}) WHERE zone = 'XHUB'"""

RAW_MARKET_BY_YEAR = f"""
SELECT zone, year({LOCAL_TS})::INT AS local_year, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
    avg(price) AS mean_price, 11 * count(*) - {" - ".join(f"count({m})" for m in MEASURE_COLUMNS)} AS missing_cells
FROM ({RAW_MARKET}) GROUP BY ALL"""

FEED_COVERAGE = f"""
WITH instants AS (
    SELECT upper(zone) AS zone, ts, 'price' AS feed FROM price_feed
    UNION SELECT upper(zone), ts, 'load' FROM load_feed
    UNION SELECT upper(zone), ts, 'generation' FROM generation_feed
    UNION SELECT zone, ts, 'weather' FROM ({WEATHER_READINGS})
)
SELECT zone, year({LOCAL_TS})::INT AS local_year,
    count(*) FILTER ('price' IN feeds) AS n_price, count(*) FILTER ('load' IN feeds) AS n_load,
    count(*) FILTER ('generation' IN feeds) AS n_generation, count(*) FILTER ('weather' IN feeds) AS n_weather,
    count(*) FILTER (len(feeds) = 4) AS n_all
FROM (SELECT zone, ts, list(feed) AS feeds FROM instants GROUP BY ALL) GROUP BY ALL"""

PRICE_REVISIONS = f"""
SELECT zone, ts, count(*) AS n_deliveries, count(DISTINCT price) + bool_or(price IS NULL)::INT AS n_distinct,
    arg_min_null(price, seq) AS kept_price, arg_max_null(price, seq) AS latest_price,
    min(price) AS min_price, max(price) AS max_price
FROM (SELECT upper(zone) AS zone, ts, seq, {nan_to_null("price")} AS price FROM price_feed)
GROUP BY zone, ts HAVING n_distinct > 1"""

STACKED_EXPORTS = rf"""
WITH files AS (
    SELECT file_id, zone, regexp_split_to_array(body, '\r?\n') AS lines FROM csv_exports
    QUALIFY layout_no = max(layout_no) OVER (PARTITION BY zone)
), split_lines AS (
    SELECT file_id, zone, string_split(lines[1], ',') AS names,
        generate_subscripts(lines, 1)::INT AS line_no, string_split(unnest(lines), ',') AS cells
    FROM files
), texts AS (
    SELECT file_id, line_no, zone, cells[list_position(names, 'timestamp')] AS written,
        {", ".join(f"nullif(nullif(cells[list_position(names, '{m}')], ''), 'NaN') AS {m}" for m in MEASURE_COLUMNS)}
    FROM split_lines WHERE line_no > 1 AND len(cells) = len(names)
)
SELECT file_id, line_no, zone, {parse_timestamp("written")} AS ts,
    {", ".join(f"try_cast({m} AS DOUBLE) AS {m}" for m in MEASURE_COLUMNS)}
FROM texts
WHERE ts IS NOT NULL AND {" AND ".join(f"({m} IS NULL OR isfinite(try_cast({m} AS DOUBLE)))" for m in MEASURE_COLUMNS)}"""
