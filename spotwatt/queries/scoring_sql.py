"""DuckDB SQL equivalents of :mod:`spotwatt.queries.scoring`, using recursive CTEs to traverse the trees."""

from spotwatt.market import FEATURE_GROUPS, FEATURES, MEASURE_COLUMNS, NEIGHBORS
from spotwatt.queries.features_sql import (
    UNFILTERED_FEATURES,
    FEATURE_TABLE,
    HOLDOUT_ROLES,
    HOLDOUT_ROWS,
    LABEL,
    accuracy_metrics,
    select_complete_rows,
    with_features,
)
from spotwatt.queries.feeds_sql import (
    DEDUPLICATED_GENERATION,
    DEDUPLICATED_LOAD,
    DEDUPLICATED_PRICES,
    LOCAL_TS,
    RAW_MARKET,
)
from spotwatt.queries.history_sql import ZONE_TIME_WINDOW

_IS_PRODUCTION_MODEL = "model_id = (SELECT max(model_id) FROM saved_models)"
_FEATURE_VECTOR = f"[{', '.join(FEATURES)}]::DOUBLE[]"
_NODES = (
    "SELECT model_id, base_score, unnest(nodes, recursive := true) FROM saved_models"
)


def _find_leaf_nodes(source_sql: str, key: str, models: str) -> str:
    """Build SQL that finds the leaf node each input row reaches in each tree."""
    return f"""
    WITH RECURSIVE tree_nodes AS MATERIALIZED (
        SELECT *, list_position({list(FEATURES)}, feature) AS input FROM ({_NODES}) WHERE {models}
    ), inputs AS MATERIALIZED (
        SELECT {key}, {_FEATURE_VECTOR} AS inputs FROM ({source_sql})
    ), walk AS (
        SELECT {key}, unnest((SELECT list({{model_id: model_id, tree_no: tree_no, node_no: node_no}})
            FROM tree_nodes WHERE node_no = 0), recursive := true)
        FROM inputs
        UNION ALL
        SELECT {key}, model_id, tree_no, if(coalesce(inputs[input], 0) < threshold, left_node, right_node)
        FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no) JOIN inputs USING ({key})
        WHERE feature IS NOT NULL
    )
    SELECT {key}, model_id, base_score, tree_no, leaf
    FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no) WHERE feature IS NULL"""


def predict_rows(
    source_sql: str, key: str = "zone, ts", models: str = _IS_PRODUCTION_MODEL
) -> str:
    """Build SQL for each row's log prediction and predicted price, per model matching the ``models`` predicate."""
    return f"""
    SELECT {key}, model_id, base_score + sum(leaf) AS prediction_log, exp(prediction_log) - 51 AS predicted_price
    FROM ({_find_leaf_nodes(source_sql, key, models)}) GROUP BY {key}, model_id, base_score"""


SCORED_FEATURES = f"SELECT * EXCLUDE (model_id) FROM ({predict_rows(FEATURE_TABLE)})"

_LATEST_FIVE = f"SELECT * FROM ({FEATURE_TABLE}) QUALIFY row_number() OVER ({ZONE_TIME_WINDOW} DESC) <= 5"
LATEST_FORECAST = f"SELECT * EXCLUDE (model_id) FROM ({predict_rows(_LATEST_FIVE)})"

ALIGNED_FEATURES = f"""
SELECT model_id, zone, ts, [coalesce(inputs[position], 0) FOR position IN positions] AS features,
    (len(positions) - list_count(positions))::INT AS n_absent
FROM (
    SELECT zone, ts, {_FEATURE_VECTOR} AS inputs, unnest((
        SELECT list({{model_id: model_id, positions: [list_position({list(FEATURES)}, f) FOR f IN feature_names]}})
        FROM saved_models), max_depth := 2)
    FROM ({FEATURE_TABLE}))"""

ACTUAL_VS_PREDICTED = f"""
WITH holdout AS ({HOLDOUT_ROWS})
SELECT zone, ts, (row_number() OVER ({ZONE_TIME_WINDOW}) - 1)::INT AS point_no,
    target, predicted_price, range_low, range_high
FROM (
    SELECT *, min(least(target, predicted_price)) OVER (PARTITION BY zone) AS range_low,
        max(greatest(target, predicted_price)) OVER (PARTITION BY zone) AS range_high
    FROM holdout JOIN ({predict_rows("FROM holdout")}) USING (zone, ts))
WHERE row_no > n - 100"""

HOLDOUT_SCATTER = f"""
WITH holdout AS ({HOLDOUT_ROWS})
SELECT floor(target / 5) * 5 AS actual_from, floor(predicted_price / 5) * 5 AS predicted_from, count(*) AS n_rows
FROM holdout JOIN ({predict_rows("FROM holdout")}) USING (zone, ts) GROUP BY ALL"""

TOP_FEATURES = f"""
SELECT model_id, feature, row_number() OVER (PARTITION BY model_id ORDER BY avg(gain) DESC, feature)::INT AS rank_no,
    count(*) AS n_splits, avg(gain) AS mean_gain
FROM ({_NODES}) WHERE feature IS NOT NULL GROUP BY model_id, feature QUALIFY rank_no <= 15"""

EARLY_STOPPING_REPLAY = f"""
WITH holdout AS ({HOLDOUT_ROWS}), staged AS (
    SELECT zone, ts, model_id, tree_no + 1 AS round_no,
        base_score + sum(leaf) OVER (PARTITION BY model_id, zone, ts ORDER BY tree_no) AS prediction
    FROM ({_find_leaf_nodes("FROM holdout", "zone, ts", "true")})
), losses AS (
    SELECT model_id, round_no, sqrt(avg(pow(prediction - {LABEL}, 2))) AS loss
    FROM staged JOIN holdout USING (zone, ts) WHERE target > -51 GROUP BY model_id, round_no
), improvements AS (
    SELECT model_id, round_no FROM losses
    QUALIFY round_no = 1 OR loss < min(loss) OVER (
        PARTITION BY model_id ORDER BY round_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1e-12
), best AS (
    SELECT model_id, min(round_no) AS best_round FROM (
        SELECT * FROM improvements
        QUALIFY coalesce(lead(round_no) OVER (PARTITION BY model_id ORDER BY round_no) - round_no > 50, true))
    GROUP BY model_id
)
SELECT model_id, round_no, loss, round_no = best_round AS is_best
FROM losses JOIN best USING (model_id) WHERE round_no <= best_round + 50"""

_SCORED_HOLDOUT = f"""
WITH holdout AS ({HOLDOUT_ROWS})
SELECT * FROM holdout JOIN ({predict_rows("FROM holdout", models="true")}) USING (zone, ts)"""

MODEL_RANKING = f"""
SELECT *, row_number() OVER (PARTITION BY zone ORDER BY rmse, model_id DESC)::INT AS rank_no FROM (
    SELECT model_id, zone, count(*) AS n_rows, {accuracy_metrics("target", "predicted_price")}
    FROM ({_SCORED_HOLDOUT}) GROUP BY model_id, zone)"""

MODEL_RUNS = f"""
SELECT model_id, unnest(['param', 'param', 'metric', 'metric', 'metric']) AS kind,
    unnest(['n_trees', 'n_features', 'mae', 'rmse', 'r2']) AS name,
    unnest([list_unique([node.tree_no FOR node IN nodes]), len(feature_names), mae, rmse, r2]::DOUBLE[]) AS amount
FROM saved_models LEFT JOIN (
    SELECT model_id, {accuracy_metrics("target", "predicted_price")} FROM ({_SCORED_HOLDOUT}) GROUP BY model_id
) USING (model_id)"""

UNPRICED_FORECAST = f"""
WITH unpriced AS (
    SELECT *, (26 - list_count({_FEATURE_VECTOR}))::INT AS n_missing FROM ({UNFILTERED_FEATURES})
    QUALIFY count(price) OVER ({ZONE_TIME_WINDOW} DESC) = 0
)
SELECT zone, ts, if(n_missing = 0, 'scored', 'incomplete') AS status, n_missing, predicted_price
FROM unpriced LEFT JOIN ({predict_rows("FROM unpriced WHERE n_missing = 0")}) USING (zone, ts)"""


def _predict_day(number: int) -> str:
    previous_sql = f"FROM after_day_{number - 1}"
    scoring_input_sql = f"FROM ({with_features(previous_sql)}) WHERE round_no = {number} AND list_count({_FEATURE_VECTOR}) = 26"
    return f"""after_day_{number} AS MATERIALIZED (
        SELECT known.* REPLACE (if(round_no = {number}, predicted_price, price) AS price)
        FROM ({previous_sql}) AS known LEFT JOIN ({predict_rows(scoring_input_sql)}) USING (zone, ts))"""


RECURSIVE_FORECAST = f"""
WITH after_day_0 AS (
    SELECT * REPLACE (if(round_no >= 1, NULL, price) AS price), price AS actual FROM (
        SELECT zone, ts, {", ".join(MEASURE_COLUMNS)},
            (3 - (row_number() OVER ({ZONE_TIME_WINDOW} DESC) - 1) // 24)::INT AS round_no
        FROM ({UNFILTERED_FEATURES}))
), {", ".join(map(_predict_day, (1, 2, 3)))}
SELECT zone, ts, round_no, actual AS price, price AS predicted_price FROM after_day_3 WHERE round_no >= 1"""

PREDICTION_INTERVALS = f"""
WITH scored AS (
    SELECT zone, ts, target, predicted_price, role, if(role = 'train', target - predicted_price, NULL) AS miss
    FROM ({FEATURE_TABLE}) JOIN ({SCORED_FEATURES}) USING (zone, ts) JOIN ({HOLDOUT_ROLES}) USING (zone, ts)
)
SELECT zone, ts, target, predicted_price, count(miss) OVER own AS n_errors,
    predicted_price + quantile_cont(miss, 0.05) OVER own AS lower_price,
    predicted_price + quantile_cont(miss, 0.95) OVER own AS upper_price,
    target BETWEEN lower_price - 1e-9 AND upper_price + 1e-9 AS covered
FROM scored WINDOW own AS (PARTITION BY zone) QUALIFY role = 'holdout'"""


def _price_as_of(lag: int, market: str = "zone") -> str:
    return f"max(price) FILTER (rows_back = {lag} AND market = {market})"


def _forward_fill(kind: str, lag: int = 0) -> str:
    return f"coalesce(arg_min(amount, rows_back) FILTER (kind = '{kind}' AND rows_back >= {lag}), 0)"


_NEIGHBOR_FEATURES_AS_OF = ", ".join(
    f"{_price_as_of(24, repr(zone))} AS {name}_lag_24, price_lag_24 - {name}_lag_24 AS spread_be_{name[-2:]}_lag_24"
    for zone, name in NEIGHBORS.items()
)
_PREVIOUS_DAY_PRICES = "(price) FILTER (rows_back BETWEEN 24 AND 47 AND market = zone)"

# Compute point-in-time features independently for each row by joining it to its zone's earlier deliveries.
AS_OF_BACKTEST = f"""
WITH raw AS MATERIALIZED (
    SELECT *, row_number() OVER ({ZONE_TIME_WINDOW}) AS row_no FROM ({RAW_MARKET})
), asked AS MATERIALIZED (
    SELECT features.*, row_no, timezone('Europe/Brussels', {LOCAL_TS}::DATE::TIMESTAMP) AS cutoff
    FROM ({select_complete_rows("FROM raw")}) AS features JOIN raw USING (zone, ts)
), prices AS (
    SELECT zone, ts, {", ".join(f"{_price_as_of(n)} AS price_lag_{n}" for n in (24, 48, 168))}, {_NEIGHBOR_FEATURES_AS_OF},
        if(count{_PREVIOUS_DAY_PRICES} = 24, avg{_PREVIOUS_DAY_PRICES}, NULL) AS price_mean_24h,
        if(count{_PREVIOUS_DAY_PRICES} = 24, stddev_samp{_PREVIOUS_DAY_PRICES}, NULL) AS price_std_24h
    FROM (
        SELECT a.zone, a.ts, rows_back, f.zone AS market, if(fetched_at < cutoff, f.price, NULL) AS price
        FROM (SELECT *, unnest(range(24, 49) || [168]) AS rows_back FROM asked) AS a
        JOIN raw ON raw.zone = a.zone AND raw.row_no = a.row_no - rows_back
        JOIN ({DEDUPLICATED_PRICES}) AS f ON f.ts = raw.ts JOIN price_feed USING (seq))
    GROUP BY zone, ts
), parts AS MATERIALIZED (
    SELECT zone, row_no, kind, amount, fetched_at FROM raw JOIN (
        SELECT f.zone, f.ts, 'load' AS kind, f.load_forecast AS amount, fetched_at
        FROM ({DEDUPLICATED_LOAD}) AS f JOIN load_feed USING (seq)
        UNION ALL
        SELECT f.zone, f.ts, if(f.technology LIKE '%Wind%', 'wind', if(f.technology LIKE '%Solar%', 'solar', '')),
            f.forecast_mw, fetched_at
        FROM ({DEDUPLICATED_GENERATION}) AS f JOIN generation_feed USING (seq)) USING (zone, ts)
), supply AS (
    SELECT zone, ts, {", ".join(f"{_forward_fill(kind)} AS {kind}_forecast" for kind in ("load", "solar", "wind"))},
        load_forecast - {_forward_fill("load", 24)} AS load_trend_24h, solar_forecast + wind_forecast AS renewable_total,
        load_forecast - renewable_total AS net_load_forecast, net_load_forecast AS non_renewable_needed
    FROM (
        SELECT a.zone, a.ts, kind, a.row_no - p.row_no AS rows_back,
            if(count(*) > 1, coalesce(sum(amount), 0), sum(amount)) AS amount
        FROM asked AS a LEFT JOIN parts AS p ON p.zone = a.zone AND p.row_no <= a.row_no AND fetched_at < cutoff
        GROUP BY ALL)
    GROUP BY zone, ts
), known AS MATERIALIZED (
    SELECT *, ({" + ".join(f"({name} IS NULL)::INT" for name in FEATURES)}) AS n_unknown
    FROM (SELECT zone, ts, target, {", ".join(FEATURE_GROUPS["calendar"] + FEATURE_GROUPS["weather"])} FROM asked)
    JOIN prices USING (zone, ts) JOIN supply USING (zone, ts)
)
SELECT zone, ts, target, hindsight.predicted_price AS hindsight_price, n_unknown, as_of.predicted_price AS as_of_price
FROM known JOIN ({predict_rows("FROM asked")}) AS hindsight USING (zone, ts)
LEFT JOIN ({predict_rows("FROM known WHERE n_unknown = 0")}) AS as_of USING (zone, ts)"""
