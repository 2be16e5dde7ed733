"""DuckDB SQL equivalents of :mod:`spotwatt.queries.monitoring`."""

from spotwatt.market import FEATURES, INTEGER_FEATURES
from spotwatt.queries.features_sql import FEATURE_CELLS, IS_HOLIDAY, accuracy_metrics
from spotwatt.queries.feeds_sql import DEDUPLICATED_PRICES, LOCAL_TS, nan_to_null

FORECASTS_WITH_ACTUALS = f"""
SELECT model_name, zone, ts, predicted_price, price, predicted_price - price AS miss FROM (
    SELECT model_name, zone, ts, {nan_to_null("predicted_price")} AS predicted_price FROM forecast_log
    QUALIFY row_number() OVER (PARTITION BY model_name, zone, ts ORDER BY forecast_id DESC) = 1
) JOIN ({DEDUPLICATED_PRICES}) USING (zone, ts) WHERE miss IS NOT NULL"""

FORECAST_ACCURACY = f"""
SELECT model_name, zone, count(*) AS n_pairs, {accuracy_metrics("price", "predicted_price")}
FROM ({FORECASTS_WITH_ACTUALS}) GROUP BY model_name, zone"""

MONTHLY_SKILL = f"""
SELECT *, 1 - mae / nullif(naive_mae, 0) AS skill FROM (
    SELECT model_name, zone, date_trunc('month', {LOCAL_TS})::DATE AS month_start, count(*) AS n_pairs,
        avg(abs(miss)) AS mae, avg(abs(naive - price)) AS naive_mae
    FROM ({FORECASTS_WITH_ACTUALS}) JOIN (
        SELECT zone, to_timestamp(epoch(ts) + 86400) AS ts, price AS naive FROM ({DEDUPLICATED_PRICES})
    ) USING (zone, ts)
    WHERE naive IS NOT NULL GROUP BY ALL)"""

ERROR_PROFILE = f"""
SELECT model_name,
    CASE WHEN {IS_HOLIDAY} THEN 'holiday' WHEN isodow({LOCAL_TS}) > 5 THEN 'weekend' ELSE 'workday' END AS day_kind,
    hour({LOCAL_TS})::INT AS local_hour,
    count(*) AS n_pairs, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM ({FORECASTS_WITH_ACTUALS}) GROUP BY ALL"""

_SCORED_TRIALS = f"""
SELECT DISTINCT * EXCLUDE (fold_rmse),
    if(len(fold_rmse) = 5 AND list_count(fold_rmse) = 5, {nan_to_null("list_sum(fold_rmse) / 5")}, NULL) AS cv_rmse
FROM search_trials"""

TRIAL_PROGRESS = f"""
SELECT trial_id, study_id, trial_no, cv_rmse,
    min(cv_rmse) OVER (PARTITION BY study_id ORDER BY trial_no) AS best_so_far
FROM ({_SCORED_TRIALS})"""

BEST_TRIALS = f"""
SELECT study_id, trial_id, trial_no, cv_rmse, count(*) OVER (PARTITION BY study_id) AS n_complete,
    n_estimators, max_depth, learning_rate, subsample, colsample_bytree, min_child_weight, gamma
FROM ({_SCORED_TRIALS}) WHERE cv_rmse IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY cv_rmse, trial_no, trial_id) = 1"""

VALIDATED_REQUESTS = rf"""
WITH docs AS (
    SELECT DISTINCT request_id, caller, sent_at, if(json_valid(body), body, NULL) AS doc FROM score_requests
), fields AS (
    SELECT *, json_type(doc) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
        unnest({list(FEATURES)}) AS field, unnest(range(26)) AS position
    FROM docs
), texts AS (
    SELECT *, json_exists(doc, '$.' || field) AS is_given, json_extract_string(doc, '$.' || field) AS written,
        try_cast(written AS DOUBLE) AS amount
    FROM fields
), judged AS (
    SELECT *, coalesce(
        regexp_full_match(written, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(amount)
        AND (field NOT IN {INTEGER_FEATURES} OR amount = floor(amount)), false) AS is_good
    FROM texts
)
SELECT request_id, caller, sent_at,
    CASE WHEN NOT is_object THEN 'malformed' WHEN bool_and(is_good) THEN 'valid' ELSE 'invalid' END AS status,
    coalesce(list(field ORDER BY position) FILTER (is_object AND NOT is_given), []) AS missing_fields,
    coalesce(list(field ORDER BY position) FILTER (is_given AND NOT is_good), []) AS mistyped_fields,
    {", ".join(f"max(amount) FILTER (field = '{name}') AS {name}" for name in FEATURES)}
FROM judged GROUP BY request_id, caller, sent_at, is_object"""

REQUEST_VALIDATION_RESULTS = f"SELECT request_id, status, missing_fields, mistyped_fields FROM ({VALIDATED_REQUESTS})"

REQUEST_RANGES = f"""
SELECT caller, feature, seen_min, seen_max, count(*) AS n_requests,
    count(*) FILTER (amount < seen_min - 1e-6) AS n_below, count(*) FILTER (amount > seen_max + 1e-6) AS n_above
FROM (
    SELECT caller, unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]) AS amount
    FROM ({VALIDATED_REQUESTS}) WHERE status = 'valid'
) LEFT JOIN (
    SELECT feature, min(amount) AS seen_min, max(amount) AS seen_max FROM ({FEATURE_CELLS}) GROUP BY feature
) USING (feature)
GROUP BY ALL"""
