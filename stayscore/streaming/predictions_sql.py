"""DuckDB SQL for the expected final output of the prediction streams."""

from stayscore.plans.common_sql import ALERT_LEVELS, CALLS_CTE, LIVE_CTES, VALID_CTE
from stayscore.plans.drift_sql import comparison_ctes
from stayscore.plans.traffic_sql import input_buckets
from stayscore.streaming.traffic_sql import assign_sliding_windows

STREAM_PREDICTION_ALERTS = f"""
WITH {CALLS_CTE}
SELECT window_start, count(prediction) AS predictions, count(*) - predictions AS errors,
    100 * errors / nullif(predictions, 0) AS error_pct,
    100 * count(*) FILTER (prediction = 1) / nullif(predictions, 0) AS churn_pct,
    avg(probability) FILTER (prediction IS NOT NULL AND isfinite(probability)) AS avg_probability, {ALERT_LEVELS}
FROM {assign_sliding_windows("calls", 300, 60)} GROUP BY window_start"""

STREAM_FEATURE_BUCKETS = f"WITH {CALLS_CTE} {input_buckets(assign_sliding_windows('calls', 1800, 300), 'window_start')}"

STREAM_DRIFT_MONITOR = f"""
WITH {VALID_CTE}, {LIVE_CTES}, {comparison_ctes("valid", "live", "request_date")}
SELECT period AS request_date, m AS n_current,
    coalesce(list(feature ORDER BY feature) FILTER (score >= 0.1), []) AS drifted_features,
    max(score) AS max_score, count(*) FILTER (score >= 0.1) >= 8 AS retrain
FROM distances GROUP BY period, m"""
