"""DuckDB reference queries for the access log and prediction log jobs."""

from stayscore.plans.common_sql import CALLS_CTE, REQUESTS_CTE


def input_buckets(calls_table: str, group_key: str) -> str:
    """Build a query for cumulative histograms of the numeric input features, grouped by ``group_key``."""
    return f"""
    SELECT {group_key}, feature, le, count(*) FILTER (value <= le::DOUBLE) AS n_at_most
    FROM (
        SELECT {group_key}, unnest(['age', 'tenure_months', 'monthly_charges', 'num_tickets']) AS feature,
            unnest([inputs.age, inputs.tenure_months, inputs.monthly_charges, inputs.num_tickets]) AS value,
            unnest([range(20, 71, 5), range(6, 61, 6), range(20, 101, 10), range(9)])::VARCHAR[] AS edges
        FROM {calls_table}), unnest(list_append(edges, '+Inf')) AS buckets(le)
    WHERE isfinite(value) GROUP BY {group_key}, feature, le"""


def _escape_label_value(expr: str) -> str:
    return (
        rf"""replace(replace(replace({expr}, '\', '\\'), '"', '\"'), chr(10), '\n')"""
    )


HTTP_REQUEST_COUNTS = f"""
WITH {REQUESTS_CTE}
SELECT instance_id, method, endpoint, status, count(*) AS n_requests,
    count(*) / sum(count(*)) OVER (PARTITION BY instance_id) AS instance_share
FROM requests GROUP BY instance_id, method, endpoint, status"""

HTTP_LATENCY_BUCKETS = f"""
WITH {REQUESTS_CTE}
SELECT method, endpoint, le, count(*) FILTER (duration_s <= le::DOUBLE) AS n_at_most, count(*) AS n_requests,
    sum(duration_s) AS sum_seconds
FROM requests, unnest(['0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1.0', '2.5', '+Inf']) AS edges(le)
WHERE isfinite(duration_s) GROUP BY method, endpoint, le"""

_LATENCY_BUCKETS = ", ".join(
    f"count(*) FILTER (latency <= {edge}::DOUBLE)"
    for edge in (0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5)
)
PREDICTION_COUNTERS = f"""
WITH {CALLS_CTE}
SELECT instance_id, count(prediction) AS predictions, count(*) FILTER (prediction = 1) AS churn,
    predictions - churn AS no_churn, count(*) - predictions AS errors, churn / nullif(predictions, 0) AS churn_share,
    count(p) AS probability_count, coalesce(sum(p), 0) AS probability_sum, coalesce(sum(latency), 0) AS latency_sum,
    [{_LATENCY_BUCKETS}, count(latency)] AS latency_buckets
FROM (
    SELECT *, if(prediction IS NOT NULL AND isfinite(probability), probability, NULL) AS p,
        if(prediction IS NOT NULL AND isfinite(latency_s), latency_s, NULL) AS latency
    FROM calls)
GROUP BY instance_id"""

INPUT_FEATURE_BUCKETS = f"WITH {CALLS_CTE} {input_buckets('calls', 'instance_id')}"

INPUT_CATEGORY_SHARES = f"""
WITH {CALLS_CTE}
SELECT instance_id, feature, code, count(*) AS n_calls,
    count(*) / sum(count(*)) OVER (PARTITION BY instance_id, feature) AS share
FROM (
    SELECT instance_id, unnest(['contract_type', 'internet_service']) AS feature,
        unnest([inputs.contract_type, inputs.internet_service]) AS code
    FROM calls)
WHERE code IS NOT NULL GROUP BY instance_id, feature, code"""

METRICS_EXPOSITION = f"""
WITH instances AS (SELECT instance_id FROM http_requests UNION SELECT instance_id FROM prediction_log),
samples AS (
    SELECT instance_id, 'http_requests_total' AS metric,
        'endpoint="' || {_escape_label_value("endpoint")} || '",method="' || {_escape_label_value("method")} || '",status="' || status || '"'
            AS label_set,
        n_requests AS value
    FROM ({HTTP_REQUEST_COUNTS}) WHERE status IS NOT NULL
    UNION ALL
    SELECT instance_id,
        unnest(['predict_total', 'predict_churn_total', 'predict_no_churn_total', 'predict_errors_total']), '',
        coalesce(unnest([predictions, churn, no_churn, errors]), 0)
    FROM instances LEFT JOIN ({PREDICTION_COUNTERS}) USING (instance_id))
SELECT *, metric || if(label_set = '', '', '{{' || label_set || '}}') || ' ' || value || '.0' AS line FROM samples"""

LAST_HOUR_TRAFFIC = f"""
WITH {REQUESTS_CTE}
SELECT endpoint, count(*) AS n_requests, count(DISTINCT instance_id) AS n_instances,
    count(*) FILTER (status >= 400) AS n_failed, count(*) / 3600 AS per_second,
    quantile_cont(timed, 0.5) AS p50, quantile_cont(timed, 0.95) AS p95, quantile_cont(timed, 0.99) AS p99
FROM (SELECT *, if(isfinite(duration_s), duration_s, NULL) AS timed FROM requests)
WHERE ts > (SELECT max(ts) FROM requests) - INTERVAL 1 HOUR GROUP BY endpoint"""

TRACE_COVERAGE = f"""
WITH {REQUESTS_CTE}, {CALLS_CTE}
SELECT r.instance_id, count(*) AS n_calls, count(c.request_id) AS n_traced, n_traced / n_calls AS traced_share,
    avg(latency_s) FILTER (isfinite(latency_s) AND isfinite(duration_s)) AS mean_model_s,
    avg(duration_s - latency_s) FILTER (isfinite(latency_s) AND isfinite(duration_s)) AS mean_overhead_s
FROM requests r LEFT JOIN calls c ON r.request_id = c.request_id
WHERE method = 'POST' AND endpoint = '/predict' AND status IN (200, 400) GROUP BY r.instance_id"""
