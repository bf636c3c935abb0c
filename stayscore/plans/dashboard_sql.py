"""DuckDB reference queries for the dashboard panels."""

from stayscore.plans.common_sql import ALERT_LEVELS, parse_finite_double


def _extract_label(name: str) -> str:
    """Build SQL that splits the label set into key-value pairs and returns the named label's unescaped value."""
    pairs = r"""regexp_extract_all(label_set, '\w+="(?:[^"\\]|\\.)*"')"""
    escaped = f"""[pair FOR pair IN {pairs} IF starts_with(pair, '{name}="')][1][{len(name) + 3}:-2]"""
    unescaped_parts = rf"""[replace(replace(piece, '\"', '"'), '\n', chr(10)) FOR piece IN string_split({escaped}, '\\')]"""
    return rf"array_to_string({unescaped_parts}, '\')"


def _windowed_cte(metrics: tuple[str, ...], window_seconds: int, *labels: str) -> str:
    """Build the ``windowed`` CTE, which repeats each counter increase for every eval_ts whose window contains it."""
    label_columns = "".join(f"{_extract_label(name)} AS {name}, " for name in labels)
    return f"""{INCREASES_CTES},
    labelled AS (
        SELECT *, {label_columns}(epoch_us(ts) + 14999999) // 15000000 AS step
        FROM rises WHERE rise IS NOT NULL AND metric IN {list(metrics)}),
    windowed AS (
        SELECT *, make_timestamp((step + unnest(range({window_seconds // 15}))) * 15000000) AS eval_ts FROM labelled)"""


def _quantiles(key: str, **quantiles: float) -> str:
    """Build SQL that computes the total count and quantiles per key from the ``windowed`` histogram buckets."""
    estimates = ", ".join(
        f"""first(if(isinf(edge), edge_before, coalesce(edge_before, 0)
            + (edge - coalesce(edge_before, 0)) * ({quantile}::DOUBLE * total - n_before) / (n - n_before))
            ORDER BY edge, le)
            FILTER (total > 0 AND n >= {quantile}::DOUBLE * total) AS {name}"""
        for name, quantile in quantiles.items()
    )
    return f""",
    buckets AS (
        SELECT {key}, eval_ts, le, {_EDGE} AS edge,
            max(sum(rise)) OVER (PARTITION BY {key}, eval_ts ORDER BY edge, le) AS n
        FROM windowed WHERE {key} IS NOT NULL AND {_EDGE} IS NOT NULL GROUP BY {key}, eval_ts, le),
    placed AS (
        SELECT *, lag(edge) OVER upwards AS edge_before, lag(n, 1, 0) OVER upwards AS n_before,
            max(if(le = '+Inf', n, 0)) OVER (PARTITION BY {key}, eval_ts) AS total
        FROM buckets WINDOW upwards AS (PARTITION BY {key}, eval_ts ORDER BY edge, le))
    SELECT {key}, eval_ts, total, {estimates} FROM placed GROUP BY {key}, eval_ts, total"""


_EDGE = f"if(le = '+Inf', 'Infinity'::DOUBLE, {parse_finite_double('le')})"

INCREASES_CTES = """
samples AS (
    SELECT *, lag(value) OVER (PARTITION BY instance_id, metric, label_set ORDER BY ts) AS previous
    FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(value))),
rises AS (SELECT *, if(value < previous, value, value - previous) AS rise FROM samples)"""

_READINGS_CTES = """
instances AS (SELECT instance_id, max(ts) AS as_of FROM metric_samples GROUP BY instance_id),
readings AS (
    SELECT * FROM metric_samples JOIN instances USING (instance_id) WHERE ts > as_of - INTERVAL 5 MINUTE
    QUALIFY row_number() OVER (PARTITION BY instance_id, metric, label_set ORDER BY ts DESC) = 1 AND isfinite(value))"""

STATUS_BOARD = f"""
WITH {_READINGS_CTES},
plain AS (
    SELECT instance_id, max(value) FILTER (metric = 'up') AS up,
        max(value) FILTER (metric = 'app_start_time_seconds') AS started,
        max(value) FILTER (metric = 'predict_total') AS predictions,
        max(value) FILTER (metric = 'predict_churn_total') AS churn,
        max(value) FILTER (metric = 'predict_no_churn_total') AS no_churn,
        max(value) FILTER (metric = 'predict_errors_total') AS errors
    FROM readings WHERE label_set = '' GROUP BY instance_id),
loaded AS (
    SELECT instance_id, first(version ORDER BY ts DESC, version DESC) AS model_version
    FROM (SELECT *, {_extract_label("version")} AS version FROM readings WHERE metric = 'model_info' AND value = 1)
    WHERE version IS NOT NULL GROUP BY instance_id)
SELECT instance_id, as_of, CASE up WHEN 1 THEN 'UP' WHEN 0 THEN 'DOWN' END AS api_status,
    epoch_us(as_of) / 1e6 - started AS uptime_s, predictions, churn, no_churn, errors,
    churn / nullif(predictions, 0) AS churn_share,
    CASE WHEN churn_share >= 0.6 THEN 'red' WHEN churn_share >= 0.3 THEN 'yellow'
        WHEN churn_share < 0.3 THEN 'green' END
        AS churn_level,
    CASE WHEN errors >= 1 THEN 'red' WHEN errors < 1 THEN 'green' END AS error_level,
    CASE WHEN predictions >= 100 THEN 'green' WHEN predictions < 100 THEN 'blue' END AS traffic_level, model_version
FROM instances LEFT JOIN plain USING (instance_id) LEFT JOIN loaded USING (instance_id)"""

CATEGORY_SPLIT_PANELS = f"""
WITH {_READINGS_CTES},
codes AS (
    SELECT instance_id, 'contract_type' AS feature, {_extract_label("contract_type")} AS code, value
    FROM readings WHERE metric = 'feature_contract_type_total'
    UNION ALL
    SELECT instance_id, 'internet_service', {_extract_label("internet_service")}, value
    FROM readings WHERE metric = 'feature_internet_service_total')
SELECT instance_id, feature, code, sum(value) AS calls,
    sum(value) / nullif(sum(sum(value)) OVER (PARTITION BY instance_id, feature), 0) AS share
FROM codes WHERE code IS NOT NULL GROUP BY instance_id, feature, code"""

COUNTER_INCREASE = f"""
WITH {INCREASES_CTES}
SELECT instance_id, metric, label_set, date_trunc('hour', ts) AS hour_start, sum(rise) AS increase,
    count(*) FILTER (value < previous) AS n_resets
FROM rises WHERE rise IS NOT NULL AND regexp_matches(metric, '_(total|bucket|sum|count)$') GROUP BY ALL"""

TRAFFIC_RATE_PANELS = f"""
WITH {_windowed_cte(("predict_total", "http_requests_total"), 60, "status")}
SELECT eval_ts, line, sum(rise) / 60 AS per_second
FROM (
    SELECT *, unnest(if(metric = 'predict_total', ['predictions'], ['all_http', 'status_' || status])) AS line
    FROM windowed)
WHERE line IS NOT NULL GROUP BY eval_ts, line"""

_RATIO_METRICS = {
    "predictions": "predict_total",
    "errors": "predict_errors_total",
    "churn": "predict_churn_total",
    "p_sum": "predict_probability_sum",
    "p_count": "predict_probability_count",
}
PREDICTION_RATIO_PANELS = f"""
WITH {_windowed_cte(tuple(_RATIO_METRICS.values()), 300)},
sums AS (
    SELECT instance_id, eval_ts,
        {", ".join(f"sum(if(metric = '{metric}', rise, 0)) AS {name}" for name, metric in _RATIO_METRICS.items())}
    FROM windowed GROUP BY instance_id, eval_ts)
SELECT instance_id, eval_ts, predictions, errors, 100 * errors / nullif(predictions, 0) AS error_pct,
    100 * errors / nullif(predictions + errors, 0) AS failure_pct, 100 * churn / nullif(predictions, 0) AS churn_pct,
    p_sum / nullif(p_count, 0) AS avg_probability, {ALERT_LEVELS}
FROM sums"""

MODEL_LATENCY_QUANTILES = f"""
WITH {_windowed_cte(("predict_latency_seconds_bucket",), 300, "le")}
{_quantiles("instance_id", p50=0.5, p95=0.95, p99=0.99)}"""

ENDPOINT_LATENCY_P95 = f"""
WITH {_windowed_cte(("http_request_duration_seconds_bucket",), 300, "le", "endpoint")}
{_quantiles("endpoint", p95=0.95)}"""

_FEATURE_BUCKET_METRICS = (
    "feature_age_bucket",
    "feature_tenure_months_bucket",
    "feature_monthly_charges_bucket",
)
FEATURE_DISTRIBUTION_PANELS = f"""
WITH {_windowed_cte(_FEATURE_BUCKET_METRICS, 1800, "le")}
SELECT instance_id, metric[9:-8] AS feature, le, eval_ts, sum(rise) AS increase
FROM windowed GROUP BY instance_id, metric, le, eval_ts HAVING {_EDGE} IS NOT NULL"""

INSTANCE_AVAILABILITY = f"""
WITH {INCREASES_CTES},
scrapes AS (
    SELECT instance_id, value = 0 AS down, row_number() OVER (PARTITION BY instance_id ORDER BY ts)
        - row_number() OVER (PARTITION BY instance_id, value = 0 ORDER BY ts) AS stretch
    FROM samples WHERE metric = 'up' AND label_set = ''),
outages AS (
    SELECT instance_id, count(*) AS n, max(length) AS longest
    FROM (SELECT instance_id, count(*) AS length FROM scrapes WHERE down GROUP BY instance_id, stretch) GROUP BY ALL),
lives AS (
    SELECT instance_id, count(*) FILTER (value <> previous) AS restarts, max(epoch_us(ts) / 1e6 - value) AS max_uptime_s
    FROM samples WHERE metric = 'app_start_time_seconds' AND label_set = '' GROUP BY instance_id)
SELECT instance_id, n_scrapes, n_down, 1 - n_down / n_scrapes AS availability, coalesce(n, 0) AS n_outages,
    coalesce(longest, 0) AS longest_outage_scrapes, coalesce(restarts, 0) AS n_restarts, max_uptime_s
FROM (SELECT instance_id, count(*) AS n_scrapes, count(*) FILTER (down) AS n_down FROM scrapes GROUP BY instance_id)
LEFT JOIN outages USING (instance_id) LEFT JOIN lives USING (instance_id)"""
