"""DuckDB SQL for the expected final output of the traffic streams."""

from stayscore.plans.common_sql import REQUESTS_CTE
from stayscore.plans.dashboard_sql import INCREASES_CTES


def assign_sliding_windows(table: str, duration: int, slide: int) -> str:
    """Return a subquery that repeats each row for every window containing it; ``duration`` and ``slide`` are in seconds."""
    start_us = f"(epoch_us(ts) // {slide}000000 - unnest(range({duration // slide}))) * {slide}000000"
    return f"(SELECT *, make_timestamp({start_us}) AS window_start FROM {table})"


STREAM_REQUEST_COUNTERS = f"""
WITH {REQUESTS_CTE}
SELECT method, endpoint, status, count(*) AS n_requests, count(*) FILTER (isfinite(duration_s)) AS n_timed,
    coalesce(sum(duration_s) FILTER (isfinite(duration_s)), 0) AS sum_seconds, max(ts) AS last_ts
FROM requests GROUP BY method, endpoint, status"""

STREAM_REQUEST_RATES = f"""
WITH {REQUESTS_CTE}
SELECT window_start, status, count(*) AS n_requests, count(*) / 60 AS per_second
FROM {assign_sliding_windows("requests", 60, 15)} GROUP BY window_start, status"""

STREAM_ENDPOINT_P95 = f"""
WITH {REQUESTS_CTE},
buckets AS (
    SELECT window_start, endpoint, edge, count(*) AS n_requests, count(*) FILTER (duration_s <= edge) AS n
    FROM {assign_sliding_windows("requests", 300, 300)},
        unnest([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5]::DOUBLE[]) AS edges(edge)
    WHERE isfinite(duration_s) GROUP BY window_start, endpoint, edge),
placed AS (
    SELECT *, 0.95::DOUBLE * n_requests AS wanted, lag(edge, 1, 0) OVER upwards AS edge_before,
        lag(n, 1, 0) OVER upwards AS n_before
    FROM buckets WINDOW upwards AS (PARTITION BY window_start, endpoint ORDER BY edge))
SELECT window_start, endpoint, n_requests,
    coalesce(arg_min(edge_before + (edge - edge_before) * (wanted - n_before) / (n - n_before), edge)
        FILTER (n >= wanted), 2.5) AS p95
FROM placed GROUP BY window_start, endpoint, n_requests"""

STREAM_COUNTER_TOTALS = f"""
WITH {INCREASES_CTES}
SELECT instance_id, metric, label_set, count(*) AS n_samples, max(ts) AS last_ts, arg_max(value, ts) AS last_value,
    coalesce(sum(rise), 0) AS total_increase, count(*) FILTER (value < previous) AS n_resets
FROM rises WHERE ends_with(metric, '_total') GROUP BY instance_id, metric, label_set"""
