"""DuckDB reference queries for the drift jobs. The baseline is cross joined with every period."""

from stayscore.plans.common_sql import (
    CALLS_CTE,
    FEATURE_NAMES,
    IS_NUMERIC,
    LIVE_CTES,
    SCORES_CTE,
    VALID_CTE,
    unpivot_features,
)


def comparison_ctes(baseline: str, current: str, period: str) -> str:
    """Build the CTEs ``shares`` (baseline and current distributions over all their values) and ``distances``."""
    return f"""
    baseline AS ({unpivot_features(baseline)}), observed AS ({unpivot_features(current, f"{period} AS period")}),
    cells AS (
        SELECT period, feature, value, sum(a) AS a, sum(b) AS b
        FROM (
            SELECT period, feature, value, a, 0 AS b
            FROM (SELECT feature, value, count(*) AS a FROM baseline GROUP BY ALL),
                (SELECT DISTINCT period FROM observed)
            UNION ALL SELECT period, feature, value, 0, 1 FROM observed)
        GROUP BY ALL),
    shares AS (
        SELECT *, (sum(a) OVER whole)::BIGINT AS n, (sum(b) OVER whole)::BIGINT AS m, a / n AS p, b / m AS q,
            abs(sum(a) OVER upwards / n - sum(b) OVER upwards / m) AS gap, lead(value) OVER upwards - value AS width
        FROM cells
        WINDOW whole AS (PARTITION BY period, feature), upwards AS (PARTITION BY period, feature ORDER BY value)
        QUALIFY n > 0),
    distances AS (
        SELECT period, feature, m,
            if({IS_NUMERIC}, coalesce(sum(gap * width), 0) / deviation,
                sqrt(greatest(
                    sum(p * ln(if(p > 0, 2 * p / (p + q), 1)) + q * ln(if(q > 0, 2 * q / (p + q), 1))), 0) / 2)
            ) AS score
        FROM shares JOIN (
            SELECT feature, greatest(stddev_pop(value), 0.001) AS deviation
            FROM baseline GROUP BY feature) USING (feature)
        GROUP BY period, feature, m, deviation)"""


_WEEKLY_CTES = (
    f"{VALID_CTE}, {LIVE_CTES}, {comparison_ctes('valid', 'live', 'week_start')}"
)

_SPLIT_CTES = f"""{VALID_CTE},
parts AS (
    SELECT *, row_number() OVER (ORDER BY sha256('42:' || customer_id)) <= ceil(count(*) OVER () / 4) AS is_new
    FROM valid)"""

DRIFT_DISTRIBUTIONS = f"""
WITH {_SPLIT_CTES},
ranged AS (
    SELECT *, min(value) OVER whole AS low, max(value) OVER whole - min(value) OVER whole AS span
    FROM ({unpivot_features("parts", "is_new")}) WINDOW whole AS (PARTITION BY feature)),
placed AS (
    SELECT *, if(span = 0, 0, least(floor((value - low) / span * 10), 9)) AS bin FROM ranged
    UNION ALL BY NAME
    SELECT DISTINCT feature, low, span, bin FROM ranged, range(10) AS tenths(bin) WHERE {IS_NUMERIC}),
bins AS (
    SELECT feature, if({IS_NUMERIC}, low + span * bin / 10, value) AS bin_low,
        if({IS_NUMERIC}, low + span * (bin + 1) / 10, value) AS bin_high,
        count(*) FILTER (NOT is_new) AS n_reference, count(*) FILTER (is_new) AS n_current
    FROM placed GROUP BY ALL)
SELECT *, n_reference / nullif(sum(n_reference) OVER whole, 0) AS reference_share,
    n_current / nullif(sum(n_current) OVER whole, 0) AS current_share
FROM bins WINDOW whole AS (PARTITION BY feature)"""

DRIFT_REPORT = f"""
WITH {_SPLIT_CTES},
older AS (FROM parts WHERE NOT is_new), newer AS (FROM parts WHERE is_new), {comparison_ctes("older", "newer", "0")}
SELECT feature, if({IS_NUMERIC}, 'wasserstein', 'jensen_shannon') AS test,
    (SELECT count(*) FROM older) AS n_reference, (SELECT count(*) FROM newer) AS n_current,
    score, coalesce(score >= 0.1, false) AS drifted, count(*) FILTER (score >= 0.1) OVER () >= 8 AS dataset_drift
FROM unnest({FEATURE_NAMES}) AS names(feature) LEFT JOIN distances USING (feature)"""

WEEKLY_DRIFT_REPORT = f"""
WITH {_WEEKLY_CTES}
SELECT period AS week_start, feature, m AS n_current, score, score >= 0.1 AS drifted,
    count(*) FILTER (score >= 0.1) OVER (PARTITION BY period) >= 8 AS retrain
FROM distances"""

DRIFT_KS_TEST = f"""
WITH {_WEEKLY_CTES},
tests AS (
    SELECT period, feature, n, m, max(gap) AS statistic, max(gap) * sqrt(n * m / (n + m)) AS scaled
    FROM shares WHERE {IS_NUMERIC} GROUP BY period, feature, n, m),
tails AS (
    SELECT *, 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * scaled * scaled) FOR k IN range(1, 101)]) AS tail
    FROM tests)
SELECT period AS week_start, feature, n AS n_reference, m AS n_current, statistic,
    if(scaled < 0.2, 1, least(greatest(tail, 0), 1)) AS p_value, p_value < 0.05 AS drifted
FROM tails"""

PREDICTION_DRIFT = f"""
WITH {CALLS_CTE}, {SCORES_CTE},
sides AS (
    SELECT model_version, run_id, probability, 1 AS live FROM calls JOIN model_versions USING (model_version)
    WHERE prediction IS NOT NULL AND isfinite(probability) AND probability BETWEEN 0 AND 1
    UNION ALL
    SELECT model_version, run_id, probability, 0 FROM scores JOIN model_versions USING (run_id)
    WHERE split = 'validation'),
gaps AS (
    SELECT *,
        sum(live) OVER upwards / sum(live) OVER whole - sum(1 - live) OVER upwards / sum(1 - live) OVER whole AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY model_version), upwards AS (PARTITION BY model_version ORDER BY probability))
SELECT model_version, run_id, count(*) FILTER (live = 1) AS n_live, count(*) FILTER (live = 0) AS n_validation,
    avg(probability) FILTER (live = 1) AS mean_live, avg(probability) FILTER (live = 0) AS mean_validation,
    avg((probability > 0.5)::INT) FILTER (live = 1) AS churn_share_live,
    avg((probability > 0.5)::INT) FILTER (live = 0) AS churn_share_validation, max(abs(gap)) AS ks_distance
FROM gaps GROUP BY model_version, run_id HAVING n_live > 0 AND n_validation > 0"""
