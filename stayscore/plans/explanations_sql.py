"""DuckDB reference queries for the explanation jobs."""

from stayscore.plans.common_sql import (
    CALLS_CTE,
    CONFUSION_COUNTS,
    F1,
    VALID_CTE,
    leaves_cte,
    round_half_even,
)

BOOSTING_ROUND_LOSSES = f"""
WITH RECURSIVE {VALID_CTE}, {leaves_cte("valid")},
stages AS (
    SELECT customer_id, row_number() OVER in_order AS n_trees, sum(leaf_value) OVER in_order AS added
    FROM leaves WINDOW in_order AS (PARTITION BY customer_id ORDER BY tree)
    UNION ALL SELECT customer_id, 0, 0 FROM valid),
totals AS (
    SELECT n_trees, {CONFUSION_COUNTS},
        avg(-ln(greatest(if(churn = 1, probability, 1 - probability), pow(2, -52)))) AS log_loss
    FROM (
        SELECT n_trees, churn, 1 / (1 + exp(-(SELECT base_score FROM serving_model) - added)) AS probability
        FROM stages JOIN valid USING (customer_id))
    GROUP BY n_trees)
SELECT n_trees::INT AS n_trees, log_loss, {F1} AS f1,
    row_number() OVER (ORDER BY {round_half_even("log_loss", 9)}, n_trees) = 1 AS is_best
FROM totals"""

RISK_BANDS = f"""
WITH {CALLS_CTE}
SELECT request_id, if(prediction = 1, 'Churn', 'No Churn') AS verdict,
    CASE WHEN p >= 0.6 THEN 'High' WHEN p >= 0.35 THEN 'Medium' ELSE 'Low' END AS risk_band,
    CASE risk_band WHEN 'High' THEN 'urgent_outreach' WHEN 'Medium' THEN 'monitor' ELSE 'maintain' END AS action,
    round(p::VARCHAR::DECIMAL(30, 20) * 100, 1) || '%' AS percent_text
FROM (SELECT *, if(isfinite(probability), probability, if(prediction = 1, 0.9, 0.1)) AS p FROM calls)
WHERE prediction IS NOT NULL"""

DRIVER_SUMMARY = f"""
WITH {CALLS_CTE},
answered AS (
    SELECT coalesce(model_version, 'unknown') AS version, count(*) OVER (PARTITION BY version) AS n_calls,
        [entry FOR entry IN contributions IF entry.feature IS NOT NULL AND isfinite(entry.contribution)] AS kept
    FROM calls WHERE prediction IS NOT NULL)
SELECT version AS model_version, feature, n_calls, count(*) AS n_listed,
    count(*) FILTER (contribution > 0) AS n_toward_churn, count(*) FILTER (place = 1) AS n_top,
    sum(abs(contribution)) / n_calls AS mean_abs_contribution
FROM (SELECT version, n_calls, unnest(kept, recursive := true), generate_subscripts(kept, 1) AS place FROM answered)
GROUP BY version, feature, n_calls"""
