"""DuckDB reference queries for the scoring jobs."""

from stayscore.plans.common_sql import (
    DERIVED_COLUMNS,
    INPUTS_IN_RANGE,
    leaves_cte,
    round_half_even,
)

_SCORABLE_CTE = f"scorable AS (SELECT *, {DERIVED_COLUMNS} FROM subscribers WHERE {INPUTS_IN_RANGE})"

SCORE_SUBSCRIBERS = f"""
WITH RECURSIVE {_SCORABLE_CTE}, {leaves_cte("scorable")}
SELECT *, (probability > 0.5)::INT AS prediction,
    CASE WHEN probability >= 0.6 THEN 'High' WHEN probability >= 0.35 THEN 'Medium' ELSE 'Low' END AS risk_band
FROM scored"""

SCORECARD_SCORES = f"""
WITH {_SCORABLE_CTE},
summed AS (
    SELECT customer_id,
        -1.5 + if(contract_type = 0, 1.8, 0) - if(contract_type = 2, 1.2, 0) + 0.018 * monthly_charges
        - 0.05 * tenure_months + if(internet_service = 2, 0.9, 0) - 0.7 * online_security - 0.6 * tech_support
        + if(payment_method = 2, 0.7, 0) + 0.35 * paperless_billing - 0.4 * partner - 0.35 * dependents
        + 0.25 * num_tickets + 0.2 * senior_citizen AS points
    FROM scorable)
SELECT customer_id, {round_half_even("points", 9)} AS log_odds, 1 / (1 + exp(-log_odds)) AS probability,
    (log_odds > 0)::INT AS prediction
FROM summed"""
