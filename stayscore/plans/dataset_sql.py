"""DuckDB reference queries for the dataset jobs."""

from stayscore.plans.common_sql import (
    FEATURE_NAMES,
    VALID_CTE,
    unpivot_features,
    round_half_even,
)
from stayscore.schema import (
    FEATURES,
    FIELDS,
    RAW_FEATURES,
    SCALED_FEATURES,
    UNSCALED_FEATURES,
)

_CELLS = " UNION ALL ".join(
    f"""SELECT customer_id, '{field.name}' AS column_name, if(isnan({field.name}::DOUBLE), NULL, {field.name}) AS value,
        {field.low} AS low, {field.high} AS high FROM subscribers"""
    for field in FIELDS
)
_VALUE_RULE = "if(column_name IN ('age', 'tenure_months', 'monthly_charges', 'num_tickets'), 'range', 'allowed_values')"

SUBSCRIBER_VIOLATIONS = f"""
SELECT customer_id, column_name, if(value IS NULL, 'not_null', {_VALUE_RULE}) AS rule, value FROM ({_CELLS})
WHERE value IS NULL OR value < low OR value > high OR (column_name = 'monthly_charges' AND value IN (low, high))"""

VIOLATION_SUMMARY = f"""
WITH {VALID_CTE},
rules AS (
    SELECT column_name, unnest(['not_null', {_VALUE_RULE}]) AS rule
    FROM unnest({[field.name for field in FIELDS]}) AS names(column_name)),
totals AS (SELECT count(*) AS n, count(*) - (SELECT count(*) FROM valid) AS n_invalid_rows FROM subscribers)
SELECT column_name, rule, count(customer_id) AS n_violations, count(customer_id) / nullif(n, 0) AS violation_share,
    min(customer_id) AS first_customer_id, n_invalid_rows, n_invalid_rows = 0 AS dataset_passes
FROM rules LEFT JOIN ({SUBSCRIBER_VIOLATIONS}) USING (column_name, rule), totals
GROUP BY column_name, rule, n, n_invalid_rows"""

ENGINEER_FEATURES = (
    f"WITH {VALID_CTE} SELECT customer_id, {', '.join(FEATURES)}, churn FROM valid"
)

_STANDARDIZED = ", ".join(
    f"""if(min({name}) OVER () = max({name}) OVER (), 0, ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ())
        AS {name}"""
    for name in SCALED_FEATURES
)
STANDARDIZE_FEATURES = f"""
WITH {VALID_CTE} SELECT customer_id, {_STANDARDIZED}, {", ".join(UNSCALED_FEATURES)}, churn FROM valid"""

CLIP_FEATURES = """
SELECT customer_id,
    CASE WHEN a < 18 THEN 18 WHEN a > 80 THEN 80 ELSE a END AS age,
    CASE WHEN t < 1 THEN 1 WHEN t > 72 THEN 72 ELSE t END AS tenure_months,
    CASE WHEN c < 18.25 THEN 18.25 WHEN c > 118.75 THEN 118.75 ELSE c END AS monthly_charges,
    CASE WHEN n < 0 THEN 0 WHEN n > 10 THEN 10 ELSE n END AS num_tickets,
    (a IS DISTINCT FROM age)::INT + (t IS DISTINCT FROM tenure_months)::INT
        + (c IS DISTINCT FROM monthly_charges)::INT + (n IS DISTINCT FROM num_tickets)::INT AS n_clipped
FROM (
    SELECT customer_id, age AS a, tenure_months AS t, if(isnan(monthly_charges), NULL, monthly_charges) AS c,
        num_tickets AS n
    FROM subscribers)"""

DATA_PROFILE = f"""
WITH {VALID_CTE}
SELECT (SELECT count(*) FROM subscribers) AS total_rows, n0 + n1 AS total_samples,
    n0 + n1 - (n0 + 2) // 4 - (n1 + 2) // 4 AS train_samples, n0 AS class_0_count, n1 AS class_1_count,
    {round_half_even("n1 / nullif(n0 + n1, 0)", 4)} AS churn_rate, {round_half_even("n1 / nullif(n0, 0)", 4)} AS class_balance_ratio,
    13 AS n_features_raw, 16 AS n_features_total
FROM (SELECT count(*) FILTER (churn = 0) AS n0, count(*) FILTER (churn = 1) AS n1 FROM valid)"""

FEATURE_STATISTICS = f"""
WITH {VALID_CTE}
SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM unnest({FEATURE_NAMES}) AS names(feature) LEFT JOIN ({unpivot_features("valid")}) USING (feature) GROUP BY feature"""

CORRELATION_MATRIX = f"""
WITH {VALID_CTE}, cells AS ({unpivot_features("valid", "customer_id")}),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
    FROM cells a JOIN cells b USING (customer_id) GROUP BY ALL)
SELECT feature_a, feature_b, correlation
FROM (FROM unnest({FEATURE_NAMES}) AS a(feature_a), unnest({FEATURE_NAMES}) AS b(feature_b))
LEFT JOIN pairs USING (feature_a, feature_b)"""

STRATIFIED_SPLIT = f"""
WITH {VALID_CTE}
SELECT customer_id, churn,
    if(row_number() OVER (PARTITION BY churn ORDER BY sha256('42:' || customer_id))
        <= (count(*) OVER (PARTITION BY churn) + 2) // 4, 'validation', 'train') AS split
FROM valid"""

TRAINING_FEATURE_MEANS = f"""
WITH {VALID_CTE},
training AS (FROM valid WHERE customer_id IN (SELECT customer_id FROM ({STRATIFIED_SPLIT}) WHERE split = 'train'))
SELECT feature, {round_half_even("avg(value)", 4)} AS mean
FROM unnest({list(RAW_FEATURES)}) AS names(feature) LEFT JOIN ({unpivot_features("training")}) USING (feature)
GROUP BY feature"""
