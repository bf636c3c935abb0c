"""SQL fragments shared by the ``*_sql`` modules.

Those modules define each job's expected output as a straightforward DuckDB reference query. The queries
read the input tables through views of the same names, and the tests compare each job with its query.
"""

from stayscore.schema import FEATURES, NUMERIC_FEATURES, RAW_FEATURES


def round_half_even(value: str, decimals: int) -> str:
    """Return SQL that rounds to ``decimals`` places by applying half-to-even rounding to the scaled double."""
    scaled = f"(({value}) * 1e{decimals})"
    return f"(if(abs({scaled} - trunc({scaled})) = 0.5, 2 * round({scaled} / 2), round({scaled})) / 1e{decimals})"


def divide_or_zero(numerator: str, divisor: str) -> str:
    """Return SQL for a division that yields 0 when the divisor is 0."""
    return f"coalesce(({numerator}) / nullif({divisor}, 0), 0)"


def parse_finite_double(text: str) -> str:
    """Return SQL that parses a string as a finite double, yielding null on failure."""
    is_numeric = rf"regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"if({is_numeric} AND isfinite(try_cast({text} AS DOUBLE)), try_cast({text} AS DOUBLE), NULL)"


def unpivot_features(table: str, *id_cols: str) -> str:
    """Return a query that unpivots the 16 features into (feature, value) rows, retaining ``id_cols``."""
    values = ", ".join(f"{name}::DOUBLE" for name in FEATURES)
    columns = ", ".join(
        [
            *id_cols,
            f"unnest({FEATURE_NAMES}) AS feature",
            f"unnest([{values}]) AS value",
        ]
    )
    return f"SELECT {columns} FROM {table}"


FEATURE_NAMES = str(list(FEATURES))
IS_NUMERIC = f"feature IN {NUMERIC_FEATURES}"
F1 = divide_or_zero("2 * tp", "2 * tp + fp + fn")

INPUTS_IN_RANGE = """
    gender IN (0, 1) AND age BETWEEN 18 AND 100 AND partner IN (0, 1) AND dependents IN (0, 1)
    AND tenure_months BETWEEN 0 AND 120 AND monthly_charges > 0 AND monthly_charges < 500
    AND contract_type IN (0, 1, 2) AND payment_method IN (0, 1, 2, 3) AND paperless_billing IN (0, 1)
    AND internet_service IN (0, 1, 2) AND online_security IN (0, 1) AND tech_support IN (0, 1)
    AND num_tickets BETWEEN 0 AND 50 AND isfinite(monthly_charges)"""

DERIVED_COLUMNS = f"""
    (age >= 65)::INT AS senior_citizen,
    {round_half_even("tenure_months * monthly_charges", 2)} AS total_charges,
    {round_half_even("num_tickets / greatest(tenure_months, 1) * 12", 4)} AS ticket_rate"""

VALID_CTE = f"valid AS (SELECT *, {DERIVED_COLUMNS} FROM subscribers WHERE {INPUTS_IN_RANGE} AND churn IN (0, 1))"
REQUESTS_CTE = "requests AS (SELECT DISTINCT ON (request_id) * FROM http_requests)"
CALLS_CTE = "calls AS (SELECT DISTINCT ON (request_id) * FROM prediction_log)"
SCORES_CTE = """scores AS (
    SELECT * FROM run_scores WHERE churn IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1)"""

LIVE_CTES = f"""{CALLS_CTE}, live AS (
    SELECT *, {DERIVED_COLUMNS}, ts::DATE AS request_date, date_trunc('week', ts)::DATE AS week_start
    FROM (SELECT ts, inputs.* FROM calls) WHERE {" AND ".join(f"isfinite({name}::DOUBLE)" for name in RAW_FEATURES)})"""

CONFUSION_COUNTS = """
    count(*) FILTER (churn = 1 AND probability > 0.5) AS tp, count(*) FILTER (churn = 0 AND probability > 0.5) AS fp,
    count(*) FILTER (churn = 1 AND probability <= 0.5) AS fn, count(*) FILTER (churn = 0 AND probability <= 0.5) AS tn
"""

ALERT_LEVELS = """
    CASE WHEN error_pct >= 5 THEN 'red' WHEN error_pct < 5 THEN 'green' END AS error_level,
    CASE WHEN churn_pct >= 60 THEN 'red' WHEN churn_pct >= 30 THEN 'yellow' WHEN churn_pct < 30 THEN 'green' END
        AS churn_level"""

CURRENT_ENTRIES_CTE = """current_entries AS (
    SELECT * FROM run_log
    QUALIFY row_number() OVER (PARTITION BY run_id, kind, name ORDER BY logged_at DESC, entry_id DESC) = 1)"""


def leaves_cte(table: str) -> str:
    """Return CTEs for each row's leaf in every serving model tree (``leaves``) and its probability (``scored``)."""
    values = ", ".join(f"{name}::DOUBLE" for name in FEATURES)
    return f"""
    nodes AS (SELECT unnest(nodes, recursive := true) FROM serving_model),
    walk AS (
        SELECT customer_id, [{values}] AS x, tree, node FROM {table}, nodes WHERE node = 0
        UNION ALL
        SELECT customer_id, x, tree, if(x[list_position({FEATURE_NAMES}, feature)] <= threshold, left_node, right_node)
        FROM walk JOIN nodes USING (tree, node) WHERE feature IS NOT NULL),
    leaves AS (SELECT customer_id, tree, leaf_value FROM walk JOIN nodes USING (tree, node) WHERE feature IS NULL),
    scored AS (
        SELECT customer_id, model_version, 1 / (1 + exp(-base_score - sum(leaf_value ORDER BY tree))) AS probability
        FROM leaves, serving_model GROUP BY customer_id, model_version, base_score)"""
