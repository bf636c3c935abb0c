"""DuckDB reference query for the run comparison job."""

from stayscore.plans.common_sql import CURRENT_ENTRIES_CTE, parse_finite_double

_PARAMS = ", ".join(
    f"max(value) FILTER (kind = 'param' AND name = '{name}') AS {name}"
    for name in ("data_hash", "n_estimators", "max_depth")
)
_METRICS = ", ".join(
    f"max({parse_finite_double('value')}) FILTER (kind = 'metric' AND name = '{name}') AS {name}"
    for name in ("cv_f1", "val_f1", "val_roc_auc", "train_f1", "eval_f1")
)

RUN_COMPARISON = f"""
WITH {CURRENT_ENTRIES_CTE},
runs AS (
    SELECT run_id, {_PARAMS}, {_METRICS},
        count(*) FILTER (kind = 'tag' AND name = 'evaluation.status' AND value = 'completed') > 0 AS evaluated
    FROM current_entries GROUP BY run_id)
SELECT *, if(data_hash IS NULL OR val_f1 IS NULL, NULL,
    rank() OVER (PARTITION BY data_hash ORDER BY val_f1 DESC NULLS LAST))::INT AS rank_on_data
FROM (SELECT run_id, count(*) AS n_entries FROM run_log GROUP BY run_id) JOIN runs USING (run_id)"""
