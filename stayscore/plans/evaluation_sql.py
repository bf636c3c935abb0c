"""DuckDB reference query for the evaluation job."""

from stayscore.plans.common_sql import (
    CONFUSION_COUNTS,
    F1,
    VALID_CTE,
    leaves_cte,
    divide_or_zero,
)
from stayscore.plans.dataset_sql import STRATIFIED_SPLIT

EVALUATE_MODEL = f"""
WITH RECURSIVE {VALID_CTE},
holdout AS (FROM valid WHERE customer_id IN (SELECT customer_id FROM ({STRATIFIED_SPLIT}) WHERE split = 'validation')),
{leaves_cte("holdout")},
tested AS MATERIALIZED (SELECT churn, probability FROM holdout JOIN scored USING (customer_id))
SELECT (SELECT model_version FROM serving_model) AS model_version, *, {F1} AS test_f1,
    {divide_or_zero("tp + tn", "n_test")} AS test_accuracy, {divide_or_zero("tp", "tp + fp")} AS test_precision,
    {divide_or_zero("tp", "tp + fn")} AS test_recall,
    (SELECT avg((sign(a.probability - b.probability) + 1) / 2) FROM tested a, tested b WHERE a.churn > b.churn)
        AS test_roc_auc
FROM (SELECT count(*) AS n_test, {CONFUSION_COUNTS} FROM tested)"""
