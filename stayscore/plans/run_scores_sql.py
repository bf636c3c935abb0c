"""DuckDB reference queries for the run evaluation jobs."""

from stayscore.plans.common_sql import (
    CONFUSION_COUNTS,
    F1,
    SCORES_CTE,
    VALID_CTE,
    divide_or_zero,
    round_half_even,
)

_HOLDOUT_CTES = (
    f"{SCORES_CTE}, held_out AS (SELECT * FROM scores WHERE split = 'validation')"
)
_CURVE_POINTS_CTES = f"""{_HOLDOUT_CTES}, points AS (
    SELECT DISTINCT run_id, probability AS threshold,
        (sum(churn) OVER from_top)::BIGINT AS tp, (sum(1 - churn) OVER from_top)::BIGINT AS fp,
        (sum(churn) OVER run)::BIGINT - tp AS fn, (sum(1 - churn) OVER run)::BIGINT - fp AS tn
    FROM held_out WINDOW run AS (PARTITION BY run_id), from_top AS (PARTITION BY run_id ORDER BY probability DESC))"""

CONFUSION_METRICS = f"""
WITH {SCORES_CTE},
counts AS (SELECT run_id, split, {CONFUSION_COUNTS}, count(*) AS n FROM scores GROUP BY run_id, split),
chances AS (SELECT *, ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n) AS chance FROM counts)
SELECT run_id, split, tp, fp, fn, tn, (tp + tn) / n AS accuracy,
    {divide_or_zero("tp", "tp + fp")} AS precision, {divide_or_zero("tp", "tp + fn")} AS recall, {F1} AS f1,
    list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
    {divide_or_zero("tp * tn - fp * fn", "sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn))")} AS mcc,
    (accuracy - chance) / nullif(1 - chance, 0) AS kappa
FROM chances"""

PROBABILITY_LOSSES = f"""
WITH {SCORES_CTE}
SELECT run_id, split, count(*) AS n, avg(pow(probability - churn, 2)) AS brier_score,
    avg(-ln(least(greatest(if(churn = 1, probability, 1 - probability), pow(2, -52)), 1 - pow(2, -52)))) AS log_loss
FROM scores GROUP BY run_id, split"""

RANKING_METRICS = f"""
WITH {SCORES_CTE},
ranked AS (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank, avg(churn) OVER downwards AS precision_here
    FROM scores
    WINDOW upwards AS (PARTITION BY run_id, split ORDER BY probability),
        downwards AS (PARTITION BY run_id, split ORDER BY probability DESC))
SELECT run_id, split, count(*) FILTER (churn = 1) AS n_positive, count(*) FILTER (churn = 0) AS n_negative,
    (sum(mid_rank * churn) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc,
    coalesce(avg(precision_here) FILTER (churn = 1), 0) AS average_precision
FROM ranked GROUP BY run_id, split"""

ROC_CURVE_POINTS = f"""
WITH {_CURVE_POINTS_CTES}
SELECT run_id, threshold, tp, fp, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr FROM points"""

PRECISION_RECALL_POINTS = f"""
WITH {_CURVE_POINTS_CTES}
SELECT run_id, threshold, tp + fp AS n_flagged, tp / (tp + fp) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 1) AS recall
FROM points"""

PROBABILITY_HISTOGRAM = f"""
WITH {_HOLDOUT_CTES},
spans AS (SELECT run_id, min(probability) AS lo, max(probability) AS hi FROM held_out GROUP BY run_id),
binned AS (
    SELECT run_id, if(lo = hi, 25, least(floor((probability - lo) / (hi - lo) * 50), 49))::INT AS bin, count(*) AS n
    FROM held_out JOIN spans USING (run_id) GROUP BY ALL),
bins AS (
    SELECT run_id, if(lo = hi, lo - 0.5, lo) AS start, if(lo = hi, 1, hi - lo) AS width, unnest(range(50))::INT AS bin
    FROM spans)
SELECT run_id, bin, start + width * bin / 50 AS bin_low, start + width * (bin + 1) / 50 AS bin_high, coalesce(n, 0) AS n
FROM bins LEFT JOIN binned USING (run_id, bin)"""

CLASS_REPORT = f"""
WITH {_HOLDOUT_CTES},
counts AS (
    SELECT run_id, class, count(*) FILTER (churn = class AND guess = class) AS tp,
        count(*) FILTER (churn <> class AND guess = class) AS fp,
        count(*) FILTER (churn = class AND guess <> class) AS fn, avg((churn = guess)::INT) AS accuracy
    FROM (SELECT *, (probability > 0.5)::INT AS guess, unnest([0, 1]) AS class FROM held_out) GROUP BY run_id, class),
classes AS (
    SELECT run_id, class::VARCHAR AS label, {divide_or_zero("tp", "tp + fp")} AS precision,
        {divide_or_zero("tp", "tp + fn")} AS recall, {F1} AS f1, tp + fn AS support, accuracy
    FROM counts WHERE tp + fp + fn > 0)
FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_id"""

OVERFIT_GAPS = f"""
WITH measures AS (
    SELECT run_id, split, unnest(['f1', 'accuracy', 'roc_auc']) AS metric, unnest([f1, accuracy, roc_auc]) AS value
    FROM ({CONFUSION_METRICS}) JOIN ({RANKING_METRICS}) USING (run_id, split))
SELECT run_id, metric, t.value AS train_value, v.value AS validation_value, {round_half_even("t.value - v.value", 4)} AS gap
FROM measures t JOIN measures v USING (run_id, metric) WHERE t.split = 'train' AND v.split = 'validation'"""

BEST_THRESHOLD = f"""
WITH {_CURVE_POINTS_CTES},
defaults AS (SELECT run_id, {F1} AS default_f1 FROM (SELECT run_id, {CONFUSION_COUNTS} FROM held_out GROUP BY run_id))
SELECT run_id, threshold, {F1} AS best_f1, tp + fp AS n_flagged, default_f1, best_f1 >= 0.72 AS passes_gate
FROM points JOIN defaults USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY best_f1 DESC, threshold DESC) = 1"""

SPLIT_OVERLAP_AUDIT = f"""
WITH {VALID_CTE}
SELECT run_id, count(DISTINCT r.customer_id) FILTER (split = 'train') AS n_train,
    count(DISTINCT r.customer_id) FILTER (split = 'validation') AS n_validation,
    n_train + n_validation - count(DISTINCT r.customer_id) AS n_both, count(*) - n_train - n_validation AS n_repeats,
    count(DISTINCT r.customer_id) - count(DISTINCT v.customer_id) AS n_not_valid,
    (SELECT count(*) FROM valid) - count(DISTINCT v.customer_id) AS n_unused, n_both = 0 AS is_disjoint
FROM run_scores r LEFT JOIN valid v ON r.customer_id = v.customer_id
WHERE split IN ('train', 'validation') GROUP BY run_id"""
