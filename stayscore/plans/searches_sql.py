"""DuckDB reference queries for the grid search analysis jobs."""

from stayscore.plans.common_sql import round_half_even

_CANDIDATES_CTES = f"""
fits AS (SELECT DISTINCT ON (run_id, candidate, fold) * FROM search_fits WHERE fold BETWEEN 0 AND 4),
means AS (
    SELECT run_id, candidate, (count(*) FILTER (isfinite(test_f1)))::INT AS n_scored,
        if(n_scored = 5, avg(test_f1) FILTER (isfinite(test_f1)), NULL) AS mean_test_f1,
        if(n_scored = 5, stddev_pop(test_f1) FILTER (isfinite(test_f1)), NULL) AS std_test_f1,
        if(count(*) FILTER (isfinite(train_f1)) = 5, avg(train_f1) FILTER (isfinite(train_f1)), NULL) AS mean_train_f1,
        avg(fit_seconds) FILTER (isfinite(fit_seconds)) AS mean_fit_seconds
    FROM fits GROUP BY run_id, candidate),
candidates AS (SELECT *, {round_half_even("mean_test_f1", 9)} AS compared FROM means)"""

SEARCH_RESULTS = f"""
WITH {_CANDIDATES_CTES}
SELECT * EXCLUDE (compared),
    if(n_scored = 5, rank() OVER (PARTITION BY run_id ORDER BY compared DESC NULLS LAST), NULL)::INT AS test_rank
FROM candidates"""

SEARCH_WINNERS = f"""
WITH {_CANDIDATES_CTES},
best AS (
    SELECT * FROM candidates JOIN fits USING (run_id, candidate) WHERE n_scored = 5 AND fold = 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY compared DESC, candidate) = 1),
runs AS (
    SELECT run_id, count(*)::INT AS n_candidates, count(mean_test_f1)::INT AS n_complete,
        min(mean_test_f1) AS cv_f1_worst, avg(mean_fit_seconds) AS cv_mean_fit_time
    FROM candidates GROUP BY run_id)
SELECT run_id, n_candidates, n_complete, candidate AS best_candidate, n_estimators, max_depth, min_samples_leaf,
    learning_rate, subsample, mean_test_f1 AS cv_f1_best, std_test_f1 AS cv_f1_std, cv_f1_worst, cv_mean_fit_time
FROM runs LEFT JOIN best USING (run_id)"""

SEARCH_MISSING_FITS = """
WITH every AS (
    FROM unnest([200, 300, 500]) a(n_estimators), unnest([3, 5, 7]) b(max_depth),
        unnest([0.05, 0.1]::DOUBLE[]) c(learning_rate), unnest([0.8, 1.0]::DOUBLE[]) d(subsample),
        unnest([5, 10]) e(min_samples_leaf), unnest([0, 1, 2, 3, 4]) f(fold)),
grids AS (
    SELECT 'full' AS grid, * FROM every
    UNION ALL
    SELECT 'light', * FROM every
    WHERE n_estimators < 500 AND max_depth < 7 AND learning_rate = 0.1 AND subsample = 0.8 AND min_samples_leaf = 5)
SELECT run_id, grid, n_estimators, max_depth, learning_rate, subsample, min_samples_leaf, fold,
    if(count(candidate) > 0, 'failed', 'absent') AS reason
FROM (SELECT DISTINCT run_id, grid FROM search_fits) JOIN grids USING (grid)
LEFT JOIN search_fits USING (run_id, grid, n_estimators, max_depth, learning_rate, subsample, min_samples_leaf, fold)
GROUP BY ALL HAVING count(*) FILTER (isfinite(test_f1)) = 0"""
