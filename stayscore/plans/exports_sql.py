"""DuckDB reference query for change detection on deliveries."""

from stayscore.plans.registry_sql import VERSIONS_CTE, json_string

STALE_EXPORTS = f"""
WITH {VERSIONS_CTE},
trained AS (
    SELECT {json_string("json_extract(saved, 'data_hash')")} AS data_hash, count(*) AS n FROM versions GROUP BY ALL),
newest AS (
    SELECT path, file_id, row_number() OVER in_order AS n_deliveries, data_hash,
        data_hash IS DISTINCT FROM lag(data_hash) OVER in_order AS changed
    FROM (SELECT *, sha256(coalesce(content, '')) AS data_hash FROM export_files)
    WINDOW in_order AS (PARTITION BY path ORDER BY delivered_at, file_id)
    QUALIFY lead(file_id) OVER in_order IS NULL)
SELECT newest.*, coalesce(n, 0) AS n_versions, n IS NULL AS needs_training
FROM newest LEFT JOIN trained USING (data_hash)"""
