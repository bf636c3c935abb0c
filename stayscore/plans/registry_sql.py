"""DuckDB reference queries for the model registry jobs."""

from stayscore.plans.common_sql import CALLS_CTE, CURRENT_ENTRIES_CTE


def json_number(value: str) -> str:
    """Build SQL that returns a JSON value if it is a number, otherwise null."""
    return f"if(json_type({value}) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast({value} AS DOUBLE), NULL)"


def json_string(value: str) -> str:
    """Build SQL that returns a JSON value if it is a string, otherwise null."""
    return f"if(json_type({value}) = 'VARCHAR', ({value}) ->> '$', NULL)"


def _parse_json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


VERSIONS_CTE = f"""versions AS (
    SELECT *, {_parse_json_object("metadata")} AS saved, {_parse_json_object("eval_report")} AS report FROM model_versions)"""

PROMOTE_MODEL = f"""
WITH {VERSIONS_CTE},
decisions AS (
    SELECT model_version, modified_at, {json_number("json_extract(report, 'test_f1')")} AS test_f1,
        CASE WHEN test_f1 IS NULL THEN 'no_report'
            WHEN {json_string("json_extract(report, 'model_version')")} IS DISTINCT FROM model_version
                THEN 'wrong_report'
            WHEN test_f1 < 0.72 THEN 'refused'
            WHEN NOT list_has_all(files, ['model.bin', 'metadata.json']) THEN 'missing_files'
            ELSE 'promoted' END AS status
    FROM versions)
SELECT model_version, test_f1, status,
    status = 'promoted' AND row_number() OVER (PARTITION BY status ORDER BY modified_at DESC, model_version DESC) = 1
        AS is_current
FROM decisions"""

EVAL_REPORT_TABLES = f"""
WITH {VERSIONS_CTE},
lines AS (
    SELECT *, json_extract(report, '$.classification_report."' || label || '"') AS line
    FROM versions, unnest(['0', '1', 'macro avg', 'weighted avg']) AS labels(label))
SELECT model_version, label, {json_string("json_extract(report, 'model_version')")} AS reported_version,
    {json_number("json_extract(line, 'precision')")} AS precision,
    {json_number("json_extract(line, 'recall')")} AS recall,
    {json_number("json_extract(line, '/f1-score')")} AS f1_score,
    {json_number("json_extract(line, 'support')")} AS support,
    {json_number("json_extract(report, '$.classification_report.accuracy')")} AS accuracy
FROM lines WHERE json_type(line) = 'OBJECT'"""

SERVED_MODEL_LINEAGE = f"""
WITH {CALLS_CTE}, {CURRENT_ENTRIES_CTE},
served AS (
    SELECT model_version, count(*) AS n_calls, min(ts) AS first_ts, max(ts) AS last_ts
    FROM calls WHERE model_version IS NOT NULL GROUP BY model_version),
entries AS (
    SELECT model_version, row_number() OVER (ORDER BY modified_at, model_version) AS registry_no,
        count(*) OVER () - registry_no AS newer_versions, run_id
    FROM model_versions)
SELECT served.*, registry_no, newer_versions, run_id, data_hash, code_commit, file_id
FROM served LEFT JOIN entries USING (model_version)
LEFT JOIN (SELECT run_id, value AS data_hash FROM current_entries WHERE kind = 'param' AND name = 'data_hash')
    USING (run_id)
LEFT JOIN (SELECT run_id, value AS code_commit FROM current_entries WHERE kind = 'tag' AND name = 'code.commit')
    USING (run_id)
LEFT JOIN (SELECT sha256(content) AS data_hash, min(file_id) AS file_id FROM export_files GROUP BY ALL)
    USING (data_hash)"""
