import pytest

from stayscore.plans import run_scores, run_scores_sql, searches
from tests.support import read_exported_csv, collect_rows, run_sql


def test_approx_roc_auc_is_within_tolerance_of_exact(spark, data_dir):
    def get_auc_by_group(rows):
        return {
            (row["run_id"], row["split"], row["n_positive"], row["n_negative"]): row[
                "roc_auc"
            ]
            for row in rows
        }

    exact = get_auc_by_group(run_sql(data_dir, run_scores_sql.RANKING_METRICS))
    assert get_auc_by_group(
        collect_rows(run_scores.roc_auc_approx(spark, data_dir))
    ) == pytest.approx(exact, abs=0.002)


@pytest.mark.parametrize("job", [run_scores.class_report, searches.search_results])
def test_result_is_exported_as_csv_with_header(spark, odd_dir, tmp_path, job):
    result_df = job(spark, odd_dir, tmp_path)
    exported = read_exported_csv(tmp_path, job.__name__)
    assert (len(exported), list(exported[0])) == (result_df.count(), result_df.columns)
