import pytest

from roomflow.plans import scoring
from tests.oracle import assert_same

CASES = [(scoring.confusion_matrix, scoring.CONFUSION_MATRIX_SQL),
         (scoring.classification_report, scoring.CLASSIFICATION_REPORT_SQL),
         (scoring.threshold_sweep, scoring.THRESHOLD_SWEEP_SQL),
         (scoring.roc_pr_curves, scoring.ROC_PR_CURVES_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=["confusion_matrix", "classification_report", "threshold_sweep",
                                                "roc_pr_curves"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_reports_match_sql(spark, request, job, sql, which):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)
