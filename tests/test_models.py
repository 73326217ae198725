import pytest

from barwise.plans import model_queries as q

FAST = [q.probability_calibration, q.calibration_ev_job, q.select_policy, q.deployment_export_job, q.score_table,
        q.permutation_importance, q.prune_features]


@pytest.mark.parametrize("fn", FAST, ids=[f.__name__ for f in FAST])
def test_model_job_runs(spark, sf01, fn):
    assert fn(spark, sf01).count() >= 0
