import pytest

from barwise.plans import jobs as j

JOBS = [j.scout_signal_job, j.backtest_report_job, j.exit_variant_sweep, j.sweep_leaderboard, j.param_sweep_job,
        j.policy_sweep_job, j.trend_regime_query, j.markov_direction_regime, j.markov_volatility_regime,
        j.regime_codes_query, j.research_regime_job, j.feature_panel_query, j.partial_trail_labels_query,
        j.avwap_barrier_labels, j.nearest_score_match, j.golden_sample_query, j.golden_feature_export,
        j.canary_regression_check]


@pytest.mark.parametrize("fn", JOBS, ids=[f.__name__ for f in JOBS])
def test_job_runs(spark, sf01, fn):
    assert fn(spark, sf01).count() >= 0


def test_breakout_retest_runs(spark, sf01):
    df = j.breakout_retest_signals(spark, sf01)
    assert set(df.columns) >= {"symbol", "ts", "entry", "don_break_level", "side"}
    assert df.count() >= 0


def test_exit_variant_sweep_matches_sql(spark, sf01):
    from oracle import assert_same, duck
    assert_same(j.exit_variant_sweep(spark, sf01), duck(sf01), j.EXIT_VARIANT_SWEEP_SQL, None, rel=1e-7, abs_=1e-9)


def test_sweep_leaderboard_matches_sql(spark, sf01):
    from oracle import assert_same, duck
    assert_same(j.sweep_leaderboard(spark, sf01), duck(sf01), j.SWEEP_LEADERBOARD_SQL, None, rel=1e-7, abs_=1e-9)


def test_feature_panel_cleans_the_bars_once(spark, sf001):
    panel = j.feature_panel_query(spark, sf001)
    assert not [f for f in panel.inputFiles() if f.startswith(f"file://{sf001}")]
    assert "-86100" not in panel._jdf.queryExecution().toString()  # a frame that sums up a day for every bar


def test_golden_export_samples_keys_before_the_panel(spark, sf001, monkeypatch):
    sampled = []
    monkeypatch.setattr(j, "golden_sample", lambda rows: sampled.append(rows.columns) or rows.orderBy("symbol", "ts").limit(5))
    assert j.golden_feature_export(spark, sf001).count() == 5
    assert sampled == [["symbol", "ts"]]


def test_param_sweep_cleans_only_the_prices_it_needs(spark, sf001, monkeypatch):
    class Enough(Exception):
        pass

    def stored(df, label):
        raise Enough(df.columns)

    monkeypatch.setattr(j, "stored", stored)
    with pytest.raises(Enough) as found:
        j.param_sweep_job(spark, sf001)
    assert found.value.args[0] == ["symbol", "ts", "high", "low", "close"]
