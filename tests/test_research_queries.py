import pytest

from barwise.plans import research_queries as q

from oracle import assert_same, duck

CASES = [
    ("clean_values", q.clean_values_query, q.CLEAN_VALUES_SQL),
    ("calendar", q.calendar_features_query, q.CALENDAR_FEATURES_SQL),
    ("decay", q.decay_weights_query, q.DECAY_WEIGHTS_SQL),
    ("size_mult", q.size_multiplier_query, q.SIZE_MULTIPLIER_SQL),
    ("targets", q.trade_targets_query, q.TRADE_TARGETS_SQL),
    ("sanity", q.trade_sanity_checks_query, q.TRADE_SANITY_CHECKS_SQL),
    ("presence", q.presence_flags_query, q.PRESENCE_FLAGS_SQL),
    ("regime_counts", q.regime_counts_query, q.REGIME_COUNTS_SQL),
    ("exit_diag", q.exit_diagnostics_query, q.EXIT_DIAGNOSTICS_SQL),
    ("segment", q.segment_split_query, q.SEGMENT_SPLIT_SQL),
    ("regime_cuts", q.regime_cutpoints_query, q.REGIME_CUTPOINTS_SQL),
    ("kpis", q.trade_kpis_query, q.TRADE_KPIS_SQL),
    ("equity", q.daily_equity_curve_query, q.DAILY_EQUITY_CURVE_SQL),
    ("daily_returns", q.daily_variant_returns_query, q.DAILY_VARIANT_RETURNS_SQL),
    ("period_pnl", q.period_pnl_query, q.PERIOD_PNL_SQL),
    ("regime_cum", q.regime_cum_pnl_query, q.REGIME_CUM_PNL_SQL),
    ("kfold", q.purged_kfold_splits_query, q.PURGED_KFOLD_SQL),
    ("reliability", q.reliability_bins_query, q.RELIABILITY_BINS_SQL),
    ("threshold", q.threshold_table_query, q.THRESHOLD_TABLE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, fn, sql):
    assert_same(fn(spark, sf01), duck(sf01), sql, None, rel=1e-9, abs_=1e-12)


SMOKE = [q.missingness_report_query, q.feature_profile_query, q.feature_roles_query, q.decile_cutpoints_query,
         q.approx_decile_cutpoints_query, q.decile_screen_query, q.effect_ranking_query, q.monthly_stability_query,
         q.top_features_query, q.score_bins_query, q.approx_regime_cutpoints_query, q.risk_metrics_query,
         q.probabilistic_sharpe_query, q.deflated_sharpe_query, q.pbo_cscv_query, q.policy_utility_query,
         q.recent_winrate_query, q.cpcv_splits_query, q.preprocess_fit_query, q.classifier_metrics_query,
         q.sizing_curve_query]


@pytest.mark.parametrize("fn", SMOKE, ids=[f.__name__ for f in SMOKE])
def test_runs(spark, sf01, fn):
    assert fn(spark, sf01).count() >= 0


def test_decile_cutpoints_match_exact_quantiles(spark):
    """At the scale where features pass the minimums, cuts equal DuckDB's exact quantiles."""
    import os

    import duckdb

    from oracle import data_root

    base = os.path.join(data_root(), "sf0.1")
    got = {r["feature"]: (r["n_values"], r["status"], r["cuts"]) for r in q.decile_cutpoints_query(spark, base).collect()}
    assert any(s == "ok" for _, s, _ in got.values())
    con = duckdb.connect()
    for f, (n, status, cuts) in got.items():
        expr = f"CAST({f} AS DOUBLE)"
        cnt, qs = con.execute(f"SELECT count({expr}), quantile_cont({expr}, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9]) "
                              f"FROM '{base}/trades.parquet'").fetchone()
        assert cnt == n
        if status == "ok":
            assert all(abs(a - b) <= 1e-9 * max(1.0, abs(a)) for a, b in zip(qs, cuts))


def test_recent_winrate_matches_brute_force(spark, sf01):
    """Previous-20/50 win rates and the pre-trade EWM, recomputed trade by trade in pandas."""
    import os

    import numpy as np
    import pandas as pd

    got = q.recent_winrate_query(spark, sf01).toPandas().set_index("trade_id")
    t = pd.read_parquet(os.path.join(sf01, "trades.parquet"))
    t["win"] = np.where(t["pnl_R"].isna(), np.nan, (t["pnl_R"] > 0).astype(float))
    t["_null_exit"] = t["exit_ts"].isna()
    a = 1 - 0.5 ** (1 / 20)
    for _, g in t.sort_values(["variant_id", "_null_exit", "exit_ts", "trade_id"]).groupby("variant_id"):
        wins = g["win"].to_numpy()
        ids = g["trade_id"].to_numpy()
        y = None
        for i, tid in enumerate(ids):
            prev20 = wins[max(0, i - 20):i]
            prev50 = wins[max(0, i - 50):i]
            exp20 = np.nanmean(prev20) if np.any(~np.isnan(prev20)) else None
            exp50 = np.nanmean(prev50) if np.any(~np.isnan(prev50)) else None
            row = got.loc[tid]
            for exp, col in ((exp20, "wr_20"), (exp50, "wr_50"), (y, "ewm_20")):
                if exp is None:
                    assert pd.isna(row[col])
                else:
                    assert abs(row[col] - exp) < 1e-9
            if not np.isnan(wins[i]):
                y = wins[i] if y is None else (1 - a) * y + a * wins[i]
