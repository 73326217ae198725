import pytest

from barwise.plans import signal_queries as q

from oracle import assert_same, duck

CASES = [
    ("derived", q.derived_features_query, q.DERIVED_FEATURES_SQL, None),
    ("barrier", q.barrier_levels_query, q.BARRIER_LEVELS_SQL, None),
    ("position_size", q.position_size_query, q.POSITION_SIZE_SQL, None),
    ("calendar_filter", q.calendar_filter_query, q.CALENDAR_FILTER_SQL, None),
    ("cooldown", q.cooldown_dedup_query, q.COOLDOWN_DEDUP_SQL, None),
    ("attach_scores", q.attach_scores_query, q.ATTACH_SCORES_SQL, None),
    ("score_coverage", q.score_coverage_query, q.SCORE_COVERAGE_SQL, None),
    ("signal_gates", q.signal_gates_query, q.SIGNAL_GATES_SQL, None),
    ("asof_bar", q.asof_bar_join_query, q.ASOF_BAR_JOIN_SQL, None),
    ("snap", q.snap_to_bar_query, q.SNAP_TO_BAR_SQL, None),
    ("anchor", q.breakout_anchor_query, q.BREAKOUT_ANCHOR_SQL, None),
    ("first_touch", q.first_touch_labels_query, q.FIRST_TOUCH_LABELS_SQL, None),
    ("open_exposure", q.open_exposure_query, q.OPEN_EXPOSURE_SQL, None),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, fn, sql, keys):
    assert_same(fn(spark, sf01), duck(sf01), sql, keys, rel=1e-9, abs_=1e-9)


SMOKE = [q.anchored_vwap_query, q.macd_regime_query, q.excursions_query, q.trade_pnl_query,
         q.non_overlapping_query, q.daily_entry_cap_query, q.boom_stall_signals_query]


@pytest.mark.parametrize("fn", SMOKE, ids=[f.__name__ for f in SMOKE])
def test_runs(spark, sf01, fn):
    assert fn(spark, sf01).count() >= 0


def test_attach_signal_features_matches_sql(spark, sf01):
    assert_same(q.attach_signal_features_query(spark, sf01), duck(sf01), q.ATTACH_SIGNAL_FEATURES_SQL, None)


def test_trade_feature_backfill_keeps_present_values(spark, sf01):
    import os
    from pyspark.sql import functions as F
    out = q.trade_feature_backfill_query(spark, sf01)
    trades = spark.read.parquet(os.path.join(sf01, "trades.parquet"))
    j = trades.select("trade_id", F.col("rv_3d").alias("orig")).join(out, "trade_id")
    assert j.where(F.col("orig").isNotNull() & (F.col("orig") != F.col("rv_3d"))).count() == 0
    assert out.count() == trades.count()


def test_non_overlapping_matches_brute_force(spark, sf01):
    """Statuses and lock times recomputed per variant and symbol in plain Python."""
    import datetime as dt

    from barwise.operators import outcomes as out_ops

    labelled, _ = q.labelled_outcomes(spark, sf01)
    rows = labelled.select("variant_id", "symbol", "ts", "exit_ts").collect()
    got = {(r["variant_id"], r["symbol"], r["ts"]): (r["status"], r["lock_until"])
           for r in out_ops.non_overlapping(labelled).collect()}
    groups = {}
    for r in rows:
        groups.setdefault((r["variant_id"], r["symbol"]), []).append((r["ts"], r["exit_ts"]))
    two_h, cool = dt.timedelta(hours=2), dt.timedelta(minutes=240)
    for (v, s), evs in groups.items():
        last = None
        for ts, ex in sorted(evs):
            if last is None:
                st = "kept"
            elif ts < last[0] + two_h:
                st = "dedup_entry"
            elif ts < last[1]:
                st = "in_position"
            elif ts < last[1] + cool:
                st = "cooldown"
            else:
                st = "kept"
            if st == "kept":
                last = (ts, ex)
            assert got[(v, s, ts)] == (st, last[1] + cool)


def test_excursions_match_sql(spark, sf01):
    assert_same(q.excursions_query(spark, sf01), duck(sf01), q.EXCURSIONS_SQL, None, rel=1e-9, abs_=1e-12)


def test_summaries_are_written_beside_the_results(spark, sf001, tmp_path):
    from barwise.plans import research_queries as rq
    read = lambda name: spark.read.parquet(str(tmp_path / name)).collect()
    gates = q.signal_gates_query(spark, sf001, str(tmp_path / "funnel"))
    assert sum(r.n for r in read("funnel")) == gates.count()
    coverage = q.score_coverage_query(spark, sf001, str(tmp_path / "rates"))
    assert sum(r.n * r.scored_rate for r in read("rates")) == pytest.approx(coverage.where("status = 'SCORED'").count())
    signals = spark.read.parquet(f"{sf001}/signals.parquet").count()
    assert q.snap_to_bar_query(spark, sf001, str(tmp_path / "rejects")).count() + sum(r.n_rejected for r in read("rejects")) == signals
    q.attach_signal_features_query(spark, sf001, str(tmp_path / "match"))
    assert len(read("match")) == 1
    targets = rq.trade_targets_query(spark, sf001, str(tmp_path / "labels"))
    assert read("labels")[0].y_win_rate == pytest.approx(targets.agg({"y_win": "avg"}).head()[0])
