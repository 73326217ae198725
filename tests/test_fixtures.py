"""Hand-built cases with known answers (all rows are made up for the tests)."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from barwise.functions.timeparse import parse_open_time
from barwise.operators import indicators as ind
from barwise.operators import outcomes as out
from barwise.operators import performance as perf
from barwise.operators import research as rs
from barwise.operators import signals as sig

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_cooldown_keeps_gap_from_last_kept(spark):
    rows = [("v", "S", at(m)) for m in (0, 100, 120, 200, 240)]
    df = spark.createDataFrame(rows, "variant_id string, symbol string, ts timestamp")
    kept = sorted(r["ts"] for r in sig.cooldown_dedup(df).collect())
    assert [int((k - at(0).replace(tzinfo=None)).total_seconds() // 60) for k in kept] == [0, 120, 240]


def test_score_matches_only_within_ten_minutes(spark):
    scores = spark.createDataFrame([(at(600), "S", 0.7)], "ts timestamp, sym string, meta_p double")
    signals = spark.createDataFrame([("v", "S", at(m)) for m in (595, 610, 615)],
                                    "variant_id string, symbol string, ts timestamp")
    got = {int((r["ts"] - at(0).replace(tzinfo=None)).total_seconds() // 60): r["meta_p"]
           for r in sig.attach_scores(signals, scores).collect()}
    assert got == {595: None, 610: 0.7, 615: None}


def test_rsi_is_null_for_strictly_rising_closes(spark):
    rows = [("S", at(60 * i), 100.0 + i) for i in range(30)]
    df = spark.createDataFrame(rows, "symbol string, bar_start timestamp, close double")
    assert all(r["rsi_14"] is None for r in ind.rsi(df).collect())


def test_short_stop_hit_first(spark):
    signals = spark.createDataFrame([("v", "S", at(5), "short", 100.0, 1.0)],
                                    "variant_id string, symbol string, ts timestamp, side string, entry double, atr_1h double")
    bars = spark.createDataFrame([("S", at(0), 100.5, 99.5, 100.0), ("S", at(5), 103.0, 91.0, 95.0)],
                                 "symbol string, ts timestamp, high double, low double, close double")
    res = out.first_touch_labels(signals, bars).collect()[0]
    assert res["exit_reason"] == "sl" and res["exit"] == 102.0
    priced = out.trade_pnl(out.first_touch_labels(signals, bars), fee_rate=0.0).collect()[0]
    assert priced["pnl_R"] == pytest.approx(-1.0)


def test_parse_open_time_units(spark):
    df = spark.createDataFrame([("1704067200",), ("1704067200000",), ("01/01/2024 00:00",), ("2024-13-41 25:61:00",)],
                               "t string")
    got = [r[0] for r in df.select(parse_open_time(F.col("t"))).collect()]
    assert got[:3] == [dt.datetime(2024, 1, 1)] * 3
    assert got[3] is None


def test_decile_bin_edges(spark):
    df = spark.createDataFrame([(1.0,), (1.5,), (9.0,), (None,)], "x double")
    cuts = F.array(*[F.lit(float(c)) for c in range(1, 10)])
    got = [r[0] for r in df.select(rs.bin_of(F.col("x"), cuts)).collect()]
    assert got == [0, 1, 8, None]


def test_cscv_has_220_splits(spark):
    assert perf.cscv_splits(spark).select("test_blocks").distinct().count() == 220


def test_regime_terciles_inclusive(spark):
    from barwise.operators.regimes import regime_codes
    cuts = spark.createDataFrame(
        [(f, q, v) for f, q, v in [("funding_abs", 0.2, 1e-4), ("oi_z_7d", 0.33, -0.5), ("oi_z_7d", 0.66, 0.5),
                                    ("days_since_prev_break", 0.33, 1.0), ("days_since_prev_break", 0.66, 3.0),
                                    ("consolidation_range_atr", 0.33, 2.0), ("consolidation_range_atr", 0.66, 4.0),
                                    ("vol_mult", 0.33, 1.0), ("vol_mult", 0.66, 2.0), ("btc_vol_regime_level", 0.66, 1.2)]],
        "feature string, q double, value double")
    schema = ("trade_id long, symbol string, entry_ts timestamp, regime_code_1d int, trend_regime_1d string, "
              "vol_regime_1d string, funding_rate double, oi_z_7d double, btc_trend_slope double, "
              "btc_vol_regime_level double, regime_up boolean, markov_prob_up_4h double, days_since_prev_break double, "
              "consolidation_range_atr double, vol_mult double, crowd_side string")
    rows = [(i, "S", at(i), 1, "BULL", "LOW_VOL", 0.0, 0.0, 1.0, 1.0, True, 0.6, d, 3.0, 1.5, "none")
            for i, d in enumerate([1.0, 3.0, None])]
    got = [r["freshness_code"] for r in regime_codes(spark.createDataFrame(rows, schema), cuts).orderBy("trade_id").collect()]
    assert got == [0, 2, None]


def test_partial_then_final_target(spark):
    from barwise.plans.jobs import partial_trail_labels
    signals = spark.createDataFrame([("v", "S", at(5), "short", 100.0, 1.0)],
                                    "variant_id string, symbol string, ts timestamp, side string, entry double, atr_1h double")
    bars = spark.createDataFrame([("S", at(0), 100.5, 99.5, 100.0), ("S", at(5), 100.5, 94.9, 95.5),
                                  ("S", at(10), 99.0, 91.5, 92.5)],
                                 "symbol string, ts timestamp, high double, low double, close double")
    res = partial_trail_labels(signals, bars).collect()[0]
    assert res["exit_reason"] == "tp_final"
    assert res["pnl_R"] == pytest.approx(3.25)


@pytest.mark.parametrize("later,want", [
    # The data end: the rest is closed at the last close.
    ([(10, 95.5, 94.5, 95.2), (15, 95.4, 94.4, 94.6)], ("end_of_data", 20, 0.5 * 2.5 + 0.5 * 2.7)),
    # The trail starts from the best price of the first-target bar, 94.9.
    ([(10, 96.0, 95.0, 95.5)], ("trail", 15, 0.5 * 2.5 + 0.5 * 2.05)),
    # A gap hides the deadline: the next bar ends the trade.
    ([(10, 95.5, 95.0, 95.2), (9000, 95.6, 95.0, 95.4)], ("time", 9005, 0.5 * 2.5 + 0.5 * 2.3)),
])
def test_second_half_after_the_first_target(spark, later, want):
    from barwise.plans.jobs import partial_trail_labels
    signals = spark.createDataFrame([("v", "S", at(5), "short", 100.0, 1.0)],
                                    "variant_id string, symbol string, ts timestamp, side string, entry double, atr_1h double")
    bars = spark.createDataFrame([("S", at(0), 100.5, 99.5, 100.0), ("S", at(5), 100.5, 94.9, 95.5), *[("S", at(m), h, lo, c) for m, h, lo, c in later]],
                                 "symbol string, ts timestamp, high double, low double, close double")
    res = partial_trail_labels(signals, bars).selectExpr("exit_reason", "(unix_timestamp(exit_ts) - unix_timestamp(ts)) / 60 + 5 m", "pnl_R").collect()
    assert [tuple(r) for r in res] == [(want[0], want[1], pytest.approx(want[2]))]


def test_symbols_lose_white_space_of_any_kind(spark):
    from barwise.sources.landing import universe_resolution
    lines = spark.createDataFrame([(1, "\t"), (2, " \tabc \r"), (3, "ABC # again"), (4, "\u00a0")], "line_no bigint, line string")
    got = universe_resolution(lines, spark.createDataFrame([("ABC",)], "symbol string")).collect()
    assert [tuple(r) for r in got] == [("ABC", 2, True, "keep")]


def _trade(spark, days, side="long"):
    """A signal at 100 with stop 98 and target 108, and bars at 100 on these days but for the last, which reaches 109."""
    signals = spark.createDataFrame([("v", "A", days[0], side, 100.0, 1.0)], "variant_id string, symbol string, ts timestamp, side string, entry double, atr_1h double")
    bars = spark.createDataFrame([("A", d, 109.0 if d == days[-1] else 100.5, 99.5, 100.0) for d in days],
                                 "symbol string, ts timestamp, high double, low double, close double")
    return signals, bars


def test_first_touch_far_after_the_signal(spark):
    days = [at(20 * 1440 * k) for k in range(6)]
    signals, bars = _trade(spark, days)
    found = out.first_touch(signals, bars, out.exit_grid(spark, (2.0,), (8.0,), (None, 72.0)))
    got = {r["time_exit_h"]: (r["exit_reason"], r["exit"], r["at"]) for r in found.withColumn("at", F.unix_seconds("exit_ts")).collect()}
    closed = [int(d.timestamp()) + 300 for d in days]
    assert got == {None: ("tp_final", 108.0, closed[5]), 72.0: ("time", 100.0, closed[1])}


def test_labels_and_excursions_make_no_row_for_each_bar_of_a_signal(spark):
    signals, bars = _trade(spark, [at(5 * k) for k in range(700)])
    signals = signals.drop("variant_id").crossJoin(spark.range(50).select(F.col("id").cast("string").alias("variant_id")))
    labels = out.first_touch_labels(signals, bars)
    for df in (labels, out.excursions(labels, bars)):
        df.collect()
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "Join Inner" not in plan, "signals are joined to single bars"
    assert labels.where("exit_reason = 'tp_final'").count() == 50


def test_quantiles_are_not_kept_for_each_single_value(spark):
    trades = spark.range(3000).select(F.col("id").alias("trade_id"), (F.col("id") % 100).cast("double").alias("x"))
    for accuracy in (None, 10_000):
        cuts = rs.decile_cutpoints(trades, ["x"], approx_accuracy=accuracy)
        row = cuts.first()
        assert (row["status"], row["n_values"], len(row["cuts"])) == ("ok", 3000, 9)
        groups = [line for line in cuts._jdf.queryExecution().optimizedPlan().toString().splitlines() if "percentile" in line and "Aggregate [" in line]
        assert groups and not any("value" in line.split("]")[0] for line in groups)
        plan = cuts._jdf.queryExecution().sparkPlan().toString()
        assert not re.search(r"keys=\[feature#\d+, [^\]]*\], functions=\[[^\n]*percentile", plan)
