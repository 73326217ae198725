"""Entry detection, gating, score attachment and point-in-time lookups for signals."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.operators import indicators as ind
from barwise.operators.asof import asof_join
from barwise.operators.resample import floor_tf


def five_min() -> Column:
    return F.expr("INTERVAL 5 MINUTES")


def greedy_min_gap(events: DataFrame, keys: list[str], order: str, gap, kind: str = "time") -> DataFrame:
    """Keep an event when its ``order`` value is at least ``gap`` after the last kept one.

    ``kind="time"``: ``order`` is a timestamp and ``gap`` seconds; ``kind="index"``:
    ``order`` is an integer row index and ``gap`` rows.  The rule is a greedy
    recurrence (no window form), run as one pandas pass per key over the
    sparse candidates.
    """
    schema = events.schema

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        if kind == "time":
            v = pd.DatetimeIndex(pdf[order]).asi8 // 1000
            g = int(gap * 1_000_000)
        else:
            v = pdf[order].to_numpy(dtype="int64")
            g = int(gap)
        keep = np.zeros(len(v), dtype=bool)
        last = None
        for i, x in enumerate(v):
            if last is None or x - last >= g:
                keep[i] = True
                last = x
        return pdf[keep]

    return events.groupBy(*keys).applyInPandas(run, schema)


def cooldown_dedup(signals: DataFrame, gap_minutes: float = 120.0, keys=("variant_id", "symbol")) -> DataFrame:
    cand = signals.select(*keys, "ts").distinct()
    return greedy_min_gap(cand, list(keys), "ts", gap_minutes * 60, kind="time")


def boom_stall_signals(bars: DataFrame, boom: int = 48, stall: int = 12, boom_min: float = 0.015,
                       stall_max_atr: float = 3.0, trigger: str = "stall_break") -> DataFrame:
    """Short entries after a price boom followed by a tight stall.

    Row ``i`` qualifies when the boom ``close[i-S]/close[i-S-B] - 1`` reaches
    ``boom_min``, the stall range of rows ``i-S..i-1`` is within
    ``stall_max_atr`` ATRs of ``atr[i-S]``, and the trigger holds; after a
    signal the next candidate is ``S`` rows later.
    """
    with_atr = ind.atr(bars.select("symbol", "ts", "high", "low", "close"))
    if trigger == "ema_cross":
        with_atr = ind.ema_lines(with_atr)
    w = ind.by_symbol()
    stall_w = w.rowsBetween(-stall, -1)
    x = with_atr.select(
        "*",
        (F.row_number().over(w) - 1).alias("_i"),
        F.lag("close", stall).over(w).alias("_c_s"),
        F.lag("close", stall + boom).over(w).alias("_c_sb"),
        F.lag("atr_14", stall).over(w).alias("_atr_s"),
        F.max("high").over(stall_w).alias("_hi"),
        F.min("low").over(stall_w).alias("_lo"),
    )
    cond = (
        (F.col("_i") >= boom + stall)
        & (F.col("_c_s") / F.col("_c_sb") - 1 >= boom_min)
        & (F.col("_atr_s") > 0)
        & ((F.col("_hi") - F.col("_lo")) / F.col("_atr_s") <= stall_max_atr)
    )
    if trigger == "stall_break":
        cond = cond & (F.col("close") < F.col("_lo"))
    elif trigger == "ema_cross":
        cond = cond & (F.col("ema_9") < F.col("ema_21")) & (
            F.lag("ema_9").over(w) >= F.lag("ema_21").over(w))
    else:
        raise ValueError("trigger must be 'stall_break' or 'ema_cross'")
    cand = x.where(cond).select(
        "symbol", "_i", (F.col("ts") + five_min()).alias("ts"), F.col("close").alias("entry"),
        F.col("atr_14").alias("atr"), F.col("_lo").alias("don_break_level"),
    )
    kept = greedy_min_gap(cand, ["symbol"], "_i", stall, kind="index")
    return kept.select("symbol", "ts", "entry", "atr", "don_break_level",
                       F.lit("short").alias("side"), F.lit(trigger).alias("entry_rule"))


def score_groups(scores: DataFrame) -> DataFrame:
    """Non-null scores averaged per ``(sym, 5-minute bucket)``."""
    return (
        scores.where(F.col("meta_p").isNotNull())
        .groupBy("sym", floor_tf(F.col("ts"), 300).alias("_t"))
        .agg(F.avg("meta_p").alias("meta_p"))
    )


def attach_scores(signals: DataFrame, scores: DataFrame, tolerance_min: int = 10) -> DataFrame:
    """Latest score bucket of the same symbol at most ``tolerance_min`` older.

    The candidate buckets are the signal's own and the ones 5 and 10 minutes
    before, so this is an equi-join on ``(symbol, bucket)`` with a max.
    """
    g = score_groups(scores).withColumnRenamed("sym", "symbol")
    keys = signals.select("symbol", floor_tf(F.col("ts"), 300).alias("_f")).distinct()
    offsets = F.array(*[F.lit(k) for k in range(0, tolerance_min + 1, 5)])
    cand = keys.select("symbol", "_f", F.explode(offsets).alias("_o"))
    cand = cand.withColumn("_t", F.col("_f") - F.make_dt_interval(mins=F.col("_o")))
    best = cand.join(g, ["symbol", "_t"]).groupBy("symbol", "_f").agg(F.max(F.struct("_t", "meta_p")).alias("_b"))
    return (
        signals.withColumn("_f", floor_tf(F.col("ts"), 300))
        .join(best, ["symbol", "_f"], "left")
        .select(*signals.columns, F.col("_b._t").alias("score_ts"), F.col("_b.meta_p").alias("meta_p"))
    )


def score_coverage(signals: DataFrame, scores: DataFrame) -> DataFrame:
    """Per signal: scored, matched with only null scores, or without a score row."""
    g = scores.groupBy(F.col("sym").alias("symbol"), floor_tf(F.col("ts"), 300).alias("_f")).agg(
        F.count(F.lit(1)).alias("_n"), F.count("meta_p").alias("_nv")
    )
    s = signals.withColumn("_f", floor_tf(F.col("ts"), 300)).join(g, ["symbol", "_f"], "left")
    status = F.when(F.col("_nv") > 0, "SCORED").when(F.col("_n") > 0, "OOF_SCORE_NA").otherwise("NO_OOF_ROW")
    return s.select(*signals.columns, status.alias("status"))


def signal_gates(
    signals: DataFrame,
    scores: DataFrame | None = None,
    rs_min: float = 70.0,
    funding_gate: bool = False,
    funding_z_max: float = 0.0,
    atr_min_pct: float = 1e-4,
    score_min: float = 0.64,
) -> DataFrame:
    """Adds ``reason``, the first failing gate (``pass`` when none), and ``passed``."""
    s = attach_scores(signals, scores) if scores is not None else signals.withColumn(
        "meta_p", F.lit(None).cast("double"))
    reason = F.when(F.col("rs_pct").isNotNull() & (F.col("rs_pct") < rs_min), "rs_below_min")
    if funding_gate:
        reason = reason.when(F.coalesce(F.col("funding_z"), F.lit(0.0)) <= funding_z_max, "funding_z")
    reason = reason.when(
        F.col("atr").isNull() | (F.col("atr") <= 0) | (F.col("atr") / F.col("entry") < atr_min_pct), "invalid_atr"
    )
    valid_p = F.col("meta_p").isNotNull() & (F.col("meta_p") >= 0) & (F.col("meta_p") <= 1)
    reason = reason.when(valid_p & (F.col("meta_p") < score_min), "score_below").otherwise("pass")
    return s.withColumn("reason", reason).withColumn("passed", F.col("reason") == "pass")


def gate_funnel(gated: DataFrame) -> DataFrame:
    return gated.groupBy("variant_id", "reason").agg(F.count(F.lit(1)).alias("n"))


def calendar_filter(signals: DataFrame, pattern: str = "10") -> DataFrame:
    """Alternating trading weeks by ISO week and the Friday 23:55 flatten window."""
    week = F.weekofyear("ts")
    if pattern == "" or set(pattern) == {"1"}:
        trade_week = F.lit(True)
    else:
        idx = F.pmod(week - 1, F.lit(len(pattern)))
        trade_week = F.substring(F.lit(pattern), 1, len(pattern)).substr(idx + 1, F.lit(1)) == "1"
    minutes = F.hour("ts") * 60 + F.minute("ts")
    flatten = (F.dayofweek("ts") == 6) & (minutes >= 23 * 60 + 55)
    return signals.withColumn("trade_week", trade_week).withColumn("flatten", flatten).withColumn(
        "keep", F.col("trade_week") & ~F.col("flatten"))


def asof_bar(signals: DataFrame, bars: DataFrame, cols: list[str]) -> DataFrame:
    """The latest bar of the symbol closed by the signal time (nulls stay null)."""
    known = bars.select("symbol", F.col("ts").alias("bar_ts"), *cols).withColumn("_known", F.col("bar_ts") + five_min())
    return asof_join(signals, known, ["symbol"], "ts", "_known", ["bar_ts", *cols])


def snap_to_bar(signals: DataFrame, bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each signal moved to the first bar closing at or after it; rejects counted per symbol."""
    known = bars.select("symbol", "ts", "close").withColumn("_known", F.col("ts") + five_min())
    j = asof_join(signals, known.withColumnRenamed("ts", "_bts"), ["symbol"], "ts", "_known",
                  ["_known", "close"], direction="forward", prefix="_m")
    snapped = j.where(F.col("_m_known").isNotNull()).select(
        *signals.columns, F.col("_m_known").alias("snapped_ts"), F.col("_mclose").alias("snapped_close"),
        (F.col("_m_known") == F.col("ts")).alias("on_grid"),
    )
    rejected = j.where(F.col("_m_known").isNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rejected"))
    return snapped, rejected


def breakout_anchor(signals: DataFrame, bars: DataFrame, lookback_days: int = 40) -> DataFrame:
    """First upward close across the level in the lookback, else the first touch, else the entry.

    Days in the lookback whose high never reaches the level cannot hold a
    cross or a touch, so the range join only visits days with
    ``max(high) >= level``; the previous bar's close comes from a ``lag``.
    """
    keys = signals.select("symbol", "ts", "don_break_level").distinct()
    w = ind.by_symbol()
    b = bars.select("symbol", F.col("ts").alias("bts"), "high", "close",
                    F.lag("close").over(w).alias("_pc"), F.lag("ts").over(w).alias("_pts"))
    b = b.withColumn("_day", F.to_date("bts"))
    daily = b.groupBy("symbol", "_day").agg(F.max("high").alias("_dh"))
    lo = F.col("ts") - F.expr(f"INTERVAL {lookback_days} DAYS")
    k = keys.where(F.col("don_break_level").isNotNull()).withColumn("_lo", lo)
    days = k.select("symbol", "ts", "don_break_level", "_lo",
                    F.explode(F.sequence(F.to_date("_lo"), F.to_date("ts"), F.expr("INTERVAL 1 DAY"))).alias("_day"))
    days = days.join(daily, ["symbol", "_day"]).where(F.col("_dh") >= F.col("don_break_level"))
    j = days.join(b, ["symbol", "_day"]).where(
        (F.col("bts") >= F.col("_lo")) & (F.col("bts") + five_min() <= F.col("ts"))
    )
    lvl = F.col("don_break_level")
    cross = (F.col("close") > lvl) & (F.col("_pc") <= lvl) & (F.col("_pts") >= F.col("_lo"))
    touch = F.col("high") >= lvl
    found = j.groupBy("symbol", "ts", "don_break_level").agg(
        F.min(F.when(cross, F.col("bts"))).alias("_cross"),
        F.min(F.when(touch, F.col("bts"))).alias("_touch"),
    )
    r = signals.join(found, ["symbol", "ts", "don_break_level"], "left")
    anchor = F.coalesce(F.col("_cross"), F.col("_touch"), F.col("ts"))
    kind = F.when(F.col("_cross").isNotNull(), "cross").when(F.col("_touch").isNotNull(), "touch").otherwise("entry")
    return r.select(*signals.columns, anchor.alias("anchor_ts"), kind.alias("anchor_kind"))


def anchored_vwap(anchored: DataFrame, bars: DataFrame) -> DataFrame:
    """VWAP of the typical price from ``anchor_ts`` through the last bar closed by ``ts``.

    Running sums per symbol and two as-of lookups (the last bar closed by the
    signal, the last bar before the anchor) give each window's sums without
    joining signals to every bar in between.
    """
    w = ind.by_symbol().rowsBetween(Window.unboundedPreceding, 0)
    hlc3 = (F.col("high") + F.col("low") + F.col("close")) / 3
    run = bars.select(
        "symbol", F.col("ts").alias("_bt"), hlc3.alias("_h3"),
        F.sum(hlc3 * F.col("volume")).over(w).alias("_spv"),
        F.sum("volume").over(w).alias("_sv"),
        F.count(F.lit(1)).over(w).alias("_n"),
    ).withColumn("_known", F.col("_bt") + five_min())
    keys = anchored.select("symbol", "ts", "anchor_ts").distinct()
    end = asof_join(keys, run, ["symbol"], "ts", "_known", ["_bt", "_h3", "_spv", "_sv", "_n"], prefix="e")
    before = keys.withColumn("_ab", F.col("anchor_ts") - F.expr("INTERVAL 1 MICROSECOND"))
    start = asof_join(before, run, ["symbol"], "_ab", "_bt", ["_spv", "_sv", "_n"], prefix="s").drop("_ab")
    j = anchored.join(end, ["symbol", "ts", "anchor_ts"], "left").join(start, ["symbol", "ts", "anchor_ts"], "left")
    n = F.col("e_n") - F.coalesce(F.col("s_n"), F.lit(0))
    spv = F.col("e_spv") - F.coalesce(F.col("s_spv"), F.lit(0.0))
    sv = F.col("e_sv") - F.coalesce(F.col("s_sv"), F.lit(0.0))
    has = F.col("e_bt").isNotNull() & (F.col("e_bt") >= F.col("anchor_ts")) & (n > 0)
    avwap = F.when(~has, F.lit(None).cast("double")).when(sv == 0, F.col("e_h3")).otherwise(spv / sv)
    return j.select(*anchored.columns, avwap.alias("avwap"),
                    F.when(has, n).otherwise(F.lit(0)).cast("long").alias("n_bars"))


def benchmark_regime(signals: DataFrame, macd4h: DataFrame, tf_seconds: int = 14400) -> DataFrame:
    """Benchmark MACD state at each signal: the latest 4-hour bar ended by the signal.

    The benchmark series is one row per 4 hours; it is laid on a dense 4-hour
    grid with the last value carried forward (a small, time-bounded table),
    then joined to signals on their 4-hour floor, so no window runs over signals.
    """
    lo = macd4h.agg(F.min("bar_end").alias("_lo"))
    hi = signals.agg(F.max(floor_tf(F.col("ts"), tf_seconds)).alias("_hs")).crossJoin(
        macd4h.agg(F.max("bar_end").alias("_hb")))
    span = lo.crossJoin(hi).select("_lo", F.greatest("_hs", "_hb").alias("_hi"))
    grid = span.select(F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {tf_seconds} SECONDS"))).alias("_g"))
    g = grid.join(macd4h.select(F.col("bar_end").alias("_g"), F.struct("hist", "hist_slope").alias("_v")), "_g", "left")
    wg = Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, 0)
    g = g.select("_g", F.last("_v", ignorenulls=True).over(wg).alias("_v"))
    s = signals.withColumn("_g", floor_tf(F.col("ts"), tf_seconds)).join(F.broadcast(g), "_g", "left")
    return s.select(
        *signals.columns, F.col("_v.hist").alias("hist"), F.col("_v.hist_slope").alias("hist_slope"),
        F.coalesce(F.col("_v.hist") > 0, F.lit(True)).alias("regime_up"),
    )


def breakout_retest_signals(bars: DataFrame, rs: DataFrame | None = None, liquid: DataFrame | None = None,
                            n_days: int = 20, retest_bars: int = 288, band: float = 0.003,
                            vol_multiple: float = 2.0, min_atr_pct: float = 1e-4, rs_min: float = 70.0,
                            gap_minutes: float = 120.0) -> DataFrame:
    """Long entries: yesterday's close broke its prior ``n_days`` high, the bar
    closes above that level, one of the previous ``retest_bars`` bars touched
    the level within ``band``, volume is a spike and ATR is valid; RS and
    liquidity gates (null RS passes); then the cooldown.

    The level is constant within a day but the retest window reaches back
    into earlier days, so it is judged against the current bar's level: the
    bars that overlap a day's band are found by a range join over that day's
    window, and each bar takes the latest overlapping bar before it from a
    window per symbol-day.
    """
    from barwise.operators.windows import volume_spike

    b = bars.select("symbol", "ts", "high", "low", "close", "volume")
    w = ind.by_symbol()
    b = b.withColumn("_rn", F.row_number().over(w)).withColumn("day", F.to_date("ts"))
    daily = b.groupBy("symbol", "day").agg(F.max("high").alias("_dh"), F.max_by("close", "ts").alias("_dc"),
                                           F.min("_rn").alias("_r0"), F.max("_rn").alias("_r1"))
    wd = Window.partitionBy("symbol").orderBy("day")
    prior = wd.rowsBetween(-n_days, -1)
    daily = daily.withColumn("_lvl", F.when(F.count(F.lit(1)).over(prior) == n_days, F.max("_dh").over(prior)))
    daily = daily.withColumn("_broke", F.col("_dc") > F.col("_lvl"))
    nxt = daily.select("symbol", "day", F.lag("_lvl").over(wd).alias("level"), F.lag("_broke").over(wd).alias("_yb"),
                       "_r0", "_r1").where(F.col("_yb") & F.col("level").isNotNull())
    # Bars overlapping the day's band inside its retest reach.
    lo_rn = F.col("_r0") - retest_bars
    reach = nxt.select("symbol", "day", "level", lo_rn.alias("_lo"), (F.col("_r1") - 1).alias("_hi"))
    # Equi-join on (symbol, row block): a day's reach spans a few blocks of
    # ``retest_bars`` rows, so each day meets only the bars it can reach.
    blk = F.lit(retest_bars)
    reach = reach.withColumn("_b", F.explode(F.sequence(
        F.floor(F.greatest(F.col("_lo"), F.lit(1)) / blk).cast("long"), F.floor(F.col("_hi") / blk).cast("long"))))
    cand = b.select("symbol", F.col("_rn").alias("_j"), F.col("high").alias("_h"), F.col("low").alias("_l"),
                    F.floor(F.col("_rn") / blk).cast("long").alias("_b"))
    over = reach.join(cand, ["symbol", "_b"]).where(
        (F.col("_j") >= F.col("_lo")) & (F.col("_j") <= F.col("_hi"))
        & (F.col("_l") <= F.col("level") * (1 + band)) & (F.col("_h") >= F.col("level") * (1 - band)))
    marks = over.select("symbol", "day", F.col("_j").alias("_rn"), F.lit(0).alias("_tag"), F.col("_j").alias("_ov"))
    day_bars = b.join(nxt.select("symbol", "day", "level"), ["symbol", "day"])
    rows = day_bars.select("symbol", "day", "_rn", F.lit(1).alias("_tag"), F.lit(None).cast("int").alias("_ov"))
    wu = Window.partitionBy("symbol", "day").orderBy("_rn", "_tag").rowsBetween(Window.unboundedPreceding, -1)
    latest = marks.unionByName(rows).withColumn("_last_ov", F.max("_ov").over(wu)).where(F.col("_tag") == 1)
    retest = latest.select("symbol", "_rn", (F.col("_last_ov") >= F.col("_rn") - retest_bars).alias("_retest"))
    x = day_bars.join(retest, ["symbol", "_rn"], "left")
    atr = ind.atr(b.select("symbol", "ts", "high", "low", "close")).select("symbol", "ts", "atr_14")
    spike = volume_spike(b.select("symbol", "ts", "volume")).select("symbol", "ts", "vol_mult", "spike")
    x = x.join(atr, ["symbol", "ts"]).join(spike, ["symbol", "ts"])
    cond = (F.coalesce("_retest", F.lit(False)) & (F.col("close") > F.col("level"))
            & (F.coalesce(F.col("vol_mult"), F.lit(0.0)) >= vol_multiple)
            & (F.col("atr_14") / F.col("close") >= min_atr_pct))
    s = x.where(cond).select("symbol", "day", (F.col("ts") + F.expr("INTERVAL 5 MINUTES")).alias("ts"),
                             F.col("close").alias("entry"), F.col("atr_14").alias("atr"),
                             F.col("level").alias("don_break_level"), "vol_mult")
    if rs is not None:
        s = s.join(rs.select("day", "symbol", "rs_pct"), ["day", "symbol"], "left").where(
            F.col("rs_pct").isNull() | (F.col("rs_pct") >= rs_min))
    else:
        s = s.withColumn("rs_pct", F.lit(None).cast("double"))
    if liquid is not None:
        s = s.join(liquid.where(F.col("liquid")).select("day", "symbol"), ["day", "symbol"], "left_semi")
    kept = greedy_min_gap(s.select("symbol", "ts"), ["symbol"], "ts", gap_minutes * 60)
    s = s.join(kept, ["symbol", "ts"], "left_semi")
    return s.select("symbol", "ts", "entry", "atr", "don_break_level", F.lit(n_days).alias("don_break_len"),
                    "vol_mult", "rs_pct", F.lit("long").alias("side"), F.lit("retest_hold").alias("entry_rule"))
