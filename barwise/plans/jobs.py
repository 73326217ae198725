"""End-to-end jobs: scout, backtest report, exit sweeps, parameter and policy
sweeps, regimes, feature panel and parity samples.

Each job is one lazy plan with explicit writes where a step must leave a
table behind; variants are columns (small broadcast grids), never a driver
loop over runs.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions import columns as col
from barwise.operators import features as feat
from barwise.operators import indicators as ind
from barwise.operators import outcomes as out
from barwise.operators import performance as perf
from barwise.operators import regimes as reg
from barwise.operators import signals as sig
from barwise.operators.asof import asof_join
from barwise.operators.resample import carry_to_bars, resample_ohlcv
from barwise.session import read_table, scratch_path
from barwise.sources import landing, tables
from barwise.sources.lake import clean_bars, load_clean_bars

KEY = ["variant_id", "symbol", "ts"]


def stored(df: DataFrame, label: str) -> DataFrame:
    """The same rows from a new table, for steps that read them many times."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def hourly_context(bars: DataFrame) -> DataFrame:
    """Each bar with hourly ATR(14) and RSI(14) of the latest hour closed by its close."""
    h = resample_ohlcv(bars.select("symbol", "ts", "high", "low", "close"), "1h").select(
        "symbol", "bar_start", "high", "low", "close")
    h = ind.atr(h, order="bar_start")
    h = ind.rsi(h, order="bar_start").select("symbol", "bar_start", F.col("atr_14").alias("atr_1h"),
                                              F.col("rsi_14").alias("rsi_1h"))
    return carry_to_bars(bars.select("symbol", "ts"), h, "1h", ["atr_1h", "rsi_1h"], align="closed")


def with_bar_context(signals: DataFrame, context: DataFrame) -> DataFrame:
    """Attach per-bar context to signals stamped at the bar close."""
    c = context.withColumn("ts", F.col("ts") + F.expr("INTERVAL 5 MINUTES"))
    return signals.join(c, ["symbol", "ts"], "left")


# ---------------------------------------------------------------- scout

def scout_signals(spark: SparkSession, base_dir: str, out_dir: str | None = None, gap_minutes: float = 120.0,
                  rs_min: float = 70.0) -> DataFrame:
    """Universe, liquidity, daily RS, boom-stall detection, RS gate, cooldown
    and feature snapshot.  Writes the daily RS table and the signals
    (partitioned by symbol, each rerun overwriting the symbols it writes)."""
    candles = read_table(spark, base_dir, "candles")
    universe = landing.universe_resolution(read_table(spark, base_dir, "watchlist"), candles)
    keep = universe.where(F.col("action") == "keep").select("symbol")
    bars = load_clean_bars(spark, base_dir).join(F.broadcast(keep), "symbol", "left_semi")
    rs = feat.relative_strength(load_clean_bars(spark, base_dir, ["close", "volume"]))  # ranked among all symbols
    liquid = feat.liquidity_filter(bars).where(F.col("liquid")).select("day", "symbol")
    root = out_dir or scratch_path(spark, "scout")
    rs.write.mode("overwrite").parquet(f"{root}/relative_strength")
    rs = spark.read.parquet(f"{root}/relative_strength")
    cand = sig.boom_stall_signals(bars).withColumn("day", F.to_date("ts"))
    cand = cand.join(liquid, ["day", "symbol"], "left_semi")
    cand = cand.join(rs.select("day", "symbol", "rs_pct"), ["day", "symbol"], "left")
    cand = cand.where(F.col("rs_pct").isNull() | (F.col("rs_pct") >= rs_min))
    kept = sig.greedy_min_gap(cand.select("symbol", "ts"), ["symbol"], "ts", gap_minutes * 60)
    cand = cand.join(kept, ["symbol", "ts"], "left_semi")
    hourly = hourly_context(bars)
    fz = feat.funding_features(bars, keep_oi_z=True).select("symbol", "ts", "funding_z_7d", "oi_z_7d")
    ctx = hourly.join(fz, ["symbol", "ts"], "left")
    res = with_bar_context(cand, ctx).select(
        "symbol", "ts", "entry", "atr", "don_break_level", "rs_pct", "atr_1h", "rsi_1h", "funding_z_7d", "oi_z_7d")
    res.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("symbol").parquet(
        f"{root}/signals")
    return spark.read.parquet(f"{root}/signals").select(
        "symbol", "ts", "entry", "atr", "don_break_level", "rs_pct", "atr_1h", "rsi_1h", "funding_z_7d", "oi_z_7d")


def scout_signal_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return scout_signals(spark, base_dir)


# ---------------------------------------------------------------- backtest

def take_positions(outcomes: DataFrame) -> DataFrame:
    """The outcomes that a variant trades: one position at a time in each symbol, under the daily cap."""
    kept = out.non_overlapping(outcomes).where(F.col("status") == "kept")
    return outcomes.join(out.daily_cap(kept).select(*KEY), KEY, "left_semi")


def backtest_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate signals, label first touch, apply the one-position and daily-cap
    rules and price each kept trade."""
    signals = read_table(spark, base_dir, "signals")
    scores = read_table(spark, base_dir, "meta_scores")
    bars = load_clean_bars(spark, base_dir, ["high", "low", "close"])
    gated = sig.signal_gates(signals, scores).where(F.col("passed"))
    labelled = out.first_touch_labels(gated, bars)
    return out.trade_pnl(take_positions(labelled))


def variant_kpis(trades: DataFrame) -> DataFrame:
    w = Window.partitionBy("variant_id").orderBy("exit_ts", "symbol", "ts").rowsBetween(Window.unboundedPreceding, 0)
    t = trades.withColumn("_cum", F.sum(F.coalesce("pnl_R", F.lit(0.0))).over(w))
    t = t.withColumn("_peak", F.greatest(F.max("_cum").over(w), F.lit(0.0)))
    return t.groupBy("variant_id").agg(
        F.count(F.lit(1)).alias("n_trades"),
        (F.count_if(F.col("pnl_R") > 0) / F.count(F.lit(1))).alias("win_rate"),
        F.avg("pnl_R").alias("avg_R"),
        F.sum("pnl").alias("total_pnl"),
        F.try_divide(F.sum(F.when(F.col("pnl_R") > 0, F.col("pnl_R"))),
                     F.abs(F.sum(F.when(F.col("pnl_R") < 0, F.col("pnl_R"))))).alias("profit_factor"),
        F.max(F.col("_peak") - F.col("_cum")).alias("max_dd_R"),
    )


def backtest_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-variant KPIs of the gated, labelled, position-ruled trades, with the gate funnel."""
    trades = backtest_outcomes(spark, base_dir)
    kpis = variant_kpis(trades)
    funnel = sig.gate_funnel(sig.signal_gates(read_table(spark, base_dir, "signals"),
                                              read_table(spark, base_dir, "meta_scores")))
    counts = funnel.groupBy("variant_id").agg(F.sum("n").alias("n_signals"),
                                              F.sum(F.when(F.col("reason") == "pass", F.col("n"))).alias("n_passed"))
    return counts.join(kpis, "variant_id", "left").select(
        "variant_id", F.col("n_signals").cast("long"), F.coalesce("n_passed", F.lit(0)).cast("long").alias("n_passed"),
        F.coalesce("n_trades", F.lit(0)).cast("long").alias("n_trades"), "win_rate", "avg_R", "profit_factor",
        "total_pnl", "max_dd_R")


# ---------------------------------------------------------------- sweeps

def exit_variant_grid(spark: SparkSession) -> DataFrame:
    """Stop 2 or 2.5 ATR, target 8 or 12 ATR, deadline none or 72 hours."""
    return out.exit_grid(spark, (2.0, 2.5), (8.0, 12.0), (None, 72.0))


def sweep_scores(outcomes: DataFrame) -> DataFrame:
    """Per (entry variant, exit variant): count, win rate, mean R, profit factor
    and the largest fall of cumulative R from its running peak (from 0)."""
    g = ["variant_id", "sl_atr", "tp_atr", "time_exit_h"]
    w = Window.partitionBy(*g).orderBy("exit_ts", "symbol", "ts").rowsBetween(Window.unboundedPreceding, 0)
    o = outcomes.withColumn("_cum", F.sum(F.coalesce("pnl_R", F.lit(0.0))).over(w))
    o = o.withColumn("_peak", F.greatest(F.max("_cum").over(w), F.lit(0.0)))
    pos = F.sum(F.when(F.col("pnl_R") > 0, F.col("pnl_R")))
    neg = F.sum(F.when(F.col("pnl_R") < 0, F.col("pnl_R")))
    return o.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_if(F.col("pnl_R") > 0) / F.count(F.lit(1))).alias("win_rate"),
        F.avg("pnl_R").alias("avg_R"),
        F.when(neg < 0, F.coalesce(pos, F.lit(0.0)) / F.abs(neg)).alias("profit_factor"),
        F.max(F.col("_peak") - F.col("_cum")).alias("max_dd_R"),
    )


def exit_variant_sweep(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label every signal under every exit variant in one pass over the bars,
    write the outcomes per variant and score each pair."""
    signals = read_table(spark, base_dir, "signals")
    bars = load_clean_bars(spark, base_dir, ["high", "low", "close"])
    labelled = out.first_touch(out.labellable_signals(signals), bars, exit_variant_grid(spark))
    priced = out.trade_pnl(labelled)
    root = out_dir or scratch_path(spark, "exit-sweep")
    priced.write.mode("overwrite").partitionBy("variant_id").parquet(f"{root}/outcomes")
    stored = spark.read.parquet(f"{root}/outcomes")
    return sweep_scores(stored).select("variant_id", "sl_atr", "tp_atr", "time_exit_h", "n", "win_rate", "avg_R",
                                       "profit_factor", "max_dd_R")


def leaderboard(scores: DataFrame, k: int = 15) -> DataFrame:
    order = [F.col("profit_factor").desc_nulls_last(), F.col("avg_R").desc_nulls_last(),
             F.col("max_dd_R").asc_nulls_last(), F.col("win_rate").desc_nulls_last(), F.col("variant_id").asc(),
             F.col("sl_atr").asc(), F.col("tp_atr").asc(), F.col("time_exit_h").asc_nulls_first()]
    # The scores are one row per grid point (small); one ranking over them.
    r = scores.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return r.where(F.col("rank") <= k).select("rank", "variant_id", "sl_atr", "tp_atr", "time_exit_h", "n",
                                              "win_rate", "avg_R", "profit_factor", "max_dd_R")


def sweep_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return leaderboard(exit_variant_sweep(spark, base_dir))


def entry_variant_grid(spark: SparkSession) -> DataFrame:
    """Boom threshold x stall limit, with a stable 12-hex id from the sorted parameters."""
    rows = []
    for boom_min in (0.010, 0.015):
        for stall_max in (2.5, 3.0):
            params = f"boom_min={boom_min}|stall_max_atr={stall_max}"
            rows.append((hashlib.sha1(params.encode()).hexdigest()[:12], boom_min, stall_max))
    return spark.createDataFrame(rows, "variant_id string, boom_min double, stall_max_atr double")


def boom_stall_grid(bars: DataFrame, grid: DataFrame, boom: int = 48, stall: int = 12) -> DataFrame:
    """Boom-stall candidates for every entry variant: the lagged windows are
    computed once and the small grid is broadcast against them."""
    with_atr = ind.atr(bars.select("symbol", "ts", "high", "low", "close"))
    w = ind.by_symbol()
    sw = w.rowsBetween(-stall, -1)
    x = with_atr.select(
        "symbol", "ts", "close", "atr_14", (F.row_number().over(w) - 1).alias("_i"),
        (F.lag("close", stall).over(w) / F.lag("close", stall + boom).over(w) - 1).alias("_boom"),
        F.lag("atr_14", stall).over(w).alias("_atr_s"),
        F.max("high").over(sw).alias("_hi"), F.min("low").over(sw).alias("_lo"),
    ).where((F.col("_i") >= boom + stall) & (F.col("_atr_s") > 0) & (F.col("close") < F.col("_lo")))
    c = x.crossJoin(F.broadcast(grid)).where(
        (F.col("_boom") >= F.col("boom_min")) & ((F.col("_hi") - F.col("_lo")) / F.col("_atr_s") <= F.col("stall_max_atr")))
    c = c.select("variant_id", "symbol", "_i", (F.col("ts") + F.expr("INTERVAL 5 MINUTES")).alias("ts"),
                 F.col("close").alias("entry"), F.col("atr_14").alias("atr"), F.col("_lo").alias("don_break_level"))
    kept = sig.greedy_min_gap(c, ["variant_id", "symbol"], "_i", stall, kind="index")
    return kept.drop("_i").withColumn("side", F.lit("short"))


def param_sweep_job(spark: SparkSession, base_dir: str, top_k: int = 5) -> DataFrame:
    """Entry variants x exit variants on the watchlist universe, ranked, with
    the deflated Sharpe ratio and the probability of backtest overfitting of
    the top variants' daily R series."""
    candles = read_table(spark, base_dir, "candles")
    keep = landing.universe_resolution(read_table(spark, base_dir, "watchlist"), candles).where(
        F.col("action") == "keep").select("symbol")
    bars = load_clean_bars(spark, base_dir, ["high", "low", "close"]).join(F.broadcast(keep), "symbol", "left_semi")
    bars = stored(bars, "sweep-bars")
    cands = boom_stall_grid(bars, entry_variant_grid(spark))
    ctx = hourly_context(bars)
    sigs = with_bar_context(cands, ctx)
    labelled = out.first_touch(out.labellable_signals(sigs), bars.select("symbol", "ts", "high", "low", "close"),
                               exit_variant_grid(spark))
    priced = out.trade_pnl(labelled)
    root = scratch_path(spark, "param-sweep")
    priced.write.mode("overwrite").parquet(f"{root}/outcomes")
    priced = spark.read.parquet(f"{root}/outcomes")
    board = leaderboard(sweep_scores(priced), k=top_k)
    run_id = F.concat_ws("|", "variant_id", F.col("sl_atr").cast("string"), F.col("tp_atr").cast("string"),
                         F.coalesce(F.col("time_exit_h").cast("string"), F.lit("none")))
    top = board.select("variant_id", "sl_atr", "tp_atr", "time_exit_h").withColumn("_run", run_id)
    runs = priced.withColumn("_run", run_id).join(top.select("_run"), "_run", "left_semi").select(
        F.col("_run").alias("variant_id"), "exit_ts", "pnl_R")
    daily = perf.daily_variant_returns(runs)
    ps = perf.probabilistic_sharpe(daily).select(F.col("variant_id").alias("_run"), "sr", "psr")
    pbo = perf.pbo_cscv(daily).agg(F.first("pbo").alias("pbo"))
    dsr = perf.deflated_sharpe(daily).select(F.col("variant_id").alias("_run"), F.col("dsr"))
    return board.withColumn("_run", run_id).join(ps, "_run", "left").join(dsr, "_run", "left").crossJoin(pbo).drop("_run")


def policy_sweep_job(spark: SparkSession, base_dir: str, lam: float = 2.0, mu: float = 1.0) -> DataFrame:
    """Long-side policy grid (score threshold x down-regime size factor): each
    point gates the long signals, takes one position at a time under the daily
    cap, sizes the trades and is ranked by policy utility.  The grid is a
    broadcast column, labels are computed once."""
    signals = read_table(spark, base_dir, "signals").where(F.lower(F.col("side")) == "long")
    scores = read_table(spark, base_dir, "meta_scores")
    bars = load_clean_bars(spark, base_dir, ["high", "low", "close"])
    scored = sig.attach_scores(signals, scores)
    regime = sig.benchmark_regime(scored.select(*KEY).distinct(), feat.benchmark_macd(bars))
    labelled = out.trade_pnl(out.first_touch_labels(signals, bars))
    t = labelled.join(scored.groupBy(*KEY).agg(F.avg("meta_p").alias("meta_p")), KEY, "left").join(
        regime.select(*KEY, "regime_up", "hist"), KEY, "left")
    grid = spark.createDataFrame([(th, dm) for th in (0.55, 0.60, 0.64, 0.68) for dm in (0.5, 1.0)],
                                 "threshold double, down_mult double")
    g = t.crossJoin(F.broadcast(grid)).where(F.col("meta_p").isNull() | (F.col("meta_p") >= F.col("threshold")))
    mult = col.size_multiplier(F.col("meta_p"), F.col("hist"), down_mult=1.0)
    mult = mult * F.when(F.col("hist") < 0, F.col("down_mult")).otherwise(F.lit(1.0))
    g = g.withColumn("pnl", F.col("pnl") * mult)
    g = g.withColumn("policy", F.format_string("thr=%.2f|down=%.2f", F.col("threshold"), F.col("down_mult")))
    g = take_positions(g.withColumn("variant_id", F.concat_ws("|", "policy", "variant_id")))
    util = perf.policy_utility(g.select(F.col("policy").alias("variant_id"), "pnl", "regime_up", "exit_ts",
                                        F.lit(None).cast("double").alias("pnl_R")), lam, mu)
    return util.withColumn("rank", F.row_number().over(Window.orderBy(F.col("utility").desc(), "variant_id")).cast("int"))


# ---------------------------------------------------------------- regimes and panels

def trend_regime_query(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = load_clean_bars(spark, base_dir, ["high", "low", "close"])
    daily = resample_ohlcv(bars, "1d").select("symbol", "bar_start", "high", "low", "close")
    return reg.trend_regime(daily)


def markov_direction_regime(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = load_clean_bars(spark, base_dir, ["close"])
    return reg.markov_direction(resample_ohlcv(bars, "4h"))


def markov_volatility_regime(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = load_clean_bars(spark, base_dir, ["close"])
    return reg.markov_volatility(resample_ohlcv(bars, "1d")).withColumn("day", F.to_date("bar_start")).drop("bar_start")


def regime_codes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    from barwise.operators.research import regime_cutpoints

    t = read_table(spark, base_dir, "trades")
    return reg.regime_codes(t, regime_cutpoints(t))


def research_regime_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from barwise.plans.research_queries import research_regime_job as run

    return run(spark, base_dir)


def feature_panel(bars: DataFrame) -> DataFrame:
    """Per-bar panel: hourly ATR, RSI, ADX; 15-minute and 4-hour RSI; MACD on
    1 hour and 4 hours; volume spike; volatility; open interest; funding;
    BTC/ETH context and market sentiment, all aligned without look-ahead."""
    b = stored(bars.select("symbol", "ts", "open", "high", "low", "close", "volume", "open_interest", "funding_rate"), "panel-bars")
    keys = ["symbol", "ts"]
    # Smoothing reads its input more than once, so each step starts from a table.
    h1, h4, m15 = (stored(resample_ohlcv(b.select("symbol", "ts", "high", "low", "close"), tf), f"panel-{tf}") for tf in ("1h", "4h", "15m"))
    h1m = ind.macd(h1.select("symbol", "bar_start", "close"))
    h4m = ind.macd(h4.select("symbol", "bar_start", "close"))
    h4r = ind.rsi(h4.select("symbol", "bar_start", "close"))
    m15 = ind.rsi(m15.select("symbol", "bar_start", "close"))
    h1 = stored(ind.atr(h1.select("symbol", "bar_start", "high", "low", "close"), order="bar_start"), "panel-atr")
    h1 = ind.adx(stored(ind.rsi(h1, order="bar_start"), "panel-rsi"), order="bar_start")
    p = b.select(*keys)
    p = carry_to_bars(p, h1.select("symbol", "bar_start", F.col("atr_14").alias("atr_1h"),
                                   F.col("rsi_14").alias("rsi_1h"), F.col("adx_14").alias("adx_1h")),
                      "1h", ["atr_1h", "rsi_1h", "adx_1h"])
    p = carry_to_bars(p, m15.select("symbol", "bar_start", F.col("rsi_14").alias("asset_rsi_15m")), "15m", ["asset_rsi_15m"])
    p = carry_to_bars(p, h4r.select("symbol", "bar_start", F.col("rsi_14").alias("asset_rsi_4h")), "4h", ["asset_rsi_4h"])
    for tf, m in (("1h", h1m), ("4h", h4m)):
        cols = {f"asset_macd_{c}_{tf}": c for c in ("line", "signal", "hist", "slope")}
        p = carry_to_bars(p, m.select("symbol", "bar_start", *[F.col(v).alias(k) for k, v in cols.items()]), tf,
                          list(cols))
    from barwise.operators.windows import volume_spike

    vs = volume_spike(b.select("symbol", "ts", "volume")).select(*keys, "vol_mult")
    vol = feat.volatility_features(b)
    oi = feat.oi_features(b)
    fu = feat.funding_features(b)
    ctx = feat.market_context(b)
    ctx_w = ctx.groupBy("day").pivot("asset", ["btc", "eth"]).agg(
        F.first("vol_regime_level").alias("vol_regime_level"), F.first("trend_slope").alias("trend_slope"))
    sent = feat.sentiment_index(b)
    panel = p.join(vs, keys, "left").join(vol, keys, "left").join(oi, keys, "left").join(fu, keys, "left")
    panel = panel.withColumn("day", F.to_date("ts")).join(F.broadcast(ctx_w), "day", "left").drop("day")
    # The sentiment of a grid time is known once that bar closes.
    panel = panel.join(sent, "ts", "left")
    return panel


def feature_panel_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_panel(load_clean_bars(spark, base_dir))


# ---------------------------------------------------------------- labels with other barriers

def partial_trail_labels(signals: DataFrame, bars: DataFrame, sl_atr=2.0, tp_atr=8.0, tp1_atr=5.0,
                         time_exit_h=72.0, breakeven=True, trail_atr=1.0) -> DataFrame:
    """Half the position at the first target, the rest under a break-even stop
    and a trailing stop ``trail_atr`` ATRs behind the best price since then.

    Phase 1 is the first-touch scan with the first target as the target;
    phase 2 scans the bars after the first-target bar with running extremes
    from that bar on (a window per signal over its bounded horizon).  In one
    bar the break-even stop comes first, then the target, then the trail.  The
    first bar to close at or after the deadline ends the trade, also after a
    gap; without one it is closed at the last close.
    """
    spark = signals.sparkSession
    base = out.labellable_signals(signals)
    p1 = out.first_touch(base, bars, out.exit_grid(spark, (sl_atr,), (tp1_atr,), (time_exit_h,)))
    p1 = p1.select(*KEY, "side", "entry", "atr_1h", F.col("sl").alias("sl0"), "exit_ts", "exit", "exit_reason")
    s = out.side_sign("side")
    r1 = s * (F.col("exit") - F.col("entry")) / F.abs(F.col("entry") - F.col("sl0"))
    done = p1.where(F.col("exit_reason") != "tp_final").select(
        *KEY, F.col("exit_reason"), "exit_ts", r1.alias("pnl_R"))
    hit = p1.where(F.col("exit_reason") == "tp_final")
    hs = hit.withColumn("_s", s).withColumn("_tp", F.col("entry") + F.col("_s") * tp_atr * F.col("atr_1h"))
    hs = hs.withColumn("_be", F.col("entry") if breakeven else F.col("sl0")).withColumn(
        "_deadline", F.col("ts") + F.expr(f"INTERVAL {int(time_exit_h * 3600)} SECONDS"))
    b = bars.select("symbol", F.col("ts").alias("bts"), "high", "low", "close")
    closed = F.col("bts") + F.expr("INTERVAL 5 MINUTES")
    hs = asof_join(hs, b.select("symbol", closed.alias("_end")), ["symbol"], "_deadline", "_end", ["_end"], direction="forward")
    hs = hs.withColumn("_end", F.coalesce("_end", "_deadline"))
    days = hs.select(*KEY, "exit_ts", "_end", F.explode(F.sequence(
        F.to_date(F.col("exit_ts") - F.expr("INTERVAL 5 MINUTES")), F.to_date("_end"), F.expr("INTERVAL 1 DAY"))).alias("_day"))
    j = days.join(b.withColumn("_day", F.to_date("bts")), ["symbol", "_day"]).where(closed.between(F.col("exit_ts"), F.col("_end")))
    j = j.join(hs.select(*KEY, "_s", "_tp", "_be", "_deadline", "atr_1h", "entry", "sl0"), KEY)
    wk = Window.partitionBy(*KEY).orderBy("bts").rowsBetween(Window.unboundedPreceding, -1)
    best = F.when(F.col("_s") < 0, F.min("low").over(wk)).otherwise(F.max("high").over(wk))
    j = j.withColumn("_best", F.coalesce(best, F.col("entry")))
    trail = F.col("_best") - F.col("_s") * trail_atr * F.col("atr_1h")
    reaches = lambda level: F.when(F.col("_s") < 0, F.col("high") >= level).otherwise(F.col("low") <= level)
    stop_hit, trail_hit = reaches(F.col("_be")), reaches(trail)
    tgt_hit = F.when(F.col("_s") < 0, F.col("low") <= F.col("_tp")).otherwise(F.col("high") >= F.col("_tp"))
    time_hit = closed >= F.col("_deadline")
    code = F.when(closed > F.col("exit_ts"), F.when(stop_hit, 1).when(tgt_hit, 2).when(trail_hit, 1).when(time_hit, 3))
    px = F.when(stop_hit, F.col("_be")).when(tgt_hit, F.col("_tp")).when(trail_hit, trail).otherwise(F.col("close"))
    first = j.withColumn("_c", code).withColumn("_px", px).groupBy(*KEY).agg(
        F.min(F.when(F.col("_c").isNotNull(), F.struct("bts", "_c", "_px"))).alias("_h"), F.max(F.struct("bts", "close")).alias("_l"))
    h2 = hs.join(first, KEY, "left")
    px2 = F.coalesce(F.col("_h._px"), F.col("_l.close"))
    reason2 = F.when(F.col("_h").isNull(), "end_of_data").otherwise(
        F.element_at(F.array(F.lit("trail"), F.lit("tp_final"), F.lit("time")), F.col("_h._c")))
    r2 = F.col("_s") * (px2 - F.col("entry")) / F.abs(F.col("entry") - F.col("sl0"))
    second = h2.select(*KEY, reason2.alias("exit_reason"),
                       (F.coalesce("_h.bts", "_l.bts") + F.expr("INTERVAL 5 MINUTES")).alias("exit_ts"),
                       (0.5 * r1 + 0.5 * r2).alias("pnl_R"))
    return done.unionByName(second)


def partial_trail_labels_query(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = load_clean_bars(spark, base_dir, ["high", "low", "close"])
    return partial_trail_labels(read_table(spark, base_dir, "signals"), bars)


def avwap_barrier_labels(spark: SparkSession, base_dir: str, sl_atr=2.0, tp_atr=8.0) -> DataFrame:
    """Long signals labelled with stop and target around the breakout VWAP
    (fixed at entry), clamped at least 1e-8 away from the entry price."""
    bars = load_clean_bars(spark, base_dir, ["high", "low", "close", "volume"])
    longs = out.labellable_signals(read_table(spark, base_dir, "signals").where(F.lower(F.col("side")) == "long"))
    withlvl = longs.join(read_table(spark, base_dir, "signals").groupBy(*KEY).agg(
        F.min("don_break_level").alias("don_break_level")), KEY)
    anchored = sig.breakout_anchor(withlvl, bars)
    v = sig.anchored_vwap(anchored, bars)
    base = F.coalesce(F.col("avwap"), F.col("entry"))
    sl = F.least(base - sl_atr * F.col("atr_1h"), F.col("entry") - F.lit(1e-8))
    tp = F.greatest(base + tp_atr * F.col("atr_1h"), F.col("entry") + F.lit(1e-8))
    lv = v.select(*KEY, "side", "entry", "atr_1h", sl.alias("sl"), tp.alias("tp"))
    labelled = out.first_touch(lv, bars, out.exit_grid(spark, (sl_atr,), (tp_atr,), (72.0,)))
    return out.trade_pnl(labelled).select(*KEY, "entry", "sl", "tp", "exit_ts", "exit", "exit_reason", "pnl_R")


def nearest_score_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores looked up by symbol and 5-minute bucket; when a bucket holds
    several, the one whose market price at scoring time (close of the last bar
    closed by then) is nearest the signal's entry wins, then the nearest time."""
    from barwise.operators.resample import floor_tf

    signals = read_table(spark, base_dir, "signals")
    scores = read_table(spark, base_dir, "meta_scores").where(F.col("meta_p").isNotNull())
    bars = load_clean_bars(spark, base_dir, ["close"])
    priced = sig.asof_bar(scores.withColumnRenamed("sym", "symbol"), bars, ["close"]).withColumnRenamed(
        "close", "score_price").withColumnRenamed("ts", "score_ts").withColumn("_f", floor_tf(F.col("score_ts"), 300))
    s = signals.select(*KEY, "entry").withColumn("_f", floor_tf(F.col("ts"), 300))
    j = s.join(priced.select("symbol", "_f", "score_ts", "meta_p", "score_price"), ["symbol", "_f"], "left")
    gap = F.abs(F.col("score_price") - F.col("entry"))
    dt = F.abs(F.unix_micros("score_ts") - F.unix_micros("ts"))
    best = j.groupBy(*KEY, "entry").agg(F.min(F.when(F.col("score_ts").isNotNull(), F.struct(
        F.coalesce(gap, F.lit(float("inf"))).alias("g"), dt.alias("d"), "score_ts", "meta_p"))).alias("_b"))
    return best.select(*KEY, F.col("_b.score_ts").alias("score_ts"), F.col("_b.meta_p").alias("meta_p"),
                       F.when(F.col("_b.g") != float("inf"), F.col("_b.g")).alias("price_gap"))


# ---------------------------------------------------------------- parity samples and regression checks

def golden_sample(rows: DataFrame, ts: str = "ts", n_rows: int = 800, seed: int = 7) -> DataFrame:
    """Repeatable sample: about a quarter (at least 200) from hour, 4-hour and
    day boundaries, the rest spread over symbol-months round-robin, each
    ordered by a seeded hash of the row key."""
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("symbol"), F.col(ts).cast("string")))
    secs = F.unix_seconds(F.col(ts))
    boundary = (secs % 3600) == 0
    r = rows.withColumn("_h", h).withColumn("_b", boundary)
    n_b = max(200, n_rows // 4)
    # Top-n by hash runs as a per-partition top-n and a small merge.
    picked_b = r.where(F.col("_b")).orderBy("_h").limit(n_b)
    n_b_actual = picked_b.count()
    rest = r.join(picked_b.select("symbol", ts), ["symbol", ts], "left_anti")
    ws = Window.partitionBy("symbol", F.date_format(ts, "yyyy-MM")).orderBy("_h")
    rest = rest.withColumn("_rs", F.row_number().over(ws))
    picked_r = rest.orderBy("_rs", "_h").limit(max(n_rows - n_b_actual, 0)).drop("_rs")
    return picked_b.unionByName(picked_r).drop("_h", "_b")


def golden_sample_query(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = load_clean_bars(spark, base_dir)
    rows = feat.oi_features(bars).join(bars.select("symbol", "ts", "close", "volume"), ["symbol", "ts"])
    return golden_sample(rows)


def golden_feature_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Golden rows of the feature panel with the benchmark regime score, written as a table."""
    bars = stored(load_clean_bars(spark, base_dir), "golden-bars")
    # The sample depends on the keys alone, so the panel is worked out once, for the rows that are in it.
    picked = stored(golden_sample(bars.select("symbol", "ts")), "golden-keys")
    own = F.broadcast(picked.toDF("_symbol", "_ts"))
    rows = feature_panel(bars).join(own, F.col("symbol").eqNullSafe(F.col("_symbol")) & F.col("ts").eqNullSafe(F.col("_ts")), "left_semi")
    reg_bar = sig.benchmark_regime(picked.withColumn("variant_id", F.lit("panel")), feat.benchmark_macd(bars))
    res = rows.join(reg_bar.select("symbol", "ts", "regime_up", F.col("hist").alias("eth_macd_hist_4h")),
                    ["symbol", "ts"], "left")
    path = scratch_path(spark, "golden-features")
    res.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_snapshot(spark: SparkSession, base_dir: str, as_of=None) -> dict[str, DataFrame]:
    """The outputs of a run that are kept to compare later runs with; ``as_of`` leaves out bars that landed later."""
    candles = read_table(spark, base_dir, "candles")
    bars = clean_bars(candles if as_of is None else candles.where(F.col("ingested_at") <= F.lit(as_of)), ["high", "low", "close", "volume"])
    signals, trades = read_table(spark, base_dir, "signals"), read_table(spark, base_dir, "trades")
    return {
        "signals": signals,
        "trades": trades,
        "equity": perf.daily_equity_curve(trades),
        "rs": feat.relative_strength(bars),
        "lock": out.non_overlapping(out.first_touch_labels(signals, bars)),
    }


def canary_regression_check(spark: SparkSession, base_dir: str, baseline: str | None = None) -> DataFrame:
    """Compare today's run with a stored one: counts and fingerprints of each
    output, and every row that only one of them has, as JSON.

    ``baseline`` is the folder of the stored run, a table for each output.
    Without it, the run that was possible a day before the last bars landed is
    stored first, so the differences are what that day has changed.  An output
    without differences has one row, with a null ``side``."""
    root = scratch_path(spark, "canary")
    if baseline is None:
        baseline = f"{root}/baseline"
        as_of = read_table(spark, base_dir, "candles").agg(F.max("ingested_at") - F.expr("INTERVAL 1 DAY")).first()[0]
        for name, df in run_snapshot(spark, base_dir, as_of).items():
            df.write.parquet(f"{baseline}/{name}")
    parts = []
    for name, df in run_snapshot(spark, base_dir).items():
        df.write.parquet(f"{root}/current/{name}")
        old, new = spark.read.parquet(f"{baseline}/{name}"), spark.read.parquet(f"{root}/current/{name}")
        new = new.select(*old.columns)
        a = tables.fingerprint(old).select(F.col("n_rows").alias("baseline_rows"), F.col("fp").alias("baseline_fp"))
        b = tables.fingerprint(new).select(F.lit(name).alias("output"), "n_rows", "fp")
        rows = tables.differing_rows(old, new, ("baseline", "current")).select("side", F.to_json(F.struct(*old.columns)).alias("row"))
        match = (F.col("n_rows") == F.col("baseline_rows")) & (F.col("fp") == F.col("baseline_fp"))
        parts.append(b.crossJoin(a).withColumn("match", match).join(rows, F.lit(True), "left"))
    return reduce(DataFrame.unionByName, parts)


def breakout_retest_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long breakout-retest entries on every symbol, with RS and liquidity gates."""
    bars = load_clean_bars(spark, base_dir)
    rs = feat.relative_strength(bars)
    liquid = feat.liquidity_filter(bars)
    return sig.breakout_retest_signals(bars, rs, liquid)


EXIT_VARIANT_SWEEP_SQL = """
WITH bars AS (
  SELECT symbol, ts, high, low, close FROM candles
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ingested_at DESC) = 1
),
s AS (
  SELECT variant_id, symbol, ts, side, entry, atr_1h FROM signals WHERE atr_1h > 0
  QUALIFY row_number() OVER (PARTITION BY variant_id, symbol, ts ORDER BY entry, atr_1h, side) = 1
),
g AS (SELECT * FROM (VALUES (2.0, 8.0, NULL), (2.0, 8.0, 72.0), (2.0, 12.0, NULL), (2.0, 12.0, 72.0),
                            (2.5, 8.0, NULL), (2.5, 8.0, 72.0), (2.5, 12.0, NULL), (2.5, 12.0, 72.0))
      v(sl_atr, tp_atr, time_exit_h)),
lv AS (
  SELECT s.*, g.*, CASE lower(trim(side)) WHEN 'long' THEN 1 ELSE -1 END AS sg,
         entry - CASE lower(trim(side)) WHEN 'long' THEN 1 ELSE -1 END * sl_atr * atr_1h AS sl,
         entry + CASE lower(trim(side)) WHEN 'long' THEN 1 ELSE -1 END * tp_atr * atr_1h AS tp
  FROM s, g
),
imm AS (
  SELECT lv.variant_id, lv.symbol, lv.ts, lv.sl_atr, lv.tp_atr, lv.time_exit_h FROM lv
  JOIN bars b ON b.symbol = lv.symbol AND b.ts + INTERVAL 5 MINUTE = lv.ts
  WHERE (lv.sg < 0 AND b.high >= lv.sl) OR (lv.sg > 0 AND b.low <= lv.sl)
),
c AS (
  SELECT lv.variant_id, lv.symbol, lv.ts, lv.sl_atr, lv.tp_atr, lv.time_exit_h, b.ts AS bts, b.close,
         CASE WHEN (lv.sg < 0 AND b.high >= lv.sl) OR (lv.sg > 0 AND b.low <= lv.sl) THEN 1
              WHEN (lv.sg < 0 AND b.low <= lv.tp) OR (lv.sg > 0 AND b.high >= lv.tp) THEN 2
              WHEN lv.time_exit_h IS NOT NULL AND b.ts + INTERVAL 5 MINUTE >= lv.ts + to_seconds(CAST(lv.time_exit_h * 3600 AS BIGINT)) THEN 3 END AS code
  FROM lv JOIN bars b ON b.symbol = lv.symbol AND b.ts >= lv.ts
),
k AS (SELECT variant_id, symbol, ts, sl_atr, tp_atr, coalesce(time_exit_h, -1) AS h FROM lv),
fh AS (SELECT variant_id, symbol, ts, sl_atr, tp_atr, coalesce(time_exit_h, -1) AS h, min(bts) AS hts
       FROM c WHERE code IS NOT NULL GROUP BY ALL),
lb AS (SELECT variant_id, symbol, ts, sl_atr, tp_atr, coalesce(time_exit_h, -1) AS h, max(bts) AS lts FROM c GROUP BY ALL),
cc AS (SELECT *, coalesce(time_exit_h, -1) AS h FROM c),
o AS (
  SELECT lv.variant_id, lv.symbol, lv.ts, lv.sl_atr, lv.tp_atr, lv.time_exit_h, lv.sg, lv.entry, lv.sl,
         CASE WHEN imm.ts IS NOT NULL THEN lv.ts WHEN fh.hts IS NOT NULL THEN fh.hts + INTERVAL 5 MINUTE
              ELSE lb.lts + INTERVAL 5 MINUTE END AS exit_ts,
         CASE WHEN imm.ts IS NOT NULL THEN lv.sl WHEN ch.code = 1 THEN lv.sl WHEN ch.code = 2 THEN lv.tp
              WHEN ch.code = 3 THEN ch.close ELSE cl.close END AS exit,
         imm.ts IS NOT NULL AS is_imm,
         imm.ts IS NOT NULL OR lb.lts IS NOT NULL AS has_row
  FROM lv
  LEFT JOIN imm ON imm.variant_id = lv.variant_id AND imm.symbol = lv.symbol AND imm.ts = lv.ts
       AND imm.sl_atr = lv.sl_atr AND imm.tp_atr = lv.tp_atr AND coalesce(imm.time_exit_h, -1) = coalesce(lv.time_exit_h, -1)
  LEFT JOIN fh ON fh.variant_id = lv.variant_id AND fh.symbol = lv.symbol AND fh.ts = lv.ts AND fh.sl_atr = lv.sl_atr
       AND fh.tp_atr = lv.tp_atr AND fh.h = coalesce(lv.time_exit_h, -1)
  LEFT JOIN lb ON lb.variant_id = lv.variant_id AND lb.symbol = lv.symbol AND lb.ts = lv.ts AND lb.sl_atr = lv.sl_atr
       AND lb.tp_atr = lv.tp_atr AND lb.h = coalesce(lv.time_exit_h, -1)
  LEFT JOIN cc ch ON ch.variant_id = lv.variant_id AND ch.symbol = lv.symbol AND ch.ts = lv.ts AND ch.sl_atr = lv.sl_atr
       AND ch.tp_atr = lv.tp_atr AND ch.h = coalesce(lv.time_exit_h, -1) AND ch.bts = fh.hts
  LEFT JOIN cc cl ON cl.variant_id = lv.variant_id AND cl.symbol = lv.symbol AND cl.ts = lv.ts AND cl.sl_atr = lv.sl_atr
       AND cl.tp_atr = lv.tp_atr AND cl.h = coalesce(lv.time_exit_h, -1) AND cl.bts = lb.lts
),
q AS (
  SELECT *, CASE WHEN abs(entry - sl) = 0 THEN 0.0
                 WHEN 100.0 / abs(entry - sl) * entry > 5000.0 THEN 5000.0 / entry ELSE 100.0 / abs(entry - sl) END AS qty
  FROM o WHERE has_row
),
p AS (
  SELECT *, sg * (exit - entry) * qty - CASE WHEN is_imm THEN 2 * 0.00055 * entry * qty
                                             ELSE 0.00055 * (entry + exit) * qty END AS pnl
  FROM q
),
r AS (SELECT *, CASE WHEN qty <> 0 THEN pnl / (abs(entry - sl) * qty) END AS pnl_R FROM p),
cum AS (
  SELECT *, sum(coalesce(pnl_R, 0)) OVER w AS cr FROM r
  WINDOW w AS (PARTITION BY variant_id, sl_atr, tp_atr, coalesce(time_exit_h, -1) ORDER BY exit_ts, symbol, ts
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
dd AS (
  SELECT *, greatest(max(cr) OVER w, 0) - cr AS fall FROM cum
  WINDOW w AS (PARTITION BY variant_id, sl_atr, tp_atr, coalesce(time_exit_h, -1) ORDER BY exit_ts, symbol, ts
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT variant_id, CAST(sl_atr AS DOUBLE) AS sl_atr, CAST(tp_atr AS DOUBLE) AS tp_atr,
       CAST(time_exit_h AS DOUBLE) AS time_exit_h, count(*) AS n,
       count(*) FILTER (WHERE pnl_R > 0) / count(*) AS win_rate, avg(pnl_R) AS avg_R,
       CASE WHEN sum(CASE WHEN pnl_R < 0 THEN pnl_R END) < 0
            THEN coalesce(sum(CASE WHEN pnl_R > 0 THEN pnl_R END), 0) / abs(sum(CASE WHEN pnl_R < 0 THEN pnl_R END)) END AS profit_factor,
       max(fall) AS max_dd_R
FROM dd GROUP BY variant_id, sl_atr, tp_atr, time_exit_h
"""


SWEEP_LEADERBOARD_SQL = f"""
WITH sw AS ({EXIT_VARIANT_SWEEP_SQL}),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY profit_factor DESC NULLS LAST, avg_R DESC NULLS LAST,
                                 max_dd_R ASC NULLS LAST, win_rate DESC NULLS LAST, variant_id, sl_atr, tp_atr,
                                 time_exit_h NULLS FIRST) AS INT) AS rank, *
  FROM sw
)
SELECT rank, variant_id, sl_atr, tp_atr, time_exit_h, n, win_rate, avg_R, profit_factor, max_dd_R FROM r WHERE rank <= 15
"""
