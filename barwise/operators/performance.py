"""Performance statistics per strategy variant: KPIs, equity and drawdown,
daily return matrix, Sharpe-based overfitting statistics and policy utility.

Per-variant daily series are small (one row per variant and day); the
combinatorial statistics aggregate them to per-block sums first and join a
broadcast table of splits, so no step loops on the driver.
"""

from __future__ import annotations

import itertools
import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WILSON_Z = 1.959963984540054
EULER_GAMMA = 0.5772156649


@F.pandas_udf(T.DoubleType())
def normal_cdf(x: pd.Series) -> pd.Series:
    """Standard normal CDF (Arrow-batched; applied to aggregated rows only)."""
    return x.map(lambda v: None if pd.isna(v) else 0.5 * (1.0 + math.erf(v / math.sqrt(2.0)))).astype("float64")


def normal_inv(p: float) -> float:
    return NormalDist().inv_cdf(p)


def trade_kpis(trades: DataFrame, keys=("symbol", "pullback_type", "entry_rule", "don_break_len", "regime_up")) -> DataFrame:
    z = WILSON_Z
    g = trades.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("pnl") > 0).alias("wins"),
        F.sum(F.when(F.col("pnl") > 0, F.col("pnl"))).alias("_gp"),
        F.sum(F.when(F.col("pnl") <= 0, F.col("pnl"))).alias("_gl"),
        F.avg("pnl").alias("mean_pnl"), F.percentile("pnl", 0.5).alias("median_pnl"),
        F.avg("pnl_R").alias("mean_R"), F.percentile("pnl_R", 0.5).alias("median_R"),
        F.avg(F.when(F.col("pnl_R") > 0, F.col("pnl_R"))).alias("avg_win"),
        F.avg(F.when(F.col("pnl_R") < 0, F.col("pnl_R"))).alias("avg_loss"),
    )
    p = F.col("wins") / F.col("n")
    n = F.col("n")
    denom = 1 + z * z / n
    center = (p + z * z / (2 * n)) / denom
    half = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / denom
    loss = -F.coalesce(F.col("_gl"), F.lit(0.0))
    pf = F.when(loss != 0, F.coalesce(F.col("_gp"), F.lit(0.0)) / loss)
    return g.select(*keys, "n", F.col("wins").cast("long").alias("wins"), p.alias("win_rate"),
                    (center - half).alias("wilson_lo"), (center + half).alias("wilson_hi"), pf.alias("profit_factor"),
                    "mean_pnl", "median_pnl", "mean_R", "median_R", "avg_win", "avg_loss")


def _dense_days(span: DataFrame, key: list[str], lo: str, hi: str) -> DataFrame:
    return span.select(*key, F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("INTERVAL 1 DAY"))).alias("day"))


def daily_equity_curve(trades: DataFrame, initial_capital: float = 2000.0) -> DataFrame:
    t = trades.where(F.col("exit_ts").isNotNull()).withColumn("day", F.to_date("exit_ts"))
    daily = t.groupBy("variant_id", "day").agg(F.sum("pnl").alias("_p"))
    span = daily.groupBy("variant_id").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    dense = _dense_days(span, ["variant_id"], "_lo", "_hi").join(daily, ["variant_id", "day"], "left")
    w = Window.partitionBy("variant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    d = dense.withColumn("day_pnl", F.coalesce(F.col("_p"), F.lit(0.0)))
    d = d.withColumn("equity", F.lit(initial_capital) + F.sum("day_pnl").over(w))
    d = d.withColumn("_peak", F.greatest(F.max("equity").over(w), F.lit(initial_capital)))
    return d.select("variant_id", "day", "day_pnl", "equity", (F.col("equity") / F.col("_peak") - 1).alias("drawdown"))


def contiguous_block(index: Column, n: Column, k: int) -> Column:
    """Block of a 0-based position among ``n`` rows in ``k`` contiguous blocks,
    sizes differing by at most one, earlier blocks larger."""
    base = F.floor(n / k)
    rem = n - base * k
    big = rem * (base + 1)
    return F.when(index < big, F.floor(index / (base + 1))).otherwise(
        rem + F.floor((index - big) / F.greatest(base, F.lit(1)))).cast("int")


def risk_metrics(equity: DataFrame, initial_capital: float = 2000.0) -> DataFrame:
    w = Window.partitionBy("variant_id").orderBy("day")
    e = equity.withColumn("_r", F.col("equity") / F.lag("equity").over(w) - 1).withColumn(
        "_i", F.row_number().over(w) - 2)
    per = e.groupBy("variant_id").agg(
        F.max_by("equity", "day").alias("_last"), F.min_by("equity", "day").alias("_first"),
        F.min("drawdown").alias("_mindd"), F.min("day").alias("_d0"), F.max("day").alias("_d1"),
        F.count("_r").alias("_nr"), F.avg("_r").alias("_mr"), F.stddev_samp("_r").alias("_sr"),
    )
    years = F.greatest(F.datediff("_d1", "_d0") / 365.25, F.lit(1e-9))
    # An account that ends below zero has no growth rate.
    cagr = F.when((F.col("_first") > 0) & (F.col("_last") >= 0), F.pow(F.col("_last") / F.col("_first"), 1 / years) - 1)
    max_dd = -F.col("_mindd")
    sharpe = F.when((F.col("_nr") >= 10) & (F.col("_sr") != 0), F.col("_mr") / F.col("_sr") * F.lit(math.sqrt(365)))
    base = per.select("variant_id", (F.col("_last") / initial_capital - 1).alias("total_return"), max_dd.alias("max_dd"),
                      cagr.alias("cagr"), "_nr", sharpe.alias("sharpe"))
    base = base.withColumn("mar", F.when(F.col("max_dd") != 0, F.col("cagr") / F.col("max_dd")))
    rets = e.where(F.col("_r").isNotNull()).join(per.select("variant_id", "_nr"), "variant_id")
    rets = rets.withColumn("_b", contiguous_block(F.col("_i"), F.col("_nr"), 4))
    blocks = rets.groupBy("variant_id", "_b").agg(F.count(F.lit(1)).alias("_n"), F.avg("_r").alias("_m"),
                                                  F.stddev_samp("_r").alias("_s"))
    bs = F.when((F.col("_n") >= 5) & (F.col("_s") != 0), F.col("_m") / F.col("_s") * F.lit(math.sqrt(365)))
    worst = blocks.groupBy("variant_id").agg(F.min(bs).alias("worst_block_sharpe"))
    return base.join(worst, "variant_id", "left").select("variant_id", "total_return", "max_dd", "cagr", "mar", "sharpe",
                                                         "worst_block_sharpe")


def daily_variant_returns(trades: DataFrame, value: str = "pnl_R", fill: str = "dense") -> DataFrame:
    """Long return matrix ``variant_id, day, ret`` on the shared calendar of all exits.

    ``fill="dense"`` puts 0 on idle days; ``fill="sparse"`` leaves a variant's
    idle day null unless no variant traded that day.
    """
    t = trades.where(F.col("exit_ts").isNotNull()).withColumn("day", F.to_date("exit_ts"))
    daily = t.groupBy("variant_id", "day").agg(F.sum(value).alias("_r"))
    variants = trades.select("variant_id").distinct()
    span = t.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    # One scalar row: every variant gets the shared calendar.
    grid = _dense_days(variants.crossJoin(span), ["variant_id"], "_lo", "_hi")
    m = grid.join(daily, ["variant_id", "day"], "left")
    if fill == "sparse":
        any_trade = daily.groupBy("day").agg(F.lit(True).alias("_any"))
        m = m.join(any_trade, "day", "left")
        ret = F.when(F.col("_r").isNotNull(), F.col("_r")).when(F.col("_any").isNull(), F.lit(0.0))
    else:
        ret = F.coalesce(F.col("_r"), F.lit(0.0))
    return m.select("variant_id", "day", ret.alias("ret"))


def _moments(returns: DataFrame) -> DataFrame:
    w = Window.partitionBy("variant_id")
    r = returns.where(F.col("ret").isNotNull()).withColumn("_m", F.avg("ret").over(w)).withColumn(
        "_s", F.stddev_samp("ret").over(w))
    zc = (F.col("ret") - F.col("_m")) / F.col("_s")
    return r.groupBy("variant_id").agg(
        F.count(F.lit(1)).alias("t"), F.first("_m").alias("_mean"), F.first("_s").alias("_std"),
        F.avg(F.when(F.col("_s") != 0, zc ** 3)).alias("_g3"), F.avg(F.when(F.col("_s") != 0, zc ** 4)).alias("_g4"),
    )


def _psr(sr: Column, sr0: Column, t: Column, g3: Column, g4: Column) -> Column:
    den = F.sqrt(F.greatest(F.lit(1e-12), 1 - g3 * sr + (g4 - 1) / 4 * sr * sr))
    z = (sr - sr0) * F.sqrt(t - 1) / den
    ok = sr.isNotNull() & sr0.isNotNull() & g3.isNotNull() & g4.isNotNull() & (t > 1)
    return F.when(ok, normal_cdf(z))


def probabilistic_sharpe(returns: DataFrame) -> DataFrame:
    m = _moments(returns)
    sr = F.when((F.col("t") >= 2) & (F.col("_std") != 0), F.col("_mean") / F.col("_std"))
    g3 = F.when(F.col("t") >= 3, F.col("_g3"))
    g4 = F.when(F.col("t") >= 3, F.col("_g4"))
    m = m.select("variant_id", F.col("t").cast("long"), sr.alias("sr"), g3.alias("g3"), g4.alias("g4"))
    return m.withColumn("psr", _psr(F.col("sr"), F.lit(0.0), F.col("t"), F.col("g3"), F.col("g4")))


def deflated_sharpe(returns: DataFrame, chosen: str | None = None) -> DataFrame:
    """Deflated Sharpe ratio of the chosen variant (highest Sharpe unless given).

    The mean pairwise correlation comes from a self-join of the daily matrix on
    day (variants x variants x days, small), written from covariances.
    """
    ps = probabilistic_sharpe(returns)
    r = returns.where(F.col("ret").isNotNull())
    a = r.select("day", F.col("variant_id").alias("_a"), F.col("ret").alias("_x"))
    b = r.select("day", F.col("variant_id").alias("_b"), F.col("ret").alias("_y"))
    pairs = a.join(b, "day").where(F.col("_a") < F.col("_b")).groupBy("_a", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("_x").alias("_mx"), F.avg("_y").alias("_my"),
        F.avg(F.col("_x") * F.col("_y")).alias("_mxy"), F.avg(F.col("_x") ** 2).alias("_mxx"),
        F.avg(F.col("_y") ** 2).alias("_myy"))
    cov = F.col("_mxy") - F.col("_mx") * F.col("_my")
    den = F.sqrt((F.col("_mxx") - F.col("_mx") ** 2) * (F.col("_myy") - F.col("_my") ** 2))
    rho = pairs.select(F.when(F.col("_n") >= 2, F.try_divide(cov, den)).alias("_c")).agg(
        F.coalesce(F.avg("_c"), F.lit(0.0)).alias("_rho"))
    stats = ps.agg(F.count(F.lit(1)).alias("_M"), F.stddev_samp("sr").alias("_sdv"), F.count("sr").alias("_nsr"))
    if chosen is None:
        pick = ps.where(F.col("sr").isNotNull()).orderBy(F.col("sr").desc(), "variant_id").limit(1)
    else:
        pick = ps.where(F.col("variant_id") == chosen)
    row = pick.crossJoin(stats).crossJoin(rho).first()
    if row is None:
        return ps.limit(0).select("variant_id", F.col("sr"), F.lit(None).cast("double").alias("neff"),
                                  F.lit(None).cast("double").alias("sr0"), F.lit(None).cast("double").alias("psr0"),
                                  F.lit(None).cast("double").alias("dsr"), F.col("t"))
    big_m = row["_M"]
    neff = 1 + (big_m - 1) * min(1.0, max(0.0, 1 - row["_rho"]))
    neff = min(max(neff, 1.0), float(big_m))
    var = row["_sdv"] ** 2 if (row["_nsr"] >= 2 and row["_sdv"] is not None) else 0.0
    sd = math.sqrt(max(var, 1e-12))
    if neff <= 1.0:
        sr0 = None
    else:
        g = EULER_GAMMA
        sr0 = sd * ((1 - g) * normal_inv(1 - 1 / neff) + g * normal_inv(1 - 1 / (neff * math.e)))
    out = pick.select(
        "variant_id", "sr", F.lit(neff).alias("neff"), F.lit(sr0).cast("double").alias("sr0"),
        _psr(F.col("sr"), F.lit(0.0), F.col("t"), F.col("g3"), F.col("g4")).alias("psr0"),
        _psr(F.col("sr"), F.lit(sr0).cast("double"), F.col("t"), F.col("g3"), F.col("g4")).alias("dsr"),
        F.col("t").cast("long"),
    )
    return out


def cscv_splits(spark, n_blocks: int = 12, n_test: int = 3) -> DataFrame:
    """Every choice of ``n_test`` test blocks; the other blocks not adjacent to a
    test block train.  One row per split and block with its role."""
    rows = []
    for combo in itertools.combinations(range(n_blocks), n_test):
        test = set(combo)
        for b in range(n_blocks):
            if b in test:
                role = "test"
            elif (b - 1) in test or (b + 1) in test:
                continue
            else:
                role = "train"
            rows.append((list(combo), b, role))
    return spark.createDataFrame(rows, "test_blocks array<int>, _blk int, role string")


def pbo_cscv(returns: DataFrame, n_blocks: int = 12, n_test: int = 3) -> DataFrame:
    spark = returns.sparkSession
    days = returns.select("day").distinct()
    n_days = days.agg(F.count(F.lit(1)).alias("_nd"))
    w = Window.orderBy("day")
    # The calendar is one row per day (small); number it once.
    days = days.withColumn("_i", F.row_number().over(w) - 1).crossJoin(n_days)
    days = days.withColumn("_blk", contiguous_block(F.col("_i"), F.col("_nd"), n_blocks)).select("day", "_blk")
    r = returns.join(F.broadcast(days), "day")
    per_block = r.groupBy("variant_id", "_blk").agg(
        F.count("ret").alias("_n"), F.sum("ret").alias("_s1"), F.sum(F.col("ret") ** 2).alias("_s2"))
    day_counts = days.groupBy("_blk").agg(F.count(F.lit(1)).alias("_nd"))
    splits = cscv_splits(spark, n_blocks, n_test)
    sizes = splits.join(day_counts, "_blk").groupBy("test_blocks").agg(
        F.sum(F.when(F.col("role") == "train", F.col("_nd")).otherwise(0)).alias("_ntr"),
        F.sum(F.when(F.col("role") == "test", F.col("_nd")).otherwise(0)).alias("_nte"))
    kept = sizes.where((F.col("_ntr") >= 5) & (F.col("_nte") >= 2)).select("test_blocks")
    sp = F.broadcast(splits.join(kept, "test_blocks"))
    agg = per_block.join(sp, "_blk").groupBy("test_blocks", "variant_id", "role").agg(
        F.sum("_n").alias("n"), F.sum("_s1").alias("s1"), F.sum("_s2").alias("s2"))
    mean = F.col("s1") / F.col("n")
    var = (F.col("s2") - F.col("s1") * F.col("s1") / F.col("n")) / (F.col("n") - 1)
    sharpe = F.when((F.col("n") >= 2) & (var > 0), mean / F.sqrt(var))
    sh = agg.withColumn("sharpe", sharpe)
    train = sh.where(F.col("role") == "train").where(F.col("sharpe").isNotNull())
    wbest = Window.partitionBy("test_blocks").orderBy(F.col("sharpe").desc(), "variant_id")
    best = train.withColumn("_r", F.row_number().over(wbest)).where(F.col("_r") == 1).select(
        "test_blocks", F.col("variant_id").alias("best_variant"))
    test = sh.where((F.col("role") == "test") & F.col("sharpe").isNotNull())
    wt = Window.partitionBy("test_blocks").orderBy("sharpe")
    test = test.withColumn("_rank", F.rank().over(wt) + (F.count(F.lit(1)).over(
        Window.partitionBy("test_blocks", "sharpe")) - 1) / 2.0).withColumn(
        "_cnt", F.count(F.lit(1)).over(Window.partitionBy("test_blocks")))
    j = kept.join(best, "test_blocks", "left").join(
        test.select("test_blocks", F.col("variant_id").alias("best_variant"), "_rank", "_cnt"),
        ["test_blocks", "best_variant"], "left")
    u = F.least(F.greatest(F.col("_rank") / F.col("_cnt"), F.lit(1e-6)), F.lit(1 - 1e-6))
    j = j.withColumn("u", u).withColumn("logit", F.log(F.col("u") / (1 - F.col("u"))))
    pbo = j.agg(F.avg(F.coalesce(F.col("logit") < 0, F.lit(False)).cast("double")).alias("pbo"))
    return j.crossJoin(pbo).select(F.col("test_blocks").cast("array<int>"), "best_variant", "u", "logit", "pbo")


def period_pnl(trades: DataFrame) -> DataFrame:
    t = trades.where(F.col("exit_ts").isNotNull()).select(
        "variant_id", F.year("exit_ts").alias("year"), F.month("exit_ts").alias("month"), "pnl")
    agg = t.groupBy("variant_id", "year", "month").agg(F.sum("pnl").alias("_p"), F.count(F.lit(1)).alias("_n"))
    years = t.select("variant_id", "year").distinct()
    grid = years.select("variant_id", "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    g = grid.join(agg, ["variant_id", "year", "month"], "left")
    return g.select("variant_id", F.col("year").cast("int"), F.col("month").cast("int"),
                    F.coalesce("_p", F.lit(0.0)).alias("pnl"), F.coalesce("_n", F.lit(0)).cast("long").alias("n_trades"))


def policy_utility(trades: DataFrame, lam: float = 2.0, mu: float = 1.0, initial_capital: float = 2000.0) -> DataFrame:
    t = trades.where(F.col("pnl").isNotNull())
    g = t.groupBy("variant_id").agg(
        F.coalesce(F.sum(F.when(F.col("regime_up"), F.col("pnl"))), F.lit(0.0)).alias("pnl_on"),
        F.coalesce(F.sum(F.when(~F.col("regime_up"), F.col("pnl"))), F.lit(0.0)).alias("pnl_off"),
        F.coalesce(F.sum(F.when(~F.col("regime_up") & (F.col("pnl") < 0), F.col("pnl"))), F.lit(0.0)).alias("loss_off"),
        F.percentile("pnl", 0.05).alias("tail_5"))
    eq = daily_equity_curve(trades, initial_capital)
    w = Window.partitionBy("variant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    dd = eq.withColumn("_peak", F.greatest(F.max("equity").over(w), F.lit(initial_capital))).groupBy("variant_id").agg(
        F.max(F.col("_peak") - F.col("equity")).alias("max_dd_cash"))
    r = g.join(dd, "variant_id", "left").withColumn("max_dd_cash", F.coalesce("max_dd_cash", F.lit(0.0)))
    util = F.col("pnl_on") - lam * F.abs(F.least(F.col("pnl_off"), F.lit(0.0))) - mu * F.col("max_dd_cash")
    return r.select("variant_id", "pnl_on", "pnl_off", "loss_off", "tail_5", "max_dd_cash", util.alias("utility"))


def regime_cum_pnl(trades: DataFrame) -> DataFrame:
    t = trades.where(F.col("exit_ts").isNotNull() & F.col("pnl").isNotNull()).withColumn(
        "regime", F.coalesce(F.col("trend_regime_1d"), F.lit("NA")))
    w = Window.partitionBy("regime").orderBy("exit_ts", "trade_id").rowsBetween(Window.unboundedPreceding, 0)
    return t.select("trade_id", "regime", "exit_ts", F.sum("pnl").over(w).alias("cum_pnl"))


def recent_winrate(trades: DataFrame, halflife: float = 20.0) -> DataFrame:
    """Win rate of the previous 20 and 50 trades of the variant and its EWM, as
    of just before each trade (ordered by exit time, then id; null exits last)."""
    from barwise.operators.ewm import Ewm, ewm, halflife_alpha

    win = F.when(F.col("pnl_R").isNull(), F.lit(None)).when(F.col("pnl_R") > 0, 1.0).otherwise(0.0)
    w = Window.partitionBy("variant_id").orderBy(F.col("exit_ts").asc_nulls_last(), "trade_id")
    t = trades.select("trade_id", "variant_id", "exit_ts", win.alias("_win")).withColumn(
        "_pos", F.row_number().over(w))
    t = t.withColumn("wr_20", F.avg("_win").over(w.rowsBetween(-20, -1))).withColumn(
        "wr_50", F.avg("_win").over(w.rowsBetween(-50, -1)))
    valid = t.where(F.col("_win").isNotNull()).withColumn("_t", F.timestamp_seconds(F.col("_pos")))
    sm = ewm(valid.select("variant_id", "_t", "_pos", "_win"), ["variant_id"], "_t",
             [Ewm("_e", "_win", halflife_alpha(halflife))]).select("variant_id", "_pos", "_e")
    t = t.join(sm, ["variant_id", "_pos"], "left")
    carried = F.last("_e", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return t.select("trade_id", "wr_20", "wr_50", carried.alias("ewm_20"))
