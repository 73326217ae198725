"""Technical indicators per symbol over clean bars.

Row-position windows (``lag``, rolling frames) are Spark windows partitioned
by symbol and ordered by time; recursive smoothing goes through the blocked
EWM scan in :mod:`barwise.operators.ewm`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.ewm import Ewm, ewm, span_alpha


def by_symbol(order: str = "ts") -> Window:
    return Window.partitionBy("symbol").orderBy(order)


def rows_back(n: int, order: str = "ts", include_current: bool = True) -> Window:
    """The last ``n`` rows (current included) or the ``n`` rows before the current."""
    if include_current:
        return by_symbol(order).rowsBetween(-(n - 1), 0)
    return by_symbol(order).rowsBetween(-n, -1)


def true_range(order: str = "ts") -> Column:
    """Largest of high-low and the absolute gaps to the previous close.

    ``greatest`` skips nulls, so the first row gives ``high - low``.
    """
    prev = F.lag("close").over(by_symbol(order))
    return F.greatest(
        F.col("high") - F.col("low"),
        F.abs(F.col("high") - prev),
        F.abs(F.col("low") - prev),
    )


def atr(bars: DataFrame, length: int = 14, order: str = "ts", out: str = "atr_14") -> DataFrame:
    """``tr`` and its Wilder EWM (``a = 1/length``), no warm-up masking."""
    with_tr = bars.withColumn("tr", true_range(order))
    return ewm(with_tr, ["symbol"], order, [Ewm(out, "tr", 1.0 / length)])


def ema_lines(bars: DataFrame, spans=(9, 21), order: str = "ts") -> DataFrame:
    specs = [Ewm(f"ema_{s}", "close", span_alpha(s)) for s in spans]
    return ewm(bars, ["symbol"], order, specs)


def macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9, order: str = "bar_start",
    slope_lag: int = 3,
) -> DataFrame:
    """MACD line, signal, histogram and ``hist - hist[slope_lag rows back]``."""
    step1 = ewm(bars, ["symbol"], order, [
        Ewm("_ema_fast", "close", span_alpha(fast)),
        Ewm("_ema_slow", "close", span_alpha(slow)),
    ]).withColumn("line", F.col("_ema_fast") - F.col("_ema_slow"))
    step2 = ewm(step1, ["symbol"], order, [Ewm("signal", "line", span_alpha(signal))])
    return (
        step2.withColumn("hist", F.col("line") - F.col("signal"))
        .withColumn("slope", F.col("hist") - F.lag("hist", slope_lag).over(by_symbol(order)))
        .drop("_ema_fast", "_ema_slow")
    )


def rsi(bars: DataFrame, length: int = 14, order: str = "bar_start", out: str = "rsi_14") -> DataFrame:
    """Wilder RSI; null when the down average is 0 and on the first row, no back-fill."""
    d = F.col("close") - F.lag("close").over(by_symbol(order))
    prepared = bars.withColumn("_up", F.greatest(d, F.lit(0.0))).withColumn(
        "_dn", F.greatest(-d, F.lit(0.0))
    )
    # greatest skips nulls: keep the first row's null difference null.
    prepared = prepared.withColumn("_up", F.when(d.isNotNull(), F.col("_up"))).withColumn(
        "_dn", F.when(d.isNotNull(), F.col("_dn"))
    )
    a = 1.0 / length
    sm = ewm(prepared, ["symbol"], order, [Ewm("_U", "_up", a), Ewm("_D", "_dn", a)])
    value = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("_U") / F.col("_D"))
    return sm.withColumn(out, F.when(F.col("_D") != 0, value)).drop("_up", "_dn", "_U", "_D")


def adx(bars: DataFrame, length: int = 14, order: str = "bar_start", out: str = "adx_14") -> DataFrame:
    """Average directional index; a zero DI is null, so the last EWM sees gaps."""
    w = by_symbol(order)
    up = F.coalesce(F.col("high") - F.lag("high").over(w), F.lit(0.0))
    dn = F.coalesce(F.lag("low").over(w) - F.col("low"), F.lit(0.0))
    up = F.greatest(up, F.lit(0.0))
    dn = F.greatest(dn, F.lit(0.0))
    prepared = (
        bars.withColumn("_up", up)
        .withColumn("_dnm", dn)
        .withColumn("_dmp", F.when(F.col("_up") > F.col("_dnm"), F.col("_up")).otherwise(F.lit(0.0)))
        .withColumn("_dmm", F.when(F.col("_dnm") > F.col("_up"), F.col("_dnm")).otherwise(F.lit(0.0)))
        .withColumn("_tr", true_range(order))
    )
    a = 1.0 / length
    sm = ewm(prepared, ["symbol"], order, [
        Ewm("_atr", "_tr", a), Ewm("_pdm", "_dmp", a), Ewm("_ndm", "_dmm", a),
    ])
    pdi = F.try_divide(F.lit(100.0) * F.col("_pdm"), F.col("_atr"))
    ndi = F.try_divide(F.lit(100.0) * F.col("_ndm"), F.col("_atr"))
    sm = sm.withColumn("_pdi", F.when(pdi != 0, pdi)).withColumn("_ndi", F.when(ndi != 0, ndi))
    dx = F.try_divide(
        F.lit(100.0) * F.abs(F.col("_pdi") - F.col("_ndi")), F.col("_pdi") + F.col("_ndi")
    )
    sm = sm.withColumn("_dx", dx)
    res = ewm(sm, ["symbol"], order, [Ewm(out, "_dx", a)])
    return res.drop("_up", "_dnm", "_dmp", "_dmm", "_tr", "_atr", "_pdm", "_ndm", "_pdi", "_ndi", "_dx")


def donchian_levels(bars: DataFrame, n_bars: int = 288, n_days: int = 20) -> DataFrame:
    """Highest high of the previous ``n_bars`` bars and of the previous ``n_days`` daily bars.

    The daily level is computed on daily highs (one row per symbol-day) and
    joined back on ``(symbol, day)``, so the long frame never runs over bars.
    """
    prev = rows_back(n_bars, include_current=False)
    out = bars.withColumn(
        "don_bars_288",
        F.when(F.count(F.lit(1)).over(prev) == n_bars, F.max("high").over(prev)),
    ).withColumn("_day", F.to_date("ts"))
    daily = bars.groupBy("symbol", F.to_date("ts").alias("_day")).agg(F.max("high").alias("_dh"))
    dprev = rows_back(n_days, order="_day", include_current=False)
    daily = daily.select(
        "symbol", "_day",
        F.when(F.count(F.lit(1)).over(dprev) == n_days, F.max("_dh").over(dprev)).alias("don_days_20"),
    )
    return out.join(daily, ["symbol", "_day"], "left").drop("_day")


def triangular_ma(daily: DataFrame, period: int = 200, order: str = "day") -> DataFrame:
    """``ma`` over the last ``period`` closes, then the mean of the last ``period`` ``ma`` values."""
    w = rows_back(period, order=order)
    step = daily.withColumn(
        "ma_200", F.when(F.count("close").over(w) == period, F.avg("close").over(w))
    )
    return step.withColumn(
        "tma_200", F.when(F.count("ma_200").over(w) == period, F.avg("ma_200").over(w))
    )
