"""Market regimes: trend bands, two-state switching models and research regime codes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.operators import indicators as ind


def trend_regime(daily: DataFrame, period: int = 200, atr_len: int = 20, k: float = 2.0) -> DataFrame:
    """BULL above ``TMA + k*ATR``, BEAR below ``TMA - k*ATR``, else the previous state.

    ``daily``: ``symbol, bar_start, high, low, close`` (one row per symbol-day).
    """
    d = ind.triangular_ma(daily, period, order="bar_start")
    d = ind.atr(d, length=atr_len, order="bar_start", out="atr_20")
    d = d.withColumn("upper", F.col("tma_200") + k * F.col("atr_20")).withColumn(
        "lower", F.col("tma_200") - k * F.col("atr_20"))
    raw = F.when(F.col("close") > F.col("upper"), "BULL").when(F.col("close") < F.col("lower"), "BEAR")
    w = ind.by_symbol("bar_start").rowsBetween(Window.unboundedPreceding, 0)
    return d.withColumn("trend_regime", F.last(raw, ignorenulls=True).over(w)).select(
        "symbol", F.to_date("bar_start").alias("day"), "upper", "lower", "trend_regime")


# ---------------------------------------------------------------- switching models

def _gauss(x: np.ndarray, mu: np.ndarray, var: np.ndarray) -> np.ndarray:
    return np.exp(-0.5 * (x[:, None] - mu[None, :]) ** 2 / var[None, :]) / np.sqrt(2 * np.pi * var[None, :])


def fit_two_state(x: np.ndarray, iters: int = 100, tied_mean: bool = False, tol: float = 1e-8):
    """Two-state Gaussian hidden Markov model fitted by EM (Baum-Welch).

    Returns ``(mu, var, P, filtered, smoothed)`` or ``None`` when there are
    too few observations or the fit degenerates.
    """
    x = x[np.isfinite(x)]
    n = len(x)
    if n < 20 or np.std(x) == 0:
        return None
    lo, hi = np.quantile(x, [0.25, 0.75])
    mu = np.array([lo, hi], dtype=float) if not tied_mean else np.array([x.mean(), x.mean()])
    var = np.array([x.var() * 0.5, x.var() * 1.5]) if tied_mean else np.array([x.var(), x.var()])
    P = np.array([[0.95, 0.05], [0.05, 0.95]])
    pi = np.array([0.5, 0.5])
    prev = -np.inf
    for _ in range(iters):
        b = _gauss(x, mu, var) + 1e-300
        alpha = np.zeros((n, 2))
        c = np.zeros(n)
        a = pi * b[0]
        c[0] = a.sum()
        alpha[0] = a / c[0]
        for t in range(1, n):
            a = (alpha[t - 1] @ P) * b[t]
            c[t] = a.sum()
            alpha[t] = a / c[t]
        beta = np.ones((n, 2))
        for t in range(n - 2, -1, -1):
            beta[t] = (P @ (b[t + 1] * beta[t + 1])) / c[t + 1]
        gamma = alpha * beta
        gamma /= gamma.sum(axis=1, keepdims=True)
        xi = (alpha[:-1, :, None] * P[None, :, :] * (b[1:] * beta[1:])[:, None, :]) / c[1:, None, None]
        P = xi.sum(axis=0)
        P /= P.sum(axis=1, keepdims=True)
        pi = gamma[0]
        w = gamma.sum(axis=0)
        if np.any(w < 1e-6):
            return None
        if tied_mean:
            m = float(x.mean())
            mu = np.array([m, m])
        else:
            mu = (gamma * x[:, None]).sum(axis=0) / w
        var = np.maximum((gamma * (x[:, None] - mu[None, :]) ** 2).sum(axis=0) / w, 1e-12)
        ll = np.log(c).sum()
        if abs(ll - prev) < tol:
            break
        prev = ll
    return mu, var, P, alpha, gamma


def _regime_schema(prob_col: str, state_col: str) -> T.StructType:
    return T.StructType([
        T.StructField("symbol", T.StringType()), T.StructField("bar_start", T.TimestampType()),
        T.StructField(prob_col, T.DoubleType()), T.StructField(state_col, T.StringType()),
    ])


def markov_direction(coarse: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Per symbol, two-state switching mean and variance on log returns of the
    coarse closes: filtered probability of the higher-mean state, smoothed by an
    EWM (``alpha``) and cut at 0.5.  One pandas pass per symbol over its coarse
    bars, whose count is bounded by the time span (six 4-hour bars a day)."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bar_start")
        c = pdf["close"].to_numpy(dtype="float64")
        r = np.full(len(c), np.nan)
        r[1:] = np.log(c[1:] / c[:-1])
        fit = fit_two_state(r[1:])
        prob = np.full(len(c), np.nan)
        if fit is not None:
            mu, _, _, filt, _ = fit
            up = int(np.argmax(mu))
            valid = np.isfinite(r[1:])
            p = np.full(len(c) - 1, np.nan)
            p[valid] = filt[:, up]
            prob[1:] = p
        smooth = pd.Series(prob).ewm(alpha=alpha, adjust=False, ignore_na=True).mean().to_numpy()
        state = np.where(np.isnan(smooth), None, np.where(smooth >= 0.5, "UP", "DOWN"))
        return pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "bar_start": pdf["bar_start"].to_numpy(),
                             "prob_up": smooth, "markov_state": state})

    return coarse.select("symbol", "bar_start", "close").groupBy("symbol").applyInPandas(
        run, _regime_schema("prob_up", "markov_state"))


def markov_volatility(daily: DataFrame) -> DataFrame:
    """Per symbol, two-state switching variance on daily simple returns:
    filtered probability of the lower-variance state; ``UNKNOWN`` when the fit fails."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bar_start")
        c = pdf["close"].to_numpy(dtype="float64")
        r = np.full(len(c), np.nan)
        r[1:] = c[1:] / c[:-1] - 1
        fit = fit_two_state(r[1:], tied_mean=True)
        prob = np.full(len(c), np.nan)
        if fit is None:
            state = np.array(["UNKNOWN"] * len(c), dtype=object)
        else:
            _, var, _, filt, _ = fit
            low = int(np.argmin(var))
            valid = np.isfinite(r[1:])
            p = np.full(len(c) - 1, np.nan)
            p[valid] = filt[:, low]
            prob[1:] = p
            state = np.where(np.isnan(prob), "UNKNOWN", np.where(prob >= 0.5, "LOW_VOL", "HIGH_VOL"))
        return pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "bar_start": pdf["bar_start"].to_numpy(),
                             "vol_prob_low": prob, "vol_regime": state})

    return daily.select("symbol", "bar_start", "close").groupBy("symbol").applyInPandas(
        run, _regime_schema("vol_prob_low", "vol_regime"))


# ---------------------------------------------------------------- research regime codes

def regime_codes(trades: DataFrame, cuts: DataFrame) -> DataFrame:
    """Bucket trades into regime states with the pass-1 cutpoints and combine
    them into mixed-radix sets S1..S6; a null input gives a null code.

    The cutpoints are one small row, joined to every trade (broadcast).
    """
    row = cuts.select(F.map_from_entries(F.collect_list(F.struct(
        F.concat_ws("_", F.lit("_c"), F.col("feature"), (F.round(F.col("q") * 100)).cast("int").cast("string")),
        F.col("value")))).alias("_m"))
    t = trades.crossJoin(F.broadcast(row))
    m = F.col("_m")

    def cut(f: str, q: float) -> Column:
        return m[f"_c_{f}_{int(round(q * 100))}"]

    def terciles(x: Column, q33: Column, q66: Column) -> Column:
        return F.when(x <= q33, 0).when(x >= q66, 2).when(x.isNotNull(), 1)

    tr = F.upper(F.col("trend_regime_1d").cast("string"))
    trend = F.when(tr.contains("BULL"), 1).when(tr.contains("BEAR"), 0)
    vr = F.upper(F.col("vol_regime_1d").cast("string"))
    vol = F.when(vr.contains("HIGH"), 1).when(vr.contains("LOW"), 0)
    eps = cut("funding_abs", 0.20)
    fr = F.col("funding_rate")
    funding = F.when(fr <= -eps, -1).when(fr >= eps, 1).when(fr.isNotNull(), 0)
    oz = F.col("oi_z_7d")
    oi = F.when(oz <= cut("oi_z_7d", 0.33), -1).when(oz >= cut("oi_z_7d", 0.66), 1).when(oz.isNotNull(), 0)
    btc_up = F.when(F.col("btc_trend_slope").isNotNull(), (F.col("btc_trend_slope") > 0).cast("int"))
    btc_hi = F.when(F.col("btc_vol_regime_level").isNotNull(),
                    (F.col("btc_vol_regime_level") >= cut("btc_vol_regime_level", 0.66)).cast("int"))
    btc_code = btc_up * 2 + btc_hi
    ru = F.col("regime_up").cast("int")
    markov = F.when(F.col("markov_prob_up_4h").isNotNull(), (F.col("markov_prob_up_4h") >= 0.5).cast("int"))
    fresh = terciles(F.col("days_since_prev_break"), cut("days_since_prev_break", 0.33), cut("days_since_prev_break", 0.66))
    comp = terciles(F.col("consolidation_range_atr"), cut("consolidation_range_atr", 0.33),
                    cut("consolidation_range_atr", 0.66))
    volimp = terciles(F.col("vol_mult"), cut("vol_mult", 0.33), cut("vol_mult", 0.66))
    risk_on = F.when(ru.isNotNull() & btc_up.isNotNull() & btc_hi.isNotNull(),
                     ((ru == 1) & (btc_up == 1) & (btc_hi == 0)).cast("int"))
    # Crowding as -1/0/1: numeric codes as they are, or the side as text.
    cs = F.lower(F.trim(F.col("crowd_side").cast("string")))
    crowd = F.coalesce(cs.try_cast("int"), F.when(cs == "long", 1).when(cs == "short", -1).when(cs == "none", 0))
    return t.select(
        "trade_id", "symbol", "entry_ts",
        F.col("regime_code_1d").cast("int").alias("S1_regime_code_1d"),
        trend.alias("trend_regime_code_1d"), vol.alias("vol_regime_code_1d"),
        funding.alias("funding_regime_code"), oi.alias("oi_regime_code"),
        btc_up.alias("btc_trend_up"), btc_hi.alias("btc_vol_high"), btc_code.alias("btc_risk_regime_code"),
        fresh.alias("freshness_code"), comp.alias("compression_code"), volimp.alias("volimpulse_code"),
        risk_on.alias("risk_on"),
        (markov * 2 + vol).alias("S2_markov_x_vol"),
        ((funding + 1) * 3 + (oi + 1)).alias("S3_funding_x_oi"),
        ((crowd + 1) * 2 + trend).alias("S4_crowd_x_trend"),
        (btc_code * 2 + ru).alias("S5_btc_x_regime_up"),
        (fresh * 3 + comp).alias("S6_fresh_x_compress"),
    )
