"""Feature-panel jobs over the bar lake; SQL statements of the same results
(``*_SQL``) run over the raw tables as views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import features as feat
from barwise.plans.bar_queries import CLEAN_BARS_CTE
from barwise.sources.lake import load_clean_bars


def oi_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.oi_features(load_clean_bars(spark, base_dir))


OI_FEATURES_SQL = f"""
WITH {CLEAN_BARS_CTE},
o AS (
  SELECT symbol, ts, close, open_interest AS oi, volume,
         open_interest * close AS notional,
         lag(open_interest, 12) OVER w AS oi12, lag(open_interest, 48) OVER w AS oi48,
         lag(open_interest, 288) OVER w AS oi288, lag(close, 12) OVER w AS c12,
         count(volume) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS nv12,
         sum(volume) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS v12,
         count(open_interest) OVER (w ROWS BETWEEN 2015 PRECEDING AND CURRENT ROW) AS n_oi,
         avg(open_interest) OVER (w ROWS BETWEEN 2015 PRECEDING AND CURRENT ROW) AS m_oi,
         stddev_samp(open_interest) OVER (w ROWS BETWEEN 2015 PRECEDING AND CURRENT ROW) AS s_oi,
         min(open_interest) OVER (w ROWS BETWEEN 2015 PRECEDING AND CURRENT ROW) AS lo_oi,
         max(open_interest) OVER (w ROWS BETWEEN 2015 PRECEDING AND CURRENT ROW) AS hi_oi
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
o2 AS (
  SELECT *,
         count(notional) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 287 PRECEDING AND CURRENT ROW) AS n_not,
         avg(notional) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 287 PRECEDING AND CURRENT ROW) AS m_not
  FROM o
),
o3 AS (
  SELECT symbol, ts, notional AS oi_notional_est,
         CASE WHEN n_not >= 12 THEN notional / (m_not + 1e-9) END AS est_leverage,
         CASE WHEN oi12 <> 0 THEN oi / oi12 - 1 END AS oi_pct_1h,
         CASE WHEN oi48 <> 0 THEN oi / oi48 - 1 END AS oi_pct_4h,
         CASE WHEN oi288 <> 0 THEN oi / oi288 - 1 END AS oi_pct_1d,
         CASE WHEN oi IS NULL OR n_oi < 288 THEN NULL WHEN lo_oi = hi_oi THEN 0.0
              ELSE (oi - m_oi) / (s_oi + 1e-12) END AS oi_z_7d,
         CASE WHEN nv12 = 12 THEN (oi - oi12) / (v12 + 1e-9) END AS oi_chg_norm_vol_1h,
         c12, close
  FROM o2
)
SELECT symbol, ts, oi_notional_est, est_leverage, oi_pct_1h, oi_pct_4h, oi_pct_1d, oi_z_7d, oi_chg_norm_vol_1h,
       sign(close / c12 - 1) * oi_pct_1h AS oi_price_div_1h
FROM o3
"""


def funding_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.funding_features(load_clean_bars(spark, base_dir))


FUNDING_FEATURES_SQL = f"""
WITH {CLEAN_BARS_CTE},
f AS (
  SELECT symbol, ts, open_interest AS oi,
         last_value(funding_rate IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fr
  FROM bars
),
z AS (
  SELECT symbol, ts, fr,
         count(fr) OVER w AS n_f, avg(fr) OVER w AS m_f, stddev_samp(fr) OVER w AS s_f,
         min(fr) OVER w AS lo_f, max(fr) OVER w AS hi_f,
         count(fr) OVER w3 AS n3, sum(fr) OVER w3 AS sum3,
         oi, count(oi) OVER w AS n_oi, avg(oi) OVER w AS m_oi, stddev_samp(oi) OVER w AS s_oi,
         min(oi) OVER w AS lo_oi, max(oi) OVER w AS hi_oi
  FROM f WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 2015 PRECEDING AND CURRENT ROW),
                w3 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 863 PRECEDING AND CURRENT ROW)
),
z2 AS (
  SELECT symbol, ts, fr,
         CASE WHEN fr IS NULL OR n_f < 288 THEN NULL WHEN lo_f = hi_f THEN 0.0 ELSE (fr - m_f) / (s_f + 1e-12) END AS fz,
         CASE WHEN n3 >= 288 THEN sum3 END AS rs,
         CASE WHEN oi IS NULL OR n_oi < 288 THEN NULL WHEN lo_oi = hi_oi THEN 0.0 ELSE (oi - m_oi) / (s_oi + 1e-12) END AS oz
  FROM z
),
z3 AS (
  SELECT *, coalesce(oz >= 1 AND fz >= 1, false) AS cl, coalesce(oz >= 1 AND fz <= -1, false) AS cs FROM z2
)
SELECT symbol, ts, fr AS funding_rate, abs(fr) AS funding_abs, fz AS funding_z_7d, rs AS funding_rollsum_3d,
       fz * oz AS funding_oi_div, cl::INT AS crowded_long, cs::INT AS crowded_short,
       CASE WHEN cl THEN 1 WHEN cs THEN -1 ELSE 0 END AS crowd_side
FROM z3
"""


def entry_quality_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.entry_quality(load_clean_bars(spark, base_dir))


def volatility_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.volatility_features(load_clean_bars(spark, base_dir))


def market_context_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.market_context(load_clean_bars(spark, base_dir))


def benchmark_macd_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.benchmark_macd(load_clean_bars(spark, base_dir))


def relative_strength_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.relative_strength(load_clean_bars(spark, base_dir, ["close", "volume"]))


DAILY_USD_CTE = """
d AS (
  SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, arg_max(close, ts) AS close,
         arg_max(close, ts) * sum(volume) AS usd_vol
  FROM bars GROUP BY 1, 2
),
d7 AS (
  SELECT symbol, day, close / lag(close, 7) OVER (PARTITION BY symbol ORDER BY day) - 1 AS ret_7d,
         median(usd_vol) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS usd_vol_med_24h
  FROM d
)"""

RELATIVE_STRENGTH_SQL = f"""
WITH {CLEAN_BARS_CTE}, {DAILY_USD_CTE},
r AS (
  SELECT day, symbol, usd_vol_med_24h,
         rank() OVER (PARTITION BY day ORDER BY ret_7d DESC)
           + (count(*) OVER (PARTITION BY day, ret_7d) - 1) / 2.0 AS rk,
         count(*) OVER (PARTITION BY day) AS n
  FROM d7 WHERE ret_7d IS NOT NULL
)
SELECT day, symbol, least(greatest(100.0 * (n - rk) / greatest(n - 1, 1), 0.0), 100.0) AS rs_pct, usd_vol_med_24h
FROM r
"""


def liquidity_filter_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.liquidity_filter(load_clean_bars(spark, base_dir, ["close", "volume"]))


LIQUIDITY_FILTER_SQL = f"""
WITH {CLEAN_BARS_CTE}, {DAILY_USD_CTE}
SELECT day, symbol, usd_vol_med_24h, usd_vol_med_24h >= 100000 AS liquid,
       bool_or(usd_vol_med_24h >= 100000) OVER (PARTITION BY symbol) AS ever_liquid
FROM d7
"""


def sentiment_index_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.sentiment_index(load_clean_bars(spark, base_dir))
