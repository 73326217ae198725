"""Bar-series jobs over the lake: resampling, returns, rolling statistics,
indicators and timeframe alignment.  Each ``*_query(spark, base_dir)`` reads
the tables under ``base_dir`` and returns the result DataFrame.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables (registered as views under their names); tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import indicators as ind
from barwise.operators.resample import carry_to_bars, daily_bars, resample_ohlcv
from barwise.operators.windows import lag_returns, regular_grid, rolling_stats, volume_spike
from barwise.sources.lake import load_clean_bars

CLEAN_BARS_CTE = """
bars AS (
  SELECT symbol, ts, open, high, low, close, volume, turnover, open_interest, funding_rate
  FROM candles
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ingested_at DESC) = 1
)"""


def hourly_bars(spark: SparkSession, base_dir: str, tf: str = "1h") -> DataFrame:
    return resample_ohlcv(load_clean_bars(spark, base_dir), tf)


def resample_ohlcv_query(spark: SparkSession, base_dir: str, tf: str = "1h") -> DataFrame:
    return hourly_bars(spark, base_dir, tf).select(
        "symbol", "bar_start", "open", "high", "low", "close", "volume", "n_bars"
    )


RESAMPLE_OHLCV_SQL = f"""
WITH {CLEAN_BARS_CTE}
SELECT symbol, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS bar_start,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts) AS close, sum(volume) AS volume, count(*) AS n_bars
FROM bars GROUP BY 1, 2
"""


def lag_returns_query(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = load_clean_bars(spark, base_dir, ["close"])
    return lag_returns(bars).select("symbol", "ts", "diff_1", "ret_1", "log_ret_1", "ret_12", "ret_288")


LAG_RETURNS_SQL = f"""
WITH {CLEAN_BARS_CTE},
l AS (
  SELECT symbol, ts, close,
         lag(close, 1) OVER w AS c1, lag(close, 12) OVER w AS c12, lag(close, 288) OVER w AS c288
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol, ts, close - c1 AS diff_1, close / c1 - 1 AS ret_1, ln(close / c1) AS log_ret_1,
       close / c12 - 1 AS ret_12, close / c288 - 1 AS ret_288
FROM l
"""


def rolling_stats_query(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = load_clean_bars(spark, base_dir, ["close"])
    return rolling_stats(bars).select("symbol", "ts", "roll_mean", "roll_std", "roll_min", "roll_max", "z")


ROLLING_STATS_SQL = f"""
WITH {CLEAN_BARS_CTE},
r AS (
  SELECT symbol, ts, close, count(*) OVER w AS n, avg(close) OVER w AS m, stddev_samp(close) OVER w AS s,
         min(close) OVER w AS lo, max(close) OVER w AS hi
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 287 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts,
       CASE WHEN n >= 72 THEN m END AS roll_mean, CASE WHEN n >= 72 THEN s END AS roll_std,
       CASE WHEN n >= 72 THEN lo END AS roll_min, CASE WHEN n >= 72 THEN hi END AS roll_max,
       CASE WHEN n < 72 THEN NULL WHEN lo = hi THEN 0.0 ELSE (close - m) / (s + 1e-12) END AS z
FROM r
"""


def atr_query(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = load_clean_bars(spark, base_dir, ["high", "low", "close"])
    return ind.atr(bars).select("symbol", "ts", "tr", "atr_14")


ATR_SQL = f"""
WITH RECURSIVE {CLEAN_BARS_CTE},
b AS (
  SELECT symbol, ts,
         greatest(high - low, coalesce(abs(high - lag(close) OVER w), 0), coalesce(abs(low - lag(close) OVER w), 0)) AS tr,
         row_number() OVER w AS rn
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
r AS (
  SELECT symbol, rn, ts, tr, tr AS atr_14 FROM b WHERE rn = 1
  UNION ALL
  SELECT b.symbol, b.rn, b.ts, b.tr, (1 - 1.0 / 14) * r.atr_14 + (1.0 / 14) * b.tr
  FROM r JOIN b ON b.symbol = r.symbol AND b.rn = r.rn + 1
)
SELECT symbol, ts, tr, atr_14 FROM r
"""


def ema_lines_query(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = load_clean_bars(spark, base_dir, ["close"])
    return ind.ema_lines(bars).select("symbol", "ts", "ema_9", "ema_21")


EMA_LINES_SQL = f"""
WITH RECURSIVE {CLEAN_BARS_CTE},
b AS (SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn FROM bars),
r AS (
  SELECT symbol, rn, ts, close AS ema_9, close AS ema_21 FROM b WHERE rn = 1
  UNION ALL
  SELECT b.symbol, b.rn, b.ts, 0.8 * r.ema_9 + 0.2 * b.close,
         (1 - 2.0 / 22) * r.ema_21 + (2.0 / 22) * b.close
  FROM r JOIN b ON b.symbol = r.symbol AND b.rn = r.rn + 1
)
SELECT symbol, ts, ema_9, ema_21 FROM r
"""


def macd_query(spark: SparkSession, base_dir: str) -> DataFrame:
    hourly = hourly_bars(spark, base_dir).select("symbol", "bar_start", "close")
    return ind.macd(hourly).select("symbol", "bar_start", "line", "signal", "hist", "slope")


MACD_SQL = f"""
WITH RECURSIVE {CLEAN_BARS_CTE},
h AS (
  SELECT symbol, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS bar_start, arg_max(close, ts) AS close
  FROM bars GROUP BY 1, 2
),
b AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_start) AS rn FROM h),
r AS (
  SELECT symbol, rn, bar_start, close AS f, close AS s, 0.0::DOUBLE AS sig FROM b WHERE rn = 1
  UNION ALL
  SELECT b.symbol, b.rn, b.bar_start,
         (1 - 2.0 / 13) * r.f + (2.0 / 13) * b.close,
         (1 - 2.0 / 27) * r.s + (2.0 / 27) * b.close,
         0.8 * r.sig + 0.2 * (((1 - 2.0 / 13) * r.f + (2.0 / 13) * b.close) - ((1 - 2.0 / 27) * r.s + (2.0 / 27) * b.close))
  FROM r JOIN b ON b.symbol = r.symbol AND b.rn = r.rn + 1
),
m AS (SELECT symbol, bar_start, rn, f - s AS line, sig AS signal, f - s - sig AS hist FROM r)
SELECT symbol, bar_start, line, signal, hist,
       hist - lag(hist, 3) OVER (PARTITION BY symbol ORDER BY bar_start) AS slope
FROM m
"""


def rsi_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    hourly = hourly_bars(spark, base_dir).select("symbol", "bar_start", "close")
    return ind.rsi(hourly)


def rsi_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return rsi_hourly(spark, base_dir).select("symbol", "bar_start", "rsi_14")


RSI_SQL = f"""
WITH RECURSIVE {CLEAN_BARS_CTE},
h AS (
  SELECT symbol, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS bar_start, arg_max(close, ts) AS close
  FROM bars GROUP BY 1, 2
),
d AS (
  SELECT symbol, bar_start, close - lag(close) OVER (PARTITION BY symbol ORDER BY bar_start) AS d,
         row_number() OVER (PARTITION BY symbol ORDER BY bar_start) AS rn
  FROM h
),
r AS (
  SELECT symbol, rn, bar_start, NULL::DOUBLE AS u, NULL::DOUBLE AS dn FROM d WHERE rn = 1
  UNION ALL
  SELECT d.symbol, d.rn, d.bar_start,
         CASE WHEN r.u IS NULL THEN greatest(d.d, 0) ELSE (1 - 1.0 / 14) * r.u + (1.0 / 14) * greatest(d.d, 0) END,
         CASE WHEN r.dn IS NULL THEN greatest(-d.d, 0) ELSE (1 - 1.0 / 14) * r.dn + (1.0 / 14) * greatest(-d.d, 0) END
  FROM r JOIN d ON d.symbol = r.symbol AND d.rn = r.rn + 1
)
SELECT symbol, bar_start, CASE WHEN dn <> 0 THEN 100 - 100 / (1 + u / dn) END AS rsi_14 FROM r
"""


def adx_query(spark: SparkSession, base_dir: str) -> DataFrame:
    hourly = hourly_bars(spark, base_dir).select("symbol", "bar_start", "high", "low", "close")
    return ind.adx(hourly).select("symbol", "bar_start", "adx_14")


def donchian_levels_query(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = load_clean_bars(spark, base_dir, ["high"])
    return ind.donchian_levels(bars).select("symbol", "ts", "don_bars_288", "don_days_20")


DONCHIAN_LEVELS_SQL = f"""
WITH {CLEAN_BARS_CTE},
p AS (
  SELECT symbol, ts, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
         CASE WHEN count(*) OVER w = 288 THEN max(high) OVER w END AS don_bars_288
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 288 PRECEDING AND 1 PRECEDING)
),
d AS (SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, max(high) AS dh FROM bars GROUP BY 1, 2),
dd AS (
  SELECT symbol, day, CASE WHEN count(*) OVER w = 20 THEN max(dh) OVER w END AS don_days_20
  FROM d WINDOW w AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT p.symbol, p.ts, p.don_bars_288, dd.don_days_20 FROM p JOIN dd USING (symbol, day)
"""


def daily_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_bars(load_clean_bars(spark, base_dir, ["open", "high", "low", "close", "volume"]))


def triangular_ma_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.triangular_ma(daily_clean(spark, base_dir)).select("symbol", "day", "ma_200", "tma_200")


TRIANGULAR_MA_SQL = f"""
WITH {CLEAN_BARS_CTE},
d AS (SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, arg_max(close, ts) AS close FROM bars GROUP BY 1, 2),
m AS (
  SELECT symbol, day, CASE WHEN count(close) OVER w = 200 THEN avg(close) OVER w END AS ma_200
  FROM d WINDOW w AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
)
SELECT symbol, day, ma_200,
       CASE WHEN count(ma_200) OVER w = 200 THEN avg(ma_200) OVER w END AS tma_200
FROM m WINDOW w AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
"""


def volume_spike_query(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = load_clean_bars(spark, base_dir, ["volume"])
    return volume_spike(bars).select("symbol", "ts", "vol_median", "vol_mult", "spike")


VOLUME_SPIKE_SQL = f"""
WITH {CLEAN_BARS_CTE},
v AS (
  SELECT symbol, ts, volume, count(*) OVER w AS n, median(volume) OVER w AS med
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 8639 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, CASE WHEN n >= 864 THEN med END AS vol_median,
       CASE WHEN n >= 864 AND med <> 0 THEN volume / med END AS vol_mult,
       coalesce(CASE WHEN n >= 864 AND med <> 0 THEN volume / med END >= 2.0, false) AS spike
FROM v
"""


def regular_grid_query(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = load_clean_bars(spark, base_dir, ["close", "volume", "open_interest"])
    return regular_grid(bars)


REGULAR_GRID_SQL = f"""
WITH {CLEAN_BARS_CTE},
s AS (SELECT symbol, min(ts) AS lo, max(ts) AS hi FROM bars GROUP BY 1),
g AS (SELECT symbol, unnest(range(lo, hi + INTERVAL 5 MINUTE, INTERVAL 5 MINUTE)) AS ts FROM s),
j AS (SELECT g.symbol, g.ts, b.ts IS NULL AS is_gap, b.close, b.volume, b.open_interest
      FROM g LEFT JOIN bars b USING (symbol, ts))
SELECT symbol, ts, is_gap,
       last_value(close IGNORE NULLS) OVER w AS close_ffill,
       coalesce(volume, 0.0) AS volume_filled,
       last_value(open_interest IGNORE NULLS) OVER w AS open_interest_ffill
FROM j WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def align_timeframe_query(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = load_clean_bars(spark, base_dir, ["close"]).select("symbol", "ts")
    hourly_rsi = rsi_hourly(spark, base_dir).select("symbol", "bar_start", "rsi_14")
    closed = carry_to_bars(bars, hourly_rsi, "1h", ["rsi_14"], align="closed", suffix="_c")
    both = carry_to_bars(closed, hourly_rsi, "1h", ["rsi_14"], align="label", suffix="_l")
    return both.select("symbol", "ts", F.col("rsi_14_c").alias("rsi_closed"), F.col("rsi_14_l").alias("rsi_label"))


