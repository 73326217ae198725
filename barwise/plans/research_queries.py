"""Research jobs over the trade table (targets, quality, screens, performance,
validation).  ``*_SQL`` constants state the same results in SQL over the raw
tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions import columns as col
from barwise.operators import performance as perf
from barwise.operators import research as rs
from barwise.operators import validation as val
from barwise.session import read_table, scratch_path


def _trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trades")


# ---------------------------------------------------------------- scalar columns

def clean_values_query(spark: SparkSession, base_dir: str) -> DataFrame:
    s = read_table(spark, base_dir, "meta_scores").where(F.col("sym").isNotNull())
    return s.groupBy("sym").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "sym", col.norm_symbol(F.col("sym")).alias("norm_sym"), "n_rows")


CLEAN_VALUES_SQL = """
SELECT sym, regexp_replace(upper(regexp_replace(sym, '^\\s+|\\s+$', '', 'g')), '^[0-9]+', '') AS norm_sym, count(*) AS n_rows
FROM meta_scores WHERE sym IS NOT NULL GROUP BY sym
"""


def calendar_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    c = col.calendar_features(_trades(spark, base_dir).select("trade_id", "entry_ts"))
    return c.select("trade_id", "hour", "minute", "weekday", "day", "month", "is_weekend", "hour_sin", "hour_cos",
                    "month_key")


CALENDAR_FEATURES_SQL = """
WITH t AS (SELECT trade_id, entry_ts AT TIME ZONE 'UTC' AS u FROM trades)
SELECT trade_id, CAST(hour(u) AS INT) AS hour, CAST(minute(u) AS INT) AS minute, CAST(isodow(u) - 1 AS INT) AS weekday,
       CAST(day(u) AS INT) AS day, CAST(month(u) AS INT) AS month, isodow(u) >= 6 AS is_weekend,
       sin(2 * pi() * hour(u) / 24.0) AS hour_sin, cos(2 * pi() * hour(u) / 24.0) AS hour_cos,
       strftime(u, '%Y-%m') AS month_key
FROM t
"""


def decay_weights_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return col.decay_weights(_trades(spark, base_dir).select("trade_id", "entry_ts")).select(
        "trade_id", "age_days", "weight")


DECAY_WEIGHTS_SQL = """
WITH m AS (SELECT max(entry_ts) AS newest FROM trades),
a AS (SELECT trade_id, (epoch_us(m.newest) - epoch_us(entry_ts)) / 86400e6 AS age_days FROM trades, m)
SELECT trade_id, age_days, pow(0.5, age_days / 180.0) AS weight FROM a
"""


def size_multiplier_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _trades(spark, base_dir)
    return t.select("trade_id", col.size_multiplier(F.col("markov_prob_up_4h"), F.col("eth_macd_hist_4h")).alias("multiplier"))


SIZE_MULTIPLIER_SQL = """
WITH b AS (
  SELECT trade_id,
         CASE WHEN markov_prob_up_4h IS NULL OR markov_prob_up_4h < 0 OR markov_prob_up_4h > 1 THEN 1.0
              WHEN markov_prob_up_4h <= 0.6 THEN 0.01 WHEN markov_prob_up_4h >= 0.9 THEN 1.0
              ELSE 0.01 + 0.99 * (markov_prob_up_4h - 0.6) / (0.9 - 0.6) END AS base,
         CASE WHEN eth_macd_hist_4h IS NOT NULL AND eth_macd_hist_4h < 0 THEN 1.0 ELSE 1.0 END AS regime
  FROM trades
)
SELECT trade_id, least(greatest(base * regime, 0.01), 1.0) AS multiplier FROM b
"""


# ---------------------------------------------------------------- labels

def trade_targets_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.trade_targets(_trades(spark, base_dir))


def trade_targets_query(spark: SparkSession, base_dir: str, rates_path: str | None = None) -> DataFrame:
    """Targets written as a table keyed by trade id and read back; also writes the rate of each label."""
    path = scratch_path(spark, "targets")
    trade_targets_table(spark, base_dir).write.mode("overwrite").parquet(path)
    targets = spark.read.parquet(path)
    rs.label_rates(targets).write.parquet(rates_path or scratch_path(spark, "label-rates"))
    return targets


TRADE_TARGETS_SQL = """
WITH t AS (
  SELECT trade_id, WIN, pnl_R, EXIT_FINAL, lower(coalesce(exit_reason, '')) AS r FROM trades
),
l AS (
  SELECT trade_id,
         CASE WHEN WIN IS NULL THEN NULL WHEN WIN = 1 THEN 1 ELSE 0 END AS y_win,
         CAST(pnl_R >= 0.5 AS INT) AS y_good_05, CAST(pnl_R >= 1.0 AS INT) AS y_good_10,
         CASE WHEN EXIT_FINAL IS NOT NULL THEN CAST(EXIT_FINAL = 2 AS INT)
              ELSE CAST(r LIKE '%time%' OR r LIKE '%timeout%' OR r LIKE '%max_hold%' OR r LIKE '%maxhold%' AS INT) END AS y_time,
         CASE WHEN EXIT_FINAL IS NOT NULL THEN CAST(EXIT_FINAL = 1 AS INT)
              ELSE CAST(r LIKE '%tp%' OR r LIKE '%take%' OR r LIKE '%profit%' OR r LIKE '%trail%' AS INT) END AS y_tp,
         CASE WHEN EXIT_FINAL IS NOT NULL THEN CAST(EXIT_FINAL = 0 AS INT)
              ELSE CAST(r LIKE '%sl%' OR r LIKE '%stop%' OR r LIKE '%liq%' AS INT) END AS y_sl
  FROM t
)
SELECT *, CASE WHEN y_time = 1 THEN 2 WHEN y_tp = 1 THEN 1 WHEN y_sl = 1 THEN 0 ELSE -1 END AS y_exit_class FROM l
"""


# ---------------------------------------------------------------- data quality

def missingness_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.missingness(_trades(spark, base_dir))


def trade_sanity_checks_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.sanity_checks(_trades(spark, base_dir))


TRADE_SANITY_CHECKS_SQL = """
WITH t AS (SELECT * FROM trades)
SELECT 'null_time' AS "check", count_if(entry_ts IS NULL OR exit_ts IS NULL) AS n_bad, count(*) AS n_rows FROM t
UNION ALL SELECT 'entry_not_before_exit', count_if(entry_ts IS NOT NULL AND exit_ts IS NOT NULL AND entry_ts >= exit_ts), count(*) FROM t
UNION ALL SELECT 'non_positive_price', count_if(entry IS NULL OR entry <= 0 OR exit IS NULL OR exit <= 0), count(*) FROM t
UNION ALL SELECT 'non_positive_qty', count_if(qty IS NULL OR qty <= 0), count(*) FROM t
UNION ALL SELECT 'null_pnl', count_if(pnl IS NULL), count(*) FROM t
UNION ALL SELECT 'null_pnl_R', count_if(pnl_R IS NULL), count(*) FROM t
UNION ALL SELECT 'bad_exit_code', count_if(EXIT_FINAL IS NOT NULL AND EXIT_FINAL NOT IN (0, 1, 2)), count(*) FROM t
UNION ALL SELECT 'win_mismatch', count_if(WIN IS NOT NULL AND pnl IS NOT NULL AND WIN <> CASE WHEN pnl > 0 THEN 1 ELSE 0 END), count(*) FROM t
UNION ALL SELECT 'exit_mismatch', count_if(EXIT_FINAL IS NOT NULL AND coalesce(lower(exit_reason) LIKE '%time%', false) AND EXIT_FINAL <> 2), count(*) FROM t
"""


def presence_flags_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.presence_flags(_trades(spark, base_dir))


PRESENCE_FLAGS_SQL = """
WITH f AS (
  SELECT trade_id, oi_z_7d IS NOT NULL OR oi_pct_1h IS NOT NULL AS has_oi,
         funding_rate IS NOT NULL OR funding_z_7d IS NOT NULL AS has_funding,
         btc_trend_slope IS NOT NULL OR btc_vol_regime_level IS NOT NULL AS has_btc,
         eth_macd_hist_4h IS NOT NULL AS has_eth
  FROM trades
)
SELECT *, CAST(has_oi AS INT) + CAST(has_funding AS INT) + CAST(has_btc AS INT) + CAST(has_eth AS INT) AS n_groups FROM f
"""


def feature_profile_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.feature_profile(_trades(spark, base_dir))


def feature_roles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.feature_roles(_trades(spark, base_dir))


def regime_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.regime_counts(_trades(spark, base_dir))


REGIME_COUNTS_SQL = """
WITH l AS (
  SELECT 'trend_regime_1d' AS column_name, CAST(trend_regime_1d AS VARCHAR) AS state FROM trades
  UNION ALL SELECT 'vol_regime_1d', CAST(vol_regime_1d AS VARCHAR) FROM trades
  UNION ALL SELECT 'regime_code_1d', CAST(regime_code_1d AS VARCHAR) FROM trades
  UNION ALL SELECT 'crowd_side', CAST(crowd_side AS VARCHAR) FROM trades
  UNION ALL SELECT 'regime_up', CASE WHEN regime_up THEN 'true' WHEN NOT regime_up THEN 'false' END FROM trades
)
SELECT column_name, state, count(*) AS n, count(*) / (SELECT count(*) FROM trades) AS share FROM l GROUP BY 1, 2
"""


# ---------------------------------------------------------------- screens

def _numeric_cuts(spark: SparkSession, base_dir: str, approx: int | None = None) -> DataFrame:
    t = _trades(spark, base_dir)
    return rs.decile_cutpoints(t, rs.numeric_features(t), approx_accuracy=approx)


def decile_cutpoints_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return _numeric_cuts(spark, base_dir)


def approx_decile_cutpoints_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return _numeric_cuts(spark, base_dir, approx=10000)


def decile_screen_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _trades(spark, base_dir)
    scr = rs.decile_screen(t, rs.trade_targets(t), _numeric_cuts(spark, base_dir))
    return scr.drop("c")


def effect_ranking_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _trades(spark, base_dir)
    return rs.effect_ranking(rs.decile_screen(t, rs.trade_targets(t), _numeric_cuts(spark, base_dir)))


def monthly_stability_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _trades(spark, base_dir)
    return rs.monthly_stability(t, rs.trade_targets(t), _numeric_cuts(spark, base_dir))


def top_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.top_features(effect_ranking_query(spark, base_dir))


def exit_diagnostics_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.exit_diagnostics(_trades(spark, base_dir))


EXIT_DIAGNOSTICS_SQL = """
WITH t AS (
  SELECT *, CASE WHEN lower(trim(exit_reason)) IN ('sl', 'immediate_sl') THEN 'SL'
                 WHEN lower(trim(exit_reason)) = 'tp_final' THEN 'TP'
                 WHEN lower(trim(exit_reason)) = 'time' THEN 'TIME' ELSE 'OTHER' END AS exit_class,
         (epoch_us(exit_ts) - epoch_us(entry_ts)) / 3600e6 AS hours
  FROM trades
)
SELECT exit_class, count(*) AS n, count(*) / (SELECT count(*) FROM trades) AS share,
       quantile_cont(hours, 0.5) AS q50_hours, quantile_cont(mae_over_atr, 0.5) AS q50_mae,
       quantile_cont(mfe_over_atr, 0.5) AS q50_mfe, quantile_cont(pnl_R, 0.5) AS q50_R,
       avg(CASE WHEN mfe_over_atr IS NOT NULL AND tp IS NOT NULL AND atr_at_entry IS NOT NULL
                THEN CAST(mfe_over_atr >= 0.5 * abs(tp - entry) / atr_at_entry AS DOUBLE) END) AS near_target_rate,
       avg(CASE WHEN mae_over_atr IS NOT NULL AND sl IS NOT NULL AND atr_at_entry IS NOT NULL
                THEN CAST(mae_over_atr >= 0.5 * abs(entry - sl) / atr_at_entry AS DOUBLE) END) AS near_stop_rate
FROM t GROUP BY exit_class
"""


def score_bins_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.score_bins(_trades(spark, base_dir))


def segment_split_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.segment_split(_trades(spark, base_dir))


SEGMENT_SPLIT_SQL = """
WITH u AS (
  SELECT 'risk' AS split, CASE WHEN regime_up THEN 'risk_on' ELSE 'risk_off' END AS segment, pnl_R, exit_reason
  FROM trades WHERE regime_up IS NOT NULL
  UNION ALL
  SELECT 'rs_bucket', CASE WHEN rs_pct IS NULL THEN 'NA' WHEN rs_pct <= 30 THEN '<=30' WHEN rs_pct <= 50 THEN '30-50'
                           WHEN rs_pct <= 70 THEN '50-70' ELSE '>70' END, pnl_R, exit_reason FROM trades
)
SELECT split, segment, count(*) AS n, avg(pnl_R) AS mean_R,
       avg(CASE WHEN pnl_R IS NOT NULL THEN CAST(pnl_R > 0 AS DOUBLE) END) AS win_rate,
       avg(CAST(coalesce(lower(exit_reason) = 'time', false) AS DOUBLE)) AS time_rate
FROM u GROUP BY 1, 2
"""


def regime_cutpoints_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass 1 of the regime step: cutpoints written as a small table for pass 2."""
    cuts = rs.regime_cutpoints(_trades(spark, base_dir))
    path = scratch_path(spark, "regime-cutpoints")
    cuts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


REGIME_CUTPOINTS_SQL = """
WITH t AS (SELECT abs(funding_rate) AS funding_abs, oi_z_7d, days_since_prev_break, consolidation_range_atr, vol_mult,
                  btc_vol_regime_level FROM trades),
q AS (
  SELECT 'funding_abs' AS feature, 0.20 AS q, greatest(quantile_cont(funding_abs, 0.20), 1e-8) AS value, count(funding_abs) AS n FROM t
  UNION ALL SELECT 'oi_z_7d', 0.33, quantile_cont(oi_z_7d, 0.33), count(oi_z_7d) FROM t
  UNION ALL SELECT 'oi_z_7d', 0.66, quantile_cont(oi_z_7d, 0.66), count(oi_z_7d) FROM t
  UNION ALL SELECT 'days_since_prev_break', 0.33, quantile_cont(days_since_prev_break, 0.33), count(days_since_prev_break) FROM t
  UNION ALL SELECT 'days_since_prev_break', 0.66, quantile_cont(days_since_prev_break, 0.66), count(days_since_prev_break) FROM t
  UNION ALL SELECT 'consolidation_range_atr', 0.33, quantile_cont(consolidation_range_atr, 0.33), count(consolidation_range_atr) FROM t
  UNION ALL SELECT 'consolidation_range_atr', 0.66, quantile_cont(consolidation_range_atr, 0.66), count(consolidation_range_atr) FROM t
  UNION ALL SELECT 'vol_mult', 0.33, quantile_cont(vol_mult, 0.33), count(vol_mult) FROM t
  UNION ALL SELECT 'vol_mult', 0.66, quantile_cont(vol_mult, 0.66), count(vol_mult) FROM t
  UNION ALL SELECT 'btc_vol_regime_level', 0.66, quantile_cont(btc_vol_regime_level, 0.66), count(btc_vol_regime_level) FROM t
)
SELECT feature, CAST(q AS DOUBLE) AS q, value, n FROM q
"""


def approx_regime_cutpoints_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return rs.regime_cutpoints(_trades(spark, base_dir), approx_accuracy=10000)


# ---------------------------------------------------------------- performance

def trade_kpis_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return perf.trade_kpis(_trades(spark, base_dir))


TRADE_KPIS_SQL = """
WITH g AS (
  SELECT symbol, pullback_type, entry_rule, don_break_len, regime_up, count(*) AS n,
         count(*) FILTER (WHERE pnl > 0) AS wins,
         sum(CASE WHEN pnl > 0 THEN pnl END) AS gp, sum(CASE WHEN pnl <= 0 THEN pnl END) AS gl,
         avg(pnl) AS mean_pnl, quantile_cont(pnl, 0.5) AS median_pnl, avg(pnl_R) AS mean_R,
         quantile_cont(pnl_R, 0.5) AS median_R,
         avg(CASE WHEN pnl_R > 0 THEN pnl_R END) AS avg_win, avg(CASE WHEN pnl_R < 0 THEN pnl_R END) AS avg_loss
  FROM trades GROUP BY ALL
),
w AS (SELECT *, wins / n AS p, 1.959963984540054 AS z FROM g)
SELECT symbol, pullback_type, entry_rule, don_break_len, regime_up, n, wins, p AS win_rate,
       (p + z * z / (2 * n)) / (1 + z * z / n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS wilson_lo,
       (p + z * z / (2 * n)) / (1 + z * z / n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS wilson_hi,
       CASE WHEN -coalesce(gl, 0) <> 0 THEN coalesce(gp, 0) / -coalesce(gl, 0) END AS profit_factor,
       mean_pnl, median_pnl, mean_R, median_R, avg_win, avg_loss
FROM w
"""


def daily_equity_curve_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return perf.daily_equity_curve(_trades(spark, base_dir))


DAILY_EQUITY_CURVE_SQL = """
WITH d AS (
  SELECT variant_id, CAST(exit_ts AT TIME ZONE 'UTC' AS DATE) AS day, sum(pnl) AS p
  FROM trades WHERE exit_ts IS NOT NULL GROUP BY 1, 2
),
s AS (SELECT variant_id, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
g AS (SELECT variant_id, CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM s),
e AS (
  SELECT g.variant_id, g.day, coalesce(d.p, 0.0) AS day_pnl,
         2000 + sum(coalesce(d.p, 0.0)) OVER (PARTITION BY g.variant_id ORDER BY g.day) AS equity
  FROM g LEFT JOIN d USING (variant_id, day)
)
SELECT variant_id, day, day_pnl, equity,
       equity / greatest(max(equity) OVER (PARTITION BY variant_id ORDER BY day), 2000) - 1 AS drawdown
FROM e
"""


def risk_metrics_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return perf.risk_metrics(perf.daily_equity_curve(_trades(spark, base_dir)))


def daily_variant_returns_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return perf.daily_variant_returns(_trades(spark, base_dir))


DAILY_VARIANT_RETURNS_SQL = """
WITH d AS (
  SELECT variant_id, CAST(exit_ts AT TIME ZONE 'UTC' AS DATE) AS day, sum(pnl_R) AS r
  FROM trades WHERE exit_ts IS NOT NULL GROUP BY 1, 2
),
s AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
g AS (SELECT v.variant_id, CAST(unnest(range(s.lo, s.hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
      FROM (SELECT DISTINCT variant_id FROM trades) v, s)
SELECT g.variant_id, g.day, coalesce(d.r, 0.0) AS ret FROM g LEFT JOIN d USING (variant_id, day)
"""


def probabilistic_sharpe_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return perf.probabilistic_sharpe(perf.daily_variant_returns(_trades(spark, base_dir)))


def deflated_sharpe_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return perf.deflated_sharpe(perf.daily_variant_returns(_trades(spark, base_dir)))


def pbo_cscv_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return perf.pbo_cscv(perf.daily_variant_returns(_trades(spark, base_dir)))


def period_pnl_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return perf.period_pnl(_trades(spark, base_dir))


PERIOD_PNL_SQL = """
WITH t AS (SELECT variant_id, CAST(year(exit_ts AT TIME ZONE 'UTC') AS INT) AS year,
                  CAST(month(exit_ts AT TIME ZONE 'UTC') AS INT) AS month, pnl
           FROM trades WHERE exit_ts IS NOT NULL),
a AS (SELECT variant_id, year, month, sum(pnl) AS p, count(*) AS n FROM t GROUP BY 1, 2, 3),
g AS (SELECT DISTINCT variant_id, year, CAST(unnest(range(1, 13)) AS INT) AS month FROM t)
SELECT g.variant_id, g.year, g.month, coalesce(a.p, 0.0) AS pnl, coalesce(a.n, 0) AS n_trades
FROM g LEFT JOIN a USING (variant_id, year, month)
"""


def policy_utility_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return perf.policy_utility(_trades(spark, base_dir))


def regime_cum_pnl_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return perf.regime_cum_pnl(_trades(spark, base_dir))


REGIME_CUM_PNL_SQL = """
SELECT trade_id, coalesce(trend_regime_1d, 'NA') AS regime, exit_ts,
       sum(pnl) OVER (PARTITION BY coalesce(trend_regime_1d, 'NA') ORDER BY exit_ts, trade_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pnl
FROM trades WHERE exit_ts IS NOT NULL AND pnl IS NOT NULL
"""


def recent_winrate_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return perf.recent_winrate(_trades(spark, base_dir))


# ---------------------------------------------------------------- validation

def purged_kfold_splits_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.purged_kfold(_trades(spark, base_dir))


PURGED_KFOLD_SQL = """
WITH t AS (
  SELECT trade_id, entry_ts, row_number() OVER (ORDER BY entry_ts, trade_id) - 1 AS i, count(*) OVER () AS n
  FROM trades WHERE entry_ts IS NOT NULL
),
b AS (
  SELECT *, CASE WHEN i < (n % 6) * (n // 6 + 1) THEN i // (n // 6 + 1)
                 ELSE (n % 6) + (i - (n % 6) * (n // 6 + 1)) // greatest(n // 6, 1) END AS f
  FROM t
),
fb AS (SELECT f AS fold, min(entry_ts) AS lo, max(entry_ts) AS hi FROM b GROUP BY f)
SELECT CAST(fb.fold AS INT) AS fold, b.trade_id,
       CASE WHEN b.f = fb.fold THEN 'test' ELSE 'train' END AS role
FROM b, fb
WHERE b.f = fb.fold OR b.entry_ts < fb.lo OR b.entry_ts > fb.hi + INTERVAL 1 DAY
"""


def cpcv_splits_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.cpcv_splits(_trades(spark, base_dir))


def preprocess_fit_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _trades(spark, base_dir)
    return val.preprocess_fit(t, rs.numeric_features(t), rs.categorical_features(t))


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _trades(spark, base_dir)
    return val.scored_rows(t, rs.trade_targets(t))


def classifier_metrics_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.classifier_metrics(_scored(spark, base_dir))


def reliability_bins_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.reliability_bins(_scored(spark, base_dir))


RELIABILITY_BINS_SQL = f"""
WITH tg AS ({TRADE_TARGETS_SQL}),
r AS (SELECT t.markov_prob_up_4h AS p, CAST(tg.y_good_05 AS DOUBLE) AS y FROM trades t JOIN tg USING (trade_id)
      WHERE t.markov_prob_up_4h IS NOT NULL AND tg.y_good_05 IS NOT NULL),
g AS (SELECT CAST(least(floor(p * 20), 19) AS INT) AS bin, count(*) AS n, avg(p) AS mean_p, avg(y) AS frac_pos FROM r GROUP BY 1),
s AS (SELECT CAST(range AS INT) AS bin FROM range(20)),
j AS (SELECT s.bin, coalesce(g.n, 0) AS n, g.mean_p, g.frac_pos FROM s LEFT JOIN g USING (bin))
SELECT bin, bin / 20.0 AS lo, (bin + 1) / 20.0 AS hi, n, mean_p, frac_pos,
       (SELECT sum(CASE WHEN n > 0 THEN n / (SELECT count(*) FROM r) * abs(frac_pos - mean_p) END) FROM j) AS ece
FROM j
"""


def threshold_table_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.threshold_table(_scored(spark, base_dir))


THRESHOLD_TABLE_SQL = f"""
WITH tg AS ({TRADE_TARGETS_SQL}),
r AS (SELECT t.markov_prob_up_4h AS p, CAST(tg.y_good_05 AS DOUBLE) AS y, tg.y_win, t.pnl_R
      FROM trades t JOIN tg USING (trade_id) WHERE t.markov_prob_up_4h IS NOT NULL AND tg.y_good_05 IS NOT NULL),
th AS (SELECT range / 50.0 AS threshold FROM range(51)),
a AS (
  SELECT threshold, count(*) AS n, count(*) / (SELECT count(*) FROM r) AS take_rate, avg(y) AS precision,
         avg(y_win) AS win_rate, avg(pnl_R) AS mean_R, sum(pnl_R) AS total_R
  FROM th JOIN r ON r.p >= th.threshold GROUP BY threshold HAVING count(*) >= 200
)
SELECT threshold, n, take_rate, precision, win_rate, mean_R, total_R,
       CAST(dense_rank() OVER (ORDER BY mean_R DESC NULLS LAST) AS INT) AS rank_mean_R,
       CAST(dense_rank() OVER (ORDER BY precision DESC) AS INT) AS rank_precision,
       row_number() OVER (ORDER BY precision DESC, threshold) = 1 AS best_precision
FROM a
"""


def sizing_curve_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.sizing_curve(_scored(spark, base_dir))


# ---------------------------------------------------------------- jobs

def research_qa_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step 00: missingness, sanity checks and feature-group presence, written
    side by side; returns the missingness report."""
    t = _trades(spark, base_dir)
    root = scratch_path(spark, "research-qa")
    rs.sanity_checks(t).write.mode("overwrite").parquet(f"{root}/sanity")
    rs.presence_flags(t).write.mode("overwrite").parquet(f"{root}/presence")
    rs.missingness(t).write.mode("overwrite").parquet(f"{root}/missingness")
    return spark.read.parquet(f"{root}/missingness")


def research_regime_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step 02: cutpoints in a first pass, every trade bucketed in a second."""
    from barwise.operators.regimes import regime_codes

    t = _trades(spark, base_dir)
    root = scratch_path(spark, "research-regimes")
    rs.regime_cutpoints(t).write.mode("overwrite").parquet(f"{root}/cutpoints")
    cuts = spark.read.parquet(f"{root}/cutpoints")
    regime_codes(t, cuts).write.mode("overwrite").parquet(f"{root}/regimes")
    return spark.read.parquet(f"{root}/regimes")


def research_screen_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step 03: cutpoints, bin summaries, rankings and stability, each written;
    returns the rankings."""
    t = _trades(spark, base_dir)
    root = scratch_path(spark, "research-screens")
    cuts = rs.decile_cutpoints(t, rs.numeric_features(t))
    cuts.write.mode("overwrite").parquet(f"{root}/cutpoints")
    cuts = spark.read.parquet(f"{root}/cutpoints")
    tg = rs.trade_targets(t)
    screen = rs.decile_screen(t, tg, cuts)
    screen.write.mode("overwrite").parquet(f"{root}/bins")
    screen = spark.read.parquet(f"{root}/bins")
    rs.monthly_stability(t, tg, cuts).write.mode("overwrite").parquet(f"{root}/stability")
    rs.effect_ranking(screen).write.mode("overwrite").parquet(f"{root}/rankings")
    return spark.read.parquet(f"{root}/rankings")


def executive_report_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Steps 08-09: KPI, equity, monthly PnL, segment and regime tables, each
    written as a table; returns the risk metrics per variant."""
    t = _trades(spark, base_dir)
    root = scratch_path(spark, "executive-report")
    eq = perf.daily_equity_curve(t)
    eq.write.mode("overwrite").parquet(f"{root}/equity")
    eq = spark.read.parquet(f"{root}/equity")
    perf.trade_kpis(t).write.mode("overwrite").parquet(f"{root}/kpis")
    perf.period_pnl(t).write.mode("overwrite").parquet(f"{root}/monthly_pnl")
    rs.segment_split(t).write.mode("overwrite").parquet(f"{root}/segments")
    perf.regime_cum_pnl(t).write.mode("overwrite").parquet(f"{root}/regime_pnl")
    perf.risk_metrics(eq).write.mode("overwrite").parquet(f"{root}/risk")
    return spark.read.parquet(f"{root}/risk")
