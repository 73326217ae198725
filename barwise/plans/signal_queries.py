"""Signal jobs: gating, score attachment, point-in-time bar lookups, outcome
labels, PnL and position rules.  ``*_SQL`` constants state the same results
in SQL over the raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions import columns as col
from barwise.operators import outcomes as out
from barwise.operators import signals as sig
from barwise.operators.features import benchmark_macd
from barwise.plans.bar_queries import CLEAN_BARS_CTE
from barwise.session import read_table, scratch_path
from barwise.sources.lake import load_clean_bars

SIG_KEY = ["ts", "symbol", "variant_id"]


def _signals(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "signals")


def derived_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return col.derived_features(_signals(spark, base_dir)).select(
        *SIG_KEY, "atr_pct", "don_dist_atr", "rs_filled", "rsi_x_adx", "vol_x_atr")


DERIVED_FEATURES_SQL = """
SELECT ts, symbol, variant_id,
       CASE WHEN entry <> 0 THEN atr / entry END AS atr_pct,
       CASE WHEN coalesce(atr_1h, atr) <> 0 THEN (entry - don_break_level) / coalesce(atr_1h, atr) END AS don_dist_atr,
       coalesce(rs_pct, -1.0) AS rs_filled,
       rsi_1h * adx_1h AS rsi_x_adx,
       vol_mult * CASE WHEN entry <> 0 THEN atr / entry END AS vol_x_atr
FROM signals
"""


def barrier_levels_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return col.barrier_levels(_signals(spark, base_dir)).select(*SIG_KEY, "side", "sl", "tp", "tp1")


BARRIER_LEVELS_SQL = """
WITH s AS (SELECT *, CASE lower(trim(side)) WHEN 'long' THEN 1 WHEN 'short' THEN -1 END AS sg FROM signals)
SELECT ts, symbol, variant_id, side, entry - sg * 2 * atr_1h AS sl, entry + sg * 8 * atr_1h AS tp,
       entry + sg * 5 * atr_1h AS tp1
FROM s
"""


def position_size_query(spark: SparkSession, base_dir: str) -> DataFrame:
    s = col.barrier_levels(_signals(spark, base_dir))
    q = out.position_qty(F.col("entry"), F.col("sl"))
    return s.select(*SIG_KEY, q.alias("qty"), (q * F.col("entry")).alias("notional"))


POSITION_SIZE_SQL = """
WITH s AS (
  SELECT ts, symbol, variant_id, entry,
         entry - CASE lower(trim(side)) WHEN 'long' THEN 1 WHEN 'short' THEN -1 END * 2 * atr_1h AS sl
  FROM signals
),
q AS (
  SELECT ts, symbol, variant_id, entry,
         CASE WHEN sl IS NULL THEN NULL WHEN abs(entry - sl) = 0 THEN 0.0
              WHEN 100.0 / abs(entry - sl) * entry > 5000.0 THEN 5000.0 / entry
              ELSE 100.0 / abs(entry - sl) END AS qty
  FROM s
)
SELECT ts, symbol, variant_id, qty, qty * entry AS notional FROM q
"""


def calendar_filter_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return sig.calendar_filter(_signals(spark, base_dir)).select(*SIG_KEY, "trade_week", "flatten", "keep")


CALENDAR_FILTER_SQL = """
WITH s AS (
  SELECT ts, symbol, variant_id, substr('10', CAST(((weekofyear(ts AT TIME ZONE 'UTC') - 1) % 2) + 1 AS INT), 1) = '1' AS trade_week,
         (isodow(ts AT TIME ZONE 'UTC') = 5 AND hour(ts AT TIME ZONE 'UTC') * 60 + minute(ts AT TIME ZONE 'UTC') >= 1435) AS flatten
  FROM signals
)
SELECT ts, symbol, variant_id, trade_week, flatten, trade_week AND NOT flatten AS keep FROM s
"""


def cooldown_dedup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return sig.cooldown_dedup(_signals(spark, base_dir)).select("variant_id", "symbol", "ts")


COOLDOWN_DEDUP_SQL = """
WITH RECURSIVE c AS (
  SELECT DISTINCT variant_id, symbol, ts FROM signals
),
n AS (SELECT *, row_number() OVER (PARTITION BY variant_id, symbol ORDER BY ts) AS rn FROM c),
r AS (
  SELECT variant_id, symbol, rn, ts, ts AS last_kept, true AS kept FROM n WHERE rn = 1
  UNION ALL
  SELECT n.variant_id, n.symbol, n.rn, n.ts,
         CASE WHEN n.ts >= r.last_kept + INTERVAL 120 MINUTE THEN n.ts ELSE r.last_kept END,
         n.ts >= r.last_kept + INTERVAL 120 MINUTE
  FROM r JOIN n ON n.variant_id = r.variant_id AND n.symbol = r.symbol AND n.rn = r.rn + 1
)
SELECT variant_id, symbol, ts FROM r WHERE kept
"""


def attach_scores_query(spark: SparkSession, base_dir: str) -> DataFrame:
    s = sig.attach_scores(_signals(spark, base_dir), read_table(spark, base_dir, "meta_scores"))
    return s.select(*SIG_KEY, "score_ts", "meta_p")


ATTACH_SCORES_SQL = """
WITH g AS (
  SELECT sym, to_timestamp(floor(epoch(ts) / 300) * 300) AS t, avg(meta_p) AS meta_p
  FROM meta_scores WHERE meta_p IS NOT NULL GROUP BY 1, 2
),
s AS (SELECT *, to_timestamp(floor(epoch(ts) / 300) * 300) AS f FROM signals)
SELECT s.ts, s.symbol, s.variant_id, m.t AS score_ts, m.meta_p
FROM s LEFT JOIN LATERAL (
  SELECT t, meta_p FROM g WHERE g.sym = s.symbol AND g.t <= s.f AND g.t >= s.f - INTERVAL 10 MINUTE
  ORDER BY t DESC LIMIT 1
) m ON true
"""


def _report(spark: SparkSession, name: str, table: DataFrame, path: str | None) -> None:
    """Write a summary beside the result: to ``path``, or to a new folder in the shared one."""
    table.write.parquet(path or scratch_path(spark, name))


def score_coverage_query(spark: SparkSession, base_dir: str, rates_path: str | None = None) -> DataFrame:
    """How each signal was scored; writes matched and scored rates per variant."""
    s = sig.score_coverage(_signals(spark, base_dir), read_table(spark, base_dir, "meta_scores"))
    _report(spark, "score-coverage", score_coverage_rates(s), rates_path)
    return s.select(*SIG_KEY, "status")


def score_coverage_rates(coverage: DataFrame) -> DataFrame:
    """Matched and scored rates per variant."""
    return coverage.groupBy("variant_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("status") != "NO_OOF_ROW").cast("double")).alias("matched_rate"),
        F.avg((F.col("status") == "SCORED").cast("double")).alias("scored_rate"),
    )


SCORE_COVERAGE_SQL = """
WITH g AS (
  SELECT sym, to_timestamp(floor(epoch(ts) / 300) * 300) AS f, count(*) AS n, count(meta_p) AS nv
  FROM meta_scores GROUP BY 1, 2
)
SELECT s.ts, s.symbol, s.variant_id,
       CASE WHEN g.nv > 0 THEN 'SCORED' WHEN g.n > 0 THEN 'OOF_SCORE_NA' ELSE 'NO_OOF_ROW' END AS status
FROM signals s LEFT JOIN g ON g.sym = s.symbol AND g.f = to_timestamp(floor(epoch(s.ts) / 300) * 300)
"""


def signal_gates_query(spark: SparkSession, base_dir: str, funnel_path: str | None = None) -> DataFrame:
    """The first gate that each signal fails; writes the number of signals per variant and reason."""
    g = sig.signal_gates(_signals(spark, base_dir), read_table(spark, base_dir, "meta_scores"))
    _report(spark, "gate-funnel", sig.gate_funnel(g), funnel_path)
    return g.select("variant_id", "symbol", "ts", "reason", "passed")


SIGNAL_GATES_SQL = """
WITH g AS (
  SELECT sym, to_timestamp(floor(epoch(ts) / 300) * 300) AS t, avg(meta_p) AS meta_p
  FROM meta_scores WHERE meta_p IS NOT NULL GROUP BY 1, 2
),
j AS (
  SELECT s.*, m.meta_p FROM (SELECT *, to_timestamp(floor(epoch(ts) / 300) * 300) AS f FROM signals) s
  LEFT JOIN LATERAL (
    SELECT meta_p FROM g WHERE g.sym = s.symbol AND g.t <= s.f AND g.t >= s.f - INTERVAL 10 MINUTE
    ORDER BY t DESC LIMIT 1
  ) m ON true
),
r AS (
  SELECT variant_id, symbol, ts,
    CASE WHEN rs_pct IS NOT NULL AND rs_pct < 70 THEN 'rs_below_min'
         WHEN atr IS NULL OR atr <= 0 OR atr / entry < 0.0001 THEN 'invalid_atr'
         WHEN meta_p IS NOT NULL AND meta_p >= 0 AND meta_p <= 1 AND meta_p < 0.64 THEN 'score_below'
         ELSE 'pass' END AS reason
  FROM j
)
SELECT variant_id, symbol, ts, reason, reason = 'pass' AS passed FROM r
"""


def asof_bar_join_query(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = load_clean_bars(spark, base_dir, ["close", "volume", "open_interest"])
    j = sig.asof_bar(_signals(spark, base_dir).select(*SIG_KEY), bars, ["close", "volume", "open_interest"])
    return j.select(*SIG_KEY, "bar_ts", "close", "volume", "open_interest")


ASOF_BAR_JOIN_SQL = f"""
WITH {CLEAN_BARS_CTE}
SELECT s.ts, s.symbol, s.variant_id, b.ts AS bar_ts, b.close, b.volume, b.open_interest
FROM signals s ASOF LEFT JOIN (SELECT *, ts + INTERVAL 5 MINUTE AS known FROM bars) b
  ON b.symbol = s.symbol AND b.known <= s.ts
"""


def snap_to_bar_query(spark: SparkSession, base_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Signals moved to the bar that closes next; writes the number of signals without one per symbol."""
    bars = load_clean_bars(spark, base_dir, ["close"])
    snapped, rejected = sig.snap_to_bar(_signals(spark, base_dir).select(*SIG_KEY), bars)
    _report(spark, "snap-rejects", rejected, rejects_path)
    return snapped.select(*SIG_KEY, "snapped_ts", "snapped_close", "on_grid")


SNAP_TO_BAR_SQL = f"""
WITH {CLEAN_BARS_CTE},
m AS (
  SELECT s.ts, s.symbol, s.variant_id,
         (SELECT min(b.ts) FROM bars b WHERE b.symbol = s.symbol AND b.ts + INTERVAL 5 MINUTE >= s.ts) AS bts
  FROM signals s
)
SELECT m.ts, m.symbol, m.variant_id, m.bts + INTERVAL 5 MINUTE AS snapped_ts, b.close AS snapped_close,
       m.bts + INTERVAL 5 MINUTE = m.ts AS on_grid
FROM m JOIN bars b ON b.symbol = m.symbol AND b.ts = m.bts
"""


def breakout_anchor_query(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = load_clean_bars(spark, base_dir, ["high", "close"])
    a = sig.breakout_anchor(_signals(spark, base_dir).select(*SIG_KEY, "don_break_level"), bars)
    return a.select(*SIG_KEY, "anchor_ts", "anchor_kind")


BREAKOUT_ANCHOR_SQL = f"""
WITH {CLEAN_BARS_CTE},
k AS (SELECT DISTINCT symbol, ts, don_break_level AS lvl FROM signals WHERE don_break_level IS NOT NULL),
w AS (
  SELECT k.symbol, k.ts, k.lvl, b.ts AS bts, b.high, b.close,
         lag(b.close) OVER (PARTITION BY k.symbol, k.ts, k.lvl ORDER BY b.ts) AS pc
  FROM k JOIN bars b ON b.symbol = k.symbol AND b.ts + INTERVAL 5 MINUTE <= k.ts AND b.ts >= k.ts - INTERVAL 40 DAY
),
f AS (
  SELECT symbol, ts, lvl, min(CASE WHEN close > lvl AND pc <= lvl THEN bts END) AS c,
         min(CASE WHEN high >= lvl THEN bts END) AS t
  FROM w GROUP BY 1, 2, 3
)
SELECT s.ts, s.symbol, s.variant_id, coalesce(f.c, f.t, s.ts) AS anchor_ts,
       CASE WHEN f.c IS NOT NULL THEN 'cross' WHEN f.t IS NOT NULL THEN 'touch' ELSE 'entry' END AS anchor_kind
FROM signals s LEFT JOIN f ON f.symbol = s.symbol AND f.ts = s.ts AND f.lvl = s.don_break_level
"""


def anchored_vwap_query(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = load_clean_bars(spark, base_dir, ["high", "low", "close", "volume"])
    a = sig.breakout_anchor(_signals(spark, base_dir).select(*SIG_KEY, "don_break_level"), bars)
    v = sig.anchored_vwap(a, bars)
    return v.select(*SIG_KEY, "avwap", "n_bars")


def macd_regime_query(spark: SparkSession, base_dir: str) -> DataFrame:
    m = benchmark_macd(load_clean_bars(spark, base_dir, ["close"]))
    r = sig.benchmark_regime(_signals(spark, base_dir).select("variant_id", "symbol", "ts"), m)
    return r.select("variant_id", "symbol", "ts", "hist", "hist_slope", "regime_up")


def first_touch_labels_query(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = load_clean_bars(spark, base_dir, ["high", "low", "close"])
    o = out.first_touch_labels(_signals(spark, base_dir), bars)
    return o.select("variant_id", "symbol", "ts", "side", "entry", "sl", "tp", "exit_ts", "exit", "exit_reason")


FIRST_TOUCH_LABELS_SQL = f"""
WITH {CLEAN_BARS_CTE},
s AS (
  SELECT variant_id, symbol, ts, side, entry, atr_1h FROM signals WHERE atr_1h > 0
  QUALIFY row_number() OVER (PARTITION BY variant_id, symbol, ts ORDER BY entry, atr_1h, side) = 1
),
l AS (
  SELECT variant_id, symbol, ts, side, entry, atr_1h AS atr,
         CASE lower(trim(side)) WHEN 'long' THEN 1 ELSE -1 END AS sg
  FROM s
),
lv AS (SELECT *, entry - 2 * sg * atr AS sl, entry + 8 * sg * atr AS tp, ts + INTERVAL 72 HOUR AS dl FROM l),
imm AS (
  SELECT lv.variant_id, lv.symbol, lv.ts FROM lv JOIN bars b ON b.symbol = lv.symbol AND b.ts + INTERVAL 5 MINUTE = lv.ts
  WHERE (lv.sg < 0 AND b.high >= lv.sl) OR (lv.sg > 0 AND b.low <= lv.sl)
),
c AS (
  SELECT lv.variant_id, lv.symbol, lv.ts, b.ts AS bts, b.close,
         CASE WHEN (lv.sg < 0 AND b.high >= lv.sl) OR (lv.sg > 0 AND b.low <= lv.sl) THEN 1
              WHEN (lv.sg < 0 AND b.low <= lv.tp) OR (lv.sg > 0 AND b.high >= lv.tp) THEN 2
              WHEN b.ts + INTERVAL 5 MINUTE >= lv.dl THEN 3 END AS code
  FROM lv JOIN bars b ON b.symbol = lv.symbol AND b.ts >= lv.ts
),
first_hit AS (SELECT variant_id, symbol, ts, min(bts) AS hts FROM c WHERE code IS NOT NULL GROUP BY 1, 2, 3),
last_bar AS (SELECT variant_id, symbol, ts, max(bts) AS lts FROM c GROUP BY 1, 2, 3)
SELECT lv.variant_id, lv.symbol, lv.ts, lv.side, lv.entry, lv.sl, lv.tp,
       CASE WHEN imm.ts IS NOT NULL THEN lv.ts
            WHEN fh.hts IS NOT NULL THEN fh.hts + INTERVAL 5 MINUTE
            ELSE lb.lts + INTERVAL 5 MINUTE END AS exit_ts,
       CASE WHEN imm.ts IS NOT NULL THEN lv.sl
            WHEN ch.code = 1 THEN lv.sl WHEN ch.code = 2 THEN lv.tp
            WHEN ch.code = 3 THEN ch.close ELSE cl.close END AS exit,
       CASE WHEN imm.ts IS NOT NULL THEN 'immediate_sl'
            WHEN ch.code = 1 THEN 'sl' WHEN ch.code = 2 THEN 'tp_final' WHEN ch.code = 3 THEN 'time'
            ELSE 'end_of_data' END AS exit_reason
FROM lv
LEFT JOIN imm USING (variant_id, symbol, ts)
LEFT JOIN first_hit fh USING (variant_id, symbol, ts)
LEFT JOIN last_bar lb USING (variant_id, symbol, ts)
LEFT JOIN c ch ON ch.variant_id = lv.variant_id AND ch.symbol = lv.symbol AND ch.ts = lv.ts AND ch.bts = fh.hts
LEFT JOIN c cl ON cl.variant_id = lv.variant_id AND cl.symbol = lv.symbol AND cl.ts = lv.ts AND cl.bts = lb.lts
WHERE imm.ts IS NOT NULL OR lb.lts IS NOT NULL
"""


def labelled_outcomes(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    bars = load_clean_bars(spark, base_dir, ["high", "low", "close"])
    return out.first_touch_labels(_signals(spark, base_dir), bars), bars


def excursions_query(spark: SparkSession, base_dir: str) -> DataFrame:
    o, bars = labelled_outcomes(spark, base_dir)
    return out.excursions(o, bars)


def trade_pnl_query(spark: SparkSession, base_dir: str) -> DataFrame:
    o, _ = labelled_outcomes(spark, base_dir)
    return out.trade_pnl(o).select("variant_id", "symbol", "ts", "qty", "fees", "pnl", "pnl_R")


def non_overlapping_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position rules per variant and symbol; the lock-event log is written as a table."""
    o, _ = labelled_outcomes(spark, base_dir)
    res = out.non_overlapping(o)
    path = scratch_path(spark, "lock-events")
    res.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("variant_id", "symbol", "ts", "status", "lock_until")


def daily_entry_cap_query(spark: SparkSession, base_dir: str) -> DataFrame:
    o, _ = labelled_outcomes(spark, base_dir)
    kept = out.non_overlapping(o).where(F.col("status") == "kept")
    return out.daily_cap(kept).select("variant_id", "symbol", "ts", F.col("day_rank").cast("int"))


def boom_stall_signals_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detect on every symbol, write partitioned by symbol, return the stored signals."""
    bars = load_clean_bars(spark, base_dir, ["high", "low", "close"])
    found = sig.boom_stall_signals(bars)
    path = scratch_path(spark, "boom-stall-signals")
    found.write.mode("overwrite").partitionBy("symbol").parquet(path)
    back = spark.read.parquet(path)
    return back.select("symbol", "ts", "entry", "atr", "don_break_level", "side", "entry_rule")


def open_exposure_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return out.open_exposure(read_table(spark, base_dir, "trades"))


OPEN_EXPOSURE_SQL = """
WITH t AS (SELECT * FROM trades WHERE entry_ts IS NOT NULL AND entry_ts < exit_ts)
SELECT a.trade_id, count(*) AS open_count,
       CAST(coalesce(sum(CAST(b.qty * b.entry AS DECIMAL(38, 12))), 0) AS DOUBLE) AS gross_notional,
       CAST(coalesce(sum(CAST(b.qty * abs(b.entry - b.sl) AS DECIMAL(38, 12))), 0) AS DOUBLE) AS open_risk,
       coalesce(sum(CAST(b.qty * b.entry AS DECIMAL(38, 12))), 0) > 6000 AS gross_breach,
       coalesce(sum(CAST(b.qty * abs(b.entry - b.sl) AS DECIMAL(38, 12))), 0) > 200 AS risk_breach
FROM t a JOIN t b ON b.variant_id = a.variant_id AND b.entry_ts <= a.entry_ts AND b.exit_ts > a.entry_ts
GROUP BY a.trade_id
"""


def attach_signal_features(trades: DataFrame, signals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each trade with the summary of the signal group it came from (same
    symbol, signal time = entry time), and the match rate.

    The signals are reduced to one row per ``(symbol, ts)`` first, so the join
    is many-to-one by construction; ``many`` flags groups that held more than
    one distinct row."""
    vals = ["rsi_1h", "adx_1h", "vol_mult"]
    distinct_rows = signals.select(*signals.columns).distinct().groupBy("symbol", "ts").agg(
        F.count(F.lit(1)).alias("_nd"))
    g = signals.groupBy("symbol", "ts").agg(F.count(F.lit(1)).alias("n_signal_rows"),
                                            *[F.avg(c).alias(f"sig_{c}") for c in vals])
    g = g.join(distinct_rows, ["symbol", "ts"]).withColumnRenamed("ts", "entry_ts")
    j = trades.select("trade_id", "symbol", "entry_ts").join(g, ["symbol", "entry_ts"], "left")
    res = j.select("trade_id", (F.coalesce("n_signal_rows", F.lit(0)) > 0).alias("matched"),
                   F.coalesce("n_signal_rows", F.lit(0)).cast("long").alias("n_signal_rows"),
                   F.coalesce(F.col("_nd") > 1, F.lit(False)).alias("many"),
                   *[f"sig_{c}" for c in vals])
    rate = res.agg(F.count(F.lit(1)).alias("n_trades"), F.avg(F.col("matched").cast("double")).alias("match_rate"),
                   F.count_if("many").alias("n_many"))
    return res, rate


def attach_signal_features_query(spark: SparkSession, base_dir: str, rate_path: str | None = None) -> DataFrame:
    """Trades with their signals' features; writes the match rate."""
    res, rate = attach_signal_features(read_table(spark, base_dir, "trades"), _signals(spark, base_dir))
    _report(spark, "signal-match-rate", rate, rate_path)
    return res


ATTACH_SIGNAL_FEATURES_SQL = """
WITH d AS (SELECT symbol, ts, count(*) AS nd FROM (SELECT DISTINCT * FROM signals) GROUP BY 1, 2),
g AS (
  SELECT symbol, ts, count(*) AS n, avg(rsi_1h) AS r, avg(adx_1h) AS a, avg(vol_mult) AS v FROM signals GROUP BY 1, 2
)
SELECT t.trade_id, coalesce(g.n, 0) > 0 AS matched, coalesce(g.n, 0) AS n_signal_rows, coalesce(d.nd > 1, false) AS many,
       g.r AS sig_rsi_1h, g.a AS sig_adx_1h, g.v AS sig_vol_mult
FROM trades t LEFT JOIN g ON g.symbol = t.symbol AND g.ts = t.entry_ts
LEFT JOIN d ON d.symbol = t.symbol AND d.ts = t.entry_ts
"""


BACKFILL_COLUMNS = ["days_since_prev_break", "consolidation_range_atr", "prior_1d_ret", "rv_3d", "funding_rate"]


def trade_feature_backfill(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Fill null entry-quality and funding features of trades from the panel row
    of the last bar closed by the entry (an as-of join); present values stay."""
    from barwise.operators.asof import asof_join
    from barwise.operators.features import entry_quality, funding_features

    panel = entry_quality(bars).join(funding_features(bars).select("symbol", "ts", "funding_rate"), ["symbol", "ts"])
    panel = panel.select("symbol", (F.col("ts") + F.expr("INTERVAL 5 MINUTES")).alias("_known"),
                         *[F.col(c).alias(f"_p_{c}") for c in BACKFILL_COLUMNS])
    j = asof_join(trades, panel, ["symbol"], "entry_ts", "_known", [f"_p_{c}" for c in BACKFILL_COLUMNS])
    filled = sum((F.when(F.col(c).isNull() & F.col(f"_p_{c}").isNotNull(), 1).otherwise(0) for c in BACKFILL_COLUMNS),
                 F.lit(0))
    out = j.withColumn("n_filled", filled.cast("int"))
    for c in BACKFILL_COLUMNS:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_p_{c}")))
    return out.drop(*[f"_p_{c}" for c in BACKFILL_COLUMNS])


def trade_feature_backfill_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill, write the enriched trade table, return the filled columns."""
    enriched = trade_feature_backfill(read_table(spark, base_dir, "trades"), load_clean_bars(spark, base_dir))
    path = scratch_path(spark, "trades-enriched")
    enriched.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("trade_id", *BACKFILL_COLUMNS, "n_filled")


EXCURSIONS_SQL = f"""
WITH ft AS ({FIRST_TOUCH_LABELS_SQL}),
bb AS (
  SELECT symbol, ts, high, low FROM candles
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ingested_at DESC) = 1
),
a AS (
  SELECT variant_id, symbol, ts, arg_min(atr_1h, (entry, atr_1h, side)) AS atr_1h
  FROM signals WHERE atr_1h > 0 GROUP BY 1, 2, 3
),
x AS (
  SELECT ft.variant_id, ft.symbol, ft.ts, ft.side, ft.entry, ft.exit_reason, max(b.high) AS hi, min(b.low) AS lo
  FROM ft LEFT JOIN bb b ON b.symbol = ft.symbol AND b.ts >= ft.ts AND b.ts + INTERVAL 5 MINUTE <= ft.exit_ts
  GROUP BY ALL
)
SELECT x.variant_id, x.symbol, x.ts,
       CASE WHEN x.exit_reason = 'immediate_sl' THEN 0.0
            ELSE greatest(CASE WHEN lower(trim(x.side)) = 'short' THEN x.hi - x.entry ELSE x.entry - x.lo END / a.atr_1h, 0.0)
       END AS mae_over_atr,
       CASE WHEN x.exit_reason = 'immediate_sl' THEN 0.0
            ELSE greatest(CASE WHEN lower(trim(x.side)) = 'short' THEN x.entry - x.lo ELSE x.hi - x.entry END / a.atr_1h, 0.0)
       END AS mfe_over_atr
FROM x JOIN a USING (variant_id, symbol, ts)
"""
