"""Checks that keep research honest: health of the lake, costs left out of a
backtest, thresholds without hindsight, and what changed since an earlier run.
``*_SQL`` constants state the same results in SQL over the raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import features, funding, signals, walk_forward
from barwise.plans.bar_queries import CLEAN_BARS_CTE
from barwise.session import read_table, scratch_path
from barwise.sources import health, tables
from barwise.sources.lake import clean_bars


def lake_health_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage, holes, revisions and broken bars of each symbol, before research relies on them."""
    return health.lake_health(read_table(spark, base_dir, "candles"), scratch_path(spark, "lake-health"))


LAKE_HEALTH_SQL = """
WITH d AS (SELECT symbol, count(*) AS n FROM (SELECT DISTINCT * FROM candles) GROUP BY symbol),
r AS (SELECT symbol, count(*) AS n_rows FROM candles GROUP BY symbol),
v AS (
  SELECT symbol, count_if(k > 1) AS n_revised FROM (
    SELECT symbol, ts, count(DISTINCT (open, high, low, close, volume)) AS k FROM candles GROUP BY symbol, ts) GROUP BY symbol
),
b AS (
  SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY symbol ORDER BY ts))) / 60e6 - 5 AS hole FROM (
    SELECT * FROM candles QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ingested_at DESC) = 1)
),
g AS (
  SELECT symbol, count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts, count_if(hole > 0) AS n_holes,
         coalesce(sum(hole) FILTER (hole > 0), 0) AS missing_minutes, coalesce(max(hole) FILTER (hole > 0), 0) AS longest_hole_minutes,
         count_if(least(open, high, low, close) <= 0 OR volume < 0 OR high < greatest(open, low, close) OR low > least(open, high, close)) AS n_broken,
         avg(CAST(open_interest IS NOT NULL AS INT)) AS oi_coverage,
         avg(CAST(funding_rate IS NOT NULL AS INT)) FILTER (epoch_us(ts) % 28800000000 = 0) AS funding_coverage
  FROM b GROUP BY symbol
)
SELECT symbol, n_rows, n_rows - d.n AS n_repeated, n_bars, n_revised, first_ts, last_ts, n_holes, missing_minutes, longest_hole_minutes,
       n_broken, oi_coverage, funding_coverage, (epoch_us(max(last_ts) OVER ()) - epoch_us(last_ts)) / 3600e6 AS hours_stale
FROM g JOIN r USING (symbol) JOIN d USING (symbol) JOIN v USING (symbol)
"""


def trade_funding_costs_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """PnL of each trade after the funding that fell due while it was open."""
    return funding.trade_funding_costs(read_table(spark, base_dir, "trades"), read_table(spark, base_dir, "candles"))


TRADE_FUNDING_COSTS_SQL = f"""
WITH {CLEAN_BARS_CTE},
due AS (
  SELECT trade_id, symbol, side, qty, unnest(generate_series(
           time_bucket(INTERVAL 8 HOUR, entry_ts, TIMESTAMPTZ '2000-01-01 00:00:00+00'), exit_ts, INTERVAL 8 HOUR)) AS t, entry_ts, exit_ts
  FROM trades WHERE exit_ts > entry_ts
),
c AS (
  SELECT trade_id, count(*) AS n_due, count(funding_rate) AS n_priced,
         coalesce(sum(CASE lower(trim(side)) WHEN 'long' THEN 1 WHEN 'short' THEN -1 END * qty * open * funding_rate), 0) AS cost
  FROM due LEFT JOIN bars ON bars.symbol = due.symbol AND bars.ts = due.t
  WHERE t >= entry_ts AND t < exit_ts GROUP BY trade_id
)
SELECT trade_id, coalesce(n_due, 0) AS n_due, coalesce(n_priced, 0) AS n_priced, coalesce(cost, 0) AS funding_cost, pnl - coalesce(cost, 0) AS pnl_net
FROM trades LEFT JOIN c USING (trade_id)
"""


def walk_forward_threshold_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly thresholds on the up-state probability, which stands in for a model's score."""
    return walk_forward.walk_forward_threshold(read_table(spark, base_dir, "trades"), "markov_prob_up_4h")


WALK_FORWARD_THRESHOLD_SQL = """
WITH t AS (
  SELECT markov_prob_up_4h AS s, pnl_R AS r, exit_ts, date_trunc('month', entry_ts) AS m
  FROM trades WHERE markov_prob_up_4h IS NOT NULL AND pnl_R IS NOT NULL AND entry_ts < exit_ts
),
months AS (SELECT m, count(*) AS n_month, avg(r) AS month_mean_R FROM t GROUP BY m),
train AS (SELECT months.m, count(t.r) AS n_train FROM months LEFT JOIN t ON t.exit_ts < months.m GROUP BY months.m),
c AS (
  SELECT months.m, k / 50 AS threshold, avg(t.r) AS mean FROM months, range(51) ks(k), t
  WHERE t.exit_ts < months.m AND t.s >= k / 50 GROUP BY ALL HAVING count(*) >= 200
),
best AS (
  SELECT m, min(threshold) AS threshold, arg_min(mean, threshold) AS train_mean_R
  FROM (SELECT *, max(mean) OVER (PARTITION BY m) AS top FROM c) WHERE mean >= top - 1e-9 GROUP BY m
),
taken AS (SELECT m, count(*) AS n, avg(r) AS mean_R, sum(r) AS total_R FROM t JOIN best USING (m) WHERE s >= threshold GROUP BY m)
SELECT strftime(m, '%Y-%m') AS month, n_train, threshold, train_mean_R, n_month, month_mean_R,
       CASE WHEN threshold IS NOT NULL THEN coalesce(n, 0) END AS n_taken, mean_R,
       CASE WHEN threshold IS NOT NULL THEN coalesce(total_R, 0) END AS total_R
FROM months JOIN train USING (m) LEFT JOIN best USING (m) LEFT JOIN taken USING (m)
"""


def run_outputs(candles: DataFrame, until) -> dict[str, DataFrame]:
    """Signals known by ``until`` and relative strength of the days over by then, keyed by ``symbol, ts``."""
    bars = clean_bars(candles, ["high", "low", "close", "volume"])
    found = signals.boom_stall_signals(bars.drop("volume")).select("symbol", "ts", "entry", "atr", "don_break_level")
    ranks = features.relative_strength(bars.select("symbol", "ts", "close", "volume")).select(
        "symbol", F.to_timestamp("day").alias("ts"), "rs_pct", "usd_vol_med_24h")
    return {"signals": found.where(F.col("ts") <= F.lit(until)), "rs": ranks.where(F.col("ts") + F.expr("INTERVAL 1 DAY") <= F.lit(until))}


def store_run(candles: DataFrame, until, root: str) -> None:
    """Write the outputs of one run below ``root``, to compare a later run with."""
    for name, rows in run_outputs(candles, until).items():
        rows.write.parquet(os.path.join(root, name))


def changed_values(old: DataFrame, new: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Every value that differs between two tables keyed by ``symbol, ts``; rows on one side only list all their values."""
    names = [c for c in old.columns if c not in ("symbol", "ts")]
    sides = [t.select("symbol", "ts", F.struct(*names).alias(side)) for t, side in ((old, "old"), (new, "new"))]
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("baseline"), F.col(f"new.{c}").alias("current"))
                                 for c in names))).alias("v")
    status = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed").alias("status")
    both = sides[0].join(sides[1], ["symbol", "ts"], "full").select("symbol", "ts", status, values).select("symbol", "ts", "status", "v.*")
    near = F.abs(F.col("baseline") - F.col("current")) <= rel * F.greatest(F.abs("baseline"), F.abs("current"))
    same = F.col("baseline").eqNullSafe(F.col("current")) | F.coalesce(near, F.lit(False))
    return both.where((F.col("status") != "changed") | ~same)


def compare_runs(candles: DataFrame, root: str, as_of=None, baseline: str | None = None) -> DataFrame:
    """What differs between a stored run and one over all candles.

    ``baseline`` is the folder of the stored run.  Without it, the run that was
    possible at ``as_of`` is stored first, from what had landed by then.
    ``as_of`` is the midnight before the middle of the lake unless given.  Row
    counts and fingerprints of both runs are stored below ``root`` as ``report``.
    """
    spark = candles.sparkSession
    if as_of is None:
        middle = F.timestamp_micros(F.expr("(unix_micros(min(ts)) + unix_micros(max(ts))) div 2"))
        as_of = candles.agg(F.date_trunc("day", middle)).first()[0]
    if baseline is None:
        baseline = os.path.join(root, "baseline")
        store_run(candles.where(F.col("ingested_at") <= F.lit(as_of)), as_of, baseline)
    today = os.path.join(root, "current")
    store_run(candles, as_of, today)
    found, report = [], []
    for name in ("signals", "rs"):
        old, new = (spark.read.parquet(os.path.join(run, name)) for run in (baseline, today))
        found.append(changed_values(old, new).select(F.lit(name).alias("table_name"), "symbol", "ts", "column_name", "status", "baseline", "current"))
        report += [tables.fingerprint(rows).select(F.lit(name).alias("table_name"), F.lit(run).alias("run"), "n_rows", "fp")
                   for run, rows in (("baseline", old), ("current", new))]
    for more in report[1:]:
        report[0] = report[0].unionByName(more)
    report[0].write.parquet(os.path.join(root, "report"))
    return found[0].unionByName(found[1])


def baseline_diff_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which signals and ranks of the lake's first half have changed through bars that landed later."""
    return compare_runs(read_table(spark, base_dir, "candles"), scratch_path(spark, "baseline-diff"))
