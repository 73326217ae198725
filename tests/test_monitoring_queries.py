import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barwise.operators.funding import trade_funding_costs
from barwise.operators.walk_forward import walk_forward_threshold
from barwise.plans import monitoring_queries as q
from barwise.session import read_table, scratch_path

from oracle import assert_same, data_root, duck

CASES = [
    ("health", q.lake_health_job, q.LAKE_HEALTH_SQL),
    ("funding", q.trade_funding_costs_query, q.TRADE_FUNDING_COSTS_SQL),
    ("walk_forward", q.walk_forward_threshold_query, q.WALK_FORWARD_THRESHOLD_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, fn, sql):
    assert_same(fn(spark, sf01), duck(sf01), sql, None, rel=1e-9, abs_=1e-9)


def test_thresholds_match_sql_where_months_have_enough_trades(spark):
    base = os.path.join(data_root(), "sf0.1")
    got = q.walk_forward_threshold_query(spark, base)
    assert got.where("threshold is not null").count() > 0
    assert_same(got, duck(base), q.WALK_FORWARD_THRESHOLD_SQL, ["month"], rel=1e-9, abs_=1e-9)


def day(month: int, d: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, month, d, hour, tzinfo=dt.UTC)


def test_later_trades_change_no_earlier_threshold(spark):
    schema = "s double, pnl_R double, entry_ts timestamp, exit_ts timestamp"
    early = [(0.1 * k, 0.1 * k - 0.5, day(m, 1 + k), day(m, 2 + k)) for m in (1, 2) for k in range(10)]
    late = [(0.0, 50.0, day(2, 20), day(3, 2))] * 9
    few = walk_forward_threshold(spark.createDataFrame(early, schema), "s", min_trades=3)
    more = walk_forward_threshold(spark.createDataFrame(early + late, schema), "s", min_trades=3)
    pick = ["month", "n_train", "threshold", "train_mean_R"]
    assert few.select(*pick).orderBy("month").collect() == more.select(*pick).orderBy("month").collect()
    assert few.orderBy("month").collect()[1]["threshold"] == 0.62  # the least that keeps the trades from 0.7 on


def test_funding_is_due_from_entry_until_before_exit(spark):
    bars = spark.createDataFrame([("A", day(1, 1, h), 100.0, rate, day(1, 2)) for h, rate in ((0, 0.01), (8, 0.02), (16, None))],
                                 "symbol string, ts timestamp, open double, funding_rate double, ingested_at timestamp")
    trades = spark.createDataFrame(
        [(1, "A", " Long", 2.0, 10.0, day(1, 1), day(1, 1, 8)), (2, "A", "short", 2.0, None, day(1, 1, 1), day(1, 2)),
         (3, "A", "long", 2.0, 5.0, day(1, 1), day(1, 1)), (4, "A", "long", 2.0, 5.0, day(1, 1), None)],
        "trade_id long, symbol string, side string, qty double, pnl double, entry_ts timestamp, exit_ts timestamp")
    got = [tuple(r) for r in trade_funding_costs(trades, bars).orderBy("trade_id").collect()]
    assert got == [(1, 1, 1, 2.0, 8.0), (2, 2, 1, -4.0, None), (3, 0, 0, 0.0, 5.0), (4, 0, 0, 0.0, 5.0)]


def test_changed_values_lists_each_difference(spark):
    schema = "symbol string, ts timestamp, x double, y double"
    old = spark.createDataFrame([("A", day(1, 1), 1.0, 2.0), ("B", day(1, 1), 1.0, None), ("C", day(1, 1), 3.0, None)], schema)
    new = spark.createDataFrame([("A", day(1, 1), 1.0 + 1e-12, 2.5), ("B", day(1, 1), 1.0, None), ("D", day(1, 1), 4.0, 5.0)], schema)
    got = {(r["symbol"], r["column_name"], r["status"], r["baseline"], r["current"]) for r in q.changed_values(old, new).collect()}
    assert got == {("A", "y", "changed", 2.0, 2.5), ("C", "x", "removed", 3.0, None), ("C", "y", "removed", None, None),
                   ("D", "x", "added", None, 4.0), ("D", "y", "added", None, 5.0)}


def test_a_stored_run_equals_itself_and_shows_a_planted_change(spark, sf01):
    candles, root = read_table(spark, sf01, "candles"), scratch_path(spark, "stored-run")
    until = candles.selectExpr("max(ts)").first()[0]
    q.store_run(candles, until, root)
    assert q.compare_runs(candles, scratch_path(spark, "same"), until, root).count() == 0
    symbol = spark.read.parquet(f"{root}/signals").first()["symbol"]
    gone = candles.where(F.col("symbol") != symbol)
    found = q.compare_runs(gone, scratch_path(spark, "gone"), until, root)
    assert found.where((F.col("symbol") == symbol) & (F.col("table_name") == "signals") & (F.col("status") == "removed")).count() > 0
