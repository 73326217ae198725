"""Stores that are written in steps: restarts, dates and origins."""

import datetime as dt

from pyspark.sql import functions as F

from barwise.operators import performance, research
from barwise.session import read_table
from barwise.sources import lake, landing


def _bars(spark, rows):
    return spark.createDataFrame(rows, "symbol string, ts timestamp, close double").select(
        "symbol", "ts", *[F.col("close") if c == "close" else F.lit(None).cast("double").alias(c) for c in lake.BAR_COLUMNS])


def test_csv_ingest_after_a_stop_between_its_writes(spark, sf001, tmp_path):
    drops = read_table(spark, sf001, "csv_drops")
    whole = landing.ingest_csv_drops(spark, drops, str(tmp_path / "whole"))
    # What a stop leaves behind: bars without a record of their files.
    stopped = str(tmp_path / "stopped")
    bars = landing.csv_bars(drops).withColumn("file", F.md5("file_name")).drop("file_name")
    bars.write.partitionBy("symbol", "file").parquet(f"{stopped}/bars")
    again = landing.ingest_csv_drops(spark, drops, stopped)
    assert whole.count() == bars.count() > 0
    assert again.exceptAll(whole).count() == whole.exceptAll(again).count() == 0


def test_merge_keeps_history_and_adds_only_newer_bars(spark, tmp_path):
    day = dt.datetime(2024, 1, 1)
    path, later = str(tmp_path / "lake"), day + dt.timedelta(minutes=5)
    _bars(spark, [("1000", day, 1.0), ("B", later, 2.0)]).write.partitionBy("symbol").parquet(path)
    new = _bars(spark, [("1000", day, 9.0), ("1000", later, 3.0), ("B", day, 9.0), ("C", day, 4.0)])
    for _ in range(2):
        merged = lake.merge_into_lake(spark, path, new)
        got = {(r.symbol, r.close, r.origin) for r in merged.collect()}
        assert got == {("1000", 1.0, "lake"), ("B", 2.0, "lake"), ("1000", 3.0, "payload"), ("C", 4.0, "payload")}
        assert merged.count() == 4


def test_equal_scores_make_one_bin(spark, sf001):
    trades = read_table(spark, sf001, "trades").withColumn("markov_prob_up_4h", F.lit(0.5))
    row, = research.score_bins(trades).collect()
    assert (row.bin, row.lo, row.hi, row.n) == (0, 0.5, 0.5, trades.count())


def test_account_below_zero_has_no_growth_rate(spark):
    # A loss larger than the account, made up for the test.
    days = [(dt.date(2024, 1, 1), 2000.0, 0.0), (dt.date(2024, 1, 2), -50.0, -1.025)]
    equity = spark.createDataFrame([("v", *d) for d in days], "variant_id string, day date, equity double, drawdown double")
    row, = performance.risk_metrics(equity).collect()
    assert row.cagr is None and row.mar is None and row.total_return < -1
