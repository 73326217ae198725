"""The comparison of a run with a stored one finds a planted difference."""

import json

from pyspark.sql import functions as F

from barwise.plans import jobs


def test_stored_run_with_a_changed_and_a_missing_row(spark, sf001, tmp_path):
    for name, df in jobs.run_snapshot(spark, sf001).items():
        if name == "trades":
            first, second = [r.trade_id for r in df.select("trade_id").distinct().orderBy("trade_id").limit(2).collect()]
            # Planted for the test: one other fee, one trade less.
            df = df.where(F.col("trade_id") != second).withColumn("fees", F.when(F.col("trade_id") == first, 1e6).otherwise(F.col("fees")))
        df.write.parquet(str(tmp_path / name))
    rows = jobs.canary_regression_check(spark, sf001, str(tmp_path)).collect()
    assert {r.output for r in rows if r.match} == {"signals", "equity", "rs", "lock"}
    found = {(r.side, json.loads(r.row)["trade_id"]) for r in rows if not r.match}
    assert found == {("baseline", first), ("current", first), ("current", second)}
    assert all(r.side is None for r in rows if r.match)
