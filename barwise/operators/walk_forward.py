"""Score thresholds chosen month by month from trades that had closed before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def walk_forward_threshold(trades: DataFrame, score: str, steps: int = 50, min_trades: int = 200) -> DataFrame:
    """For each month of entry, the threshold with the best mean R among trades closed before it, and how it did.

    Trades are counted once by month and by the highest of the ``steps`` + 1
    thresholds they reach.  Everything after that works on these counts, which
    grow with the months and not with the trades.
    """
    s = F.col(score)
    k = F.floor(s * steps)
    k = F.when(s >= (k + 1) / steps, k + 1).when(s < k / steps, k - 1).otherwise(k)  # the product may be rounded across a threshold
    rows = trades.where(s.isNotNull() & F.col("pnl_R").isNotNull() & (F.col("entry_ts") < F.col("exit_ts"))).select(
        F.date_format("entry_ts", "yyyy-MM").alias("month"), F.date_format("exit_ts", "yyyy-MM").alias("closed"),
        F.greatest(F.least(k, F.lit(steps)), F.lit(-1)).cast("int").alias("k"), "pnl_R")
    counts = rows.groupBy("month", "closed", "k").agg(F.count(F.lit(1)).alias("n"), F.sum("pnl_R").alias("r"))

    entered = counts.groupBy("month", "k").agg(F.sum("n").alias("n"), F.sum("r").alias("r"))
    months = entered.groupBy("month").agg(F.sum("n").alias("n_month"), (F.sum("r") / F.sum("n")).alias("month_mean_R"))
    closed = counts.groupBy("closed", "k").agg(F.sum("n").alias("n"), F.sum("r").alias("r"))
    before = months.select("month").join(F.broadcast(closed), F.col("closed") < F.col("month")).groupBy("month", "k").agg(
        F.sum("n").alias("n"), F.sum("r").alias("r"))
    n_train = before.groupBy("month").agg(F.sum("n").alias("n_train"))

    grid = months.select("month", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("k"))
    down = Window.partitionBy("month").orderBy(F.desc("k"))
    reached = grid.join(before, ["month", "k"], "left").select("month", "k", F.sum("n").over(down).alias("n"), F.sum("r").over(down).alias("r"))
    candidates = reached.where(F.col("n") >= min_trades).select("month", "k", (F.col("r") / F.col("n")).alias("mean"))
    candidates = candidates.withColumn("top", F.max("mean").over(Window.partitionBy("month")))
    chosen = candidates.where(F.col("mean") >= F.col("top") - 1e-9).groupBy("month").agg(
        F.min("k").alias("best"), F.min_by("mean", "k").alias("train_mean_R"))
    taken = chosen.join(entered, "month").where(F.col("k") >= F.col("best")).groupBy("month").agg(
        F.sum("n").alias("n_taken"), F.sum("r").alias("total_R"))

    def if_chosen(value: F.Column) -> F.Column:
        return F.when(F.col("best").isNotNull(), value)

    joined = months.join(n_train, "month", "left").join(chosen, "month", "left").join(taken, "month", "left")
    return joined.select(
        "month", F.coalesce("n_train", F.lit(0)).alias("n_train"), (F.col("best") / steps).alias("threshold"), "train_mean_R", "n_month",
        "month_mean_R", if_chosen(F.coalesce("n_taken", F.lit(0))).alias("n_taken"), (F.col("total_R") / F.col("n_taken")).alias("mean_R"),
        if_chosen(F.coalesce("total_R", F.lit(0.0))).alias("total_R"))
