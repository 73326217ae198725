"""Health of the bar lake: coverage, holes, revisions and broken bars of each symbol."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRICES = ["open", "high", "low", "close"]
GRID_MINUTES = 5


def bar_copies(candles: DataFrame) -> DataFrame:
    """Clean bars with how often each was landed (``n_rows``), its different rows (``n_distinct``) and whether copies differ (``revised``)."""
    rows = candles.groupBy(*candles.columns).agg(F.count(F.lit(1)).alias("_n"))
    latest = [F.max_by(c, "ingested_at").alias(c) for c in [*PRICES, "volume", "open_interest", "funding_rate"]]
    spread = [(f"_{side}_{c}", getattr(F, side)(c)) for c in [*PRICES, "volume"] for side in ("min", "max")]
    bars = rows.groupBy("symbol", "ts").agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"), *latest,
                                            *(value.alias(name) for name, value in spread))
    revised = F.lit(False)
    for c in [*PRICES, "volume"]:
        revised = revised | (F.col(f"_min_{c}") != F.col(f"_max_{c}"))
    return bars.withColumn("revised", revised).drop(*(name for name, _ in spread))


def find_holes(bars: DataFrame) -> DataFrame:
    """Neighbouring bars of a symbol that lie over 5 minutes apart: ``symbol, after, before, minutes``.

    Bars are compared within months, and months by their first and last bar,
    so no task needs all bars of a symbol.
    """
    month = F.trunc("ts", "month").alias("month")
    within = Window.partitionBy("symbol", "month").orderBy("ts")
    inside = bars.select("symbol", "ts", month).select("symbol", F.lag("ts").over(within).alias("after"), F.col("ts").alias("before"))
    ends = bars.groupBy("symbol", month).agg(F.min("ts").alias("before"), F.max("ts").alias("last"))
    between = ends.select("symbol", F.lag("last").over(Window.partitionBy("symbol").orderBy("month")).alias("after"), "before")
    minutes = (F.unix_micros("before") - F.unix_micros("after")) / 60e6 - GRID_MINUTES
    return inside.unionByName(between).withColumn("minutes", minutes).where("minutes > 0")


def find_broken(bars: DataFrame) -> DataFrame:
    """Bars that cannot be right, with their ``fault``; several are joined by commas."""
    faults = {
        "price_not_positive": F.least(*PRICES) <= 0,
        "negative_volume": F.col("volume") < 0,
        "high_too_low": F.col("high") < F.greatest(*PRICES),
        "low_too_high": F.col("low") > F.least(*PRICES),
    }
    fault = F.concat_ws(",", *(F.when(is_so, name) for name, is_so in faults.items()))
    return bars.select("symbol", "ts", *PRICES, "volume", fault.alias("fault")).where("fault != ''")


def lake_health(candles: DataFrame, root: str) -> DataFrame:
    """One row per symbol.  Bars, holes and broken bars are stored below ``root`` as ``bars``, ``holes`` and ``quarantine``."""
    spark = candles.sparkSession

    def stored(name: str, rows: DataFrame) -> DataFrame:
        path = os.path.join(root, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    bars = stored("bars", bar_copies(candles))
    holes = stored("holes", find_holes(bars)).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_holes"), F.sum("minutes").alias("missing_minutes"), F.max("minutes").alias("longest_hole_minutes"))
    broken = stored("quarantine", find_broken(bars)).groupBy("symbol").agg(F.count(F.lit(1)).alias("n_broken"))
    settles = F.unix_micros("ts") % (8 * 3600 * 1_000_000) == 0
    health = bars.groupBy("symbol").agg(
        F.sum("n_rows").alias("n_rows"), F.sum(F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"), F.count(F.lit(1)).alias("n_bars"),
        F.count_if("revised").alias("n_revised"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.avg(F.col("open_interest").isNotNull().cast("double")).alias("oi_coverage"),
        F.avg(F.when(settles, F.col("funding_rate").isNotNull().cast("double"))).alias("funding_coverage"))
    newest = bars.agg(F.max("ts").alias("newest"))
    none = {"n_holes": 0, "missing_minutes": 0.0, "longest_hole_minutes": 0.0, "n_broken": 0}
    return health.join(holes, "symbol", "left").join(broken, "symbol", "left").na.fill(none).crossJoin(F.broadcast(newest)).select(
        "symbol", "n_rows", "n_repeated", "n_bars", "n_revised", "first_ts", "last_ts", "n_holes", "missing_minutes", "longest_hole_minutes",
        "n_broken", "oi_coverage", "funding_coverage",
        ((F.unix_micros("newest") - F.unix_micros("last_ts")) / 3600e6).alias("hours_stale"))
