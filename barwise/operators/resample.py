"""Coarser bars from 5-minute bars, and carrying coarse values back to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIMEFRAMES = {"5m": 300, "15m": 900, "1h": 3600, "4h": 14400, "1d": 86400}


def tf_seconds(tf: str) -> int:
    if tf not in TIMEFRAMES:
        raise ValueError(f"unknown timeframe {tf!r}; expected one of {sorted(TIMEFRAMES)}")
    return TIMEFRAMES[tf]


def floor_tf(ts: Column, seconds: int) -> Column:
    """``ts`` floored to a multiple of ``seconds`` since 1970-01-01 UTC."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(seconds)) * F.lit(seconds))


def ceil_tf(ts: Column, seconds: int) -> Column:
    return F.timestamp_seconds(F.ceil(F.unix_seconds(ts) / F.lit(seconds)) * F.lit(seconds))


def _ohlcv_aggs(cols: list[str]) -> list:
    """Aggregates for the OHLCV columns present (so narrow projections work)."""
    aggs = []
    if "open" in cols:
        aggs.append(F.min_by("open", "ts").alias("open"))
    if "high" in cols:
        aggs.append(F.max("high").alias("high"))
    if "low" in cols:
        aggs.append(F.min("low").alias("low"))
    if "close" in cols:
        aggs.append(F.max_by("close", "ts").alias("close"))
    if "volume" in cols:
        aggs.append(F.sum("volume").alias("volume"))
    aggs.append(F.count(F.lit(1)).alias("n_bars"))
    return aggs


def resample_ohlcv(bars: DataFrame, tf: str = "1h", label: str = "bar_start") -> DataFrame:
    """Left-closed, start-labelled buckets; empty buckets do not appear.

    A hash aggregate on ``(symbol, bucket)``: partial aggregation runs before
    the shuffle, and no key is larger than one bucket of one symbol.
    """
    sec = tf_seconds(tf)
    return (
        bars.withColumn(label, floor_tf(F.col("ts"), sec))
        .groupBy("symbol", label)
        .agg(*_ohlcv_aggs(bars.columns))
    )


def resample_right_closed(bars: DataFrame, tf: str = "4h") -> DataFrame:
    """Right-closed, end-labelled buckets: ``bar_end - tf < ts <= bar_end``."""
    sec = tf_seconds(tf)
    return (
        bars.withColumn("bar_end", ceil_tf(F.col("ts"), sec))
        .groupBy("symbol", "bar_end")
        .agg(*_ohlcv_aggs(bars.columns))
    )


def daily_bars(bars: DataFrame) -> DataFrame:
    """UTC daily bars with a ``day`` date column."""
    return resample_ohlcv(bars, "1d").withColumn("day", F.to_date("bar_start")).drop("bar_start")


def carry_to_bars(
    bars: DataFrame,
    coarse: DataFrame,
    tf: str,
    value_cols: list[str],
    align: str = "closed",
    suffix: str = "",
) -> DataFrame:
    """Give each 5-minute bar a coarse bar's values.

    ``align="closed"``: the latest coarse bar of the symbol that ended by the
    time the 5-minute bar closed (no look-ahead).  ``align="label"``: the
    coarse bar whose start is the latest at or before the bar's ``ts``.

    Every 5-minute bar lies inside a coarse bucket that exists, so both forms
    are equi-joins on ``(symbol, bucket)``: ``closed`` uses the bucket's own
    values when the bar closes the bucket, else the previous coarse bar's,
    found with a ``lag`` over the coarse series (many times smaller than the
    bars) instead of a window over the bars.
    """
    sec = tf_seconds(tf)
    w = Window.partitionBy("symbol").orderBy("bar_start")
    c = coarse.select("symbol", "bar_start", *value_cols)
    if align == "closed":
        c = c.select(
            "symbol",
            "bar_start",
            *[F.col(v).alias(f"_own_{v}") for v in value_cols],
            *[F.lag(v).over(w).alias(f"_prev_{v}") for v in value_cols],
        )
    elif align != "label":
        raise ValueError("align must be 'closed' or 'label'")
    joined = bars.withColumn("_bucket", floor_tf(F.col("ts"), sec)).join(
        c.withColumnRenamed("bar_start", "_bucket"), ["symbol", "_bucket"], "left"
    )
    if align == "closed":
        closes_bucket = (F.unix_seconds(F.col("ts")) + F.lit(300)) % F.lit(sec) == 0
        for v in value_cols:
            joined = joined.withColumn(
                v + suffix, F.when(closes_bucket, F.col(f"_own_{v}")).otherwise(F.col(f"_prev_{v}"))
            ).drop(f"_own_{v}", f"_prev_{v}")
    else:
        for v in value_cols:
            if suffix:
                joined = joined.withColumnRenamed(v, v + suffix)
    return joined.drop("_bucket")
