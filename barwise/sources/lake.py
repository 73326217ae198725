"""The 5-minute bar lake: cleaning, point-in-time scans, slices and appends.

Each landed copy of a bar is one ``candles`` row.  The current bar for a
``(symbol, ts)`` is the copy with the latest ``ingested_at``; copies tied on
that time are identical, so any of them may be kept.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.session import read_table, scratch_path

BAR_COLUMNS = [
    "open", "high", "low", "close", "volume", "turnover", "open_interest", "funding_rate",
]


def latest_copy(df: DataFrame, keys: list[str], order_col: str, value_cols: list[str]) -> DataFrame:
    """One row per key: the values of the row with the largest ``order_col``.

    Written as an aggregate (``max_by`` of a struct) rather than a ranking
    window, so duplicates are combined map-side before the shuffle.
    """
    packed = F.struct(*[F.col(c) for c in value_cols])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, F.col(order_col)).alias("_v"))
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
    )


def clean_bars(candles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Deduplicated bars ``symbol, ts, <columns>``; the latest landed copy wins."""
    cols = columns or BAR_COLUMNS
    return latest_copy(candles, ["symbol", "ts"], "ingested_at", cols)


def bar_close_time(ts: Column | str = "ts") -> Column:
    """A bar stamped with its open time is known once it closes, 5 minutes later."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c + F.expr("INTERVAL 5 MINUTES")


def load_clean_bars(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return clean_bars(read_table(spark, base_dir, "candles"), columns)


def bar_lake_scan(
    candles: DataFrame,
    start=None,
    end=None,
    as_of=None,
) -> DataFrame:
    """Point-in-time read of the lake.

    Only copies landed by ``as_of`` count (default: the latest landing), the
    latest copy per bar wins, ``start <= ts <= end`` is kept (inclusive, a date
    meaning its midnight) and each symbol's last bar is dropped while it is
    still forming at ``as_of``.
    """
    if as_of is None:
        as_of_col = F.lit(candles.agg(F.max("ingested_at")).first()[0])
    else:
        as_of_col = F.to_timestamp(F.lit(str(as_of)))
    landed = candles.where(F.col("ingested_at") <= as_of_col)
    bars = clean_bars(landed)
    if start is not None:
        bars = bars.where(F.col("ts") >= F.to_timestamp(F.lit(str(start))))
    if end is not None:
        bars = bars.where(F.col("ts") <= F.to_timestamp(F.lit(str(end))))
    last = bars.groupBy("symbol").agg(F.max("ts").alias("_last"))
    out = bars.join(last, "symbol").where(
        ~((F.col("ts") == F.col("_last")) & (bar_close_time("ts") > as_of_col))
    )
    return out.select("symbol", "ts", *BAR_COLUMNS)


def bar_lake_scan_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return bar_lake_scan(read_table(spark, base_dir, "candles"))


def lake_slice(bars: DataFrame, start=None, end=None) -> tuple[DataFrame, DataFrame]:
    """Half-open ``[start, end)`` slice of clean bars and its per-symbol manifest.

    Defaults: ``start`` is midnight UTC of the earliest bar, ``end`` two days later.
    """
    if start is None:
        start_col = F.lit(bars.agg(F.date_trunc("day", F.min("ts"))).first()[0])
    else:
        start_col = F.to_timestamp(F.lit(str(start)))
    end_col = start_col + F.expr("INTERVAL 2 DAYS") if end is None else F.to_timestamp(F.lit(str(end)))
    piece = bars.where((F.col("ts") >= start_col) & (F.col("ts") < end_col))
    manifest = piece.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("close").isNull()).cast("bigint").alias("n_null_close"),
    )
    return piece, manifest


def write_lake_slice(bars: DataFrame, out_dir: str, start=None, end=None) -> DataFrame:
    """Write the slice partitioned by symbol and its manifest next to it."""
    piece, manifest = lake_slice(bars, start, end)
    piece.write.mode("overwrite").partitionBy("symbol").parquet(os.path.join(out_dir, "bars"))
    manifest.write.mode("overwrite").parquet(os.path.join(out_dir, "manifest"))
    return manifest


def lake_slice_manifest_query(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = load_clean_bars(spark, base_dir)
    out_dir = scratch_path(spark, "lake-slice")
    write_lake_slice(bars, out_dir)
    return spark.read.parquet(os.path.join(out_dir, "manifest"))


def append_new_bars(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Existing rows plus the new rows later than each symbol's last stored bar.

    An existing row always wins; a rerun on the output adds nothing, because
    every new row is then at or before its symbol's last stored bar.
    """
    last = existing.groupBy("symbol").agg(F.max("ts").alias("_last"))
    fresh = (
        new.join(last, "symbol", "left")
        .where(F.col("_last").isNull() | (F.col("ts") > F.col("_last")))
        .drop("_last")
    )
    cols = ["symbol", "ts", *BAR_COLUMNS]
    return existing.select(*cols, F.lit("lake").alias("origin")).unionByName(
        fresh.select(*cols, F.lit("payload").alias("origin"))
    )


def merge_into_lake(spark: SparkSession, lake_dir: str, new: DataFrame) -> DataFrame:
    """Append new bars into a symbol-partitioned lake table in place.

    Only the rows newer than each symbol's stored maximum are written, in
    ``append`` mode into their symbol partitions, so history is never
    rewritten.  They are staged first, so the lake is not read while it is
    written; a rerun or a restart after a stop finds nothing newer and adds no
    duplicates.  Added rows have the ``origin`` ``payload``, all others ``lake``.
    """
    values = ", ".join(f"{c} double" for c in BAR_COLUMNS)
    stored = spark.read.schema(f"symbol string, ts timestamp, {values}, origin string")
    added = append_new_bars(stored.parquet(lake_dir), new).where(F.col("origin") == "payload")
    staging = scratch_path(spark, "lake-append")
    added.write.mode("overwrite").parquet(staging)
    spark.read.parquet(staging).write.mode("append").partitionBy("symbol").parquet(lake_dir)
    return stored.parquet(lake_dir).withColumn("origin", F.coalesce("origin", F.lit("lake")))
