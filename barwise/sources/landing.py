"""Landed raw inputs: per-symbol CSV exports, exchange API pages and the watchlist.

Everything is parsed with built-in expressions (``try_cast``, ``from_json``,
``try_to_timestamp``), so bad values become nulls inside the JVM instead of
failing a task, and a whole file or page is judged by one aggregate.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.columns import strip
from barwise.functions.timeparse import parse_open_time
from barwise.session import list_names
from barwise.sources.lake import BAR_COLUMNS, latest_copy

NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(c: Column) -> Column:
    """Trimmed decimal text as a double; anything else is null."""
    t = F.trim(c)
    return F.when(t.rlike(NUMBER), t.try_cast("double"))


def file_symbol(file_name: Column) -> Column:
    """Upper-cased file stem: after the last '/', without '.csv'."""
    stem = F.element_at(F.split(file_name, "/"), -1)
    return F.upper(F.regexp_replace(stem, r"(?i)\.csv$", ""))


def parsed_csv_rows(drops: DataFrame) -> DataFrame:
    cols = ["open", "high", "low", "close", "volume", "turnover", "open_interest", "funding_rate"]
    return drops.select(
        "file_name", "line_no", file_symbol(F.col("file_name")).alias("symbol"),
        parse_open_time(F.col("open_time")).alias("ts"),
        *[parse_number(F.col(c)).alias(c) for c in cols],
        *[F.col(c).isNotNull().alias(f"_has_{c}") for c in ["turnover", "open_interest", "funding_rate"]],
    )


def csv_file_status(drops: DataFrame) -> DataFrame:
    """Per file: converted or rejected, and the first failing check."""
    rows = parsed_csv_rows(drops)
    g = rows.groupBy("file_name").agg(
        F.first("symbol").alias("symbol"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("_has_turnover").cast("int")).alias("_ht"),
        F.max(F.col("_has_open_interest").cast("int")).alias("_hoi"),
        F.max(F.col("_has_funding_rate").cast("int")).alias("_hf"),
        F.count_if(F.col("ts").isNull()).alias("_bad_ts"),
        F.count_if(F.col("close").isNull() | (F.col("close") <= 0)).alias("_bad_close"),
    )
    reason = (F.when(F.col("_ht") == 0, "missing_column").when(F.col("_bad_ts") > 0, "bad_timestamp")
              .when(F.col("_bad_close") > 0, "non_positive_close"))
    return g.select("file_name", "symbol", F.when(reason.isNull(), "converted").otherwise("rejected").alias("status"),
                    reason.alias("reason"), F.col("n_rows").cast("long"), (F.col("_hoi") == 1).alias("has_open_interest"),
                    (F.col("_hf") == 1).alias("has_funding"))


def csv_bars(drops: DataFrame) -> DataFrame:
    """Typed bars of every accepted file, repeated lines kept."""
    status = csv_file_status(drops).where(F.col("status") == "converted").select(
        "file_name", "has_open_interest", "has_funding")
    rows = parsed_csv_rows(drops).join(status, "file_name")
    return rows.select(
        "file_name", "symbol", "ts", "open", "high", "low", "close", "volume", "turnover",
        F.when(F.col("has_open_interest"), F.col("open_interest")).alias("open_interest"),
        F.when(F.col("has_funding"), F.col("funding_rate")).alias("funding_rate"),
    )


def ingest_csv_drops(spark: SparkSession, drops: DataFrame, out_dir: str) -> DataFrame:
    """Convert landed CSV files into a symbol-partitioned bar table.

    Accepted bars go to ``out_dir/bars``, every file's status (rejects with their
    reason) to ``out_dir/files``.  Files already recorded there are skipped on a
    rerun.  Each file's bars have a folder of their own below their symbol, which
    is replaced as a whole: a restart after a stop between the two writes adds
    nothing twice.
    """
    files_dir = os.path.join(out_dir, "files")
    bars_dir = os.path.join(out_dir, "bars")
    todo = drops
    if list_names(spark, files_dir):
        done = spark.read.schema("file_name string").parquet(files_dir)
        todo = drops.join(done, "file_name", "left_anti")
    status = csv_file_status(todo)
    bars = csv_bars(todo).withColumn("file", F.md5("file_name")).drop("file_name")
    bars.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("symbol", "file").parquet(bars_dir)
    status.write.mode("append").parquet(files_dir)
    return spark.read.schema(bars.schema).parquet(bars_dir).drop("file")


# ---------------------------------------------------------------- exchange pages

def _ok_pages(pages: DataFrame, endpoint: str) -> DataFrame:
    code = F.get_json_object(F.col("payload"), "$.retCode").try_cast("int")
    return pages.where((F.col("endpoint") == endpoint) & (F.col("http_status") == 200)
                       & F.col("payload").isNotNull() & (code == 0))


def _epoch_ms(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(r"^[0-9]+$"), F.timestamp_millis(t.try_cast("long")))


def kline_payload_bars(pages: DataFrame) -> DataFrame:
    """Closed 5-minute bars from kline pages, one per ``(symbol, ts)``; the
    latest fetch wins (ties to the larger page id)."""
    ok = _ok_pages(pages, "/v5/market/kline")
    lists = F.from_json(F.col("payload"), "struct<result:struct<list:array<array<string>>>>")
    el = ok.select("page_id", "symbol", "fetched_at", F.explode(lists["result"]["list"]).alias("_e"))
    bars = el.select(
        "page_id", "symbol", "fetched_at", _epoch_ms(F.element_at("_e", 1)).alias("ts"),
        *[parse_number(F.element_at("_e", i + 2)).alias(c)
          for i, c in enumerate(["open", "high", "low", "close", "volume", "turnover"])],
    ).where(F.col("ts").isNotNull() & (F.col("ts") + F.expr("INTERVAL 5 MINUTES") <= F.col("fetched_at")))
    packed = F.struct("fetched_at", "page_id")
    best = bars.groupBy("symbol", "ts").agg(F.max_by(
        F.struct("open", "high", "low", "close", "volume", "turnover", "fetched_at"), packed).alias("_v"))
    return best.select("symbol", "ts", "_v.open", "_v.high", "_v.low", "_v.close", "_v.volume", "_v.turnover",
                       "_v.fetched_at")


def oi_funding_payloads(pages: DataFrame) -> DataFrame:
    """Open-interest and funding series from their pages, one row per ``(symbol, kind, ts)``."""
    oi = _ok_pages(pages, "/v5/market/open-interest")
    oi_l = F.from_json(F.col("payload"), "struct<result:struct<list:array<struct<openInterest:string,timestamp:string>>>>")
    oi_rows = oi.select("page_id", "symbol", "fetched_at", F.explode(oi_l["result"]["list"]).alias("_e")).select(
        "page_id", "symbol", "fetched_at", F.lit("open_interest").alias("kind"),
        _epoch_ms(F.col("_e.timestamp")).alias("ts"), parse_number(F.col("_e.openInterest")).alias("value"))
    fu = _ok_pages(pages, "/v5/market/funding/history")
    fu_l = F.from_json(F.col("payload"),
                       "struct<result:struct<list:array<struct<fundingRate:string,fundingRateTimestamp:string>>>>")
    fu_rows = fu.select("page_id", "symbol", "fetched_at", F.explode(fu_l["result"]["list"]).alias("_e")).select(
        "page_id", "symbol", "fetched_at", F.lit("funding_rate").alias("kind"),
        _epoch_ms(F.col("_e.fundingRateTimestamp")).alias("ts"), parse_number(F.col("_e.fundingRate")).alias("value"))
    rows = oi_rows.unionByName(fu_rows).where(F.col("ts").isNotNull())
    best = rows.groupBy("symbol", "kind", "ts").agg(F.max_by("value", F.struct("fetched_at", "page_id")).alias("value"))
    return best


def payload_bar_assembly(pages: DataFrame) -> DataFrame:
    """Lake-shaped bars: klines, open interest at the same time, funding carried
    forward from the latest settlement at or before the bar."""
    from barwise.operators.asof import asof_join

    k = kline_payload_bars(pages).drop("fetched_at")
    series = oi_funding_payloads(pages)
    oi = series.where(F.col("kind") == "open_interest").select("symbol", "ts", F.col("value").alias("open_interest"))
    fu = series.where(F.col("kind") == "funding_rate").select("symbol", F.col("ts").alias("_fts"),
                                                              F.col("value").alias("funding_rate"))
    j = k.join(oi, ["symbol", "ts"], "left")
    j = asof_join(j, fu, ["symbol"], "ts", "_fts", ["funding_rate"])
    return j.select("symbol", "ts", *BAR_COLUMNS)


# ---------------------------------------------------------------- watchlist

def universe_resolution(watchlist: DataFrame, candles: DataFrame, strict: bool = False) -> DataFrame:
    """Listed symbols (comments and blanks dropped, trimmed, upper-cased) and
    whether the lake holds bars for them; a semi join against distinct symbols."""
    sym = F.upper(strip(F.regexp_replace(F.col("line"), "#.*$", "")))
    listed = watchlist.select(sym.alias("symbol"), "line_no").where(F.col("symbol") != "").groupBy("symbol").agg(
        F.min("line_no").alias("first_line"))
    present = candles.select("symbol").distinct().withColumn("has_bars", F.lit(True))
    out = listed.join(present, "symbol", "left").select(
        "symbol", "first_line", F.coalesce("has_bars", F.lit(False)).alias("has_bars"))
    out = out.withColumn("action", F.when(F.col("has_bars"), "keep").otherwise("skip"))
    if strict:
        missing = out.where(F.col("action") == "skip").select("symbol").collect()
        if missing:
            raise ValueError(f"symbols without bars: {sorted(r[0] for r in missing)}")
    return out
