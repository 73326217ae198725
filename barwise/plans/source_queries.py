"""Ingest and storage jobs: CSV exports, exchange pages, the watchlist, the
lake, signal and trade stores, fingerprints.  ``*_SQL`` constants state the
same results in SQL over the raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.plans.bar_queries import CLEAN_BARS_CTE
from barwise.session import read_table, scratch_path
from barwise.sources import landing, tables
from barwise.sources.lake import BAR_COLUMNS, bar_lake_scan, clean_bars, load_clean_bars, merge_into_lake

SQL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

CSV_PARSED_CTE = f"""
p AS (
  SELECT file_name, upper(regexp_replace(split_part(file_name, '/', -1), '(?i)\\.csv$', '')) AS symbol,
         CASE WHEN regexp_matches(trim(open_time), '^[0-9]+$') THEN
              make_timestamp(CAST(CASE WHEN CAST(trim(open_time) AS HUGEINT) >= 100000000000000000 THEN CAST(trim(open_time) AS HUGEINT) // 1000
                                       WHEN CAST(trim(open_time) AS HUGEINT) >= 100000000000000 THEN CAST(trim(open_time) AS HUGEINT)
                                       WHEN CAST(trim(open_time) AS HUGEINT) >= 100000000000 THEN CAST(trim(open_time) AS HUGEINT) * 1000
                                       ELSE CAST(trim(open_time) AS HUGEINT) * 1000000 END AS BIGINT))
              WHEN regexp_matches(trim(open_time), '^\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}$') THEN try_strptime(trim(open_time), '%d/%m/%Y %H:%M')
              WHEN regexp_matches(trim(open_time), '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') THEN try_strptime(trim(open_time), '%Y-%m-%d %H:%M:%S')
         END AS ts,
         {", ".join(f"CASE WHEN regexp_matches(trim({c}), '{SQL_NUMBER}') THEN TRY_CAST(trim({c}) AS DOUBLE) END AS {c}"
                    for c in ["open", "high", "low", "close", "volume", "turnover", "open_interest", "funding_rate"])},
         turnover IS NOT NULL AS ht, open_interest IS NOT NULL AS hoi, funding_rate IS NOT NULL AS hf
  FROM csv_drops
),
fs AS (
  SELECT file_name, any_value(symbol) AS symbol, count(*) AS n_rows,
         CASE WHEN NOT bool_or(ht) THEN 'missing_column' WHEN count_if(ts IS NULL) > 0 THEN 'bad_timestamp'
              WHEN count_if(close IS NULL OR close <= 0) > 0 THEN 'non_positive_close' END AS reason,
         bool_or(hoi) AS has_open_interest, bool_or(hf) AS has_funding
  FROM p GROUP BY file_name
)"""


def csv_file_status_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.csv_file_status(read_table(spark, base_dir, "csv_drops"))


CSV_FILE_STATUS_SQL = f"""
WITH {CSV_PARSED_CTE}
SELECT file_name, symbol, CASE WHEN reason IS NULL THEN 'converted' ELSE 'rejected' END AS status, reason, n_rows,
       has_open_interest, has_funding
FROM fs
"""


def csv_bar_ingest_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest into a fresh store (bars partitioned by symbol, file log with
    rejects); a rerun over the same drops is a no-op."""
    drops = read_table(spark, base_dir, "csv_drops")
    out = scratch_path(spark, "csv-ingest")
    landing.ingest_csv_drops(spark, drops, out)
    bars = landing.ingest_csv_drops(spark, drops, out)
    return bars.select("symbol", "ts", *BAR_COLUMNS)


CSV_BAR_INGEST_SQL = f"""
WITH {CSV_PARSED_CTE}
SELECT p.symbol, p.ts, p.open, p.high, p.low, p.close, p.volume, p.turnover,
       CASE WHEN fs.has_open_interest THEN p.open_interest END AS open_interest,
       CASE WHEN fs.has_funding THEN p.funding_rate END AS funding_rate
FROM p JOIN fs USING (file_name) WHERE fs.reason IS NULL
"""


def kline_payload_bars_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.kline_payload_bars(read_table(spark, base_dir, "api_pages"))


KLINE_CTE = f"""
k AS (
  SELECT page_id, symbol, fetched_at, unnest(CAST(json_extract(payload, '$.result.list') AS VARCHAR[][])) AS e
  FROM api_pages
  WHERE endpoint = '/v5/market/kline' AND http_status = 200 AND payload IS NOT NULL
    AND TRY_CAST(json_extract_string(payload, '$.retCode') AS INT) = 0
),
kb AS (
  SELECT page_id, symbol, fetched_at,
         CASE WHEN regexp_matches(trim(e[1]), '^[0-9]+$') THEN make_timestamp(CAST(trim(e[1]) AS BIGINT) * 1000) END AS ts,
         {", ".join(f"CASE WHEN regexp_matches(trim(e[{i + 2}]), '{SQL_NUMBER}') THEN TRY_CAST(trim(e[{i + 2}]) AS DOUBLE) END AS {c}"
                    for i, c in enumerate(["open", "high", "low", "close", "volume", "turnover"]))}
  FROM k
),
kline AS (
  SELECT symbol, ts, open, high, low, close, volume, turnover, fetched_at FROM kb
  WHERE ts IS NOT NULL AND ts + INTERVAL 5 MINUTE <= fetched_at
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, page_id DESC) = 1
)"""

KLINE_PAYLOAD_BARS_SQL = f"WITH {KLINE_CTE} SELECT * FROM kline"


def oi_funding_payloads_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.oi_funding_payloads(read_table(spark, base_dir, "api_pages"))


OI_FUNDING_PAYLOADS_SQL = f"""
WITH ok AS (
  SELECT * FROM api_pages WHERE http_status = 200 AND payload IS NOT NULL
    AND TRY_CAST(json_extract_string(payload, '$.retCode') AS INT) = 0
),
e AS (
  SELECT page_id, symbol, fetched_at, 'open_interest' AS kind,
         unnest(json_extract(payload, '$.result.list[*]')) AS j FROM ok WHERE endpoint = '/v5/market/open-interest'
  UNION ALL
  SELECT page_id, symbol, fetched_at, 'funding_rate', unnest(json_extract(payload, '$.result.list[*]'))
  FROM ok WHERE endpoint = '/v5/market/funding/history'
),
v AS (
  SELECT page_id, symbol, fetched_at, kind,
         json_extract_string(j, CASE WHEN kind = 'open_interest' THEN '$.timestamp' ELSE '$.fundingRateTimestamp' END) AS t,
         json_extract_string(j, CASE WHEN kind = 'open_interest' THEN '$.openInterest' ELSE '$.fundingRate' END) AS x
  FROM e
),
r AS (
  SELECT page_id, symbol, fetched_at, kind,
         CASE WHEN regexp_matches(trim(t), '^[0-9]+$') THEN make_timestamp(CAST(trim(t) AS BIGINT) * 1000) END AS ts,
         CASE WHEN regexp_matches(trim(x), '{SQL_NUMBER}') THEN TRY_CAST(trim(x) AS DOUBLE) END AS value
  FROM v
)
SELECT symbol, kind, ts, value FROM r WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, kind, ts ORDER BY fetched_at DESC, page_id DESC) = 1
"""


def payload_bar_assembly_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assemble bars from the pages and write them per symbol; return the stored bars."""
    bars = landing.payload_bar_assembly(read_table(spark, base_dir, "api_pages"))
    path = scratch_path(spark, "payload-bars")
    bars.write.mode("overwrite").partitionBy("symbol").parquet(path)
    return spark.read.parquet(path).select("symbol", "ts", *BAR_COLUMNS)


PAYLOAD_BAR_ASSEMBLY_SQL = f"""
WITH {KLINE_CTE},
s AS ({OI_FUNDING_PAYLOADS_SQL}),
oi AS (SELECT symbol, ts, value AS open_interest FROM s WHERE kind = 'open_interest'),
fu AS (SELECT symbol, ts AS fts, value AS funding_rate FROM s WHERE kind = 'funding_rate')
SELECT k.symbol, k.ts, k.open, k.high, k.low, k.close, k.volume, k.turnover, oi.open_interest, f.funding_rate
FROM kline k LEFT JOIN oi USING (symbol, ts)
ASOF LEFT JOIN fu f ON f.symbol = k.symbol AND f.fts <= k.ts
"""


def bar_append_merge_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge downloaded bars into a copy of the lake in place, twice (the
    second run adds nothing), and return the merged table with its origins."""
    lake = load_clean_bars(spark, base_dir)
    new = landing.payload_bar_assembly(read_table(spark, base_dir, "api_pages"))
    lake_dir = scratch_path(spark, "lake")
    lake.write.mode("overwrite").partitionBy("symbol").parquet(lake_dir)
    merge_into_lake(spark, lake_dir, new)
    return merge_into_lake(spark, lake_dir, new).select("symbol", "ts", *BAR_COLUMNS, "origin")


def bar_lake_scan_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return bar_lake_scan(read_table(spark, base_dir, "candles"))


BAR_LAKE_SCAN_SQL = """
WITH a AS (SELECT max(ingested_at) AS as_of FROM candles),
b AS (
  SELECT symbol, ts, open, high, low, close, volume, turnover, open_interest, funding_rate
  FROM candles, a WHERE ingested_at <= a.as_of
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ingested_at DESC) = 1
),
l AS (SELECT b.*, max(ts) OVER (PARTITION BY symbol) AS last_ts FROM b)
SELECT symbol, ts, open, high, low, close, volume, turnover, open_interest, funding_rate
FROM l, a WHERE NOT (ts = last_ts AND ts + INTERVAL 5 MINUTE > a.as_of)
"""


def universe_resolution_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.universe_resolution(read_table(spark, base_dir, "watchlist"), read_table(spark, base_dir, "candles"))


UNIVERSE_RESOLUTION_SQL = """
WITH l AS (
  SELECT upper(regexp_replace(regexp_replace(line, '#.*$', ''), '^\\s+|\\s+$', '', 'g')) AS symbol, line_no FROM watchlist
),
s AS (SELECT symbol, min(line_no) AS first_line FROM l WHERE symbol <> '' GROUP BY symbol)
SELECT s.symbol, s.first_line, c.symbol IS NOT NULL AS has_bars,
       CASE WHEN c.symbol IS NOT NULL THEN 'keep' ELSE 'skip' END AS action
FROM s LEFT JOIN (SELECT DISTINCT symbol FROM candles) c USING (symbol)
"""


def lake_slice_manifest_query(spark: SparkSession, base_dir: str) -> DataFrame:
    from barwise.sources.lake import lake_slice_manifest_query as run

    return run(spark, base_dir)


LAKE_SLICE_MANIFEST_SQL = f"""
WITH {CLEAN_BARS_CTE},
s AS (SELECT date_trunc('day', min(ts) AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS lo FROM bars),
p AS (SELECT b.* FROM bars b, s WHERE b.ts >= s.lo AND b.ts < s.lo + INTERVAL 2 DAY)
SELECT symbol, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, count_if(close IS NULL) AS n_null_close
FROM p GROUP BY symbol
"""


def signal_store_roundtrip_query(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Store all signals and read back those from ``start`` to ``end`` (UTC dates, both included)."""
    sig = read_table(spark, base_dir, "signals")
    path = scratch_path(spark, "signal-store")
    tables.write_signals(sig, path)
    return tables.read_signals(spark, path, start, end)


SIGNAL_STORE_ROUNDTRIP_SQL = """
SELECT ts, symbol, variant_id, side, pullback_type, entry_rule, entry, atr, atr_1h, don_break_level, rs_pct,
       funding_z, rsi_1h, adx_1h, vol_mult, oi_z_7d FROM signals
"""


def trade_table_io_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild missing PnL, write gzip CSV and Parquet, read the CSV back."""
    t = tables.rebuild_pnl(read_table(spark, base_dir, "trades"))
    paths = tables.write_trades(t, scratch_path(spark, "trade-io"))
    back = tables.read_trades(spark, paths["csv_gz"], t.schema, "csv")
    return back.select("trade_id", "pnl", "pnl_R", "pnl_rebuilt", "pnl_R_rebuilt")


TRADE_TABLE_IO_SQL = """
WITH t AS (
  SELECT trade_id, pnl AS p0, pnl_R AS r0,
         coalesce(pnl, CASE lower(trim(side)) WHEN 'long' THEN 1.0 WHEN 'short' THEN -1.0 END * (exit - entry) * qty - fees) AS pnl,
         abs(entry - sl) * qty AS d
  FROM trades
)
SELECT trade_id, pnl, coalesce(r0, CASE WHEN d <> 0 THEN pnl / d END) AS pnl_R, p0 IS NULL AS pnl_rebuilt,
       r0 IS NULL AS pnl_R_rebuilt
FROM t
"""


def table_fingerprint_query(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = [tables.fingerprint(read_table(spark, base_dir, n)).select(F.lit(n).alias("table_name"), "n_rows", "fp")
             for n in ("candles", "signals", "trades")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lake_payload_reconcile_query(spark: SparkSession, base_dir: str, rel: float = 1e-9) -> DataFrame:
    cols = ["open", "high", "low", "close", "volume"]
    lake = load_clean_bars(spark, base_dir, cols)
    pay = landing.kline_payload_bars(read_table(spark, base_dir, "api_pages")).select("symbol", "ts", *cols)
    j = lake.alias("a").join(pay.alias("b"), ["symbol", "ts"])

    def same(c: str) -> F.Column:
        a, b = F.col(f"a.{c}"), F.col(f"b.{c}")
        close = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
        return (a.isNull() & b.isNull()) | F.coalesce(close, F.lit(False))

    equal = same(cols[0])
    for c in cols[1:]:
        equal = equal & same(c)
    diff = j.where(~equal)
    return diff.select(F.lit("lake").alias("side"), "symbol", "ts", *[F.col(f"a.{c}").alias(c) for c in cols]).unionByName(
        diff.select(F.lit("payload").alias("side"), "symbol", "ts", *[F.col(f"b.{c}").alias(c) for c in cols]))
