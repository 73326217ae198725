import pytest

from barwise.plans import source_queries as q

from oracle import assert_same, duck

CASES = [
    ("csv_status", q.csv_file_status_query, q.CSV_FILE_STATUS_SQL),
    ("csv_ingest", q.csv_bar_ingest_query, q.CSV_BAR_INGEST_SQL),
    ("kline", q.kline_payload_bars_query, q.KLINE_PAYLOAD_BARS_SQL),
    ("oi_funding", q.oi_funding_payloads_query, q.OI_FUNDING_PAYLOADS_SQL),
    ("assembly", q.payload_bar_assembly_query, q.PAYLOAD_BAR_ASSEMBLY_SQL),
    ("lake_scan", q.bar_lake_scan_query, q.BAR_LAKE_SCAN_SQL),
    ("universe", q.universe_resolution_query, q.UNIVERSE_RESOLUTION_SQL),
    ("slice", q.lake_slice_manifest_query, q.LAKE_SLICE_MANIFEST_SQL),
    ("signal_store", q.signal_store_roundtrip_query, q.SIGNAL_STORE_ROUNDTRIP_SQL),
    ("trade_io", q.trade_table_io_query, q.TRADE_TABLE_IO_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, fn, sql):
    assert_same(fn(spark, sf01), duck(sf01), sql, None, rel=1e-9, abs_=1e-12)


SMOKE = [q.bar_append_merge_query, q.table_fingerprint_query, q.lake_payload_reconcile_query]


@pytest.mark.parametrize("fn", SMOKE, ids=[f.__name__ for f in SMOKE])
def test_runs(spark, sf01, fn):
    assert fn(spark, sf01).count() >= 0
