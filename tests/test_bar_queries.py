import pytest

from barwise.plans import bar_queries as q

from oracle import assert_same, duck

CASES = [
    ("resample", q.resample_ohlcv_query, q.RESAMPLE_OHLCV_SQL, ["symbol", "bar_start"]),
    ("lag_returns", q.lag_returns_query, q.LAG_RETURNS_SQL, ["symbol", "ts"]),
    ("rolling_stats", q.rolling_stats_query, q.ROLLING_STATS_SQL, ["symbol", "ts"]),
    ("atr", q.atr_query, q.ATR_SQL, ["symbol", "ts"]),
    ("ema_lines", q.ema_lines_query, q.EMA_LINES_SQL, ["symbol", "ts"]),
    ("macd", q.macd_query, q.MACD_SQL, ["symbol", "bar_start"]),
    ("rsi", q.rsi_query, q.RSI_SQL, ["symbol", "bar_start"]),
    ("donchian", q.donchian_levels_query, q.DONCHIAN_LEVELS_SQL, ["symbol", "ts"]),
    ("tma", q.triangular_ma_query, q.TRIANGULAR_MA_SQL, ["symbol", "day"]),
    ("volume_spike", q.volume_spike_query, q.VOLUME_SPIKE_SQL, ["symbol", "ts"]),
    ("regular_grid", q.regular_grid_query, q.REGULAR_GRID_SQL, ["symbol", "ts"]),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, fn, sql, keys):
    assert_same(fn(spark, sf01), duck(sf01), sql, keys, rel=1e-6)
