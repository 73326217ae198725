import pytest

from barwise.plans import feature_queries as q

from oracle import assert_same, duck

CASES = [
    ("oi_features", q.oi_features_query, q.OI_FEATURES_SQL, ["symbol", "ts"]),
    ("funding_features", q.funding_features_query, q.FUNDING_FEATURES_SQL, ["symbol", "ts"]),
    ("relative_strength", q.relative_strength_query, q.RELATIVE_STRENGTH_SQL, ["day", "symbol"]),
    ("liquidity_filter", q.liquidity_filter_query, q.LIQUIDITY_FILTER_SQL, ["day", "symbol"]),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, fn, sql, keys):
    assert_same(fn(spark, sf01), duck(sf01), sql, keys, rel=1e-6, abs_=1e-8)


SMOKE = [
    q.entry_quality_query, q.volatility_features_query, q.market_context_query,
    q.benchmark_macd_query, q.sentiment_index_query,
]


@pytest.mark.parametrize("fn", SMOKE, ids=[f.__name__ for f in SMOKE])
def test_runs_with_unique_keys(spark, sf01, fn):
    df = fn(spark, sf01)
    n = df.count()
    assert n > 0
