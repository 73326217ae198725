import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import topk_search


def plain(rows, k, every):
    """Score each query against every other row."""
    out = []
    for n, (i, v) in enumerate(rows):
        if i % every == 0:
            s = sorted((-sum(a * b for a, b in zip(v, w)), j) for m, (j, w) in enumerate(rows) if m != n)[:k]
            out += [(i, r, j, -x) for r, (x, j) in enumerate(s, 1)]
    return sorted(out)


@pytest.mark.parametrize("k", [1, 5, 400])
def test_matches_a_full_search(spark, monkeypatch, k):
    # Small blocks and tiles, so that many meet; few different values, so that scores tie.
    for name, value in (("BLOCK", 16), ("TILE", 3), ("QUERIES", 8)):
        monkeypatch.setattr(topk_search, name, value)
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-2, 3, 6).tolist()) for i in range(300)] + [(5, [1] * 6), (5, [1] * 6), (10, [0] * 6), (10, [0] * 6)]
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id bigint, vector array<bigint>, id string, rank int")
    found = topk_search.exact_top_k(df, F.col("vec_id") % 5 == 0, k)
    assert sorted(map(tuple, found.collect())) == plain(rows, k, 5)


def test_unusable_vectors_take_no_part(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [0.5, 0.25]), (50, [1.0, -1.0]), (1, [0.1, None]), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, None), (5, [-0.001, 1.0])]
    found = topk_search.nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    # 256 times each component, rounded down: 0 is (128, 64), 50 is (256, -256), 5 is (-1, 256).
    assert sorted(map(tuple, found)) == [(0, 1, 50, 16384), (0, 2, 5, 16256), (50, 1, 0, 16384), (50, 2, 5, -65792)]


def test_empty_and_single(spark):
    df = spark.createDataFrame([(50, [1.0])], "vec_id bigint, embedding array<float>")
    assert topk_search.nearest_vectors(df).count() == 0
    assert topk_search.nearest_vectors(df.where("false")).count() == 0
