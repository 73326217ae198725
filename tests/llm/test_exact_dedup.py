import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from text_rows import documents

from barwise.llm.exact_dedup import drop_copies, find_copies
from barwise.llm.simhash_dedup import drop_near_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize("block", [4, 8192])
def test_copies_match_plain_grouping(spark, block):
    docs = documents(spark)
    rows = [(r.doc_id, (r.text or "").translate(LOWER)) for r in docs.collect() if block > 4 or len(r.text or "") < 100]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t].append(i)
    want = sorted((str(i), str(max((x for x in groups[t] if x is not None), default=None)), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows)
    found = find_copies(docs if block > 4 else docs.where("text is null or length(text) < 100"), size=block).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_texts_that_differ_in_one_block_or_in_length(spark):
    base = "abcdefgh" * 8
    texts = [base[:k] + "z" + base[k + 1:] for k in range(0, 64, 5)] + [base[:k] for k in range(1, 65)] + [base, base]
    found = find_copies(documents(spark, list(enumerate(texts))), size=8).collect()
    assert sum(r.kept for r in found) == len(set(texts))


def test_drop_keeps_columns_and_one_row_of_each_text(spark):
    docs = documents(spark)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    normal = [(t or "").translate(LOWER) for t, in left.select("text").collect()]
    assert len(normal) == len(set(normal)) == len({(t or "").translate(LOWER) for t, in docs.select("text").collect()})


@pytest.mark.parametrize("drop", [drop_copies, drop_near_duplicates])
def test_rows_stay_the_same_if_the_input_is_split_anew(spark, tmp_path, drop):
    texts = [" ".join(f"w{k}x{j}" for j in range(50)) for k in range(40)]
    path = str(tmp_path / "docs")
    documents(spark, list(enumerate(texts + texts[:20]))).repartition(20, "doc_id").write.parquet(path)
    setting = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(setting, "20")
        left = drop(spark.read.parquet(path))
        spark.conf.set(setting, "1")
        assert sorted(r.text for r in left.collect()) == sorted(texts)
    finally:
        spark.conf.unset(setting)


def test_empty_table(spark):
    docs = documents(spark).where(F.lit(False))
    assert find_copies(docs).count() == drop_copies(docs).count() == 0
