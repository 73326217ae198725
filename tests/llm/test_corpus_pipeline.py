import os

import corpus_pipeline
import pytest
from text_rows import documents


def test_stages_take_effect_in_turn(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    docs = spark.read.parquet(os.path.join(root, "sf0.001", "documents.parquet"))
    text = " ".join(r.text for r in docs.where("lang = 'en' and length(text) > 500").orderBy("doc_id").limit(3).collect())
    # Made up for the test: a text, its copy in capitals, one with another last word, one without letters, one with an address.
    more = [(-1, text, "en", "s", 0), (-2, text.upper(), "en", "s", 0), (-3, f"{text} end", "en", "s", 0), (-4, "123 456", "en", "s", 0), (-5, "the one that is with ann@example.com", None, "s", 0)]
    docs = docs.unionByName(spark.createDataFrame(more, docs.schema))
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        new = stage(spark, docs, root)
        assert new.columns == docs.columns
        new = new.checkpoint()
        left.append({r.doc_id for r in new.select("doc_id").collect()})
        docs = new
    assert -4 not in left[0] and {-1, -2, -3, -5} <= left[0]
    assert {-1} == left[1] & {-1, -2} and -3 in left[1]
    assert len(left[2] & {-1, -3}) == 1
    assert docs.where("doc_id = -5").head().text == "the one that is with <EMAIL>"
    assert corpus_pipeline.STAGES[-1][1](spark, docs, root).agg({"length": "sum"}).head()[0] > 0


def test_texts_stay_if_no_language_is_known(spark):
    texts = ["the first text", "日本語", "É", "123 456", "", None]
    docs = spark.createDataFrame([(k, t, None, "s", 0) for k, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    left = corpus_pipeline.known_language(spark, docs, "").orderBy("doc_id").collect()
    assert left == docs.where("doc_id < 3").orderBy("doc_id").collect()


def test_empty_documents(spark):
    docs = documents(spark).where("false").selectExpr("doc_id", "text", "name lang", "name source", "bigint(row) n_chars")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
        if "text" not in docs.columns:
            break
