import os

import numpy as np
import pytest
from text_rows import documents

from barwise.llm import language_id as lid


def test_phrases_match_a_search_in_the_sample():
    rng = np.random.default_rng(2)
    sample = rng.integers(3, 7, 300).astype(np.uint8)
    table = lid.suffix_automaton(sample, 9)
    data = sample.tobytes()
    for n in (1, 5, 100, 250):
        seq = rng.integers(3, 8, n).astype(np.uint8)  # 7 is not in the sample
        phrases, at = 0, 0
        while at < n:
            first = at + (seq[at] == 7)  # an unknown character leads the phrase after it
            end = at + 1
            while end < n and seq[first:end + 1].tobytes() in data:
                end += 1
            phrases, at = phrases + 1, end
        assert lid.count_phrases(table, seq[:, None]).tolist() == [phrases]


def test_held_out_accuracy(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    docs = spark.read.parquet(os.path.join(root, "sf0.01", "documents.parquet"))
    found = lid.predict_languages(docs).where("held_out").join(docs, "doc_id").where("lang is not null and lang_pred != 'und'")
    right, n = found.selectExpr("sum(int(lang = lang_pred))", "count(*)").head()
    assert n > 100 and right / n > 0.98


def test_odd_texts_and_labels(spark):
    # Invented sentences; the label "x" marks rows that nothing may be learned from.
    rows = [("en", "the cat and the dog went to the house with the others"), ("de", "der Hund und die Katze gingen nach dem Haus mit den anderen")]
    train = spark.createDataFrame(rows * 3 + [("en", None), (None, "the")], "lang string, text string").selectExpr("monotonically_increasing_id() doc_id", "*")
    texts = ["the dog and the cat", "DIE KATZE UND DER HUND", None, "", "123 !?", "\U0001f600", "日本語", "der die das " * 50_000]
    docs = documents(spark, list(enumerate(texts))).withColumnRenamed("name", "score")
    found = {r.doc_id: (r.lang_pred, r.score) for r in lid.identify_languages(docs, train, ["doc_id", "score"]).collect()}
    assert [found[k][0] for k in (0, 1, 7)] == ["en", "de", "de"]
    assert all(found[k] == ("und", 0.0) for k in (2, 3, 4, 5)) and found[6][0] in ("en", "de")
    assert all(0 <= s <= 1 for _, s in found.values())
    none = lid.identify_languages(docs, train.where("false"), ["doc_id"]).collect()
    assert {r.lang_pred for r in none} == {"und"} and lid.identify_languages(docs.where("false"), train, ["doc_id"]).count() == 0


def test_languages_of_many_letters(spark):
    # Two made-up languages whose letters come after 400 others and differ in nothing but the letters.
    rng = np.random.default_rng(5)
    word = lambda first: "".join(chr(first + k) for k in rng.integers(0, 300, 4))
    text = lambda first, n: " ".join(word(first) for _ in range(n))
    many = " ".join(chr(0x4E00 + k) for k in range(400))
    rows = [(k, lang, text(first, 150)) for k, (lang, first) in enumerate([("x", 0xB000), ("y", 0xC000)] * 20)] + [(99, "many", many)]
    train = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    docs = spark.createDataFrame([(k, text((0xB000, 0xC000)[k % 2], 40)) for k in range(20)], "doc_id bigint, text string")
    assert all(r.lang_pred == "xy"[r.doc_id % 2] for r in lid.identify_languages(docs, train, ["doc_id"]).collect())


def test_every_letter_has_classes_of_its_own():
    for n in (10, 253, 254, 20_000):
        spelled = {tuple(lid._spell(k, n)) for k in range(n)}
        assert len(spelled) == n and all(lid.FIRST <= c < 256 for s in spelled for c in s)
        assert not any(s[:k] in spelled for s in spelled for k in range(1, len(s)))  # no letter begins another
