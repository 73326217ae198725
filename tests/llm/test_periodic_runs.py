import hashlib
import random

import numpy as np
from text_rows import documents

from barwise.llm import periodic_runs
from barwise.llm.periodic_runs import COVER, CYCLE, CommonLength, find_runs, run_report


def plain(words, least=12):
    """(start, length, period) of all runs, by going through the text once for every period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i - start + q >= max(least, 2 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def periodic_words(rng):
    """Random words of few kinds, often with a part that repeats."""
    words = [rng.randrange(rng.choice([1, 2, 3, 60])) for _ in range(rng.choice([0, 1, 11, 12, 80, 250]))]
    if words and rng.random() < 0.6:
        a = rng.randrange(len(words))
        p = rng.randint(1, len(words) - a)
        words[a:] = [words[a + k % p] for k in range(len(words) - a)]
    return words


def test_runs_match_a_search_by_every_period():
    rng = random.Random(6)
    for _ in range(60):
        texts = [periodic_words(rng) for _ in range(rng.randint(1, 8))]
        got = find_runs([np.array(t, dtype=np.int64) for t in texts]).tolist()
        for k, text in enumerate(texts):
            assert sorted(tuple(r[1:]) for r in got if r[0] == k) == plain(text)


def test_common_length_of_any_two_positions():
    assert {(i - j) % CYCLE for i in COVER for j in COVER} == set(range(CYCLE))
    rng = np.random.default_rng(7)
    for x in (rng.integers(0, 2, 400), np.zeros(300, dtype=np.int64), np.tile(rng.integers(0, 9, 37), 9), np.zeros(1, dtype=np.int64)):
        x = np.append(x, -1)
        i, j = rng.integers(0, len(x), (2, 500))
        i, j = i[i != j], j[i != j]
        want = [next(k for k in range(len(x)) if x[a + k] != x[b + k]) for a, b in zip(i.tolist(), j.tolist())]
        assert CommonLength(x)(i, j).tolist() == want


def test_report_matches_plain_runs(spark):
    texts = [None, "", " \t\n", "one two", "ab " * 12, "AB ab " * 6, "x\xa0y " * 30, "a b c d e f " * 3 + "end", "no repeats here at all " * 1 + " ".join(map(str, range(50))),
             " ".join(map(str, range(40))) + "\n" + " ".join(map(str, range(40))), "word " * 9000, "1 2 3 " * 5 + "4 " * 20 + "1 2 3 " * 5]
    got = {r.doc_id: r for r in run_report(documents(spark, [*enumerate(texts), (3, "one two")])).collect()}
    for k, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain(words) if len(words) < 5000 else [(0, len(words), 1)]
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        gone = {w for s, n, q in runs for w in range(s + q, s + n)}
        r = got[k]
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *top)
        assert r.exponent_milli == (1000 * top[1] // top[2] if runs else None)
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in sorted(runs, key=lambda r: (r[0], r[2])))
        assert r.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in gone).encode()).hexdigest()


def test_empty_table(spark):
    assert run_report(documents(spark).where("false")).count() == 0


def test_a_repeated_word_is_not_searched_for_every_multiple_of_its_period(monkeypatch):
    asked = []

    class Counted(CommonLength):
        def __call__(self, i, j):
            asked.append(len(i))
            return super().__call__(i, j)

    monkeypatch.setattr(periodic_runs, "CommonLength", Counted)
    texts = [np.zeros(20_000, dtype=np.int64), np.arange(20_000) % 3]
    assert find_runs(texts).tolist() == [[0, 0, 20_000, 1], [1, 0, 20_000, 3]]
    assert sum(asked) < 1000
