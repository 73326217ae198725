import random
import re

import numpy as np
import pytest
import xxhash
from text_rows import documents

from barwise.llm import simhash_dedup as sh


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_components(fps, radius):
    """Smallest position that links reach, by comparing all pairs."""
    root = list(range(len(fps)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= radius:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(fps))]


def test_documents_match_plain_version(spark):
    rng = random.Random(6)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", " \n", "One", "one", "one two", "a\x1cb c", "a\x85b c\xa0d e f", "É é"]
    for _ in range(25):
        base = rng.choices(words, k=200)
        texts += [" ".join(base), " ".join(base).upper(), " ".join([*base[:199], "end"]), " ".join([*base[:50], "new", *base[51:]])]
    fps = [plain_fingerprint(t) for t in texts]
    found = {r.doc_id: r for r in sh.near_duplicates(documents(spark, list(enumerate(texts)))).collect()}
    assert [found[k].fingerprint for k in range(len(texts))] == [f"{x:016x}" for x in fps]
    assert [found[k].component_id for k in range(len(texts))] == plain_components(fps, 4)


@pytest.mark.parametrize("tree", [8192, 12])
def test_links_within_the_radius_are_all_found(spark, monkeypatch, tree):
    """Chains of flipped bits, with trees so small that they are cut into parts."""
    monkeypatch.setattr(sh, "TREE", tree)
    rng = random.Random(7)
    fps = {0, (1 << 64) - 1}
    for _ in range(30):
        x = rng.getrandbits(64)
        for _ in range(12):
            fps.add(x)
            for b in rng.sample(range(64), rng.randint(1, 6)):
                x ^= 1 << b
    fps = sorted(fps)
    signed = np.array(fps, dtype=np.uint64).view(np.int64).tolist()
    links = sh.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fp bigint"), 4)
    tree = dict(map(tuple, sh.components(links).collect()))
    want, groups = plain_components(fps, 4), {}
    for x, c in zip(signed, want):
        groups.setdefault(c, set()).add(tree.get(x, x))
    assert all(len(g) == 1 for g in groups.values()) and len(set.union(*groups.values())) == len(groups)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(500))
    rows = [(5, text), (3, text), (3, text), (9, text + " more"), (None, text), (7, "something else altogether"), (8, None), (1, "")]
    docs = documents(spark, rows)
    left = sh.drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 3, 7]
    assert sh.near_duplicates(docs.where("false")).count() == sh.drop_near_duplicates(docs.where("false")).count() == 0
