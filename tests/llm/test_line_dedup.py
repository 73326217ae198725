import random
from collections import defaultdict

import numpy as np
import pytest
from text_rows import documents

from barwise.llm.line_dedup import SPACE, drop_repeated_lines, line_report, repeats

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_chars, min_docs):
    """Lines kept of each (id, text), by looking up every line."""
    def key(line):
        return line.strip(SPACE).translate(LOWER)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or (-1 if i is None else i) == max(holders[key(x)])]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("parts", [1, 7, 40])
def test_lines_match_a_plain_lookup(spark, parts):
    rng = random.Random(parts)
    common = ["a line that every document has", " \tA Line that every document has\r", "\xc9tude in E flat", "\xe9tude in E flat", "short", "", "mostly here"]
    rows = [(k, "\n".join(rng.choices([*common, f"own {k} text", f"pair {k // 2} of lines"], k=rng.randint(0, 9)))) for k in range(150)]
    rows += [(3, "again\na line that every document has\nmostly here"), (4, rows[4][1]), (4, rows[4][1]), (None, common[0]), (None, None), (500, None)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        docs = documents(spark, rows).withColumnRenamed("name", "lines").withColumnRenamed("key", "kept_text")
        found = drop_repeated_lines(docs, min_chars=6, min_docs=5).orderBy("row").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(r.n_lines, r.n_dropped, r.kept_text) for r in found] == plain(rows, 6, 5)
    assert [r.text for r in found] == [t for _, t in rows]
    assert sum(r.n_dropped for r in found) > 300


def test_tables_may_be_cut_anywhere():
    rng = np.random.default_rng(2)
    rows = np.zeros((3000, 6), dtype=np.int64)
    rows[:, 0], rows[:, 2], rows[:, 4] = rng.geometric(0.01, 3000), rng.integers(0, 40, 3000), np.arange(3000)
    rows = rows[np.lexsort(rows.T[::-1])]
    whole = np.concatenate(list(repeats([rows], {}, 5)))
    for _ in range(20):
        cuts = np.unique(rng.integers(1, 3000, 60))
        assert (np.concatenate(list(repeats(np.split(rows, cuts), {}, 5))) == whole).all()


def test_odd_tables(spark):
    assert line_report(documents(spark).where("false")).count() == 0
    assert {r.n_dropped for r in line_report(documents(spark)).collect()} == {0}
