"""Stretches of words that repeat with a period.

A run of period q and at least 2q words covers two neighbouring points of the
grid 0, q, 2q, ...  So every period is tried at its grid points only, n log n
pairs for n words, and a pair of equal words is extended to both sides.

Most extensions end within a few words.  For texts with longer ones, the
common length of any two suffixes comes from a difference cover: of the
positions modulo 13, a few are samples, so that any two positions are at most
12 words before two samples.  Only suffixes at samples are sorted; the length
that two of them share is a minimum over neighbours in that order, taken from
a sparse table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import map_texts

#: Residues of samples: every difference modulo CYCLE is one of two of them.
COVER, CYCLE = (0, 1, 3, 9), 13
#: SHIFT[i, j]: steps after which positions of residues i and j are both samples.
SHIFT = np.array([[min(k for k in range(CYCLE) if (i + k) % CYCLE in COVER and (j + k) % CYCLE in COVER) for j in range(CYCLE)] for i in range(CYCLE)])

#: Words of the texts that are searched together, and grid points tried at a time.
PART, POINTS = 1 << 19, 1 << 21


def _equal_words(x: np.ndarray, i: np.ndarray, j: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """How many words are equal from ``i`` and ``j`` on, up to ``most``."""
    same, left = np.zeros(len(i), dtype=np.int64), np.arange(len(i))
    most = np.broadcast_to(most, len(i))
    while len(left):
        left = left[same[left] < most[left]]
        left = left[x[i[left] + same[left]] == x[j[left] + same[left]]]
        same[left] += 1
    return same


class CommonLength:
    """Number of equal words from two positions on, for texts that end in a value found nowhere else."""

    def __init__(self, x: np.ndarray):
        self.x = x
        chains = [np.arange(r, len(x), CYCLE) for r in COVER]
        samples = np.concatenate(chains)
        self.first = np.zeros(CYCLE, dtype=np.int64)
        self.first[list(COVER)] = np.cumsum([0, *map(len, chains)])[:-1]
        # Names of the blocks of CYCLE words at the samples, then of 2, 4, 8, ... blocks.
        padded = np.concatenate([x, np.full(CYCLE, x.min() - 1)])
        words = [padded[samples + k] for k in range(CYCLE)]
        order = np.lexsort(words[::-1])
        new = np.zeros(len(samples), dtype=bool)
        for w in words:
            new[1:] |= w[order[1:]] != w[order[:-1]]
        name = np.empty(len(samples), dtype=np.int64)
        name[order] = np.cumsum(new)
        names, step = [name], 1
        while name.max() + 1 < len(samples):
            after = np.full(len(samples), -1)
            has = np.flatnonzero(samples + step * CYCLE < len(x))
            after[has] = name[has + step]
            name = np.unique(name * (len(samples) + 1) + after + 1, return_inverse=True)[1]
            names.append(name)
            step *= 2
        self.rank = name
        order = np.argsort(name)
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), dtype=np.int64)
        for level in reversed(range(len(names))):
            same = np.flatnonzero(names[level][a] == names[level][b])
            for of, by in ((a, 1), (b, 1), (shared, CYCLE)):
                of[same] += by << level
        self.least = [shared + _equal_words(x, samples[a], samples[b], CYCLE)]
        while 2 << len(self.least) <= len(shared) * 2:
            low, by = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(low[:-by], low[by:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        shift = SHIFT[i % CYCLE, j % CYCLE]
        same = _equal_words(self.x, i, j, shift)
        far = np.flatnonzero(same == shift)
        i, j = (self.rank[self.first[(p[far] + shift[far]) % CYCLE] + (p[far] + shift[far]) // CYCLE] for p in (i, j))
        low, high = np.minimum(i, j), np.maximum(i, j)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            same[far[at]] += np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return same


def _short_periods(x: np.ndarray) -> np.ndarray:
    """For each word the long run of a period up to CYCLE that holds it, as a number whose rest modulo CYCLE + 1 is the period; or -1."""
    run = np.full(len(x), -1, dtype=np.int64)
    for q in range(min(CYCLE, len(x) - 1), 0, -1):
        same = np.concatenate([[False], x[q:] == x[:-q], [False]])
        start, end = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
        for s, e in zip(*(v[end - start >= 4 * CYCLE].tolist() for v in (start, end))):
            run[s:e + q] = s * (CYCLE + 1) + q
    return run


def _grid(sizes: np.ndarray):
    """Grid points (text, period, place) of texts with so many words, in parts."""
    periods = sizes // 2
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = (sizes[text] - 1) // period
    until = np.cumsum(points)
    first = 0
    while first < len(text):
        last = max(int(np.searchsorted(until, (until[first - 1] if first else 0) + POINTS, side="right")), first + 1)
        n = points[first:last]
        row = np.repeat(np.arange(first, last), n)
        step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        yield text[row], period[row], step * period[row]
        first = last


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in a row, each between values found nowhere else; and where each begins."""
    ends = [np.array([-1 - k]) for k in range(len(texts) + 1)]
    parts = [p for pair in zip(ends, texts) for p in pair] + ends[-1:]
    return np.concatenate(parts), np.cumsum([1, *(len(t) + 1 for t in texts)])[:-1]


def find_runs(texts: list[np.ndarray], min_words: int = 12) -> np.ndarray:
    """Rows (text, start, length, period) of all runs in texts given as arrays of word numbers, in order.

    The period is the smallest one, a run has ``min_words`` and two periods at
    least, and the words next to it break the period.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    x, begin = _joined(texts)
    found, open_pairs = [np.zeros((0, 4), dtype=np.int64)], []
    inside = _short_periods(x)

    def keep(text, period, place, left, right):
        length = left + right + period
        good = length >= np.maximum(2 * period, min_words)
        rows = np.column_stack([text, place - left, length, period])[good]
        found.append(np.unique(rows, axis=0) if len(rows) > 1 else rows)

    for text, period, place in _grid(sizes):
        i = begin[text] + place
        same = np.flatnonzero(x[i] == x[i + period])
        # Within a run, multiples of its period only find it again, and there are very many of them.
        run, p = inside[i[same]], period[same]
        q = run % (CYCLE + 1)
        same = same[(run < 0) | (run != inside[i[same] + p]) | (p == q) | (p % np.maximum(q, 1) != 0)]
        text, period, place, i = text[same], period[same], place[same], i[same]
        right = _equal_words(x, i, i + period, CYCLE)
        left = _equal_words(x[::-1], len(x) - i, len(x) - i - period, CYCLE)
        new = left < period  # else the grid point before gives the same run
        short = new & (left < CYCLE) & (right < CYCLE)
        keep(text[short], period[short], place[short], left[short], right[short])
        long = new & ~short
        open_pairs.append(np.column_stack([text[long], period[long], place[long]]))
    text, period, place = np.concatenate([np.zeros((0, 3), dtype=np.int64), *open_pairs]).T
    if len(text):
        some, text = np.unique(text, return_inverse=True)
        # Words of different texts are kept apart, so that copies of a text take no longer to sort.
        most = int(x.max()) + 1
        y, begin = _joined([texts[t] + k * most for k, t in enumerate(some.tolist())])
        i = begin[text] + place
        right = CommonLength(y)(i, i + period)
        left = CommonLength(y[::-1])(len(y) - i, len(y) - i - period)
        keep(some[text], period, place, left, right)
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)  # multiples of the period cover the same words
    return runs[first]


def _search(texts: list[str | None], min_words: int) -> list[tuple[list[dict], str]]:
    """Runs of each text, and its words without the repetitions."""
    out, part, size = [], [], 0

    def flush():
        number: dict[bytes, int] = {}
        coded = [np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64) for words in part]
        runs = find_runs(coded, min_words)
        cut = np.searchsorted(runs[:, 0], np.arange(len(part) + 1))
        for k, words in enumerate(part):
            own = runs[cut[k]:cut[k + 1], 1:]
            if len(own):
                depth = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(depth, own[:, 0] + own[:, 2], 1)
                np.add.at(depth, own[:, 0] + own[:, 1], -1)
                words = [words[w] for w in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
            out.append(([dict(zip(("start", "length", "period"), r)) for r in own.tolist()], b" ".join(words).decode()))

    for text in texts:
        part.append((text or "").encode().split())  # bytes split at ASCII white space only
        size += len(part[-1])
        if size >= PART:
            flush()
            part, size = [], 0
    flush()
    return out


def periodic_runs(docs: DataFrame, keep: list[str], text: str = "text", min_words: int = 12) -> DataFrame:
    """``keep`` columns of every row with the runs of its text and what is left without them.

    Words are parted by ASCII white space.  ``runs`` has ``start`` (word number),
    ``length`` and ``period`` of each run, by start, then length; ``collapsed``
    has the words that no run holds after its first period, joined by a space.
    Null and empty texts have no runs.
    """
    return map_texts(docs, text, keep, "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string",
                     lambda: lambda texts: zip(*_search(texts, min_words), strict=True) if texts else [[], []])


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, its longest one, and digests of all runs and of the collapsed text."""
    def line(r: Column) -> Column:
        return F.concat_ws(",", r["start"], r["length"], r["period"])

    ordered = F.array_sort(F.transform("runs", lambda r: F.struct(r["start"], r["period"], r["length"])))
    top = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.concat_ws("", F.transform(ordered, lambda r: F.concat(line(r), F.lit("\n"))))
    return periodic_runs(docs, ["doc_id"]).withColumn("top", top).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", (-F.col("top.less")).alias("length"), "top.period",
        F.floor(-1000 * F.col("top.less") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
