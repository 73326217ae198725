"""Find secrets in texts: known forms, and strings that only a random generator makes.

Besides passwords set in plain sight, access keys and long hex numbers, every
run of key characters, and every part of it between '/', '-' and '_', is put to
a battery of randomness tests.  Its
encoding is inferred as the smallest usual alphabet that holds it.  If it is
random there, its symbols are uniform (chi-squared), do not cluster above or
below the middle of the alphabet (runs) and tell nothing about the next one
(serial correlation); a run that clearly fails one of the tests is dropped.

Short words pass such tests as well, for they are too short to fail.  So each
run also gets a p-value under the hypothesis that it is ordinary writing: by
Markov's inequality, the likelihood ratio of writing against random symbols.
Writing has unusual words and short codes as well, so it can only be small if
the run is long enough.  Of all runs of a text those
are kept that the Benjamini-Hochberg rule takes as discoveries; of a run and its
parts, the one least like writing.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from functools import lru_cache
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import map_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
RUN = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
PART = re.compile(r"[A-Za-z0-9+]+={0,2}")

#: Alphabets of usual encodings, smallest first.
ENCODINGS = {
    "decimal": "0123456789",
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "lower": "abcdefghijklmnopqrstuvwxyz",
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "BASE36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
ALPHABETS = {name: frozenset(alphabet) for name, alphabet in ENCODINGS.items()}

#: Share of the letters a to z in English writing, in percent.
LETTERS = dict(zip("abcdefghijklmnopqrstuvwxyz", (
    8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074)))

#: How often writing goes from lower case, upper case, digits or signs to another of these, the level of
#: a test of randomness, and the share of false discoveries allowed.
SWITCH, LEVEL, FALSE_SHARE = 0.1, 0.001, 0.001
#: How much rarer unusual words (of any letters) and codes (of any characters) get in writing with each further character.
WORDS, CODES = 0.5, 0.25
#: Runs from the length on at which a code is rare enough to be a discovery at all.
LONG = re.compile(r"[A-Za-z0-9+/_-]{%d,}={0,2}" % math.ceil(math.log(FALSE_SHARE, CODES)))

#: Results are kept for runs up to this length only, so that embedded files don't fill the memory.
SHORT = 64

STAY, CHANGE = math.log(1 - SWITCH), math.log(SWITCH / 3)
#: Kind of each symbol, and the logs of its share of that kind in usual and in unusual words.
SYMBOLS = {c: ("a" if c.islower() else "A", math.log(LETTERS[c.lower()] / 100), math.log(1 / 26)) for c in ENCODINGS["lower"] + ENCODINGS["upper"]} | {
    c: ("0", math.log(0.1), math.log(0.1)) for c in ENCODINGS["decimal"]} | {c: ("-", math.log(0.25), math.log(0.25)) for c in "+/-_"}


def _tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def infer_encoding(run: str) -> str | None:
    symbols = set(run)
    return next((name for name, alphabet in ALPHABETS.items() if symbols <= alphabet), None)


def looks_random(run: str, alphabet: str) -> bool:
    """Whether none of the three tests rejects that ``run`` is random over ``alphabet``."""
    n, k = len(run), len(alphabet)
    square = k / n * sum(c * c for c in Counter(run).values()) - n
    if _tail((square - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n)) < LEVEL / 3:
        return False
    at = [alphabet.index(c) for c in run]
    high = [a >= k / 2 for a in at]
    up, runs = sum(high), 1 + sum(a != b for a, b in zip(high, high[1:]))
    down = n - up
    if not up or not down:
        return 2.0 ** (1 - n) >= LEVEL / 3
    mean = 1 + 2 * up * down / n
    spread = (mean - 1) * (mean - 2) / (n - 1)
    if spread > 0 and 2 * _tail(abs(runs - mean) / math.sqrt(spread)) < LEVEL / 3:
        return False
    middle = sum(at) / n
    total = sum((a - middle) ** 2 for a in at)
    serial = sum((a - middle) * (b - middle) for a, b in zip(at, at[1:])) / total if total else 1.0
    return 2 * _tail(abs(serial + 1 / n) * math.sqrt(n)) >= LEVEL / 3


def writing_p(run: str, alphabet: str) -> tuple[float, float]:
    """P-value of ``run`` if it is ordinary writing: words, names, paths, numbers, codes; and the log likelihood ratio for usual words alone."""
    usual = unusual = math.log(0.25) + len(run) * math.log(len(alphabet))
    unusual += len(run) * math.log(WORDS)
    before = None
    for c in run:
        kind, own, any_letter = SYMBOLS[c]
        step = 0.0 if before is None else STAY if kind == before else CHANGE
        usual += own + step
        unusual += any_letter + step
        before = kind
    return math.exp(min(0.0, max(usual, unusual, len(run) * math.log(CODES)))), usual


def key_p(run: str) -> tuple[float, float]:
    """``writing_p`` of a run that looks random in its encoding; 1 for others and where no number of discoveries could make it one."""
    return _short_key_p(run) if len(run) <= SHORT else _any_key_p(run)


def _any_key_p(run: str) -> tuple[float, float]:
    if (name := infer_encoding(run)) is None:
        return 1.0, 0.0
    p = writing_p(run, ENCODINGS[name])
    return p if p[0] <= FALSE_SHARE and looks_random(run, ENCODINGS[name]) else (1.0, 0.0)


@lru_cache(1 << 16)
def _short_key_p(run: str) -> tuple[float, float]:
    return _any_key_p(run)


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in assign, access, hex, end) of the secrets of known form, in order."""
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(found)


def random_strings(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, 3, end) of strings that pass for random keys and lie outside the known ones."""
    starts, ends = [s for s, _, _ in known], list(accumulate((e for _, _, e in known), max))
    n, p = len(RUN.findall(text)), []
    for m in LONG.finditer(text):
        run = m[0]
        spans = [(run, m.start())]
        if not run.isalnum():
            parts = [(part[0], part.start()) for part in PART.finditer(text, *m.span()) if part[0] != run]
            n += len(parts)
            spans += parts
        for run, s in spans:
            value, usual = key_p(run.rstrip("="))
            e = s + len(run)
            if value <= FALSE_SHARE and not (known and (k := bisect_left(starts, e)) and ends[k - 1] > s):
                p.append((value, usual, s, e))
    p.sort()
    last = max((k for k, x in enumerate(p, 1) if x[0] <= FALSE_SHARE * k / n), default=0)
    # Only a run and its parts overlap; by start they lie side by side.
    found, groups = [], []
    for _, usual, s, e in sorted(p[:last], key=lambda x: (x[2], -x[3])):
        if groups and s < groups[-1][0]:
            groups[-1][1].append((usual, s, e))
        else:
            groups.append((e, [(usual, s, e)]))
    for _, group in groups:
        whole, parts = group[0], group[1:]
        found += [whole] if not parts or whole[0] <= min(parts)[0] else parts
    return [(s, 3, e) for _, s, e in found]


KINDS = ("assign", "access", "hex", "random")


def find_secrets(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of every row with ``secrets``: kind, start and end (exclusive) in code points.

    They come in order of start, then kind; null and empty texts have none.
    """
    def make():
        def work(texts):
            out = []
            for t in texts:
                known = known_secrets(t or "")
                found = sorted(known + random_strings(t or "", known))
                out.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in found])
            return [out]
        return work
    return map_texts(docs, text, keep, "secrets array<struct<kind:string,start:int,end:int>>", make)


def join_spans(spans):
    """Column: ``kind:start:end`` of all spans, with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = F.col("secrets")
    return find_secrets(docs, ["doc_id"]).select(
        "doc_id", *(count_kind(found, k) for k in KINDS),
        F.sha2(join_spans(F.filter(found, lambda s: s["kind"] != "random")), 256).alias("base_sha256"), join_spans(found).alias("spans"))
