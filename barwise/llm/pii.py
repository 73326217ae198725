"""Find personal data, also where it is disguised, and replace it.

Plain e-mail and IP addresses, card and phone numbers are found in the text as
it is.  Then transducers rewrite the text: letters of other scripts that look
like Latin ones, full-width characters, spelled digits ("five five five") and
disguised signs ("name (at) host dot com") become plain characters, and
invisible characters go.  Each rewritten stretch remembers where it came from,
so identifiers found in the rewritten text map back to exact places in the
source.  Only finds that a rewrite made possible are added.
"""

from __future__ import annotations

import re
from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import map_texts
from barwise.llm.secret_scan import count_kind, join_spans

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts and the Latin letters that they look like.
ALIKE = dict(zip(
    "\u0430\u0435\u043e\u0440\u0441\u0443\u0445\u0456\u0458\u0455\u04bb\u0501\u051b\u051d"  # Cyrillic, small
    "\u0410\u0412\u0415\u041a\u041c\u041d\u041e\u0420\u0421\u0422\u0425\u0406\u0408\u0405"  # Cyrillic, capital
    "\u03b1\u03bf\u03bd\u03c1\u03b9\u03ba"  # Greek, small
    "\u0391\u0392\u0395\u0396\u0397\u0399\u039a\u039c\u039d\u039f\u03a1\u03a4\u03a5\u03a7",  # Greek, capital
    "aeopcyxijshdqw" "ABEKMHOPCTXIJS" "aovpik" "ABEZHIKMNOPTYX"))
#: Full-width forms lie at a fixed distance from the plain ones.
ALIKE |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
PLAIN = str.maketrans(ALIKE)
ODD = re.compile("[" + "".join(sorted(ALIKE)) + "]")

DIGITS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "f\xfcnf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "z\xe9ro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
_DIGIT = "(?:" + "|".join(sorted(DIGITS, key=len, reverse=True)) + ")"
_AT, _DOT = "(?:at|@|arroba|arobase)", r"(?:dot|punkt|punto|point|\.)"
_OPEN, _CLOSE = r"\s*[(\[{<]\s*", r"\s*[)\]}>]\s*"
#: Three digits or more in words; signs in brackets or spelled; characters that do not show.
DISGUISE = re.compile(
    rf"(?P<digits>\b{_DIGIT}(?:[ ,-]{{1,2}}(?:dot )?{_DIGIT}){{2,}}\b)"
    rf"|(?P<at>(?<=\w)(?:{_OPEN}{_AT}{_CLOSE}|\s+@\s+|\s+at\s+(?=[\w-]+(?:\s+dot\s+|{_OPEN}{_DOT}{_CLOSE})\w))(?=\w))"
    rf"|(?P<dot>(?<=\w)(?:{_OPEN}{_DOT}{_CLOSE}|\s+dot\s+)(?=\w))"
    rf"|(?P<plus>\bplus\s+(?={_DIGIT}\b|[0-9]))"
    "|(?P<gone>[\u00ad\u200b-\u200d\u2060\ufeff]+)", re.I)
#: Signs that a text may hold a disguise, besides the words "dot" and "plus"; all others need no rewriting.
HINTS = (re.compile(rf"[(\[{{<]\s*(?:{_AT}|{_DOT})", re.I), re.compile(r"\s@\s"), re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]"))
SPELLED = re.compile(rf"\b{_DIGIT}[ ,-]{{1,2}}(?:dot )?{_DIGIT}\b", re.I)
_WORD = re.compile(rf"{_DIGIT}|dot", re.I)


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        if host := DOMAIN.match(text, at + 1):
            start = at
            while start > last and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                last = host.end()
                found.append((start, last))
        at = text.find("@", max(at + 1, last))
    return found


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """(place in ``KINDS``, start, end) of undisguised identifiers, in order."""
    found = [(0, s, e) for s, e in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                found.append((3, *m.span()))
    return found


class Rewriter:
    """A text without disguises, and the way back to the places in the source."""

    def __init__(self, text: str):
        plain = text.translate(PLAIN)  # one character for one
        self.edits = [m.start() for m in ODD.finditer(text)]
        parts, self.at, self.source = [], [0], [0]
        done = size = 0
        for m in DISGUISE.finditer(plain):
            kind = m.lastgroup
            new = {"at": "@", "dot": ".", "plus": "+", "gone": ""}.get(kind)
            if new is None:
                new = "".join(DIGITS.get(w.lower(), ".") for w in _WORD.findall(m[0]))
            parts += [plain[done:m.start()], new]
            size += m.start() - done
            # Inside a rewrite every place leads to its start; what follows leads on from its end.
            self.at += [size, size + len(new)]
            self.source += [m.start(), m.end()]
            self.edits.append(m.start())
            size, done = size + len(new), m.end()
        parts.append(plain[done:])
        self.text = "".join(parts)
        self.edits.sort()
        self.starts = set(self.at[1::2])

    def back(self, start: int, end: int) -> tuple[int, int]:
        """Source span of a span of the rewritten text."""
        k = bisect_right(self.at, start) - 1
        inside = k % 2 == 1  # odd entries begin a rewrite
        first = self.source[k] + (0 if inside else start - self.at[k])
        k = bisect_right(self.at, end - 1) - 1
        last = self.source[k + 1] if k % 2 == 1 else self.source[k] + end - self.at[k]
        return first, last

    def edited(self, start: int, end: int) -> bool:
        k = bisect_right(self.edits, start - 1)
        return k < len(self.edits) and self.edits[k] < end


def find_disguised(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """What only shows once disguises are undone, as in ``find_plain``, but for what lies within a find of that."""
    low = text.lower()
    spelled = not DIGITS.keys().isdisjoint(low.replace("-", " ").replace(",", " ").split()) and SPELLED.search(text)
    if not (spelled or "dot" in low or "plus" in low or any(h.search(text) for h in HINTS) or not text.isascii() and ODD.search(text)):
        return []
    rewritten, found = Rewriter(text), []
    if not rewritten.edits:
        return []
    for kind, s, e in find_plain(rewritten.text):
        start, end = rewritten.back(s, e)
        if rewritten.edited(start, end) and not any(k == kind and a <= start and end <= b for k, a, b in plain):
            found.append((kind, start, end))
    return found


def find_personal_data(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of every row with ``found``: kind, start, end (exclusive, in code points) and ``disguised``.

    They come by kind, then start; null and empty texts have none.
    """
    def make():
        def work(texts):
            out = []
            for t in texts:
                plain = find_plain(t) if t else []
                hidden = find_disguised(t, plain) if t else []
                rows = sorted([(*p, False) for p in plain] + [(*h, True) for h in hidden])
                out.append([{"kind": KINDS[k], "start": s, "end": e, "disguised": d} for k, s, e, d in rows])
            return [out]
        return work
    return map_texts(docs, text, keep, "found array<struct<kind:string,start:int,end:int,disguised:boolean>>", make)


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; spans that overlap become one."""
    parts, done = [], 0
    for s, k, e in sorted((s, k, e) for k, s, e in spans):
        if s >= done:
            parts += [text[done:s], f"<{KINDS[k].upper()}>"]
        done = max(done, e)
    return "".join([*parts, text[done:]])


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced; null stays null."""
    def make():
        def work(texts):
            out = []
            for t in texts:
                spans = [*(plain := find_plain(t)), *find_disguised(t, plain)] if t else []
                out.append(redact(t, spans) if spans else t)
            return [out]
        return work
    return map_texts(docs, text, docs.columns, f"`{text}` string", make).select(*(F.col(f"`{c}`") for c in docs.columns))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = F.col("found")
    return find_personal_data(docs, ["doc_id"]).select(
        "doc_id", *(count_kind(F.filter(found, lambda s: ~s["disguised"]), k) for k in KINDS),
        F.sha2(join_spans(F.filter(found, lambda s: ~s["disguised"])), 256).alias("base_sha256"), join_spans(found).alias("spans"))
