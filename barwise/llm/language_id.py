"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built of a sample of labelled text.
A text is then parsed greedily against each automaton into the longest phrases
that occur in the sample.  A text in the sample's language falls into few long
phrases; the language that needs the fewest phrases for each character,
weighted by the bits that a pointer into its sample takes, wins.

Only letters and the gaps between words count.  Texts are parsed whole, in
segments of ``SEGMENT`` characters that advance side by side in numpy arrays;
a phrase ends at a segment's end.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import map_texts

SEGMENT = 256
#: Classes of characters: padding, what separates words, letters that no sample holds; learned letters follow.
PAD, GAP, UNKNOWN = 0, 1, 2
FIRST = 3
#: Classes left for letters.  If there are more letters, the most frequent take one class each, the others a lead and one or two more.
DIGITS, SINGLE, LEADS = 253, 125, 64


def training_sample(labelled: DataFrame, key: str, text: str, lang: str, docs_per_language: int, chars_per_doc: int) -> dict[str, str]:
    """At most ``docs_per_language`` texts of each language, spread by hash, cut to ``chars_per_doc`` characters each.

    The sample is the bound of the model's size and of what reaches the
    driver; every labelled row may be drawn.
    """
    order = F.xxhash64(F.col(f"`{key}`").cast("string"), F.col(f"`{text}`"))
    slots = labelled.where(F.col(f"`{text}`").isNotNull() & F.col(f"`{lang}`").isNotNull()).select(
        F.col(f"`{lang}`").alias("lang"), F.pmod(order, F.lit(docs_per_language)).alias("slot"), order.alias("o"),
        F.substring(F.col(f"`{text}`"), 1, chars_per_doc).alias("text"))
    found = slots.groupBy("lang", "slot").agg(F.min_by("text", "o").alias("text")).orderBy("lang", "slot").collect()
    sample: dict[str, list[str]] = {}
    for r in found:
        sample.setdefault(r.lang, []).append(r.text)
    return {k: "\n".join(v) for k, v in sample.items()}


def character_classes(samples: list[str]) -> np.ndarray:
    """Classes of each code point, up to three, ``PAD`` after them; both cases of a letter share theirs."""
    count = Counter(c for s in samples for c in s.lower() if c.isalpha())
    letters = sorted(count, key=lambda c: (-count[c], c))
    spelled = [_spell(k, len(letters)) for k in range(len(letters))]
    table = np.zeros((0x110000, max(map(len, spelled), default=1)), dtype=np.uint8)
    table[:, 0] = GAP
    table[[i for i in range(0x110000) if chr(i).isalpha()], 0] = UNKNOWN
    for c, classes in zip(letters, spelled):
        for form in {c, c.upper()}:
            if len(form) == 1:
                table[ord(form), :len(classes)] = classes
    return table


def _spell(k: int, n: int) -> list[int]:
    """Classes of the ``k``-th of ``n`` letters."""
    if n <= DIGITS or k < SINGLE:
        return [FIRST + k]
    k -= SINGLE
    if k < LEADS * DIGITS:
        return [FIRST + SINGLE + k // DIGITS, FIRST + k % DIGITS]
    k -= LEADS * DIGITS
    return [FIRST + SINGLE + LEADS + k // DIGITS**2, FIRST + k // DIGITS % DIGITS, FIRST + k % DIGITS]


def codes(text: str, classes: np.ndarray) -> np.ndarray:
    """Classes of a text's characters, runs of separators as one."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    first = classes[:, 0][points]
    own = (first != GAP) | (np.append(GAP + 1, first[:-1]) != GAP) if len(first) else first > 0
    if classes.shape[1] == 1:
        return first[own]
    spelled = classes[points[own]]
    return spelled[spelled != PAD]


def suffix_automaton(seq: np.ndarray, n_classes: int) -> np.ndarray:
    """Steps of the automaton that accepts every substring of ``seq``, for greedy parsing.

    Entry [state, class] is the next state.  Where a phrase cannot go on, it
    is the state of a new phrase that begins with this character, minus
    2**31, so that its sign marks the end of a phrase.
    """
    step, link, length = [{}], [-1], [0]
    last = 0
    for c in seq.tolist():
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in step[at]:
            step[at][c] = new
            at = link[at]
        if at >= 0:
            to = step[at][c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(step)
                step.append(dict(step[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at >= 0 and step[at].get(c) == to:
                    step[at][c] = copy
                    at = link[at]
        last = new
    table = np.full((len(step), n_classes), -1, dtype=np.int32)
    for s, row in enumerate(step):
        if row:
            table[s, list(row)] = list(row.values())
    fresh = np.where(table[0] >= 0, table[0], 0).astype(np.int64) - 2**31
    table = np.where(table >= 0, table, fresh.astype(np.int32))
    table[:, PAD] = 0
    return table


def count_phrases(table: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Greedy phrases of each segment; ``segments`` has a row for each position and a column for each segment.

    A character that the sample lacks begins the phrase of what follows it.
    """
    flat, width = table.ravel(), table.shape[1]
    state = np.zeros(segments.shape[1], dtype=np.int32)
    ended = np.zeros(segments.shape[1], dtype=np.int32)
    for row in segments:
        state = flat[state * width + row]
        ended += state < 0
        state &= 0x7FFFFFFF
    return ended + ((segments[0] != PAD) & (table[0, segments[0]] >= 0))


def parse_bits(texts: list[np.ndarray], tables: list[tuple[np.ndarray, float]]) -> np.ndarray:
    """Bits a character that each text (as classes) takes in each language."""
    n = np.array([len(t) for t in texts])
    rows = -(-n // SEGMENT)
    padded = np.zeros((rows.sum(), SEGMENT), dtype=np.uint8)
    flat, at = padded.ravel(), 0
    for t, k in zip(texts, rows):
        flat[at:at + len(t)] = t
        at += k * SEGMENT
    segments = np.ascontiguousarray(padded.T)
    ends = np.cumsum(rows)
    out = np.zeros((len(texts), len(tables)))
    for j, (table, bits) in enumerate(tables):
        total = np.concatenate([[0], np.cumsum(count_phrases(table, segments))])
        out[:, j] = (total[ends] - total[ends - rows]) * bits / np.maximum(n, 1)
    return out


def identify_languages(docs: DataFrame, labelled: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text",
                       lang: str = "lang", docs_per_language: int = 64, chars_per_doc: int = 1000) -> DataFrame:
    """``keep`` columns of every row of ``docs`` with ``lang_pred`` and ``score``.

    The automata are fitted on a bounded sample of ``labelled`` (see
    ``training_sample``).  ``score`` tells by what share of its bits the best
    language beats the second: 0 is a tie, which goes to the first language by
    name; 1 if only one was learned.  A text that is null or has no letter is
    ``und`` with score 0, and so is every text if nothing is labelled.
    """
    sample = training_sample(labelled, key, text, lang, docs_per_language, chars_per_doc)
    names = sorted(sample)
    classes = character_classes([sample[k] for k in names])
    width = int(classes.max()) + 1
    tables = []
    for k in names:
        seq = codes(sample[k], classes)
        tables.append((suffix_automaton(seq, width), float(np.log2(len(seq) + 2))))
    model = docs.sparkSession.sparkContext.broadcast((classes, tables))

    def make():
        classes, tables = model.value

        def work(texts):
            lang_out, score = ["und"] * len(texts), [0.0] * len(texts)
            part, ids, size = [], [], 0
            for i, t in enumerate([*texts, None]):
                c = codes(t, classes) if t and tables else None
                if c is not None and (c > GAP).any():
                    part.append(c)
                    ids.append(i)
                    size += len(c)
                if part and (size > 1 << 22 or i == len(texts)):
                    bits = parse_bits(part, tables)
                    best = bits.argmin(axis=1)
                    low = bits[np.arange(len(ids)), best]
                    bits[np.arange(len(ids)), best] = np.inf
                    for i_, b, s in zip(ids, best.tolist(), (1 - low / bits.min(axis=1)).tolist()):
                        lang_out[i_], score[i_] = names[b], s
                    part, ids, size = [], [], 0
            return lang_out, score
        return work

    return map_texts(docs, text, keep, "lang_pred string, score double", make)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a quarter of the ids by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predict_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language from the labels of those that are not held out."""
    out = identify_languages(docs, docs.where(~held_out(F.col("doc_id"))), ["doc_id"])
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
