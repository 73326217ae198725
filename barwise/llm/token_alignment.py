"""Which tokens of two tokenizers cover the same bytes of a text.

Places where tokens of both end cut a text into groups.  They are found by
divide and conquer: from the middle of an interval, a common end is looked
for by bisection in turn among the ends of the one and of the other; then
both halves are searched.  An interval without one is a group.  All open
intervals of many texts take each step together.

Links between tokens that end together are counted over the whole corpus.
The last bytes of linked tokens are the same, so one of them ends in the
other.  A token has no more endings than bytes, hence there are fewer
different links than the two vocabularies have bytes, however large the
corpus: their counts fit into every task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.byte_tokens import text_encoder, token_bytes
from barwise.llm.common import map_texts
from barwise.session import scratch_path

#: Characters of the texts that are aligned together.
PART = 1 << 20


def _from_middle(a: np.ndarray, b: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The first place from ``at`` on and before ``end`` where an end in ``a`` is one in ``b`` too, or -1."""
    found, who = np.full(len(at), -1), np.arange(len(at))
    while len(who):
        near = b[np.searchsorted(b, a[at])]
        same = near == a[at]
        found[who[same]] = at[same]
        who, end, at = who[~same], end[~same], np.searchsorted(a, near[~same])
        inside = at < end
        who, end, at = who[inside], end[inside], at[inside]
    return found


def _to_middle(a: np.ndarray, b: np.ndarray, at: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The last such place before ``at`` and from ``begin`` on, or -1."""
    found, who, at = np.full(len(at), -1), np.arange(len(at)), at - 1
    while True:
        inside = at >= begin
        who, begin, at = who[inside], begin[inside], at[inside]
        if not len(who):
            return found
        place = np.searchsorted(b, a[at], side="right") - 1
        near = np.where(place < 0, -1, b[place])
        same = near == a[at]
        found[who[same]] = at[same]
        who, begin, at = who[~same], begin[~same], np.searchsorted(a, near[~same], side="right") - 1


def common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a``, in order, of the values that ``b`` has too; both rise strictly to the same last value."""
    cuts, low, high = [], np.zeros(1, dtype=np.int64), np.array([len(a)])
    while len(low := low[keep := low < high]):
        high = high[keep]
        middle = (low + high) // 2
        cut = _from_middle(a, b, middle, high)
        none = cut < 0
        before = _to_middle(a, b, middle[none], low[none])
        after = ~none
        cuts += [cut[after], before[before >= 0]]
        # What lies between the middle and the cut has been searched.
        low, high = (np.concatenate([low[after], cut[after] + 1, low[none][before >= 0]]),
                     np.concatenate([middle[after], high[after], before[before >= 0]]))
    return np.sort(np.concatenate([*cuts, np.zeros(0, dtype=np.int64)]))


def load_pieces(file: str) -> tuple[object, list[bytes]]:
    """A sentencepiece model, and the bytes of each of its pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=file) if isinstance(file, bytes) else SentencePieceProcessor(model_file=file)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    return model, [bytes([int(p[1:-1], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]


class Aligner:
    """Aligns texts between a byte-level model (a) and a sentencepiece model (b)."""

    def __init__(self, model_a: str, model_b: bytes):
        self.encode = text_encoder(model_a)
        tokens = token_bytes(model_a)
        self.size_a = np.zeros(max(tokens.values()) + 1, dtype=np.int64)
        self.size_a[list(tokens.values())] = [len(t) for t in tokens]
        self.model_b, self.bytes_b = load_pieces(model_b)
        self.size_b = np.array([len(t) for t in self.bytes_b])
        if len(self.size_a) * len(self.size_b) > 1 << 32:
            raise ValueError("the vocabularies are too large for links of 32 bits")
        # Every id as text, followed by each of the three separators.
        self.most = max(len(self.size_a), len(self.size_b))
        self.shown = [f"{k}{mark}" for mark in ",|;" for k in range(self.most)]

    def align(self, texts: list[str | None]) -> list[tuple[int, int, int, str, bytes]]:
        """``n_a, n_b, n_groups, groups, links`` of each text."""
        out, part, size = [], [], 0
        for text in texts:
            part.append(text or "")
            size += len(part[-1])
            if size >= PART:
                out += self._align(part)
                part, size = [], 0
        return out + self._align(part)

    def _align(self, texts: list[str]) -> list[tuple[int, int, int, str, bytes]]:
        out = [(0, 0, 0, "", b"")] * len(texts)
        rows, all_a, all_b = [], [], []
        for k, ids in enumerate(self.model_b.encode(texts, num_threads=1)):
            whole = " " + texts[k]
            if len(whole) > 1 and b"".join(map(self.bytes_b.__getitem__, ids)) == whole.encode():
                rows.append(k)
                all_a.append(self.encode(whole))
                all_b.append(np.array(ids, dtype=np.int64))
        if not rows:
            return out
        a, b = np.concatenate(all_a).astype(np.int64), np.concatenate(all_b)
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        cut_a = common_ends(ends_a, ends_b)
        cut_b = np.searchsorted(ends_b, ends_a[cut_a])
        # Groups in writing: the tokens of a, then those of b, each followed by its separator.
        group_a, group_b = np.searchsorted(cut_a, np.arange(len(a))), np.searchsorted(cut_b, np.arange(len(b)))
        text = np.empty(len(a) + len(b), dtype=np.int64)
        shown_a, shown_b = a.copy(), b.copy()
        shown_a[cut_a] += self.most
        shown_b[cut_b] += 2 * self.most
        text[np.arange(len(a)) + np.concatenate([[0], cut_b + 1])[group_a]] = shown_a
        text[np.arange(len(b)) + (cut_a + 1)[group_b]] = shown_b
        links = a[cut_a] * len(self.size_b) + b[cut_b]
        until_a, until_b = np.cumsum([len(x) for x in all_a]), np.cumsum([len(x) for x in all_b])
        until = np.searchsorted(cut_a, until_a)
        start_a = start_b = start = 0
        for k, end_a, end_b, end in zip(rows, until_a.tolist(), until_b.tolist(), until.tolist(), strict=True):
            groups = "".join(map(self.shown.__getitem__, text[start_a + start_b:end_a + end_b].tolist()))[:-1]
            out[k] = end_a - start_a, end_b - start_b, end - start, groups, links[start:end].astype("<u4").tobytes()
            start_a, start_b, start = end_a, end_b, end
        return out


def align_tokens(docs: DataFrame, keep: list[str], byte_level_file: str, pieces_file: str, text: str = "text") -> DataFrame:
    """``keep`` columns of every row with the alignment of its text under two tokenizers.

    The sentencepiece model puts a space before a text; the byte-level model (a)
    gets that space too.  Returns ``n_a``, ``n_b``, ``n_groups``, ``groups``
    (``a1,a2|b1;a3|b2,b3``: ids in order) and ``links``, one for each group: the
    ids of its last tokens as a * (pieces of b) + b, little-endian unsigned 32-bit
    numbers.  Null and empty texts, and those that the second model does not
    give back byte by byte, have no tokens: zeros and empty values.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_level_file) as f, open(pieces_file, "rb") as g:
        models = context.broadcast((f.read(), g.read()))

    def make():
        aligner = Aligner(*models.value)
        return lambda texts: zip(*aligner.align(texts), strict=True) if texts else [[]] * 5

    return map_texts(docs, text, keep, "n_a bigint, n_b bigint, n_groups bigint, groups string, links binary", make)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each ``link`` occurs over all rows: ``link, n``."""
    def run(batches):
        import pyarrow as pa

        links, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            new, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype="<u4"), return_counts=True)
            links, place = np.unique(np.concatenate([links, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(links)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links.astype(np.int64)), pa.array(counts)], names=["link", "n"])

    return aligned.select("links").mapInArrow(run, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n"))


def alignment_report(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """Every document's alignment in figures, with how common its links are in all documents.

    ``n_best`` counts the links that are the most frequent ones of their second
    token, and ``count_sum`` adds up the frequencies of all.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "alignment")
    found = align_tokens(docs, ["doc_id"], byte_level_file, pieces_file)
    found.select("doc_id", "n_a", "n_b", "n_groups", "links", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")).write.option(
        "compression", "zstd").parquet(path)
    found = spark.read.parquet(path)
    pieces = load_pieces(pieces_file)[0].get_piece_size()
    table = link_counts(found).toArrow().sort_by("link")  # bounded by the vocabularies, see above
    links, counts = table["link"].to_numpy(), table["n"].to_numpy()
    most = np.zeros(pieces, dtype=np.int64)
    np.maximum.at(most, links % pieces, counts)
    known = spark.sparkContext.broadcast((links.astype(np.uint32), counts, counts == most[links % pieces]))

    def run(batches):
        import pyarrow as pa

        links, counts, best = known.value
        for batch in batches:
            cells = batch.column(4).to_pylist()
            until = np.cumsum([0, *(len(c) // 4 for c in cells)])
            place = np.searchsorted(links, np.frombuffer(b"".join(cells), dtype="<u4"))
            sums = [np.concatenate([[0], np.cumsum(of[place], dtype=np.int64)])[until] for of in (best, counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], batch.column(3), *(pa.array(np.diff(s)) for s in sums), batch.column(5)],
                                             names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return found.select("doc_id", "n_a", "n_b", "n_groups", "links", "groups_sha256").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
             "count_sum bigint, groups_sha256 string")
