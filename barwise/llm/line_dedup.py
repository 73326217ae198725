"""Deduplication of lines that many documents share.

Long lines are hashed to 128 bits, and only the hashes travel.  They are
dealt out by ranges of (hash, document, position) and sorted, the largest
document first, so that one pass over a partition meets the occurrence that
stays before all others.  A line that a third of the documents hold covers
many partitions, as documents are part of the range.  Such lines are those at
the edges of partitions: their documents are counted beforehand, at most one
line for each partition.

What comes back is a bitmap of the lines to keep for each document that
loses any, compressed, and no text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import map_texts, saved

#: White space that does not count at the ends of a line.
SPACE = " \t\n\v\f\r"
#: Columns of the table of occurrences; ``late`` falls as the document id grows.
A, B, LATE, TEXT, AT, LINES = range(6)


def _occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per long line of ``id, print, text``: its hash, its document and its place."""
    def run(batches):
        import pyarrow as pa
        from xxhash import xxh3_128_digest

        for batch in batches:
            digests, row, at, lines = [], [], [], []
            for k, text in enumerate(batch.column(2)):
                cut = (text.as_py() or "").split("\n")
                for place, line in enumerate(cut):
                    if len(line) >= min_chars and len(key := line.strip(SPACE)) >= min_chars:
                        digests.append(xxh3_128_digest(key.encode().lower()))  # bytes: A-Z only
                        row.append(k)
                        at.append(place)
                        lines.append(len(cut))
            key = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            own = batch.select([0, 1]).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[:, 0]), pa.array(key[:, 1]), *own.columns, pa.array(at, pa.int32()), pa.array(lines, pa.int32())],
                names=["a", "b", "late", "print", "at", "lines"])

    return docs.select(F.bitwise_not("id"), "print", "text").mapInArrow(
        run, "a bigint, b bigint, late bigint, print bigint, at int, lines int")


def _edges(rows: DataFrame, min_docs: int) -> dict[tuple[int, int], tuple[bool, int]]:
    """Of each line that lies in several partitions: whether it repeats enough, and the document that keeps it."""
    key = F.struct("a", "b")
    ends = rows.groupBy(F.spark_partition_id().alias("part")).agg(F.min(key).alias("first"), F.max(key).alias("last")).collect()
    met, shared = set(), set()
    for end in ends:
        for k in {tuple(end["first"]), tuple(end["last"])}:
            (shared if k in met else met).add(k)
    if not shared:
        return {}
    some = rows.sparkSession.createDataFrame(sorted(shared), "a bigint, b bigint")
    docs = rows.join(F.broadcast(some), ["a", "b"]).select("a", "b", "late").distinct()
    return {(r.a, r.b): (r.n >= min_docs, r.late)
            for r in docs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.min("late").alias("late")).collect()}


def repeats(tables: Iterable[np.ndarray], shared: dict[tuple[int, int], tuple[bool, int]], min_docs: int) -> Iterator[np.ndarray]:
    """Rows to drop from sorted tables of occurrences that follow each other.

    ``shared`` has the verdict on lines that also occur elsewhere.  Rows are
    held back only while their line has too few documents to tell.
    """
    held, open_line = None, {}
    for table in tables:
        rows = table if held is None else np.concatenate([held, table])
        new_key = np.ones(len(rows), dtype=bool)
        new_key[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
        new_doc = new_key.copy()
        new_doc[1:] |= rows[1:, LATE] != rows[:-1, LATE]
        starts = np.flatnonzero(new_key)
        often = np.add.reduceat(new_doc.astype(np.int64), starts) >= min_docs
        keeper = rows[starts, LATE]
        for k in {0, len(starts) - 1}:  # only these can go on in another table
            key = (int(rows[starts[k], A]), int(rows[starts[k], B]))
            verdict = open_line.get(key) or shared.get(key)
            if verdict:
                often[k], keeper[k] = verdict
        last = (int(rows[-1, A]), int(rows[-1, B]))
        told = often[-1] or last in open_line or last in shared
        open_line = {last: (bool(often[-1]), int(keeper[-1]))} if told else {}
        held = None if told else rows[starts[-1]:]
        run = np.cumsum(new_key) - 1
        drop = often[run] & (rows[:, LATE] != keeper[run])
        if drop.any():
            yield rows[drop]


def _prints(docs: DataFrame, doc_id: str, text: str) -> tuple[Column, Column]:
    """Id and text hash, which tell apart rows that share an id; a null id is the smallest."""
    return F.coalesce(F.col(f"`{doc_id}`").cast("bigint"), F.lit(-(1 << 63))), F.xxhash64(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")))


def keep_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Which lines to keep, for every document that loses any.

    Lines end at a newline.  They are equal if they are the same without white
    space at their ends and with A-Z in lower case.  Lines of at least
    ``min_chars`` characters found in at least ``min_docs`` documents stay only
    in the one with the largest id.  Rows that share an id (an integer) count as
    one document, those with a null id as the one with the smallest.

    Returns ``id`` and ``print`` (id and hash of the whole text, by which rows
    are known), ``lines`` and ``keep``: one bit for each line, first line in
    the highest bit, compressed by zlib.
    """
    own, mark = _prints(docs, doc_id, text)
    found = _occurrences(docs.select(own.alias("id"), mark.alias("print"), F.col(f"`{text}`").cast("string").alias("text")), min_chars)
    order = ["a", "b", "late", "at", "print"]
    rows = saved(found.repartitionByRange(*order).sortWithinPartitions(*order))
    shared = _edges(rows, min_docs)

    def run(batches):
        import pyarrow as pa

        tables = (np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64, copy=False) for c in b.columns]) for b in batches if b.num_rows)
        for drop in repeats(tables, shared, min_docs):
            yield pa.RecordBatch.from_arrays([pa.array(~drop[:, LATE]), pa.array(drop[:, TEXT]), pa.array(drop[:, AT].astype(np.int32)),
                                              pa.array(drop[:, LINES].astype(np.int32))], names=["id", "print", "at", "lines"])

    def pack(batches):
        import pyarrow as pa

        for batch in batches:
            keep = []
            for lines, gone in zip(batch.column(2).to_pylist(), batch.column(3), strict=True):
                bits = np.ones(lines, dtype=np.uint8)
                bits[gone.values.to_numpy()] = 0
                keep.append(zlib.compress(np.packbits(bits).tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(keep, pa.binary())], names=["id", "print", "lines", "keep"])

    gone = rows.select("a", "b", "late", "print", "at", "lines").mapInArrow(run, "id bigint, print bigint, at int, lines int")
    # A set, since repeated rows name the same lines again.
    return gone.groupBy("id", "print").agg(F.max("lines").alias("lines"), F.collect_set("at").alias("gone")).mapInArrow(
        pack, "id bigint, print bigint, lines int, keep binary")


def kept_lines(text: str | None, keep: bytes | None) -> tuple[int, int, str]:
    """Lines of a text, how many the bitmap drops, and what is left."""
    lines = (text or "").split("\n")
    if keep is None:
        return len(lines), 0, text or ""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8), count=len(lines))
    return len(lines), len(lines) - int(bits.sum()), "\n".join(compress(lines, bits.tolist()))


def drop_repeated_lines(docs: DataFrame, keep: list[str] | None = None, doc_id: str = "doc_id", text: str = "text", min_chars: int = 40,
                        min_docs: int = 5) -> DataFrame:
    """``keep`` columns of every row with ``n_lines``, ``n_dropped`` and ``kept_text``; see ``keep_bitmaps`` for the rule.

    A null or empty text is one empty line.  Kept columns of these names give way.
    """
    keep = docs.columns if keep is None else keep
    own, mark = _prints(docs, doc_id, text)
    marks = keep_bitmaps(docs, doc_id, text, min_chars, min_docs).select(F.col("id").alias("__id"), F.col("print").alias("__print"), F.col("keep").alias("__keep"))
    names = [c for c in dict.fromkeys(keep) if c not in ("n_lines", "n_dropped", "kept_text")]
    rows = docs.select(*(F.col(f"`{c}`") for c in names), F.col(f"`{text}`").alias("__whole"), own.alias("__id"), mark.alias("__print"))
    return map_texts(rows.join(marks, ["__id", "__print"], "left"), "__whole", names, "n_lines bigint, n_dropped bigint, kept_text string",
                     lambda: lambda texts, bits: zip(*map(kept_lines, texts, bits), strict=True), also=["__keep"])


def line_report(docs: DataFrame) -> DataFrame:
    """How many lines every document has and loses, with a digest of what stays."""
    return drop_repeated_lines(docs, ["doc_id"]).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
