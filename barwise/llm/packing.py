"""Pack documents into training sequences of fixed length.

Documents are dealt at random into groups, and each group is packed on its own
by first-fit decreasing: pieces in order of falling length, each into the first
sequence that has room.  A tournament tree over the free room of the sequences,
in which each inner node holds the larger of its two children, finds that
sequence in logarithmic time.

A document longer than a sequence fills whole sequences, and its rest is
packed.  What room is left is filled by cutting pieces of the emptiest
sequences, and the last one of a group is cut at powers of two, at which a
sequence needs no padding.  So no padding is left at all.
"""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.byte_tokens import text_encoder

#: Tokens of a group of documents that is packed together.
GROUP = 1 << 21


class RoomTree:
    """Free room of sequences that are opened from left to right."""

    def __init__(self, size: int, length: int):
        self.width = 1 << max(size - 1, 0).bit_length()
        self.room = [length] * (2 * self.width)

    def place(self, need: int) -> int:
        """Put ``need`` into the first sequence with room for it; returns its number."""
        room, at = self.room, 1
        while at < self.width:
            at *= 2
            if room[at] < need:
                at += 1
        room[at] -= need
        found = at - self.width
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
        return found


def pack_group(lengths: list[int], length: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents with so many tokens; ``length`` is a power of two."""
    pieces, n_full, rests = [], 0, []
    for doc, n in enumerate(lengths):
        whole = n // length
        pieces += [(doc, k * length, length, n_full + k, 0) for k in range(whole)]
        n_full += whole
        if n % length:
            rests.append((n % length, doc, whole * length))
    rests.sort(key=lambda r: (-r[0], r[1]))
    tree, bins = RoomTree(len(rests), length), []
    for n, doc, start in rests:
        k = tree.place(n)
        if k == len(bins):
            bins.append([])
        bins[k].append((doc, start, n))
    # Fullest first; each gap is filled from the last sequence.
    used = {id(b): sum(p[2] for p in b) for b in bins}
    bins.sort(key=lambda b: -used[id(b)])
    sizes = [used[id(b)] for b in bins]
    first = 0
    while first < len(bins) - 1:
        gap = length - sizes[first]
        if not gap:
            first += 1
            continue
        doc, start, n = bins[-1].pop()
        take = min(gap, n)
        bins[first].append((doc, start + n - take, take))
        sizes[first] += take
        sizes[-1] -= take
        if take < n:
            bins[-1].append((doc, start, n - take))
        elif not bins[-1]:
            bins.pop()
            sizes.pop()
    if bins:
        bins[-1:] = _powers(bins[-1])
    for k, b in enumerate(bins):
        offset = 0
        for doc, start, n in b:
            pieces.append((doc, start, n, n_full + k, offset))
            offset += n
    return pieces


def _powers(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut a sequence into sequences whose lengths are powers of two."""
    left, out = sum(p[2] for p in pieces), []
    queue = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        out.append([])
        while room:
            doc, start, n = queue.pop()
            take = min(room, n)
            out[-1].append((doc, start, take))
            room -= take
            if take < n:
                queue.append((doc, start + take, n - take))
    return out


def pack_documents(docs: DataFrame, keep: list[str], tokenizer_file: str, text: str = "text", length: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """One row per piece of a document, with the ``keep`` columns of its row.

    Each document is the ids that the byte-level tokenizer gives its whole
    text (null counts as empty), then ``end_id``; every id lies in one piece.
    Returns ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  A kept column of one of
    these names gives way to it.  ``tokenizer_file`` is read on the driver.
    """
    with open(tokenizer_file) as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    added = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    names = [x.split()[0] for x in added.split(", ")]
    keep = [k for k in dict.fromkeys(keep) if k not in names]
    rows = docs.select(*(F.col(f"`{k}`") for k in keep), F.col(f"`{text}`").cast("string").alias("__text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]), added])

    def run(batches):
        import pyarrow as pa

        encode = text_encoder(model.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40

        def packed(group, parts):
            nonlocal sequence
            pieces = pack_group([len(g) // 4 for g in group], length)
            if not pieces:
                return None
            doc, start, n, at, offset = map(np.array, zip(*pieces))
            kept = pa.Table.from_batches(parts).take(pa.array(doc)).columns if keep else []
            ids = [group[d][4 * s:4 * (s + k)] for d, s, k in zip(doc.tolist(), start.tolist(), n.tolist())]
            total = np.array([len(g) // 4 for g in group])[doc]
            made = pa.Table.from_arrays([*kept, *map(pa.chunked_array, ([start], [n], [pa.array(ids, pa.binary())], [total], [at + sequence], [offset]))],
                                        names=[*keep, *names])
            sequence += int(at.max()) + 1
            return made.combine_chunks().to_batches()

        group, parts, size = [], [], 0
        for batch in batches:
            first = 0
            for i, text in enumerate(batch.column(len(keep))):
                group.append(encode(text.as_py() or "").tobytes() + end)
                size += len(group[-1]) // 4
                if size >= GROUP:
                    parts.append(batch.select(range(len(keep))).slice(first, i + 1 - first))
                    yield from packed(group, parts)
                    group, parts, size, first = [], [], 0, i + 1
            if first < batch.num_rows:
                parts.append(batch.select(range(len(keep))).slice(first))
        if group:
            yield from packed(group, parts)

    # The deal is random but the same each time, and no value of any column can gather rows.
    dealt = rows.withColumn("__deal", F.xxhash64(F.monotonically_increasing_id())).repartition("__deal").drop("__deal")
    return dealt.mapInArrow(run, schema)


def packing_plan(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where each document's pieces lie, with a checksum of their ids."""
    return pack_documents(docs, ["doc_id"], tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
