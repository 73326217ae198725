"""Exact search for the vectors of largest inner product, by pruning blocks.

Vectors are stored in blocks of consecutive rows.  Each block keeps its
forward index, the matrix of its vectors, and the extremes of each term
(component).  For a query they bound the score that any row of the block can
reach.  A query takes the blocks in order of falling bounds, scores each one
through its forward index, and stops when the next bound falls below its
k-th best score so far.  No score is estimated, so the result is exact.

Queries grow with the rows, so neither side fits a machine: both are cut into
tiles of bounded size, every tile of queries meets every tile of blocks in a
task of its own, and the best of each task are merged.
"""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.common import saved

#: Rows of a block, blocks of a tile, and rows of a tile of queries.
BLOCK, TILE, QUERIES = 256, 32, 8192


def pack_blocks(rows: DataFrame) -> DataFrame:
    """Blocks of ``rows`` (id, query boolean, vector array<bigint>): ids, marks and matrix as bytes, in stored order."""
    def run(batches):
        import pyarrow as pa

        # A block's number also numbers its rows, so a query knows its own row among repeated ones.
        block = TaskContext.get().partitionId() << 30
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                vectors = part.column(2)
                width = np.diff(vectors.offsets.to_numpy())
                matrix = np.zeros((len(width), width.max()))
                matrix[np.arange(matrix.shape[1]) < width[:, None]] = vectors.flatten().to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block], pa.int64()), "n": pa.array([len(width)], pa.int32()),
                    "ids": [part.column(0).to_numpy().astype("<i8").tobytes()],
                    "query": [part.column(1).to_numpy(zero_copy_only=False).astype(bool).tobytes()],
                    "matrix": [matrix.astype("<f8").tobytes()]})
                block += 1
    return rows.mapInArrow(run, "block bigint, n int, ids binary, query binary, matrix binary")


def search_tile(queries: list[tuple], blocks: list[tuple], k: int) -> tuple[np.ndarray, ...]:
    """Best ``k`` rows of ``blocks`` for each query: query row number, rank, id and score.

    A block is (first row number, ids, matrix), queries likewise with their
    row numbers.  Equal scores go by smaller id.
    """
    terms = max(m.shape[1] for _, _, m in [*queries, *blocks])
    wide = lambda m: np.pad(m, ((0, 0), (0, terms - m.shape[1])))
    own = np.concatenate([rows for rows, _, _ in queries])
    q = np.concatenate([wide(m) for _, _, m in queries])
    index = []
    for first, ids, m in blocks:
        order = np.argsort(ids, kind="stable")
        index.append((first + order, ids[order], wide(m)[order]))
    high = np.array([m.max(axis=0) for _, _, m in index])
    low = np.array([m.min(axis=0) for _, _, m in index])
    bound = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    order = np.argsort(-bound, axis=1)
    score = np.full((len(q), k), -np.inf)
    found = np.zeros((len(q), k), dtype=np.int64)
    for step in range(len(index)):
        best = bound[np.arange(len(q)), order[:, step]]
        active = np.flatnonzero(best >= score[:, -1])  # an equal score may have a smaller id
        if not len(active):
            break
        at = order[active, step]
        for b in np.unique(at):
            rows, ids, m = index[b]
            who = active[at == b]
            s = q[who] @ m.T
            s[own[who][:, None] == rows] = -np.inf
            top = np.argsort(-s, axis=1, kind="stable")[:, :k]
            s = np.concatenate([score[who], np.take_along_axis(s, top, axis=1)], axis=1)
            i = np.concatenate([found[who], ids[top]], axis=1)
            top = np.lexsort((i, -s), axis=1)[:, :k]
            score[who] = np.take_along_axis(s, top, axis=1)
            found[who] = np.take_along_axis(i, top, axis=1)
    row, rank = np.nonzero(np.isfinite(score))
    return own[row], found[row, rank], score[row, rank].astype(np.int64)


def exact_top_k(vectors: DataFrame, query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` rows of largest inner product for each row for which ``query`` is true, but for the row itself.

    ``vector`` holds integers whose products sum to less than 2**53.  Null
    ids, null vectors and null components take no part; where lengths differ,
    missing components count as 0.  Repeated rows are rows of their own.
    Returns query_id, rank (from 1; ties by smaller id), the id and the score.
    """
    rows = vectors.select(F.col(f"`{vec_id}`").cast("bigint").alias("id"), F.coalesce(query, F.lit(False)).alias("query"),
                          F.col(f"`{vector}`").cast("array<bigint>").alias("vector"))
    rows = rows.where("id is not null and vector is not null and not exists(vector, x -> x is null) and size(vector) > 0")
    blocks = saved(pack_blocks(rows))
    n_tiles = -(-blocks.count() // TILE) or 1
    tile = F.pmod(F.xxhash64("block"), F.lit(n_tiles)).cast("int")

    def mine(batches):
        import pyarrow as pa

        for batch in batches:
            rows = []
            for b in batch.to_pylist():
                if len(at := np.flatnonzero(np.frombuffer(b["query"], dtype=bool))):
                    rows.append((b["block"], len(at), (b["block"] * BLOCK + at).astype("<i8").tobytes(),
                                 np.frombuffer(b["ids"], dtype="<i8")[at].tobytes(), np.frombuffer(b["matrix"]).reshape(b["n"], -1)[at].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.binary()] * 3))],
                                                 names=["block", "n", "rows", "ids", "matrix"])

    asked = saved(blocks.mapInArrow(mine, "block bigint, n int, rows binary, ids binary, matrix binary"))
    n_groups = -(-(asked.agg(F.sum("n")).head()[0] or 0) // QUERIES) or 1
    group = F.pmod(F.xxhash64("block"), F.lit(n_groups)).cast("int")
    left = asked.withColumn("g", group).withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))))
    right = blocks.withColumn("t", tile).withColumn("g", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))

    def search(asked, blocks):
        import pandas as pd

        if asked.empty or blocks.empty:
            return pd.DataFrame({"row": [], "query_id": [], "id": [], "score": []}).astype("int64")
        ids = np.concatenate([np.frombuffer(x, dtype="<i8") for x in asked.ids])
        queries = [(np.frombuffer(r, dtype="<i8"), None, np.frombuffer(m).reshape(n, -1)) for r, m, n in zip(asked.rows, asked.matrix, asked.n)]
        own = np.concatenate([r for r, _, _ in queries])
        known = pd.Series(ids, index=own)
        row, found, score = search_tile(queries, [(b * BLOCK, np.frombuffer(i, dtype="<i8"), np.frombuffer(m).reshape(n, -1))
                                                  for b, i, m, n in zip(blocks.block, blocks.ids, blocks.matrix, blocks.n)], k)
        return pd.DataFrame({"row": row, "query_id": known[row].to_numpy(), "id": found, "score": score})

    best = left.groupBy("g", "t").cogroup(right.groupBy("g", "t")).applyInPandas(search, "row bigint, query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(vec_id), "score")


def nearest_vectors(embeddings: DataFrame) -> DataFrame:
    """For every 50th vector by id, the 5 others of largest inner product, in steps of 1/256 per component."""
    component = lambda x: F.floor(x.cast("double") * 256)
    plain = F.filter("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = embeddings.where(F.size(plain) == 0).select("vec_id", F.transform("embedding", component).alias("vector"))
    return exact_top_k(usable, F.col("vec_id") % 50 == 0)
