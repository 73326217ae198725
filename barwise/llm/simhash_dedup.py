"""Near-duplicates by SimHash, searched with BK-trees.

A document's 64-bit fingerprint takes each bit by majority over the hashes of
its word shingles.  Two documents are linked if their fingerprints differ in
at most ``radius`` bits, and linked documents form a component.

A BK-tree keeps each child under its integer Hamming distance to the parent;
a search that stands at distance d follows only the edges from d - radius to
d + radius.  One tree of all fingerprints would not fit a machine, so the
distinct fingerprints are dealt into shard trees: the 64 bits are cut into
``radius`` + 2 blocks, of which two at least are equal in any linked pair, and
there is a tree for each pair of blocks and value.  Only fingerprints travel to
the trees, which grows in proportion to the documents.  A tree that would hold
more than ``TREE`` fingerprints is cut into parts, and every two parts meet in
a task of their own, so no link is lost and no task grows with a hot value.

Each tree hands on a spanning forest of its links, not all pairs; components
across trees come from alternating star steps over that forest.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import map_texts, numbered, saved

#: Fingerprints of a part of a shard tree, and those that one task takes on average.
TREE, TASK = 8192, 40_000


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the lower-cased word shingles, repeats included; 0 without words."""
    import xxhash

    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    line, hash_ = b" ".join(tokens), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in tokens]).tolist()
    hashes = [hash_(line[a:b - 1], 42) for a, b in zip([0, *ends[:-words]], ends[words - 1:])] if len(tokens) > words else [hash_(line, 42)]
    count = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[k:k + (1 << 16)], dtype="<u8")
        count += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", words: int = 4) -> DataFrame:
    """``keep`` columns of every row with the signed 64-bit ``fp`` of its whole text."""
    def make():
        def work(texts):
            values = np.array([fingerprint(t, words) for t in texts], dtype=np.uint64)
            return [values.view(np.int64)]
        return work
    return map_texts(docs, text, keep, "fp bigint", make)


def grow_trees(fp: np.ndarray, tree: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BK-trees of all ``fp`` at once, one for each value of ``tree``.

    Returns the parent of each fingerprint (-1 for a root), its distance to
    the parent, and the root.  Fingerprints of a tree must differ.
    """
    n = len(fp)
    parent, edge, root = np.full(n, -1), np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    left, group, above = np.arange(n), tree, np.full(n, -1)
    first_level = True
    while len(left):
        order = np.lexsort((left, group))
        left, group, above = left[order], group[order], above[order]
        first = np.append(True, group[1:] != group[:-1])
        node = left[first][np.cumsum(first) - 1]
        new = left[first]
        parent[new] = above[first]
        if first_level:
            root[left] = node
            first_level = False
        else:
            edge[new] = np.bitwise_count(fp[new] ^ fp[parent[new]])
        rest = ~first
        left, above = left[rest], node[rest]
        # The next groups: what hangs below one node at one distance.
        group = above * 65 + np.bitwise_count(fp[left] ^ fp[above]).astype(np.int64)
    return parent, edge, root


def tree_links(fp: np.ndarray, tree: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what each tree connects within ``radius``: fingerprint and the first one it leads to."""
    parent, edge, root = grow_trees(fp, tree)
    below = np.flatnonzero(parent >= 0)
    key = parent[below] * 65 + edge[below]
    order = np.argsort(key, kind="stable")
    below, key = below[order], key[order]
    label = np.arange(len(fp))
    for k in range(0, len(fp), 4096):
        query = np.arange(k, min(k + 4096, len(fp)))
        node = root[query]
        while len(query):
            d = np.bitwise_count(fp[query] ^ fp[node]).astype(np.int64)
            _join(label, query[d <= radius], node[d <= radius])
            low = np.searchsorted(key, node * 65 + np.maximum(d - radius, 0))
            n = np.searchsorted(key, node * 65 + np.minimum(d + radius, 64), side="right") - low
            at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            query, node = np.repeat(query, n), below[at]
    moved = np.flatnonzero(label != np.arange(len(fp)))
    return fp[moved], fp[label[moved]]


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of every link, and all that is joined to them, the smallest label."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := label[label], label):
            label[:] = up


def fingerprint_links(distinct: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) whose components are those of all pairs within ``radius`` bits; ``distinct`` has one column ``fp`` without repeats."""
    n_blocks = radius + 2
    cut = [64 * k // n_blocks for k in range(n_blocks + 1)]
    mask = lambda k: F.shiftrightunsigned(F.col("fp"), cut[k]).bitwiseAND(F.lit((1 << (cut[k + 1] - cut[k])) - 1))
    keys = [F.shiftleft(F.shiftleft(mask(i), cut[j + 1] - cut[j]).bitwiseOR(mask(j)), 8).bitwiseOR(F.lit(k))
            for k, (i, j) in enumerate(combinations(range(n_blocks), 2))]
    rows = distinct.select("fp", F.explode(F.array(*keys)).alias("key"))
    sizes = rows.groupBy("key").count().where("count > 1")
    rows = rows.join(sizes, "key")  # a value that one fingerprint alone has links nothing
    parts = F.ceil(F.col("count") / TREE).cast("int")
    own = F.pmod(F.xxhash64("fp"), parts).cast("int")
    meet = F.when(parts == 1, F.array(F.lit(0).cast("bigint"))).otherwise(F.transform(
        F.sequence(F.lit(0), parts - 1), lambda j: F.least(own, j).cast("bigint") * parts + F.greatest(own, j)))
    rows = rows.select("fp", "key", F.explode(meet).alias("part"))
    n_tasks = max(1, distinct.count() * len(keys) // TASK)
    rows = rows.withColumn("task", F.pmod(F.xxhash64("key", "part"), F.lit(n_tasks)))

    def search(pdf):
        import pandas as pd

        tree = pdf.groupby(["key", "part"], sort=False).ngroup().to_numpy()
        a, b = tree_links(pdf.fp.to_numpy().view(np.uint64), tree, radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return rows.groupBy("task").applyInPandas(search, "a bigint, b bigint").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node of ``links`` (a, b) but the roots, by alternating star steps.

    Each step hangs neighbours on the smallest one around; the links are
    written once a step, and their number never grows.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        # Large star: the greater neighbours of each node go to the smallest node around it.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = saved(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")))
        large = links.join(low.withColumnRenamed("a", "b"), "b").select("a", F.col("low").alias("b")).distinct()
        # Small star: what is left of smaller neighbours goes there as well.
        large = saved(large)
        low = saved(large.groupBy("a").agg(F.min("b").alias("low")))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        new = saved(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        # Stars are left once no root of one link is the node of another and every node has one root.
        rootless = new.join(new.select(F.col("b").alias("a")).distinct(), "a", "left_semi").head(1)
        if not rootless and not new.groupBy("a").count().where("count > 1").head(1):
            return new.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = new


def near_duplicate_components(docs: DataFrame, keep: list[str] | None = None, doc_id: str = "doc_id", text: str = "text",
                              words: int = 4, radius: int = 4) -> DataFrame:
    """Every row of ``docs`` with its signed ``fp``, the ``root`` fingerprint of its component and ``component_id``, the smallest document id that links reach.

    Null and blank texts have fingerprint 0 and link like any other.  Rows
    with a null id take part but name no component unless it has no other id.
    ``keep`` names further columns to return.
    """
    rows = saved(fingerprints(docs, [doc_id, *(keep or [])], text, words))
    first = saved(rows.groupBy("fp").agg(F.min(doc_id).alias("first")))
    tree = saved(components(fingerprint_links(first.select("fp"), radius)))
    member = first.join(tree.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = saved(member.groupBy("root").agg(F.min("first").alias("component_id")))
    found = saved(member.join(smallest, "root").select("fp", "root", "component_id"))
    return rows.join(found, "fp")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_duplicate_components(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each component: that of the smallest id, the first as stored if several rows share it.

    The rows are stored with their numbers, by which the search names those to drop.
    """
    docs = numbered(docs, "__row")
    found = near_duplicate_components(docs, ["__row"], doc_id, text, words, radius)
    order = F.struct(F.col(f"`{doc_id}`").isNull().alias("no_id"), F.col(f"`{doc_id}`").alias("id"), F.col("__row").alias("row"))
    stays = saved(found.groupBy("root").agg(F.min(order)["row"].alias("stays")))
    gone = found.join(stays, "root").where("__row != stays").select("__row")
    return docs.join(gone, "__row", "left_anti").drop("__row")
