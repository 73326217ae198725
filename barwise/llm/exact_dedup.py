"""Exact deduplication by deterministic block naming.

Texts are cut into blocks of a fixed number of bytes.  The different blocks
are sorted into integer names, then adjacent pairs of names are named in the
same way, again and again, until one name is left of each document.  With the
document's length it is its identity: two documents share it only if they are
equal, whatever any hash function does.

Blocks themselves cross the network once, after equal ones have met within
each task.  Names go back to the documents by a short key of 128 bits, which
is first checked to be one-to-one on the blocks at hand; should two different
blocks share a key, another salt is taken.

Copies may be a third of all rows: names are found by aggregates, and the
joins that hand them out have a unique side, so Spark can split a large key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import ascii_lower, numbered, saved

BLOCK = 8192


def _blocks(text: Column, size: int, make) -> Column:
    """Array of ``make(block)`` over the blocks of a text's UTF-8 bytes; an empty text has one empty block."""
    def cut(data):
        last = F.greatest(F.floor((F.octet_length(data) - 1) / size), F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: make(F.substr(data, i * size + 1, F.lit(size))))
    # The text is bound once here; else each block would derive it anew.
    return F.transform(F.array(text.cast("binary")), cut)[0]


def _key(salt: int):
    return lambda block: F.struct(F.xxhash64(block).alias("a"), F.xxhash64(F.lit(salt), block, F.lit(salt)).alias("b"))


def _named(things: DataFrame, columns: list[str]) -> DataFrame:
    """An integer name for each different row: its place in the sorted rows of its partition."""
    return things.distinct().sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id())


def block_identities(docs: DataFrame, text: Column, columns: list[Column], size: int = BLOCK, row: Column | None = None) -> DataFrame:
    """``columns`` of every row with its ``row`` number, ``n_bytes`` and ``identity``: equal in both if and only if the texts are equal.

    Rows are numbered here unless ``row`` has their numbers.
    """
    for salt in range(1 << 16):
        short = _key(salt)
        blocks = docs.select(F.explode(_blocks(text, size, lambda b: b)).alias("block"))
        names = saved(_named(blocks, ["block"]).select(short(F.col("block")).alias("key"), "name"))
        if not names.groupBy("key").count().where("count > 1").head(1):
            break
    rows = saved(docs.select((F.monotonically_increasing_id() if row is None else row).alias("row"), F.octet_length(text).alias("n_bytes"),
                             _blocks(text, size, short).alias("keys"), *columns))
    cells = rows.select("row", F.posexplode("keys").alias("at", "key")).join(names, "key").select("row", "at", "name")
    longest = rows.agg(F.max(F.size("keys"))).head()[0] or 1
    done = None
    if longest > 1:
        cells = saved(cells.join(rows.select("row", F.size("keys").alias("left")), "row"))
        done = cells.where("left = 1").select("row", "name")
        cells = cells.where("left > 1")
        while longest > 1:
            pairs = cells.groupBy("row", F.floor(F.col("at") / 2).cast("int").alias("at"), F.ceil(F.col("left") / 2).cast("int").alias("left")).agg(
                F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("first"),
                F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"))
            pairs = saved(pairs)
            names = saved(_named(pairs.select("first", "second"), ["first", "second"]))
            cells = pairs.join(names, ["first", "second"]).select("row", "at", "left", "name")
            longest = -(-longest // 2)
            done = done.unionByName(cells.where("left = 1").select("row", "name"))
            cells = cells.where("left > 1")
    else:
        done = cells.select("row", "name")
    return rows.drop("keys").join(done.withColumnRenamed("name", "identity"), "row")


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = BLOCK, row: Column | None = None) -> DataFrame:
    """One row per document with the row that stays of those with equal texts.

    Texts are equal if they are the same after A-Z became lower case; null
    counts as empty.  The row with the largest id stays; of rows that share
    id and text, the first as stored.  Rows with a null id stay only if no
    other copy has one.  Other columns of ``docs`` are not read, but for the
    row numbers if ``row`` has them.
    """
    normal = ascii_lower(F.col(f"`{text}`"))
    rows = block_identities(docs, normal, [F.col(f"`{doc_id}`").alias("doc_id"), F.sha2(normal, 256).alias("text_sha256")], size, row)
    # Document lengths of one level could meet in one name, so the length belongs to the key.
    rows = saved(rows)
    best = rows.groupBy("n_bytes", "identity").agg(
        F.max(F.struct("doc_id", (-F.col("row")).alias("row"))).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(saved(best), ["n_bytes", "identity"]).select(
        "row", "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == -F.col("keep.row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts.

    The rows are stored with their numbers, by which the search names those to drop.
    """
    docs = numbered(docs, "__row")
    gone = find_copies(docs, doc_id, text, row=F.col("__row")).where("not kept").select(F.col("row").alias("__row"))
    return docs.join(gone, "__row", "left_anti").drop("__row")
