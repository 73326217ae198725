"""Turn conversations with typed content into training text.

Each turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``.  A visitor flattens
the turn's content parts in order: text is kept, an image, audio or document
part becomes a placeholder (``<|image|>``), and its reference and the number
of tokens it expands to are recorded in the same order, so the k-th
placeholder of a conversation belongs to its k-th attachment.

Strings that a tokenizer may read as control tokens (``<|...``, ``<s>``,
``</s>``, ``[INST]``, ``[/INST]``) are escaped inside texts by a backslash
after their first character, one more where there are some already, so
``unescape`` gives back the exact text.

A conversation is one training example, so it ends up as one row; nothing else
is gathered.  Turns sort by turn number (null first), then role and content;
repeated rows stay repeated turns.  Null texts, roles and parts count as
empty; rows with a null conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

#: What may follow "<" or "[" in a control token.
CONTROL = r"(?=\||/?s>|/?INST\])"

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2")


def text_part(text: Column) -> Column:
    """A content list with one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"))).cast("array<struct<type:string,text:string>>")


def _field(part: Column, fields: set[str], name: str, kind: str) -> Column:
    return part[name].cast(kind) if name in fields else F.lit(None).cast(kind)


def format_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts", learn: str = "assistant", patch: int = 28,
                         audio_rate: float = 25.0, page_tokens: int = 1024) -> DataFrame:
    """One row per conversation, from one row per turn.

    ``parts`` is an array of structs with ``type`` and any of the fields of
    ``PART``.  An image expands to one token for each ``patch`` x ``patch``
    pixels, audio to ``audio_rate`` tokens a second, a document to
    ``page_tokens`` a page; a part of unknown size counts one token.

    Returns the conversation id, ``formatted``, ``n_turns``, ``loss_spans``
    (turn index, offset in the turn's text after its start marker, and start
    and end in ``formatted``, in code points; the texts of role ``learn``) and
    ``attachments`` (turn index, part index, type, reference, tokens).
    Columns of ``turns`` other than the named ones are not read.
    """
    fields = set(turns.schema[parts].dataType.elementType.names)

    def kind(p):
        return F.lower(F.coalesce(p["type"], F.lit("text")))

    def visit(p):
        return F.when(kind(p) == "text", escape(F.coalesce(_field(p, fields, "text", "string"), F.lit("")))).otherwise(
            F.concat(F.lit("<|"), F.regexp_replace(kind(p), r"[^a-z0-9_]", "_"), F.lit("|>")))

    def tokens(p):
        get = lambda name, t: _field(p, fields, name, t)
        size = (F.when(kind(p) == "image", F.ceil(get("width", "double") / patch) * F.ceil(get("height", "double") / patch))
                .when(kind(p) == "audio", F.ceil(get("seconds", "double") * audio_rate))
                .when(kind(p) == "document", get("pages", "long") * page_tokens))
        return F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long")

    rows = turns.select(
        F.col(f"`{conv}`").alias("conv"), F.col(f"`{turn}`").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
        F.coalesce(F.filter(F.col(f"`{parts}`"), lambda p: p.isNotNull()), F.array().cast(turns.schema[parts].dataType)).alias("parts"))
    # The header ends at the first line end, so one inside a role is written as \n.
    header = F.replace(F.replace(escape(F.col("role")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    rows = rows.select(
        "conv", "turn", "role", F.concat(header, F.lit("\n")).alias("header"),
        F.array_join(F.transform("parts", visit), "").alias("body"),
        F.filter(F.transform("parts", lambda p, i: F.struct(
            i.alias("part"), kind(p).alias("type"), _field(p, fields, "ref", "string").alias("ref"), tokens(p).alias("tokens"))),
            lambda a: a["type"] != "text").alias("attached"))
    rows = rows.withColumn("piece", F.concat(F.lit(START), "header", "body", F.lit(END)))

    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "body")
    rows = rows.withColumn("n", F.row_number().over(order) - 1).withColumn(
        "at", F.sum(F.length("piece").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("piece"))
    start = F.col("at") + len(START) + F.length("header")
    one = F.struct(
        "n", "piece",
        F.when(F.col("role") == learn, F.struct(
            F.col("n").alias("turn"), F.length("header").alias("offset"),
            start.alias("start"), (start + F.length("body")).alias("end"))).alias("span"),
        F.transform("attached", lambda a: F.struct(F.col("n").alias("turn"), a["part"].alias("part"), a["type"].alias("type"),
                                                   a["ref"].alias("ref"), a["tokens"].alias("tokens"))).alias("attached"))
    whole = rows.groupBy("conv").agg(F.array_sort(F.collect_list(one), lambda a, b: a["n"] - b["n"]).alias("t"))
    return whole.select(
        F.col("conv").alias(conv), F.array_join("t.piece", "").alias("formatted"), F.size("t").cast("long").alias("n_turns"),
        F.filter("t.span", lambda s: s.isNotNull()).alias("loss_spans"), F.flatten("t.attached").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) read back from formatted text; placeholders stay in the text."""
    def back(piece):
        header = F.substring_index(piece, "\n", 1)
        # \\ first becomes a character that no text may hold, so \\n is not taken for a line end.
        role = F.replace(F.replace(F.replace(header, F.lit("\\\\"), F.lit("\0")), F.lit("\\n"), F.lit("\n")), F.lit("\0"), F.lit("\\"))
        return F.struct(unescape(role).alias("role"),
                        unescape(F.substr(piece, F.length(header) + 2, F.length(piece) - F.length(header) - 1 - len(END))).alias("text"))
    return F.transform(pieces(formatted), back)


def pieces(formatted: Column) -> Column:
    """The turns of formatted text, each without its start marker."""
    parts = F.split(formatted, r"<\|im_start\|>")
    return F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0)))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    def take(turns):
        return F.array_join(F.transform(loss_spans, lambda s: unescape(
            F.substr(turns[s["turn"]], s["offset"] + 1, (s["end"] - s["start"]).cast("int")))), "")
    return F.transform(F.array(pieces(formatted)), take)[0]


def format_digest(turns: DataFrame) -> DataFrame:
    """Format plain text turns (conv_id, turn, role, text) and digest what can be read back from the output."""
    done = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    said = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = learned_text(F.col("formatted"), F.col("loss_spans"))
    return done.select("conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
                       F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
