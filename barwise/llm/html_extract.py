"""Extract the main text of web pages by removing site templates.

Element subtrees that many pages of a host share are its template: menus,
footers, banners, share boxes.  One pass over the pages hashes the subtrees of
box elements, Spark counts with how many different texts of the host each
occurs, so that copies of a page count once, and a second pass drops those that recur, together with what its tag or role
declares as no part of the text.

If a page marks its article, the text is taken from there and headings and
paragraphs in it always stay, however often they recur.  What holds an article
is never a template.  Class names drop only comments beside an article and small
boxes named as notices or adverts, for sites use the same words around their text.
"""

from __future__ import annotations

import re
from html import unescape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import map_texts, saved

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|noscript|iframe|template)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"<]*"|'[^'<]*'|["'])*+)>"""
    r"|<[!?][^<>]*>", re.S | re.I)
ROLE = re.compile(r"""(?<![\w-])role\s*=\s*["']?\s*([a-z]+)""", re.I)
MARKS = re.compile(r"""(?<![\w-])(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end a line of text.
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
#: Blocks whose subtrees may be a template, wherever they are.
BOX = frozenset("aside details dialog div dl fieldset figure footer form header menu nav ol search section table ul".split())
#: Elements that never hold main text.
DROPPED = frozenset("aside button dialog fieldset footer form head menu nav object search select svg".split())
#: Roles that say the same.
ROLES = frozenset("alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in the class or id of a box of comments.
COMMENTS = frozenset("comment comments disqus replies".split())
#: A box is clutter if one of its class names or its id is made of these words only, and it is small.
CLUTTER = frozenset("ad ads advert adverts advertisement banner cookie notice notices promo promoted sidebar sponsored".split())
#: An open paragraph or item ends where one of these begins.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

#: A subtree is a template from so many different texts of a host on, however many pages the host has.
PAGES = 10


class _Node:
    __slots__ = ("tag", "start", "end", "parent", "first", "last", "holds_article", "declared", "hidden", "in_article", "comments", "clutter", "size")


def parse(html: str) -> tuple[list[_Node], list[tuple[_Node, str | None]]]:
    """Elements in page order, and the text: (innermost element, text), None for the end of a line."""
    root = _Node()
    root.tag, root.start, root.end, root.parent = "", 0, len(html), None
    root.holds_article = root.declared = root.hidden = root.in_article = root.comments = False
    nodes, texts, open_, done = [], [], root, 0

    def close(node, at):
        nonlocal open_
        while open_ is not node.parent:
            open_.end = at
            if open_.tag in BLOCK:
                texts.append((open_.parent, None))
            open_ = open_.parent

    def innermost(tags, until=BOX | {"article", "main", "body"}):
        node = open_
        while node is not root and node.tag not in tags:
            if node.tag in until:
                return None
            node = node.parent
        return None if node is root else node

    for m in TOKEN.finditer(html):
        if m.start() > done:
            texts.append((open_, html[done:m.start()]))
        done = m.end()
        tag = m[3]
        if not tag:
            continue
        tag = tag.lower()
        if m[2]:
            # An end tag closes its element and what is open in it, but no box from inside another.
            node = innermost((tag,), frozenset() if tag in BLOCK else BLOCK - {"p"})
            if node:
                close(node, m.end())
            elif tag == "p" or tag == "br":
                texts.append((open_, " "))
            continue
        if tag in BLOCK:
            if (node := innermost(("p",))) is not None:
                close(node, m.start())
            texts.append((open_, None))
        if tag in CLOSES and (node := innermost(CLOSES[tag])) is not None:
            close(node, m.start())
        if tag in VOID or m[4].endswith("/") and tag not in BLOCK:
            texts.append((open_, None if tag in BLOCK else " " if tag in ("br", "img", "wbr") and tag != "wbr" else ""))
            continue
        node = _Node()
        node.tag, node.start, node.end, node.parent, node.holds_article = tag, m.start(), len(html), open_, False
        node.in_article = open_.in_article or tag in ("article", "main")
        node.declared = tag in DROPPED or tag == "header" and not open_.in_article or bool(m[4]) and tag not in (
            "html", "body", "main", "article") and (role := ROLE.search(m[4])) is not None and role[1].lower() in ROLES
        node.comments = bool(m[4]) and tag in BOX and any(
            not COMMENTS.isdisjoint(re.split(r"[^a-z0-9]+", "".join(x).lower())) for x in MARKS.findall(m[4]))
        node.clutter = bool(m[4]) and tag in BOX and any(_is_clutter(name) for x in MARKS.findall(m[4]) for name in "".join(x).lower().split())
        node.hidden = open_.hidden or node.declared
        nodes.append(node)
        open_ = node
    if done < len(html):
        texts.append((open_, html[done:]))
    if any(n.comments or n.clutter for n in nodes):
        _declare_named(root, nodes, texts)
    # Comments may be articles as well; one in a declared box only counts if there is none elsewhere.
    articles = [n for n in nodes if n.tag in ("article", "main") and not n.declared]
    articles = [n for n in articles if not n.hidden] or [n for n in articles if not n.parent.in_article]
    main = {id(n) for n in articles}
    for node in nodes:
        node.in_article = node.parent.in_article
        if id(node) in main:
            node.in_article = True
            while node is not None and not node.holds_article:
                node.holds_article = True
                node = node.parent
    return nodes, texts


def _is_clutter(name: str) -> bool:
    words = set(re.split(r"[^a-z]+", name)) - {""}
    return bool(words) and words <= CLUTTER


def _declare_named(root: _Node, nodes: list[_Node], texts: list[tuple[_Node, str | None]]) -> None:
    """Declare boxes named as clutter, and those named as comments if there is an article outside them.

    A box that holds most of the page's text stays.
    """
    root.size = 0
    for node in nodes:
        node.size = 0
    for node, text in texts:
        if text and not node.hidden:
            node.size += len(text.strip())
    for node in reversed(nodes):
        node.parent.size += node.size
    for node in nodes:
        if node.clutter and 2 * node.size <= root.size:
            node.declared = True
        node.hidden = node.hidden or node.declared or node.parent.hidden
    boxes = [n for n in nodes if n.comments and 2 * n.size <= root.size]
    found = {id(n) for n in boxes}
    for node in nodes:
        node.comments = node.parent.comments or id(node) in found
    if any(n.tag in ("article", "main") and not n.comments and not n.hidden for n in nodes):
        for node in boxes:
            node.declared = True
        for node in nodes:
            node.hidden = node.hidden or node.comments


def _hash(text: str) -> int:
    import xxhash

    x = xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))
    return x - (1 << 64) if x >> 63 else x


def box_hashes(html: str) -> tuple[int, list[int]]:
    """A hash of a page's text, and one of each different box subtree that may belong to a template."""
    nodes, texts = parse(html)
    return _hash(_join_text(html, nodes, texts)), list({_hash(html[n.start:n.end]) for n in nodes if n.tag in BOX and not n.holds_article and not n.declared})


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """Blocks of main text in page order, each on its line; ``template`` has hashes of subtrees to drop."""
    return _join_text(html, *parse(html), template)


def _join_text(html: str, nodes: list[_Node], texts: list[tuple[_Node, str | None]], template: frozenset[int] = frozenset()) -> str:
    has_article = any(n.holds_article for n in nodes)
    dropped = {}
    for n in nodes:
        up = n.parent
        dropped[id(n)] = dropped.get(id(up), False) or n.declared and not n.holds_article or (
            bool(template) and n.tag in BOX and not n.holds_article
            and _hash(html[n.start:n.end]) in template)
    lines, line = [], []
    for node, text in [*texts, (None, None)]:
        if text is None:
            if line and (joined := " ".join(unescape("".join(line)).split())):
                lines.append(joined)
            line = []
        elif not dropped.get(id(node), False) and (node.in_article or not has_article):
            line.append(text)
    return "\n".join(lines)


def host(url):
    """Column: host of an address, in lower case without port; null if there is none."""
    found = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(found != "", found)


def _page_key(url: str, html: str) -> list[Column]:
    """Host and 128 bits of a page's source, by which its template is looked up."""
    source = F.col(f"`{html}`").cast("string")
    return [host(F.col(f"`{url}`")).alias("__host"), F.xxhash64(source).alias("__a"), F.xxhash64(F.lit(1), source, F.lit(1)).alias("__b")]


def page_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(__host, __a, __b, __template): hashes of the subtrees of each different page that recur with many different texts of its host."""
    def make():
        return lambda texts: list(zip(*(box_hashes(t) for t in texts))) or [[], []]

    key = ["__host", "__a", "__b"]
    sources = pages.where(F.col(f"`{html}`").isNotNull()).select(*_page_key(url, html), F.col(f"`{html}`").alias("html")).where("__host is not null")
    boxes = saved(map_texts(sources, "html", key, "content bigint, boxes array<bigint>", make)).select(*key, "content", F.explode("boxes").alias("box"))
    counts = boxes.select("__host", "box", "content").distinct().groupBy("__host", "box").count()
    # Stored, so that Spark can split the pages of a large host in the joins.
    common = saved(counts.where(F.col("count") >= PAGES).select("__host", "box"))
    return saved(boxes.join(common, ["__host", "box"]).groupBy(*key).agg(F.collect_set("box").alias("__template")))


def extract_main_text(pages: DataFrame, keep: list[str], url: str = "url", html: str = "html") -> DataFrame:
    """``keep`` columns of every page with ``text``, its main text; empty if the page is null or has none.

    Pages without a host have no template.
    """
    templates = page_templates(pages, url, html)
    joined = pages.select("*", *_page_key(url, html)).join(templates, ["__host", "__a", "__b"], "left")

    def make():
        return lambda texts, found: [[main_text(t, frozenset(f or ())) if t else "" for t, f in zip(texts, found)]]

    return map_texts(joined, html, keep, "text string", make, ["__template"])


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page and its length."""
    return extract_main_text(pages, ["page_id", "url"]).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
