import random
import re
from collections import defaultdict

from barwise.llm.html_extract import PAGES, extract_main_text, main_text, page_texts

MENU = "<div class='m'><ul><li><a href='/a'>Home</a><li><a href='/b'>About</a></ul></div>"


def test_templates_of_a_host_go(spark):
    page = lambda k, host: f"<html><body>{MENU}<div><p>Story {k} of the day.</p><div><p>It goes on.</p></div></div><table><tr><td>Call us</table></body></html>"
    rows = [(k, f"https://Big.example:8080/{k}", page(k, "big")) for k in range(40)] + [(100, "http://small.example/", page(100, "small")), (101, None, page(101, "")),
            (102, "http://big.example", None), (103, "http://big.example", ""), (3, "https://big.example/3", page(3, "big"))]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id bigint, url string, html string, template string, host int")
    got = [(r.page_id, r.text) for r in page_texts(pages).collect()]
    assert len(got) == len(rows)
    for k, text in got:
        if k >= 102:
            assert text == ""
        elif k >= 100:  # too few pages to know a template
            assert text == f"Home\nAbout\nStory {k} of the day.\nIt goes on.\nCall us"
        else:
            assert text == f"Story {k} of the day."  # the inner box recurs as well
    assert extract_main_text(pages.where("false"), ["page_id"]).count() == 0


def test_copies_of_a_page_are_no_template(spark):
    bare = f"<body>{MENU}<div><p>The only story.</p><table><tr><td>1</table></div></body>"
    marked = "<body><article><p>Another story.</p><ul><li>x</ul></article></body>"
    rows = [(k, f"http://{h}.example/{k}", page) for h, page in (("bare", bare), ("marked", marked)) for k in range(30)]
    got = page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {(r.url[7:11], r.text) for r in got} == {("bare", "Home\nAbout\nThe only story.\n1"), ("mark", "Another story.\nx")}


def test_templates_do_not_depend_on_the_size_of_the_host(spark):
    rows = [(k, f"http://big.example/{k}", f"<body>{MENU if k < 12 else ''}<p>Story {k}.</p></body>") for k in range(200)]
    got = page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {k: f"Story {k}." for k in range(200)}


def test_marked_articles():
    html = """<!doctype html><title>no</title><header>Logo</header><nav>Menu</nav><main><article class=post><header><h1>A  title</h1></header>
      <p>One &amp; two&nbsp;<b>bo</b>ld<br>next<p>Three<script>x("</p>")</script> &lt;b&gt;<!-- no --><aside>See also</aside><form>Mail <input></form>
      <ul><li>x<li>y</ul></article><section class="comments"><article>First!</article></section></main><footer>(c)</footer>"""
    assert main_text(html) == "A title\nOne & two bold next\nThree <b>\nx\ny"


def test_class_names_drop_no_text():
    for name in ("post comments-open", "hentry category-social"):
        assert main_text(f"<article class='{name}'><p>Text</p><div class=notice>Mind this</div></article>") == "Text\nMind this"
    assert main_text("<div class='layout has-sidebar'><p>All of the text</p></div><p>End</p>") == "All of the text\nEnd"
    assert main_text("<div class='site comments-open'><article>All of the text</article></div><article>More</article>") == "All of the text\nMore"
    assert main_text("<main><p>A longer text</p><div id=comments><p>First!</p></div></main><div role=navigation>Menu</div>") == "A longer text"


def test_broken_and_odd_markup():
    assert main_text("") == main_text("<") .strip("<") == main_text("<!-- open") == main_text("<script>var x = 1") == ""
    assert main_text("plain text\n with   space") == "plain text with space"
    assert main_text("<p>a</div></b>b<p>c") == "a b\nc".replace("a b", "ab")
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"
    assert main_text("<p>1 < 2 and 3 > 2</p>") == "1 < 2 and 3 > 2"
    assert main_text("<p title='a > b'>quoted</p>") == "quoted"


def test_small_boxes_named_as_clutter_go():
    story = "<p>" + "A long story. " * 9 + "</p>"
    text = ("A long story. " * 9).strip()
    notes = "<div class=notice>Mind this</div><div class='box ad-banner'>Buy</div><section id=sidebar><p>More</section>"
    assert main_text(f"<article>{story}{notes}</article>") == main_text(f"<body>{notes}{story}") == text
    # Names of boxes around the text, or of which clutter is a part only, say nothing.
    assert main_text(f"<div class=sidebar>{story}</div><p>End") == text + "\nEnd"
    assert main_text(f"{story}<div class='has-sidebar ad-free'>Text</div>") == text + "\nText"
    assert main_text(f"<div class=notice><article>{story}</article></div>") == text


def test_counts_agree_with_a_plain_version(spark):
    rng = random.Random(4)
    boxes = [f"<{tag}><p>Box {k}</p></{tag}>" for k, tag in enumerate(["div", "table", "ul", "section"] * 8)]
    pages = []
    for k in range(150):
        host = rng.choice(["a.example", "b.example", "c.example"])
        some = [b for i, b in enumerate(boxes) if rng.random() < 1 / (1 + i % 9)]
        pages.append((k, host, [*some, f"<p>Story {k // 2}</p>"]))  # some pages of a host are alike but for their boxes
    texts = defaultdict(set)
    for _, host, parts in pages:
        for part in parts:
            texts[host, part].add(tuple(parts))
    want = {k: "\n".join(re.sub("<[^>]*>", "", p) for p in parts if p.startswith("<p>") or len(texts[host, p]) < PAGES) for k, host, parts in pages}
    rows = [(k, f"http://{host}/{k}", f"<body>{''.join(parts)}</body>") for k, host, parts in pages]
    got = page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == want and any(len(t) < PAGES for t in texts.values())
