import hashlib
import re

import pytest
from text_rows import TEXTS, documents

from barwise.llm.pii import KINDS, find_disguised, find_plain, personal_data_report, redact_personal_data

# All persons, addresses and numbers here are made up for the tests.
SAMPLES = [
    "write to ann.lee+x@mail.example.com, or a@b@c.de", "@x.y a@b a@-.-. me@here.example_com", "10.0.0.1 256.1.1.1 1.2.3.4.5 0001.2.3.004", "1.1.1.999 2.2.2.2",
    "4111 1111 1111 1111 and 4111-1111-1111-1112", "4111111111111111 4111 1111 1111 1111", "call +1 (555) 010-9999 or +49.30.1234567", "+1 +22 +333 (", "+" * 50 + "1 2 3 4 5 6 7 8 9",
    "\U0001f600 bo@example.org", "0" * 30, "card 5500 0000 0000 0004.", "a@b.c@d.e",
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    """Each kind by its direct pattern: match first, then drop what fails."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(k, *m.span()) for k, (p, ok) in enumerate(checks) for m in re.finditer(p, text) if ok(m)]


def test_plain_finds_match_direct_patterns(spark):
    texts = SAMPLES + TEXTS
    got = {r.doc_id: r for r in personal_data_report(documents(spark, list(enumerate(texts)))).collect()}
    for i, t in enumerate(texts):
        want = plain(t or "")
        line = ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in want)
        assert got[i].base_sha256 == hashlib.sha256(line.encode()).hexdigest(), t
        assert [got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone] == [sum(k == j for k, _, _ in want) for j in range(4)]


@pytest.mark.parametrize("kind,before,hidden", [
    ("email", "write to ", "ann (at) example (dot) com"), ("email", "", "ann [at] example [dot] com"), ("email", "mail ", "ann at example dot com"),
    ("email", "", "аnn@exаmple.com"), ("email", "\U0001f600 ", "an​n@example.com"), ("email", "", "ａｎｎ＠example.com"),
    ("phone", "ring ", "plus one five five five zero one zero nine nine nine nine"), ("phone", "", "+1 five five five 010 9999"),
    ("ip", "host ", "ten"), ("ip", "host ", "10 (dot) 0 (dot) 0 (dot) 1"), ("card", "", "four one one one 1111 1111 1111"),
])
def test_disguises_map_back_to_the_source(kind, before, hidden):
    text = f"{before}{hidden}, thanks"
    found = find_disguised(text, find_plain(text))
    want = [] if hidden == "ten" else [(KINDS.index(kind), len(before), len(before) + len(hidden))]
    assert found == want


@pytest.mark.parametrize("text", ["we met at noon, and no dot was left", "one, two, three and four", "at the dot on the map", "he is at home (at last)", "seven eight nine people"])
def test_ordinary_writing_is_left_alone(text):
    assert find_plain(text) + find_disguised(text, []) == []


def test_redaction(spark):
    rows = [(1, "ann@example.com and ann (at) example (dot) com"), (2, None), (3, ""), (4, "clean")]
    docs = documents(spark, rows)
    out = redact_personal_data(docs)
    assert out.schema.names == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {1: "<EMAIL> and <EMAIL>", 2: None, 3: "", 4: "clean"}
    assert redact_personal_data(docs.where("false")).count() == 0
