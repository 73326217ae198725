import hashlib
import os
import random

import pytest
import tiktoken
from text_rows import TEXTS, documents

from barwise.llm.byte_bpe import MergeTransducer, StreamDecoder, decode_ids, encode_texts, read_ranks, token_digest

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    with open(FILE) as f:
        return read_ranks(f.read().splitlines())


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def samples():
    rng = random.Random(8)
    letters = " \n\t\x0b\x1c\x1f\x85\xa0　'stre.,;-_019aeioäéñßжשक日\U0001f600"
    return [*TEXTS, "don't  they've\n\n it's", "a \n b", "  lead", "trail  ", " \n x", *("".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(300)),
            "".join(chr(rng.choice((rng.randrange(32, 0xD800), rng.randrange(0xE000, 0x30000)))) for _ in range(2000))]


def test_ids_match_the_library_and_decode_to_the_text(spark, plain):
    texts = samples()
    docs = documents(spark, list(enumerate(texts)))
    encoded = encode_texts(docs, ["doc_id", "text"], FILE)
    assert all(r.ids == plain.encode_ordinary(r.text or "") for r in encoded.collect())
    assert all(r.decoded == (r.text or "") for r in decode_ids(encoded, ["text"], FILE).collect())
    for r in token_digest(docs, FILE).collect():
        text = texts[r.doc_id] or ""
        ids = plain.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert token_digest(docs.where("false"), FILE).count() == 0


def test_transducer_on_long_pieces(ranks, plain):
    machine, rng = MergeTransducer(ranks), random.Random(9)
    for word in ["a" * 5000, "-" * 3000, "antidisestablishmentarianism" * 20, *("".join(rng.choices("abcest", k=200)) for _ in range(50))]:
        assert machine.encode(word.encode()) == plain.encode_ordinary(word)


def test_streaming_decoder_waits_for_whole_characters(ranks, plain):
    text = "é日\U0001f600 ü" * 5
    single = [ranks[bytes([b])] for b in text.encode()]
    decoder = StreamDecoder({i: b for b, i in ranks.items()})
    parts = [decoder.feed([i]) for i in single]
    assert "".join(parts) + decoder.end() == text and "�" not in "".join(parts)
    decoder.feed(single[:1])
    assert decoder.end() == "�"
