import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from text_rows import TEXTS, documents
from tokenizers import Tokenizer

from barwise.llm.byte_tokens import byte_letters
from barwise.llm.token_alignment import alignment_report, common_ends

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_common_ends_of_any_cuts():
    rng = random.Random(5)
    for n in (1, 2, 5, 40, 500, 3000):
        for share in (0.05, 0.5, 0.95):
            a, b = (np.array(sorted({n, *(k for k in range(1, n) if rng.random() < share)})) for _ in range(2))
            assert a[common_ends(a, b)].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def plain(text, a_model, b_model):
    """Groups of a text by walking over the bytes of both tokenizers."""
    if not text:
        return []
    letters, data = byte_letters(), (" " + text).encode()
    a = [(i, bytes(letters[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text, add_special_tokens=False).ids]
    pieces = [(i, b_model.id_to_piece(i)) for i in b_model.encode(text)]
    b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
    if b"".join(t for _, t in a) != data or b"".join(t for _, t in b) != data:
        return []
    groups, k, ends = [], 0, np.cumsum([len(t) for _, t in b]).tolist()
    own, at, begin = [], 0, 0
    for i, token in a:
        own.append(i)
        at += len(token)
        while ends[k] < at:
            k += 1
        if ends[k] == at:
            groups.append((own, [i for i, _ in b[begin:k + 1]]))
            own, begin = [], k + 1
    return groups


def test_report_matches_a_plain_walk(spark):
    a_model, b_model = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    texts = [*TEXTS, "▁ as text", "<s> <|endoftext|> <0x41>", "漢字かな \U0001f469‍\U0001f680", "tokenization isn't   alignment\n\n\tcode(x) == 12345;", TEXTS[8]]
    rows = list(enumerate(texts))
    groups = [plain(t, a_model, b_model) for t in texts]
    counts = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    want = []
    for k, g in enumerate(groups):
        links = [counts[a[-1], b[-1]] for a, b in g]
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        want.append((k, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g), sum(n == best[b[-1]] for n, (_, b) in zip(links, g)), sum(links),
                     hashlib.sha256(shown.encode()).hexdigest() if g else ""))
    got = sorted(tuple(r) for r in alignment_report(documents(spark, rows), *FILES).collect())
    assert got == want
    assert sum(w[1] > 0 for w in want) > 15 and want[texts.index("▁ as text")][1] == 0


def test_empty_table(spark):
    assert alignment_report(documents(spark).where("false"), *FILES).count() == 0
