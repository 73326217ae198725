import os
import random

import numpy as np
from text_rows import documents
from tokenizers import Tokenizer

from barwise.llm.byte_tokens import text_encoder
from barwise.llm.packing import RoomTree, pack_documents, pack_group

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_id_lies_in_one_piece_without_padding(spark):
    rows = [*enumerate(["", None, "short", "word " * 5000, "a b  c \n d", "<|endoftext|> as text", "\U0001f600 é"]), (2, "short"), (None, "no id")]
    docs = documents(spark, rows)
    pieces = pack_documents(docs, ["row", "doc_id", "start"], FILE).collect()
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    for k, (_, text) in enumerate(rows):
        own = sorted((p.start, p.length, p.doc_tokens, p.ids) for p in pieces if p.row == k)
        ids = np.concatenate([np.frombuffer(p[3], dtype="<u4") for p in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p[0] for p in own] == np.cumsum([0, *(p[1] for p in own)])[:-1].tolist() and own[0][2] == len(ids)
    check_sequences([(p.sequence_id, p.offset, p.length) for p in pieces], 2048)


def test_long_white_space_gives_the_same_ids():
    with open(FILE) as f:
        encode = text_encoder(f.read())
    tokenizer = Tokenizer.from_file(FILE)
    for text in ("a" + " " * 1_000_000 + "b", "\n" * 400_000, "x" * 300_000, "\u6f22" * 50_000):
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def check_sequences(pieces, length):
    """Offsets without gaps, and every sequence full or as long as a power of two."""
    ends = {}
    for s, offset, n in sorted(pieces):
        assert offset == ends.get(s, 0) and n > 0
        ends[s] = offset + n
    assert all(n <= length and n & (n - 1) == 0 for n in ends.values())
    return ends


def test_groups_of_any_lengths():
    rng = random.Random(3)
    for n in (1, 2, 3, 50, 400):
        lengths = [rng.choice((1, 2, 63, 64, 65, 128, rng.randint(1, 500))) for _ in range(n)]
        pieces = pack_group(lengths, 64)
        ends = check_sequences([(s, o, k) for _, _, k, s, o in pieces], 64)
        assert sum(ends.values()) == sum(lengths) and sum(e < 64 for e in ends.values()) <= 6
        for doc, total in enumerate(lengths):
            own = sorted((start, k) for d, start, k, _, _ in pieces if d == doc)
            assert sum(k for _, k in own) == total and [s for s, _ in own] == np.cumsum([0, *(k for _, k in own)])[:-1].tolist()


def test_room_tree_finds_the_first_fit():
    rng, room, tree = random.Random(4), [100] * 300, RoomTree(300, 100)
    for _ in range(300):
        need = rng.randint(1, 100)
        first = next(k for k, r in enumerate(room) if r >= need)
        room[first] -= need
        assert tree.place(need) == first


def test_empty_table(spark):
    assert pack_documents(documents(spark).where("false"), ["doc_id"], FILE).count() == 0
