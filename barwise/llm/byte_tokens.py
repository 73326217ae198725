"""Token ids of whole texts from a byte-level BPE model file.

The file is that of the ``tokenizers`` library.  Its vocabulary is handed to
``tiktoken``, which gives the same ids in a fifth of the time.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: How byte-level BPE splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space this long overrun the stack of tiktoken's pattern search.
LONG_SPACE = 100_000
SPACES = re.compile(r"\s{%d}" % LONG_SPACE)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: printable Latin-1 for itself, the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def token_bytes(model: str) -> dict[bytes, int]:
    """Bytes of every token of a model file's text, without the special tokens."""
    parsed, letters = json.loads(model), byte_letters()
    special = {t["content"] for t in parsed["added_tokens"]}
    return {bytes(map(letters.__getitem__, token)): k for token, k in parsed["model"]["vocab"].items() if token not in special}


@lru_cache(maxsize=1)
def text_encoder(model: str) -> Callable[[str], np.ndarray]:
    """Function from a text to its ids (unsigned 32 bits), special tokens' strings being plain text.

    A Python worker keeps it for later tasks: a new one each time takes memory that does not come back.
    """
    import tiktoken
    from tokenizers import Tokenizer

    fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=token_bytes(model), special_tokens={})

    @lru_cache(maxsize=1)
    def plain() -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(model)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(text: str) -> np.ndarray:
        if len(text) >= LONG_SPACE and SPACES.search(text):
            return np.array(plain().encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return np.array(fast.encode_ordinary(text), dtype=np.uint32)

    return encode
