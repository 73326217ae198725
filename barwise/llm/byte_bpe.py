"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

The merge table is compiled, as far as texts need it, into a deterministic
transducer.  Its states hold every way in which a token may be under way: the
token before it and the place in the trie of token bytes.  For each byte read
there is exactly one token with which the best encoding so far may end.  As
soon as a single way is left alive, no later byte can change what came before,
and the tokens up to there are emitted; the lookahead is thus bounded by the
longest token.  Short pieces of text run through it side by side in numpy
arrays; their own end bounds the lookahead.

The reader of ids is a state machine as well: it gives out text as soon as its
UTF-8 bytes are complete, whatever the token boundaries are.
"""

from __future__ import annotations

import base64
from functools import cache, lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import map_texts

#: White space as tokenizers take it; Python's \s has some control characters more.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How a text is split before merging.
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"

#: States kept by one Python worker, and pieces of at most ``SHORT`` bytes with their ids.
STATES = 200_000
PIECES = 300_000
#: Longest piece, in bytes, that runs side by side with others.
SHORT = 48
#: Characters of text that are split at a time.
BATCH = 1 << 20


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Token bytes and ids from lines of a rank file: base64, a space, the rank."""
    return {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}


class StepTable:
    """Steps of a transducer by state and byte, looked up for whole arrays: a hash table with open addresses."""

    def __init__(self, bits: int = 16):
        self.bits, self.used = bits, 0
        self.keys = np.full(1 << bits, -1, dtype=np.int64)
        self.state = np.zeros(1 << bits, dtype=np.int32)
        self.token = np.zeros(1 << bits, dtype=np.int32)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key lies, or the free slot in which it belongs."""
        slots = (keys * 0x9E3779B97F4A7C1 & 0xFFFFFFFFFFFF) >> (48 - self.bits)
        taken = self.keys[slots]
        left = np.flatnonzero((taken != keys) & (taken >= 0))
        while left.size:
            slots[left] = slots[left] + 1 & (1 << self.bits) - 1
            taken = self.keys[slots[left]]
            left = left[(taken != keys[left]) & (taken >= 0)]
        return slots

    def add(self, keys: np.ndarray, state: np.ndarray, token: np.ndarray) -> None:
        """Put in new keys, each once."""
        if 2 * (self.used + len(keys)) > len(self.keys):
            full = self.keys >= 0
            rows = self.keys[full], self.state[full], self.token[full]
            self.__init__((4 * (self.used + len(keys))).bit_length())
            self.add(*rows)
        while len(keys):
            slots = self.slots(keys)
            # Of keys that want the same slot one gets it.
            _, first = np.unique(slots, return_index=True)
            at = slots[first]
            self.keys[at], self.state[at], self.token[at] = keys[first], state[first], token[first]
            self.used += len(first)
            keys, state, token = (np.delete(x, first) for x in (keys, state, token))


class MergeTransducer:
    """Encodes bytes by ranked merges; ``ranks`` needs every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {i: b for b, i in ranks.items()}
        self.size = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.size[list(self.bytes_of)] = [len(b) for b in self.bytes_of.values()]
        self.trie: dict[int, int] = {}
        self.token_at = [-1]
        for token, rank in ranks.items():
            node = 0
            for b in token:
                key = node << 8 | b
                node = self.trie.get(key, -1)
                if node < 0:
                    node = self.trie[key] = len(self.token_at)
                    self.token_at.append(-1)
            self.token_at[node] = rank
        self.inner = {key >> 8 for key in self.trie}
        self.follows = cache(self._follows)
        self.halves = cache(self._halves)
        self._forget()

    def _forget(self) -> None:
        self.steps: dict[int, tuple[int, int, bool]] = {}
        self.table = StepTable()
        self.ways: list[tuple] = []
        self.number: dict[tuple, int] = {}
        self.start = self._state(((-1, 0),))

    def _state(self, ways: tuple) -> int:
        if ways not in self.number:
            self.number[ways] = len(self.ways)
            self.ways.append(ways)
        return self.number[ways]

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens of whose merge this one came; None for a byte."""
        parts = [self.bytes_of[token][i:i + 1] for i in range(len(self.bytes_of[token]))]
        if len(parts) == 1:
            return None
        while len(parts) > 2:
            _, i = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _edge(self, token: int, side: int) -> list[int]:
        """What stood at the token's left (0) or right (1) end, from the byte up to the token."""
        found = [token]
        while half := self.halves(found[-1]):
            found.append(half[side])
        return found[::-1]

    def _follows(self, left: int, right: int) -> bool:
        """Whether the border between two tokens outlives all merges."""
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            next_a = a[i + 1] if i + 1 < len(a) else 1 << 40
            next_b = b[j + 1] if j + 1 < len(b) else 1 << 40
            across = self.ranks.get(self.bytes_of[a[i]] + self.bytes_of[b[j]])
            # Of equal merges the one further left comes first.
            if across is not None and across < next_a and across <= next_b:
                return False
            if next_a == next_b == 1 << 40:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1

    def _step(self, state: int, byte: int) -> tuple[int, int, bool]:
        """Next state, the token that ends here, and whether all before is settled."""
        ways, ends = [], -1
        for before, node in self.ways[state]:
            node = self.trie.get(node << 8 | byte, -1)
            if node < 0:
                continue
            token = self.token_at[node]
            if ends < 0 <= token and (before < 0 or self.follows(before, token)):
                ends = token
            if node in self.inner:
                ways.append((before, node))
        return self._state((*ways, (ends, 0))), ends, not ways

    def encode(self, data: bytes) -> list[int]:
        """Ids of ``data``, settled as it is read."""
        if len(self.ways) > STATES:
            self._forget()
        out: list[int] = []
        pending: list[int] = []
        state = self.start
        steps = self.steps
        for byte in data:
            key = state << 8 | byte
            if key not in steps:
                steps[key] = self._step(state, byte)
            state, token, settled = steps[key]
            pending.append(token)
            if settled:
                self._emit(pending, out)
        if pending:
            self._emit(pending, out)
        return out

    def encode_all(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit numbers; none may be longer than ``SHORT``."""
        if len(self.ways) > STATES:
            self._forget()
        size = np.array([len(p) for p in pieces], dtype=np.int64)
        order = np.argsort(-size, kind="stable")
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        begin = (np.cumsum(size) - size)[order]
        size = size[order]
        ends = np.zeros((len(pieces), SHORT), dtype=np.int32)
        state = np.full(len(pieces), self.start, dtype=np.int64)
        for at in range(int(size[0]) if len(size) else 0):
            n = int(np.searchsorted(-size, -at))  # the pieces that go on
            keys = state[:n] << 8 | data[begin[:n] + at]
            slots = self.table.slots(keys)
            new = np.unique(keys[self.table.keys[slots] < 0])
            if len(new):
                made = np.array([self._step(k >> 8, k & 255)[:2] for k in new.tolist()], dtype=np.int32)
                self.table.add(new, made[:, 0], made[:, 1])
                slots = self.table.slots(keys)
            state[:n], ends[:n, at] = self.table.state[slots], self.table.token[slots]
        # Back from each end, token by token.
        ids = np.zeros((len(pieces), SHORT), dtype="<u4")
        first, left, rows = np.full(len(pieces), SHORT), size.copy(), np.flatnonzero(size)
        while rows.size:
            token = ends[rows, left[rows] - 1]
            first[rows] -= 1
            ids[rows, first[rows]] = token
            left[rows] -= self.size[token]
            rows = rows[left[rows] > 0]
        out, flat = [b""] * len(pieces), ids.tobytes()
        for k, (i, f) in enumerate(zip(order.tolist(), first.tolist())):
            out[i] = flat[4 * (k * SHORT + f):4 * (k + 1) * SHORT]
        return out

    def _emit(self, pending: list[int], out: list[int]) -> None:
        at, found = len(pending), []
        while at:
            found.append(token := pending[at - 1])
            at -= len(self.bytes_of[token])
        out += found[::-1]
        pending.clear()


class StreamDecoder:
    """Text from ids as they come; bytes of an unfinished character wait for the next call."""

    def __init__(self, bytes_of: dict[int, bytes]):
        self.bytes_of, self.waiting = bytes_of, b""

    def feed(self, ids: list[int]) -> str:
        data = self.waiting + b"".join(map(self.bytes_of.__getitem__, ids))
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):
            lead = data[-back]
            if lead >= 0xC0:  # first byte of a character of 2 to 4 bytes
                if back < (2 if lead < 0xE0 else 3 if lead < 0xF0 else 4):
                    cut -= back
                break
            if lead < 0x80:
                break
        self.waiting = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def end(self) -> str:
        rest, self.waiting = self.waiting, b""
        return rest.decode("utf-8", "replace")


class TextEncoder:
    """Encodes whole texts; pieces seen before need no work."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.machine = MergeTransducer(ranks)
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> list[str]:
        """Make the ids of all pieces known; returns the long ones, which are not to be kept."""
        if len(self.known) > PIECES:
            self.known = {}
        new = [p for p in pieces if p not in self.known]
        data = [p.encode("utf-8", "surrogatepass") for p in new]
        short = iter(self.machine.encode_all([d for d in data if len(d) <= SHORT]))
        for p, d in zip(new, data):
            self.known[p] = next(short) if len(d) <= SHORT else np.array(self.machine.encode(d), dtype="<u4").tobytes()
        return [p for p, d in zip(new, data) if len(d) > SHORT]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers; null counts as empty."""
        out, rest = [], iter(texts)
        while part := self._next(rest):
            split = [self.split(t) for t in part]
            long = self._learn(set().union(*split))
            out += [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
            for p in long:
                del self.known[p]
        return out

    @staticmethod
    def _next(texts) -> list[str]:
        part, size = [], 0
        for t in texts:
            part.append(t or "")
            size += len(part[-1])
            if size >= BATCH:
                break
        return part


@lru_cache(maxsize=1)
def load_encoder(rank_lines: str) -> TextEncoder:
    """The encoder of a Python worker, which later tasks use again with the states made so far."""
    return TextEncoder(read_ranks(rank_lines.splitlines()))


def _rank_lines(rank_file: str) -> str:
    # The vocabulary is a file of the driver; it goes to the tasks as it is.
    with open(rank_file) as f:
        return f.read()


def _id_lists(encoded: list[bytes]):
    import pyarrow as pa

    ends = np.cumsum([0, *(len(d) // 4 for d in encoded)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(encoded), dtype=np.int32))


def encode_texts(docs: DataFrame, keep: list[str], rank_file: str, text: str = "text") -> DataFrame:
    """``keep`` columns of every row with ``ids``, the token ids of its whole text; null counts as empty."""
    lines = docs.sparkSession.sparkContext.broadcast(_rank_lines(rank_file))

    def make():
        encoder = load_encoder(lines.value)
        return lambda texts: [_id_lists(encoder.encode(texts))]

    return map_texts(docs, text, keep, "ids array<int>", make)


def decode_ids(encoded: DataFrame, keep: list[str], rank_file: str, ids: str = "ids") -> DataFrame:
    """``keep`` columns of every row with ``decoded``, the text of its ids; null counts as no ids.

    A kept column called ``decoded`` gives way.
    """
    lines = encoded.sparkSession.sparkContext.broadcast(_rank_lines(rank_file))
    keep = [k for k in dict.fromkeys(keep) if k != "decoded"]
    rows = encoded.select(*(F.col(f"`{k}`") for k in keep))
    schema = rows.schema.add("decoded", "string")
    kept = encoded.select(*(F.col(f"`{k}`") for k in keep), F.col(f"`{ids}`").alias("__ids"))

    def run(batches):
        import pyarrow as pa

        decoder = StreamDecoder({i: b for b, i in read_ranks(lines.value.splitlines()).items()})
        for batch in batches:
            texts = [decoder.feed((row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.empty(0)).tolist()) + decoder.end()
                     for row in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(texts, pa.string())], names=schema.names)

    return kept.mapInArrow(run, schema)


def round_trip(docs: DataFrame, keep: list[str], rank_file: str, text: str = "text") -> DataFrame:
    """``encode_texts`` with ``decoded`` besides, the text that its ids give, in one pass over the texts."""
    lines = docs.sparkSession.sparkContext.broadcast(_rank_lines(rank_file))

    def make():
        encoder = load_encoder(lines.value)
        decoder = StreamDecoder(encoder.machine.bytes_of)

        def work(texts):
            encoded = encoder.encode(texts)
            decoded = [decoder.feed(np.frombuffer(d, dtype="<u4").tolist()) + decoder.end() for d in encoded]
            return [_id_lists(encoded), decoded]
        return work

    return map_texts(docs, text, keep, "ids array<int>, decoded string", make)


def token_digest(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text, decode the ids again, and digest both."""
    return round_trip(docs, ["doc_id"], rank_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
