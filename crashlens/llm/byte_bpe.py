"""Byte-level BPE as a transducer that is made deterministic while it runs.

Merges by rank have a local test: a row of tokens is what the merges make of its
bytes if, and only if, each two neighbours are what the merges make of the two
together. So one can read a piece of text byte by byte and follow all tokens that
may still end there, each after a row of tokens that passed the test. Few stay
possible, and their rows soon begin alike: what they share is written out.

A state is that small set of open tokens. Its step for a byte is computed when it
is first needed, and kept; so the transducer only ever has the states that its
texts lead to. States and whole pieces are forgotten once there are too many.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from crashlens.llm.words import with_text_column

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CODES = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType()), StructField("ids", BinaryType())])


class _Pieces(dict):
    """Pieces of text with their ids, which are worked out when first asked for."""

    def __init__(self, encode: Callable[[bytes], list[int]]) -> None:
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece.encode())
        self[piece] = found = pack(f"<{len(ids)}I", *ids)
        return found


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte strings and their ranks.

    Between texts, `most_states` and `most_pieces` bound what it remembers.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, most_states: int = 150_000, most_pieces: int = 800_000) -> None:
        self.ranks, self.split, self.most_states, self.most_pieces = ranks, regex.compile(pattern), most_states, most_pieces
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: The vocabulary as a tree: for each node, the next node (0: none) and the token that ends (-1: none) by byte.
        self.nodes: list[dict[int, tuple[int, int]]] = [{}]
        for token, rank in sorted(ranks.items()):
            node = 0
            for byte in token[:-1]:
                child, own = self.nodes[node].get(byte, (0, -1))
                if not child:
                    child = len(self.nodes)
                    self.nodes.append({})
                    self.nodes[node][byte] = child, own
                node = child
            self.nodes[node][token[-1]] = self.nodes[node].get(token[-1], (0, -1))[0], rank
        self.edges: dict[int, tuple[tuple, tuple]] = {}
        self.pieces = _Pieces(self.encode_piece)
        self.beside: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        """Start with the first state only: one open token that has no bytes yet, after no tokens."""
        self.threads: list[tuple] = [((0, -1, ()),)]
        self.states: dict[tuple, int] = {self.threads[0]: 0}
        self.steps: dict[int, tuple[int, tuple]] = {}

    def merged(self, piece: bytes, fewest: int = 1) -> list[int]:
        """What the merges make of a few bytes, the lowest rank first, until `fewest` tokens are left; for short strings."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > fewest:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _edges_of(self, token: int) -> tuple[tuple, tuple]:
        """The tokens that stand at a token's left end while it is merged, and those at its right end; the last is the token."""
        if (known := self.edges.get(token)) is None:
            text = self.tokens[token]
            first, last = ((), ()) if len(text) == 1 else (lambda a, b: (self._edges_of(a)[0], self._edges_of(b)[1]))(*self.merged(text, 2))
            known = self.edges[token] = (*first, token), (*last, token)
        return known

    def _fits(self, left: int, right: int) -> bool:
        """Whether the merges leave the two tokens as they are when they stand side by side.

        Both grow in order of rank. They stay apart unless what stands at their
        border at some time merges before either side grows on.
        """
        ends, begins = self._edges_of(left)[1], self._edges_of(right)[0]
        i = j = 0
        never = len(self.ranks)
        while True:
            joined = self.ranks.get(self.tokens[ends[i]] + self.tokens[begins[j]], never)
            left_next = ends[i + 1] if i + 1 < len(ends) else never
            right_next = begins[j + 1] if j + 1 < len(begins) else never
            if joined < left_next and joined <= right_next and joined < never:
                return False
            if left_next == right_next == never:
                return True
            if left_next <= right_next:
                i += 1
            else:
                j += 1

    def _step(self, state: int, byte: int) -> tuple[int, tuple]:
        """The next state and the tokens written on the way to it."""
        after, ended = [], None
        for node, last, row in self.threads[state]:
            child, token = self.nodes[node].get(byte, (0, -1))
            if token >= 0 and ended is None:
                if last < 0:
                    fits = True
                elif (fits := self.beside.get(last << 32 | token)) is None:
                    fits = self.beside[last << 32 | token] = self._fits(last, token)
                if fits:
                    ended = (*row, token)
            if child:
                after.append((child, last, row))
        if not after:
            shared, threads = len(ended), ((0, ended[-1], ()),)
        else:
            shared = 0
            for _, _, row in after:
                if not row:
                    break
            else:
                rows = [ended, *(row for _, _, row in after)]
                while all(len(row) > shared and row[shared] == ended[shared] for row in rows):
                    shared += 1
                after = [(node, last, row[shared:]) for node, last, row in after]
            threads = (*after, (0, ended[-1], ended[shared:]))
        if (number := self.states.get(threads)) is None:
            number = self.states[threads] = len(self.threads)
            self.threads.append(threads)
        self.steps[state << 8 | byte] = result = number, ended[:shared]
        return result

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one piece."""
        state, out, steps = 0, [], self.steps
        for byte in piece:
            state, written = steps.get(state << 8 | byte) or self._step(state, byte)
            if written:
                out += written
        # The last thread is the one whose token ended with the last byte.
        out += self.threads[state][-1][2]
        return out

    def encode_bytes(self, text: str) -> bytes:
        """The ids of the text's tokens as little-endian unsigned 32-bit integers."""
        if len(self.threads) > self.most_states:
            self._forget()
        if len(self.pieces) > self.most_pieces:
            self.pieces.clear()
            self.beside.clear()
        return b"".join(map(self.pieces.__getitem__, self.split.findall(text)))

    def encode(self, text: str) -> list[int]:
        """The ids of the text's tokens."""
        return np.frombuffer(self.encode_bytes(text), "<u4").tolist()

    def decode_bytes(self, ids: Iterable[int]) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_stream(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of a row of tokens, piece by piece as they come in; no character is cut in two."""
        reader = Utf8Reader()
        for i in ids:
            if text := reader.feed(self.tokens[i]):
                yield text
        if text := reader.end():
            yield text


class Utf8Reader:
    """Reads UTF-8 that arrives in parts: holds back the bytes of a character until it is whole."""

    def __init__(self) -> None:
        self.open = b""

    def feed(self, part: bytes) -> str:
        """The characters that are whole by now; bytes that cannot be UTF-8 become U+FFFD."""
        part = self.open + part
        whole = len(part)
        for back in range(1, min(3, len(part)) + 1):
            byte = part[-back]
            if byte >= 0xC0:
                needed = 2 + (byte >= 0xE0) + (byte >= 0xF0)
                whole -= back if back < needed and byte < 0xF5 else 0
                break
            if byte < 0x80:
                break
        self.open = part[whole:]
        return part[:whole].decode("utf-8", "replace")

    def end(self) -> str:
        """What is left of a character that never became whole."""
        rest, self.open = self.open, b""
        return rest.decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _coder(content: bytes) -> ByteBpe:
    """One coder for each vocabulary and Python process, so that what it has learnt serves all tasks there."""
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())})


def encode_and_decode(docs: DataFrame, ranks: bytes, into: str = "codes", *, keep_ids: bool = True) -> DataFrame:
    """Every row of docs with a struct `into` (CODES) about its text's tokens; null is empty.

    It has their number, digests of their ids and of the bytes that these decode
    to, and the ids themselves as little-endian unsigned 32-bit integers, or null
    without `keep_ids`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def code(texts: pa.Array) -> pa.Array:
        coder, rows = _coder(shared.value), []
        for text in texts.to_pylist():
            ids = coder.encode_bytes(text or "")
            decoded = coder.decode_bytes(np.frombuffer(ids, "<u4").tolist())
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest(), ids if keep_ids else None))
        kinds = (pa.int64(), pa.string(), pa.string(), pa.binary())
        return pa.StructArray.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows) if rows else [()] * len(kinds), kinds)], CODES.names)

    return with_text_column(docs, into, CODES, code)
