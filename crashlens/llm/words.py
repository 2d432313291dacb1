"""Words of Arrow text columns, found and hashed with numpy for many documents at once.

A text is UTF-8, and every character that can separate words is ASCII, so words
are runs of bytes and need no decoding. Functions work on blocks of whole
documents whose size in bytes is bounded, so memory does not grow with a
partition; only a single text larger than a block makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DataType, StructField, StructType

from crashlens.sources.folders import checkpoint_root, fresh_folder

BLOCK_BYTES = 4 << 20
LONG_WORD = 64
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xD6E8FEB86659FD93)
_STEP = 0xF1357AEA2E62A9C5
#: The bits in each of the maps that Spark builds.
_BITMAP = 1 << 15


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and what each byte becomes before words are compared."""

    inside: np.ndarray
    fold: np.ndarray | None


def _alphabet(outside: Iterable[int], *, lower: bool) -> Alphabet:
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[ord("A") : ord("Z") + 1] += 32
    inside = np.ones(256, dtype=bool)
    inside[list(outside)] = False
    return Alphabet(inside[fold], fold if lower else None)


SPACES = (0x20, *range(0x09, 0x0E))
#: Words between white space, as written and with A-Z lower-cased.
SPACED = _alphabet(SPACES, lower=False)
SPACED_LOWER = _alphabet(SPACES, lower=True)
#: Lower-cased runs of letters, digits and non-ASCII characters.
PLAIN_LOWER = _alphabet((*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)), lower=True)
#: The same without digits.
LETTERS_LOWER = _alphabet((*range(0x61), *range(0x7B, 0x80)), lower=True)


@dataclass(frozen=True)
class Words:
    """The words of a block: word w is data[start[w]:end[w]]; document d has words first[d] up to first[d + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Words of each document."""
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        """The document, by its place in the block, of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def phrase(self, at: int, size: int) -> bytes:
        """`size` words from word `at`, joined by single spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.start[at : at + size], self.end[at : at + size]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the n + 1 offsets between them; a null text is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of whole rows whose texts have about `size` bytes at most."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < len(batch):
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto


def split_words(texts: pa.Array, alphabet: Alphabet) -> Words:
    """Every word of every text; a word never runs from one text into the next."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, np.zeros(len(offsets), np.int64))
    inside = alphabet.inside[data]
    joined = inside[1:] & inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    joined[edges - 1] = False
    begins, ends = inside.copy(), inside
    begins[1:] &= ~joined
    ends[:-1] &= ~joined
    start = np.flatnonzero(begins)
    return Words(data if alphabet.fold is None else alphabet.fold[data], offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * _MIX2
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span, eight bytes at a time; long spans are hashed one by one."""
    length = end - start
    whole = np.zeros(len(data) // 8 + 3, np.uint64)
    whole.view(np.uint8)[: len(data)] = data
    out = length.astype(np.uint64) * _MIX
    todo, at = np.flatnonzero((length > 0) & (length <= LONG_WORD)), 0
    while len(todo):
        everything = len(todo) == len(out)
        begin = (start if everything else start[todo]) + at
        left = (length if everything else length[todo]) - at
        word, shift = begin >> 3, ((begin & 7) << 3).astype(np.uint64)
        lane = (whole[word] >> shift) | ((whole[word + 1] << np.uint64(1)) << (np.uint64(63) - shift))
        lane &= np.uint64(0xFFFFFFFFFFFFFFFF) >> ((8 - np.minimum(left, 8)) << 3).astype(np.uint64)
        out[todo] = mix(out[todo] ^ lane)
        todo, at = todo[left > 8], at + 8
    for i in np.flatnonzero(length > LONG_WORD):
        out[i] = xxhash.xxh64_intdigest(data[start[i] : end[i]])
    return out


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return span_hashes(words.data, words.start, words.end)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of `size` values, built from runs of half the size; shorter input has none."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out, done, run, width = None, 0, hashes, 1
    while True:
        if size & width:
            part = run[done : done + count]
            out = part.copy() if out is None else out * np.uint64(pow(_STEP, width, 1 << 64)) + part
            done += width
        if 2 * width > size:
            return mix(out)
        run = run[:-width] * np.uint64(pow(_STEP, width, 1 << 64)) + run[width:]
        width *= 2


def whole_windows(words: Words, size: int) -> np.ndarray:
    """For each run of `size` words of the block, whether it lies within one document."""
    count = max(0, len(words.start) - size + 1)
    inside = np.ones(count, bool)
    for back in range(1, size):
        cut = words.first[1:-1] - back
        inside[cut[(cut >= 0) & (cut < count)]] = False
    return inside


def within(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places of the values that are among `known` (sorted), looked up after a bit table has sorted out most others."""
    if not len(known) or not len(values):
        return np.zeros(0, np.int64)
    bits = max(10, min(22, int(len(known)).bit_length() + 4))
    table = np.zeros(1 << bits, bool)
    table[known >> np.uint64(64 - bits)] = True
    at = np.flatnonzero(table[values >> np.uint64(64 - bits)])
    found = values[at]
    return at[known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found]


def with_text_column(docs: DataFrame, into: str, kind: DataType, judge: Callable[..., pa.Array], text: str = "text", *, again: bool = False) -> DataFrame:
    """Every row of docs with a column `into`: what `judge` says of its text.

    `judge` gets the texts of a block of rows and returns as many values. Rows
    stay where they are, so nothing is shuffled. A column already called `into`
    is replaced; with `again`, `judge` also gets its values.
    """
    kept = [f for f in docs.schema.fields if f.name != into]
    schema = StructType([*kept, StructField(into, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            value = judge(block.column(text), block.column(into)) if again else judge(block.column(text))
            yield pa.RecordBatch.from_arrays([*(block.column(f.name) for f in kept), value], schema.names)

    return docs.mapInArrow(run, schema)


def cut_text(text: Column, spans: Column) -> Column:
    """The text without the given byte ranges (sorted, apart, of whole characters); null stays null, and null spans cut nothing."""
    raw = text.cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s[1]))
    ends = F.concat(F.transform(spans, lambda s: s[0]), F.array(F.octet_length(text).cast("long")))
    rest = F.zip_with(starts, ends, lambda a, b: F.substring(raw, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    return F.when(F.size(spans) > 0, F.array_join(rest, "")).otherwise(text)


def written(table: DataFrame) -> DataFrame:
    """The table, worked out once and kept in the session's shared checkpoint folder."""
    checkpoint_root(table.sparkSession)
    return table.checkpoint()


def stored(table: DataFrame) -> DataFrame:
    """The table, written as Parquet under the shared checkpoint folder and read again; unlike `written`, Spark then knows its size."""
    folder = fresh_folder(table.sparkSession, "table")
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def mark_bits(keys: DataFrame, key: str, bits: int) -> np.ndarray:
    """A table in which the place of every key (a long) is true: its last bits, of which `bits` (a power of two) gives the number of places."""
    place = F.col(key).bitwiseAND(F.lit(bits - 1)) + 1
    maps = keys.groupBy(F.bitmap_bucket_number(place).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(-(-bits // _BITMAP) * _BITMAP, bool)
    for r in maps.collect():
        table[(r["at"] - 1) * _BITMAP : r["at"] * _BITMAP] = np.unpackbits(np.frombuffer(r["bits"], np.uint8), bitorder="little")
    return table[:bits]


def free_name(docs: DataFrame, name: str) -> str:
    """`name`, lengthened until docs has no such column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
