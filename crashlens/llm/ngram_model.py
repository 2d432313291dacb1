"""A word-pair language model in Elias-Fano tries that tasks map into memory.

Training counts every pair of neighbouring words of the corpus, and each part of
the pairs becomes a trie in a file of the shared folder. Its first level holds the
words that come first, its second level the words that follow each of them. Where
the followers of a word begin is a rising row of numbers, stored as Elias-Fano does:
one bit for each step and one for each entry, with a count now and then. A follower
is then searched for only among those of its own context. Files are mapped, not
read, so a task holds only the pages that its texts need.

Probabilities are smoothed by absolute discounting: a share of every context's
probability goes to all words by how common these are.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from crashlens.llm.words import SPACED_LOWER, mix, split_words, text_blocks, with_text_column, word_hashes
from crashlens.sources.folders import fresh_folder

DISCOUNT = 0.75
#: Ends every text, and comes before its first word.
END = np.uint64(0x0123456789ABCDEF)
#: Tokens whose pairs are counted together before they are shuffled.
COUNTED_AT_ONCE = 2_000_000
#: Counts up to this many have a code of their own; larger ones share codes with others about a seventh larger or smaller.
EXACT_COUNTS = 100
COUNT_CODES = np.concatenate((np.arange(EXACT_COUNTS + 1.0), EXACT_COUNTS * 1.15 ** np.arange(1, 156 - 1)))[:256]
SCORES = StructType([StructField("n_tokens", LongType()), StructField("n_known", LongType()), StructField("base_score", DoubleType()), StructField("score", DoubleType())])


class Level(NamedTuple):
    """Entries in groups: each has a 32-bit code, by which a group is sorted.

    `steps` has a 0 bit for each entry and a 1 bit for each group's end, in order;
    `ends` counts the 1 bits before each of its 64-bit words.
    """

    steps: np.ndarray
    ends: np.ndarray
    codes: np.ndarray

    @classmethod
    def build(cls, group: np.ndarray, codes: np.ndarray, groups: int) -> Level:
        """From each entry's group and code, sorted by both."""
        bits = np.zeros(-(-(len(codes) + groups) // 64) * 64 + 64, np.uint8)
        bits[np.searchsorted(group, np.arange(groups), side="right") + np.arange(groups)] = 1
        steps = np.packbits(bits, bitorder="little").view(np.uint64)
        ends = np.cumsum(np.bitwise_count(steps), dtype=np.int64)
        return cls(steps, np.concatenate(([0], ends[:-1])), codes.astype(np.uint32))

    def _end(self, group: np.ndarray) -> np.ndarray:
        """The number of entries up to the end of each group; -1 is before the first."""
        word = np.searchsorted(self.ends, group, side="right") - 1
        left, place, bits = group - self.ends[np.maximum(word, 0)], np.zeros(len(group), np.int64), self.steps[np.maximum(word, 0)]
        for half in (32, 16, 8, 4, 2, 1):
            here = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
            up = left >= here
            left, place = left - here * up, place + half * up
            bits = np.where(up, bits >> np.uint64(half), bits)
        return np.where(group < 0, 0, word * 64 + place - group)

    def find(self, group: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The place of each code in its group, or -1."""
        low, high = self._end(group - 1), self._end(group)
        end, open_ = high.copy(), np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            less = self.codes[middle] < codes[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
            open_ = open_[low[open_] < high[open_]]
        found = np.flatnonzero(low < end)
        found = found[self.codes[low[found]] == codes[found]]
        out = np.full(len(codes), -1)
        out[found] = low[found]
        return out


class Table(NamedTuple):
    """Words by hash: the first bits are the group, the next 32 the code."""

    level: Level
    bits: int

    @staticmethod
    def split(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Group and code of each hash."""
        return (hashes >> np.uint64(64 - bits)).astype(np.int64), ((hashes << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)

    @classmethod
    def build(cls, hashes: np.ndarray) -> Table:
        """From sorted hashes."""
        bits = max(1, len(hashes).bit_length() - 2)
        return cls(Level.build(*cls.split(hashes, bits), 1 << bits), bits)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        return self.level.find(*self.split(hashes, self.bits))


def _save(uri: str, arrays: list[np.ndarray]) -> None:
    """The arrays one after another, with their lengths first; the file appears when it is whole."""
    store, path = fs.FileSystem.from_uri(uri)
    part = f"{path}.{uuid.uuid4()}"
    with store.open_output_stream(part) as file:
        file.write(np.array([len(arrays), *(a.nbytes for a in arrays)], np.int64).tobytes())
        for a in arrays:
            file.write(np.pad(np.ascontiguousarray(a).view(np.uint8), (0, -a.nbytes % 8)).tobytes())
    store.move(part, path)


def _mapped(uri: str, kinds: list[type]) -> list[np.ndarray]:
    """The arrays of a file, mapped into memory; a file that is not on a mounted disk is copied to a temporary one first."""
    store, path = fs.FileSystem.from_uri(uri)
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(path, np.uint8, "r")
    else:
        with store.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
            while part := source.read(1 << 24):
                copy.write(part)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    at, out = 8 * (len(kinds) + 1), []
    for size, kind in zip(data[8:at].view(np.int64).tolist(), kinds):
        out.append(data[at : at + size].view(kind))
        at += size + -size % 8
    return out


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token its hash, that of the token before, and its document; every text ends with END, and begins after one."""
    words = split_words(texts, SPACED_LOWER)
    ends = words.first[1:]
    hashes = np.insert(word_hashes(words), ends, END)
    before = np.concatenate(([END], hashes[:-1])) if len(hashes) else hashes
    return hashes, before, np.repeat(np.arange(len(texts)), words.counts + 1)


def _shard(before: np.ndarray, follower: np.ndarray, shards: int) -> np.ndarray:
    """Where a pair is kept. Both words count, so that a word that is very common does not fill one shard."""
    return ((mix(before + (follower.astype(np.uint64) << np.uint64(1))) >> np.uint64(40)) % np.uint64(shards)).astype(np.int32)


def _code(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the keys begins."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(new)


class Model(NamedTuple):
    """A trained model: where its files are, how many there are of each kind, and its numbers of tokens and of distinct ones."""

    folder: str
    shards: int
    tokens: int
    distinct: int


def train(docs: DataFrame) -> Model:
    """Count all pairs of words in the texts of docs and build the tries; a null text is empty.

    There are as many shards as the session has shuffle partitions.
    """
    spark = docs.sparkSession
    folder, shards = fresh_folder(spark, "word-pairs"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0

        def counted() -> pa.RecordBatch:
            before, follower = (np.concatenate(x) for x in zip(*kept))
            order = np.argsort(mix(before) + follower.astype(np.uint64))
            before, follower = before[order], follower[order]
            starts = _runs(before, follower)
            n = np.diff(np.append(starts, len(before)))
            before, follower = before[starts], follower[starts]
            return pa.RecordBatch.from_arrays([pa.array(_shard(before, follower, shards)), pa.array(before.view(np.int64)), pa.array(follower.astype(np.int64)), pa.array(n)], ["shard", "word", "follower", "n"])

        for block in text_blocks(batches, "text"):
            hashes, before, _ = _tokens(block.column("text"))
            kept.append((before, _code(hashes)))
            size += len(hashes)
            if size >= COUNTED_AT_ONCE:
                yield counted()
                kept, size = [], 0
        if size:
            yield counted()

    def build_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (word, follower, n) in _by_shard(batches, ("word", "follower", "n")):
            word, follower = word.view(np.uint64), follower.astype(np.uint32)
            order = np.lexsort((follower, word))
            word, follower, n = word[order], follower[order], n[order]
            starts = _runs(word, follower)
            word, follower, n = word[starts], follower[starts], np.add.reduceat(n, starts)
            first = _runs(word)
            table = Table.build(word[first])
            group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(word))))
            pairs = Level.build(group, follower, len(first))
            code = np.searchsorted((COUNT_CODES[1:] + COUNT_CODES[:-1]) / 2, n, side="right").astype(np.uint8)
            _save(f"{folder}/pairs-{shard}", [*table.level, np.array([table.bits]), *pairs, code])
            yield pa.RecordBatch.from_arrays([pa.array(word[first].view(np.int64)), pa.array(np.add.reduceat(n, first)), pa.array(np.diff(np.append(first, len(word))))], ["word", "n", "followers"])

    def build_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (word, n, followers) in _by_shard(batches, ("word", "n", "followers")):
            order = np.argsort(word.view(np.uint64))
            word, n, followers = word.view(np.uint64)[order], n[order], followers[order]
            table = Table.build(word)
            _save(f"{folder}/words-{shard}", [*table.level, np.array([table.bits]), n, (DISCOUNT * followers / n).astype(np.float32)])
            yield pa.RecordBatch.from_arrays([pa.array([int(n.sum())]), pa.array([len(n)])], ["tokens", "distinct_tokens"])

    pairs = docs.select("text").mapInArrow(count, "shard int, word long, follower long, n long")
    words = pairs.repartition(shards, "shard").mapInArrow(build_pairs, "word long, n long, followers long")
    words = words.groupBy("word").agg(F.sum("n").alias("n"), F.sum("followers").alias("followers"))
    words = words.withColumn("shard", F.pmod("word", F.lit(shards)).cast("int"))
    total = words.repartition(shards, "shard").mapInArrow(build_words, "tokens long, distinct_tokens long").agg(F.sum("tokens"), F.sum("distinct_tokens")).first()
    return Model(folder, shards, total[0] or 0, total[1] or 0)


def _by_shard(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The rows of each shard of a partition, as arrays."""
    kept: dict[int, list] = {}
    for batch in batches:
        shard = batch.column("shard").to_numpy()
        values = [batch.column(c).to_numpy() for c in columns]
        for s in np.unique(shard).tolist():
            kept.setdefault(s, []).append([v[shard == s] for v in values])
    while kept:
        s, parts = kept.popitem()
        yield s, [np.concatenate(x) for x in zip(*parts)]


@lru_cache(maxsize=4096)
def _pairs(uri: str) -> tuple[Table, Level, np.ndarray] | None:
    if fs.FileSystem.from_uri(uri)[0].get_file_info(fs.FileSystem.from_uri(uri)[1]).type == fs.FileType.NotFound:
        return None
    a = _mapped(uri, [np.uint64, np.int64, np.uint32, np.int64, np.uint64, np.int64, np.uint32, np.uint8])
    return Table(Level(*a[:3]), int(a[3][0])), Level(*a[4:7]), a[7]


@lru_cache(maxsize=4096)
def _words(uri: str) -> tuple[Table, np.ndarray, np.ndarray] | None:
    if fs.FileSystem.from_uri(uri)[0].get_file_info(fs.FileSystem.from_uri(uri)[1]).type == fs.FileType.NotFound:
        return None
    a = _mapped(uri, [np.uint64, np.int64, np.uint32, np.int64, np.int64, np.float32])
    return Table(Level(*a[:3]), int(a[3][0])), a[4], a[5]


def _in_shards(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(shard, kind="stable")
    starts = _runs(shard[order]) if len(order) else order
    for rows in np.split(order, starts[1:]) if len(order) else ():
        yield int(shard[rows[0]]), rows


def score_texts(texts: pa.Array, model: Model) -> pa.Array:
    """SCORES of each text: its tokens, those that training had, and the log10 probability by single words and by pairs."""
    hashes, before, document = _tokens(texts)
    known, which = np.unique(np.append(hashes, END), return_inverse=True)
    count, spare = np.zeros(len(known), np.int64), np.ones(len(known))
    for shard, rows in _in_shards(known.view(np.int64) % model.shards):
        if (found := _words(f"{model.folder}/words-{shard}")) is not None:
            table, n, share = found
            at = table.find(known[rows])
            count[rows[at >= 0]], spare[rows[at >= 0]] = n[at[at >= 0]], share[at[at >= 0]]
    token = which[:-1]
    context = np.where(before == END, which[-1], np.concatenate((which[-1:], token[:-1]))) if len(token) else token
    alone = (count + 1) / (model.tokens + model.distinct + 1)

    # Each pair of the block is looked up once, in order of its context.
    pair, use = np.unique(context * len(known) + token, return_inverse=True)
    first, follower = known[pair // len(known)], _code(known[pair % len(known)])
    n = np.zeros(len(pair))
    for shard, rows in _in_shards(_shard(first, follower, model.shards)):
        if (found := _pairs(f"{model.folder}/pairs-{shard}")) is not None:
            table, level, code = found
            place = table.find(first[rows])
            rows, place = rows[place >= 0], place[place >= 0]
            at = level.find(place, follower[rows])
            n[rows[at >= 0]] = COUNT_CODES[code[at[at >= 0]]] - DISCOUNT
    together = n[use] / np.maximum(count[context], 1) + spare[context] * alone[token]
    total = lambda values: np.bincount(document, values, len(texts))
    return pa.StructArray.from_arrays([pa.array(x) for x in (total(None).astype(np.int64), np.bincount(document[count[token] > 0], minlength=len(texts)), total(np.log10(alone[token])), total(np.log10(np.minimum(together, 1.0))))], SCORES.names)


def with_scores(docs: DataFrame, model: Model, into: str = "scores") -> DataFrame:
    """Every row of docs with a struct `into` (SCORES); a null text is empty and has the end token only."""
    return with_text_column(docs, into, SCORES, lambda texts: score_texts(texts, model))
