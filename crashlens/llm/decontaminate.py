"""Benchmark decontamination: find passages of test items in training documents.

The windows of all benchmark items, normalised and hashed, make a set that goes to
every task. The windows of each document are looked up in it, every hit is compared
word by word, and the words that lie in hits say how much of a document is copied.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from crashlens.llm.words import PLAIN_LOWER, cut_text, free_name, split_words, whole_windows, window_hashes, with_text_column, within, word_hashes, written

WINDOW_WORDS = 13
#: Text of the benchmark that is broadcast at once. A larger benchmark is searched for in parts of this size.
PART_BYTES = 64 << 20
SPANS = StructType([StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("items", ArrayType(LongType())), StructField("spans", ArrayType(ArrayType(LongType())))])


class BenchmarkWindows(NamedTuple):
    """By window length in words: the sorted hashes, and by hash the words with the items that have them."""

    hashes: dict[int, np.ndarray]
    items: dict[int, dict[bytes, set]]


def benchmark_windows(ids: list, texts: list[str], window_words: int = WINDOW_WORDS) -> BenchmarkWindows:
    """The windows of the items: runs of `window_words` words; a shorter item is one window, an item without words none."""
    words = split_words(pa.array(texts, pa.large_string()), PLAIN_LOWER)
    hashes, found, items = word_hashes(words), defaultdict(set), defaultdict(lambda: defaultdict(set))
    for item, first, last in zip(ids, words.first[:-1].tolist(), words.first[1:].tolist()):
        if first < last:
            size = min(window_words, last - first)
            found[size].update(window_hashes(hashes[first:last], size).tolist())
            for at in range(first, last - size + 1):
                items[size][words.phrase(at, size)].add(item)
    return BenchmarkWindows({k: np.array(sorted(v), np.uint64) for k, v in found.items()}, {k: dict(v) for k, v in items.items()})


def contamination(texts: pa.Array, known: BenchmarkWindows, earlier: pa.Array | None = None) -> pa.Array:
    """For each text its words, the words within benchmark windows, the items found, and the runs of such words as byte ranges.

    `earlier` is what another part of the benchmark gave for the same texts; its
    finds are counted in.
    """
    words = split_words(texts, PLAIN_LOWER)
    hashes, document = word_hashes(words), words.document
    change = np.zeros(len(hashes) + 1, np.int64)
    items: list[set] = [set() for _ in range(len(texts))]
    for size, wanted in known.hashes.items():
        if len(hashes) < size:
            continue
        at = within(window_hashes(hashes, size), wanted)
        for i in at[whole_windows(words, size)[at]].tolist():
            if (named := known.items[size].get(words.phrase(i, size))) is not None:
                items[document[i]] |= named
                change[i] += 1
                change[i + size] -= 1
    hit = np.cumsum(change)[:-1] > 0
    for d, old in enumerate(earlier.to_pylist() if earlier is not None else ()):
        items[d] |= {*old["items"]}
        for span in old["spans"]:
            a, b = np.searchsorted(words.start, words.offsets[d] + np.array(span))
            hit[a:b] = True
    n_hit = np.bincount(document[hit], minlength=len(texts))
    spans: list[list] = [[] for _ in range(len(texts))]
    begins = hit & ~np.concatenate(([False], hit[:-1] & (document[1:] == document[:-1]))) if len(hit) else hit
    at = np.flatnonzero(hit)
    for run in np.split(at, np.flatnonzero(begins[at])[1:]) if len(at) else ():
        d = document[run[0]]
        spans[d].append([int(words.start[run[0]] - words.offsets[d]), int(words.end[run[-1]] - words.offsets[d])])
    return pa.StructArray.from_arrays([pa.array(words.counts), pa.array(n_hit), pa.array([sorted(i for i in x if i is not None) for x in items], pa.list_(pa.int64())), pa.array(spans, pa.list_(pa.list_(pa.int64())))], SPANS.names)


def mark_contamination(docs: DataFrame, benchmark: DataFrame, into: str = "found", window_words: int = WINDOW_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """Every row of docs with a struct `into`: n_words, n_hit, items (sorted ids) and spans (byte ranges in the text).

    Null texts have no words. Items without an id mark words but are not listed.
    A benchmark of over `part_bytes` goes through in parts, each part's result
    being written to the checkpoint folder before the next; the text of one item
    is never split.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    for part in range(parts):
        own = (items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) if parts > 1 else items).collect()
        shared = docs.sparkSession.sparkContext.broadcast(benchmark_windows([r.item_id for r in own], [r.text for r in own], window_words))
        docs = with_text_column(docs, into, SPANS, lambda texts, *earlier, known=shared: contamination(texts, known.value, *earlier), again=part > 0)
        if parts > 1:
            docs = written(docs)
    return docs


def is_contaminated(found: str) -> F.Column:
    """Whether a twentieth of a document's words or more lie in benchmark windows."""
    return (F.col(f"{found}.n_hit") > 0) & (20 * F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs that are not contaminated, unchanged."""
    found = free_name(docs, "found")
    return mark_contamination(docs, benchmark, found).where(~is_contaminated(found)).select(*docs.columns)


def cut_benchmark_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All rows of docs, with the benchmark passages cut out of their texts; null texts stay null."""
    found = free_name(docs, "found")
    return mark_contamination(docs, benchmark, found).withColumn("text", cut_text(F.col("text"), F.col(f"{found}.spans"))).select(*docs.columns)
