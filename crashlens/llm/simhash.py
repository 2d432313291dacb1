"""SimHash near-duplicates: 64-bit fingerprints compared bit plane by bit plane.

Two fingerprints that differ in at most two bits are equal outside some two of
their eight bytes. So each distinct fingerprint is dealt to one bucket for each
pair of bytes left out. A bucket holds at most 65,536 fingerprints, whatever the
data, because its members can differ in 16 bits only.

Within a bucket the bits are stored as planes, one machine word for the same bit
of 64 fingerprints. Comparing each fingerprint with the one `d` places further on
then takes a few word operations for 64 pairs at once: carry-save counters add up
the differing bits, and a word is dropped as soon as all its pairs are too far
apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType

from crashlens.llm.components import connected_components
from crashlens.llm.words import SPACED_LOWER, split_words, with_text_column, written

SHINGLE_WORDS = 3
MOST_BITS = 2
HASH_SEED = 42
_BYTE_PAIRS = tuple(combinations(range(8), 2))
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_COUNTED_AT_ONCE = 1 << 16


def _majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half the hashes."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _COUNTED_AT_ONCE):
        part = hashes[at : at + _COUNTED_AT_ONCE]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def simhashes(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """The fingerprint of each text, as a signed 64-bit value; texts without words, and null, have zero."""
    words = split_words(texts, SPACED_LOWER)
    if not len(words.start):
        return pa.array(np.zeros(len(texts), np.int64))
    # The same text with one space for each gap between words.
    kept = SPACED_LOWER.inside[words.data]
    gaps = words.end[words.end < len(kept)]
    plain = np.where(kept, words.data, ord(" ")).astype(np.uint8)
    kept[gaps] = True
    place = np.concatenate(([0], np.cumsum(kept)))
    plain = plain[kept].tobytes()
    start, end = place[words.start], place[words.end]
    found = np.zeros(len(texts), np.uint64)
    for d, (first, last) in enumerate(zip(words.first[:-1], words.first[1:])):
        if first < last:
            size = min(shingle_words, last - first)
            spans = zip(start[first : last - size + 1].tolist(), end[first + size - 1 : last].tolist())
            found[d] = _majority(np.fromiter((xxhash.xxh64_intdigest(plain[a:b], HASH_SEED) for a, b in spans), np.uint64))
    return pa.array(found.view(np.int64))


def _words_of_bits(bits: np.ndarray) -> np.ndarray:
    """64 flags to a word, with a spare word at the end."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8 + 8)).view(np.uint64)


def close_pairs(group: np.ndarray, values: np.ndarray, most: int = MOST_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Places i and j of all values of one group that differ in `most` bits or fewer; groups lie together, and values have 16 bits."""
    planes = np.stack([_words_of_bits((values >> b) & 1) for b in range(16)])
    counters = most.bit_length()
    start = (1 << counters) - 1 - most
    left, right = [], []
    _, sizes = np.unique(group, return_counts=True)
    for apart in range(1, int(sizes.max(initial=1))):
        together = _words_of_bits(group[apart:] == group[:-apart])
        active = np.flatnonzero(together)
        near = together[active]
        # A counter that starts `most` below its end runs over when one bit more than that differs.
        count = [np.full(len(active), _ALL if start >> c & 1 else 0, np.uint64) for c in range(counters)]
        skip, shift = apart >> 6, np.uint64(apart & 63)
        for plane in planes:
            other = active + skip
            carry = plane[active] ^ ((plane[other] >> shift) | ((plane[np.minimum(other + 1, len(plane) - 1)] << np.uint64(1)) << (np.uint64(63) - shift)))
            for c in range(counters):
                count[c], carry = count[c] ^ carry, count[c] & carry
            near &= ~carry
            alive = near != 0
            if not alive.all():
                active, near, count = active[alive], near[alive], [c[alive] for c in count]
                if not len(active):
                    break
        if len(active):
            word, lane = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            left.append(active[word] * 64 + lane)
            right.append(left[-1] + apart)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _first_linked(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of `count` places the smallest that it can reach over the pairs."""
    root = np.arange(count)
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_fingerprint_links(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links (columns a and b) that join all distinct fingerprints (column `fingerprint`) within two bits of each other.

    In each bucket, a fingerprint is linked to the first that it can reach there,
    not to all its neighbours, so there are never more links than bucket members.
    """
    if most > 2:
        raise ValueError("fingerprints that differ in over two bits can miss each other's buckets")
    masks = [~(0xFF << 8 * i | 0xFF << 8 * j) & 0xFFFFFFFFFFFFFFFF for i, j in _BYTE_PAIRS]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = prints.select(F.col("fingerprint"), F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("pair", "bucket"))
    low, high = (np.array([p[k] * 8 for p in _BYTE_PAIRS], np.uint64) for k in (0, 1))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair, bucket, value in _whole_buckets(batches):
            group = np.cumsum(np.concatenate(([0], (pair[1:] != pair[:-1]) | (bucket[1:] != bucket[:-1]))))
            own = ((value >> low[pair]) & np.uint64(0xFF)) | (((value >> high[pair]) & np.uint64(0xFF)) << np.uint64(8))
            root = _first_linked(len(value), *close_pairs(group, own.astype(np.int64), most))
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(value[linked].view(np.int64)), pa.array(value[root[linked]].view(np.int64))], ["a", "b"])

    return dealt.repartition("pair", "bucket").sortWithinPartitions("pair", "bucket").mapInArrow(compare, "a long, b long").distinct()


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sorted rows as arrays (pair, bucket, fingerprint) that end where a bucket ends."""
    kept = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)]
    for batch in batches:
        new = [batch.column("pair").to_numpy().astype(np.int64), batch.column("bucket").to_numpy(), batch.column("fingerprint").to_numpy().view(np.uint64)]
        pair, bucket, value = (np.concatenate(x) for x in zip(kept, new))
        ends = np.flatnonzero((pair[1:] != pair[:-1]) | (bucket[1:] != bucket[:-1])) + 1
        cut = ends[-1] if len(ends) else 0
        if cut:
            yield pair[:cut], bucket[:cut], value[:cut]
        kept = [pair[cut:], bucket[cut:], value[cut:]]
    if len(kept[0]):
        yield tuple(kept)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """Columns doc_id, fingerprint (long) and component_id for every row of docs.

    Documents whose fingerprints differ in at most `most` bits are linked;
    component_id is the smallest doc_id that a document can reach. Texts without
    words, and null, are linked with each other. A null doc_id is never the
    smallest; only where all of a group are null is component_id null.
    """
    prints = written(with_text_column(docs.select("doc_id", "text"), "fingerprint", LongType(), lambda texts: simhashes(texts, shingle_words)).select("doc_id", "fingerprint"))
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = written(connected_components(near_fingerprint_links(distinct, most)))
    rooted = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """The rows of docs without near-duplicates: of each group the smallest doc_id stays, once if its row is repeated.

    Rows without a doc_id cannot be named as copies, so all of them stay.
    """
    groups = written(near_duplicate_groups(docs, shingle_words, most).where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("rows")))
    copies = groups.where("doc_id != component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("doc_id = component_id AND rows > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))
