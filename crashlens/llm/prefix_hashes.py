"""Document fingerprints from prefix polynomial hashes.

The hash of every prefix of a text, modulo a prime, answers whether any two spans are
equal without reading them: the hash of a span follows from those of the two prefixes
around it. How far two places agree is then found by binary search.

A fingerprint keeps the hash of the whole text and those of a few prefixes. These end
at places chosen by what stands before them, so that texts that share a passage tend to
have the same places in it. The same two steps, span equality and binary search, then
tell from two fingerprints alone how much of the texts is the same.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from crashlens.llm.words import mix, text_blocks

#: Two primes below 2**31, each with the base of its polynomial.
MODULI = ((2**31 - 1, 1_103_515_245), (2**31 - 19, 1_597_334_677))
#: Characters before a place that decide whether a fingerprint keeps it, and how many places it keeps.
CONTEXT = 12
PLACES = 24
#: In texts of up to so many characters, every character can end a place.
SHORT = 500
BLOCK_BYTES = 1 << 18
_HEAD = np.dtype([("digest", "<u8"), ("chars", "<u4"), ("whole", "<u4")])
_PLACE = np.dtype([("name", "<u2"), ("at", "<u4"), ("prefix", "<u4")])
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, prime: int, count: int) -> np.ndarray:
    """The first `count` powers of base, kept for later calls."""
    known = _powers.get(base, np.ones(1, np.uint64))
    while len(known) < count:
        known = np.concatenate((known, known * np.uint64(pow(base, len(known), prime)) % np.uint64(prime)))
    _powers[base] = known
    return known[:count]


class PrefixHashes:
    """Hashes of all prefixes of a row of up to 2**28 symbols (each below 2**31), and with them of all spans."""

    def __init__(self, symbols: np.ndarray, moduli: Sequence[tuple[int, int]] = MODULI) -> None:
        self.size, self._moduli, self._sums = len(symbols), moduli, []
        for prime, base in moduli:
            sums = np.zeros(self.size + 1, np.uint64)
            np.add(symbols, 1, out=sums[1:], casting="unsafe")
            sums[1:] *= _powers_of(base, prime, self.size)
            # Brings values of less than 2**62 down to 2**36 or less; far quicker than a division.
            above = sums >> np.uint64(31)
            above *= np.uint64(2**31 - prime)
            sums &= np.uint64(2**31 - 1)
            sums += above
            self._sums.append(np.cumsum(sums, out=sums))

    def part(self, start: np.ndarray, end: np.ndarray, which: int = 0) -> np.ndarray:
        """The spans' hashes modulo one of the primes."""
        (prime, base), sums = self._moduli[which], self._sums[which]
        # Moved back to the start, a span's sum no longer depends on where it stands.
        back = _powers_of(pow(base, -1, prime), prime, self.size + 1)
        return (sums[end] - sums[start]) % np.uint64(prime) * back[start] % np.uint64(prime)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of each span, of all moduli together, that depends on its symbols only and not on where it stands."""
        return sum(self.part(start, end, which) << np.uint64(31 * which) for which in range(len(self._moduli)))

    def common_extensions(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """For how many symbols on from each pair of places the two go on alike."""
        low, high = np.zeros(len(first), np.int64), self.size - np.maximum(first, second)
        while (low < high).any():
            middle = (low + high + 1) // 2
            alike = self.spans(first, first + middle) == self.spans(second, second + middle)
            low, high = np.where(alike, middle, low), np.where(alike, high, middle - 1)
        return low


def fingerprints(texts: Sequence[str], places: int = PLACES) -> list[str]:
    """A fingerprint of each text: its length, its hash, and the hashes of up to `places` prefixes, in base 64."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    first = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
    hashes, size = PrefixHashes(codes, MODULI[:1]), np.diff(first)
    head = np.zeros(len(texts), _HEAD)
    head["chars"], head["whole"] = size, hashes.part(first[:-1], first[1:])
    head["digest"] = [xxhash.xxh64_intdigest(t.encode("utf-8", "surrogatepass")) for t in texts]
    # Places end at an eighth of all characters, spaces among them, in short texts at any. What stands before them is their
    # name, and those with the least names are kept.
    end = np.flatnonzero((codes & 7 == 0) | np.repeat(size <= SHORT, size)) + 1
    cut = np.searchsorted(end, first, side="right")
    owner = np.repeat(np.arange(len(texts)), np.diff(cut))
    name = mix(hashes.part(np.maximum(first[owner], end - CONTEXT), end))
    # Few can be among the least; only texts that say the same again and again need a look at all of theirs.
    most, number = np.uint64(0xFFFFFFFFFFFFFFFF), np.diff(cut)
    limit = np.full(len(texts), most)
    long = number > 4 * places
    limit[long] = (3 * places / number[long] * 2.0**64).astype(np.uint64)
    while True:
        likely = np.flatnonzero(name <= limit[owner])
        likely = likely[np.lexsort((likely, name[likely], owner[likely]))]
        new = np.ones(len(likely), bool)
        new[1:] = (name[likely[1:]] != name[likely[:-1]]) | (owner[likely[1:]] != owner[likely[:-1]])
        likely = likely[new]
        found = np.bincount(owner[likely], minlength=len(texts))
        short = (found < places) & (limit != most)
        if not short.any():
            break
        limit[short] = most
    nth = np.arange(len(likely)) - np.repeat(np.cumsum(found) - found, found)
    kept = np.sort(likely[nth < places])
    rows = np.zeros(len(kept), _PLACE)
    rows["name"], rows["at"] = name[kept] & np.uint64(0xFFFF), end[kept] - first[owner[kept]]
    rows["prefix"] = hashes.part(first[owner[kept]], end[kept])
    cut = np.searchsorted(owner[kept], np.arange(len(texts) + 1))
    return [base64.b64encode(head[i].tobytes() + rows[cut[i] : cut[i + 1]].tobytes()).decode() for i in range(len(texts))]


def _read(fingerprint: str) -> tuple[int, int, dict[int, tuple[int, int]]]:
    """A fingerprint's length, its text's hash, and its places with their prefixes' hashes, by name."""
    data = base64.b64decode(fingerprint)
    _, chars, whole = np.frombuffer(data, _HEAD, 1)[0].item()
    named: dict[int, tuple[int, int]] = {}
    for name, at, prefix in np.frombuffer(data, _PLACE, offset=_HEAD.itemsize).tolist():
        named.setdefault(name, (at, prefix))
    return chars, whole, named


def likeness(one: str, other: str) -> float:
    """The share (0 to 1) of the longer text that two fingerprints show to stand in both, in the same order; 1 for equal texts."""
    if one == other:
        return 1.0
    (size, whole, places), (other_size, other_whole, others) = _read(one), _read(other)
    if not size or not other_size:
        return 0.0
    # Places that both have, in the order of both, between the start and the end.
    common, last = [(0, 0, 0, 0)], 0
    for name, (at, prefix) in places.items():
        there = others.get(name)
        if there and there[0] > last:
            common.append((at, prefix, *there))
            last = there[0]
    common.append((size, whole, other_size, other_whole))
    prime, base = MODULI[0]

    def equal(a: tuple[int, int, int, int], b: tuple[int, int, int, int]) -> bool:
        """Whether the span between two places is the same in both texts."""
        if b[0] - a[0] != b[2] - a[2]:
            return False
        # A span's hash is what the later prefix has more than the earlier one, moved back to the start.
        mine, its = (b[1] - a[1]) * pow(base, a[2], prime), (b[3] - a[3]) * pow(base, a[0], prime)
        return (mine - its) % prime == 0

    alike, i = 0, 0
    while i < len(common) - 1:
        low, high = i, len(common) - 1
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if equal(common[i], common[middle]) else (low, middle - 1)
        alike += common[low][0] - common[i][0]
        i = max(low, i + 1)
    return alike / max(size, other_size)


def replace_end(text: str, other: str) -> str:
    """The text with its last third replaced by as much of the start of another."""
    cut = len(text) // 3
    return text[: len(text) - cut] + other[:cut]


_FOUND = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_SCHEMA = pa.schema([(f.split()[0], {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[f.split()[1]]) for f in _FOUND.split(", ")])


def in_falling_order(docs: DataFrame) -> DataFrame:
    """Columns doc_id, text, group and borrowed: each group in one partition, in falling order of doc_id and then the next group's first row.

    Groups are ranges between rows drawn at random, so the first row of each is
    known before the texts are dealt out, once. The last group borrows the first row
    of all. The driver gets about 16 keys for each group, and there are four groups
    for each shuffle partition. Rows without an id come last; equal ids are ordered
    by their texts' hashes.
    """
    groups = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    # ~id falls as id rises.
    keyed = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.struct(F.col("doc_id").isNull().alias("none"), F.coalesce(F.bitwise_not(F.col("doc_id").cast("long")), F.lit(0)).alias("id"), F.xxhash64(text).alias("tie")).alias("key"))
    rows, first = keyed.agg(F.count("*"), F.min("key")).first()
    drawn = sorted({tuple(r.key) for r in keyed.select("key").sample(min(1.0, 16 * groups / rows), seed=7).collect()}) if rows else []
    bounds = sorted({tuple(first), *drawn[:: max(1, len(drawn) // groups)]}) if rows else []

    @F.arrow_udf("array<int>")
    def places(keys: pa.Array) -> pa.Array:
        """Each row's group and, if the group starts with that row, the one that borrows it."""
        found = []
        for key in zip(*(keys.field(i).to_pylist() for i in range(3))):
            own = bisect_right(bounds, key) - 1
            found.append([own, (own - 1) % len(bounds)] if bounds[own] == key else [own])
        return pa.array(found, pa.list_(pa.int32()))

    dealt = keyed.select("doc_id", "text", "key", F.posexplode(places("key")).alias("borrowed", "group"))
    return dealt.repartition("group").sortWithinPartitions("group", "borrowed", "key").select("doc_id", "text", "group", "borrowed")


def compare_with_next(docs: DataFrame, places: int = PLACES) -> DataFrame:
    """Fingerprints of every text and of its edited text, whose last third is replaced by the start of the next document.

    Next is the row with the next smaller doc_id; after the last comes the first
    again, so a lone row follows itself. near_edited and near_next are the likeness
    of a text's fingerprint to those of its edited text and of the next document.
    A null text is empty. Rows without an id come last, repeated ones one after
    another; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, borrowed, prints = [], [], [], []
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            new = block.column("text").to_pylist()
            # The last row of the block before still waits for its next one.
            ids, texts, borrowed, prints = ids[-1:] + block.column("doc_id").to_pylist(), texts[-1:] + new, borrowed[-1:] + block.column("borrowed").to_pylist(), prints[-1:] + fingerprints(new, places)
            own = [i for i in range(len(ids) - 1) if not borrowed[i]]
            edited = [replace_end(texts[i], texts[i + 1]) for i in own]
            rows = [
                (ids[i], len(texts[i]), hashlib.sha256(text.encode()).hexdigest(), prints[i], changed, likeness(prints[i], changed), likeness(prints[i], prints[i + 1]))
                for i, text, changed in zip(own, edited, fingerprints(edited, places))
            ]
            yield pa.RecordBatch.from_pylist([dict(zip(_SCHEMA.names, r)) for r in rows], _SCHEMA)

    return in_falling_order(docs).mapInArrow(run, _FOUND)
