"""Vectors compressed to codes: each part of a vector becomes the number of the nearest codebook entry.

Codebooks are trained by rounds of assigning parts to entries and averaging. To look at
fewer parts in each round, the parts of a block of vectors hang in metric trees that are
built once, from the middle out: anchors far from each other gather the parts nearest to
them, neighbouring anchors' balls are merged upwards, and each anchor's ball is divided
in the same way downwards.

Every ball knows how many parts it holds and their sum. Going down, it takes over its
parent's list of entries that can still be nearest to any of its parts, and strikes out
those that another entry beats everywhere within it. When one entry is left, it gets the
ball's sum and count at once.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from crashlens.llm.words import written

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Vectors are compared as whole numbers of this fraction.
SCALE = 256
#: Larger components would not leave room for exact squares in 64 bits; such vectors are left out.
LARGEST = 100_000
BLOCK_ROWS = 4096


@dataclass
class Balls:
    """The trees over all parts of a block of vectors.

    Ball b holds count[b] parts of sum total[b] within radius[b] of their mean; all
    parts of one position (part[b]) hang under one root. `places` are the parts'
    values, ordered by the lowest ball they lie in (`leaf`), and `row` tells whose they are.
    """

    places: np.ndarray
    row: np.ndarray
    leaf: np.ndarray
    part: np.ndarray
    parent: np.ndarray
    radius: np.ndarray
    count: np.ndarray
    total: np.ndarray

    def to_bytes(self) -> bytes:
        """All arrays in one piece."""
        file = io.BytesIO()
        np.savez(file, **self.__dict__)
        return file.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> Balls:
        """The balls that to_bytes has packed."""
        with np.load(io.BytesIO(data)) as arrays:
            return Balls(**arrays)


def _squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", x, x)


def _gather(places: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Splits each group of places among anchors, about as many as the root of its size; returns each place's anchor.

    Each new anchor is the place farthest from all anchors so far, and takes the
    places that are nearer to it than to their own. Group g is places[first[g]:first[g + 1]].
    """
    size = np.diff(first)
    group, wanted = np.repeat(np.arange(len(size)), size), np.ceil(np.sqrt(size)).astype(np.int64)
    values = places.astype(np.float32)
    far, anchor = _squares(values - values[first[:-1]][group]), np.zeros(len(places), np.int64)
    for a in range(1, int(wanted.max(initial=1))):
        farthest = np.flatnonzero(far == np.maximum.reduceat(far, first[:-1])[group])
        farthest = farthest[np.searchsorted(group[farthest], np.arange(len(size)))]
        distance = _squares(values - values[farthest][group])
        nearer = (distance < far) & (a < wanted)[group]
        anchor[nearer], far[nearer] = a, distance[nearer]
    return anchor


def _around(places: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sum, number and radius around their mean of the places from each start up to the next."""
    count = np.diff(start, append=len(places))
    total = np.add.reduceat(places, start)
    distance = _squares(places - np.repeat(total / count[:, None], count, axis=0))
    return total, count, np.sqrt(np.maximum.reduceat(distance, start))


def _merge(part: np.ndarray, total: np.ndarray, count: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, ...]:
    """Joins the balls of each part two by two, those first that make the smallest ball, until one is left.

    Takes the balls ordered by part, and returns part, total, count and radius with the
    joined balls after the others, and each ball's parent (-1 for the last).
    """
    parts, width = int(part.max()) + 1, int(np.bincount(part).max())
    where = part, np.arange(len(part)) - np.searchsorted(part, part)
    ball, mean, reach = np.full((parts, width), -1), np.zeros((parts, width, total.shape[1])), np.zeros((parts, width))
    ball[where], mean[where], reach[where] = np.arange(len(part)), total / count[:, None], radius
    free = ball < 0
    apart = np.sqrt(_squares(mean[:, :, None] - mean[:, None])) + reach[:, :, None] + reach[:, None]
    apart[free[:, :, None] | free[:, None] | np.eye(width, dtype=bool)] = np.inf
    made = 2 * len(part) - parts
    grown = [np.concatenate((x, np.zeros((made - len(x), *x.shape[1:]), x.dtype))) for x in (part, total, count, radius)]
    part, total, count, radius = grown
    parent, done = np.full(made, -1), len(ball[where])
    while done < made:
        nearest = apart.reshape(parts, -1).argmin(1)
        p = np.flatnonzero(np.isfinite(apart.reshape(parts, -1)[np.arange(parts), nearest]))
        i, j = np.divmod(nearest[p], width)
        one, other, new = ball[p, i], ball[p, j], np.arange(done, done + len(p))
        parent[one] = parent[other] = new
        part[new], total[new], count[new] = p, total[one] + total[other], count[one] + count[other]
        middle = total[new] / count[new][:, None]
        radius[new] = np.maximum(*(radius[b] + np.sqrt(_squares(total[b] / count[b][:, None] - middle)) for b in (one, other)))
        ball[p, i], mean[p, i], reach[p, i], ball[p, j] = new, middle, radius[new], -1
        again = np.sqrt(_squares(mean[p] - middle[:, None])) + reach[p] + radius[new][:, None]
        again[ball[p] < 0], again[np.arange(len(p)), i] = np.inf, np.inf
        apart[p, i], apart[p, :, i] = again, again
        apart[p, j], apart[p, :, j] = np.inf, np.inf
        done += len(p)
    return part, total, count, radius, parent


def build_balls(vectors: np.ndarray, parts: int = PARTS) -> Balls:
    """The trees over the parts of a block of whole-numbered vectors (one a row, at least one)."""
    rows = len(vectors)
    places = vectors.astype(np.int64).reshape(rows, parts, -1).swapaxes(0, 1).reshape(rows * parts, -1)
    row, group, levels = np.tile(np.arange(rows), parts), np.repeat(np.arange(parts), rows), []
    for _ in range(2):
        anchor = _gather(places, np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [len(group)])))
        order = np.lexsort((anchor, group))
        places, row, anchor, group = places[order], row[order], anchor[order], group[order]
        start = np.flatnonzero(np.concatenate(([True], (np.diff(anchor) != 0) | (np.diff(group) != 0))))
        levels.append((group[start], start))
        group = np.repeat(np.arange(len(start)), np.diff(start, append=len(places)))
    # Dividing the anchors' balls has moved places within these only, so each of them still is a run.
    (part, anchors), (above, divided) = levels
    part, total, count, radius, parent = _merge(part, *_around(places, anchors))
    low = _around(places, divided)
    small = np.int16 if np.abs(places).max() < 1 << 15 else np.int32
    joined = (np.concatenate(x) for x in ((part, part[above]), (parent, above), (radius, low[2]), (count, low[1]), (total, low[0])))
    return Balls(places.astype(small), row.astype(np.int32), (group + len(part)).astype(np.int32), *joined)


def nearest_entries(balls: Balls, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry that owns each ball, or -1 where several share it, and the nearest entry to each place; of equally near ones the first.

    books has the entries of each part: part, entry, value.
    """
    entries = books.shape[1]
    apart = np.sqrt(_squares((books[:, :, None] - books[:, None]).astype(np.float64)))
    # Of equal entries only the first can own anything.
    listed_first = ~(np.triu(np.ones((entries, entries), bool), 1) & (apart == 0)).any(1)
    owner, listed = np.full(len(balls.part), -1), np.zeros((len(balls.part), entries), bool)
    depth = np.zeros(len(balls.part), np.int64)
    while (deeper := np.where(balls.parent < 0, 0, depth[balls.parent] + 1)).max() > depth.max():
        depth = deeper
    for level in range(int(depth.max()) + 1):
        ball = np.flatnonzero(depth == level)
        if level:
            owner[ball] = owner[balls.parent[ball]]
            ball = ball[owner[ball] < 0]
        if not len(ball):
            continue
        part = balls.part[ball]
        inherited = listed[balls.parent[ball]] if level else listed_first[part]
        mean = balls.total[ball] / balls.count[ball][:, None]
        distance = np.where(inherited, _squares(mean[:, None] - books[part]), np.inf)
        best = distance.argmin(1)
        least = distance[np.arange(len(ball)), best][:, None]
        # Between two entries the difference of squared distances changes by twice their distance for each step, so within the
        # ball it can change by no more than this. The last term covers rounding.
        left = inherited & (distance - least <= 2 * balls.radius[ball][:, None] * apart[part, best] * (1 + 1e-9) + 1e-9 * (1 + least))
        listed[ball] = left
        alone = left.sum(1) == 1
        owner[ball[alone]] = best[alone]
    chosen = owner[balls.leaf]
    # The rest is compared with the entries left on the list of its ball.
    place = np.flatnonzero(chosen < 0)
    if len(place):
        ball, entry = np.nonzero(listed)
        first = np.searchsorted(ball, np.arange(len(balls.part) + 1))
        leaf = balls.leaf[place]
        many = first[leaf + 1] - first[leaf]
        begin = np.cumsum(many) - many
        tried = entry[np.arange(many.sum()) - np.repeat(begin - first[leaf], many)]
        distance = _squares(balls.places[np.repeat(place, many)].astype(np.int64) - books[np.repeat(balls.part[leaf], many), tried])
        hit = np.flatnonzero(distance == np.repeat(np.minimum.reduceat(distance, begin), many))
        chosen[place] = tried[hit[np.searchsorted(hit, begin)]]
    return owner, chosen


def entry_sums(balls: Balls, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum and the number of the places nearest to each entry (part, entry), by whole balls where one entry owns them."""
    owner, chosen = nearest_entries(balls, books)
    total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
    top = np.flatnonzero((owner >= 0) & ((balls.parent < 0) | (owner[balls.parent] < 0)))
    np.add.at(total, (balls.part[top], owner[top]), balls.total[top])
    np.add.at(count, (balls.part[top], owner[top]), balls.count[top])
    rest = np.flatnonzero(owner[balls.leaf] < 0)
    part = balls.part[balls.leaf[rest]]
    np.add.at(total, (part, chosen[rest]), balls.places[rest])
    np.add.at(count, (part, chosen[rest]), 1)
    return total, count


def whole_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is not null and has no component that is null, not finite or larger than LARGEST."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(usable)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64)


@dataclass
class Codes:
    """Codebooks (part, entry, value) and the table that holds each block of vectors as trees."""

    books: np.ndarray
    blocks: DataFrame

    def sha256(self) -> str:
        """A digest of all entries' components, in decimal and joined by commas."""
        return hashlib.sha256(",".join(map(str, self.books.ravel().tolist())).encode()).hexdigest()


def train_codes(vectors: DataFrame, *, key: str = "vec_id", label: str = "label", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codes | None:
    """Codebooks for all vectors, which start as the vectors with the smallest keys; None if no vector can be used.

    Vectors that are null, or have a component that is null, not finite or beyond
    LARGEST, are left out, and so are those of another length than the first one.
    The driver gets the entries' sums only, as many whatever the data. A key can
    be null (these come last) or repeated.
    """
    usable = whole_vectors(vectors, vector).select(F.col(key).cast("long").alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    first = usable.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return None
    size = len(first[0]["vector"])
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    start = _scaled(np.array([r["vector"] for r in first if len(r["vector"]) == size]))
    books = np.ascontiguousarray(start.reshape(len(start), parts, -1).swapaxes(0, 1))
    kind = StructType([StructField("keys", ArrayType(LongType())), StructField("labels", ArrayType(usable.schema["label"].dataType)), StructField("balls", BinaryType())])

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                balls = build_balls(_scaled(block.column("vector").flatten().to_numpy().reshape(len(block), size)), parts)
                lists = [pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block.column(c)) for c in ("key", "label")]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([balls.to_bytes()], pa.binary())], kind.names)

    blocks = written(usable.where(F.size("vector") == size).mapInArrow(plant, kind))
    for _ in range(rounds):
        books = _averaged(blocks, books)
    return Codes(books, blocks)


def _averaged(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The entries after one round: each the mean, rounded down, of the places nearest to it; entries without any stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for data in batch.column("balls"):
                sums = entry_sums(Balls.from_bytes(data.as_py()), books)
                total, count = total + sums[0], count + sums[1]
        used = np.flatnonzero(count)
        flat = total.reshape(-1, books.shape[2])[used]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count.ravel()[used]), pa.array(flat.tolist(), pa.list_(pa.int64()))], ["entry", "count", "total"])

    sums = blocks.select("balls").mapInArrow(add, "entry long, count long, total array<long>")
    added = sums.groupBy("entry").agg(F.sum("count").alias("count"), F.array(*(F.sum(F.col("total")[i]) for i in range(books.shape[2]))).alias("total"))
    books = books.copy()
    flat = books.reshape(-1, books.shape[2])
    for r in added.collect():
        flat[r["entry"]] = [t // r["count"] for t in r["total"]]
    return books


def encode(codes: Codes) -> DataFrame:
    """Columns key, label, code (an entry's number for each part, two hex digits each) and error, the squared distance of all parts to their entries."""
    books, label = codes.books, codes.blocks.schema["labels"].dataType.elementType
    kind = StructType([StructField("key", LongType()), StructField("label", label)]).add("code", "string").add("error", "long")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = batch.slice(i, 1)
                keys, labels = (block.column(c).flatten() for c in ("keys", "labels"))
                balls = Balls.from_bytes(block.column("balls")[0].as_py())
                _, chosen = nearest_entries(balls, books)
                part = balls.part[balls.leaf]
                code, error = np.zeros((len(keys), len(books)), np.uint8), np.zeros(len(keys), np.int64)
                code[balls.row, part] = chosen
                np.add.at(error, balls.row, _squares(balls.places - books[part, chosen]))
                yield pa.RecordBatch.from_arrays([keys, labels, pa.array([c.tobytes().hex() for c in code]), pa.array(error)], kind.names)

    return codes.blocks.mapInArrow(assign, kind)
