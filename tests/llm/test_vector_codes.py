"""Metric trees and vector codes against plain comparisons of all parts with all entries."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from crashlens.llm import queries, vector_codes
from crashlens.llm.vector_codes import Balls, build_balls, entry_sums, nearest_entries


def nearest(places: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The first of the nearest entries to each place."""
    return ((places[:, None] - book) ** 2).sum(2).argmin(1)


@pytest.mark.parametrize("rows, spread", [(1, 5), (2, 1), (70, 0), (500, 2), (900, 200), (300, 20_000_000)])
def test_trees_find_the_nearest_entries(rows, spread):
    pick = np.random.default_rng(rows)
    vectors = pick.integers(-spread, spread + 1, (rows, 12))
    vectors[rows // 3 : rows // 2] = vectors[0]
    balls = Balls.from_bytes(build_balls(vectors, 4).to_bytes())
    # Few different values, so that many places are equally near to several entries, some of which are equal.
    books = vectors[pick.integers(0, rows, 16)].reshape(16, 4, 3).swapaxes(0, 1).copy()
    owner, chosen = nearest_entries(balls, books)
    total, count = entry_sums(balls, books)
    for part in range(4):
        own, here = vectors.reshape(rows, 4, 3)[:, part], balls.part[balls.leaf] == part
        assert sorted(balls.row[here]) == list(range(rows)) and (balls.places[here] == own[balls.row[here]]).all()
        expected = nearest(own, books[part])
        assert (chosen[here] == expected[balls.row[here]]).all()
        for entry in range(16):
            assert count[part, entry] == (expected == entry).sum() and (total[part, entry] == own[expected == entry].sum(0)).all()
    # Every ball covers what hangs below it.
    for ball in range(len(balls.part)):
        mean, up = balls.total[ball] / balls.count[ball], balls.leaf.copy()
        inside = np.zeros(len(up), bool)
        while (up >= 0).any():
            inside |= up == ball
            up = np.where(up >= 0, balls.parent[up], -1)
        assert inside.sum() == balls.count[ball]
        assert np.sqrt(((balls.places[inside] - mean) ** 2).sum(1)).max() <= balls.radius[ball] * (1 + 1e-9) + 1e-6


def test_whole_balls_are_owned_where_vectors_lie_in_clumps():
    pick = np.random.default_rng(5)
    centres = pick.integers(-5000, 5000, (8, 8))
    balls = build_balls(centres[pick.integers(0, 8, 2000)] + pick.integers(-3, 4, (2000, 8)), 2)
    owner, _ = nearest_entries(balls, centres.reshape(8, 2, 4).swapaxes(0, 1))
    assert (owner[balls.leaf] >= 0).all()


def test_codes_match_plain_rounds(spark, scratch_dir):
    pick = np.random.default_rng(9)
    # Made-up vectors, with some that cannot be used: none, null and not finite components, and another length.
    rows = [(int(i), [float(x) for x in v], int(i) % 3 or None) for i, v in zip(pick.permutation(400) - 50, pick.normal(size=(400, 32)).astype(np.float32))]
    rows += [(1000 + i, rows[5][1], 9) for i in range(200)]
    odd = [(-900, None, 1), (-901, [None] * 32, 1), (-902, [float("nan")] + [0.0] * 31, 2), (-903, [float("-inf")] + [0.0] * 31, 2), (900, [1.0], 2), (901, [], 2)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    table.repartition(5).write.parquet(f"{scratch_dir}/embeddings.parquet")
    rows.sort()
    values = np.floor(np.array([v for _, v, _ in rows]) * 256).astype(np.int64).reshape(len(rows), 16, 2)
    books = values[:64].swapaxes(0, 1).copy()
    for _ in range(2):
        for part in range(16):
            found = nearest(values[:, part], books[part])
            for entry in {*found.tolist()}:
                own = values[found == entry, part]
                books[part, entry] = own.sum(0) // len(own)
    code = np.stack([nearest(values[:, part], books[part]) for part in range(16)], 1)
    error = sum(((values[:, part] - books[part][code[:, part]]) ** 2).sum(1) for part in range(16))
    by_label = defaultdict(int)
    for (_, _, label), e in zip(rows, error.tolist()):
        by_label[label] += e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    expected = {(i, bytes(c.tolist()).hex(), e, by_label[label], digest) for (i, _, label), c, e in zip(rows, code, error.tolist())}
    found = queries.compressed_embeddings(spark, scratch_dir)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert vector_codes.train_codes(table.limit(0)) is None and vector_codes.train_codes(table.where("embedding IS NULL")) is None
    few = vector_codes.train_codes(table.where("vec_id BETWEEN 0 AND 4"))
    assert {r.error for r in vector_codes.encode(few).collect()} == {0}
