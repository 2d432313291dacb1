"""Ranking, distinct counts, NULL-key joins and approximate counts."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.operators import (
    anti_join_null_safe,
    count_distinct,
    count_distinct_by,
    first_by,
    left_join_null_safe,
    rank_between,
    top_k_with_ties,
    top_per_group,
    with_rank,
)
from tests.conftest import as_bag


@pytest.fixture(scope="module")
def scores(spark):
    rows = [("a", 10), ("b", 7), ("c", 7), ("d", 5), ("e", None), ("f", None), ("g", 1)]
    return spark.createDataFrame(rows, "k string, v bigint")


def test_rank_ties_share_and_leave_gaps_null_last(scores):
    got = {r.k: r.rank for r in with_rank(scores, "v").collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": 4, "g": 5, "e": 6, "f": 6}
    assert dict(with_rank(scores, "v").dtypes)["rank"] == "bigint"


def test_top_k_keeps_ties_at_the_cut(scores):
    assert sorted(r.k for r in top_k_with_ties(scores, "v", 2).collect()) == ["a", "b", "c"]
    assert sorted(r.k for r in rank_between(scores, "v", 2, 4).collect()) == ["b", "c", "d"]


def test_top_per_group_and_first_by(spark):
    df = spark.createDataFrame(
        [("x", "a", 3), ("x", "b", 3), ("x", "c", 1), (None, "d", 2), (None, "e", 1)], "g string, k string, v bigint"
    )
    assert as_bag(top_per_group(df, ["g"], "v").select("g", "k").collect()) == as_bag(
        [("x", "a"), ("x", "b"), (None, "d")]
    )
    tie = spark.createDataFrame([("OK", 2), ("AZ", 2), (None, 2), ("TX", 1)], "state string, n bigint")
    assert [tuple(r) for r in first_by(tie, "n", F.col("state").asc_nulls_last()).collect()] == [("AZ", 2)]


def test_distinct_counts_treat_null_as_a_value(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (None, 1), (None, 1), (None, None), (2, None)], "a bigint, b int")
    assert count_distinct(df, ["a"], "n").collect()[0].n == 3
    assert count_distinct(df, ["a", "b"], "n").collect()[0].n == 4
    assert as_bag(count_distinct_by(df, ["b"], ["a"], "n").collect()) == as_bag([(1, 2), (None, 2)])
    empty = spark.createDataFrame([], "a bigint")
    assert count_distinct(empty, ["a"], "n").collect()[0].n == 0


def test_null_safe_joins_equal_plain_joins(spark):
    left = spark.createDataFrame(
        [(1, 1, "a"), (1, None, "b"), (None, 1, "c"), (2, 2, "d"), (3, 3, "e")], "x bigint, y int, l string"
    )
    right = spark.createDataFrame([(1, 1, "p"), (1, 1, "q"), (2, 2, "r"), (None, 1, "s")], "x bigint, y int, r string")
    keys = ["x", "y"]
    assert as_bag(left_join_null_safe(left, right, keys).collect()) == as_bag(left.join(right, keys, "left").collect())
    assert left_join_null_safe(left, right, keys).columns == left.join(right, keys, "left").columns
    assert as_bag(anti_join_null_safe(left, right, keys).collect()) == as_bag(
        left.join(right, keys, "left_anti").collect()
    )


def test_rank_by_levels_equals_window_rank(spark):
    from crashlens.operators import rank_by_levels

    rows = [(f"z{i}", (i * 7) % 5 if i % 11 else None) for i in range(60)] + [("a", 9), ("b", 9)]
    df = spark.createDataFrame(rows, "zip string, n bigint")
    assert as_bag(rank_by_levels(df, "n").collect()) == as_bag(with_rank(df, "n").collect())
    assert rank_by_levels(df, "n").columns == ["zip", "n", "rank"]
    empty = spark.createDataFrame([], "zip string, n bigint")
    assert rank_by_levels(empty, "n").collect() == []


def _brute_rank(values):
    """1 plus the number of strictly larger values; NULL after every number, NULLs tied."""
    ranks = []
    for v in values:
        if v is None:
            ranks.append(1 + sum(1 for w in values if w is not None))
        else:
            ranks.append(1 + sum(1 for w in values if w is not None and w > v))
    return ranks


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=6)), min_size=1, max_size=25), st.integers(1, 6))
def test_ranks_match_brute_force(spark, values, k):
    from crashlens.operators import rank_by_levels

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v bigint")
    expected = dict(enumerate(_brute_rank(values)))
    assert {r.id: r.rank for r in with_rank(df, "v").collect()} == expected
    assert {r.id: r.rank for r in rank_by_levels(df, "v").collect()} == expected
    assert {r.id for r in top_k_with_ties(df, "v", k).collect()} == {i for i, r in expected.items() if r <= k}
