"""Answers, overlaps and weekly leaders that follow arriving files: any order, withdrawals, restarts and odd rows."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest

from crashlens.operators import count_above
from crashlens.plans import sql_definition
from crashlens.plans.odds import fit_log_odds
from crashlens.sources.tables import TABLE_SCHEMAS
from crashlens.streaming import (
    read_conditions,
    read_overlap,
    update_summaries,
)
from tests.conftest import as_bag, duck_rows
from tests.test_random_tables import _table

SIZES = {"units": 90, "persons": 90, "damages": 20, "restrictions": 70, "charges": 60, "reports": 50}


@pytest.fixture
def deliveries(spark, scratch_dir):
    """Made-up tables in three parts, a function that lands one of them, and one that queries all landed so far with SQL."""
    rng = random.Random(5)
    parts = {table: [_table(rng, table, size // 3) for _ in range(3)] for table, size in SIZES.items()}
    # Every crash's damages and reports come apart from its units, and some rows come again.
    parts["damages"][2] += parts["damages"][0]
    landing, landed = Path(scratch_dir) / "landing", {table: [] for table in SIZES}

    def land(part: int) -> None:
        for table, rows in parts.items():
            landed[table] += rows[part]
            spark.createDataFrame(rows[part], TABLE_SCHEMAS[table]).coalesce(1).write.parquet(f"{landing}/{table}_{part}.parquet")

    def expected(name: str):
        folder = Path(scratch_dir) / "whole"
        for table, rows in landed.items():
            spark.createDataFrame(rows, TABLE_SCHEMAS[table]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
        return as_bag(duck_rows(sql_definition(name), folder)[0])

    return str(landing), land, expected


def test_large_overlaps_stay_within_their_error(spark, scratch_dir):
    ids = spark.range(400_000).selectExpr("id AS crash_id")
    ids.selectExpr("crash_id", "'KILLED' AS prsn_injry_sev_id", "CASE WHEN crash_id % 3 = 0 THEN 'Positive' END AS prsn_alc_rslt_id").write.parquet(f"{scratch_dir}/in/persons.parquet")
    ids.selectExpr("crash_id + 300000 AS crash_id").write.parquet(f"{scratch_dir}/in/damages.parquet")
    ids.limit(0).selectExpr("crash_id", "'' AS charge").write.parquet(f"{scratch_dir}/in/charges.parquet")
    update_summaries(read_conditions(spark, f"{scratch_dir}/in"), f"{scratch_dir}/store")
    found = {(r.condition_a, r.condition_b): tuple(r)[2:] for r in read_overlap(spark, f"{scratch_dir}/store").collect()}
    exact = {("damage", "killed"): (100_000, 300_000, 300_000), ("alcohol", "killed"): (133_334, 0, 266_666), ("killed", "speeding"): (0, 400_000, 0)}
    for pair, sizes in exact.items():
        assert np.abs(np.subtract(found[pair], sizes)).max() <= 0.03 * sum(sizes)


def test_rows_above_are_counted_in_ranges(spark):
    rng = random.Random(8)
    values = [rng.choice([None, rng.randint(0, 300), 7]) for _ in range(900)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, v INT")
    plain = sorted((v if v is not None else -1 for v in values), reverse=True)
    for r in count_above(df, "v").collect():
        own = -1 if r.v is None else r.v
        assert (r.above, r.same) == (plain.index(own), plain.count(own))
    assert count_above(df.limit(0), "v").collect() == []


def test_log_odds_are_where_the_loss_is_least():
    rng = np.random.default_rng(2)
    factors = np.array([[g >> i & 1 for i in range(5)] for g in range(32)], float)
    people = rng.integers(0, 5000, 32).astype(float)
    killed = rng.binomial(people.astype(int), 1 / (1 + np.exp(3 - factors @ [1, -2, 0, 0.5, 3]))).astype(float)
    weights = fit_log_odds(factors, people, killed)

    def loss(w):
        x = w[0] + factors @ w[1:]
        return (people * np.log1p(np.exp(x)) - killed * x).sum() + (w[1:] ** 2).sum() / 2

    for i in range(6):
        for step in (1e-3, -1e-3):
            assert loss(weights + step * np.eye(6)[i]) > loss(weights)
    assert np.abs(weights[1:] - [1, -2, 0, 0.5, 3]).max() < 0.3
