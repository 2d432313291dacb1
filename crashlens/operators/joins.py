"""Outer and anti joins that spread rows with NULL keys over all tasks.

A row whose join key has a NULL part can never match, yet a shuffle join hashes
all such rows to one partition; if NULL keys are common, one task does most of the
work. Here the joins get one more key: a hash of the whole row where the key has a
NULL part, and 0 elsewhere and on the other side. The result is the same, the left
table is read once, and rows that cannot match are dealt out evenly.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _any_null(keys: Sequence[str]):
    cond = None
    for k in keys:
        cond = F.col(k).isNull() if cond is None else cond | F.col(k).isNull()
    return cond


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose join key has no NULL part; the others can never match an equi-join."""
    return df.where(~_any_null(keys))


_SPREAD = "__spread"


def _salted(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    rows = left.withColumn(_SPREAD, F.when(_any_null(keys), F.xxhash64(*left.columns)).otherwise(F.lit(0)))
    # Never other than 0 for a row that can match, but not a constant either: the optimizer would drop a constant key.
    others = right.withColumn(_SPREAD, F.when(_any_null(keys), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
    return rows.join(others, [*keys, _SPREAD], how)


def left_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`left.join(right, keys, "left")`, with the NULL-key rows of `left` spread over all tasks."""
    return _salted(left, right, list(keys), "left").drop(_SPREAD)


def anti_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`left.join(right, keys, "left_anti")`, with the NULL-key rows of `left` spread over all tasks."""
    return _salted(left, right, list(keys), "left_anti").select(*left.columns)
