"""Exact distinct counts in which NULL is a value.

SQL `COUNT(DISTINCT x)` skips NULL, and with several columns it skips any tuple
holding a NULL. The crash analyses count a NULL crash id as one crash, so they
take distinct rows first (grouping treats NULL as a value) and count those.
Spark plans this as a partial aggregate per partition, a shuffle of the
already-reduced keys and a final aggregate, so a hot key is collapsed before it
is shuffled. Whole rows hardly repeat, so `distinct_rows` shuffles them first.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Whole rows that one task compares, about; a few hundred bytes of memory for each.
ROWS_A_TASK = 200_000


def distinct_rows(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Rows equal in every column, NULL matching NULL, reduced to one.

    Meant for tables with few copies. Rows are dealt out by their values before any
    are compared: a task that compared all rows it scans would keep nearly all of
    them in memory, and a file's row groups can be of any size. Given the `row_count` of
    a large table, the number of tasks grows with it, so that none gets more than about
    ROWS_A_TASK; otherwise the session's number of shuffle partitions holds.
    """
    values = [F.col(f"`{name}`") for name in df.columns]
    tasks = -(-(row_count or 0) // ROWS_A_TASK)
    # Few tasks are left to adaptive execution, which uses all cores for them.
    return (df.repartition(tasks, *values) if tasks > 8 else df.repartition(*values)).distinct()


def count_rows(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows; 0 for an empty table."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_distinct(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """One row: the number of distinct value tuples of `columns`, NULL being a value."""
    return count_rows(df.select(*columns).distinct(), name)


def count_distinct_by(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str], name: str
) -> DataFrame:
    """Per group, the number of distinct tuples of `columns`, NULL being a value."""
    return (
        df.select(*group_by, *columns)
        .distinct()
        .groupBy(*group_by)
        .agg(F.count(F.lit(1)).alias(name))
    )


def count_by(df: DataFrame, group_by: Sequence[str], name: str) -> DataFrame:
    """Rows per group; NULL forms a group of its own."""
    return df.groupBy(*group_by).agg(F.count(F.lit(1)).alias(name))
