"""Ranking and top-k with ties.

Ranks follow SQL `RANK()`: 1 plus the number of rows with a strictly larger
measure, so ties share a rank and leave a gap, and a NULL measure ranks after
every non-NULL one. Top-k keeps every row with rank <= k, which can be more than
k rows on a tie at the cut; it never uses `limit`, `row_number` or `dense_rank`.

Ranks are always taken over aggregated groups (makes, states, ZIPs, ...), never
over raw rows. For a filter `rank <= k` Catalyst inserts a per-partition
`WindowGroupLimit` before the shuffle, so each partition sends at most its own
top rows (plus ties) to the final window.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.lookup import materialize

_RANK = "__rank"


def _window(measure: str, partition_by: Sequence[str] = ()):
    order = F.col(measure).desc_nulls_last()
    if partition_by:
        return Window.partitionBy(*partition_by).orderBy(order)
    return Window.orderBy(order)


def _ranked(df: DataFrame, measure: str, partition_by: Sequence[str]) -> DataFrame:
    return df.withColumn(_RANK, F.rank().over(_window(measure, partition_by)))


def _finish(df: DataFrame, rank_col: str) -> DataFrame:
    return df.withColumn(rank_col, F.col(_RANK).cast("bigint")).drop(_RANK)


def with_rank(
    df: DataFrame, measure: str, partition_by: Sequence[str] = (), rank_col: str = "rank"
) -> DataFrame:
    """Append a BIGINT rank by `measure` descending, optionally within groups."""
    return _finish(_ranked(df, measure, partition_by), rank_col)


def rank_between(
    df: DataFrame,
    measure: str,
    first: int,
    last: int,
    partition_by: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose rank lies in [first, last], with the rank appended."""
    ranked = _ranked(df, measure, partition_by)
    kept = ranked.where((F.col(_RANK) >= first) & (F.col(_RANK) <= last))
    return _finish(kept, rank_col)


def top_k_with_ties(
    df: DataFrame, measure: str, k: int, partition_by: Sequence[str] = (), rank_col: str = "rank"
) -> DataFrame:
    """Rows with rank <= k, every row tied at the cut included."""
    return rank_between(df, measure, 1, k, partition_by, rank_col)


def top_per_group(
    df: DataFrame, partition_by: Sequence[str], measure: str, rank_col: str = "rank"
) -> DataFrame:
    """Every rank-1 row of each group: ties for first place all stay."""
    return top_k_with_ties(df, measure, 1, partition_by, rank_col)


def first_by(df: DataFrame, measure: str, tiebreak: Column) -> DataFrame:
    """The single row with the largest measure; `tiebreak` orders rows tied on it.

    Planned as a distributed top-1 (`TakeOrderedAndProject`): each partition
    keeps its best row and only those meet in one task.
    """
    return df.orderBy(F.col(measure).desc_nulls_last(), tiebreak).limit(1)


def rank_by_levels(df: DataFrame, measure: str, rank_col: str = "rank") -> DataFrame:
    """Append the same rank as `with_rank`, without moving every group into one partition.

    A global window sorts all rows in one task. Here the rows are first
    counted per distinct measure value (the levels); a level's rank is 1 plus
    the number of rows at higher levels, computed by a window over the levels
    alone, and joined back on the measure (NULL matching NULL, which ranks
    last). Count measures have few distinct values (at most about the square
    root of twice their total), so the level table is small. Both sides come
    from one plan, so the shuffle that builds the groups runs once and is
    reused; adaptive execution broadcasts the level table when its measured
    size is small and otherwise joins by shuffle, splitting a level shared by
    very many rows. Meant for rankings over very many groups, such as every
    ZIP text.
    """
    level = "__level"
    levels = df.groupBy(F.col(measure).alias(level)).agg(F.count(F.lit(1)).alias("__rows"))
    above = Window.orderBy(F.col(level).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(
        level, (F.coalesce(F.sum("__rows").over(above), F.lit(0)) + 1).cast("bigint").alias(rank_col)
    )
    joined = df.join(ranks, F.col(measure).eqNullSafe(F.col(level)), "inner")
    return joined.select(*df.columns, rank_col)


def count_above(df: DataFrame, measure: str, above: str = "above", same: str = "same") -> DataFrame:
    """Append how many rows have a larger measure and how many, the row included, have the same; NULL is below all.

    For measures with very many different values, of which `rank_by_levels` would sort
    all in one task. The values are counted and dealt out in ranges; only the sum of each
    range reaches the driver, and sums run within ranges. Values are joined back to the
    rows by the measure.
    """
    levels = df.groupBy(F.col(measure).alias("__level")).agg(F.count(F.lit(1)).alias(same))
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Kept in the checkpoint folder, as the ranges must not be drawn again with other borders.
    levels = materialize(levels.repartitionByRange(ranges, F.col("__level").desc_nulls_last()).withColumn("__range", F.spark_partition_id()))
    sums = {r["__range"]: r["rows"] for r in levels.groupBy("__range").agg(F.sum(same).alias("rows")).collect()}
    before, offsets = 0, []
    for number in sorted(sums):
        offsets += [F.lit(number), F.lit(before)]
        before += sums[number]
    window = Window.partitionBy("__range").orderBy(F.col("__level").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.create_map(*offsets)[F.col("__range")] if offsets else F.lit(0)
    placed = levels.select("__level", same, (offset + F.coalesce(F.sum(same).over(window), F.lit(0))).cast("bigint").alias(above))
    return df.join(placed, F.col(measure).eqNullSafe(F.col("__level"))).select(*df.columns, above, same)
