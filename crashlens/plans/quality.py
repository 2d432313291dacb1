"""Data-quality checks run before the analyses are trusted.

Profiles of missing values, copies and repeated keys, referential checks of
the child tables against units, and quarantines that set apart rows whose
texts cannot be read. Each profile scans a table once; per-key work is
pre-aggregated so that a key repeated millions of times becomes one row before
it is shuffled.
"""

from __future__ import annotations

from typing import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import expressions as X
from crashlens.sources.tables import UNIT_KEY

c = F.col

# Key of each crash table used to find repeated keys.
TABLE_KEYS = {
    "units": ("crash_id", "unit_nbr"),
    "persons": ("crash_id", "unit_nbr", "prsn_nbr"),
    "damages": ("crash_id",),
    "restrictions": ("crash_id", "unit_nbr", "prsn_nbr"),
    "charges": ("crash_id", "unit_nbr", "prsn_nbr"),
}

# Key by which each child table refers to units.
CHILD_KEYS = {
    "persons": UNIT_KEY,
    "restrictions": UNIT_KEY,
    "charges": UNIT_KEY,
    "damages": ("crash_id",),
}


def _union_all(frames):
    out = None
    for df in frames:
        out = df if out is None else out.unionByName(df)
    return out


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, NULLs, exact `NA` texts and blank texts (empty or spaces only).

    One aggregate per table computes every column's counters in a single scan;
    the one-row result is then turned into one row per column. Non-text columns
    have no `NA` or blank values.
    """
    frames = []
    for table, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("row_count")]
        for i, (name, dtype) in enumerate(df.dtypes):
            value = c(name)
            aggs.append(F.count(F.when(value.isNull(), F.lit(1))).alias(f"n{i}"))
            if dtype == "string":
                aggs.append(F.count(F.when(value == X.NA, F.lit(1))).alias(f"a{i}"))
                aggs.append(F.count(F.when(F.trim(value) == "", F.lit(1))).alias(f"b{i}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"a{i}"))
                aggs.append(F.lit(0).cast("bigint").alias(f"b{i}"))
        totals = df.agg(*aggs)
        rows = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                c("row_count").alias("row_count"),
                c(f"n{i}").alias("null_count"),
                c(f"a{i}").alias("na_count"),
                c(f"b{i}").alias("blank_count"),
            )
            for i, name in enumerate(df.columns)
        ]
        frames.append(totals.select(F.inline(F.array(*rows))))
    return _union_all(frames)


def duplicate_profile(tables: Mapping[str, DataFrame], keys: Mapping[str, tuple] = TABLE_KEYS) -> DataFrame:
    """Per table: all rows, distinct rows, and key values held by two or more distinct rows.

    Rows are first grouped on every column (the copies of a row collapse in
    the map-side partial aggregate), then per key, so a hot key reaches the
    final count as a handful of partial rows.
    """
    frames = []
    for table, df in tables.items():
        key = list(keys[table])
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_key = copies.groupBy(*key).agg(
            F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions")
        )
        frames.append(
            per_key.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                F.count(F.when(c("versions") >= 2, F.lit(1))).alias("repeated_keys"),
            ).select(F.lit(table).alias("table_name"), "row_count", "distinct_rows", "repeated_keys")
        )
    return _union_all(frames)


def orphan_child_rows(units: DataFrame, children: Mapping[str, DataFrame]) -> DataFrame:
    """Per child table: rows, and rows whose unit (or crash, for damages) has no units row.

    A NULL key part never matches, so such rows are orphans. Child rows are
    counted per key before the join, and the units side is reduced to distinct
    keys, so the join sees each key at most once per side.
    """
    frames = []
    for table, df in children.items():
        key = list(CHILD_KEYS[table])
        present = units.select(*key).distinct().withColumn("__present", F.lit(True))
        per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        joined = per_key.join(present, key, "left")
        frames.append(
            joined.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce(F.sum(F.when(c("__present").isNull(), c("n"))), F.lit(0)).cast("bigint").alias(
                    "orphan_count"
                ),
            ).select(F.lit(table).alias("table_name"), "row_count", "orphan_count")
        )
    return _union_all(frames)


def unit_key_conflicts(units: DataFrame) -> DataFrame:
    """Unit keys carried by two or more distinct units rows, with their versions and distinct VINs.

    `units` is de-duplicated. NULL key parts are values of their own; VINs are
    counted only when not NULL.
    """
    per_vin = units.groupBy(*UNIT_KEY, "vin").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_vin.groupBy(*UNIT_KEY).agg(
        F.sum("n").cast("bigint").alias("versions"), F.count("vin").alias("vins")
    )
    return per_key.where(c("versions") >= 2)


def driver_zip_status(persons: DataFrame) -> DataFrame:
    """Persons rows with a `zip_status`: valid, zip_plus4, missing or invalid."""
    return persons.withColumn("zip_status", X.zip_status("drvr_zip"))


def driver_zip_validation(persons: DataFrame, quarantine_path: str) -> DataFrame:
    """Write persons rows with an invalid ZIP to `quarantine_path`; return rows per ZIP status.

    The quarantine is Parquet and replaces earlier output. The returned counts
    are lazy and cover all persons rows, copies kept.
    """
    driver_zip_status(persons).where(c("zip_status") == X.ZIP_INVALID).drop("zip_status").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    return persons.select(X.zip_status("drvr_zip").alias("zip_status")).groupBy("zip_status").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def count_check_reason(
    injuries: str = "tot_injry_cnt", deaths: str = "death_cnt"
):
    """Which count texts of a unit are not plain whole numbers: a column name, `both`, or NULL."""
    bad_injuries = ~X.is_plain_whole_number(injuries)
    bad_deaths = ~X.is_plain_whole_number(deaths)
    return (
        F.when(bad_injuries & bad_deaths, F.lit("both"))
        .when(bad_injuries, F.lit(injuries))
        .when(bad_deaths, F.lit(deaths))
    )


def invalid_count_quarantine(units: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Split de-duplicated units into clean rows and a quarantine of unreadable counts.

    A count is valid when it is one or more ASCII digits and nothing else.
    Clean rows are written unchanged to `clean_path`; quarantined rows, with
    their key, the two counts and a `reason`, to `quarantine_path`. Both
    replace earlier output. The classified rows are persisted for the two
    writes so the de-duplication runs once. Returns the quarantine read back.
    """
    classified = units.withColumn("__reason", count_check_reason()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classified.where(c("__reason").isNull()).drop("__reason").write.mode("overwrite").parquet(clean_path)
        classified.where(c("__reason").isNotNull()).select(
            "crash_id", "unit_nbr", "tot_injry_cnt", "death_cnt", c("__reason").alias("reason")
        ).write.mode("overwrite").parquet(quarantine_path)
    finally:
        classified.unpersist()
    return units.sparkSession.read.parquet(quarantine_path)
