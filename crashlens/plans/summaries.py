"""One summary row per unit or per crash, gathered from all tables.

Every table is aggregated on the same key first and the aggregates are
left-joined. The aggregates share their hash partitioning on the key, so the
joins add no exchange; and a key repeated many times is collapsed by the
map-side partial aggregate before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import expressions as X
from crashlens.operators import drop_null_keys
from crashlens.sources.tables import UNIT_KEY

c = F.col


def _any(condition) -> F.Column:
    """Aggregate: true when `condition` holds for some row; a NULL test counts as false."""
    return F.max(F.coalesce(condition, F.lit(False)))


def unit_profile(units: DataFrame, persons: DataFrame, restrictions: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per unit key (no NULL part) of de-duplicated units.

    versions: distinct units rows with the key; is_car: any of them a car;
    person_rows and charge_rows: rows of those tables with the key, copies
    kept; licensed: some restriction present and not `UNLICENSED`; speeding:
    some charge naming speeding. Keys absent from units are ignored.
    """
    key = list(UNIT_KEY)
    unit_side = drop_null_keys(units, UNIT_KEY).groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"), _any(X.is_car()).alias("is_car")
    )
    person_side = drop_null_keys(persons, UNIT_KEY).groupBy(*key).agg(F.count(F.lit(1)).alias("person_rows"))
    restriction_side = drop_null_keys(restrictions, UNIT_KEY).groupBy(*key).agg(
        _any(X.is_licensed_restriction()).alias("licensed")
    )
    charge_side = drop_null_keys(charges, UNIT_KEY).groupBy(*key).agg(
        F.count(F.lit(1)).alias("charge_rows"), _any(X.names_speeding()).alias("speeding")
    )
    joined = (
        unit_side.join(person_side, key, "left")
        .join(restriction_side, key, "left")
        .join(charge_side, key, "left")
    )
    return joined.select(
        *key,
        "versions",
        "is_car",
        F.coalesce(c("person_rows"), F.lit(0)).cast("bigint").alias("person_rows"),
        F.coalesce(c("licensed"), F.lit(False)).alias("licensed"),
        F.coalesce(c("charge_rows"), F.lit(0)).cast("bigint").alias("charge_rows"),
        F.coalesce(c("speeding"), F.lit(False)).alias("speeding"),
    )


def crash_summary(units: DataFrame, persons: DataFrame, damages: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per non-NULL crash id of de-duplicated units.

    unit_count: distinct non-NULL unit numbers; injuries and deaths: sums of
    the count texts read as numbers and truncated, NULL when none is numeric;
    person_rows and killed_rows: persons rows and those `KILLED`; damage_rows:
    damages rows; speeding_charges: charges naming speeding. Copies are kept in
    the child tables, and child rows of crashes absent from units are ignored.
    """
    crash_units = units.where(c("crash_id").isNotNull())
    per_unit = crash_units.groupBy("crash_id", "unit_nbr").agg(
        F.sum(X.truncated_count("tot_injry_cnt")).alias("injuries"),
        F.sum(X.truncated_count("death_cnt")).alias("deaths"),
    )
    unit_side = per_unit.groupBy("crash_id").agg(
        F.count("unit_nbr").alias("unit_count"),
        F.sum("injuries").cast("bigint").alias("injuries"),
        F.sum("deaths").cast("bigint").alias("deaths"),
    )
    person_side = (
        persons.where(c("crash_id").isNotNull())
        .groupBy("crash_id")
        .agg(
            F.count(F.lit(1)).alias("person_rows"),
            F.count(F.when(c("prsn_injry_sev_id") == "KILLED", F.lit(1))).alias("killed_rows"),
        )
    )
    damage_side = (
        damages.where(c("crash_id").isNotNull()).groupBy("crash_id").agg(F.count(F.lit(1)).alias("damage_rows"))
    )
    charge_side = (
        charges.where(c("crash_id").isNotNull() & X.names_speeding())
        .groupBy("crash_id")
        .agg(F.count(F.lit(1)).alias("speeding_charges"))
    )
    joined = (
        unit_side.join(person_side, "crash_id", "left")
        .join(damage_side, "crash_id", "left")
        .join(charge_side, "crash_id", "left")
    )
    zero = F.lit(0)
    return joined.select(
        "crash_id",
        "unit_count",
        "injuries",
        "deaths",
        F.coalesce(c("person_rows"), zero).cast("bigint").alias("person_rows"),
        F.coalesce(c("killed_rows"), zero).cast("bigint").alias("killed_rows"),
        F.coalesce(c("damage_rows"), zero).cast("bigint").alias("damage_rows"),
        F.coalesce(c("speeding_charges"), zero).cast("bigint").alias("speeding_charges"),
    )
