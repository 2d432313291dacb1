"""The eight standard crash analyses and the two lookups they share.

Each function takes DataFrames and parameters and returns a lazy DataFrame
and reads no path. The only work done eagerly is materialising a small
computed lookup (the top colours and states) so its size can be checked before
it is broadcast. Input conventions:

* ``units`` is the units table *with exact duplicate rows removed*
  (`crashlens.plans.rows.distinct_units`) wherever rows are counted or summed.
  Functions documented as "raw or de-duplicated" only look at distinct
  projections, which are the same for both, so they can skip the full-row
  de-duplication and its wide shuffle.
* ``persons``, ``damages``, ``restrictions`` and ``charges`` are used as stored,
  copies kept.

Texts are compared exactly, NULL never matches in a join, and counts, sums and
ranks are BIGINT.

Scale notes. Counts of joined rows (persons per unit, units per crash) are
computed from both sides pre-aggregated per join key and multiplied, which is
exact and keeps a key repeated millions of times from exploding the join or
landing in one task. Existence tests join distinct key sets. Ranks are taken
over aggregated groups, and top-k filters let Spark cut each partition to its
own top rows before the final window.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import expressions as X
from crashlens.operators import (
    drop_null_keys,
    anti_join_null_safe,
    approx_heavy_hitters,
    count_distinct,
    count_distinct_by,
    count_rows,
    first_by,
    materialize,
    rank_between,
    rank_by_levels,
    top_k_with_ties,
)
from crashlens.sources.tables import UNIT_KEY

c = F.col


# ---------------------------------------------------------------------------
# Fatalities
# ---------------------------------------------------------------------------


def fatal_crashes_by_gender(
    persons: DataFrame, gender: str = "MALE", severity: str = "KILLED"
) -> DataFrame:
    """Crashes in which a person of `gender` had injury severity `severity`.

    Counts distinct crash ids among matching persons rows; several such persons
    in one crash count once, and a NULL crash id counts as one crash. One row,
    `crash_count`; 0 when nothing matches.
    """
    killed = persons.where((c("prsn_injry_sev_id") == severity) & (c("prsn_gndr_id") == gender))
    return count_distinct(killed, ["crash_id"], "crash_count")


def units_by_body_style(units: DataFrame, body_styles: Sequence[str] = ("MOTORCYCLE",)) -> DataFrame:
    """Unit rows whose body style is exactly one of `body_styles`.

    `units` is de-duplicated. Rows count, not vehicles: the same VIN in two
    crashes counts twice. One row, `unit_count`.
    """
    return count_rows(units.where(c("veh_body_styl_id").isin(list(body_styles))), "unit_count")


# ---------------------------------------------------------------------------
# Licence states of crashes involving a gender
# ---------------------------------------------------------------------------


def crashes_by_state_for_gender(units: DataFrame, persons: DataFrame, gender: str = "FEMALE") -> DataFrame:
    """Per vehicle licence state, crashes with a person of `gender` (raw or de-duplicated units).

    A crash qualifies when any persons row of it has `prsn_gndr_id` equal to
    `gender`; it then counts once for every distinct licence state among its
    units (any unit of the crash, NULL and `NA` included). Both sides are
    reduced to distinct keys before the join, so a crash with many units or
    persons is one row on each side.
    """
    crash_states = units.select("crash_id", c("veh_lic_state_id").alias("state")).distinct()
    qualifying = (
        persons.where((c("prsn_gndr_id") == gender) & c("crash_id").isNotNull())
        .select("crash_id")
        .distinct()
    )
    matched = crash_states.join(qualifying, "crash_id", "left_semi")
    return matched.groupBy("state").agg(F.count(F.lit(1)).alias("crash_count"))


def female_crashes_by_state(units: DataFrame, persons: DataFrame, gender: str = "FEMALE") -> DataFrame:
    """All licence states ranked by crashes involving a person of `gender`."""
    return rank_by_levels(crashes_by_state_for_gender(units, persons, gender), "crash_count")


def top_state_by_gender(units: DataFrame, persons: DataFrame, gender: str = "FEMALE") -> DataFrame:
    """The licence state with most crashes involving a person of `gender`.

    Ties go to the smallest state in string order, NULL last. One row, or none
    when no crash qualifies. Columns `state`, `crash_count`.
    """
    counts = crashes_by_state_for_gender(units, persons, gender)
    return first_by(counts, "crash_count", c("state").asc_nulls_last())


# ---------------------------------------------------------------------------
# Casualties by make
# ---------------------------------------------------------------------------


def casualties_per_make(units: DataFrame) -> DataFrame:
    """Injuries plus deaths summed per make, every make (NULL and `NA` included).

    `units` is de-duplicated. A unit's casualties are its two count texts read
    as numbers, added and truncated; NULL when either is not a number. The sum
    skips NULLs and is NULL when all of a make's units are NULL.
    """
    return units.groupBy(c("veh_make_id").alias("make")).agg(
        F.sum(X.unit_casualties()).cast("bigint").alias("casualties")
    )


def casualties_by_make_ranked(units: DataFrame) -> DataFrame:
    """Every make other than NULL and `NA`, ranked by casualties; NULL sums rank last."""
    return rank_by_levels(casualties_per_make(units.where(X.known("veh_make_id"))), "casualties")


def makes_by_casualties(units: DataFrame, first: int = 5, last: int = 15) -> DataFrame:
    """Makes ranked `first` to `last` by injuries plus deaths (de-duplicated units).

    Make `NA` and NULL are left out. Ties share a rank, so more than
    `last - first + 1` rows can return.
    """
    return rank_between(casualties_per_make(units.where(X.known("veh_make_id"))), "casualties", first, last)


# ---------------------------------------------------------------------------
# Ethnicity per body style
# ---------------------------------------------------------------------------


def ethnicity_counts_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Recorded ethnicities per (body style, ethnicity) over units left-joined to persons.

    Equals grouping the row-level left join of de-duplicated units with persons
    on the unit key and counting non-NULL ethnicities: a group with a NULL
    ethnicity, which holds units without a person too, counts 0. Computed from
    both sides aggregated per unit key, with the joined row count being the
    product of the two group sizes.
    """
    unit_side = units.groupBy(*UNIT_KEY, c("veh_body_styl_id").alias("body_style")).agg(
        F.count(F.lit(1)).alias("n_units")
    )
    person_side = (
        drop_null_keys(persons, UNIT_KEY)
        .groupBy(*UNIT_KEY, c("prsn_ethnicity_id").alias("ethnicity"))
        .agg(F.count(F.lit(1)).alias("n_persons"))
    )
    joined = unit_side.join(person_side, list(UNIT_KEY), "left")
    recorded = F.when(c("ethnicity").isNotNull(), c("n_units") * c("n_persons")).otherwise(F.lit(0))
    return joined.groupBy("body_style", "ethnicity").agg(F.sum(recorded).cast("bigint").alias("person_count"))


def top_ethnicity_by_body_style(units: DataFrame, persons: DataFrame, k: int = 1) -> DataFrame:
    """For every body style, the `k` most common ethnicities of the people in those units, ties kept.

    A body style with no recorded ethnicity gives (style, NULL, 0, 1).
    """
    counts = ethnicity_counts_by_body_style(units, persons)
    return top_k_with_ties(counts, "person_count", k, partition_by=["body_style"])


# ---------------------------------------------------------------------------
# Alcohol-positive drivers by ZIP
# ---------------------------------------------------------------------------


def alcohol_positive_zip_counts(units: DataFrame, persons: DataFrame, result: str = "Positive") -> DataFrame:
    """Per driver ZIP, joined rows of alcohol-positive persons and crashed cars.

    Persons rows with `prsn_alc_rslt_id` exactly `result` and a ZIP, copies
    kept, joined on the unit key to de-duplicated units whose body style
    contains `CAR`. A person matching two unit rows counts twice. Computed from
    both sides aggregated per unit key.
    """
    return _alcohol_involvements(units, persons, result).groupBy("zip").agg(
        F.sum("weight").cast("bigint").alias("involvement_count")
    )


def _alcohol_involvements(units: DataFrame, persons: DataFrame, result: str = "Positive") -> DataFrame:
    """(zip, weight) per unit key: the joined rows of alcohol-positive persons and crashed cars."""
    person_side = (
        drop_null_keys(alcohol_positive_persons(persons, result), UNIT_KEY)
        .groupBy(*UNIT_KEY, c("drvr_zip").alias("zip"))
        .agg(F.count(F.lit(1)).alias("n_persons"))
    )
    car_side = (
        drop_null_keys(units.where(X.is_car()), UNIT_KEY)
        .groupBy(*UNIT_KEY)
        .agg(F.count(F.lit(1)).alias("n_units"))
    )
    joined = person_side.join(car_side, list(UNIT_KEY), "inner")
    return joined.select("zip", (c("n_persons") * c("n_units")).alias("weight"))


def top_alcohol_zips(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """The `k` driver ZIPs with most alcohol-positive drivers in crashed cars, ties kept."""
    return top_k_with_ties(alcohol_positive_zip_counts(units, persons), "involvement_count", k)


def approx_top_alcohol_zips(units: DataFrame, persons: DataFrame, k: int = 5, tracked: int = 10_000) -> DataFrame:
    """The `k` driver ZIPs most often linked to alcohol-positive drivers in crashed cars, approximately.

    For very large inputs: a sketch of `tracked` counters takes the place of every
    ZIP's exact count (see `approx_heavy_hitters` for its error). Columns: zip,
    involvement_estimate and rank by the estimate, with all ZIPs tied at the cut.
    """
    totals = approx_heavy_hitters(_alcohol_involvements(units, persons), "zip", "weight", tracked=tracked)
    return top_k_with_ties(totals.withColumnRenamed("estimate", "involvement_estimate"), "involvement_estimate", k)


def alcohol_positive_persons(persons: DataFrame, result: str = "Positive") -> DataFrame:
    """Persons rows with the given alcohol test result and a ZIP."""
    return persons.where((c("prsn_alc_rslt_id") == result) & c("drvr_zip").isNotNull())


def alcohol_positive_zip_ranking(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Every driver ZIP ranked by alcohol-positive drivers in crashed cars.

    ZIP texts can run to millions of distinct values, so the rank is computed
    from the distinct counts (`rank_by_levels`) rather than by sorting every
    ZIP in one task.
    """
    return rank_by_levels(alcohol_positive_zip_counts(units, persons), "involvement_count")


# ---------------------------------------------------------------------------
# Insured, heavily damaged cars without damaged property
# ---------------------------------------------------------------------------


def insured_damaged_cars(
    units: DataFrame, damages: DataFrame, damage_pattern: str = X.HEAVY_DAMAGE_DIGITS
) -> DataFrame:
    """Car rows with insurance, heavy damage and no damages row for their crash.

    Cars whose `fin_resp_type_id` is neither NULL nor `NA` and whose either
    damage level matches `damage_pattern`, by default a digit 5 to 9. A crash with any damages row is left
    out, whatever the row says; a NULL crash id is never matched and stays.
    Raw or de-duplicated units give the same distinct crashes.
    """
    cars = units.where(X.is_car() & X.known("fin_resp_type_id") & X.has_heavy_damage(pattern=damage_pattern))
    damaged_crashes = damages.where(c("crash_id").isNotNull()).select("crash_id").distinct()
    return anti_join_null_safe(cars, damaged_crashes, ["crash_id"])


def insured_damage_no_property(
    units: DataFrame, damages: DataFrame, damage_pattern: str = X.HEAVY_DAMAGE_DIGITS
) -> DataFrame:
    """Distinct crashes with an insured, heavily damaged car and no damaged-property record."""
    return count_distinct(insured_damaged_cars(units, damages, damage_pattern), ["crash_id"], "crash_count")


def insured_damage_crashes_by_state(units: DataFrame, damages: DataFrame) -> DataFrame:
    """The crashes of `insured_damage_no_property` counted per licence state of the cars."""
    cars = insured_damaged_cars(units, damages).select(c("veh_lic_state_id").alias("state"), "crash_id")
    return count_distinct_by(cars, ["state"], ["crash_id"], "crash_count")


# ---------------------------------------------------------------------------
# Lookups: top licence states and colours by distinct units
# ---------------------------------------------------------------------------


def top_values_by_units(units: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Top values of several unit columns by distinct unit keys, in one pass over units.

    `limits` maps a column to its k. Every unit row yields one (column, value)
    pair per column; NULL and `NA` values are left out. Per pair, unit_count is
    the number of distinct (crash_id, unit_nbr) keys, a NULL part counting as
    a value, and rank orders the values of one column. Rows with rank <= k of
    their column are kept, ties at the cut included. Columns: column, value,
    unit_count, rank. Raw or de-duplicated units give the same result.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(name).alias("column"), c(name).alias("value")) for name in limits])
    ).alias("pair")
    stacked = units.select(*UNIT_KEY, pairs).select(*UNIT_KEY, "pair.column", "pair.value")
    present = stacked.where(X.known("value"))
    counts = count_distinct_by(present, ["column", "value"], list(UNIT_KEY), "unit_count")
    widest = top_k_with_ties(counts, "unit_count", max(limits.values()), partition_by=["column"])
    limit = None
    for name, k in limits.items():
        is_column = c("column") == name
        limit = F.when(is_column, F.lit(k)) if limit is None else limit.when(is_column, F.lit(k))
    return widest.where(c("rank") <= limit)


def _top_values(units: DataFrame, column: str, alias: str, k: int) -> DataFrame:
    top = top_values_by_units(units, {column: k})
    return top.select(c("value").alias(alias), "unit_count", "rank")


def top_licence_states(units: DataFrame, k: int = 25) -> DataFrame:
    """Licence states ranked by distinct unit keys, top `k` with ties (raw or de-duplicated units).

    State `NA` and NULL are left out; all body styles count. Two versions of
    one unit key count once.
    """
    return _top_values(units, "veh_lic_state_id", "state", k)


def top_vehicle_colors(units: DataFrame, k: int = 10) -> DataFrame:
    """Vehicle colours ranked by distinct unit keys, top `k` with ties (raw or de-duplicated units)."""
    return _top_values(units, "veh_color_id", "color", k)


# ---------------------------------------------------------------------------
# Speeding makes
# ---------------------------------------------------------------------------


def licensed_keys(restrictions: DataFrame) -> DataFrame:
    """Unit keys with a restriction that is present and not exactly `UNLICENSED`."""
    licensed = restrictions.where(X.is_licensed_restriction())
    return drop_null_keys(licensed, UNIT_KEY).select(*UNIT_KEY).distinct()


def speeding_keys(charges: DataFrame, charge: str = X.SPEED) -> DataFrame:
    """Unit keys with a charge containing `charge` case-sensitively."""
    speeding = charges.where(X.names_speeding("charge", charge))
    return drop_null_keys(speeding, UNIT_KEY).select(*UNIT_KEY).distinct()


def licensed_speeding_units(restrictions: DataFrame, charges: DataFrame, charge: str = X.SPEED) -> DataFrame:
    """Unit keys whose driver is licensed and was charged with speeding.

    Both key sets are distinct and shuffled on the same key, so the join needs
    no further exchange.
    """
    return licensed_keys(restrictions).join(speeding_keys(charges, charge), list(UNIT_KEY), "inner")


def top_speeding_makes(
    units: DataFrame,
    restrictions: DataFrame,
    charges: DataFrame,
    k: int = 5,
    top_states: int = 25,
    top_colors: int = 10,
    charge: str = X.SPEED,
) -> DataFrame:
    """Makes of cars with licensed, speeding drivers, among top colours and states; top `k`.

    The colour and state lists are computed over all units in one pass and
    materialised once; adaptive execution broadcasts them where their size allows.
    Raw or de-duplicated units give the same result, since only distinct
    (unit key, make) pairs are counted. The semi join with the eligible keys
    shuffles the car rows once by unit key; the distinct (unit key, make)
    pairs reuse that partitioning.
    """
    limits = {"veh_color_id": top_colors, "veh_lic_state_id": top_states}
    lookups = materialize(top_values_by_units(units, limits))

    def values_of(column: str) -> DataFrame:
        return lookups.where(c("column") == column).select(c("value").alias(column))

    cars = units.where(X.is_car()).select(*UNIT_KEY, "veh_make_id", "veh_color_id", "veh_lic_state_id")
    cars = cars.join(values_of("veh_color_id"), "veh_color_id", "left_semi")
    cars = cars.join(values_of("veh_lic_state_id"), "veh_lic_state_id", "left_semi")
    eligible = licensed_speeding_units(restrictions, charges, charge)
    makes = (
        cars.join(eligible, list(UNIT_KEY), "left_semi")
        .select(*UNIT_KEY, c("veh_make_id").alias("make"))
        .distinct()
        .groupBy("make")
        .agg(F.count(F.lit(1)).alias("unit_count"))
    )
    return top_k_with_ties(makes, "unit_count", k)
