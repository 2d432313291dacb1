"""Row-level views: the intermediate tables the analyses are built from.

Each returns rows rather than counts, so that an answer can be audited: which
units were joined to which persons, which damage digits were read, which
charges were taken for speeding. `units` is de-duplicated unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import expressions as X
from crashlens.operators import (
    anti_join_null_safe,
    drop_null_keys,
    count_distinct_by,
    distinct_rows,
    join_lookup,
    left_join_null_safe,
    rank_by_levels,
)
from crashlens.plans.analyses import speeding_keys, top_vehicle_colors
from crashlens.sources.tables import UNIT_KEY

c = F.col


def distinct_units(units: DataFrame, row_count: int | None = None) -> DataFrame:
    """The units table with exact duplicate rows removed, comparing every column.

    Every column takes part, including ones no analysis reads, so two rows that
    differ only in VIN both stay. This is the widest shuffle of the library:
    jobs that run several analyses compute it once. `row_count` sets the number of
    tasks for a large table (see `distinct_rows`).
    """
    return distinct_rows(units, row_count)


def charge_speed_flags(charges: DataFrame, text: str = X.SPEED) -> DataFrame:
    """Every charge with `is_speed`: whether its text contains `text` case-sensitively."""
    return charges.select("crash_id", "unit_nbr", "charge", X.names_speeding("charge", text).alias("is_speed"))


def damage_scale_digits(units: DataFrame) -> DataFrame:
    """Both damage levels of each unit with their leftmost run of heavy-damage digits (5 to 9)."""
    return units.select(
        "crash_id",
        "unit_nbr",
        "veh_dmag_scl_1_id",
        "veh_dmag_scl_2_id",
        X.heavy_damage_digits("veh_dmag_scl_1_id").alias("dmag_1_digits"),
        X.heavy_damage_digits("veh_dmag_scl_2_id").alias("dmag_2_digits"),
    )


def unit_casualties(units: DataFrame) -> DataFrame:
    """Each unit's casualties from its count texts, as a double and truncated to an integer."""
    value = X.casualties_value()
    return units.select(
        "crash_id",
        "unit_nbr",
        "veh_make_id",
        "tot_injry_cnt",
        "death_cnt",
        value.alias("casualties_value"),
        X.truncate_to_int(value).alias("casualties"),
    )


def distinct_units_of(units: DataFrame, persons: DataFrame) -> DataFrame:
    """The de-duplicated units that have one of the given persons.

    Other units are left out before the full-row comparison, which is the widest
    shuffle. For analyses that join units with selected persons only.
    """
    keys = drop_null_keys(persons, UNIT_KEY).select(*UNIT_KEY).distinct()
    return distinct_units(units.join(keys, list(UNIT_KEY), "left_semi").select(*units.columns))


def units_with_damages(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Every unit paired with each damaged-property record of its crash (inner join on crash id)."""
    left = units.select("crash_id", "unit_nbr", "veh_make_id")
    right = damages.select("crash_id", "damaged_property")
    return left.join(right, "crash_id", "inner").select("crash_id", "unit_nbr", "veh_make_id", "damaged_property")


def _unit_person(units: DataFrame, persons: DataFrame, how: str) -> DataFrame:
    left = units.select(*UNIT_KEY, "veh_body_styl_id")
    right = persons.select(*UNIT_KEY, "prsn_nbr", "prsn_ethnicity_id")
    if how == "left":
        joined = left_join_null_safe(left, right, UNIT_KEY)
    else:
        joined = left.join(right, list(UNIT_KEY), how)
    return joined.select(*UNIT_KEY, "veh_body_styl_id", "prsn_nbr", "prsn_ethnicity_id")


def unit_person_rows(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Every unit paired with each persons row of its unit key (inner join)."""
    return _unit_person(units, persons, "inner")


def unit_person_left(units: DataFrame, persons: DataFrame) -> DataFrame:
    """As `unit_person_rows`, keeping units without a person once, with NULL person columns."""
    return _unit_person(units, persons, "left")


def units_without_damage_records(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Units whose crash has no damages row; a NULL crash id matches nothing and stays."""
    damaged = damages.where(c("crash_id").isNotNull()).select("crash_id").distinct()
    rows = units.select("crash_id", "unit_nbr", "veh_body_styl_id", "fin_resp_type_id")
    return anti_join_null_safe(rows, damaged, ["crash_id"])


def units_in_top_colors(units: DataFrame, k: int = 10, lookup_units: DataFrame | None = None) -> DataFrame:
    """Units painted in one of the top-`k` colours (ties at the cut included).

    The colour list depends only on distinct (unit key, colour) pairs, so it
    can be computed from the raw table (`lookup_units`) without waiting for the
    full-row de-duplication of `units`.
    """
    source = units if lookup_units is None else lookup_units
    colors = top_vehicle_colors(source, k).select(c("color").alias("veh_color_id"))
    rows = units.select("crash_id", "unit_nbr", "veh_color_id", "veh_make_id")
    return join_lookup(rows, colors, "veh_color_id")


def speeding_units(units: DataFrame, charges: DataFrame, text: str = X.SPEED) -> DataFrame:
    """Units with at least one charge naming speeding; one row per units row."""
    rows = units.select(*UNIT_KEY, "veh_make_id", "veh_lic_state_id")
    return rows.join(speeding_keys(charges, text), list(UNIT_KEY), "left_semi")


def speeding_units_by_state(units: DataFrame, charges: DataFrame, text: str = X.SPEED) -> DataFrame:
    """Distinct speeding unit keys per licence state, ranked (raw or de-duplicated units)."""
    rows = speeding_units(units, charges, text).select(c("veh_lic_state_id").alias("state"), *UNIT_KEY)
    return rank_by_levels(count_distinct_by(rows, ["state"], list(UNIT_KEY), "unit_count"), "unit_count")


def distinct_crash_states(units: DataFrame) -> DataFrame:
    """Each crash with each distinct licence state among its units (raw or de-duplicated units)."""
    return units.select("crash_id", c("veh_lic_state_id").alias("state")).distinct()
