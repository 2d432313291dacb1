"""The eight standard analyses and their lookups on the hand-made fixture.

Every row built here, in the fixture or in a single test, is made up for the test.
"""

from __future__ import annotations

import pytest

from crashlens.plans import analyses as A
from crashlens.plans.rows import distinct_units
from tests.conftest import as_bag
from tests.fixtures import (
    CHARGES,
    PERSONS,
    PERSONS_SCHEMA,
    RESTRICTIONS,
    UNITS,
    UNITS_SCHEMA,
    crash_tables,
    frame,
)


@pytest.fixture(scope="module")
def t(spark):
    return crash_tables(spark)


@pytest.fixture(scope="module")
def units(t):
    return distinct_units(t.units)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_fatal_crashes_count_each_crash_once(t):
    assert rows(A.fatal_crashes_by_gender(t.persons)) == [(1,)]


def test_units_by_body_style_counts_deduplicated_rows_exactly(units):
    # The exact copy goes, the same VIN in another crash stays, POLICE MOTORCYCLE is not MOTORCYCLE.
    assert rows(A.units_by_body_style(units)) == [(2,)]
    assert rows(A.units_by_body_style(units, ("MOTORCYCLE", "POLICE MOTORCYCLE"))) == [(3,)]


def test_top_state_uses_any_unit_of_the_crash(t):
    # Crash 2 counts for TX although the woman was in the OK vehicle.
    assert rows(A.top_state_by_gender(t.units, t.persons)) == [("TX", 3)]


def test_makes_by_casualties_band_ties_and_null_sum(units):
    got = rows(A.makes_by_casualties(units))
    assert as_bag(got) == as_bag(
        [("KIA", 2, 5), ("AUDI", 1, 6), ("GMC", 1, 6), ("JEEP", 0, 8), ("MAZDA", None, 9)]
    )


def test_top_ethnicity_keeps_ties_and_zero_groups(units, t):
    got = rows(A.top_ethnicity_by_body_style(units, t.persons))
    assert as_bag(got) == as_bag(
        [
            ("MOTORCYCLE", "GROUP_1", 1, 1),
            ("MOTORCYCLE", "GROUP_2", 1, 1),
            ("NA", "UNKNOWN", 1, 1),
            ("PASSENGER CAR, 2-DOOR", "GROUP_1", 1, 1),
            ("PASSENGER CAR, 4-DOOR", "GROUP_1", 2, 1),
            ("PICKUP", None, 0, 1),
            ("POLICE CAR/TRUCK", "GROUP_2", 2, 1),
            ("POLICE MOTORCYCLE", "GROUP_1", 1, 1),
            ("VAN", None, 0, 1),
        ]
    )


def test_top_alcohol_zips_counts_duplicate_persons_and_keeps_leading_zero(units, t):
    got = rows(A.top_alcohol_zips(units, t.persons))
    assert as_bag(got) == as_bag([("75002", 2, 1), ("01001", 1, 2), ("75004", 1, 2)])


def test_insured_damage_no_property(units, t):
    # Crashes 1 and 3 qualify; 4 is below the level, 5 has damages, 6 has no insurance.
    assert rows(A.insured_damage_no_property(units, t.damages)) == [(2,)]


def test_lookups_rank_with_ties(t):
    assert as_bag(rows(A.top_licence_states(t.units))) == as_bag([("TX", 7, 1), ("OK", 2, 2), ("LA", 1, 3)])
    assert as_bag(rows(A.top_vehicle_colors(t.units, k=2))) == as_bag(
        [("RED", 4, 1), ("BLK", 2, 2), ("BLU", 2, 2), ("WHI", 2, 2)]
    )


def test_top_speeding_makes(t):
    got = rows(A.top_speeding_makes(t.units, t.restrictions, t.charges))
    assert as_bag(got) == as_bag([("DODGE", 1, 1), ("FORD", 1, 1)])


def test_raw_and_deduplicated_units_agree_where_documented(t, units):
    for f in (A.top_licence_states, A.top_vehicle_colors):
        assert as_bag(rows(f(t.units))) == as_bag(rows(f(units)))
    assert rows(A.top_state_by_gender(t.units, t.persons)) == rows(A.top_state_by_gender(units, t.persons))
    assert rows(A.insured_damage_no_property(t.units, t.damages)) == rows(
        A.insured_damage_no_property(units, t.damages)
    )


def test_empty_inputs(spark):
    e = crash_tables(spark, units=[], persons=[], damages=[], restrictions=[], charges=[])
    u = distinct_units(e.units)
    assert rows(A.fatal_crashes_by_gender(e.persons)) == [(0,)]
    assert rows(A.units_by_body_style(u)) == [(0,)]
    assert rows(A.insured_damage_no_property(u, e.damages)) == [(0,)]
    assert rows(A.top_state_by_gender(u, e.persons)) == []
    assert rows(A.makes_by_casualties(u)) == []
    assert rows(A.top_ethnicity_by_body_style(u, e.persons)) == []
    assert rows(A.top_alcohol_zips(u, e.persons)) == []
    assert rows(A.top_speeding_makes(u, e.restrictions, e.charges)) == []


def test_top_state_tie_goes_to_smallest_state_null_last(spark):
    units = frame(
        spark,
        [(1, 1, "V", "VAN", "X", "C", "OK"), (2, 1, "V", "VAN", "X", "C", "AZ"), (3, 1, "V", "VAN", "X", "C", None)],
        "crash_id BIGINT, unit_nbr INT, vin STRING, veh_body_styl_id STRING, veh_make_id STRING, "
        "veh_color_id STRING, veh_lic_state_id STRING",
    )
    persons = frame(
        spark,
        [(c, 1, 1, "NOT INJURED", "FEMALE", "W", "NA", "1") for c in (1, 2, 3)],
        PERSONS_SCHEMA,
    )
    assert rows(A.top_state_by_gender(units, persons)) == [("AZ", 1)]


def test_null_crash_id_counts_once_and_survives_the_anti_join(spark):
    persons = frame(
        spark,
        [(None, 1, 1, "KILLED", "MALE", "W", "NA", "1"), (None, 2, 1, "KILLED", "MALE", "W", "NA", "1")],
        PERSONS_SCHEMA,
    )
    assert rows(A.fatal_crashes_by_gender(persons)) == [(1,)]
    units = frame(
        spark,
        [(None, 1, "V", "PASSENGER CAR", "FORD", "RED", "TX", "1", "0", "INSURED", "DAMAGED 6", None)],
        UNITS_SCHEMA,
    )
    damages = frame(spark, [(None, "FENCE")], "crash_id BIGINT, damaged_property STRING")
    assert rows(A.insured_damage_no_property(units, damages)) == [(1,)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bad_count_text_never_fails_and_reads_decimals(spark, ansi):
    base = (9, 1, "V", "VAN", "ACME", "RED", "TX", None, None, "NA", "NA", "NA")
    data = [
        base[:7] + ("1.5", "1.5") + base[9:],
        (9, 2) + base[2:7] + ("NA", "0") + base[9:],
        (9, 3) + base[2:7] + (" 2", "0") + base[9:],
        (9, 4) + base[2:7] + ("", "1") + base[9:],
    ]
    units = frame(spark, data, UNITS_SCHEMA)
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = rows(A.casualties_per_make(units))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    # 1.5 + 1.5 = 3, ' 2' + 0 = 2; NA and the empty text give NULL and are skipped.
    assert got == [("ACME", 5)]


def test_damage_levels_need_a_digit_five_to_nine(spark):
    def unit(i, scale_1, scale_2):
        return (i, 1, "V", "PASSENGER CAR", "FORD", "RED", "TX", "1", "0", "INSURED", scale_1, scale_2)

    units = frame(
        spark,
        [
            unit(1, "DAMAGED 10", None),
            unit(2, "DAMAGED 15", None),
            unit(3, "DAMAGED 4", "NA"),
            unit(4, None, "damaged 6"),
            unit(5, "DMG 05", None),
        ],
        UNITS_SCHEMA,
    )
    damages = frame(spark, [], "crash_id BIGINT, damaged_property STRING")
    got = {r.crash_id for r in A.insured_damaged_cars(units, damages).collect()}
    assert got == {2, 4, 5}


def test_rows_differing_only_in_vin_both_stay(spark):
    row = (1, 1, "V1", "MOTORCYCLE", "HONDA", "BLK", "TX", "1", "0", "NA", "NA", "NA")
    units = frame(spark, [row, row[:2] + ("V2",) + row[3:], row], UNITS_SCHEMA)
    assert rows(A.units_by_body_style(distinct_units(units))) == [(2,)]


def test_duplicated_persons_change_only_join_counts(spark, t, units):
    doubled = crash_tables(spark, persons=PERSONS + PERSONS)
    assert rows(A.fatal_crashes_by_gender(doubled.persons)) == rows(A.fatal_crashes_by_gender(t.persons))
    assert rows(A.top_state_by_gender(t.units, doubled.persons)) == rows(A.top_state_by_gender(t.units, t.persons))
    zips = {r.zip: r.involvement_count for r in A.top_alcohol_zips(units, doubled.persons).collect()}
    assert zips["75002"] == 4


def test_duplicated_units_rows_change_nothing(spark, t, units):
    doubled = distinct_units(crash_tables(spark, units=UNITS + UNITS).units)
    assert as_bag(rows(A.makes_by_casualties(doubled))) == as_bag(rows(A.makes_by_casualties(units)))
    assert as_bag(rows(A.top_ethnicity_by_body_style(doubled, t.persons))) == as_bag(
        rows(A.top_ethnicity_by_body_style(units, t.persons))
    )


def test_results_do_not_depend_on_partitioning(t, units):
    spread = units.repartition(7)
    assert as_bag(rows(A.top_ethnicity_by_body_style(spread, t.persons.repartition(3)))) == as_bag(
        rows(A.top_ethnicity_by_body_style(units, t.persons))
    )
    assert as_bag(rows(A.top_speeding_makes(spread, t.restrictions.repartition(5), t.charges.repartition(2)))) == as_bag(
        rows(A.top_speeding_makes(units, t.restrictions, t.charges))
    )


def test_licensed_speeding_units(t):
    assert as_bag(rows(A.licensed_speeding_units(t.restrictions, t.charges))) == as_bag(
        [(1, 1), (1, 2), (3, 1), (4, 1)]
    )
    assert len(RESTRICTIONS) == 7 and len(CHARGES) == 7
