"""Data-quality profiles, ZIP validation and the count quarantine on made-up rows."""

from __future__ import annotations

from pathlib import Path

from crashlens.plans import quality as Q
from crashlens.plans import summaries as S
from crashlens.plans.rows import distinct_units
from tests.conftest import as_bag
from tests.fixtures import crash_tables


def test_zip_status_classes(spark, scratch_dir):
    # Made-up ZIP texts covering every class.
    zips = ["75001", "00000", "75001-1234", None, "1234", " 75001", "75001 ", "UNKNOWN", "", "7500A", "75001-12"]
    persons = spark.createDataFrame([(i, z) for i, z in enumerate(zips)], "crash_id bigint, drvr_zip string")
    out = str(Path(scratch_dir) / "quarantine")
    counts = {r.zip_status: r.row_count for r in Q.driver_zip_validation(persons, out).collect()}
    assert counts == {"valid": 2, "zip_plus4": 1, "missing": 1, "invalid": 7}
    quarantined = sorted(r.drvr_zip for r in spark.read.parquet(out).collect())
    assert quarantined == sorted(["1234", " 75001", "75001 ", "UNKNOWN", "", "7500A", "75001-12"])


def test_invalid_count_quarantine_reasons(spark, scratch_dir):
    rows = [
        (1, 1, "2", "0"),
        (1, 2, "1.0", "0"),
        (1, 3, "1", " 2"),
        (1, 4, "NA", None),
        (1, 5, "", "-1"),
        (1, 6, "10", "0"),
        (1, 6, "10", "0"),
    ]
    units = distinct_units(spark.createDataFrame(rows, "crash_id bigint, unit_nbr int, tot_injry_cnt string, death_cnt string"))
    out = Path(scratch_dir)
    got = Q.invalid_count_quarantine(units, str(out / "clean"), str(out / "quarantine"))
    assert as_bag(got.collect()) == as_bag(
        [(1, 2, "1.0", "0", "tot_injry_cnt"), (1, 3, "1", " 2", "death_cnt"), (1, 4, "NA", None, "both"), (1, 5, "", "-1", "both")]
    )
    clean = sorted((r.unit_nbr for r in spark.read.parquet(str(out / "clean")).collect()))
    assert clean == [1, 6]


def test_column_null_profile(spark):
    df = spark.createDataFrame([(1, "NA"), (None, " "), (3, ""), (4, None), (5, "x")], "crash_id bigint, charge string")
    got = as_bag(Q.column_null_profile({"charges": df}).collect())
    assert got == as_bag([("charges", "crash_id", 5, 1, 0, 0), ("charges", "charge", 5, 1, 1, 2)])


def test_duplicate_profile_and_orphans(spark):
    t = crash_tables(spark)
    tables = dict(t.items())
    dup = {r.table_name: tuple(r)[1:] for r in Q.duplicate_profile(tables).collect()}
    assert dup["units"] == (12, 11, 0)
    assert dup["persons"] == (11, 10, 0)
    assert dup["damages"] == (3, 2, 0)
    assert dup["restrictions"] == (7, 7, 1)
    orphans = {r.table_name: (r.row_count, r.orphan_count) for r in Q.orphan_child_rows(t.units, {k: v for k, v in tables.items() if k != "units"}).collect()}
    assert orphans == {"persons": (11, 0), "restrictions": (7, 0), "charges": (7, 0), "damages": (3, 0)}


def test_orphans_include_null_keys(spark):
    units = spark.createDataFrame([(1, 1)], "crash_id bigint, unit_nbr int")
    charges = spark.createDataFrame([(1, 1), (1, 2), (None, 1), (None, 1)], "crash_id bigint, unit_nbr int")
    got = Q.orphan_child_rows(units, {"charges": charges}).collect()
    assert [tuple(r) for r in got] == [("charges", 4, 3)]


def test_unit_key_conflicts(spark):
    rows = [(1, 1, "A"), (1, 1, "B"), (1, 1, None), (2, 1, "A"), (None, 1, "X"), (None, 1, "X")]
    units = distinct_units(spark.createDataFrame(rows, "crash_id bigint, unit_nbr int, vin string"))
    assert as_bag(Q.unit_key_conflicts(units).collect()) == as_bag([(1, 1, 3, 2)])


def test_unit_profile_and_crash_summary(spark):
    t = crash_tables(spark)
    units = distinct_units(t.units)
    profile = {(r.crash_id, r.unit_nbr): tuple(r)[2:] for r in S.unit_profile(units, t.persons, t.restrictions, t.charges).collect()}
    assert profile[(1, 1)] == (1, True, 1, True, 2, True)
    assert profile[(5, 1)] == (1, True, 1, False, 1, True)
    assert profile[(6, 1)] == (1, True, 1, True, 1, False)
    assert profile[(8, 1)] == (1, False, 0, False, 0, False)
    summary = {r.crash_id: tuple(r)[1:] for r in S.crash_summary(units, t.persons, t.damages, t.charges).collect()}
    assert summary[1] == (2, 5, 2, 2, 2, 0, 3)
    assert summary[5] == (2, 2, 0, 2, 0, 2, 1)
    assert summary[6] == (1, 9, None, 1, 0, 0, 0)
