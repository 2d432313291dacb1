"""Loading tables, reading CSV extracts by header, and the CSV and text sinks."""

from __future__ import annotations

from pathlib import Path

import pytest

from crashlens.sources import (
    MissingColumnError,
    check_columns,
    load_extract,
    load_tables,
    read_text_csv,
    spans_lines,
    write_csv,
    write_single_csv,
)
from crashlens.sources.tables import EXTRACT_FILES, REQUIRED_COLUMNS
from tests.conftest import as_bag


def _write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return str(path)


def test_csv_reads_every_column_as_text_by_header_name(spark, scratch_dir):
    # Made-up extract rows with quoted commas, doubled quotes, leading zeros and blanks.
    text = (
        "UNIT_NBR,CRASH_ID,VEH_MAKE_ID,DRVR_ZIP\n"
        '2,01,"FORD, INC","00123"\n'
        '1,1,"SAY ""HI""",  7 \n'
        "3,,NA,\n"
    )
    path = _write(Path(scratch_dir) / "extract.csv", text)
    df = read_text_csv(spark, path, columns=["crash_id", "unit_nbr", "veh_make_id", "drvr_zip"])
    assert df.dtypes == [("crash_id", "string"), ("unit_nbr", "string"), ("veh_make_id", "string"), ("drvr_zip", "string")]
    assert as_bag(df.collect()) == as_bag(
        [("01", "2", "FORD, INC", "00123"), ("1", "1", 'SAY "HI"', "  7 "), (None, "3", "NA", None)]
    )


def test_csv_missing_column_is_named(spark, scratch_dir):
    path = _write(Path(scratch_dir) / "bad.csv", "CRASH_ID\n1\n")
    with pytest.raises(ValueError, match="unit_nbr"):
        read_text_csv(spark, path, columns=["crash_id", "unit_nbr"])


def test_single_csv_overwrites_and_round_trips(spark, scratch_dir):
    out = str(Path(scratch_dir) / "result")
    first = spark.createDataFrame([("A, B", None, 1), ("x", "y", 2)], "a string, b string, n bigint")
    write_single_csv(first, out)
    second = spark.createDataFrame([('say "q"', " lead", 3), ("007", "trail ", 4)], "a string, b string, n bigint")
    write_single_csv(second, out)
    parts = [p for p in Path(out).iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1
    back = read_text_csv(spark, out).collect()
    assert as_bag(back) == as_bag([('say "q"', " lead", "3"), ("007", "trail ", "4")])


def test_csv_keeps_line_breaks_and_tells_empty_text_from_null(spark, scratch_dir):
    out = str(Path(scratch_dir) / "odd-texts")
    # Made-up texts with line breaks.
    rows = [("a\nb", "1"), ("", "2"), (None, "3"), ("c\r\n\"d\",", "4")]
    write_single_csv(spark.createDataFrame(rows, "text string, n string"), out)
    assert as_bag(read_text_csv(spark, out).collect()) == as_bag(rows)


def test_csv_that_needs_whole_files_is_told_from_others(spark, scratch_dir):
    # Made-up texts: line breaks and quotes in values, and neither.
    for name, text, expected in (("plain", 'a "b", c', False), ("break", "a\nb", True), ("return", "a\rb", True), ("empty", None, False)):
        write_single_csv(spark.createDataFrame([(text, "1"), ("x", "2")], "text string, n string"), f"{scratch_dir}/{name}")
        assert spans_lines(spark, f"{scratch_dir}/{name}") == expected, name


def test_compressed_csv_reads_back_alike(spark, scratch_dir):
    rows = [("a, b", "1"), (None, "2"), ("", "3"), ("c\nd", "4")]
    write_csv(spark.createDataFrame(rows, "text string, n string"), f"{scratch_dir}/packed", compression="gzip")
    assert all(p.suffix == ".gz" for p in Path(scratch_dir, "packed").glob("part-*"))
    assert as_bag(read_text_csv(spark, f"{scratch_dir}/packed").collect()) == as_bag(rows)


def test_load_tables_checks_required_columns(spark, scratch_dir):
    folder = Path(scratch_dir) / "tables"
    for name, cols in {
        "units": "crash_id BIGINT, unit_nbr INT",
        "persons": "crash_id BIGINT",
        "damages": "crash_id BIGINT",
        "restrictions": "crash_id BIGINT",
        "charges": "crash_id BIGINT",
    }.items():
        spark.createDataFrame([], cols).write.parquet(str(folder / f"{name}.parquet"))
    with pytest.raises(MissingColumnError) as err:
        load_tables(spark, str(folder))
    assert err.value.table == "units"
    assert "veh_body_styl_id" in str(err.value)


def test_check_columns_accepts_extra_columns_in_any_order_and_case(spark):
    df = spark.createDataFrame([], "EXTRA string, CHARGE string, UNIT_NBR int, CRASH_ID bigint")
    assert check_columns("charges", df) is df


def test_load_tables_from_csv_folder(spark, scratch_dir):
    from tests.fixtures import crash_tables

    folder = Path(scratch_dir) / "csv"
    for name, df in crash_tables(spark).items():
        write_single_csv(df, str(folder / f"{name}.csv"))
    tables = load_tables(spark, str(folder), fmt="csv")
    assert dict(tables.units.dtypes)["crash_id"] == "string"
    assert tables.units.count() == 12 and tables.persons.where("drvr_zip = '01001'").count() == 2


def test_large_extract_files_are_split_if_values_have_one_line(spark, scratch_dir):
    for table, name in EXTRACT_FILES.items():
        columns = REQUIRED_COLUMNS[table]
        line = ",".join("x" * 40 for _ in columns)
        Path(scratch_dir, name).write_text("\n".join([",".join(columns).upper(), *[line] * 9000]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500000")
    try:
        whole, split = (load_extract(spark, scratch_dir, multi_line=m).units for m in (True, False))
        assert whole.count() == split.count() == 9000
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
