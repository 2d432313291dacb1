"""The batch report and the answer sentences, on the made-up fixture tables."""

from __future__ import annotations

from pathlib import Path

from crashlens.plans import report as R
from crashlens.plans.rows import distinct_units
from crashlens.sources import load_tables, read_text_csv
from tests.fixtures import crash_tables


def _stage(spark, folder: Path, **overrides):
    for name, df in crash_tables(spark, **overrides).items():
        df.write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_report_files_list_their_rows_by_rank(spark, scratch_dir):
    # Many made-up makes and ZIPs over many partitions, so that rows would be out of order unless they are sorted.
    units = [(i, 1, f"V{i}", "PASSENGER CAR", f"MAKE {i % 40:02}", "RED", "TX", str(i * 7 % 40 % 13), "0", "NA", "NA", "NA") for i in range(400)]
    persons = [(i, 1, 1, "KILLED", "MALE", f"GROUP {i % 7}", "Positive", f"{i * i % 17:05}") for i in range(400)]
    tables = crash_tables(spark, units=units, persons=persons)
    wide = {"makes_by_casualties": {"first": 1, "last": 99}, "top_alcohol_zips": {"k": 99}, "top_ethnicity_by_body_style": {"k": 99}}
    R.crash_report(tables, f"{scratch_dir}/report", parameters=wide)
    for name in wide:
        (part,) = Path(f"{scratch_dir}/report/{name}").glob("part-*")
        header, *rows = [line.split(",") for line in part.read_text().splitlines()]
        ranked = [(int(row[-1]), row[:2]) for row in rows]
        assert header[-1] == "rank" and len(rows) > 6 and ranked == sorted(ranked)


def test_top_state_without_qualifying_crash(spark, scratch_dir):
    persons = [(1, 1, 1, "KILLED", "MALE", "W", "NA", "1")]
    data = _stage(spark, Path(scratch_dir) / "data", persons=persons)
    out = Path(scratch_dir) / "report"
    counts = {r.analysis: r.row_count for r in R.crash_report(load_tables(spark, data), str(out)).collect()}
    assert counts["top_state_by_gender"] == 0
    t = load_tables(spark, data)
    lines = [r.line for r in R.answer_lines(distinct_units(t.units), t.persons, t.damages).collect()]
    assert len(lines) == 4
    assert any(line.startswith("No crash involves") for line in lines)
    assert "Crashes in which a MALE person was KILLED: 1" in lines


def test_report_from_csv_extract_with_upper_case_headers(spark, scratch_dir):
    from crashlens import jobs
    from crashlens.sources import EXTRACT_FILES
    from crashlens.sources.csv import write_single_csv

    root = Path(scratch_dir)
    extract = root / "extract"
    for name, df in crash_tables(spark).items():
        upper = df.select(*[df[c].cast("string").alias(c.upper()) for c in reversed(df.columns)])
        write_single_csv(upper, str(root / "staging" / name))
        part = next(p for p in (root / "staging" / name).iterdir() if p.name.endswith(".csv"))
        extract.mkdir(parents=True, exist_ok=True)
        (extract / EXTRACT_FILES[name]).write_bytes(part.read_bytes())
    out = root / "report"
    counts = {r.analysis: r.row_count for r in jobs.crash_report_from_extract(spark, str(extract), str(out)).collect()}
    assert counts["top_speeding_makes"] == 2 and counts["top_alcohol_zips"] == 3
    zips = {r.zip for r in read_text_csv(spark, str(out / "top_alcohol_zips")).collect()}
    assert zips == {"75002", "01001", "75004"}


def test_command_line_report(spark, scratch_dir, capsys):
    from crashlens.__main__ import main

    root = Path(scratch_dir)
    data = _stage(spark, root / "data")
    assert main(["report", "--input", data, "--output", str(root / "out")]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert printed["top_speeding_makes"] == "2" and len(printed) == 8


def test_rerun_replaces_a_broken_output_folder(spark, scratch_dir):
    root = Path(scratch_dir)
    data = _stage(spark, root / "data")
    out = root / "report"
    first = {r.analysis: r.row_count for r in R.crash_report(load_tables(spark, data), str(out)).collect()}
    # Leave a stray part file behind, as a run stopped while writing could.
    (out / "top_alcohol_zips" / "part-99999-stray.csv").write_text("zip,involvement_count,rank\n99999,1,1\n")
    again = {r.analysis: r.row_count for r in R.crash_report(load_tables(spark, data), str(out)).collect()}
    assert again == first
    assert not (out / "top_alcohol_zips" / "part-99999-stray.csv").exists()


def test_answers_read_back_exactly(spark, scratch_dir):
    # Made-up states that a line of text cannot hold as they are.
    for number, state in enumerate([None, "", "null", "\\N", "a\\nb\\", 'two\nlines\r " x ']):
        df = spark.createDataFrame([(state, 3)], "state string, crash_count long")
        line = df.select(R.state_line(df).alias("line"))
        out = f"{scratch_dir}/{number}"
        for name in R.REPORT_ORDER:
            if name in R.ANSWER_NAMES:
                R.write_answer_lines(line, f"{out}/{name}")
            else:
                R.write_single_csv(spark.createDataFrame([(state, 7, 1)], "make string, n long, rank long"), f"{out}/{name}")
        answers = {r.analysis: (r["item"], r.value, r.rank) for r in R.read_answers(spark, out).collect()}
        assert answers["top_state_by_gender"] == (state, 3, None)
        assert answers["top_speeding_makes"] == (state, 7, 1)
        assert answers["fatal_crashes_by_gender"] == (None, 3, None)
