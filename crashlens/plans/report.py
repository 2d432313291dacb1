"""The batch report: load once, run the eight standard analyses, write every answer.

`crash_report` reads the five tables, checks their columns, removes exact
duplicate units rows once, and writes

* the four one-row answers as text, one folder each, one sentence per row:
  fatal_crashes_by_gender, units_by_body_style, top_state_by_gender,
  insured_damage_no_property;
* the four ranked tables as one CSV file with a header each:
  makes_by_casualties, top_ethnicity_by_body_style, top_alcohol_zips,
  top_speeding_makes.

Every output replaces what its folder held, so a rerun, or a restart after a
stop part way, ends with the same outputs as one clean run. Any failure is
raised to the caller.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import materialize
from crashlens.plans import analyses as A
from crashlens.plans.rows import distinct_units
from crashlens.sources.csv import read_text_csv, write_single_csv
from crashlens.sources.tables import REQUIRED_COLUMNS, CrashTables
from crashlens.sources.text import read_lines, write_lines

c = F.col

ANSWER_NAMES = (
    "fatal_crashes_by_gender",
    "units_by_body_style",
    "top_state_by_gender",
    "insured_damage_no_property",
)
TABLE_RESULT_NAMES = (
    "makes_by_casualties",
    "top_ethnicity_by_body_style",
    "top_alcohol_zips",
    "top_speeding_makes",
)
# The tables that each analysis reads, in the order of its arguments.
ANALYSIS_TABLES = {
    "fatal_crashes_by_gender": ("persons",),
    "units_by_body_style": ("units",),
    "top_state_by_gender": ("units", "persons"),
    "makes_by_casualties": ("units",),
    "top_ethnicity_by_body_style": ("units", "persons"),
    "top_alcohol_zips": ("units", "persons"),
    "insured_damage_no_property": ("units", "damages"),
    "top_speeding_makes": ("units", "restrictions", "charges"),
}
REPORT_ORDER = tuple(ANALYSIS_TABLES)


def fatal_line(df: DataFrame, gender: str = "MALE", severity: str = "KILLED") -> Column:
    return F.format_string(f"Crashes in which a {gender} person was {severity}: %d", df["crash_count"])


def body_style_line(df: DataFrame, body_styles=("MOTORCYCLE",)) -> Column:
    return F.format_string(f"Crash units with body style {', '.join(body_styles)}: %d", df["unit_count"])


def state_line(df: DataFrame, gender: str = "FEMALE") -> Column:
    r"""The sentence for the top state; backslashes and line breaks in it are escaped, and NULL is `\N`."""
    state = F.replace(df["state"], F.lit("\\"), F.lit("\\\\"))
    state = F.replace(F.replace(state, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    return F.format_string(
        f"State %s has the most crashes involving a {gender} person: %d",
        F.coalesce(state, F.lit("\\N")),
        df["crash_count"],
    )


def _state_text(escaped: Column) -> Column:
    """The state that `state_line` escaped."""
    plain = F.transform(
        F.split(escaped, r"\\\\"),
        lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")),
    )
    return F.when(escaped != "\\N", F.array_join(plain, "\\"))


def insured_damage_line(df: DataFrame, damage_pattern: str | None = None) -> Column:
    return F.format_string(
        "Crashes with an insured, heavily damaged car and no damaged-property record: %d", df["crash_count"]
    )


def answer_lines(
    units: DataFrame, persons: DataFrame, damages: DataFrame, raw_units: DataFrame | None = None
) -> DataFrame:
    """The four one-row answers as four sentences, each holding the answer's values.

    When no crash qualifies for the top state, its sentence says so and holds
    no count. `units` is de-duplicated; the top state and the insured-damage
    count only use distinct projections of units, so they read `raw_units`
    when given and skip the full-row de-duplication.
    """
    spark = units.sparkSession
    projections = units if raw_units is None else raw_units
    fatal = A.fatal_crashes_by_gender(persons)
    styles = A.units_by_body_style(units)
    state = A.top_state_by_gender(projections, persons)
    insured = A.insured_damage_no_property(projections, damages)
    state_or_none = spark.range(1).join(state, how="left")
    state_text = F.when(
        c("crash_count").isNull(), F.lit("No crash involves a FEMALE person, so no state leads")
    ).otherwise(state_line(state_or_none))
    return (
        fatal.select(fatal_line(fatal).alias("line"))
        .unionByName(styles.select(body_style_line(styles).alias("line")))
        .unionByName(state_or_none.select(state_text.alias("line")))
        .unionByName(insured.select(insured_damage_line(insured).alias("line")))
    )


def write_answer_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write answer sentences as text to `path`, replacing earlier output; return them read back."""
    write_lines(lines, "line", path)
    return read_lines(lines.sparkSession, path)


def load_summary(tables: CrashTables) -> DataFrame:
    """Rows per table as loaded, units after removing exact duplicate rows."""
    frames = []
    for name, df in tables.items():
        counted = distinct_units(df, df.count()) if name == "units" else df
        total = counted.agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(total.select(F.lit(name).alias("table_name"), "row_count"))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def shared_inputs(
    tables: CrashTables, units_are_distinct: bool = False, reliable: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The inputs several analyses read: de-duplicated units and persons.

    Each is projected to the columns the analyses read. By default both are
    persisted in memory with spill to disk; blocks lost with an executor are
    recomputed from their lineage, and the caller releases them with
    `unpersist()`. With `reliable=True` they are instead written once to the
    session's shared checkpoint folder, which cuts the lineage: losing an
    executor then costs a re-read, never a repeat of the de-duplication.
    `units_are_distinct` skips the de-duplication for a units table known to
    hold no exact copies.
    """
    distinct = tables.units if units_are_distinct else distinct_units(tables.units)
    units = distinct.select(*REQUIRED_COLUMNS["units"])
    persons = tables.persons.select(*REQUIRED_COLUMNS["persons"])
    if reliable:
        return materialize(units), materialize(persons)
    return units.persist(StorageLevel.MEMORY_AND_DISK), persons.persist(StorageLevel.MEMORY_AND_DISK)


def crash_report(
    tables: CrashTables,
    out_dir: str,
    parallelism: int = 8,
    units_are_distinct: bool = False,
    reliable: bool = False,
    parameters: dict[str, dict] | None = None,
    only: Sequence[str] = REPORT_ORDER,
) -> DataFrame:
    """Run the eight standard analyses once and write each answer under `out_dir/<analysis>`.

    Units are de-duplicated once, projected to the columns the analyses read
    and persisted, as are persons; both are released when the report is done.
    All eight analyses read these copies, so the units table is scanned once.
    `parameters` holds keyword arguments by analysis, such as
    `{"top_alcohol_zips": {"k": 10}}`. The eight analyses are submitted as
    concurrent Spark jobs (`parallelism` at a time): the scheduler fills idle
    slots with tasks of other jobs, and a cached partition is computed once
    while other jobs wait for it. Any failure is raised after the running jobs
    finish. `units_are_distinct` declares that `tables.units` holds no exact
    copies (as a de-duplicating ingest guarantees), which skips the widest
    shuffle. `reliable` checkpoints the shared inputs instead of caching them
    (see `shared_inputs`). `only` names the analyses to run where the folder holds
    answers of all others already. Returns one row per analysis: its name and the
    number of result rows written, read back from the outputs.
    """
    spark = tables.units.sparkSession
    out = out_dir.rstrip("/")
    units, persons = shared_inputs(tables, units_are_distinct, reliable)
    unknown = {*(parameters or {})} - {*REPORT_ORDER}
    if unknown:
        raise ValueError(f"the report has no analysis {min(unknown)!r}")
    inputs = {**dict(tables.items()), "units": units, "persons": persons}
    lines = {
        "fatal_crashes_by_gender": fatal_line,
        "units_by_body_style": body_style_line,
        "top_state_by_gender": state_line,
        "insured_damage_no_property": insured_damage_line,
    }

    def write(name: str) -> None:
        own = (parameters or {}).get(name, {})
        result = getattr(A, name)(*(inputs[t] for t in ANALYSIS_TABLES[name]), **own)
        if name in lines:
            write_lines(result, lines[name](result, **own).alias("line"), f"{out}/{name}")
        else:
            by_rank = result.orderBy(c("rank"), *[c(k).asc_nulls_last() for k in result.columns[:2]])
            write_single_csv(by_rank, f"{out}/{name}")

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for future in [pool.submit(write, name) for name in only]:
                future.result()
    finally:
        units.unpersist()
        persons.unpersist()
    return report_counts(spark, out)


def report_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows written per analysis, read back from a report folder."""
    frames = []
    for name in REPORT_ORDER:
        path = f"{out_dir}/{name}"
        written = read_lines(spark, path) if name in ANSWER_NAMES else read_text_csv(spark, path)
        total = written.agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(total.select(F.lit(name).alias("analysis"), "row_count"))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """All answers of a report folder in one table, one row per result row.

    Columns: analysis; body_style, for the ethnicities only; item, the state, make,
    ethnicity or ZIP that the row is about; value, the count or casualties; and rank.
    What an analysis lacks is NULL.
    """
    none = F.lit(None).cast("string")
    frames = []
    for name in REPORT_ORDER:
        path = f"{out_dir.rstrip('/')}/{name}"
        if name in ANSWER_NAMES:
            written = read_lines(spark, path)
            state = F.regexp_extract("line", r"(?s)^State (.*) has the most crashes involving a ", 1)
            body_style, item = none, _state_text(state) if name == "top_state_by_gender" else none
            value, rank = F.regexp_extract("line", r": ([0-9]+)\z", 1), none
        else:
            written = read_text_csv(spark, path)
            item, value, rank = (c(k) for k in written.columns[-3:])
            body_style = c("body_style") if "body_style" in written.columns else none
        frames.append(
            written.select(
                F.lit(name).alias("analysis"),
                body_style.alias("body_style"),
                item.alias("item"),
                value.cast("bigint").alias("value"),
                rank.cast("bigint").alias("rank"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


__all__ = [
    "ANALYSIS_TABLES",
    "ANSWER_NAMES",
    "REPORT_ORDER",
    "TABLE_RESULT_NAMES",
    "answer_lines",
    "crash_report",
    "load_summary",
    "read_answers",
    "report_counts",
    "shared_inputs",
    "write_answer_lines",
]
