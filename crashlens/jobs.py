"""One entry point per query: `job(spark, data_dir) -> DataFrame`.

Each job reads the crash tables it needs from `data_dir` (one Parquet file or
folder per table: units, persons, damages, restrictions, charges), runs one
plan from `crashlens.plans` with its default parameters and returns the lazy
result. Jobs that write outputs put them in a fresh folder under the session's
shared checkpoint folder (`spark.checkpoint.dir`) and return what they wrote,
read back.

Where a plan needs units with exact duplicates removed, the job removes them;
where only distinct projections of units matter, the raw table is passed and
the full-row de-duplication, the widest shuffle, is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.functions import is_car
from crashlens.plans import analyses as A
from crashlens.plans import breakdowns as B
from crashlens.plans import delays as D
from crashlens.plans import offences as O
from crashlens.plans import odds
from crashlens.plans import quality as Q
from crashlens.plans import register as G
from crashlens.plans import release
from crashlens.plans import report as R
from crashlens.plans import rows as W
from crashlens.plans import summaries as S
from crashlens.plans import wordings
from crashlens.sources.csv import read_text_csv, write_single_csv
from crashlens.sources.folders import fresh_folder
from crashlens.sources.tables import TABLE_NAMES, load_extract, load_tables, read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units with exact duplicate rows removed."""
    return _distinct(_t(spark, data_dir, "units"))


def _distinct(units: DataFrame) -> DataFrame:
    """`units`, a table as it is stored, without exact duplicate rows; counting it reads no columns."""
    return W.distinct_units(units, units.count())


def _crashed_cars(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """De-duplicated cars with an alcohol-positive driver, and the persons."""
    persons = _t(spark, data_dir, "persons")
    cars = _t(spark, data_dir, "units").where(is_car())
    return W.distinct_units_of(cars, A.alcohol_positive_persons(persons)), persons


# --- the eight standard analyses and their lookups --------------------------


def fatal_crashes_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fatal_crashes_by_gender(_t(spark, data_dir, "persons"))


def units_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.units_by_body_style(_units(spark, data_dir))


def top_state_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_state_by_gender(_t(spark, data_dir, "units"), _t(spark, data_dir, "persons"))


def makes_by_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.makes_by_casualties(_units(spark, data_dir))


def top_ethnicity_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_ethnicity_by_body_style(_units(spark, data_dir), _t(spark, data_dir, "persons"))


def top_alcohol_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_alcohol_zips(*_crashed_cars(spark, data_dir))


def insured_damage_no_property(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.insured_damage_no_property(_t(spark, data_dir, "units"), _t(spark, data_dir, "damages"))


def top_licence_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_licence_states(_t(spark, data_dir, "units"))


def top_vehicle_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_vehicle_colors(_t(spark, data_dir, "units"))


def top_speeding_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_speeding_makes(
        _t(spark, data_dir, "units"), _t(spark, data_dir, "restrictions"), _t(spark, data_dir, "charges")
    )


# --- breakdowns ---------------------------------------------------------------


def crash_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.crash_count(_t(spark, data_dir, "units"))


def make_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.make_unit_counts(_units(spark, data_dir))


def top_makes_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.top_makes_with_ties(_units(spark, data_dir))


def body_style_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.body_style_unit_counts(_units(spark, data_dir))


def make_rank_within_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.make_rank_within_body_style(_units(spark, data_dir))


def top_make_per_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.top_make_per_body_style(_units(spark, data_dir))


def ethnicity_counts_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.ethnicity_counts_by_gender(_t(spark, data_dir, "persons"))


def crashes_by_severity_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.crashes_by_severity_and_gender(_t(spark, data_dir, "persons"))


def casualties_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.casualties_per_make(_units(spark, data_dir))


def casualties_by_make_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.casualties_by_make_ranked(_units(spark, data_dir))


def female_crashes_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.female_crashes_by_state(_t(spark, data_dir, "units"), _t(spark, data_dir, "persons"))


def approx_top_alcohol_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_top_alcohol_zips(*_crashed_cars(spark, data_dir))


def alcohol_positive_zip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.alcohol_positive_zip_ranking(*_crashed_cars(spark, data_dir))


def insured_damage_crashes_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.insured_damage_crashes_by_state(_t(spark, data_dir, "units"), _t(spark, data_dir, "damages"))


def killed_persons_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    killed = _t(spark, data_dir, "persons").where("prsn_injry_sev_id = 'KILLED'")
    return B.killed_persons_by_body_style(W.distinct_units_of(_t(spark, data_dir, "units"), killed), killed)


def alcohol_positive_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.alcohol_positive_share_by_state(_t(spark, data_dir, "persons"))


def unlicensed_driver_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.unlicensed_driver_crashes(_t(spark, data_dir, "units"), _t(spark, data_dir, "restrictions"))


def speeding_units_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.speeding_units_by_state(_t(spark, data_dir, "units"), _t(spark, data_dir, "charges"))


def restriction_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.restriction_value_counts(_t(spark, data_dir, "restrictions"))


def licensed_speeding_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.licensed_speeding_units(_t(spark, data_dir, "restrictions"), _t(spark, data_dir, "charges"))


def drug_positive_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.drug_positive_share_by_state(_t(spark, data_dir, "persons"))


def crashes_by_unit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.crashes_by_unit_count(_t(spark, data_dir, "units"))


def killed_persons_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.killed_persons_by_age_band(_t(spark, data_dir, "persons"))


def approx_fatal_crash_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.approx_fatal_crash_count(_t(spark, data_dir, "persons"))


def approx_crashes_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.approx_crashes_per_state(_t(spark, data_dir, "units"))


def charges_filed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.charges_filed_together(_t(spark, data_dir, "charges"))


def crash_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.crash_time_profile(_t(spark, data_dir, "reports"), _t(spark, data_dir, "persons"))


# --- row-level views ----------------------------------------------------------


def distinct_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return _units(spark, data_dir)


def charge_speed_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.charge_speed_flags(_t(spark, data_dir, "charges"))


def damage_scale_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.damage_scale_digits(_units(spark, data_dir))


def unit_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.unit_casualties(_units(spark, data_dir))


def units_with_damages(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.units_with_damages(_units(spark, data_dir), _t(spark, data_dir, "damages"))


def unit_person_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.unit_person_rows(_units(spark, data_dir), _t(spark, data_dir, "persons"))


def unit_person_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.unit_person_left(_units(spark, data_dir), _t(spark, data_dir, "persons"))


def units_without_damage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.units_without_damage_records(_units(spark, data_dir), _t(spark, data_dir, "damages"))


def units_in_top_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _t(spark, data_dir, "units")
    return W.units_in_top_colors(_distinct(raw), lookup_units=raw)


def speeding_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.speeding_units(_units(spark, data_dir), _t(spark, data_dir, "charges"))


def distinct_crash_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.distinct_crash_states(_t(spark, data_dir, "units"))


# --- summaries ----------------------------------------------------------------


def unit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.unit_profile(
        _units(spark, data_dir),
        _t(spark, data_dir, "persons"),
        _t(spark, data_dir, "restrictions"),
        _t(spark, data_dir, "charges"),
    )


def crash_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.crash_summary(
        _units(spark, data_dir),
        _t(spark, data_dir, "persons"),
        _t(spark, data_dir, "damages"),
        _t(spark, data_dir, "charges"),
    )


# --- data quality -------------------------------------------------------------


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.column_null_profile({name: _t(spark, data_dir, name) for name in TABLE_NAMES})


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_profile({name: _t(spark, data_dir, name) for name in TABLE_NAMES})


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    children = {name: _t(spark, data_dir, name) for name in ("persons", "restrictions", "charges", "damages")}
    return Q.orphan_child_rows(_t(spark, data_dir, "units"), children)


def crash_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.crash_cube(_units(spark, data_dir))


def unit_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unit_key_conflicts(_units(spark, data_dir))


def driver_zip_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_folder(spark, "zip-quarantine")
    return Q.driver_zip_validation(_t(spark, data_dir, "persons"), out)


def invalid_count_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = (out_dir or fresh_folder(spark, "count-quarantine")).rstrip("/")
    return Q.invalid_count_quarantine(_units(spark, data_dir), f"{out}/clean", f"{out}/quarantine")


def report_delay_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.report_delay_ranks(_t(spark, data_dir, "reports"))


def crash_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.crash_day_forecast(_t(spark, data_dir, "reports"))


def public_person_release(spark: SparkSession, data_dir: str) -> DataFrame:
    return release.public_person_release(_t(spark, data_dir, "persons"))


def fatality_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.fatality_odds(*(_t(spark, data_dir, name) for name in ("units", "persons", "restrictions", "charges")))


# --- loading, sinks and the report ---------------------------------------------


def crash_dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.load_summary(load_tables(spark, data_dir))


def analysis_csv_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_folder(spark, "ethnicity-csv")
    write_single_csv(top_ethnicity_by_body_style(spark, data_dir), out)
    return read_text_csv(spark, out)


def answer_text_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_folder(spark, "answers-text")
    raw = _t(spark, data_dir, "units")
    persons, damages = _t(spark, data_dir, "persons"), _t(spark, data_dir, "damages")
    lines = R.answer_lines(_distinct(raw), persons, damages, raw_units=raw)
    return R.write_answer_lines(lines, out)


def crash_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, partitions: int | None = None
) -> DataFrame:
    """The eight standard analyses on one load; `partitions` spreads each table over so many tasks."""
    out = out_dir or fresh_folder(spark, "crash-report")
    return R.crash_report(load_tables(spark, data_dir, partitions=partitions), out)


# The report seen from the other side: women killed, men's top state, police motorcycles too, wider rankings.
WIDER_REPORT = {
    "fatal_crashes_by_gender": {"gender": "FEMALE"},
    "units_by_body_style": {"body_styles": ("MOTORCYCLE", "POLICE MOTORCYCLE")},
    "top_state_by_gender": {"gender": "MALE"},
    "makes_by_casualties": {"first": 1, "last": 10},
    "top_ethnicity_by_body_style": {"k": 2},
    "top_alcohol_zips": {"k": 10},
    "insured_damage_no_property": {"damage_pattern": "[6-9]"},
    "top_speeding_makes": {"k": 10},
}


def charge_wording_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordings.charge_wording_groups(_t(spark, data_dir, "charges"))


def crash_report_parameters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    partitions: int | None = None,
    parameters: dict[str, dict] = WIDER_REPORT,
) -> DataFrame:
    """The report with other `parameters` than the defaults; returns the written answers, read back."""
    out = out_dir or fresh_folder(spark, "crash-report")
    R.crash_report(load_tables(spark, data_dir, partitions=partitions), out, parameters=parameters)
    return R.read_answers(spark, out)


def crash_report_from_extract(
    spark: SparkSession, extract_dir: str, out_dir: str, multi_line: bool = True
) -> DataFrame:
    """The report over a CSV extract delivery (`Units_use.csv`, `Primary_Person_use.csv`, ...).

    `multi_line=False` splits large files among tasks; no value may then have a line break.
    """
    return R.crash_report(load_extract(spark, extract_dir, multi_line=multi_line), out_dir)


# --- streaming -----------------------------------------------------------------
# `data_dir` is the landing folder: table files are picked up by name
# (`units*.parquet`, ...), so each job consumes whatever has arrived there.


def unit_stream_dedup(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    from crashlens.streaming import append_new_distinct_rows, read_arriving

    work = (work_dir or fresh_folder(spark, "units-stream")).rstrip("/")
    append_new_distinct_rows(read_arriving(spark, data_dir, "units"), f"{work}/units", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/units")


def fatal_crash_stream_count(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    from crashlens.streaming import read_arriving, read_count, running_fatal_crash_count

    work = (work_dir or fresh_folder(spark, "fatal-stream")).rstrip("/")
    running_fatal_crash_count(read_arriving(spark, data_dir, "persons"), f"{work}/count", f"{work}/checkpoint")
    return read_count(spark, f"{work}/count")


def crash_register_update(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    from crashlens.streaming import read_arriving, read_register, update_register

    work = work_dir or fresh_folder(spark, "register")
    update_register(read_arriving(spark, data_dir, "reports"), work)
    return read_register(spark, work)


def crash_hours_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    from crashlens.streaming import count_crash_hours, read_arriving, read_crash_hours

    work = work_dir or fresh_folder(spark, "crash-hours")
    count_crash_hours(read_arriving(spark, data_dir, "reports"), work)
    return read_crash_hours(spark, work)


def crash_report_incremental(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    from crashlens.streaming import refresh_crash_report

    work = (work_dir or fresh_folder(spark, "report-refresh")).rstrip("/")
    return refresh_crash_report(spark, data_dir, f"{work}/store", f"{work}/report")


def crash_report_after_withdrawals(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    from crashlens.streaming import read_all_arriving, read_current_answers, update_answers

    work = work_dir or fresh_folder(spark, "current-answers")
    update_answers(read_all_arriving(spark, data_dir), work)
    return read_current_answers(spark, work)


def crash_condition_overlap(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    from crashlens.streaming import read_conditions, read_overlap, update_summaries

    work = work_dir or fresh_folder(spark, "condition-summaries")
    update_summaries(read_conditions(spark, data_dir), work)
    return read_overlap(spark, work)


def weekly_top_states_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    from crashlens.streaming import count_weekly_states, read_arriving, read_weekly_states

    work = work_dir or fresh_folder(spark, "weekly-states")
    count_weekly_states(read_arriving(spark, data_dir, "reports"), _t(spark, data_dir, "units"), work)
    return read_weekly_states(spark, work)
