"""Physical plans: no Cartesian products or Python evaluation, pushed filters, checked broadcasts."""

from __future__ import annotations

import contextlib
import io
import re
from pathlib import Path

import pytest

from crashlens import jobs
from crashlens.operators import distinct
from crashlens.plans.totals import crash_totals
from crashlens.sources.tables import load_tables, read_table
from crashlens.streaming.report_log import crash_states
from tests.conftest import data_root

# Jobs that write outputs or run streams are checked by their own tests.
LAZY_JOBS = [
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(jobs, name).__module__ == jobs.__name__
    and name
    not in {
        "driver_zip_validation",
        "invalid_count_quarantine",
        "analysis_csv_sink",
        "answer_text_sink",
        "crash_report",
        "unit_stream_dedup",
        "fatal_crash_stream_count",
        "crash_report_incremental",
        "crash_report_from_extract",
    }
]


def plan_text(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder():
    return str(data_root() / "sf0.001")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cartesian_product_or_python(spark, folder, name):
    plan = plan_text(getattr(jobs, name)(spark, folder))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan, f"{name}: {forbidden}"


def test_filters_and_columns_reach_the_scan(spark, folder):
    plan = plan_text(jobs.fatal_crashes_by_gender(spark, folder))
    assert "PushedFilters: [IsNotNull(prsn_injry_sev_id), IsNotNull(prsn_gndr_id), EqualTo(prsn_injry_sev_id,KILLED)" in plan
    assert "ReadSchema: struct<crash_id:bigint,prsn_injry_sev_id:string,prsn_gndr_id:string>" in plan


def test_top_k_is_cut_per_partition(spark, folder):
    assert "WindowGroupLimit" in plan_text(jobs.top_alcohol_zips(spark, folder))


def test_speeding_makes_broadcasts_both_lookups(spark, folder):
    plan = plan_text(jobs.top_speeding_makes(spark, folder))
    assert plan.count("BroadcastHashJoin LeftSemi") >= 2


def test_left_and_anti_joins_scan_units_once(spark, folder):
    for job in (
        jobs.units_without_damage_records,
        jobs.unit_person_left,
        jobs.insured_damage_no_property,
        jobs.insured_damage_crashes_by_state,
    ):
        locations = [line for line in plan_text(job(spark, folder)).splitlines() if "Location" in line and "units" in line]
        assert len(locations) == 1, job.__name__


def test_units_are_filtered_before_they_are_deduplicated(spark, folder):
    for job in (jobs.killed_persons_by_body_style, jobs.top_alcohol_zips, jobs.alcohol_positive_zip_counts):
        plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        distinct = plan.index("contrib_factr_1_id", plan.index("Aggregate [", plan.index("Join Inner")))
        assert "Join LeftSemi" in plan[distinct:], job.__name__


@pytest.mark.parametrize(
    "name",
    [
        "crash_dataset_load",
        "damage_scale_digits",
        "distinct_units",
        "unit_casualties",
        "casualties_by_make_ranked",
        "makes_by_casualties",
        "units_with_damages",
        "body_style_unit_counts",
        "casualties_per_make",
        "make_rank_within_body_style",
        "make_unit_counts",
        "top_make_per_body_style",
        "top_makes_with_ties",
    ],
)
def test_whole_units_rows_are_dealt_out_before_they_are_compared(spark, folder, name):
    lines = plan_text(getattr(jobs, name)(spark, folder), "simple").splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "contrib_factr_1_id" in line]
    assert scans
    for scan in scans:
        above = next(line for line in reversed(lines[:scan]) if "Exchange" in line or "Aggregate" in line)
        assert "Exchange" in above, name


@pytest.mark.parametrize(
    "name",
    [
        "damage_scale_digits",
        "distinct_units",
        "unit_casualties",
        "casualties_by_make_ranked",
        "makes_by_casualties",
        "units_with_damages",
        "body_style_unit_counts",
        "casualties_per_make",
        "make_rank_within_body_style",
        "make_unit_counts",
        "top_make_per_body_style",
        "top_makes_with_ties",
    ],
)
def test_tasks_that_compare_units_grow_with_the_table(spark, folder, name, monkeypatch):
    rows = read_table(spark, folder, "units").count()
    monkeypatch.setattr(distinct, "ROWS_A_TASK", rows // 40)
    plan = plan_text(getattr(jobs, name)(spark, folder), "simple")
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert tasks and min(tasks) >= 40


def test_quarantine_compares_a_large_table_in_many_tasks(spark, folder, scratch_dir, monkeypatch):
    monkeypatch.setattr(distinct, "ROWS_A_TASK", read_table(spark, folder, "units").count() // 40)
    jobs.invalid_count_quarantine(spark, folder, scratch_dir)
    assert len(list(Path(scratch_dir, "clean").glob("part-*"))) >= 35


def test_totals_compare_whole_units_rows_only_once(spark, folder):
    def compared(df):
        return [line for line in plan_text(df, "simple").splitlines() if "Aggregate(keys=" in line and "contrib_factr_1_id" in line]

    assert compared(jobs.make_unit_counts(spark, folder)) and not compared(crash_totals(load_tables(spark, folder)))


def test_cube_keeps_no_crash_ids_in_its_eight_groupings(spark, folder):
    plan = plan_text(jobs.crash_cube(spark, folder), "simple")
    assert "crash_id" not in plan[: plan.index("Generate explode")]


def test_crash_states_are_dealt_out_before_they_are_compared(spark, folder):
    lines = plan_text(crash_states(read_table(spark, folder, "units")), "simple").splitlines()
    assert "Exchange" in next(line for line in reversed(lines) if "Exchange" in line or "Aggregate" in line)
