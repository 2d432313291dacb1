"""Jobs without an SQL definition: estimates, sinks and loading, on the generated tables."""

from __future__ import annotations

import pytest
from pyspark import StorageLevel

from crashlens import jobs
from crashlens.plans.report import shared_inputs
from crashlens.sources import load_tables, read_table
from tests.conftest import as_bag, data_root


@pytest.fixture(scope="module")
def folder():
    return str(data_root() / "sf0.01")


def test_estimates_lie_within_five_percent(spark, folder):
    exact = jobs.fatal_crashes_by_gender(spark, folder).collect()[0].crash_count
    estimate = jobs.approx_fatal_crash_count(spark, folder).collect()[0].crash_count_estimate
    assert abs(estimate - exact) <= 0.05 * exact
    units = read_table(spark, folder, "units")
    exact_by_state = {
        r.veh_lic_state_id: r.n
        for r in units.select("veh_lic_state_id", "crash_id").distinct().groupBy("veh_lic_state_id").count().withColumnRenamed("count", "n").collect()
    }
    estimates = {r.state: r.crash_count_estimate for r in jobs.approx_crashes_per_state(spark, folder).collect()}
    assert set(estimates) == set(exact_by_state)
    for state, n in exact_by_state.items():
        assert abs(estimates[state] - n) <= 0.05 * n, state


def test_csv_sink_round_trip(spark, folder, scratch_dir):
    expected = [
        tuple(None if v is None else str(v) for v in r) for r in jobs.top_ethnicity_by_body_style(spark, folder).collect()
    ]
    back = jobs.analysis_csv_sink(spark, folder, out_dir=f"{scratch_dir}/csv")
    assert back.columns == ["body_style", "ethnicity", "person_count", "rank"]
    assert as_bag(back.collect()) == as_bag(expected)
    again = jobs.analysis_csv_sink(spark, folder, out_dir=f"{scratch_dir}/csv")
    assert again.count() == len(expected)


def test_text_sink_holds_every_answer(spark, folder, scratch_dir):
    lines = [r.line for r in jobs.answer_text_sink(spark, folder, out_dir=f"{scratch_dir}/text").collect()]
    assert len(lines) == 4
    fatal = jobs.fatal_crashes_by_gender(spark, folder).collect()[0].crash_count
    state = jobs.top_state_by_gender(spark, folder).collect()[0]
    assert any(line.endswith(f": {fatal}") and "KILLED" in line for line in lines)
    assert any(f"State {state.state} " in line and line.endswith(f": {state.crash_count}") for line in lines)


def test_dataset_load_counts(spark, folder):
    counts = {r.table_name: r.row_count for r in jobs.crash_dataset_load(spark, folder).collect()}
    assert counts["units"] == read_table(spark, folder, "units").distinct().count()
    assert counts["persons"] == read_table(spark, folder, "persons").count()


def test_repartitioned_and_persisted_inputs(spark, folder):
    assert read_table(spark, folder, "units", partitions=5).rdd.getNumPartitions() == 5
    units, persons = shared_inputs(load_tables(spark, folder))
    try:
        assert units.storageLevel == StorageLevel.MEMORY_AND_DISK
        assert persons.storageLevel == StorageLevel.MEMORY_AND_DISK
    finally:
        units.unpersist()
        persons.unpersist()


def test_approx_top_zips_equal_exact_for_few_zips(spark, folder):
    exact = {(r.zip, r.involvement_count, r.rank) for r in jobs.top_alcohol_zips(spark, folder).collect()}
    approx = jobs.approx_top_alcohol_zips(spark, folder).collect()
    assert {(r.zip, r.involvement_estimate, r.rank) for r in approx} == exact
