from __future__ import annotations

import pytest

from crashlens.plans import report
from crashlens.plans.published import current_report, publish_report
from crashlens.sources import load_tables
from tests.conftest import as_bag, data_root


def test_a_stopped_run_leaves_the_report_before_it(spark, scratch_dir, monkeypatch):
    tables = load_tables(spark, str(data_root() / "sf0.001"))
    assert current_report(spark, scratch_dir) is None
    first = publish_report(tables, scratch_dir)
    answers = as_bag(report.read_answers(spark, first).collect())
    assert current_report(spark, scratch_dir) == first and answers

    write = report.crash_report

    def stopped(*args, **options):
        write(*args, **options)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(report, "crash_report", stopped)
        publish_report(tables, scratch_dir)
    assert current_report(spark, scratch_dir) == first
    second = publish_report(tables, scratch_dir)
    assert current_report(spark, scratch_dir) == second != first
    assert as_bag(report.read_answers(spark, first).collect()) == answers
