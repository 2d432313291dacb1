"""The crash register and hourly counts: deliveries in any order and split, repeats, restarts and odd times."""

from __future__ import annotations

from pathlib import Path

import pytest

from crashlens.plans.register import local_time
from crashlens.sources.tables import TABLE_SCHEMAS

# Made-up reports: (report_id, crash_id, report_kind, crash_time, received_time).
REPORTS = [
    (1, 10, "NEW", "2018-01-01 10:00:00", "2018-01-02 00:00:00"),
    (2, 10, "AMENDED", "NA", "2018-01-03 00:00:00"),
    (3, 11, "NEW", "2018-01-01 10:59:59", "2018-01-11 10:59:59"),
    (4, 11, "WITHDRAWN", "2018-01-01 10:59:59", "2018-01-12 00:00:00"),
    (5, 12, "WITHDRAWN", None, "2018-01-01 00:00:00"),
    (6, 12, "NEW", "2018-01-01 11:00:00", "2018-01-11 11:00:01"),
    (7, 13, "Amended", "2018-01-01 10:00:00", "2018-01-02 00:00:00"),
    (8, None, "NEW", "2018-01-01 10:00:00", "2018-01-02 00:00:00"),
    (9, 14, "NEW", "2018-02-30 10:00:00", "2018-03-02 00:00:00"),
    (10, 15, "NEW", "2018-01-05 10:00:00", "2018-01-04 00:00:00"),
    (11, 16, "NEW", "2018-01-01 10:00:00", "2018-1-2 00:00:00"),
    (12, 17, "NEW", "2018-01-01 10:00:00", "2018-01-02 00:00:00"),
    (13, 17, "AMENDED", "2018-01-01 12:00:00", "2018-01-02 00:00:00"),
]
REGISTER = [(r[1], r[0], *r[2:]) for r in REPORTS if r[0] in (2, 6, 9, 10, 13)]


def _land(spark, folder: Path, name: str, rows):
    spark.createDataFrame(rows, TABLE_SCHEMAS["reports"]).coalesce(1).write.parquet(str(folder / name))


def test_only_plain_real_times_are_read(spark):
    texts = ["2018-02-28 23:59:59", "2018-02-29 00:00:00", "2018-02-28T10:00:00", " 2018-02-28 10:00:00", "2018-02-28 24:00:00", "2018-02-28 10:00:00\n", "NA", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.t for r in df.where(local_time("t").isNotNull()).collect()] == texts[:1]
