"""Reports that readers see as a whole: the answers of one run, never of two."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from crashlens.plans import report
from crashlens.sources.folders import read_if_written
from crashlens.sources.tables import CrashTables

_SCHEMA = "number BIGINT, folder STRING"


def current_report(spark: SparkSession, root: str) -> str | None:
    """The folder of the report published last under `root`; None before the first."""
    newest = read_if_written(spark, f"{root}/published", _SCHEMA).agg(F.max(F.struct("number", "folder")).alias("last")).first()["last"]
    return newest and f"{root}/{newest['folder']}"


def publish_report(tables: CrashTables, root: str, **options) -> str:
    """Write the crash report to a folder of its own under `root`, then make it the current one; returns the folder.

    The switch is one row in one new file, so a run that stops anywhere leaves the
    report before it current. Earlier reports stay, for those who are still reading them.
    One run at a time may publish under a root.
    """
    spark = tables.units.sparkSession
    folder = f"report-{uuid.uuid4().hex}"
    report.crash_report(tables, f"{root}/{folder}", **options)
    number = read_if_written(spark, f"{root}/published", _SCHEMA).count() + 1
    spark.createDataFrame([(number, folder)], _SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/published")
    return f"{root}/{folder}"
