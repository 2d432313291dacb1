"""Crashes as their latest report left them, and when they happened.

The report log (`reports`) names a crash several times: when it is first reported,
when a report is amended and when one is withdrawn. Its times are local times held
as text; only a real date and time written exactly as `YYYY-MM-DD HH:MM:SS` counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.expressions import col
from crashlens.sources.tables import column_names

c = F.col

REPORT_KINDS = ("NEW", "AMENDED", "WITHDRAWN")
_PLAIN_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def local_time(text: Column | str) -> Column:
    """A text as a time without time zone; NULL unless it is a real one in exactly the plain form."""
    return F.when(col(text).rlike(_PLAIN_TIME), col(text).try_cast("timestamp_ntz"))


def register_fault() -> Column:
    """Why a report cannot change the register; NULL for a usable one."""
    return (
        F.when(c("crash_id").isNull(), "no crash id")
        .when(~F.coalesce(c("report_kind").isin(*REPORT_KINDS), F.lit(False)), "unknown kind of report")
        .when(local_time("received_time").isNull(), "unreadable time of receipt")
    )


def latest_reports(reports: DataFrame) -> DataFrame:
    """The latest usable report of every crash, withdrawals included.

    The latest has the greatest received_time, then report_id, report_kind and
    crash_time, NULL lowest. As a maximum it is the same whatever order reports
    come in and however often, so the latest of earlier results and new reports
    together is the latest of all.
    """
    order = F.struct("received_time", "report_id", "report_kind", "crash_time")
    latest = reports.where(register_fault().isNull()).groupBy("crash_id").agg(F.max(order).alias("latest"))
    return latest.select("crash_id", "latest.*").select(*column_names("reports"))


def standing_crashes(latest: DataFrame) -> DataFrame:
    """The register: crashes whose latest report is no withdrawal, with that report's values."""
    return latest.where(c("report_kind") != "WITHDRAWN").select(
        "crash_id", "report_id", "report_kind", "crash_time", "received_time"
    )


def crash_time_profile(reports: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes, deadly crashes and crashes with alcohol by weekday (1 Monday to 7) and hour.

    Takes the crashes of the register whose crash_time is readable. All 168 hours
    of the week are listed, with 0 where no crash falls.
    """
    timed = standing_crashes(latest_reports(reports)).select("crash_id", local_time("crash_time").alias("at"))
    killed = F.coalesce(c("prsn_injry_sev_id") == "KILLED", F.lit(False))
    drunk = F.coalesce(c("prsn_alc_rslt_id") == "Positive", F.lit(False))
    marked = (
        persons.select("crash_id", killed.alias("fatal"), drunk.alias("alcohol"))
        .where(c("crash_id").isNotNull() & (c("fatal") | c("alcohol")))
        .groupBy("crash_id")
        .agg(F.max("fatal").alias("fatal"), F.max("alcohol").alias("alcohol"))
    )
    counted = (
        timed.where(c("at").isNotNull())
        .join(marked, "crash_id", "left")
        .groupBy((F.weekday("at") + 1).alias("weekday"), F.hour("at").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("crash_count"),
            F.count_if("fatal").alias("fatal_count"),
            F.count_if("alcohol").alias("alcohol_count"),
        )
    )
    slot = c("id").cast("int")
    week = reports.sparkSession.range(7 * 24).select(
        F.floor(slot / 24 + 1).cast("int").alias("weekday"), (slot % 24).alias("hour")
    )
    return week.join(counted, ["weekday", "hour"], "left").na.fill(0)
