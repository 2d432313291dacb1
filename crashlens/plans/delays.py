"""How long crashes take to be reported, and how many a day will have had once all reports are in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators import count_above
from crashlens.plans.register import local_time

c = F.col


def first_reports(reports: DataFrame) -> DataFrame:
    """Columns crash_id, happened and received for reports of new crashes that can be placed in time, late ones included."""
    timed = reports.where((c("report_kind") == "NEW") & c("crash_id").isNotNull()).select("crash_id", local_time("crash_time").alias("happened"), local_time("received_time").alias("received"))
    return timed.where(c("received") >= c("happened"))


def report_delay_ranks(reports: DataFrame) -> DataFrame:
    """Every crash by how long its first report took, the slowest first.

    delay_seconds is the shortest of the crash's reports, each with its own two times.
    Equal delays share a rank; faster_share is the share of all crashes that were
    reported faster.
    """
    seconds = F.expr("timestampdiff(SECOND, happened, received)").cast("bigint")
    delays = first_reports(reports).groupBy("crash_id").agg(F.min(seconds).alias("delay_seconds"))
    ranked = count_above(delays, "delay_seconds")
    total = delays.agg(F.count(F.lit(1))).scalar()
    faster = (total - c("above") - c("same")).cast("double") / total
    return ranked.select("crash_id", "delay_seconds", (c("above") + 1).alias("rank"), faster.alias("faster_share"))


def crash_day_forecast(reports: DataFrame, settled_days: int = 10) -> DataFrame:
    """For each day the crashes known that evening, those known `settled_days` later, and what could be expected that evening.

    The expectation scales what is known by how much the counts of all days settled by
    then had grown. A crash whose reports name two days counts in both.
    """
    day, after = F.to_date("happened"), F.datediff(F.to_date("received"), F.to_date("happened"))
    crashes = first_reports(reports).groupBy(day.alias("crash_day"), "crash_id").agg(F.min(after).alias("after")).where(c("after") <= settled_days)
    days = crashes.groupBy("crash_day").agg(F.count_if(c("after") == 0).alias("known_count"), F.count(F.lit(1)).alias("final_count"))
    # One row for each day, however many crashes there are.
    settled = Window.orderBy(F.unix_date("crash_day")).rangeBetween(Window.unboundedPreceding, -settled_days)
    known, final = F.sum("known_count").over(settled), F.sum("final_count").over(settled)
    expected = c("known_count") * final.cast("double") / F.when(known > 0, known)
    return days.select("crash_day", "known_count", expected.alias("expected_count"), "final_count")
