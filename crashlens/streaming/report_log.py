"""The crash register, hourly crash counts and weekly leading states, kept current as reports arrive.

All jobs read arriving `reports` files once each, and keep their progress in the
folder that they are given, so a run that was stopped goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions import known
from crashlens.operators import distinct_rows, materialize, top_k_with_ties
from crashlens.plans.register import latest_reports, local_time, register_fault, standing_crashes
from crashlens.sources.folders import read_if_written
from crashlens.sources.tables import TABLE_SCHEMAS
from crashlens.streaming.ingest import append_rows, run_stream

c = F.col


def update_register(reports: DataFrame, store_dir: str, available_now: bool = True) -> StreamingQuery:
    """Apply each arriving delivery of reports to the register in `store_dir`.

    The store holds the latest report of every crash in two slots that take turns:
    a delivery's batch reads what the last one wrote and fills the other slot. A
    batch that was interrupted therefore finds its input whole when it is run again.
    Withdrawn crashes stay in the store, so an older report that arrives late does not
    bring them back. Unusable reports go to `<store>/unusable` with a reason.
    """
    store = store_dir.rstrip("/")

    def apply(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        fault = register_fault()
        batch.withColumn("reason", fault).where(c("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{store}/unusable/batch={number}"
        )
        if number:
            earlier = spark.read.schema(TABLE_SCHEMAS["reports"]).parquet(f"{store}/latest/slot={(number - 1) % 2}")
            batch = batch.unionByName(earlier)
        latest_reports(batch).withColumn("batch", F.lit(number).cast("long")).write.mode("overwrite").parquet(
            f"{store}/latest/slot={number % 2}"
        )

    writer = reports.writeStream.foreachBatch(apply).option("checkpointLocation", f"{store}/checkpoint")
    return run_stream(writer, available_now)


def read_register(spark: SparkSession, store_dir: str) -> DataFrame:
    """The register as the last finished delivery left it; empty before the first."""
    slots = read_if_written(spark, f"{store_dir.rstrip('/')}/latest", f"{TABLE_SCHEMAS['reports']}, batch BIGINT")
    return standing_crashes(slots.where(c("batch") == slots.agg(F.max("batch")).scalar()))


def hour_fault(lateness: str) -> Column:
    """Why a report of a new crash is not counted in its hour; NULL for one that is."""
    happened, received = local_time("crash_time"), local_time("received_time")
    return (
        F.when(c("crash_id").isNull(), "no crash id")
        .when(happened.isNull() | received.isNull(), "unreadable time")
        .when(received < happened, "received before the crash")
        .when(received > happened + F.expr(f"INTERVAL {lateness}"), "late")
    )


def count_crash_hours(
    reports: DataFrame, store_dir: str, lateness: str = "10 days", available_now: bool = True
) -> list[StreamingQuery]:
    """Keep `<store>/hours` current: distinct crashes per clock hour, from reports of new crashes.

    A report received more than `lateness` after its crash is late. Late and unusable
    ones are appended to `<store>/set_apart` with a reason and never counted. Which
    reports are late follows from their own two times, not from when they arrive, so
    hours have no watermark; the state holds one row for each crash and hour.
    """
    store = store_dir.rstrip("/")
    judged = reports.where(c("report_kind") == "NEW").withColumn("reason", hour_fault(lateness))
    hour = F.concat(F.substring("crash_time", 1, 13), F.lit(":00:00"))
    counted = (
        judged.where(c("reason").isNull())
        .select(hour.alias("hour_start"), "crash_id")
        .dropDuplicates(["hour_start", "crash_id"])
        .groupBy("hour_start")
        .agg(F.count(F.lit(1)).alias("crash_count"))
    )

    def replace(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store}/hours")

    writer = counted.writeStream.outputMode("complete").foreachBatch(replace)
    return [
        append_rows(judged.where(c("reason").isNotNull()), f"{store}/set_apart", f"{store}/checkpoints/set_apart", available_now),
        run_stream(writer.option("checkpointLocation", f"{store}/checkpoints/hours"), available_now),
    ]


def read_crash_hours(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current hourly counts: hour_start (local time as text) and crash_count; none before the first delivery."""
    return read_if_written(spark, f"{store_dir.rstrip('/')}/hours", "hour_start STRING, crash_count BIGINT")


def crash_states(units: DataFrame) -> DataFrame:
    """Each crash with each known licence state among its units."""
    return distinct_rows(units.where(c("crash_id").isNotNull() & known("veh_lic_state_id")).select("crash_id", c("veh_lic_state_id").alias("state")))


def count_weekly_states(
    reports: DataFrame, units: DataFrame, store_dir: str, k: int = 5, lateness: str = "10 days", available_now: bool = True
) -> StreamingQuery:
    """Keep `<store>/leaders` current: the `k` licence states with most crashes in each week, ties kept.

    Takes reports of new crashes received within `lateness`, whose own times say so.
    A crash counts once in a week for each state among its units, whatever the number
    of its reports; the state of the stream holds one row for each crash and week.
    `units` is complete from the start.
    """
    store = store_dir.rstrip("/")
    states = materialize(crash_states(units))
    week = F.to_date(F.date_trunc("week", local_time("crash_time")))
    crashes = reports.where((c("report_kind") == "NEW") & hour_fault(lateness).isNull()).select(week.alias("week_start"), "crash_id")
    counted = crashes.dropDuplicates(["week_start", "crash_id"]).join(states, "crash_id").groupBy("week_start", "state").agg(F.count(F.lit(1)).alias("crash_count"))

    def replace(batch: DataFrame, number: int) -> None:
        leaders = top_k_with_ties(batch, "crash_count", k, ["week_start"])
        # Only the leaders meet in one task, not the work of finding them.
        leaders.withColumn("batch", F.lit(number).cast("bigint")).repartition(1).write.mode("overwrite").parquet(f"{store}/leaders/slot={number % 2}")

    writer = counted.writeStream.outputMode("complete").foreachBatch(replace)
    return run_stream(writer.option("checkpointLocation", f"{store}/checkpoint"), available_now)


def read_weekly_states(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current leaders: week_start (a Monday), state, crash_count and rank; none before the first delivery."""
    leaders = read_if_written(spark, f"{store_dir.rstrip('/')}/leaders", "week_start DATE, state STRING, crash_count BIGINT, rank BIGINT, batch BIGINT")
    return leaders.where(c("batch") == leaders.agg(F.max("batch")).scalar()).select("week_start", "state", "crash_count", "rank")
