"""The eight standard answers, kept current while records and withdrawals arrive.

All six tables arrive as files in one folder and are taken by a single stream, so its
checkpoint says for all of them together what has been counted. A delivery's rows go
into the store, which is laid out by ranges of crash ids. Only the crashes that the
delivery names are counted again, from the ranges they lie in: what they added before
is subtracted from the totals, what they add now is added.

A step that was interrupted is done again from the start, and reads only what earlier
steps have finished. Answers are published as one file, all eight at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import materialize
from crashlens.plans.totals import ANSWERS, TOTALS, add_totals, answers_of, crash_totals, negative, standing_tables
from crashlens.sources.folders import read_if_written
from crashlens.sources.tables import TABLE_NAMES, TABLE_SCHEMAS, CrashTables, column_names
from crashlens.streaming.ingest import read_arriving, run_stream

c = F.col

#: Crash ids in each range of the store.
CRASH_RANGE = 1 << 20
_TABLES = (*TABLE_NAMES, "reports")
_COLUMNS = dict(column.strip().split(" ") for schema in TABLE_SCHEMAS.values() for column in schema.split(","))
_ROWS = ", ".join(f"{name} {kind}" for name, kind in {**_COLUMNS, "delivery": "BIGINT", "table_name": "STRING", "crash_range": "BIGINT"}.items())


def read_all_arriving(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of the rows of all six tables arriving in a folder, with their table's name and the columns of all."""
    streams = [read_arriving(spark, landing_dir, table, max_files_per_trigger=max_files_per_trigger).withColumn("table_name", F.lit(table)) for table in _TABLES]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), streams)


def _totals(rows: DataFrame) -> DataFrame:
    """The totals of the standing crashes among stored rows."""
    tables = {table: rows.where(c("table_name") == table).select(*column_names(table)) for table in _TABLES}
    reports = tables.pop("reports")
    return crash_totals(standing_tables(CrashTables(**tables), reports))


def update_answers(arriving: DataFrame, store_dir: str, available_now: bool = True):
    """Bring the answers in `store_dir` up to date with each delivery of `read_all_arriving`.

    After each delivery they equal the report over everything delivered so far without
    the withdrawn crashes, in whatever order it came. A withdrawn crash whose later
    report arrives counts again. Rows without a crash id belong to no report and stay.
    """
    store = store_dir.rstrip("/")

    def apply(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        crash_range = F.coalesce(F.floor(c("crash_id") / CRASH_RANGE), F.lit(-1)).cast("bigint")
        batch.withColumn("crash_range", crash_range).write.mode("overwrite").partitionBy("table_name", "crash_range").parquet(f"{store}/rows/delivery={number}")
        rows = spark.read.schema(_ROWS).option("basePath", f"{store}/rows").parquet(f"{store}/rows").where(c("delivery") <= number)
        if number:
            new = rows.where(c("delivery") == number)
            ranges = [r.crash_range for r in new.select("crash_range").distinct().collect()]
            changed = new.select(c("crash_id").alias("changed_id")).distinct()
            touched = rows.where(c("crash_range").isin(ranges)).join(changed, c("crash_id").eqNullSafe(c("changed_id")), "left_semi")
            touched = materialize(touched)
            earlier = spark.read.schema(TOTALS).parquet(f"{store}/totals/slot={(number - 1) % 2}")
            totals = add_totals(earlier, negative(_totals(touched.where(c("delivery") < number))), _totals(touched))
        else:
            totals = add_totals(_totals(rows))
        # Two slots take turns, so the totals that a step starts from stay until it is done.
        totals.write.mode("overwrite").parquet(f"{store}/totals/slot={number % 2}")
        totals = spark.read.schema(TOTALS).parquet(f"{store}/totals/slot={number % 2}")
        answers_of(totals).coalesce(1).write.mode("overwrite").parquet(f"{store}/answers/delivery={number}")

    writer = arriving.writeStream.foreachBatch(apply).option("checkpointLocation", f"{store}/checkpoint")
    return run_stream(writer, available_now)


def read_current_answers(spark: SparkSession, store_dir: str) -> DataFrame:
    """The answers after the last delivery (ANSWERS); none before the first.

    Each delivery's answers are a file of their own, which appears when it is
    complete, so a reader always gets all eight of the same delivery.
    """
    answers = read_if_written(spark, f"{store_dir.rstrip('/')}/answers", f"{ANSWERS}, delivery BIGINT")
    last = answers.agg(F.max("delivery")).first()[0]
    return answers.where(c("delivery") == F.lit(last)).drop("delivery")
