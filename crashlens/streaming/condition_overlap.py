"""How far kinds of crashes overlap, from summaries of fixed size.

A theta sketch keeps the smallest hashes of a set, from which the sizes of unions,
intersections and differences of several sets can be told. Sketches of one set can be
merged, and what is added twice changes nothing. So each delivery is summarised by
itself and merged into what is there; no earlier record is read again.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions import expressions as X
from crashlens.sources.folders import read_if_written
from crashlens.streaming.ingest import read_arriving, run_stream

c = F.col

CONDITIONS = ("alcohol", "damage", "killed", "speeding")
#: The power of two of hashes that a sketch keeps: 65,536, for a standard error of 0.4 % of the union; smaller sets are exact.
SKETCH_SIZE = 16
_SUMMARY = "condition STRING, sketch BINARY, batch BIGINT"


def read_conditions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A stream of (condition, crash_id) from arriving persons, damages and charges."""
    persons, damages, charges = (read_arriving(spark, landing_dir, table) for table in ("persons", "damages", "charges"))
    found = {
        "alcohol": persons.where(c("prsn_alc_rslt_id") == "Positive"),
        "damage": damages,
        "killed": persons.where(c("prsn_injry_sev_id") == "KILLED"),
        "speeding": charges.where(X.names_speeding()),
    }
    return reduce(DataFrame.unionByName, (rows.where("crash_id IS NOT NULL").select(F.lit(name).alias("condition"), "crash_id") for name, rows in found.items()))


def update_summaries(conditions: DataFrame, store_dir: str, available_now: bool = True) -> StreamingQuery:
    """Merge each delivery of (condition, crash_id) into the stored sketch of each condition.

    Two slots take turns, so an interrupted step finds the earlier sketches whole.
    """
    store = store_dir.rstrip("/")

    def merge(batch: DataFrame, number: int) -> None:
        new = batch.groupBy("condition").agg(F.theta_sketch_agg("crash_id", SKETCH_SIZE).alias("sketch"))
        if number:
            earlier = batch.sparkSession.read.schema(_SUMMARY).parquet(f"{store}/summaries/slot={(number - 1) % 2}")
            new = new.unionByName(earlier.drop("batch")).groupBy("condition").agg(F.theta_union_agg("sketch", SKETCH_SIZE).alias("sketch"))
        new.withColumn("batch", F.lit(number).cast("bigint")).coalesce(1).write.mode("overwrite").parquet(f"{store}/summaries/slot={number % 2}")

    return run_stream(conditions.writeStream.foreachBatch(merge).option("checkpointLocation", f"{store}/checkpoint"), available_now)


def read_overlap(spark: SparkSession, store_dir: str) -> DataFrame:
    """For each two conditions the estimated crashes with both and with only one of them; always six rows."""
    summaries = read_if_written(spark, f"{store_dir.rstrip('/')}/summaries", _SUMMARY)
    latest = summaries.where(c("batch") == summaries.agg(F.max("batch")).scalar())
    # One row with the sketch of each condition, so that the pairs need no join.
    sketches = latest.agg(*(F.max(F.when(c("condition") == name, c("sketch"))).alias(name) for name in CONDITIONS))
    pair = lambda one, other: F.struct(F.lit(one).alias("condition_a"), F.lit(other).alias("condition_b"), c(one).alias("sketch_a"), c(other).alias("sketch_b"))
    pairs = sketches.select(F.inline(F.array(*(pair(*names) for names in combinations(CONDITIONS, 2)))))
    a, b = c("sketch_a"), c("sketch_b")
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")
    only = lambda own, other: size(F.when(other.isNull(), own).otherwise(F.theta_difference(own, other)))
    return pairs.select(
        "condition_a", "condition_b", size(F.theta_intersection(a, b)).alias("both_estimate"), only(a, b).alias("only_a_estimate"), only(b, a).alias("only_b_estimate")
    )
