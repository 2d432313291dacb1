"""Offences that are charged together against the same driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

c = F.col

DRIVER_KEY = ("crash_id", "unit_nbr", "prsn_nbr")


def charges_filed_together(charges: DataFrame) -> DataFrame:
    """Pairs of charges that some driver has both of, with how much more often than by chance.

    A driver is a key without NULL parts and counts once for each distinct charge
    text. `lift` is the number of drivers with both charges over the number to
    expect if charges were spread independently. Every pair returns, so a driver
    with n different charges gives n * (n - 1) / 2 rows to count.
    """
    known = charges.select(*DRIVER_KEY, "charge").na.drop().distinct()
    other = known.select(*DRIVER_KEY, c("charge").alias("charge_b"))
    pairs = (
        known.withColumnRenamed("charge", "charge_a")
        .join(other, list(DRIVER_KEY))
        .where(c("charge_a") < c("charge_b"))
        .groupBy("charge_a", "charge_b")
        .agg(F.count(F.lit(1)).alias("driver_count"))
    )
    single = known.groupBy("charge").agg(F.count(F.lit(1)).alias("n"))
    drivers = known.select(*DRIVER_KEY).distinct().agg(F.count(F.lit(1)).alias("n")).scalar()
    chance = c("a_count").cast("double") * c("b_count")
    return (
        pairs.join(single.select(c("charge").alias("charge_a"), c("n").alias("a_count")), "charge_a")
        .join(single.select(c("charge").alias("charge_b"), c("n").alias("b_count")), "charge_b")
        .select(
            "charge_a", "charge_b", "driver_count", "a_count", "b_count",
            (c("driver_count").cast("double") * drivers / chance).alias("lift"),
        )
    )
