"""Grouped counts and rankings around the standard analyses.

These break the standard answers down by the dimensions they cut on (make,
body style, state, gender, severity, restriction) so that a single answer can
be traced back to its groups. Conventions are those of
`crashlens.plans.analyses`: `units` is de-duplicated unless a function says
raw input gives the same result, texts compare exactly and NULL is a group of
its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import expressions as X
from crashlens.operators import (
    drop_null_keys,
    approx_distinct_count,
    count_by,
    count_distinct,
    count_distinct_by,
    rank_by_levels,
    top_k_with_ties,
    top_per_group,
    with_rank,
)
from crashlens.sources.tables import UNIT_KEY

c = F.col


def crash_count(units: DataFrame) -> DataFrame:
    """Distinct crashes with at least one unit; NULL crash ids count as one (raw or de-duplicated units)."""
    return count_distinct(units, ["crash_id"], "crash_count")


def make_unit_counts(units: DataFrame) -> DataFrame:
    """Unit rows per make, every make present (NULL, `NA` and `UNKNOWN` included)."""
    return count_by(units.select(c("veh_make_id").alias("make")), ["make"], "unit_count")


def top_makes_with_ties(units: DataFrame, k: int = 5) -> DataFrame:
    """The `k` makes with most unit rows, every make tied at the cut included."""
    return top_k_with_ties(make_unit_counts(units), "unit_count", k)


def body_style_unit_counts(units: DataFrame) -> DataFrame:
    """Unit rows per body style, ranked; `MOTORCYCLE` and `motorcycle` are two styles."""
    counts = count_by(units.select(c("veh_body_styl_id").alias("body_style")), ["body_style"], "unit_count")
    return rank_by_levels(counts, "unit_count")


def make_rank_within_body_style(units: DataFrame) -> DataFrame:
    """Makes ranked within each body style by unit rows; ties share a rank."""
    counts = count_by(
        units.select(c("veh_body_styl_id").alias("body_style"), c("veh_make_id").alias("make")),
        ["body_style", "make"],
        "unit_count",
    )
    return with_rank(counts, "unit_count", partition_by=["body_style"])


def top_make_per_body_style(units: DataFrame) -> DataFrame:
    """The most common make of every body style, tied makes all kept."""
    counts = count_by(
        units.select(c("veh_body_styl_id").alias("body_style"), c("veh_make_id").alias("make")),
        ["body_style", "make"],
        "unit_count",
    )
    return top_per_group(counts, ["body_style"], "unit_count")


def ethnicity_counts_by_gender(persons: DataFrame) -> DataFrame:
    """Recorded (non-NULL) ethnicities per (gender, ethnicity); a NULL-ethnicity group counts 0."""
    return persons.groupBy(c("prsn_gndr_id").alias("gender"), c("prsn_ethnicity_id").alias("ethnicity")).agg(
        F.count("prsn_ethnicity_id").alias("person_count")
    )


def crashes_by_severity_and_gender(persons: DataFrame) -> DataFrame:
    """Distinct crashes per (injury severity, gender); a crash counts once in every pair it has."""
    pairs = persons.select(
        c("prsn_injry_sev_id").alias("severity"), c("prsn_gndr_id").alias("gender"), "crash_id"
    )
    return count_distinct_by(pairs, ["severity", "gender"], ["crash_id"], "crash_count")


def killed_persons_by_body_style(units: DataFrame, persons: DataFrame, severity: str = "KILLED") -> DataFrame:
    """People killed per body style of their vehicle, and the distinct crashes they died in.

    Persons rows with the severity, copies kept, inner-joined on the unit key
    to de-duplicated units; a person matching two unit rows counts twice.
    Both sides are aggregated per unit key before the join.
    """
    person_side = (
        drop_null_keys(persons.where(c("prsn_injry_sev_id") == severity), UNIT_KEY)
        .groupBy(*UNIT_KEY)
        .agg(F.count(F.lit(1)).alias("n_persons"))
    )
    unit_side = (
        drop_null_keys(units, UNIT_KEY)
        .groupBy(*UNIT_KEY, c("veh_body_styl_id").alias("body_style"))
        .agg(F.count(F.lit(1)).alias("n_units"))
    )
    joined = unit_side.join(person_side, list(UNIT_KEY), "inner")
    per_crash = joined.groupBy("body_style", "crash_id").agg(F.sum(c("n_units") * c("n_persons")).alias("killed"))
    return per_crash.groupBy("body_style").agg(
        F.sum("killed").cast("bigint").alias("killed_count"), F.count(F.lit(1)).alias("crash_count")
    )


def alcohol_positive_share_by_state(
    persons: DataFrame, positive: str = "Positive", negative: str = "Negative"
) -> DataFrame:
    """Share of drivers testing positive for alcohol among those with a definite result, per driver licence state.

    Only the exact texts `positive` and `negative` count; states without either
    do not appear.
    """
    return positive_result_share_by_state(persons, "prsn_alc_rslt_id", positive, negative)


def unlicensed_driver_crashes(units: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Per licence state, distinct crashes with a unit whose driver is exactly `UNLICENSED`.

    Raw or de-duplicated units give the same distinct crashes.
    """
    unlicensed = (
        drop_null_keys(restrictions.where(c("drvr_lic_restric_id") == X.UNLICENSED), UNIT_KEY)
        .select(*UNIT_KEY)
        .distinct()
    )
    matched = units.select(*UNIT_KEY, c("veh_lic_state_id").alias("state")).join(
        unlicensed, list(UNIT_KEY), "left_semi"
    )
    return count_distinct_by(matched, ["state"], ["crash_id"], "crash_count")


def restriction_value_counts(restrictions: DataFrame) -> DataFrame:
    """Per restriction value: rows, and distinct unit keys (a NULL part is a value).

    One shuffle on (value, unit key) gives both: rows per pair are summed, pairs
    are counted.
    """
    per_unit = restrictions.groupBy(c("drvr_lic_restric_id").alias("restriction"), *UNIT_KEY).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_unit.groupBy("restriction").agg(
        F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("unit_count")
    )


# ---------------------------------------------------------------------------
# Approximate counts for very large tables
# ---------------------------------------------------------------------------


def approx_fatal_crash_count(persons: DataFrame, gender: str = "MALE", severity: str = "KILLED") -> DataFrame:
    """Estimated crashes in which a person of `gender` was killed, from a HyperLogLog sketch."""
    killed = persons.where((c("prsn_injry_sev_id") == severity) & (c("prsn_gndr_id") == gender))
    return killed.agg(approx_distinct_count("crash_id").alias("crash_count_estimate"))


def approx_crashes_per_state(units: DataFrame) -> DataFrame:
    """Estimated distinct crashes per licence state, one sketch per state (raw units suffice)."""
    return units.groupBy(c("veh_lic_state_id").alias("state")).agg(
        approx_distinct_count("crash_id").alias("crash_count_estimate")
    )


def crash_cube(units: DataFrame) -> DataFrame:
    """Crashes, units and casualties by licence state, body style and contributing factor, with all subtotals.

    `units` is de-duplicated. One row for each combination of values, for every
    choice of dimensions; by_state, by_body_style and by_factor tell a NULL in the
    data from a total. Units are first added up per crash and combination. In each
    grouping one of a crash's rows is marked to stand for it, so distinct crashes are a
    sum of marks, and what the eight groupings keep in memory is their groups alone.
    """
    dimensions = {"state": "veh_lic_state_id", "body_style": "veh_body_styl_id", "factor": "contrib_factr_1_id"}
    rows = units.select(*(c(v).alias(k) for k, v in dimensions.items()), "crash_id", X.unit_casualties().alias("n"))
    per_crash = rows.groupBy(*dimensions, "crash_id").agg(F.count(F.lit(1)).alias("units"), F.sum("n").alias("n"))
    # With a number of its own the exchange stays as fine as the session allows, so each task sorts little.
    per_crash = per_crash.repartition(int(units.sparkSession.conf.get("spark.sql.shuffle.partitions")), "crash_id")
    # Each order of the dimensions is sorted once and serves the choices that it starts with.
    marks, names = {frozenset(dimensions): F.lit(1)}, list(dimensions)
    for turn in range(3):
        order = names[turn:] + names[:turn]
        for size in range(3):
            kept = frozenset(order[:size])
            if kept not in marks:
                first = F.row_number().over(Window.partitionBy("crash_id", *order[:size]).orderBy(*order[size:])) == 1
                per_crash = per_crash.withColumn(f"mark_{len(marks)}", first.cast("int"))
                marks[kept] = c(f"mark_{len(marks)}")
    groups = F.array(
        *(
            F.struct(
                *(F.lit(d in kept).alias(f"by_{d}") for d in dimensions),
                *((c(d) if d in kept else F.lit(None).cast("string")).alias(d) for d in dimensions),
                mark.alias("crashes"),
            )
            for kept, mark in marks.items()
        )
    )
    spread = per_crash.select(F.explode(groups).alias("g"), "units", "n").select("g.*", "units", "n")
    return spread.groupBy(*(f"by_{d}" for d in dimensions), *dimensions).agg(
        F.sum("crashes").alias("crash_count"),
        F.sum("units").cast("bigint").alias("unit_count"),
        F.sum("n").cast("bigint").alias("casualties"),
    )


# ---------------------------------------------------------------------------
# Further breakdowns: drug tests, pile-ups, ages of the killed
# ---------------------------------------------------------------------------


def positive_result_share_by_state(
    persons: DataFrame, result_column: str, positive: str = "Positive", negative: str = "Negative"
) -> DataFrame:
    """Share of `positive` among `positive` and `negative` results of a test column, per licence state."""
    result = c(result_column)
    tested = persons.where(result.isin(positive, negative))
    counts = tested.groupBy(c("drvr_lic_state_id").alias("state")).agg(
        F.count(F.when(result == positive, F.lit(1))).alias("positive_count"),
        F.count(F.lit(1)).alias("tested_count"),
    )
    return counts.withColumn("positive_share", c("positive_count") / c("tested_count"))


def drug_positive_share_by_state(persons: DataFrame) -> DataFrame:
    """Share of drivers testing positive for drugs among definite results, per driver licence state."""
    return positive_result_share_by_state(persons, "prsn_drg_rslt_id")


def crashes_by_unit_count(units: DataFrame) -> DataFrame:
    """How many crashes involve 1, 2, 3, ... units: the pile-up distribution.

    A crash's size is its number of distinct non-NULL unit numbers (raw or
    de-duplicated units give the same); rows with a NULL crash id are left out.
    Columns: unit_count, crash_count.
    """
    sizes = (
        units.where(c("crash_id").isNotNull())
        .select("crash_id", "unit_nbr")
        .distinct()
        .groupBy("crash_id")
        .agg(F.count("unit_nbr").alias("unit_count"))
    )
    return sizes.groupBy("unit_count").agg(F.count(F.lit(1)).alias("crash_count"))


# Lower bounds of the age bands, in years; the last band is open-ended.
AGE_BAND_STARTS = (0, 16, 25, 35, 45, 55, 65)
AGE_UNKNOWN = "unknown"


def age_band(age: str = "prsn_age"):
    """Age band of an age held as text: `0-15`, ..., `65+`; `unknown` unless plain digits."""
    years = F.when(X.is_plain_whole_number(age), c(age).try_cast("int"))
    band = F.when(years.isNull(), F.lit(AGE_UNKNOWN))
    for low, high in zip(AGE_BAND_STARTS, AGE_BAND_STARTS[1:]):
        band = band.when(years < high, F.lit(f"{low}-{high - 1}"))
    return band.otherwise(F.lit(f"{AGE_BAND_STARTS[-1]}+"))


def killed_persons_by_age_band(persons: DataFrame, severity: str = "KILLED") -> DataFrame:
    """People killed per age band (copies kept), with the distinct crashes they died in."""
    killed = persons.where(c("prsn_injry_sev_id") == severity).select(age_band().alias("age_band"), "crash_id")
    per_crash = killed.groupBy("age_band", "crash_id").agg(F.count(F.lit(1)).alias("n"))
    return per_crash.groupBy("age_band").agg(
        F.sum("n").cast("bigint").alias("killed_count"), F.count(F.lit(1)).alias("crash_count")
    )
