"""The standard answers as totals that can be added and subtracted.

A crash belongs to no other crash's counts, so what the eight analyses count can be
split into totals of groups (makes, states, ZIPs, ...) to which each crash adds its
own part. When records of some crashes arrive late, change a crash's standing or take
it out of an answer, only these crashes are counted again: their old totals are
subtracted and their new ones added, and the answers follow from the sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import expressions as X
from crashlens.operators import anti_join_null_safe, count_distinct_by, first_by, rank_between, top_k_with_ties
from crashlens.plans import analyses as A
from crashlens.plans.register import latest_reports
from crashlens.plans.rows import distinct_units
from crashlens.sources.folders import fresh_folder
from crashlens.sources.tables import UNIT_KEY, CrashTables

c = F.col

#: `looks` is for cars of speeding drivers only: the colours and states that a car is recorded with, which decide whether it counts.
TOTALS = "part STRING, name STRING, detail STRING, looks ARRAY<STRUCT<color: STRING, state: STRING>>, value BIGINT, known BIGINT, entries BIGINT"
ANSWERS = "analysis STRING, body_style STRING, item STRING, value BIGINT, rank BIGINT"
_GROUP = ("part", "name", "detail", "looks")
#: What the counts of de-duplicated units read.
_COUNTED = (*UNIT_KEY, "veh_body_styl_id", "veh_make_id", "tot_injry_cnt", "death_cnt")


def standing_tables(tables: CrashTables, reports: DataFrame) -> CrashTables:
    """The tables without the rows of withdrawn crashes: those whose latest usable report is a withdrawal."""
    withdrawn = latest_reports(reports).where(c("report_kind") == "WITHDRAWN").select("crash_id")
    return CrashTables(**{name: anti_join_null_safe(df, withdrawn, ["crash_id"]) for name, df in tables.items()})


def crash_totals(tables: CrashTables) -> DataFrame:
    """What the crashes of `tables` add to the answers (TOTALS).

    The totals of two sets of crashes that have none in common add up to those of
    both. `entries` is 0 only for a group that nothing belongs to any more; `known`
    counts the numbers that a sum of casualties is made of, as a sum of none is NULL.
    """
    persons, spark = tables.persons, tables.units.sparkSession
    # Written once: the counts below filter units differently, and Spark would deal out and compare the whole rows anew for each filter.
    units, folder = distinct_units(tables.units).select(*_COUNTED), fresh_folder(spark, "units")
    units.write.parquet(folder)
    units = spark.read.schema(units.schema).parquet(folder)

    def part(name: str, rows: DataFrame, value: str, item: str | None = None, detail: str | None = None, looks: str | None = None, known: Column | None = None, entries: Column | None = None) -> DataFrame:
        texts = (c(k).cast("string") if k else F.lit(None).cast("string") for k in (item, detail))
        kind = "array<struct<color:string,state:string>>"
        return rows.select(
            F.lit(name).alias("part"),
            *(t.alias(k) for t, k in zip(texts, ("name", "detail"))),
            (c(looks) if looks else F.lit(None)).cast(kind).alias("looks"),
            F.coalesce(c(value), F.lit(0)).cast("bigint").alias("value"),
            (F.lit(0) if known is None else known).cast("bigint").alias("known"),
            (c(value) if entries is None else entries).cast("bigint").alias("entries"),
        )

    makes = units.where(X.known("veh_make_id")).select(c("veh_make_id").alias("make"), X.unit_casualties().alias("casualties"))
    makes = makes.groupBy("make").agg(F.sum("casualties").alias("total"), F.count("casualties").alias("known"), F.count(F.lit(1)).alias("entries"))
    ethnicities = A.ethnicity_counts_by_body_style(units, persons).where("person_count > 0")
    looks = F.struct(c("veh_color_id").alias("color"), c("veh_lic_state_id").alias("state"))
    cars = tables.units.where(X.is_car()).select(*UNIT_KEY, c("veh_make_id").alias("make"), looks.alias("look")).distinct()
    cars = cars.join(A.licensed_speeding_units(tables.restrictions, tables.charges), list(UNIT_KEY), "left_semi")
    cars = cars.groupBy(*UNIT_KEY, "make").agg(F.sort_array(F.collect_set("look")).alias("looks"))

    def units_of(column: str) -> DataFrame:
        return count_distinct_by(tables.units.where(X.known(column)), [column], list(UNIT_KEY), "unit_count")

    parts = [
        part("killed", A.fatal_crashes_by_gender(persons), "crash_count"),
        part("style", units.groupBy("veh_body_styl_id").count(), "count", "veh_body_styl_id"),
        part("female", A.crashes_by_state_for_gender(tables.units, persons), "crash_count", "state"),
        part("casualties", makes, "total", "make", known=c("known"), entries=c("entries")),
        part("ethnicity", ethnicities, "person_count", "ethnicity", "body_style"),
        part("zip", A.alcohol_positive_zip_counts(units, persons), "involvement_count", "zip"),
        part("insured", A.insured_damage_no_property(tables.units, tables.damages), "crash_count"),
        part("color", units_of("veh_color_id"), "unit_count", "veh_color_id"),
        part("state", units_of("veh_lic_state_id"), "unit_count", "veh_lic_state_id"),
        part("speeding", cars.groupBy("make", "looks").count(), "count", "make", looks="looks"),
    ]
    return reduce(DataFrame.unionByName, parts)


def add_totals(*totals: DataFrame) -> DataFrame:
    """The sums of several totals, without groups that nothing belongs to any more."""
    sums = reduce(DataFrame.unionByName, totals).groupBy(*_GROUP).agg(*(F.sum(k).alias(k) for k in ("value", "known", "entries")))
    return sums.where("entries != 0")


def negative(totals: DataFrame) -> DataFrame:
    """Totals that take away what `totals` adds."""
    return totals.select(*_GROUP, *((-c(k)).alias(k) for k in ("value", "known", "entries")))


def answers_of(totals: DataFrame) -> DataFrame:
    """The eight standard answers (ANSWERS), with default parameters, one row per result row."""
    of = lambda name: totals.where(c("part") == name)

    def answer(name: str, rows: DataFrame, value: Column, item: str | None = None, body_style: str | None = None) -> DataFrame:
        texts = (c(k) if k else F.lit(None).cast("string") for k in (body_style, item))
        rank = c("rank") if "rank" in rows.columns else F.lit(None).cast("bigint")
        return rows.select(F.lit(name).alias("analysis"), *(t.alias(k) for t, k in zip(texts, ("body_style", "item"))), value.cast("bigint").alias("value"), rank.alias("rank"))

    count = lambda rows: rows.agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
    makes = of("casualties").select("name", F.when(c("known") > 0, c("value")).alias("casualties"))
    # A body style without any recorded ethnicity is listed with none.
    styles = of("style").select(c("name").alias("detail"), F.lit(None).cast("string").alias("name"), F.lit(0).cast("bigint").alias("value"))
    ethnicities = top_k_with_ties(of("ethnicity").select("detail", "name", "value").unionByName(styles), "value", 1, ["detail"])
    looks = of("speeding").select("name", "looks", "value", F.explode("looks").alias("look")).select("*", "look.color", "look.state")
    for column, k in (("color", 10), ("state", 25)):
        looks = looks.join(top_k_with_ties(of(column), "value", k).select(c("name").alias(column)), column, "left_semi")
    speeding = looks.dropDuplicates(["name", "looks"]).groupBy("name").agg(F.sum("value").alias("value"))
    answers = [
        answer("fatal_crashes_by_gender", count(of("killed")), c("value")),
        answer("units_by_body_style", count(of("style").where(c("name") == "MOTORCYCLE")), c("value")),
        answer("top_state_by_gender", first_by(of("female"), "value", c("name").asc_nulls_last()), c("value"), "name"),
        answer("makes_by_casualties", rank_between(makes, "casualties", 5, 15), c("casualties"), "name"),
        answer("top_ethnicity_by_body_style", ethnicities, c("value"), "name", "detail"),
        answer("top_alcohol_zips", top_k_with_ties(of("zip"), "value", 5), c("value"), "name"),
        answer("insured_damage_no_property", count(of("insured")), c("value")),
        answer("top_speeding_makes", top_k_with_ties(speeding, "value", 5), c("value"), "name"),
    ]
    return reduce(DataFrame.unionByName, answers)
