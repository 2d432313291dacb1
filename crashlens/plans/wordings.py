"""Charge texts that name the same offence in other spellings or with notes appended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.sources.folders import checkpoint_root

c = F.col

#: What follows so many different offences is a note and not part of one.
NOTE_OFFENCES = 3


def _tidy(text: Column) -> Column:
    """Upper case, with single blanks in place of all that is neither letter, digit nor percent sign."""
    return F.trim(F.regexp_replace(F.upper(text), r"[^\p{L}\p{N}%]+", " "))


def without_notes(charges: DataFrame, note_offences: int = NOTE_OFFENCES) -> DataFrame:
    """Each distinct charge text with its number of rows and its wording, which is the text without appended notes.

    A text is an offence, then perhaps remarks after " - " or ";". Which remarks are
    notes is read off the texts: they follow `note_offences` different offences or more,
    while the construction zone of "SPEEDING - CONSTRUCTION ZONE" follows only one.
    """
    texts = charges.where("charge IS NOT NULL").groupBy("charge").agg(F.count(F.lit(1)).alias("charge_count"))
    parts = F.split("charge", r"\s+-\s+|;")
    texts = texts.withColumns({"offence": _tidy(parts[0]), "remarks": F.slice(parts, 2, F.size(parts))})
    remarks = texts.select("charge", "offence", F.posexplode("remarks").alias("at", "remark")).withColumn("remark", _tidy(c("remark"))).where("remark != ''")
    notes = remarks.select("remark", "offence").distinct().groupBy("remark").count().where(c("count") >= note_offences).select("remark")
    kept = remarks.join(notes, "remark", "left_anti").groupBy("charge").agg(F.array_sort(F.collect_list(F.struct("at", "remark")))["remark"].alias("kept"))
    wording = F.concat_ws(" ", "offence", "kept")
    return texts.join(kept, "charge", "left").select("charge", "charge_count", wording.alias("wording"))


def similar_wordings(wordings: DataFrame, similarity: float) -> DataFrame:
    """Pairs (wording, other) of distinct wordings whose words share enough runs of three characters (Jaccard similarity).

    Only pairs with one of their rarest runs in common are compared: of n runs, two
    similar wordings must share one of the rarest n - ceil(similarity * n) + 1 of each. Word order does not matter.
    """
    padded = F.transform(F.split("wording", " "), lambda w: F.concat(F.lit(" "), w, F.lit(" ")))
    runs = F.flatten(F.transform(padded, lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.length(w) - 2, F.lit(1))), lambda i: w.substr(i, F.lit(3)))))
    grams = wordings.select("wording", F.explode(F.array_distinct(runs)).alias("gram"))
    common = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    ranked = grams.join(common, "gram").groupBy("wording").agg(F.array_sort(F.collect_list(F.struct("n", "gram")))["gram"].alias("grams"))
    # The small number keeps a product such as 0.7 * 10 from being rounded up.
    needed = F.ceil(F.size("grams") * F.lit(similarity) - 1e-9).cast("int")
    keyed = ranked.withColumn("gram", F.explode(F.slice("grams", F.lit(1), F.size("grams") - needed + 1)))
    other = keyed.select("gram", c("wording").alias("other"), c("grams").alias("other_grams"))
    shared = F.size(F.array_intersect("grams", "other_grams"))
    alike = shared / (F.size("grams") + F.size("other_grams") - shared)
    lengths = F.least(F.size("grams"), F.size("other_grams")) >= F.greatest(F.size("grams"), F.size("other_grams")) * similarity - 1e-9
    found = keyed.join(other, "gram").where((c("wording") != c("other")) & lengths & (alike >= similarity - 1e-9))
    return found.select("wording", "other").distinct()


def charge_wording_groups(charges: DataFrame, similarity: float = 0.7) -> DataFrame:
    """Each distinct charge text with its number of rows and the offence that it names.

    Texts are compared without notes, case and punctuation. A wording goes with the most
    common one that is similar to it, if that is more common than itself, and with what that
    one goes with in turn; `offence` is the wording at the end of this chain. NULL charges are left out.
    """
    checkpoint_root(charges.sparkSession)
    texts = without_notes(charges).checkpoint()
    counts = texts.groupBy("wording").agg(F.sum("charge_count").alias("n"))
    rank = lambda n, wording: F.struct(c(n).alias("n"), c(wording).alias("wording"))
    pairs = similar_wordings(counts, similarity).join(counts, "wording").join(counts.select(c("wording").alias("other"), c("n").alias("other_n")), "other")
    leader = pairs.where(rank("other_n", "other") > rank("n", "wording")).groupBy("wording").agg(F.max(rank("other_n", "other"))["wording"].alias("offence"))
    chains = leader.checkpoint()
    # Every step doubles how far a wording looks ahead.
    while True:
        ahead = chains.select(c("wording").alias("offence"), c("offence").alias("next"))
        if chains.join(ahead, "offence", "left_semi").isEmpty():
            break
        chains = chains.join(ahead, "offence", "left").select("wording", F.coalesce("next", "offence").alias("offence")).checkpoint()
    return texts.join(chains, "wording", "left").select("charge", F.coalesce("offence", "wording").alias("offence"), "charge_count")
