"""URL filter: rules first, then trust and distrust spread over the link graph of hosts.

Where no rule fits a url, its host is judged by its neighbourhood. Trust starts at
hosts that rules allow and follows links; distrust starts at hosts that rules block
and follows links backwards, because who links to bad hosts is suspect. Both are
personalised PageRank. A host is blocked when more distrust than trust reaches it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from crashlens.llm.words import stored

#: (host, start of the path, verdict): a rule fits its host, all subdomains of it, and paths that start so.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: A host passes nothing on that is less than this share of what it has passed on before.
SETTLED = 1e-3
STEPS = 8
#: The share of a host's score that moves on over its links in each round; the rest comes from its own seed.
DAMPING = 0.85


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it was."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or the end, in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = [(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in ordered]
    return reduce(lambda chosen, rule: chosen.when(*rule), fits[1:], F.when(*fits[0]))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts (from_host, to_host, links): those in the pages' HTML, and one each way between a host and its parent domain."""
    linked = pages.select(F.col("host").alias("from_host"), F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""), 1)).alias("to_host"))
    linked = linked.select("from_host", lower_ascii(F.col("to_host")).alias("to_host")).groupBy("from_host", "to_host").agg(F.count("*").alias("links"))
    hosts = pages.select("host").distinct()
    # a.b.example.org belongs to b.example.org, and that to example.org; a top-level domain links nobody.
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    steps = hosts.where(F.size(parts) > 2).select(F.explode(F.arrays_zip(F.slice(domains, 1, F.size(domains) - 1).alias("child"), F.slice(domains, 2, F.size(domains)).alias("parent"))).alias("s")).select("s.*").distinct()
    family = steps.select(F.explode(F.array(F.struct(F.col("child").alias("from_host"), F.col("parent").alias("to_host")), F.struct(F.col("parent").alias("from_host"), F.col("child").alias("to_host")))).alias("l")).select("l.*", F.lit(1).cast("long").alias("links"))
    return linked.unionByName(family).where("from_host != '' AND to_host != '' AND from_host != to_host").groupBy("from_host", "to_host").agg(F.sum("links").alias("links"))


def spread(links: DataFrame, seeds: DataFrame, settled: float = SETTLED, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank of trust along the links and of distrust against them.

    seeds: host, kind (`trust` or `distrust`) and weight. Returns host, kind and score
    for all hosts that a seed reaches. Scores are in the seeds' weights, not shares of
    their sum, so hosts that no way leads from or to have no bearing on each other.

    Each host keeps what it has yet to pass on. It does so once that is more than
    `settled` of what it has passed on before, so scores are within some
    `settled / (1 - damping)` of their end, however small they are and whatever the
    rest of the graph does. STEPS such steps are taken before the scores are written to
    the checkpoint folder, where a lost executor's work is taken up again.
    """
    ways = links.select(F.lit("trust").alias("kind"), F.col("from_host").alias("host"), F.col("to_host").alias("next"), "links")
    ways = ways.unionByName(links.select(F.lit("distrust").alias("kind"), F.col("to_host").alias("host"), F.col("from_host").alias("next"), "links"))
    out = ways.groupBy("kind", "host").agg(F.sum("links").alias("all"))
    ways = ways.join(out, ["kind", "host"]).select("kind", "host", "next", (F.col("links") / F.col("all") * damping).alias("share"))
    # One way more from each host to itself, without a share, carries over what it has.
    hosts = ways.select("kind", "host").unionByName(ways.select("kind", F.col("next").alias("host"))).unionByName(seeds.select("kind", "host")).distinct()
    ways = stored(ways.unionByName(hosts.select("kind", "host", F.col("host").alias("next"), F.lit(None).cast("double").alias("share"))))
    scores = stored(seeds.groupBy("kind", "host").agg(F.lit(0.0).alias("score"), (F.sum("weight") * (1 - damping)).alias("waiting")))
    moves, stays = F.col("waiting") > F.col("score") * settled, F.col("share").isNull()
    score = F.when(stays, F.col("score") + F.when(moves, F.col("waiting")).otherwise(0.0)).otherwise(0.0)
    waiting = F.when(stays, F.when(moves, 0.0).otherwise(F.col("waiting"))).otherwise(F.when(moves, F.col("waiting") * F.col("share")).otherwise(0.0))
    while not scores.where(moves).isEmpty():
        for _ in range(STEPS):
            passed = scores.join(ways, ["kind", "host"]).select("kind", F.col("next").alias("host"), score.alias("score"), waiting.alias("waiting"))
            scores = passed.where("score > 0 OR waiting > 0").groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("waiting").alias("waiting"))
        scores = stored(scores)
    return scores.select("host", "kind", (F.col("score") + F.col("waiting")).alias("score"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every row of pages.

    A url without a rule is blocked if more distrust than trust reaches its host, both
    in pages that rules block or allow. A host that neither reaches, and a null url or
    one without a host, is allowed.
    """
    own = pages.select("page_id", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = own.withColumn("chosen", fitting_rule(F.col("host"), F.col("path"), rules))
    seeds = judged.where("chosen IS NOT NULL AND host != ''").groupBy("host", F.when(F.col("chosen.verdict") == "allow", "trust").otherwise("distrust").alias("kind")).agg(F.count("*").alias("weight"))
    scores = spread(host_links(own), seeds)
    distrust = F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(0.0))
    trust = F.sum(F.when(F.col("kind") == "trust", F.col("score")).otherwise(0.0))
    bad = stored(scores.groupBy("host").agg(trust.alias("trust"), distrust.alias("distrust")).where("distrust > trust"))
    found = judged.drop("html").join(bad.select("host", F.lit("block").alias("found")), "host", "left")
    return found.select("page_id", "host", "path", "chosen.rule", F.coalesce("chosen.verdict", "found", F.lit("allow")).alias("verdict"))
