"""The audit of sources against a plain count of all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from crashlens.llm.source_terms import audit_sources, common_terms


def plain_audit(rows: list[tuple], least: int, top: int) -> set[tuple]:
    """The same result by one dictionary for each language."""
    uses, documents, found = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang or "", source or ""].update(terms)
        documents[lang or ""].update({*terms})
    for (lang, source), own in uses.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(counts: Counter) -> dict[str, int]:
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 2) // total for t in kept}

        far = lambda p, q: (p - q) ** 2 // (p + q)
        mine, whole = shares(own), shares(sum((c for (l, _), c in uses.items() if l == lang), Counter()))
        pairs = []
        for (other_lang, other), counts in uses.items():
            if other_lang == lang and other != source:
                its = shares(counts)
                pairs.append((-sum(far(mine[t], its[t]) for t in kept), other.encode()))
        unusual = [(-far(mine[t], whole[t]), t.encode()) for t in kept if own[t] and mine[t] > whole[t]]
        for part, listed in (("pair", sorted(pairs)), ("term", sorted(unusual)[:top])):
            found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(listed, 1)}
    return found


def made_up(count: int) -> list[tuple]:
    """Made-up documents: common and rare terms, long ones that start alike, nulls and empty texts."""
    pick = random.Random(count)
    words = [a + b for a in ("ka", "kalo", "kalomi", "Été", "x") for b in ("", "n", "ne", "ner", "st", "stü", "\U0001f600")]
    rows = [(" ".join(pick.choices(words, range(1, len(words) + 1), k=pick.randrange(12))) + pick.choice([" 12a_b", "", ",KA"]), pick.choice(["en", "de", None, "de"]), pick.choice(["a", "b", None, "ü", "z"])) for _ in range(count)]
    return rows + [(None, "en", "quiet"), ("", "xx", "a"), ("one", "xx", "b"), ("kalomi " * 3000, "en", "a"), (None, None, None)]


def test_audit_matches_a_plain_count(spark):
    for count, least in ((300, 10), (40, 4), (0, 2)):
        rows = made_up(count)
        docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int").repartition(5)
        found = audit_sources(docs, least, 6).collect()
        assert len(found) == len({*found}) and {tuple(r) for r in found} == plain_audit(rows, least, 6)
    assert audit_sources(docs.limit(0)).collect() == []


def test_any_refinement_gives_the_same_terms(spark):
    docs = spark.createDataFrame(made_up(200), "text string, lang string, source string")
    found = [{tuple(r) for r in common_terms(docs, 8, sizes).collect()} for sizes in ((), (1,), (1, 2, 3, 4, 5), (3, 6))]
    assert found[0] and all(f == found[0] for f in found)
    assert common_terms(docs, 8).where(F.length("term") == 0).isEmpty()
