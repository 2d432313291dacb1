"""Which sources use other words than the rest of their language.

A language's terms count if enough documents have them. They are found as an iceberg
query by prefix refinement: first only the first few bytes of each term are counted, by
the documents that have a term which starts so. No term can be in more documents than
its start, so what is too rare is dropped, and only terms with the other starts are
looked at again, with longer ones and last with whole terms. Only the terms that are
left then are counted for each source; rare ones never leave the task that reads them.

Sources are compared by their smoothed shares of each term, in whole numbers, so that
results do not depend on the order of adding up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from crashlens.llm.words import LETTERS_LOWER, Words, mark_bits, mix, span_hashes, split_words, text_blocks, written

LEAST_DOCUMENTS = 10
#: Bytes of the starts that are counted one after another, before whole terms are.
PREFIXES = (3, 6)
_WHOLE = 1 << 40
TOP_TERMS = 10
#: Starts that are common enough are marked in a table of so many bits. Two that share a bit are both kept, so a full table saves less but loses nothing.
TABLE_BITS = 1 << 23


def _read(docs: DataFrame) -> DataFrame:
    return docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))


def _start_keys(words: Words, languages: np.ndarray, document: np.ndarray, size: int) -> np.ndarray:
    """A key for each word's first `size` bytes in its language."""
    return mix(span_hashes(words.data, words.start, np.minimum(words.end, words.start + size)) ^ languages[document])


def _common_words(block: pa.RecordBatch, tables: Sequence[tuple[int, np.ndarray]]) -> tuple[Words, np.ndarray, np.ndarray]:
    """The block's words, each one's document, and a number for each document's language; of the words only those whose start the last table has."""
    words = split_words(block.column("text"), LETTERS_LOWER)
    named = block.column("lang").dictionary_encode()
    languages = np.array([xxhash.xxh64_intdigest(x or "") for x in named.dictionary.to_pylist()] or [0], np.uint64)[named.indices.to_numpy()]
    document = words.document
    if tables:
        size, table = tables[-1]
        kept = np.flatnonzero(table[_start_keys(words, languages, document, size) & np.uint64(TABLE_BITS - 1)])
        words = Words(words.data, words.offsets, words.start[kept], words.end[kept], np.searchsorted(kept, words.first))
        document = document[kept]
    return words, document, languages


def _mark_common_starts(docs: DataFrame, size: int, tables: Sequence[tuple[int, np.ndarray]], least: int) -> np.ndarray:
    """A table with a bit set for each start of `size` bytes that `least` documents of a language have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            words, document, languages = _common_words(block, tables)
            keys = _start_keys(words, languages, document, size)
            _, once = np.unique(keys ^ mix(document.astype(np.uint64) + np.uint64(1)), return_index=True)
            found, documents = np.unique(keys[once], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(documents)], ["start", "documents"])

    common = docs.mapInArrow(count, "start long, documents long").groupBy("start").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least)
    return mark_bits(common, "start", TABLE_BITS)


def common_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS, prefixes: Sequence[int] = PREFIXES) -> DataFrame:
    """Columns lang, source, term and uses, for all terms that `least` documents of their language have; a term's sources that lack it have no row.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case. A null
    is read as an empty text.
    """
    docs, tables = _read(docs), []
    for size in (*prefixes, _WHOLE):
        tables.append((size, _mark_common_starts(docs, size, tables, least)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            words, document, _ = _common_words(block, tables)
            terms = span_hashes(words.data, words.start, words.end)
            _, once, uses = np.unique(terms ^ mix(document.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
            lang, source = (block.column(c).dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.uint64) << np.uint64(32) | source.indices.to_numpy().astype(np.uint64)
            _, first, place = np.unique(terms[once] ^ mix(~group[document[once]]), return_index=True, return_inverse=True)
            at, rows = once[first], pa.array(document[once[first]])
            text = pa.array([words.data[a:b].tobytes() for a, b in zip(words.start[at], words.end[at])], pa.binary()).cast(pa.string())
            counts = (np.bincount(place, weights, len(first)).astype(np.int64) for weights in (uses, None))
            yield pa.RecordBatch.from_arrays([block.column("lang").take(rows), block.column("source").take(rows), text, *map(pa.array, counts)], ["lang", "source", "term", "uses", "documents"])

    found = docs.mapInArrow(count, "lang string, source string, term string, uses long, documents long")
    found = found.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
    everywhere = F.sum("documents").over(Window.partitionBy("lang", "term"))
    return found.withColumn("documents", everywhere).where(F.col("documents") >= least).drop("documents")


def share(uses: Column | str, all_uses: Column | str, terms: Column | str) -> Column:
    """A term's smoothed share of all uses, in billionths and one more; null where there are no terms."""
    return F.expr(f"1 + (CAST({uses} + 2 AS DECIMAL(20, 0)) * 1000000000) DIV nullif(CAST({all_uses} + 2 * {terms} AS DECIMAL(20, 0)), 0)")


def distance(one: str, other: str) -> Column:
    """How far two shares are apart: the square of their difference divided by their sum, rounded down."""
    return F.expr(f"(({one} - {other}) * ({one} - {other})) DIV ({one} + {other})")


def audit_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Columns lang, source, part, item, value and rank for each source of each language.

    Part `pair` has each other source of the language, with the distance of the two over
    all common terms. Part `term` has the `top` terms whose share here is farthest above
    that in the whole language. Ranks go from 1 by falling value, then by item. A null
    lang or source is an empty text.
    """
    uses = written(common_terms(docs, least))
    in_language = uses.groupBy("lang", "term").agg(F.sum("uses").alias("lang_uses"))
    languages = in_language.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_uses").alias("lang_all"))
    groups = _read(docs.withColumn("text", F.lit(""))).select("lang", "source").distinct()
    own = uses.groupBy("lang", "source").agg(F.sum("uses").alias("all"), F.count("*").alias("own"))
    groups = groups.join(own, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0)
    # `none` is the share of a term that a source does not use.
    groups = written(groups.withColumn("none", share("0", "all", "terms")))
    shares = uses.join(groups, ["lang", "source"]).join(in_language, ["lang", "term"])
    shares = written(shares.select("lang", "source", "term", "none", share("uses", "all", "terms").alias("p"), share("lang_uses", "lang_all", "terms").alias("q")))
    unusual = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance("p", "q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    unusual = unusual.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    pairs = _pair_distances(shares, groups).withColumn("rank", F.row_number().over(order))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank").unionByName(unusual)


def _pair_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Columns lang, source, item and value for every two sources of a language, over all its common terms.

    Few terms are used by a source, so the distance is first taken as if no two sources
    shared a term, for which it is enough to know how many terms have which share. Then
    the terms that two do share put it right.
    """
    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"), F.col("own").alias("other_own"))
    neither = groups.join(others, "lang").where("source != item").select("lang", "source", "item", ((F.col("terms") - F.col("own") - F.col("other_own")) * F.coalesce(distance("none", "other_none"), F.lit(0))).alias("value"))
    levels = shares.groupBy("lang", "source", "p").count()
    one_way = levels.join(others, "lang").where("source != item").select("lang", "source", "item", (F.col("count") * distance("p", "other_none")).alias("value"))
    one_way = one_way.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    other_way = one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    theirs = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("other_p"), F.col("none").alias("other_none"))
    change = distance("p", "other_p") - distance("p", "other_none") - distance("none", "other_p") + distance("none", "other_none")
    shared = shares.join(theirs, ["lang", "term"]).where("source != item").select("lang", "source", "item", change.alias("value"))
    return neither.unionByName(one_way).unionByName(other_way).unionByName(shared).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
