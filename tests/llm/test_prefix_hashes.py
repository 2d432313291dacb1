"""Prefix hashes and document fingerprints against plain comparisons of texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from crashlens.llm.prefix_hashes import PrefixHashes, compare_with_next, fingerprints, likeness

#: Made-up texts: none, empty, short, repeated, with characters of all lengths, one that says the same all along, and long ones.
ODD = [None, "", "a", "abcd", "abcd", "é\U0001f600\n ü", "word " * 900, "".join(random.Random(1).choices("abcdefgh ", k=30_000)), "".join(random.Random(2).choices("abcdefgh ", k=700))]


def test_spans_and_extensions_match_plain_comparison():
    pick = random.Random(3)
    symbols = np.array(pick.choices([0, 1, 0x10FFFF], [6, 3, 1], k=400))
    symbols[250:330] = symbols[20:100]
    hashes, plain = PrefixHashes(symbols), symbols.tolist()
    pairs = [(pick.randrange(401), pick.randrange(401)) for _ in range(3000)] + [(20, 250), (7, 7), (400, 0)]
    found = hashes.common_extensions(*np.array(pairs).T)
    for (a, b), length in zip(pairs, found.tolist()):
        expected = next((i for i, (x, y) in enumerate(zip(plain[a:], plain[b:])) if x != y), 400 - max(a, b))
        assert length == expected
    spans = {}
    for a in range(0, 400, 3):
        for size in range(6):
            span = hashes.spans(np.array([a]), np.array([min(400, a + size)]))[0]
            assert spans.setdefault(tuple(plain[a : a + size]), span) == span
    assert len({*spans.values()}) == len(spans)


def test_likeness_tells_how_much_of_a_text_is_kept():
    pick = random.Random(4)
    made = lambda size: "".join(pick.choices("abcdefghijklmnop ", k=size))
    for size in (60, 900, 20_000):
        text, other = made(size), made(size)
        middle, third = text[: size // 2] + "!" + text[size // 2 :], text[: size - size // 3] + other[: size // 3]
        first, same, changed, cut, strange = fingerprints([text, text, middle, third, other])
        assert first == same and likeness(first, same) == 1
        assert likeness(first, changed) == likeness(changed, first) > 0.7
        assert 0.5 < likeness(first, cut) <= 0.7
        assert likeness(first, strange) < 0.1
    assert len({fingerprints([t])[0] for t in ("", "a", "b", "ab", "ba")}) == 5
    # What else is hashed beside a text does not matter.
    assert fingerprints([t or "" for t in ODD]) == [fingerprints([t or ""])[0] for t in ODD]


def test_every_row_is_compared_with_the_next(spark):
    rows = [(i * 10 - 30, t, "mine") for i, t in enumerate(ODD)] + [(5 + 10 * i, f"filling {i}" * (i % 5), "mine") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group string").repartition(7)
    found = {r.doc_id: r for r in compare_with_next(docs).collect()}
    ordered = sorted(((i, t or "") for i, t, _ in rows), reverse=True)
    assert len(found) == len(rows)
    for (doc_id, text), (_, other) in zip(ordered, ordered[1:] + ordered[:1]):
        cut, r = len(text) // 3, found[doc_id]
        edited = text[: len(text) - cut] + other[:cut]
        own, changed, following = (fingerprints([t])[0] for t in (text, edited, other))
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (own, changed)
        assert (r.near_edited, r.near_next) == (likeness(own, changed), likeness(own, following))


def test_repeated_rows_null_ids_and_small_tables(spark):
    rows = [(1, "one text"), (1, "one text"), (None, "no id"), (None, None), (7, "abcdefghi")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = compare_with_next(docs).collect()
    assert sorted(r.n_chars for r in found) == [0, 5, 8, 8, 9] and sorted(r.near_next for r in found if r.doc_id == 1) [-1] == 1
    assert compare_with_next(docs.limit(0)).collect() == []
    (alone,) = compare_with_next(docs.where("doc_id = 7")).collect()
    assert alone.edited_sha256 == hashlib.sha256(b"abcdefabc").hexdigest() and alone.near_next == 1
