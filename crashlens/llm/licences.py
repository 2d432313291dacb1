"""Licence texts and names in documents, found by diagonal voting.

Each run of words of a document that also occurs in a licence template votes for
the difference of the two places. A copied licence puts many votes on one such
diagonal, or on neighbouring ones where words were added or left out. Votes that
follow each other in the text and in the template make one copy. Copies with enough
votes become spans, unless words that the template lacks make it another licence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from crashlens.llm.words import PLAIN_LOWER, split_words, whole_windows, window_hashes, with_text_column, within, word_hashes

RUN_WORDS = 3
#: Diagonals this far apart belong to one copy of a template.
NEIGHBOURS = 3
#: The share of a template's words that a span must have, in order of place.
LEAST_SHARE = 0.6

#: Words that make another licence of a template when they are added to it.
CHANGING = "affero alike commercial derivatives derivs lesser library nc nd noderivatives noderivs noncommercial not sa sharealike".split()

#: Names that stand for a licence wherever their words follow each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Well-known notices and the beginnings of well-known grants, by the label that a copy of them gives.
TEMPLATES = {
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "gpl-notice": "licensed under the GNU General Public License, version 3",
    "bsd-text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "isc-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-notice": "licensed under a Creative Commons Attribution 4.0 International License",
    "reserved-notice": "All rights reserved",
}

SPAN = StructType([StructField("first", LongType()), StructField("last", LongType()), StructField("label", StringType()), StructField("share", DoubleType())])
WORDS = StructType([StructField("n_words", LongType()), StructField("named", ArrayType(StructType([StructField("label", LongType()), StructField("at", LongType())]))), StructField("spans", ArrayType(SPAN))])
_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string()), ("share", pa.float64())]))


def _hashes(text: str) -> np.ndarray:
    return word_hashes(split_words(pa.array([text]), PLAIN_LOWER))


def _copies(votes: list[tuple[int, list[int]]], runs: int) -> list[list[tuple[int, int]]]:
    """Votes dealt out to copies of a template of so many runs: places in the text and in the template, both rising.

    A vote is a place in the text and all those in the template with the same run.
    """
    copies, recent = [], []
    for at, places in votes:
        recent = [c for c in recent if at - c[-1][0] <= runs + NEIGHBOURS]
        # How many diagonals each copy would move by this vote.
        moves = [(abs(at - place - c[-1][0] + c[-1][1]), -i, place) for i, c in enumerate(recent) for place in places if place > c[-1][1]]
        move, i, place = min(moves, default=(NEIGHBOURS + 1, 0, 0))
        if move <= NEIGHBOURS:
            recent[-i].append((at, place))
        else:
            copies.append([(at, places[0])])
            recent.append(copies[-1])
    return copies


def _other_licence(copy: list[tuple[int, int]], words: np.ndarray, template: np.ndarray, run_words: int, changing: np.ndarray) -> bool:
    """Whether the text has a changing word where it differs from the template, within the copy or at an end that the copy lacks."""
    (first, start), (last, end) = copy[0], copy[-1]
    missing = len(template) - end - run_words
    low, high = first - (start + NEIGHBOURS if start else 0), last + run_words + (missing + NEIGHBOURS if missing else 0)
    same = {at + i for at, _ in copy for i in range(run_words)}
    added = [at for at in range(max(0, low), min(high, len(words))) if at not in same]
    return bool(np.isin(np.setdiff1d(words[added], template), changing).any())


def template_spans(hashes: np.ndarray, first: np.ndarray, whole: np.ndarray, templates: Mapping[str, np.ndarray], run_words: int, least_share: float) -> list[list[dict]]:
    """Copies of templates in each document of a block: first and last word, label, and the share of the template's runs that are there in order.

    Document d has the word hashes first[d] up to first[d + 1]; `whole` says which runs of words lie within one.
    """
    runs, changing = window_hashes(hashes, run_words), np.concatenate([_hashes(w) for w in CHANGING])
    spans = [[] for _ in first[1:]]
    for label, template in templates.items():
        wanted = window_hashes(template, run_words)
        places = defaultdict(list)
        for place, run in enumerate(wanted.tolist()):
            places[run].append(place)
        found = within(runs, np.sort(wanted))
        found = found[whole[found]]
        owner = np.searchsorted(first, found, side="right") - 1
        documents, votes = np.unique(owner, return_counts=True)
        for d in documents[votes >= least_share * len(wanted)].tolist():
            own = found[np.searchsorted(owner, d) : np.searchsorted(owner, d, side="right")]
            for copy in _copies([(at - int(first[d]), places[run]) for at, run in zip(own.tolist(), runs[own].tolist())], len(wanted)):
                length = copy[-1][0] - copy[0][0] + 1
                # A true copy has most runs of the template within about the template's length.
                if len(copy) < least_share * len(wanted) or length > len(wanted) + 2 * NEIGHBOURS:
                    continue
                if not _other_licence(copy, hashes[first[d] : first[d + 1]], template, run_words, changing):
                    spans[d].append({"first": copy[0][0], "last": copy[-1][0] + run_words - 1, "label": label, "share": len(copy) / max(len(wanted), length)})
    return [sorted(s, key=lambda x: tuple(x.values())) for s in spans]


def licence_words(texts: pa.Array, phrases: list[str], templates: Mapping[str, np.ndarray], run_words: int, least_share: float) -> pa.Array:
    """For each text its word count, the places of the phrases, and the copies of templates (null if none)."""
    words = split_words(texts, PLAIN_LOWER)
    hashes, document = word_hashes(words), words.document
    at, label = [], []
    for i, phrase in enumerate(phrases):
        wanted = _hashes(phrase)
        found = within(window_hashes(hashes, len(wanted)), window_hashes(wanted, len(wanted)))
        at.append(found[whole_windows(words, len(wanted))[found]])
        label.append(np.full(len(at[-1]), i))
    at, label = np.concatenate(at), np.concatenate(label)
    order = np.argsort(at, kind="stable")
    at, label = at[order], label[order]
    named = pa.StructArray.from_arrays([pa.array(label), pa.array(at - words.first[document[at]])], ["label", "at"])
    ends = np.concatenate(([0], np.cumsum(np.bincount(document[at], minlength=len(texts))))).astype(np.int32)
    spans = template_spans(hashes, words.first, whole_windows(words, run_words), templates, run_words, least_share)
    return pa.StructArray.from_arrays([pa.array(words.counts), pa.ListArray.from_arrays(pa.array(ends), named), pa.array([s or None for s in spans], _SPANS)], WORDS.names)


def scan_licences(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES, run_words: int = RUN_WORDS, least_share: float = LEAST_SHARE) -> DataFrame:
    """For every row of docs: doc_id, n_words, named (label and place of each phrase) and spans (copies of templates).

    Null texts have no words.
    """
    names, labels = list(phrases), F.array(*map(F.lit, phrases.values()))
    wanted = {label: _hashes(text) for label, text in templates.items()}
    for label, words in wanted.items():
        if len(words) < run_words:
            raise ValueError(f"the template {label!r} has under {run_words} words")
    scanned = with_text_column(docs.select("doc_id", "text"), "words", WORDS, lambda texts: licence_words(texts, names, wanted, run_words, least_share))
    named = F.transform("words.named", lambda n: F.struct(F.element_at(labels, (n["label"] + 1).cast("int")).alias("label"), n["at"].alias("at")))
    return scanned.select("doc_id", "words.n_words", named.alias("named"), "words.spans")
