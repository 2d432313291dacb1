"""Grouping charge texts by offence. All charges here are made up for the tests."""

from __future__ import annotations

from itertools import permutations

from crashlens.plans.wordings import charge_wording_groups, similar_wordings


def _charges(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "charge string")


def _runs(wording: str) -> set[str]:
    return {f" {w} "[i : i + 3] for w in wording.split(" ") for i in range(max(len(w), 1))}


def test_similar_wordings_equal_a_comparison_of_all_pairs(spark):
    wordings = ["FAILED TO CONTROL SPEED", "FAIL TO CONTROL SPEED", "FAILD TO CONTROL SPED", "SPEED CONTROL FAILED", "RAN RED LIGHT", "RAN RED LIGHTS", "RAN A RED LIGHT", "A", "AB", "", "NO SEAT BELT", "NO SEATBELT", "NO BELT"]
    for similarity in (0.3, 0.5, 0.7, 1.0):
        expected = {(a, b) for a, b in permutations(wordings, 2) if len(_runs(a) & _runs(b)) >= similarity * len(_runs(a) | _runs(b)) - 1e-9}
        got = similar_wordings(spark.createDataFrame([(w,) for w in wordings], "wording string"), similarity).collect()
        assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_notes_and_misspellings_go_with_the_common_wording(spark):
    notes = [f"{o} - DRIVER ADMITTED; SEE FILE" for o in ("RAN RED LIGHT", "NO SEAT BELT", "UNSAFE LANE CHANGE")]
    texts = ["RAN RED LIGHT"] * 5 + ["Ran red lights"] * 2 + ["NO SEAT BELT"] * 3 + ["SPEEDING", "SPEEDING - CONSTRUCTION ZONE", "SPEEDING - CONSTRUCTION ZONE - SEE FILE", None, "", " - "] + notes
    got = {r.charge: (r.offence, r.charge_count) for r in charge_wording_groups(_charges(spark, texts)).collect()}
    assert got == {
        "RAN RED LIGHT": ("RAN RED LIGHT", 5),
        "Ran red lights": ("RAN RED LIGHT", 2),
        "NO SEAT BELT": ("NO SEAT BELT", 3),
        "SPEEDING": ("SPEEDING", 1),
        "SPEEDING - CONSTRUCTION ZONE": ("SPEEDING CONSTRUCTION ZONE", 1),
        "SPEEDING - CONSTRUCTION ZONE - SEE FILE": ("SPEEDING CONSTRUCTION ZONE", 1),
        "": ("", 1),
        " - ": ("", 1),
        notes[0]: ("RAN RED LIGHT", 1),
        notes[1]: ("NO SEAT BELT", 1),
        notes[2]: ("UNSAFE LANE CHANGE", 1),
    }


def test_a_chain_of_spellings_ends_at_the_most_common(spark):
    chain = ["ABCDEFGHIJKLMNOP"[i : i + 12] for i in range(5)]
    texts = [w for i, w in enumerate(chain) for _ in range(i + 1)]
    assert {r.offence for r in charge_wording_groups(_charges(spark, texts), similarity=0.6).collect()} == {chain[-1]}


def test_no_charges(spark):
    assert charge_wording_groups(_charges(spark, [])).collect() == []
    assert charge_wording_groups(_charges(spark, [None, None])).collect() == []
