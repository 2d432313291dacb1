"""Column expressions on single values, including the awkward spellings found in extracts.

The values are made up for the test.
"""

from __future__ import annotations

import pytest

from crashlens.functions import expressions as X


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr.alias("r")).collect()[0].r


@pytest.mark.parametrize(
    "level, digits",
    [
        ("DAMAGED 6", "6"),
        ("DAMAGED 7 (HIGHEST)", "7"),
        ("DAMAGED 10", ""),
        ("NO DAMAGE", ""),
        ("DMG 05", "5"),
        ("X 5768", "5768"),
        ("X 5748", "57"),
        (None, None),
    ],
)
def test_heavy_damage_digits(spark, level, digits):
    assert one(spark, X.heavy_damage_digits("v"), level) == digits


@pytest.mark.parametrize(
    "body, car",
    [("PASSENGER CAR, 4-DOOR", True), ("POLICE CAR/TRUCK", True), ("CARGO VAN", True), ("Passenger Car", False),
     ("SPORT UTILITY VEHICLE", False), (None, None)],
)
def test_is_car(spark, body, car):
    assert one(spark, X.is_car("v"), body) == car


@pytest.mark.parametrize(
    "text, value", [("1", 1.0), ("1.0", 1.0), (" 2", 2.0), ("", None), ("NA", None), ("UNKNOWN", None), (None, None)]
)
def test_text_number(spark, text, value):
    assert one(spark, X.text_number("v"), text) == value


@pytest.mark.parametrize("value, whole", [(2.9, 2), (-2.9, -2), (1e12, None), (None, None)])
def test_truncate_to_int(spark, value, whole):
    assert one(spark, X.truncate_to_int(X.col("v")), value, "double") == whole


@pytest.mark.parametrize(
    "text, plain", [("12", True), ("0", True), ("1.0", False), (" 2", False), ("-1", False), ("", False), (None, False)]
)
def test_is_plain_whole_number(spark, text, plain):
    assert one(spark, X.is_plain_whole_number("v"), text) is plain


@pytest.mark.parametrize(
    "zip_code, status",
    [("01234", "valid"), ("00000", "valid"), ("01234-5678", "zip_plus4"), (None, "missing"), ("1234", "invalid"),
     (" 01234", "invalid"), ("01234\n", "invalid"), ("", "invalid"), ("UNKNOWN", "invalid")],
)
def test_zip_status(spark, zip_code, status):
    assert one(spark, X.zip_status("v"), zip_code) == status


@pytest.mark.parametrize(
    "restriction, licensed", [("NONE", True), ("NA", True), ("unlicensed", True), ("UNLICENSED ", True),
                              ("UNLICENSED", False), (None, False)],
)
def test_is_licensed_restriction(spark, restriction, licensed):
    assert one(spark, X.is_licensed_restriction("v"), restriction) is licensed


def test_known_excludes_null_and_marker(spark):
    assert one(spark, X.known("v"), "NA") is False
    assert one(spark, X.known("v"), None) is False
    assert one(spark, X.known("v"), "na") is True


def test_only_decimal_numbers_are_counts(spark):
    texts = ["1d", "0x1p3", "NaN", "inf", "1e3", "", "NA", None, "1.0", " 2", "-3", ".5", "7."]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    values = [r.v for r in df.select("i", X.text_number("t").alias("v")).orderBy("i").collect()]
    assert values == [None] * 8 + [1.0, 2.0, -3.0, 0.5, 7.0]
