"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and can be pushed into the scan. Texts are compared exactly:
nothing is trimmed or case-folded, and the text `NA` is an ordinary value,
distinct from NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker the extracts use for "not available"; an ordinary text, not NULL.
NA = "NA"
# Restriction value meaning the driver holds no licence.
UNLICENSED = "UNLICENSED"
# Body styles containing this text are cars (includes `POLICE CAR/TRUCK`, `CARGO VAN`).
CAR = "CAR"
# Charges containing this text are speeding offences.
SPEED = "SPEED"
# A damage level showing any digit from 5 to 9 is heavy damage.
HEAVY_DAMAGE_DIGITS = "[5-9]"
# The leftmost run of heavy-damage digits in a damage level.
HEAVY_DAMAGE_RUN = "[5-9]+"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_car(body_style: Column | str = "veh_body_styl_id") -> Column:
    """True when the body style contains `CAR` (case-sensitive); NULL for a NULL style."""
    return col(body_style).contains(CAR)


def known(c: Column | str, marker: str = NA) -> Column:
    """True when the value is neither NULL nor exactly the `marker` text."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(marker))


def has_heavy_damage(
    scale_1: Column | str = "veh_dmag_scl_1_id",
    scale_2: Column | str = "veh_dmag_scl_2_id",
    pattern: str = HEAVY_DAMAGE_DIGITS,
) -> Column:
    """True when either damage level matches `pattern` anywhere, by default a digit 5 to 9.

    A NULL level fails on its own, but the other level can still pass.
    """
    return col(scale_1).rlike(pattern) | col(scale_2).rlike(pattern)


def heavy_damage_digits(scale: Column | str) -> Column:
    """The leftmost run of digits 5 to 9 in a damage level; empty if none, NULL for NULL."""
    return F.regexp_extract(col(scale), HEAVY_DAMAGE_RUN, 0)


def names_speeding(charge: Column | str = "charge", text: str = SPEED) -> Column:
    """True when the charge text contains `text` case-sensitively; NULL for NULL."""
    return col(charge).contains(text)


def is_licensed_restriction(restriction: Column | str = "drvr_lic_restric_id") -> Column:
    """True for a restriction that is present and not exactly `UNLICENSED`."""
    return known(restriction, UNLICENSED)


# Digits with an optional sign and fraction. Other texts that a cast would take, such as `1d`, `0x1p3` or `NaN`, are no counts.
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"


def text_number(c: Column | str) -> Column:
    """A count held as text read as a double; NULL when empty or not a decimal number.

    Surrounding blanks are ignored and bad text yields NULL whatever the
    session's ANSI setting, so dirty extracts never fail a job.
    """
    return F.when(col(c).rlike(DECIMAL_NUMBER), F.trim(col(c)).try_cast("double"))


def casualties_value(
    injuries: Column | str = "tot_injry_cnt", deaths: Column | str = "death_cnt"
) -> Column:
    """Injuries plus deaths, both read from text; NULL when either is not a number."""
    return text_number(injuries) + text_number(deaths)


def truncate_to_int(value: Column) -> Column:
    """Truncate a double toward zero to a 32-bit integer; NULL when out of range."""
    return value.try_cast("int")


def unit_casualties(
    injuries: Column | str = "tot_injry_cnt", deaths: Column | str = "death_cnt"
) -> Column:
    """A unit's casualties as a whole number: injuries plus deaths, truncated."""
    return truncate_to_int(casualties_value(injuries, deaths))


def truncated_count(c: Column | str) -> Column:
    """One count text read as a number and truncated to a whole number; NULL if not numeric."""
    return text_number(c).try_cast("bigint")


def is_plain_whole_number(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else; false for NULL."""
    return F.coalesce(col(c).rlike(r"^[0-9]+\z"), F.lit(False))


# ZIP classes, in the order reports list them.
ZIP_VALID = "valid"
ZIP_PLUS4 = "zip_plus4"
ZIP_MISSING = "missing"
ZIP_INVALID = "invalid"


def zip_status(zip_code: Column | str = "drvr_zip") -> Column:
    """Classify a driver ZIP: five ASCII digits, ZIP+4, missing (NULL) or invalid."""
    z = col(zip_code)
    return (
        F.when(z.isNull(), F.lit(ZIP_MISSING))
        .when(z.rlike(r"^[0-9]{5}\z"), F.lit(ZIP_VALID))
        .when(z.rlike(r"^[0-9]{5}-[0-9]{4}\z"), F.lit(ZIP_PLUS4))
        .otherwise(F.lit(ZIP_INVALID))
    )
