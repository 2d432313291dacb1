"""Column expressions shared by the analyses."""

from crashlens.functions.expressions import (
    CAR,
    HEAVY_DAMAGE_DIGITS,
    HEAVY_DAMAGE_RUN,
    NA,
    SPEED,
    UNLICENSED,
    ZIP_INVALID,
    ZIP_MISSING,
    ZIP_PLUS4,
    ZIP_VALID,
    casualties_value,
    has_heavy_damage,
    heavy_damage_digits,
    is_car,
    is_licensed_restriction,
    is_plain_whole_number,
    known,
    names_speeding,
    text_number,
    truncate_to_int,
    truncated_count,
    unit_casualties,
    zip_status,
)

__all__ = [
    "CAR",
    "HEAVY_DAMAGE_DIGITS",
    "HEAVY_DAMAGE_RUN",
    "NA",
    "SPEED",
    "UNLICENSED",
    "ZIP_INVALID",
    "ZIP_MISSING",
    "ZIP_PLUS4",
    "ZIP_VALID",
    "casualties_value",
    "has_heavy_damage",
    "heavy_damage_digits",
    "is_car",
    "is_licensed_restriction",
    "is_plain_whole_number",
    "known",
    "names_speeding",
    "text_number",
    "truncate_to_int",
    "truncated_count",
    "unit_casualties",
    "zip_status",
]
