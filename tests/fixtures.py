"""A small hand-checkable crash data set with the awkward cases the analyses must get right.

All rows are made up for the tests: an exact duplicate unit, the same VIN in
two crashes, a police motorcycle, a tie for colours, NULL and `NA` values, a
duplicated person, a lower-case `speeding` charge and a unit with both an
`UNLICENSED` and a `NONE` restriction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.sources.tables import CrashTables

UNITS_SCHEMA = (
    "crash_id BIGINT, unit_nbr INT, vin STRING, veh_body_styl_id STRING, veh_make_id STRING, "
    "veh_color_id STRING, veh_lic_state_id STRING, tot_injry_cnt STRING, death_cnt STRING, "
    "fin_resp_type_id STRING, veh_dmag_scl_1_id STRING, veh_dmag_scl_2_id STRING"
)
UNITS = [
    (1, 1, "V1", "PASSENGER CAR, 4-DOOR", "FORD", "RED", "TX", "4", "1", "INSURED", "DAMAGED 5", "NA"),
    (1, 2, "V2", "MOTORCYCLE", "HONDA", "BLK", "TX", "1", "1", "INSURED", "DAMAGED 7", "NA"),
    (1, 2, "V2", "MOTORCYCLE", "HONDA", "BLK", "TX", "1", "1", "INSURED", "DAMAGED 7", "NA"),
    (2, 1, "V2", "MOTORCYCLE", "HONDA", "BLK", "OK", "2", "0", "NA", "DAMAGED 1", "NA"),
    (2, 2, "V3", "POLICE MOTORCYCLE", "BMW", "WHI", "TX", "3", "0", "INSURED", "NA", "NA"),
    (3, 1, "V4", "POLICE CAR/TRUCK", "DODGE", "WHI", "TX", "3", "0", "INSURED", None, "DAMAGED 6"),
    (4, 1, "V5", "PASSENGER CAR, 2-DOOR", "KIA", "RED", "NA", "2", "0", "INSURED", "DAMAGED 4", "NA"),
    (5, 1, "V6", "PASSENGER CAR, 4-DOOR", "AUDI", "BLU", "LA", "1", "0", "INSURED", "DAMAGED 6", "NA"),
    (5, 2, "V7", "PICKUP", "GMC", "NA", "OK", "1", "0", "INSURED", "DAMAGED 5", "NA"),
    (6, 1, "V8", "PASSENGER CAR, 4-DOOR", "MAZDA", "BLU", "TX", "9", None, None, "DAMAGED 7", "NA"),
    (7, 1, "V9", "NA", "NA", "RED", "TX", "9", "9", "NA", "NA", "NA"),
    (8, 1, "V10", "VAN", "JEEP", "RED", "TX", "0", "0", "NA", "NA", "NA"),
]

PERSONS_SCHEMA = (
    "crash_id BIGINT, unit_nbr INT, prsn_nbr INT, prsn_injry_sev_id STRING, prsn_gndr_id STRING, "
    "prsn_ethnicity_id STRING, prsn_alc_rslt_id STRING, drvr_zip STRING"
)
PERSONS = [
    (1, 1, 1, "KILLED", "MALE", "GROUP_1", "Positive", "01001"),
    (1, 2, 1, "KILLED", "MALE", "GROUP_1", "Positive", "01001"),
    (2, 1, 1, "NOT INJURED", "FEMALE", "GROUP_2", "Negative", "75001"),
    (2, 2, 1, "NOT INJURED", "MALE", "GROUP_1", "NA", "75001"),
    (3, 1, 1, "NOT INJURED", "FEMALE", "GROUP_2", "Positive", "75002"),
    (3, 1, 1, "NOT INJURED", "FEMALE", "GROUP_2", "Positive", "75002"),
    (4, 1, 1, "NOT INJURED", "FEMALE", "GROUP_1", "Positive", None),
    (5, 1, 1, "NOT INJURED", "MALE", "GROUP_1", "POSITIVE", "75003"),
    (5, 2, 1, "NOT INJURED", "UNKNOWN", None, "NA", "75003"),
    (6, 1, 1, "NOT INJURED", "MALE", "GROUP_2", "Positive", "75004"),
    (7, 1, 1, "KILLED", "FEMALE", "UNKNOWN", "NA", None),
]

DAMAGES_SCHEMA = "crash_id BIGINT, damaged_property STRING"
DAMAGES = [(5, "FENCE"), (5, "FENCE"), (8, None)]

RESTRICTIONS_SCHEMA = "crash_id BIGINT, unit_nbr INT, prsn_nbr INT, drvr_lic_restric_id STRING"
RESTRICTIONS = [
    (1, 1, 1, "NONE"),
    (1, 2, 1, "NONE"),
    (3, 1, 1, "UNLICENSED"),
    (3, 1, 1, "NONE"),
    (4, 1, 1, "NONE"),
    (5, 1, 1, "UNLICENSED"),
    (6, 1, 1, "NA"),
]

CHARGES_SCHEMA = "crash_id BIGINT, unit_nbr INT, prsn_nbr INT, charge STRING"
CHARGES = [
    (1, 1, 1, "SPEEDING"),
    (1, 1, 1, "UNSAFE SPEED"),
    (1, 2, 1, "SPEEDING"),
    (3, 1, 1, "SPEEDING"),
    (4, 1, 1, "SPEEDING"),
    (5, 1, 1, "SPEEDING"),
    (6, 1, 1, "speeding"),
]


def frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def crash_tables(spark: SparkSession, **overrides) -> CrashTables:
    """The fixture tables; keyword arguments replace a table's rows."""
    spec = {
        "units": (UNITS, UNITS_SCHEMA),
        "persons": (PERSONS, PERSONS_SCHEMA),
        "damages": (DAMAGES, DAMAGES_SCHEMA),
        "restrictions": (RESTRICTIONS, RESTRICTIONS_SCHEMA),
        "charges": (CHARGES, CHARGES_SCHEMA),
    }
    return CrashTables(
        **{name: frame(spark, overrides.get(name, rows), schema) for name, (rows, schema) in spec.items()}
    )
