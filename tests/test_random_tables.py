"""Every query with an SQL definition, on small random tables full of awkward values.

The tables are made up for the test from tiny vocabularies so that keys
collide, rows repeat exactly, NULL and `NA` appear in every column, texts
differ only in case or trailing spaces, and one crash holds a large share of
the rows.
"""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from crashlens import jobs
from crashlens.plans import sql_definition, sql_definition_names
from crashlens.sources.tables import TABLE_SCHEMAS, column_names
from tests.conftest import as_bag, duck_rows

VOCAB = {
    "unit_desc_id": ["MOTOR VEHICLE", "PEDESTRIAN", None],
    "vin": ["V1", "V2", "00000000000000000", "UNKNOWN", None],
    "veh_mod_year": ["2010", "NA", "0", None],
    "veh_make_id": ["FORD", "HONDA", "NA", "UNKNOWN", "Arventa", "ARVENTA", None],
    "veh_mod_id": ["M1", "M2", None],
    "veh_body_styl_id": [
        "PASSENGER CAR, 4-DOOR",
        "POLICE CAR/TRUCK",
        "CARGO VAN",
        "SPORT UTILITY VEHICLE",
        "MOTORCYCLE",
        "motorcycle",
        "MOTORCYCLE ",
        "POLICE MOTORCYCLE",
        "NA",
        None,
    ],
    "veh_color_id": ["BLK", "blk", "WHI", "RED", "99", "NA", None],
    "veh_lic_state_id": ["TX", "tx", "OK", "UN", "98", "NA", None],
    "tot_injry_cnt": ["0", "1", "2", "1.0", " 2", "NA", "", "UNKNOWN", None],
    "death_cnt": ["0", "1", "0.0", "NA", "UNKNOWN", None],
    "fin_resp_type_id": ["PROOF", "NA", "NOT APPLICABLE", None],
    "veh_dmag_scl_1_id": ["DAMAGED 4", "DAMAGED 6", "DAMAGED 10", "DMG 05", "damaged 6", "X 5748", "NA", None],
    "veh_dmag_scl_2_id": ["DAMAGED 7 (HIGHEST)", "NO DAMAGE", "NA", None],
    "contrib_factr_1_id": ["NA", "SPEEDING", None],
    "prsn_type_id": ["DRIVER", "PEDESTRIAN", None],
    "prsn_injry_sev_id": ["KILLED", "Killed", "NOT INJURED", "NA", None],
    "prsn_age": ["35", "7", "70", " 40", "NA", None],
    "prsn_ethnicity_id": ["WHITE", "White", "HISPANIC", "UNKNOWN", "NA", None],
    "prsn_gndr_id": ["MALE", "FEMALE", "Female", "M", "UNKNOWN", None],
    "prsn_alc_rslt_id": ["Positive", "POSITIVE", "positive", "Negative", "Not Tested", "NA", None],
    "prsn_drg_rslt_id": ["Positive", "Negative", "NA", None],
    "drvr_lic_type_id": ["UNLICENSED", "DRIVER LICENSE", None],
    "drvr_lic_state_id": ["TX", "tx", "OK", "NA", None],
    "drvr_zip": ["01234", "1234", "01234-5678", " ", "", "UNKNOWN", "00000", "75001", None],
    "damaged_property": ["FENCE", "fence  ", "", None],
    "drvr_lic_restric_id": ["NONE", "UNLICENSED", "unlicensed", "UNLICENSED ", "NA", None],
    "charge": ["UNSAFE SPEED", "FAILED TO CONTROL SPEED", "speeding", "Speeding over limit", "NO LICENSE", None],
    "citation_nbr": ["C1", "C2", None],
    "report_kind": ["NEW", "NEW", "AMENDED", "WITHDRAWN", "Amended", None],
    "crash_time": ["2018-01-09 17:42:00", "2018-01-10 00:00:00", "2018-02-30 10:00:00", "9.1.2018 17:42", "NA", "", None],
    "received_time": ["2018-01-09 17:42:00", "2018-01-19 17:42:00", "2018-01-20 00:00:01", "2018-01-09", "UNKNOWN", None],
}


def _value(rng: random.Random, column: str):
    if column == "crash_id":
        return rng.choice([None] + [1] * 12 + list(range(2, 14)))
    if column in ("unit_nbr", "prsn_nbr"):
        return rng.choice([None, 1, 1, 2, 3])
    if column == "report_id":
        return rng.randint(1, 60)
    return rng.choice(VOCAB[column])


def _table(rng: random.Random, table: str, rows: int):
    names = column_names(table)
    data = [tuple(_value(rng, n) for n in names) for _ in range(rows)]
    data += [rng.choice(data) for _ in range(rows // 5)]
    rng.shuffle(data)
    return data


@pytest.fixture(scope="module", params=[11, 23, 47])
def random_folder(request, spark, tmp_path_factory):
    rng = random.Random(request.param)
    folder: Path = tmp_path_factory.mktemp(f"random-{request.param}")
    sizes = {"units": 120, "persons": 110, "damages": 25, "restrictions": 90, "charges": 80, "reports": 90}
    for table in sizes:
        df = spark.createDataFrame(_table(rng, table, sizes[table]), TABLE_SCHEMAS[table])
        df.coalesce(1).write.parquet(str(folder / f"{table}.parquet"))
    return folder


def test_all_sql_definitions_hold(spark, random_folder):
    failures = []
    for name in sql_definition_names():
        expected, columns = duck_rows(sql_definition(name), random_folder)
        result = getattr(jobs, name)(spark, str(random_folder))
        if result.columns != columns or as_bag(result.collect()) != as_bag(expected):
            failures.append(name)
    assert failures == []
