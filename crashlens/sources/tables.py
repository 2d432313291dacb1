"""Loading the five crash tables and the report log.

Tables are read by column name, never by position: extracts may carry extra
columns in any order, and header case varies between deliveries, so names are
folded to lower case on load. Every table is checked for the columns the
standard analyses read before any job runs, and a missing column fails the load
with an error naming the table and the column.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession

from crashlens.sources.csv import read_text_csv

TABLE_NAMES = ("units", "persons", "damages", "restrictions", "charges")

# Columns that a table must have: those that the standard analyses or the crash register read.
REQUIRED_COLUMNS = {
    "units": (
        "crash_id",
        "unit_nbr",
        "veh_body_styl_id",
        "veh_make_id",
        "veh_color_id",
        "veh_lic_state_id",
        "tot_injry_cnt",
        "death_cnt",
        "fin_resp_type_id",
        "veh_dmag_scl_1_id",
        "veh_dmag_scl_2_id",
    ),
    "persons": (
        "crash_id",
        "unit_nbr",
        "prsn_injry_sev_id",
        "prsn_gndr_id",
        "prsn_ethnicity_id",
        "prsn_alc_rslt_id",
        "drvr_zip",
    ),
    "damages": ("crash_id",),
    "restrictions": ("crash_id", "unit_nbr", "drvr_lic_restric_id"),
    "charges": ("crash_id", "unit_nbr", "charge"),
    "reports": ("report_id", "crash_id", "report_kind", "crash_time", "received_time"),
}

# Declared column types of the extract files, used where files are read as a
# stream and the schema must be known before the first file arrives.
TABLE_SCHEMAS = {
    "units": (
        "crash_id BIGINT, unit_nbr INT, unit_desc_id STRING, vin STRING, veh_mod_year STRING, "
        "veh_make_id STRING, veh_mod_id STRING, veh_body_styl_id STRING, veh_color_id STRING, "
        "veh_lic_state_id STRING, tot_injry_cnt STRING, death_cnt STRING, fin_resp_type_id STRING, "
        "veh_dmag_scl_1_id STRING, veh_dmag_scl_2_id STRING, contrib_factr_1_id STRING"
    ),
    "persons": (
        "crash_id BIGINT, unit_nbr INT, prsn_nbr INT, prsn_type_id STRING, prsn_injry_sev_id STRING, "
        "prsn_age STRING, prsn_ethnicity_id STRING, prsn_gndr_id STRING, prsn_alc_rslt_id STRING, "
        "prsn_drg_rslt_id STRING, drvr_lic_type_id STRING, drvr_lic_state_id STRING, drvr_zip STRING, "
        "tot_injry_cnt STRING, death_cnt STRING"
    ),
    "damages": "crash_id BIGINT, damaged_property STRING",
    "restrictions": "crash_id BIGINT, unit_nbr INT, prsn_nbr INT, drvr_lic_restric_id STRING",
    "charges": "crash_id BIGINT, unit_nbr INT, prsn_nbr INT, charge STRING, citation_nbr STRING",
    "reports": "report_id BIGINT, crash_id BIGINT, report_kind STRING, crash_time STRING, received_time STRING",
}

# File names of the five tables in a CSV extract delivery.
EXTRACT_FILES = {
    "units": "Units_use.csv",
    "persons": "Primary_Person_use.csv",
    "damages": "Damages_use.csv",
    "restrictions": "Restrict_use.csv",
    "charges": "Charges_use.csv",
}

UNIT_KEY = ("crash_id", "unit_nbr")
CRASH_KEY = ("crash_id",)


class MissingColumnError(ValueError):
    """A crash table lacks a column that the analyses need."""

    def __init__(self, table: str, column: str):
        super().__init__(f"table '{table}' has no column '{column}'")
        self.table = table
        self.column = column


def normalize_columns(df: DataFrame) -> DataFrame:
    """Fold column names to lower case so that `CRASH_ID` and `crash_id` bind alike."""
    lowered = [c.lower() for c in df.columns]
    if lowered == df.columns:
        return df
    return df.toDF(*lowered)


def check_columns(table: str, df: DataFrame, required: Iterable[str] | None = None) -> DataFrame:
    """Fail with `MissingColumnError` when `df` lacks a required column of `table`."""
    present = {c.lower() for c in df.columns}
    for column in REQUIRED_COLUMNS.get(table, ()) if required is None else required:
        if column not in present:
            raise MissingColumnError(table, column)
    return df


def read_table(
    spark: SparkSession, folder: str, table: str, fmt: str = "parquet", partitions: int | None = None, multi_line: bool = True
) -> DataFrame:
    """Read one crash table from `folder` (one `<table>.<fmt>` file or folder) and check it.

    CSV input is read by header with every column as nullable text (see
    `crashlens.sources.csv.read_text_csv`); with `multi_line=False`, for files without
    line breaks in values, Spark splits large ones. `partitions` spreads the rows
    round-robin over that many partitions; by default Spark sizes the scan
    splits itself (`spark.sql.files.maxPartitionBytes`), which is what large
    inputs want.
    """
    path = f"{folder.rstrip('/')}/{table}.{fmt}"
    if fmt == "csv":
        df = read_text_csv(spark, path, multi_line=multi_line)
    else:
        df = spark.read.format(fmt).load(path)
    df = check_columns(table, normalize_columns(df))
    return df.repartition(partitions) if partitions else df


@dataclass(frozen=True)
class CrashTables:
    """The five crash tables as lazy DataFrames."""

    units: DataFrame
    persons: DataFrame
    damages: DataFrame
    restrictions: DataFrame
    charges: DataFrame

    def items(self):
        return [(name, getattr(self, name)) for name in TABLE_NAMES]


def load_tables(
    spark: SparkSession, folder: str, fmt: str = "parquet", partitions: int | None = None, multi_line: bool = True
) -> CrashTables:
    """Read and check all five tables in `folder` (see `read_table`); nothing is scanned until an action."""
    return CrashTables(**{name: read_table(spark, folder, name, fmt, partitions, multi_line) for name in TABLE_NAMES})


def load_extract(
    spark: SparkSession, folder: str, partitions: int | None = None, multi_line: bool = True
) -> CrashTables:
    """Read a CSV extract delivery: the five files of `EXTRACT_FILES` in `folder`.

    Every column is nullable text bound by header name (headers in any case,
    any order, extra columns allowed); each table is checked for the columns
    the analyses read. `multi_line=False` lets Spark split large files, if no value
    has a line break in it.
    """
    tables = {}
    for name in TABLE_NAMES:
        df = normalize_columns(read_text_csv(spark, f"{folder.rstrip('/')}/{EXTRACT_FILES[name]}", multi_line=multi_line))
        df = check_columns(name, df)
        tables[name] = df.repartition(partitions) if partitions else df
    return CrashTables(**tables)


def column_names(table: str) -> list[str]:
    """The declared column names of a crash table, in delivery order."""
    return [part.strip().split(" ")[0] for part in TABLE_SCHEMAS[table].split(",")]
