"""Readers and writers for crash extracts and reports."""

from crashlens.sources.csv import read_text_csv, spans_lines, write_csv, write_single_csv
from crashlens.sources.folders import checkpoint_root, fresh_folder
from crashlens.sources.tables import (
    CRASH_KEY,
    EXTRACT_FILES,
    REQUIRED_COLUMNS,
    TABLE_NAMES,
    UNIT_KEY,
    CrashTables,
    MissingColumnError,
    check_columns,
    column_names,
    load_extract,
    load_tables,
    normalize_columns,
    read_table,
)

__all__ = [
    "CRASH_KEY",
    "EXTRACT_FILES",
    "REQUIRED_COLUMNS",
    "TABLE_NAMES",
    "UNIT_KEY",
    "CrashTables",
    "MissingColumnError",
    "check_columns",
    "checkpoint_root",
    "column_names",
    "fresh_folder",
    "load_extract",
    "load_tables",
    "normalize_columns",
    "read_table",
    "read_text_csv",
    "spans_lines",
    "write_csv",
    "write_single_csv",
]
