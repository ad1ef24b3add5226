"""Sources and sinks: the input tables, headed CSV text, parquet stage tables."""

from cohortlab.sources.files import (
    read_csv,
    read_stage,
    run_dir,
    stage_done,
    work_dir,
    write_csv,
    write_table,
)
from cohortlab.sources.tables import SCHEMAS, TABLE_NAMES, Tables, read_table, to_clock_schema

__all__ = [
    "SCHEMAS",
    "TABLE_NAMES",
    "Tables",
    "read_csv",
    "read_stage",
    "read_table",
    "run_dir",
    "stage_done",
    "to_clock_schema",
    "work_dir",
    "write_csv",
    "write_table",
]
