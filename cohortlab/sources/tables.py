"""Input tables: explicit schemas and one loading step.

The unit-stay export is file-like and carries naive times.  The warehouse
tables (OMOP common data model) store instants with zone UTC; the jobs work on
their UTC clock reading without zone, so loading converts those columns to
TIMESTAMP_NTZ once.  Nothing else is changed at load: NaN stays NaN because
several rules count a NaN number as "a value" (see `operators.concepts`).

Tables are read with an explicit schema (never inferred), so a column that
drifts in type fails loudly instead of silently changing a join key.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import utc_clock

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS, NTZ = T.TimestampType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "unit_stays": _schema(
        ("person_id", L), ("encounter", L), ("visit_occurrence_id", L),
        ("hospital_admission_time", NTZ), ("hospital_discharge_time", NTZ),
        ("careunit", S), ("kdigo", I), ("hospital_admission", I),
    ),
    "condition_occurrence": _schema(
        ("condition_occurrence_id", L), ("person_id", L), ("condition_concept_id", L),
        ("condition_start_datetime", TS), ("condition_end_datetime", TS),
        ("visit_occurrence_id", L), ("condition_source_value", S),
    ),
    "measurement": _schema(
        ("measurement_id", L), ("person_id", L), ("measurement_concept_id", L),
        ("measurement_datetime", TS), ("value_as_number", D), ("value_as_concept_id", L),
        ("unit_concept_id", L), ("visit_occurrence_id", L),
    ),
    "observation": _schema(
        ("observation_id", L), ("person_id", L), ("observation_concept_id", L),
        ("observation_datetime", TS), ("value_as_number", D), ("value_as_string", S),
        ("value_as_concept_id", L), ("unit_concept_id", L), ("visit_occurrence_id", L),
    ),
    "procedure_occurrence": _schema(
        ("procedure_occurrence_id", L), ("person_id", L), ("procedure_concept_id", L),
        ("procedure_datetime", TS), ("visit_occurrence_id", L),
    ),
    "person": _schema(
        ("person_id", L), ("gender_concept_id", L), ("year_of_birth", I),
        ("race_concept_id", L), ("ethnicity_concept_id", L), ("location_id", L),
    ),
    "death": _schema(("person_id", L), ("death_datetime", TS)),
    "planned_visits": _schema(("visit_occurrence_id", L)),
}

TABLE_NAMES = tuple(SCHEMAS)

#: Bedside readings that the wards filed as observations; a table of its own that only some jobs read.
BEDSIDE = "bedside_observation"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def to_clock_schema(df: DataFrame) -> DataFrame:
    """Replace every zoned TIMESTAMP column by its UTC clock reading (TIMESTAMP_NTZ)."""
    zoned = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)]
    if not zoned:
        return df
    return df.withColumns({c: utc_clock(F.col(c)) for c in zoned})


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table from `<tables_dir>/<name>.parquet`, typed, zones removed."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return to_clock_schema(df)


class Tables:
    """Lazy accessor for the input tables of one folder: `Tables(spark, d).measurement`."""

    known_until: datetime.datetime | None = None

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


class TablesWithBedside(Tables):
    """The tables with the bedside readings among the observations."""

    def __getattr__(self, name: str) -> DataFrame:
        table = super().__getattr__(name)
        if name != "observation":
            return table
        bedside = self.spark.read.schema(SCHEMAS[name]).parquet(table_path(self.tables_dir, BEDSIDE))
        return table.unionByName(to_clock_schema(bedside))


class TablesBefore(Tables):
    """The tables as an earlier delivery held them: stays admitted, diagnoses started and
    deaths recorded before `known_until`.  Other tables are whole."""

    TIMES = {
        "unit_stays": "hospital_admission_time", "condition_occurrence": "condition_start_datetime", "death": "death_datetime",
    }

    def __init__(self, spark: SparkSession, tables_dir: str, known_until: datetime.datetime):
        super().__init__(spark, tables_dir)
        self.known_until = known_until

    def __getattr__(self, name: str) -> DataFrame:
        table = super().__getattr__(name)
        if name not in self.TIMES:
            return table
        return table.where(F.col(self.TIMES[name]) < F.lit(self.known_until.isoformat()).cast("timestamp_ntz"))
