"""Sinks and stage tables: headed CSV text, parquet stages, work folders.

Stages are written as parquet with their Spark types, so ids and concepts stay
BIGINT after a write and re-read (a CSV round trip through inferred types would
turn a nullable id into a float).  Every write replaces earlier output at the
same path, so a job stopped half way and run again leaves the same tables.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "nullValue": "",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: What a quoted empty field is read as before it becomes an empty text again; no text holds it.
_EMPTY = "\ufdd0"


def write_csv(df: DataFrame, path: str) -> None:
    """Comma-separated text with one header line, replacing earlier output.

    Timestamps are ISO text to the microsecond without zone; NULL is an empty
    field and an empty text a quoted one, so the two stay apart; text with
    commas, quotes or line breaks is quoted, with quotes doubled.
    """
    df.write.mode("overwrite").options(**_CSV_OPTIONS).option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what `write_csv` wrote, with an explicit schema (types are never inferred)."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS).option("emptyValue", _EMPTY)
    rows = reader.option("multiLine", True).option("mode", "FAILFAST").csv(path)
    return rows.select(
        *[
            F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as parquet at `path` (replacing earlier output) and return it read back.

    Reading back cuts the lineage: later steps start from the written files,
    and a lost executor costs a re-read, not a recomputation of the whole job.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_stage(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def inputs_fingerprint(spark: SparkSession, tables_dir: str, settings: object) -> str:
    """Digest of the settings and of the name, size and time of every file under `tables_dir`."""
    fs, jpath = _hadoop_path(spark, tables_dir)
    files, found = fs.listFiles(jpath, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(repr((settings, sorted(found))).encode()).hexdigest()[:32]


def mark_stage(spark: SparkSession, path: str, fingerprint: str) -> None:
    """Note in the stage at `path` what it was made from; overwriting the stage removes the note."""
    fs, jpath = _hadoop_path(spark, f"{path.rstrip('/')}/_made_from_{fingerprint}")
    fs.create(jpath, True).close()


def stage_done(spark: SparkSession, path: str, fingerprint: str) -> bool:
    """True when a stage at `path` was completely written from the same inputs and settings."""
    fs, jpath = _hadoop_path(spark, f"{path.rstrip('/')}/_made_from_{fingerprint}")
    return bool(fs.exists(jpath))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's checkpoint directory (`spark.checkpoint.dir`, which a
    cluster points at shared storage).  Only a local-mode session without one
    gets a fresh temporary folder; a cluster session without one is an error,
    because a machine-local folder is invisible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="cohortlab-")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the jobs")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work folder for the tables of one job run."""
    return os.path.join(work_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
