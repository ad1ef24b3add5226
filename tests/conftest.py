from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


def data_dir(name: str) -> str:
    """A folder of the test tables; TEST_DATA_DIR holds sf0.001, sf0.01 and sf0.1."""
    base = os.environ["TEST_DATA_DIR"]
    path = os.path.join(base, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(base.rstrip("/")), name)
    return path


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (
        SparkSession.builder.master("local[*]")
        .appName("cohortlab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlab-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture()
def tmp_tables(spark, tmp_path):
    """Write hand-made input tables to a fresh folder and return its path."""
    from cohortlab.sources.tables import SCHEMAS

    def make(tables: dict[str, list[tuple]]) -> str:
        for name, schema in SCHEMAS.items():
            rows = tables.get(name, [])
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return make
