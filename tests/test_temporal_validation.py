"""The readmission model learned from earlier encounters scores later ones by what it saved."""

from __future__ import annotations

import datetime
import os
import shutil

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT
from cohortlab.plans import jobs as J
from cohortlab.plans.study import Study
from cohortlab.sources.tables import TABLE_NAMES

SPLIT = datetime.datetime(2022, 1, 1)
# the small tables hold no feature as telling as the study asks for
SETTINGS = DEFAULT.with_(univariate_p_value=0.2, forest_trees=10)


@pytest.fixture(scope="module")
def validated(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("validated"))
    J.temporal_validation(spark, data_dir("sf0.001"), out, SETTINGS)
    scores = spark.read.parquet(f"{out}/later_scores").collect()
    return out, {r.encounter: (r.label, r.score) for r in scores}


def test_every_later_encounter_is_scored(spark, validated):
    out, scores = validated
    study = Study(spark, data_dir("sf0.001"), SETTINGS, out, resume=True)
    admitted = study.cohort.groupBy("encounter").agg(F.max("hospital_admission_time").alias("t")).where(F.col("t") >= SPLIT.isoformat())
    labels = study.encounter_info.join(admitted, "encounter").join(study.tables.person, "person_id", "left_semi")
    assert {r.encounter: r.readmission for r in labels.collect()} == {e: label for e, (label, _) in scores.items()}
    assert all(0 <= s <= 1 for _, s in scores.values()) and len({s for _, s in scores.values()}) > 10
    assert spark.read.parquet(f"{out}/later_auc").first()["auc"] is not None


def test_later_labels_change_no_score(spark, validated, tmp_path):
    _, scores = validated
    tables = str(tmp_path / "tables")
    os.makedirs(tables)
    for name in TABLE_NAMES:
        if name != "planned_visits":
            shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", tables)
    stays = spark.read.parquet(f"{tables}/unit_stays.parquet")
    later = stays.where(F.col("encounter").isin(list(scores))).select("visit_occurrence_id")
    later.unionByName(spark.read.parquet(f"{data_dir('sf0.001')}/planned_visits.parquet")).write.parquet(f"{tables}/planned_visits.parquet")
    again = {r.encounter: (r.label, r.score) for r in J.temporal_validation(spark, tables, settings=SETTINGS).collect()}
    assert {e: s for e, (_, s) in again.items()} == {e: pytest.approx(s, abs=1e-12) for e, (_, s) in scores.items()}
    assert sum(label for label, _ in again.values()) < sum(label for label, _ in scores.values())
