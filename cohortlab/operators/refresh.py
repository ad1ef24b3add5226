"""What a new data delivery changes in the cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encounter_labels(cohort: DataFrame) -> DataFrame:
    """(encounter, readmission) of a cohort of unit rows."""
    return cohort.groupBy("encounter").agg(F.max("readmission").alias("readmission"))


def cohort_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(encounter, change, old_readmission, new_readmission) for each encounter in which two cohorts differ.

    `change` is 'added', 'removed' or 'relabelled'; the label of a cohort that lacks the
    encounter is null.
    """
    before = encounter_labels(old).withColumnRenamed("readmission", "old_readmission").withColumn("was", F.lit(True))
    after = encounter_labels(new).withColumnRenamed("readmission", "new_readmission").withColumn("is", F.lit(True))
    change = (
        F.when(F.col("was").isNull(), "added")
        .when(F.col("is").isNull(), "removed")
        .when(~F.col("old_readmission").eqNullSafe(F.col("new_readmission")), "relabelled")
    )
    both = before.join(after, "encounter", "full").withColumn("change", change)
    return both.where(F.col("change").isNotNull()).select("encounter", "change", "old_readmission", "new_readmission")


def apply_changes(labels: DataFrame, changes: DataFrame) -> DataFrame:
    """(encounter, readmission) after `changes`, for systems that keep the labels of an earlier delivery."""
    kept = labels.select("encounter", "readmission").join(changes, "encounter", "left_anti")
    new = changes.where(F.col("change") != "removed").select("encounter", F.col("new_readmission").alias("readmission"))
    return kept.unionByName(new)
