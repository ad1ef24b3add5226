"""Characteristics of readmitted and other encounters side by side, with standardised differences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURED = ("length_of_stay", "num_units", "num_previous_encounters", "age")
CODED = {
    "kdigo": "kdigo", "gender": "gender_concept_id", "race": "race_concept_id", "ethnicity": "ethnicity_concept_id",
}


def _difference(variance_readmitted: Column, variance_other: Column) -> Column:
    spread = F.sqrt((variance_readmitted + variance_other) / 2)
    return F.try_divide(F.col("mean_readmitted") - F.col("mean_other"), spread)


def _long(encounters: DataFrame, columns: dict[str, str], kind: str) -> DataFrame:
    pairs = [F.struct(F.lit(name).alias("characteristic"), F.col(c).cast(kind).alias("value")) for name, c in columns.items()]
    return encounters.select("readmission", F.explode(F.array(*pairs)).alias("c")).select("readmission", "c.*").where(
        F.col("value").isNotNull()
    )


def baseline_characteristics(info: DataFrame, cohort: DataFrame, person: DataFrame) -> DataFrame:
    """(characteristic, level, n_readmitted, n_other, mean_readmitted, mean_other, difference).

    Measured characteristics have the level 'all' and are compared by mean; each code of a
    coded one is a level, compared by its share among the encounters that have the
    characteristic.  `difference` is in units of the groups' root mean variance; it is null
    where either group has no variance to speak of, or both have none.
    """
    admitted = cohort.groupBy("encounter").agg(F.year(F.max("hospital_admission_time")).alias("year"))
    encounters = (
        info.join(admitted, "encounter").join(person, "person_id", "left").withColumn("age", F.col("year") - F.col("year_of_birth"))
    )
    readmitted = F.col("readmission") == 1
    value = {True: F.when(readmitted, F.col("value")), False: F.when(~readmitted, F.col("value"))}
    measured = (
        _long(encounters, {c: c for c in MEASURED}, "double")
        .groupBy("characteristic", F.lit("all").alias("level"))
        .agg(
            F.count(value[True]).alias("n_readmitted"), F.count(value[False]).alias("n_other"),
            F.avg(value[True]).alias("mean_readmitted"), F.avg(value[False]).alias("mean_other"),
            F.var_samp(value[True]).alias("_v1"), F.var_samp(value[False]).alias("_v0"),
        )
    )
    levels = _long(encounters, CODED, "long").groupBy("characteristic", "value").agg(
        F.count(value[True]).alias("n1"), F.count(value[False]).alias("n0")
    )
    whole = Window.partitionBy("characteristic")
    coded = (
        levels.withColumns({"n_readmitted": F.sum("n1").over(whole), "n_other": F.sum("n0").over(whole)})
        .withColumns({
            "level": F.col("value").cast("string"),
            "mean_readmitted": F.try_divide("n1", "n_readmitted"), "mean_other": F.try_divide("n0", "n_other"),
        })
        .withColumns({f"_v{i}": F.col(m) * (1 - F.col(m)) for i, m in ((1, "mean_readmitted"), (0, "mean_other"))})
    )
    columns = ["characteristic", "level", "n_readmitted", "n_other", "mean_readmitted", "mean_other"]
    both = measured.unionByName(coded.select(measured.columns))
    return both.select(*columns, _difference(F.col("_v1"), F.col("_v0")).alias("difference"))
