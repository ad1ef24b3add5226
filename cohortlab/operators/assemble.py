"""Assemble the feature blocks into one complete feature table.

The table stays long — (encounter, feature, value) — which is how Spark
handles a data-dependent, possibly wide column set without a giant schema.
Blocks:

* continuous: numbers of the last observation, measurement statistics and
  the categorical-measurement features; empty features dropped, gaps filled
  with the feature mean, then z-scored over all cohort encounters;
* categorical: observation indicators, procedure and condition counts;
  absent cells are 0 and nothing is scaled;
* info: encounter attributes, care-unit indicators and demographics.

A block's output is complete: one row per (encounter, feature).  The grid is
built by exploding the block's feature list (collected once; its length is
bounded by the concept vocabulary, not by the number of rows) against the
encounters, then left-joining the present cells, so no cartesian join is
planned.  Means and deviations are per-feature aggregates computed from the
present cells only: filling with the mean adds nothing to the sum of squared
deviations, so the deviation over all N encounters is sqrt(M2 / (N - 1)).
"""

from __future__ import annotations

import json
import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

# executors need numpy and pyarrow but not this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

META = ["feature", "block", "source", "statistic", "concept_id", "value_concept_id"]


def feature_list(cells: DataFrame) -> list[str]:
    """Distinct feature names of a cell table, sorted (a small, vocabulary-bounded list)."""
    return sorted(r[0] for r in cells.select("feature").distinct().collect())


def grid(encounters: DataFrame, features: list[str]) -> DataFrame:
    """One row per (encounter, feature) for the given feature names."""
    if not features:
        schema = T.StructType(
            [encounters.schema["encounter"], T.StructField("feature", T.StringType())]
        )
        return encounters.sparkSession.createDataFrame([], schema)
    return encounters.select("encounter", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))


def _listed(features: list[Row]) -> Column:
    """Rows of FEATURE_STATE, a vocabulary-bounded list, as one array to explode on each encounter."""
    fields = "array<struct<feature:string,block:string,mean:double,std:double>>"
    return F.explode(F.from_json(F.lit(json.dumps([f.asDict() for f in features])), fields))


def _count_rows(df: DataFrame) -> Column:
    """Row count of `df` as a scalar subquery (computed once, no join)."""
    return df.agg(F.count(F.lit(1))).scalar()


# --- continuous block ------------------------------------------------------------------------


def continuous_cells(
    obs_features: DataFrame, meas_cells: DataFrame, cat_meas_features: DataFrame, cat_names: list[str]
) -> DataFrame:
    """Present cells of the continuous block with their description.

    The categorical-measurement features `cat_names` are completed with 0 over the
    encounters that have any (their absent cells are zeros, not gaps).
    """
    cols = ["encounter", "feature", "value", "source", "statistic", "concept_id", "value_concept_id"]
    obs_num = obs_features.where(F.col("block") == "continuous").select(*cols)
    cat_desc = cat_meas_features.select("feature", "source", "statistic", "concept_id", "value_concept_id").dropDuplicates(["feature"])
    # what an encounter lacks is made from its own cells: these are few, but each can stand for
    # many that are made of it, so the number of tasks follows their count
    tasks = math.ceil(max(cat_meas_features.count(), 1) / 100_000)
    lacking = F.array_except(F.array(*[F.lit(n) for n in cat_names]).cast("array<string>"), F.collect_set("feature"))
    zeros = cat_meas_features.repartition(tasks, "encounter").groupBy("encounter").agg(lacking.alias("_lacking")).select(
        "encounter", F.explode("_lacking").alias("feature"), F.lit(0.0).alias("value")
    ).join(F.broadcast(cat_desc), "feature", "left").select(*cols)
    present = cat_meas_features.where(F.col("feature").isin(cat_names)).withColumn("value", F.coalesce("value", F.lit(0.0))).select(*cols)
    return obs_num.unionByName(meas_cells.select(*cols)).unionByName(present).unionByName(zeros)


def scaling_parameters(cells: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per feature with a present cell: n_present, mean, deviation after mean-filling, kept."""
    per = cells.groupBy("feature").agg(
        F.count("value").alias("n_present"),
        F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count("value")).alias("_m2"),
    ).where(F.col("n_present") > 0)
    j = per.withColumn("_n", _count_rows(encounters.select("encounter").distinct()))
    std = F.when(F.col("_n") > 1, F.sqrt(F.col("_m2") / (F.col("_n") - F.lit(1)).cast("double")))
    return j.select(
        "feature", F.col("n_present").cast("bigint").alias("n_present"), "mean", std.alias("std"),
        F.coalesce(std > 0, F.lit(False)).alias("kept"),
    )


def continuous_block(cells: DataFrame, encounters: DataFrame, params: DataFrame | None = None) -> DataFrame:
    """One row per (encounter, kept feature): (x - mean) / std, a gap scoring exactly 0."""
    params = params if params is not None else scaling_parameters(cells, encounters)
    kept = params.where("kept").select("feature", "mean", "std").orderBy("feature").collect()
    g = encounters.select("encounter").distinct().select("encounter", _listed(kept).alias("_f")).select("encounter", "_f.*")
    j = g.join(cells.select("encounter", "feature", "value"), ["encounter", "feature"], "left")
    x = F.coalesce(F.col("value"), F.col("mean"))
    return j.select("encounter", "feature", ((x - F.col("mean")) / F.col("std")).alias("value"))


# --- categorical block -----------------------------------------------------------------------


def categorical_cells(obs_features: DataFrame, proc_cells: DataFrame, cond_cells: DataFrame) -> DataFrame:
    cols = ["encounter", "feature", "value", "source", "statistic", "concept_id", "value_concept_id"]
    obs_ind = obs_features.where(F.col("block") == "categorical").select(*cols)
    return obs_ind.unionByName(proc_cells.select(*cols)).unionByName(cond_cells.select(*cols))


def categorical_block(cells: DataFrame, encounters: DataFrame) -> DataFrame:
    """One row per (encounter, feature seen anywhere): the value, or 0 where absent."""
    names = feature_list(cells)
    g = grid(encounters.select("encounter").distinct(), names)
    j = g.join(cells.select("encounter", "feature", "value"), ["encounter", "feature"], "left")
    return j.select("encounter", "feature", F.coalesce(F.col("value"), F.lit(0.0)).alias("value"))


# --- whole table -----------------------------------------------------------------------------

INFO_FEATURES = ["readmission", "length_of_stay", "num_units", "num_previous_encounters", "hospital_admission", "kdigo"]
STANDARDISED = ["age", "length_of_stay", "num_units"]

#: What is learned from encounters and applied to these or later ones; one row per feature.
FEATURE_STATE = "feature string, block string, mean double, std double"


def _described(info: DataFrame, demographics: DataFrame) -> DataFrame:
    """Encounters of `info` whose person has demographic features, with `age` and the names of the others."""
    persons = demographics.groupBy("person_id").agg(
        F.max(F.when(F.col("feature") == "age", F.col("value"))).alias("age"),
        F.collect_set(F.when(F.col("feature") != "age", F.col("feature"))).alias("_codes"),
    )
    return info.join(persons, "person_id")


def learn_features(info: DataFrame, demographics: DataFrame, scaling: DataFrame, categorical: DataFrame) -> DataFrame:
    """FEATURE_STATE of the whole feature table, learned from the given encounters.

    Attributes of the encounter or the person have the block 'info'; age, length_of_stay and
    num_units are standardised, which needs a deviation above 0.  Attributes that are NULL on
    every encounter are no features.
    """
    columns = [*INFO_FEATURES, "age"]
    stats = _described(info, demographics).agg(*[
        F.struct(F.lit(c).alias("feature"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std")).alias(c) for c in columns
    ])
    attributes = stats.select(F.explode(F.array(*columns)).alias("s")).select("s.*").where(F.col("mean").isNotNull())
    standardised = F.col("feature").isin(STANDARDISED)
    null = F.lit(None).cast("double")
    parts = [
        attributes.where(~standardised | (F.col("std") > 0)).select(
            "feature", F.lit("info").alias("block"), "mean", F.when(standardised, F.col("std")).alias("std")
        ),
        info.where(F.col("careunit").isNotNull()).select(F.concat(F.lit("unit_"), "careunit"), F.lit("unit"), null, null).distinct(),
        demographics.where(F.col("feature") != "age").select("feature", F.lit("person"), null, null).distinct(),
        scaling.where("kept").select("feature", F.lit("continuous"), "mean", "std"),
        categorical.select("feature", F.lit("categorical"), null, null).distinct(),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def _value(f: Row, fill: bool) -> Column:
    """An encounter's value of an attribute, a care unit or a code of the person."""
    if f.block == "unit":
        return F.coalesce((F.concat(F.lit("unit_"), "careunit") == f.feature).cast("double"), F.lit(0.0))
    if f.block == "person":
        return F.array_contains("_codes", f.feature).cast("double")
    value = F.col(f.feature).cast("double")
    if fill:
        value = F.coalesce(value, F.lit(f.mean))
    return value if f.std is None else (value - F.lit(f.mean)) / F.lit(f.std)


def in_order(features: list[Row]) -> list[Row]:
    """Rows of FEATURE_STATE in the order in which `feature_rows` lists their values."""
    return sorted(features, key=lambda f: (f.block in ("continuous", "categorical"), f.block, f.feature))


def _completed(means: list[float | None], stds: list[float | None]):
    """Function of encounters' rows: `measured` has a value for each feature, made of those `found` at some `places`.

    A feature with a deviation is scaled, and a gap counts as its mean; without one, a gap is 0.
    """
    scaled = np.array([s is not None for s in stds])
    mean = np.array([m if s is not None else 0.0 for m, s in zip(means, stds)], float)
    std = np.array([1.0 if s is None else s for s in stds], float)
    width = len(stds)

    def run(batches):
        for whole in batches:
            step = max(1, 4_000_000 // width)
            for batch in (whole.slice(at, step) for at in range(0, whole.num_rows, step)):
                found = batch.column("found").flatten()
                row = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(batch.column("found")), 0))
                at = row * width + batch.column("places").flatten().to_numpy(zero_copy_only=False)
                values = np.full(batch.num_rows * width, np.nan)
                # a name that two sources produce has a cell of each: the smaller value counts, a missing one before all
                np.fmin.at(values, at, found.to_numpy(zero_copy_only=False))
                gap = np.ones(len(values), bool)
                gap[at] = False
                gap[at[found.is_null().to_numpy(zero_copy_only=False)]] = True
                values, gap = values.reshape(-1, width), gap.reshape(-1, width)
                values = np.where(scaled, (np.where(gap, mean, values) - mean) / std, np.where(gap, 0.0, values))
                offsets = pa.array(np.arange(0, values.size + 1, width), pa.int32())
                measured = pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], measured], [*batch.schema.names[:3], "measured"])

    return run


def feature_rows(
    info: DataFrame, demographics: DataFrame, continuous: DataFrame, categorical: DataFrame, features: list[Row], fill: bool = False
) -> DataFrame:
    """(encounter, person_id, values): the complete features of the encounters in `info`, one row each.

    `features` are rows of FEATURE_STATE, learned from these encounters or from others: means
    and deviations are theirs, features they don't name are ignored, and those without a cell
    here are complete all the same.  Encounters count if their person has demographic features.
    With `fill`, missing encounter attributes take the learned mean as well.

    Only present cells are shuffled, as positions in the feature list, which is bounded by the
    concept vocabulary; what is missing is added within the encounter's row.
    """
    encounters = _described(info, demographics)
    features = in_order(features)
    narrow = [f for f in features if f.block in ("info", "unit", "person")]
    measured = features[len(narrow):]
    attributes = F.array(*[_value(f, fill) for f in narrow]).cast("array<double>")
    if not measured:
        return encounters.select("encounter", "person_id", attributes.alias("values"))
    places = [(f.block, f.feature, i) for i, f in enumerate(measured)]
    known = info.sparkSession.createDataFrame(places, "block string, feature string, _i int")
    cells = continuous.select("encounter", F.lit("continuous").alias("block"), "feature", "value").unionByName(
        categorical.select("encounter", F.lit("categorical").alias("block"), "feature", "value")
    )
    present = (
        cells.join(F.broadcast(known), ["block", "feature"]).select("encounter", "_i", "value")
        .repartition("encounter").groupBy("encounter").agg(F.collect_list(F.struct("_i", "value")).alias("_cells"))
    )
    rows = encounters.join(present, "encounter", "left").select(
        "encounter", "person_id", attributes.alias("attributes"), F.col("_cells._i").alias("places"), F.col("_cells.value").alias("found")
    )
    kept = T.StructType([*rows.schema.fields[:3], T.StructField("measured", T.ArrayType(T.DoubleType()))])
    complete = rows.mapInArrow(_completed([f.mean for f in measured], [f.std for f in measured]), kept)
    return complete.select("encounter", "person_id", F.concat("attributes", "measured").alias("values"))


def long_form(rows: DataFrame, names: list[str]) -> DataFrame:
    """(encounter, person_id, feature, value) of `feature_rows`; `names` are the features in its order."""
    listed = F.array(*[F.lit(n) for n in names]).cast("array<string>")
    return rows.select("encounter", "person_id", F.posexplode("values").alias("_i", "value")).select(
        "encounter", "person_id", F.get(listed, F.col("_i")).alias("feature"), "value"
    )


def info_catalog(info: DataFrame, demographics: DataFrame) -> DataFrame:
    """Description of the info-block features (encounter attributes, care units, demographics)."""
    spark = info.sparkSession
    schema = "feature string, block string, source string, statistic string, concept_id bigint, value_concept_id bigint"
    fixed = spark.createDataFrame([(f, "info", "encounter", f, None, None) for f in INFO_FEATURES], schema)
    units = info.where(F.col("careunit").isNotNull()).select(
        F.concat(F.lit("unit_"), F.col("careunit")).alias("feature"), F.lit("info").alias("block"),
        F.lit("encounter").alias("source"), F.lit("unit").alias("statistic"),
        F.lit(None).cast("bigint").alias("concept_id"), F.lit(None).cast("bigint").alias("value_concept_id"),
    ).distinct()
    demo = demographics.select(
        "feature", F.lit("info").alias("block"), F.lit("person").alias("source"), "statistic", "concept_id",
        F.lit(None).cast("bigint").alias("value_concept_id"),
    ).distinct()
    return fixed.unionByName(units).unionByName(demo)


def catalog_of_sources(measurements: DataFrame, observations: DataFrame) -> DataFrame:
    """(feature, source, block, statistic, concept_id, value_concept_id, shared, encounters) of two cell tables.

    Both sources can produce the same name, where one code stands for a measurement and an
    observation; it then has a row for each, and `shared` is true.  Features without a value in
    any encounter are left out.
    """
    cells = measurements.select("encounter", "feature", "value", F.lit("measurement").alias("source")).unionByName(
        observations.select("encounter", "feature", "value", F.lit("observation").alias("source"))
    )
    counted = cells.where(F.col("value").isNotNull()).groupBy("feature", "source").agg(F.count_distinct("encounter").alias("encounters"))
    names = counted.groupBy("feature").agg((F.count("*") > 1).alias("shared"))
    parts = F.split("feature", "_")
    code = F.try_element_at(parts, F.lit(3)).cast("long")
    indicator = (F.col("source") == "observation") & code.isNotNull()
    return counted.join(names, "feature").select(
        "feature", "source", F.when(indicator, "categorical").otherwise("continuous").alias("block"), parts[0].alias("statistic"),
        F.try_element_at(parts, F.lit(2)).cast("long").alias("concept_id"), code.alias("value_concept_id"), "shared", "encounters",
    )


def block_catalog(cells: DataFrame, block: str) -> DataFrame:
    return cells.select(
        "feature", F.lit(block).alias("block"), "source", "statistic", "concept_id", "value_concept_id"
    ).dropDuplicates(["feature"])


def indexed_wide(long: DataFrame, keys: list[str], features: list[str], value: str = "value") -> DataFrame:
    """Pivot (keys..., feature, value) rows to one row per key with a column `_f<i>` for
    the i-th name of `features` (NULL where the cell is absent).

    The pivot runs on the feature's position, not its name: names that differ only in
    letter case (care units spelled "Medical ICU" and "MEDICAL ICU") are different
    features, but Spark resolves column names without regard to case.  The position
    table is the feature list the caller already holds, so broadcasting it is bounded.
    """
    n = len(features)
    if n == 0:
        return long.select(*keys).distinct()
    index = long.sparkSession.createDataFrame(list(enumerate(features)), "_fi int, feature string")
    # one shuffle by key serves both steps of the pivot
    cells = long.join(F.broadcast(index), "feature").select(*keys, "_fi", value).repartition(*keys)
    pivoted = cells.groupBy(*keys).pivot("_fi", list(range(n))).agg(F.first(value))
    return pivoted.select(*keys, *[F.col(f"`{i}`").alias(f"_f{i}") for i in range(n)])


def column_names(features: list[str], taken: list[str]) -> list[str]:
    """A column name for each feature, different from all others and from `taken` without regard to case.

    Spark can't write a table with columns "unit_ICU" and "unit_icu".  The first of such
    features, in the order given, keeps its name; the next ones end in "__2", "__3", ...
    """
    used, out = {t.lower() for t in taken}, []
    for feature in features:
        name, n = feature, 1
        while name.lower() in used:
            n += 1
            name = f"{feature}__{n}"
        used.add(name.lower())
        out.append(name)
    return out


def wide(matrix: DataFrame, features: list[str] | None = None) -> DataFrame:
    """One row per encounter and one column per feature, named by `column_names`."""
    features = features if features is not None else feature_list(matrix)
    keys = ["encounter", "person_id"]
    names = column_names(features, keys)
    return indexed_wide(matrix, keys, features).select(*keys, *[F.col(f"_f{i}").alias(n) for i, n in enumerate(names)])


def wide_rows(rows: DataFrame, names: list[str]) -> DataFrame:
    """The table of `wide` from `feature_rows`, without a shuffle; `names` are the features in its order."""
    keys, features = ["encounter", "person_id"], sorted(set(names))
    columns = zip(features, column_names(features, keys))
    return rows.select(*keys, *[F.get("values", F.lit(names.index(f))).alias(column) for f, column in columns])


def column_description(table: DataFrame, features: list[str]) -> DataFrame:
    """(feature, column_name, present, smallest, largest) of a table made by `wide` for `features`.

    All columns are summed up in one pass over the table.
    """
    keys = ["encounter", "person_id"]
    names = column_names(features, keys)
    if not names:
        return table.sparkSession.createDataFrame([], "feature string, column_name string, present long, smallest double, largest double")
    columns = table.toDF(*keys, *[f"_f{i}" for i in range(len(names))])  # names may hold any character
    summed = columns.agg(*[
        F.struct(
            F.lit(feature).alias("feature"), F.lit(name).alias("column_name"), F.count(f"_f{i}").alias("present"),
            F.min(f"_f{i}").alias("smallest"), F.max(f"_f{i}").alias("largest"),
        ).alias(f"_s{i}")
        for i, (feature, name) in enumerate(zip(features, names))
    ])
    return summed.select(F.explode(F.array(*summed.columns)).alias("s")).select("s.*")
