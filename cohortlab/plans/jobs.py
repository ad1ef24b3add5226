"""Jobs that write tables: each takes (spark, tables_dir, out_dir=None).

Without `out_dir` a job writes into a fresh folder under the session's work
folder (`spark.checkpoint.dir`).  Every write replaces earlier output at the
same path, and the multi-stage jobs resume from stages written completely
before, so a job stopped half way and run again with the same `out_dir` gives
the same tables.
"""

from __future__ import annotations

import datetime
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.config import DEFAULT, Settings
from cohortlab.operators import cohort as C
from cohortlab.operators import creatinine as Cr
from cohortlab.operators import metrics as Me
from cohortlab.operators import models as M
from cohortlab.operators import quality as Q
from cohortlab.operators import recovery as Re
from cohortlab.operators import sequences as Se
from cohortlab.operators.assemble import column_description, wide_rows
from cohortlab.operators.deidentify import released
from cohortlab.operators.drift import measurement_drift as drift_of
from cohortlab.operators.matching import matched_stays
from cohortlab.operators.refresh import cohort_changes
from cohortlab.operators.selection import LABEL, to_vectors
from cohortlab.plans.study import Study
from cohortlab.plans.validation import PartOfStudy, learn_readmission, score_readmission
from cohortlab.sources.files import read_csv, read_stage, run_dir, write_csv, write_table
from cohortlab.sources.tables import SCHEMAS, Tables, TablesBefore

COHORT_SCHEMA = T.StructType(
    SCHEMAS["unit_stays"].fields + [T.StructField("readmission", T.IntegerType(), True)]
)


def _settings(settings: Settings | None) -> Settings:
    return settings or DEFAULT.with_(as_of_year=datetime.date.today().year)


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return (out_dir or run_dir(spark, job)).rstrip("/")


def _study(spark, tables_dir, out_dir, settings=None) -> Study:
    return Study(spark, tables_dir, _settings(settings), out_dir=out_dir, resume=out_dir is not None)


def cohort_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cohort as headed CSV text and return it read back with the cohort's schema."""
    out = _out(spark, out_dir, "cohort_csv")
    study = _study(spark, tables_dir, out)
    path = f"{out}/aki_cohort_csv"
    write_csv(study.cohort, path)
    return read_csv(spark, path, COHORT_SCHEMA)


def cohort_extract_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five cohort extracts as parquet tables; one row per extract with its row count."""
    study = _study(spark, tables_dir, _out(spark, out_dir, "extracts"))
    parts = {
        "observations": study.extract_observations,
        "measurements": study.extract_measurements,
        "procedures": study.extract_procedures,
        "conditions": study.extract_conditions,
        "demographics": study.extract_demographics,
    }
    out = None
    for name, df in parts.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("extract"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def common_concepts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the common-concept table of the four domains for the extract job and return it."""
    study = _study(spark, tables_dir, _out(spark, out_dir, "concepts"))
    return study.common_concepts


def unit_stays_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report defective unit rows per (encounter, problem) and write those rows to a quarantine table.

    The rows are reported, not removed: the cohort is built from the export as it is.
    """
    out = _out(spark, out_dir, "validation")
    study = _study(spark, tables_dir, out)
    units = study.tables.unit_stays
    write_table(C.defective_unit_rows(units), f"{out}/quarantine_unit_rows")
    return write_table(C.unit_stays_validation(units), f"{out}/unit_stays_problems")


def warehouse_tables_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count the defective rows of the clinical event tables per table and problem.

    Writes those rows with their problem to `quarantine_<table>`; the tables stay as they are.
    """
    out = _out(spark, out_dir, "validation")
    tables = Tables(spark, tables_dir)
    problems = None
    for table in Q.EVENT_TABLES:
        events = getattr(tables, table.name)
        found = write_table(Q.event_problems(events, table, tables.person, tables.unit_stays), f"{out}/problems_{table.name}")
        write_table(Q.defective_events(events, table, found), f"{out}/quarantine_{table.name}")
        named = found.withColumn("table_name", F.lit(table.name))
        problems = named if problems is None else problems.unionByName(named)
    return write_table(Q.problem_counts(problems), f"{out}/problem_counts")


def recovered_visit_ids(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find the visits of encounters whose visit id the export lost; write `unit_stays` with them filled in."""
    out = _out(spark, out_dir, "recovery")
    tables = Tables(spark, tables_dir)
    events = None
    for table in Q.EVENT_TABLES:
        part = getattr(tables, table.name).select("person_id", "visit_occurrence_id", F.col(table.time).alias("time"))
        events = part if events is None else events.unionByName(part)
    candidates = write_table(Re.visit_candidates(tables.unit_stays, events), f"{out}/visit_candidates")
    found = write_table(Re.recovered_visits(tables.unit_stays, candidates), f"{out}/recovered_visits")
    write_table(Re.with_recovered_visits(tables.unit_stays, found), f"{out}/unit_stays.parquet")
    return found


def cohort_refresh(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, settings: Settings | None = None,
    known_until: datetime.datetime = datetime.datetime(2023, 1, 1),
) -> DataFrame:
    """Rebuild the cohort from the whole delivery and list what changed since the rows before `known_until`.

    Writes the refreshed cohort, the earlier one under `before`, and the changes.
    """
    out = _out(spark, out_dir, "refresh")
    new = _study(spark, tables_dir, out, settings)
    known = TablesBefore(spark, tables_dir, known_until)
    old = Study(spark, tables_dir, _settings(settings), out_dir=f"{out}/before", resume=out_dir is not None, tables=known)
    return write_table(cohort_changes(old.cohort, new.cohort), f"{out}/cohort_changes")


def readmission_feature_matrix(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the feature table from the written extracts and write it keyed by encounter."""
    study = _study(spark, tables_dir, _out(spark, out_dir, "features"))
    return study.feature_matrix


def feature_table_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide feature table and, beside it, a description of its columns as read back."""
    out = _out(spark, out_dir, "feature_table")
    study = _study(spark, tables_dir, out)
    table = write_table(wide_rows(study.feature_rows, study.feature_names), f"{out}/feature_table")
    features = sorted(set(study.feature_names))
    return write_table(column_description(table, features), f"{out}/feature_columns")


def creatinine_injury_stages(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, concept: int = Cr.CREATININE
) -> DataFrame:
    """Kidney injury by rises in creatinine, with its onset, beside the recorded stage and diagnosis; writes the stages."""
    out = _out(spark, out_dir, "creatinine")
    study = _study(spark, tables_dir, out)
    readings = Cr.creatinine_readings(study.tables.measurement, concept)
    return write_table(Cr.injury_stages(readings, study.tables.unit_stays, study.aki_encounters), f"{out}/injury_stages")


def measurement_drift(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None,
    split_time: datetime.datetime = datetime.datetime(2022, 1, 1),
) -> DataFrame:
    """How far each measurement has moved, quarter by quarter, since the readings before `split_time`; writes the distances."""
    out = _out(spark, out_dir, "drift")
    return write_table(drift_of(Tables(spark, tables_dir).measurement, split_time), f"{out}/measurement_drift")


def stay_event_sequences(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write everything recorded during each cohort stay as one list of codes, and the codes with their counts."""
    out = _out(spark, out_dir, "sequences")
    study = _study(spark, tables_dir, out)
    t = study.tables
    events = Se.coded_events(t.condition_occurrence, t.measurement, t.observation, t.procedure_occurrence)
    sequences = write_table(Se.event_sequences(study.cohort, events), f"{out}/sequences")
    write_table(Se.vocabulary(sequences), f"{out}/vocabulary")
    return sequences


def matched_comparison_stays(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pair patients with kidney injury with similar ones without it; writes the pairs and each side's readmitted share."""
    out = _out(spark, out_dir, "matching")
    study = _study(spark, tables_dir, out)
    t = study.tables
    pairs = write_table(
        matched_stays(t.unit_stays, study.aki_encounters, t.death, t.person, study.readmission_labels), f"{out}/pairs"
    )
    shares = [F.avg(c).alias(c) for c in ("case_readmitted", "control_readmitted")]
    write_table(pairs.agg(F.count("*").alias("pairs"), *shares), f"{out}/readmitted_shares")
    return pairs


def deidentified_cohort_release(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, key: str | None = None
) -> DataFrame:
    """Write the cohort and its extracts with replaced ids and shifted dates; return the cohort.

    The same key gives the same ids and shifts.  Without one, a key is drawn and forgotten, so
    the release can't be joined with any other.  Tables with real ids stay in the work folder.
    """
    out = _out(spark, out_dir, "release")
    key = key or secrets.token_hex(32)
    study = _study(spark, tables_dir, None)
    extracts = {
        "observations": study.extract_observations, "measurements": study.extract_measurements,
        "procedures": study.extract_procedures, "conditions": study.extract_conditions, "demographics": study.extract_demographics,
    }
    for name, rows in extracts.items():
        write_table(released(rows, key, ("value_as_string", "location_id")), f"{out}/{name}")
    cohort = released(study.cohort, key).select(
        "patient", "stay", "visit", "hospital_admission_time", "hospital_discharge_time", "careunit", "kdigo",
        "hospital_admission", "readmission",
    )
    return write_table(cohort, f"{out}/cohort")


def feature_selection_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Univariate filter, correlation prune and forest selection over the written feature table.

    Writes the univariate statistics, the pruned list and the final list with importances.
    """
    study = _study(spark, tables_dir, _out(spark, out_dir, "selection"))
    study.univariate_logit
    study.pruned
    return study.forest_selected


def export_features_labels(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, settings: Settings | None = None
) -> DataFrame:
    """Write the selected features (X) and the labels (y), both keyed by encounter; return X."""
    out = _out(spark, out_dir, "export")
    study = _study(spark, tables_dir, out, settings)
    m = study.feature_cells
    x = m.join(F.broadcast(study.forest_selected.select("feature")), "feature", "left_semi").select(
        "encounter", "feature", "value"
    )
    y = m.where(F.col("feature") == LABEL).select("encounter", F.col("value").cast("int").alias("readmission"))
    write_table(y, f"{out}/y")
    return write_table(x, f"{out}/X")


def readmission_model_training(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, settings: Settings | None = None
) -> DataFrame:
    """Train the three models on the exported tables, save them, write their test scores and
    the metrics table; return (model, n_test, n_positive, auc)."""
    s = _settings(settings)
    out = _out(spark, out_dir, "models")
    export_features_labels(spark, tables_dir, out, s)
    x, y = read_stage(spark, f"{out}/X"), read_stage(spark, f"{out}/y")
    features = sorted(r[0] for r in x.select("feature").distinct().collect())
    split = M.train_test_split(y, s.test_share, s.seed)
    labels = y.select("encounter", F.lit(LABEL).alias("feature"), F.col("readmission").cast("double").alias("value"))
    data = write_table(to_vectors(x.unionByName(labels), features).join(split, "encounter"), f"{out}/model_vectors")
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    n_train = train.count()
    est = {
        "logistic": M.logistic(n_train, s.logistic_c),
        "forest": M.forest(s.forest_trees, s.seed),
        "neural": M.neural(len(features), s.neural_hidden, s.neural_epochs, s.seed),
    }
    scores = None
    for name, model in M.fit_all(est, train, s).items():
        M.save(model, spark, f"{out}/model_{name}")
        part = M.score(model, test).select(F.lit(name).alias("model"), "encounter", "label", "score")
        scores = part if scores is None else scores.unionByName(part)
    scores = write_table(scores, f"{out}/test_scores")
    counts = scores.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_test"), F.sum(F.col("label")).cast("bigint").alias("n_positive")
    )
    metrics = counts.join(Me.roc_auc(scores), "model", "left").select("model", "n_test", "n_positive", "auc")
    return write_table(metrics, f"{out}/metrics")


def temporal_validation(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, settings: Settings | None = None,
    split_time: datetime.datetime = datetime.datetime(2022, 1, 1),
) -> DataFrame:
    """Learn the readmission model from encounters admitted before `split_time`, score those admitted later.

    Writes the learned state to `state` (see `plans.validation`), the scores and the area
    under their ROC curve; returns the scores (encounter, label, score).
    """
    out = _out(spark, out_dir, "temporal")
    whole = _study(spark, tables_dir, out, settings)
    learn_readmission(PartOfStudy(whole, split_time, later=False), f"{out}/state")
    scores = write_table(score_readmission(PartOfStudy(whole, split_time, later=True), f"{out}/state"), f"{out}/later_scores")
    write_table(Me.roc_auc(scores.withColumn("model", F.lit("logistic"))), f"{out}/later_auc")
    return scores
