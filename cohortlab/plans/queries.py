"""Named queries: each takes (spark, tables_dir) and returns a DataFrame.

`tables_dir` is a folder with one parquet file per input table
(`unit_stays.parquet`, `measurement.parquet`, ...).  Each query builds its own
`Study`, so it can be run alone; jobs that write tables live in `plans.jobs`.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT, Settings
from cohortlab.operators import cohort as C
from cohortlab.operators import concepts as K
from cohortlab.plans.study import Study


def _study(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> Study:
    s = settings or DEFAULT.with_(as_of_year=datetime.date.today().year)
    return Study(spark, tables_dir, s)


# --- cohort ----------------------------------------------------------------------------------


def encounter_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hospital encounter with its stay attributes and number of unit rows."""
    return _study(spark, tables_dir).encounters.select(
        "encounter", "person_id", "visit_occurrence_id", "hospital_admission_time", "hospital_discharge_time",
        "kdigo", "hospital_admission", "num_units",
    )


def unit_stays_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters with defective unit rows, per problem, with the number of rows showing it."""
    return C.unit_stays_validation(_study(spark, tables_dir).tables.unit_stays)


def readmission_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters followed by the person's next encounter admitted within 30 days."""
    return _study(spark, tables_dir).readmission_labels


def days_to_next_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per encounter: the person's next encounter by number and the whole days between admissions."""
    return C.days_to_next_admission(_study(spark, tables_dir).tables.unit_stays)


def aki_condition_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kidney-injury diagnosis rows of persons who have a unit stay."""
    return _study(spark, tables_dir).aki_condition_rows


def aki_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounters linked to a kidney-injury diagnosis by visit or by a start inside the stay."""
    return _study(spark, tables_dir).aki_encounters


def in_stay_death_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kidney-injury encounters during which the patient died."""
    return _study(spark, tables_dir).in_stay_deaths


def labelled_aki_unit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit rows of kidney-injury encounters with their readmission label."""
    return _study(spark, tables_dir).labelled_unit_rows


def aki_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort: labelled kidney-injury unit rows without stays that ended in death."""
    return _study(spark, tables_dir).cohort


def cohort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts of the cohort."""
    s = _study(spark, tables_dir)
    return C.cohort_summary(s.cohort, s.tables.planned_visits)


def cohort_id_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort's distinct persons and visits."""
    return C.cohort_id_sets(_study(spark, tables_dir).cohort)


def readmission_free_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cohort stays not yet followed by another admission, per kidney-injury stage and day."""
    from cohortlab.operators.followup import followed_stays, free_share_curve

    s = _study(spark, tables_dir)
    return free_share_curve(followed_stays(s.cohort, s.tables.unit_stays, s.tables.death))


def baseline_characteristics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characteristics of readmitted and other encounters side by side."""
    from cohortlab.operators.baseline import baseline_characteristics as f

    s = _study(spark, tables_dir)
    return f(s.encounter_info, s.cohort, s.tables.person)


# --- concepts and extracts -------------------------------------------------------------------


def _common(spark: SparkSession, tables_dir: str, domain: K.Domain) -> DataFrame:
    s = _study(spark, tables_dir)
    threshold = s.thresholds()[domain.name]
    return K.common_concepts(domain, s.domain_rows()[domain.name], s.cohort, threshold)


def common_observation_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation concepts with a value for at least 30 % of cohort persons."""
    return _common(spark, tables_dir, K.OBSERVATION)


def common_measurement_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement concepts with a value in at least 30 % of cohort visits."""
    return _common(spark, tables_dir, K.MEASUREMENT)


def common_procedure_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Procedure concepts recorded in at least 10 % of cohort visits."""
    return _common(spark, tables_dir, K.PROCEDURE)


def common_condition_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition concepts diagnosed in at least 10 % of cohort visits."""
    return _common(spark, tables_dir, K.CONDITION)


def concept_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the cohort recording each concept of the four domains, without threshold."""
    return _study(spark, tables_dir).concept_prevalence


def approx_measurement_concept_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate share of cohort visits per measurement concept (HyperLogLog, 0.5 % rsd)."""
    s = _study(spark, tables_dir)
    return K.concept_prevalence(K.MEASUREMENT, s.tables.measurement, s.cohort, approximate=0.005).select(
        "measurement_concept_id", "frequency"
    )


def count_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct persons in the person table."""
    return _study(spark, tables_dir).tables.person.agg(F.count_distinct("person_id").alias("persons"))


def extract_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).extract_observations


def extract_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).extract_measurements


def extract_procedures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).extract_procedures


def extract_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).extract_conditions


def extract_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).extract_demographics


def measurement_row_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement rows of all encounters' visits by kind of value and missing time."""
    s = _study(spark, tables_dir)
    return K.measurement_row_kinds(s.tables.measurement, s.tables.unit_stays)


# --- feature blocks --------------------------------------------------------------------------


def categorical_measurement_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortlab.operators.features import categorical_measurement_counts as f

    s = _study(spark, tables_dir)
    return f(s.extract_measurements, s.cohort)


def last_categorical_measurement(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortlab.operators.features import last_categorical_measurement as f

    s = _study(spark, tables_dir)
    return f(s.extract_measurements, s.cohort)


def categorical_measurement_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).categorical_measurement_features.select("encounter", "feature", "value")


def continuous_measurement_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).continuous_measurement_stats


def measurement_day_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means of every numeric measurement over each cohort stay, gaps carried forward."""
    from cohortlab.operators.series import measurement_day_series as f

    s = _study(spark, tables_dir)
    return f(s.extract_measurements, s.cohort)


def last_observation_before_discharge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).last_observation


def observation_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).observation_features.select("encounter", "feature", "value")


def procedure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).procedure_counts


def condition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).condition_counts


def demographic_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age (as of the current calendar year) and race/ethnicity/gender indicators per cohort person."""
    return _study(spark, tables_dir).demographic_features.select("person_id", "feature", "value")


def encounter_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).encounter_info


def continuous_feature_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).continuous_block


def feature_scaling_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).scaling_parameters


def categorical_feature_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).categorical_block


def readmission_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).feature_matrix


def feature_matrix_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortlab.operators.assemble import wide_rows

    s = _study(spark, tables_dir)
    return wide_rows(s.feature_rows, s.feature_names)


def feature_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).feature_catalog


def feature_catalog_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement and observation features by source, with bedside readings among the observations."""
    from cohortlab.operators.assemble import catalog_of_sources
    from cohortlab.operators.features import continuous_measurement_cells
    from cohortlab.sources.tables import TablesWithBedside

    s = _study(spark, tables_dir)
    s.tables = TablesWithBedside(spark, tables_dir)
    cells = ["encounter", "feature", "value"]
    measured = continuous_measurement_cells(s.continuous_measurement_stats).select(cells)
    return catalog_of_sources(measured.unionByName(s.categorical_measurement_features.select(cells)), s.observation_features)


# --- selection ------------------------------------------------------------------------------


def univariate_logit_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-variable logistic fit of readmission without intercept, per feature."""
    return _study(spark, tables_dir).univariate_logit


def univariate_logit_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features individually associated with readmission at p <= 0.001."""
    return _study(spark, tables_dir).univariate_selected


def feature_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """|Pearson r| of every pair of univariately selected features."""
    return _study(spark, tables_dir).correlation_pairs


def correlation_prune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected features left after dropping the earlier one of every highly correlated pair."""
    return _study(spark, tables_dir).pruned


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded, repeatable 80/20 assignment of the feature table's encounters."""
    return _study(spark, tables_dir).split


def forest_importance_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pruned features with forest importance at least the mean importance."""
    return _study(spark, tables_dir).forest_selected


def top_importance_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 150 pruned features with the largest forest importance, ranked."""
    return _study(spark, tables_dir).top_importances


# --- models ---------------------------------------------------------------------------------


def logistic_readmission_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).test_scores("logistic")


def forest_readmission_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).test_scores("forest")


def neural_readmission_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).test_scores("neural")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortlab.operators.metrics import roc_auc as f

    return f(_study(spark, tables_dir).all_test_scores)


def roc_curve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortlab.operators.metrics import roc_curve as f

    return f(_study(spark, tables_dir).all_test_scores)


def training_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortlab.operators.metrics import accuracy as f

    return f(_study(spark, tables_dir).all_train_scores)


def model_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted and observed readmission in ten risk groups of each model's test encounters."""
    from cohortlab.operators.metrics import calibration

    return calibration(_study(spark, tables_dir).all_test_scores)


def forward_feature_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedy forward selection of pruned features for an L2 logistic model by 5-fold accuracy."""
    return _study(spark, tables_dir).forward_selected
