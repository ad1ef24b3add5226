"""Each relational query equals its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest
from compare import diff, duck
from conftest import data_dir
from pyspark.sql import functions as F

from cohortlab.plans import followup_sql as U
from cohortlab.plans import jobs as J
from cohortlab.plans import queries as Q
from cohortlab.plans import reference_sql as R

def _joined_sequences(spark, tables_dir):
    """Lists as texts, which compare alike in both engines."""
    lists = J.stay_event_sequences(spark, tables_dir)
    texts = [F.when(F.size(c) > 0, F.array_join(F.col(c).cast("array<string>"), " ")).alias(c) for c in ("codes", "days")]
    return lists.select("encounter", *texts)


CASES = {
    "encounter_table": (Q.encounter_table, R.ENCOUNTER_TABLE_SQL),
    "unit_stays_validation": (J.unit_stays_validation, R.UNIT_STAYS_VALIDATION_SQL),
    "readmission_labels": (Q.readmission_labels, R.READMISSION_LABELS_SQL),
    "days_to_next_admission": (Q.days_to_next_admission, R.DAYS_TO_NEXT_ADMISSION_SQL),
    "aki_condition_rows": (Q.aki_condition_rows, R.AKI_CONDITION_ROWS_SQL),
    "aki_encounters": (Q.aki_encounters, R.AKI_ENCOUNTERS_SQL),
    "in_stay_death_encounters": (Q.in_stay_death_encounters, R.IN_STAY_DEATH_ENCOUNTERS_SQL),
    "labelled_aki_unit_rows": (Q.labelled_aki_unit_rows, R.LABELLED_AKI_UNIT_ROWS_SQL),
    "aki_cohort": (Q.aki_cohort, R.AKI_COHORT_SQL),
    "cohort_summary": (Q.cohort_summary, R.COHORT_SUMMARY_SQL),
    "cohort_id_sets": (Q.cohort_id_sets, R.COHORT_ID_SETS_SQL),
    "cohort_csv_export": (J.cohort_csv_export, R.AKI_COHORT_SQL),
    "concept_prevalence": (Q.concept_prevalence, R.CONCEPT_PREVALENCE_SQL),
    "common_concepts": (J.common_concepts, R.COMMON_CONCEPTS_SQL),
    "common_observation_concepts": (Q.common_observation_concepts, R.COMMON_OBSERVATION_CONCEPTS_SQL),
    "common_measurement_concepts": (Q.common_measurement_concepts, R.COMMON_MEASUREMENT_CONCEPTS_SQL),
    "common_procedure_concepts": (Q.common_procedure_concepts, R.COMMON_PROCEDURE_CONCEPTS_SQL),
    "common_condition_concepts": (Q.common_condition_concepts, R.COMMON_CONDITION_CONCEPTS_SQL),
    "count_persons": (Q.count_persons, R.COUNT_PERSONS_SQL),
    "measurement_row_kinds": (Q.measurement_row_kinds, R.MEASUREMENT_ROW_KINDS_SQL),
    "extract_observations": (Q.extract_observations, R.EXTRACT_OBSERVATIONS_SQL),
    "extract_measurements": (Q.extract_measurements, R.EXTRACT_MEASUREMENTS_SQL),
    "extract_procedures": (Q.extract_procedures, R.EXTRACT_PROCEDURES_SQL),
    "extract_conditions": (Q.extract_conditions, R.EXTRACT_CONDITIONS_SQL),
    "extract_demographics": (Q.extract_demographics, R.EXTRACT_DEMOGRAPHICS_SQL),
    "cohort_extract_tables": (J.cohort_extract_tables, R.COHORT_EXTRACT_TABLES_SQL),
    "categorical_measurement_counts": (Q.categorical_measurement_counts, R.CATEGORICAL_MEASUREMENT_COUNTS_SQL),
    "last_categorical_measurement": (Q.last_categorical_measurement, R.LAST_CATEGORICAL_MEASUREMENT_SQL),
    "categorical_measurement_features": (Q.categorical_measurement_features, R.CATEGORICAL_MEASUREMENT_FEATURES_SQL),
    "continuous_measurement_stats": (Q.continuous_measurement_stats, R.CONTINUOUS_MEASUREMENT_STATS_SQL),
    "last_observation_before_discharge": (
        Q.last_observation_before_discharge, R.LAST_OBSERVATION_BEFORE_DISCHARGE_SQL,
    ),
    "observation_features": (Q.observation_features, R.OBSERVATION_FEATURES_SQL),
    "procedure_counts": (Q.procedure_counts, R.PROCEDURE_COUNTS_SQL),
    "condition_counts": (Q.condition_counts, R.CONDITION_COUNTS_SQL),
    "demographic_features": (Q.demographic_features, R.DEMOGRAPHIC_FEATURES_SQL),
    "encounter_info": (Q.encounter_info, R.ENCOUNTER_INFO_SQL),
    "feature_scaling_parameters": (Q.feature_scaling_parameters, R.FEATURE_SCALING_PARAMETERS_SQL),
    "continuous_feature_block": (Q.continuous_feature_block, R.CONTINUOUS_FEATURE_BLOCK_SQL),
    "categorical_feature_block": (Q.categorical_feature_block, R.CATEGORICAL_FEATURE_BLOCK_SQL),
    "readmission_feature_matrix": (J.readmission_feature_matrix, R.READMISSION_FEATURE_MATRIX_SQL),
    "readmission_free_curve": (Q.readmission_free_curve, U.READMISSION_FREE_CURVE_SQL),
    "measurement_day_series": (Q.measurement_day_series, U.MEASUREMENT_DAY_SERIES_SQL),
    "cohort_refresh": (J.cohort_refresh, U.COHORT_REFRESH_SQL),
    "warehouse_tables_validation": (J.warehouse_tables_validation, U.WAREHOUSE_TABLES_VALIDATION_SQL),
    "recovered_visit_ids": (J.recovered_visit_ids, U.RECOVERED_VISIT_IDS_SQL),
    "baseline_characteristics": (Q.baseline_characteristics, U.BASELINE_CHARACTERISTICS_SQL),
    "creatinine_injury_stages": (J.creatinine_injury_stages, U.CREATININE_INJURY_STAGES_SQL),
    "measurement_drift": (J.measurement_drift, U.MEASUREMENT_DRIFT_SQL),
    "stay_event_sequences": (_joined_sequences, U.STAY_EVENT_SEQUENCES_SQL),
    "matched_comparison_stays": (J.matched_comparison_stays, U.MATCHED_COMPARISON_STAYS_SQL),
}

# the copy with nulls, repeated rows and repeated keys covers the queries whose rules meet them
ODD = [
    "readmission_labels", "days_to_next_admission", "aki_encounters", "in_stay_death_encounters", "aki_cohort",
    "unit_stays_validation", "cohort_csv_export", "extract_measurements", "extract_observations",
    "continuous_measurement_stats", "last_categorical_measurement", "last_observation_before_discharge",
    "encounter_info", "readmission_feature_matrix", "readmission_free_curve", "measurement_day_series",
    "cohort_refresh", "warehouse_tables_validation", "recovered_visit_ids", "baseline_characteristics",
    "creatinine_injury_stages", "measurement_drift", "stay_event_sequences", "matched_comparison_stays",
]


@pytest.fixture(scope="module")
def small():
    d = data_dir("sf0.001")
    return d, duck(d)


@pytest.fixture(scope="module")
def odd():
    d = data_dir("odd")
    return d, duck(d)


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small, name):
    d, con = small
    fn, sql = CASES[name]
    assert diff(fn(spark, d), con, sql) is None


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, odd, name):
    d, con = odd
    fn, sql = CASES[name]
    assert diff(fn(spark, d), con, sql) is None
