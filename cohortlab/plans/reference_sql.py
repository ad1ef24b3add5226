"""Reference SQL for the relational queries, as plain SQL over the input tables.

Each constant states in set-at-a-time SQL what one query in `plans.queries`
returns, written the straightforward way (self-joins, windows over whole
groups) rather than the scalable way the library uses.  The tests run them in
DuckDB, with each input table registered as a view under its own name, and
compare the rows with the Spark result.  Zoned times are read as their UTC
clock reading with `timezone('UTC', t)`.
"""

from __future__ import annotations

# Building blocks shared by the statements below (WITH-clause items).
_ENCOUNTERS = """
enc AS (
  SELECT encounter, min(person_id) AS person_id, max(visit_occurrence_id) AS visit_occurrence_id,
         max(hospital_admission_time) AS adm, max(hospital_discharge_time) AS dis,
         max(kdigo) AS kdigo, max(hospital_admission) AS hospital_admission, count(*) AS num_units
  FROM unit_stays GROUP BY encounter
)"""

_LABELS = """
pairs AS (
  SELECT person_id, encounter, min(hospital_admission_time) AS adm FROM unit_stays GROUP BY person_id, encounter
),
nxt AS (
  SELECT encounter, person_id, adm,
         lead(encounter) OVER (PARTITION BY person_id ORDER BY encounter) AS next_encounter,
         lead(adm) OVER (PARTITION BY person_id ORDER BY encounter) AS next_adm
  FROM pairs
),
labels AS (
  SELECT person_id, encounter, 1 AS readmission FROM nxt WHERE next_adm < adm + INTERVAL 31 DAY
)"""

_AKI = """
aki_cond AS (
  SELECT condition_occurrence_id, person_id, condition_concept_id,
         timezone('UTC', condition_start_datetime) AS condition_start_datetime,
         timezone('UTC', condition_end_datetime) AS condition_end_datetime,
         visit_occurrence_id, condition_source_value
  FROM condition_occurrence
  WHERE condition_concept_id BETWEEN 7100001 AND 7100040
    AND person_id IN (SELECT person_id FROM unit_stays)
),
aki_enc AS (
  SELECT DISTINCT u.encounter
  FROM unit_stays u JOIN aki_cond c ON c.person_id = u.person_id
  WHERE c.visit_occurrence_id = u.visit_occurrence_id
     OR (c.condition_start_datetime >= u.hospital_admission_time
         AND c.condition_start_datetime <= u.hospital_discharge_time)
)"""

_COHORT = """
labelled AS (
  SELECT u.person_id, u.encounter, u.visit_occurrence_id, u.hospital_admission_time, u.hospital_discharge_time,
         u.careunit, u.kdigo, u.hospital_admission,
         CASE WHEN u.encounter IN (SELECT encounter FROM labels) THEN 1 ELSE 0 END AS readmission
  FROM unit_stays u JOIN aki_enc a ON a.encounter = u.encounter
),
deaths_in_stay AS (
  SELECT u.encounter, min(u.person_id) AS person_id
  FROM unit_stays u JOIN aki_enc a ON a.encounter = u.encounter JOIN death d ON d.person_id = u.person_id
  WHERE timezone('UTC', d.death_datetime) >= u.hospital_admission_time
    AND timezone('UTC', d.death_datetime) <= u.hospital_discharge_time
  GROUP BY u.encounter
),
cohort AS (
  SELECT * FROM labelled WHERE encounter NOT IN (SELECT encounter FROM deaths_in_stay)
),
cohort_persons AS (SELECT DISTINCT person_id FROM cohort),
cohort_visits AS (SELECT DISTINCT visit_occurrence_id FROM cohort WHERE visit_occurrence_id IS NOT NULL)"""

_BASE = "WITH " + ",".join([_ENCOUNTERS, _LABELS, _AKI, _COHORT])

ENCOUNTER_TABLE_SQL = f"""WITH {_ENCOUNTERS}
SELECT encounter, person_id, visit_occurrence_id, adm AS hospital_admission_time, dis AS hospital_discharge_time,
       kdigo, hospital_admission, num_units FROM enc"""

READMISSION_LABELS_SQL = f"""WITH {_ENCOUNTERS}, {_LABELS}
SELECT person_id, encounter, readmission FROM labels"""

DAYS_TO_NEXT_ADMISSION_SQL = f"""WITH {_ENCOUNTERS}, {_LABELS}
SELECT encounter, person_id, next_encounter,
       CAST(floor((epoch_us(next_adm) - epoch_us(adm)) / 86400000000.0) AS BIGINT) AS gap_days
FROM nxt WHERE next_encounter IS NOT NULL"""

AKI_CONDITION_ROWS_SQL = f"""WITH {_AKI}
SELECT * FROM aki_cond"""

AKI_ENCOUNTERS_SQL = f"""WITH {_AKI}
SELECT encounter FROM aki_enc"""

IN_STAY_DEATH_ENCOUNTERS_SQL = f"""{_BASE}
SELECT encounter, person_id FROM deaths_in_stay"""

LABELLED_AKI_UNIT_ROWS_SQL = f"""{_BASE}
SELECT * FROM labelled"""

AKI_COHORT_SQL = f"""{_BASE}
SELECT * FROM cohort"""

COHORT_SUMMARY_SQL = f"""{_BASE}
SELECT count(*) AS unit_rows, count(DISTINCT encounter) AS encounters, count(DISTINCT person_id) AS persons,
       count(DISTINCT visit_occurrence_id) AS visits,
       count(DISTINCT CASE WHEN readmission = 1 THEN encounter END) AS readmitted,
       count(DISTINCT CASE WHEN readmission = 1 AND (visit_occurrence_id IS NULL OR visit_occurrence_id NOT IN
             (SELECT visit_occurrence_id FROM planned_visits WHERE visit_occurrence_id IS NOT NULL))
             THEN encounter END) AS readmitted_unplanned
FROM cohort"""

COHORT_ID_SETS_SQL = f"""{_BASE}
SELECT 'person' AS kind, person_id AS id FROM cohort_persons WHERE person_id IS NOT NULL
UNION ALL SELECT 'visit', visit_occurrence_id FROM cohort_visits"""

_PREVALENCE = """
obs_q AS (
  SELECT observation_concept_id AS concept_id, person_id AS unit FROM observation
  WHERE (value_as_string IS NOT NULL OR value_as_concept_id IS NOT NULL OR value_as_number IS NOT NULL)
    AND person_id IN (SELECT person_id FROM cohort_persons)
),
meas_q AS (
  SELECT measurement_concept_id AS concept_id, visit_occurrence_id AS unit FROM measurement
  WHERE (value_as_concept_id IS NOT NULL OR value_as_number IS NOT NULL)
    AND visit_occurrence_id IN (SELECT visit_occurrence_id FROM cohort_visits)
),
proc_q AS (
  SELECT procedure_concept_id AS concept_id, visit_occurrence_id AS unit FROM procedure_occurrence
  WHERE visit_occurrence_id IN (SELECT visit_occurrence_id FROM cohort_visits)
),
cond_q AS (
  SELECT condition_concept_id AS concept_id, visit_occurrence_id AS unit FROM condition_occurrence
  WHERE visit_occurrence_id IN (SELECT visit_occurrence_id FROM cohort_visits)
),
prevalence AS (
  SELECT 'observation' AS domain, concept_id, count(DISTINCT unit) AS units,
         count(DISTINCT unit) / (SELECT count(*) FROM cohort_persons WHERE person_id IS NOT NULL) AS frequency
  FROM obs_q GROUP BY concept_id
  UNION ALL
  SELECT 'measurement', concept_id, count(DISTINCT unit), count(DISTINCT unit) / (SELECT count(*) FROM cohort_visits)
  FROM meas_q GROUP BY concept_id
  UNION ALL
  SELECT 'procedure', concept_id, count(DISTINCT unit), count(DISTINCT unit) / (SELECT count(*) FROM cohort_visits)
  FROM proc_q GROUP BY concept_id
  UNION ALL
  SELECT 'condition', concept_id, count(DISTINCT unit), count(DISTINCT unit) / (SELECT count(*) FROM cohort_visits)
  FROM cond_q GROUP BY concept_id
),
common AS (
  SELECT * FROM prevalence
  WHERE (domain = 'observation' AND frequency >= 0.3) OR (domain = 'measurement' AND frequency >= 0.30)
     OR (domain = 'procedure' AND frequency >= 0.1) OR (domain = 'condition' AND frequency >= 0.1)
)"""

_WITH_PREVALENCE = _BASE + "," + _PREVALENCE

CONCEPT_PREVALENCE_SQL = f"""{_WITH_PREVALENCE}
SELECT domain, concept_id, units, frequency FROM prevalence"""

COMMON_CONCEPTS_SQL = f"""{_WITH_PREVALENCE}
SELECT domain, concept_id, frequency FROM common"""

COMMON_OBSERVATION_CONCEPTS_SQL = f"""{_WITH_PREVALENCE}
SELECT concept_id AS observation_concept_id, frequency FROM common WHERE domain = 'observation'"""

COMMON_MEASUREMENT_CONCEPTS_SQL = f"""{_WITH_PREVALENCE}
SELECT concept_id AS measurement_concept_id, frequency FROM common WHERE domain = 'measurement'"""

COMMON_PROCEDURE_CONCEPTS_SQL = f"""{_WITH_PREVALENCE}
SELECT concept_id AS procedure_concept_id, frequency FROM common WHERE domain = 'procedure'"""

COMMON_CONDITION_CONCEPTS_SQL = f"""{_WITH_PREVALENCE}
SELECT concept_id AS condition_concept_id, frequency FROM common WHERE domain = 'condition'"""

_EXTRACTS = """
x_obs AS (
  SELECT observation_id, person_id, observation_concept_id, timezone('UTC', observation_datetime) AS observation_datetime,
         CASE WHEN isnan(value_as_number) THEN NULL ELSE value_as_number END AS value_as_number,
         value_as_string, value_as_concept_id, unit_concept_id, visit_occurrence_id
  FROM observation
  WHERE person_id IN (SELECT person_id FROM cohort_persons)
    AND observation_concept_id IN (SELECT concept_id FROM common WHERE domain = 'observation')
    AND (value_as_string IS NOT NULL OR value_as_concept_id IS NOT NULL OR value_as_number IS NOT NULL)
),
x_meas AS (
  SELECT measurement_id, person_id, measurement_concept_id, timezone('UTC', measurement_datetime) AS measurement_datetime,
         CASE WHEN isnan(value_as_number) THEN NULL ELSE value_as_number END AS value_as_number,
         value_as_concept_id, unit_concept_id, visit_occurrence_id
  FROM measurement
  WHERE visit_occurrence_id IN (SELECT visit_occurrence_id FROM cohort_visits)
    AND measurement_concept_id IN (SELECT concept_id FROM common WHERE domain = 'measurement')
    AND (value_as_concept_id IS NOT NULL OR value_as_number IS NOT NULL)
),
x_proc AS (
  SELECT procedure_occurrence_id, person_id, procedure_concept_id, timezone('UTC', procedure_datetime) AS procedure_datetime,
         visit_occurrence_id
  FROM procedure_occurrence
  WHERE visit_occurrence_id IN (SELECT visit_occurrence_id FROM cohort_visits)
    AND procedure_concept_id IN (SELECT concept_id FROM common WHERE domain = 'procedure')
),
x_cond AS (
  SELECT condition_occurrence_id, person_id, condition_concept_id,
         timezone('UTC', condition_start_datetime) AS condition_start_datetime,
         timezone('UTC', condition_end_datetime) AS condition_end_datetime, visit_occurrence_id
  FROM condition_occurrence
  WHERE visit_occurrence_id IN (SELECT visit_occurrence_id FROM cohort_visits)
    AND condition_concept_id IN (SELECT concept_id FROM common WHERE domain = 'condition')
),
x_demo AS (
  SELECT person_id, gender_concept_id, year_of_birth, race_concept_id, ethnicity_concept_id, location_id
  FROM person WHERE person_id IN (SELECT person_id FROM cohort_persons)
),
paired_meas AS (
  SELECT c.encounter, m.* FROM x_meas m JOIN cohort c ON c.visit_occurrence_id = m.visit_occurrence_id
)"""

_WITH_EXTRACTS = _WITH_PREVALENCE + "," + _EXTRACTS

EXTRACT_OBSERVATIONS_SQL = f"{_WITH_EXTRACTS}\nSELECT * FROM x_obs"
EXTRACT_MEASUREMENTS_SQL = f"{_WITH_EXTRACTS}\nSELECT * FROM x_meas"
EXTRACT_PROCEDURES_SQL = f"{_WITH_EXTRACTS}\nSELECT * FROM x_proc"
EXTRACT_CONDITIONS_SQL = f"{_WITH_EXTRACTS}\nSELECT * FROM x_cond"
EXTRACT_DEMOGRAPHICS_SQL = f"{_WITH_EXTRACTS}\nSELECT * FROM x_demo"

COUNT_PERSONS_SQL = "SELECT count(DISTINCT person_id) AS persons FROM person"

MEASUREMENT_ROW_KINDS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN value_as_number IS NOT NULL AND NOT isnan(value_as_number) THEN 'numeric'
                 WHEN value_as_concept_id IS NOT NULL AND value_as_concept_id <> 0 THEN 'categorical'
                 ELSE 'no_value' END AS kind
  FROM measurement
  WHERE visit_occurrence_id IN (SELECT visit_occurrence_id FROM unit_stays WHERE visit_occurrence_id IS NOT NULL)
)
SELECT kind, count(*) AS rows, count(*) FILTER (WHERE measurement_datetime IS NULL) AS null_time,
       count(DISTINCT (visit_occurrence_id, measurement_concept_id)) AS groups
FROM r GROUP BY kind"""

UNIT_STAYS_VALIDATION_SQL = """
WITH flagged AS (
  SELECT encounter, person_id, 'discharge_missing' AS problem FROM unit_stays WHERE hospital_discharge_time IS NULL
  UNION ALL SELECT encounter, person_id, 'discharge_before_admission' FROM unit_stays
    WHERE hospital_discharge_time < hospital_admission_time
  UNION ALL SELECT encounter, person_id, 'visit_missing' FROM unit_stays WHERE visit_occurrence_id IS NULL
  UNION ALL SELECT encounter, person_id, 'careunit_missing' FROM unit_stays WHERE careunit IS NULL
)
SELECT encounter, min(person_id) AS person_id, problem, count(*) AS rows FROM flagged GROUP BY encounter, problem
UNION ALL
SELECT encounter, min(person_id), 'repeated_row', sum(surplus) FROM (
  SELECT u.encounter, u.person_id, count(*) - 1 AS surplus FROM unit_stays u
  GROUP BY u.person_id, u.encounter, u.visit_occurrence_id, u.hospital_admission_time, u.hospital_discharge_time,
           u.careunit, u.kdigo, u.hospital_admission
  HAVING count(*) > 1
) GROUP BY encounter"""

CATEGORICAL_MEASUREMENT_COUNTS_SQL = f"""{_WITH_EXTRACTS}
SELECT encounter, measurement_concept_id, value_as_concept_id, count(*) AS n FROM paired_meas
WHERE value_as_number IS NULL AND value_as_concept_id IS NOT NULL AND value_as_concept_id <> 0
GROUP BY ALL"""

_LAST_CAT = """
cat_last AS (
  SELECT encounter, measurement_concept_id, measurement_id, value_as_concept_id FROM (
    SELECT *, row_number() OVER (PARTITION BY encounter, measurement_concept_id
                                 ORDER BY measurement_datetime DESC NULLS FIRST, measurement_id DESC) AS rn
    FROM paired_meas
    WHERE value_as_number IS NULL AND (value_as_concept_id IS NULL OR value_as_concept_id <> 0)
  ) WHERE rn = 1 AND value_as_concept_id IS NOT NULL
),
cat_counts AS (
  SELECT encounter, measurement_concept_id, value_as_concept_id, count(*) AS n FROM paired_meas
  WHERE value_as_number IS NULL AND value_as_concept_id IS NOT NULL AND value_as_concept_id <> 0
  GROUP BY ALL
)"""

LAST_CATEGORICAL_MEASUREMENT_SQL = f"""{_WITH_EXTRACTS},{_LAST_CAT}
SELECT * FROM cat_last"""

CATEGORICAL_MEASUREMENT_FEATURES_SQL = f"""{_WITH_EXTRACTS},{_LAST_CAT}
SELECT encounter, 'count_' || measurement_concept_id || '_' || value_as_concept_id AS feature, CAST(n AS DOUBLE) AS value
FROM cat_counts WHERE encounter IN (SELECT encounter FROM cat_last)
UNION ALL
SELECT encounter, 'last_' || measurement_concept_id || '_' || value_as_concept_id, 1.0 FROM cat_last"""

CONTINUOUS_MEASUREMENT_STATS_SQL = f"""{_WITH_EXTRACTS}
SELECT encounter, measurement_concept_id,
       arg_min(value_as_number, (measurement_datetime IS NULL, measurement_datetime, measurement_id)) AS first_value,
       arg_max(value_as_number, (measurement_datetime IS NULL, measurement_datetime, measurement_id)) AS last_value,
       avg(value_as_number) AS mean_value, stddev_samp(value_as_number) AS std_value,
       min(value_as_number) AS min_value, max(value_as_number) AS max_value, count(*) AS n_rows
FROM paired_meas WHERE value_as_number IS NOT NULL
GROUP BY encounter, measurement_concept_id"""

_LAST_OBS = """
cohort_enc AS (
  SELECT encounter, person_id, max(hospital_discharge_time) AS dis FROM cohort GROUP BY encounter, person_id
),
last_obs AS (
  SELECT encounter, observation_concept_id, observation_id, observation_datetime, value_as_number,
         value_as_string, value_as_concept_id FROM (
    SELECT e.encounter, o.*, row_number() OVER (PARTITION BY e.encounter, o.observation_concept_id
                                                ORDER BY o.observation_datetime DESC, o.observation_id DESC) AS rn
    FROM x_obs o JOIN cohort_enc e ON e.person_id = o.person_id
    WHERE e.dis IS NOT NULL AND o.observation_datetime <= e.dis
  ) WHERE rn = 1
),
obs_feat AS (
  SELECT encounter,
         CASE WHEN value_as_number IS NOT NULL THEN 'last_' || observation_concept_id
              ELSE 'last_' || observation_concept_id || '_' || value_as_concept_id END AS feature,
         CASE WHEN value_as_number IS NOT NULL THEN value_as_number ELSE 1.0 END AS value,
         value_as_number IS NOT NULL AS is_number
  FROM last_obs
  WHERE value_as_number IS NOT NULL OR (value_as_concept_id IS NOT NULL AND value_as_concept_id <> 0)
)"""

LAST_OBSERVATION_BEFORE_DISCHARGE_SQL = f"""{_WITH_EXTRACTS},{_LAST_OBS}
SELECT * FROM last_obs"""

OBSERVATION_FEATURES_SQL = f"""{_WITH_EXTRACTS},{_LAST_OBS}
SELECT encounter, feature, value FROM obs_feat"""

PROCEDURE_COUNTS_SQL = f"""{_WITH_EXTRACTS}
SELECT c.encounter, p.procedure_concept_id, count(*) AS n
FROM x_proc p JOIN cohort c ON c.visit_occurrence_id = p.visit_occurrence_id GROUP BY ALL"""

CONDITION_COUNTS_SQL = f"""{_WITH_EXTRACTS}
SELECT c.encounter, x.condition_concept_id, count(*) AS n
FROM x_cond x JOIN cohort c ON c.visit_occurrence_id = x.visit_occurrence_id GROUP BY ALL"""

DEMOGRAPHIC_FEATURES_SQL = f"""{_WITH_EXTRACTS}
SELECT person_id, 'age' AS feature, CAST(year(current_date) - year_of_birth AS DOUBLE) AS value FROM x_demo
UNION ALL SELECT person_id, 'race_' || race_concept_id, 1.0 FROM x_demo
UNION ALL SELECT person_id, 'eth_' || ethnicity_concept_id, 1.0 FROM x_demo
UNION ALL SELECT person_id, 'gender_' || gender_concept_id, 1.0 FROM x_demo"""

_INFO = """
info AS (
  SELECT e.encounter, e.person_id,
         (epoch_us(e.dis) - epoch_us(e.adm)) / 3600000000.0 AS length_of_stay,
         e.num_units,
         (SELECT count(*) FROM (SELECT DISTINCT encounter, person_id FROM cohort) p
          WHERE p.person_id = e.person_id AND p.encounter < e.encounter) AS num_previous_encounters,
         e.careunit, e.hospital_admission, e.kdigo,
         CASE WHEN e.visit_occurrence_id IN (SELECT visit_occurrence_id FROM planned_visits
                                             WHERE visit_occurrence_id IS NOT NULL) THEN 0
              ELSE e.readmission END AS readmission
  FROM (SELECT encounter, min(person_id) AS person_id, max(visit_occurrence_id) AS visit_occurrence_id,
               max(hospital_admission_time) AS adm, max(hospital_discharge_time) AS dis, count(*) AS num_units,
               max(careunit) AS careunit, max(hospital_admission) AS hospital_admission, max(kdigo) AS kdigo,
               max(readmission) AS readmission
        FROM cohort GROUP BY encounter) e
)"""

ENCOUNTER_INFO_SQL = f"""{_BASE},{_INFO}
SELECT encounter, person_id, length_of_stay, num_units, num_previous_encounters, careunit, hospital_admission,
       kdigo, readmission FROM info"""


_BLOCKS = """
cont_stats AS (
  SELECT encounter, measurement_concept_id AS c,
         arg_min(value_as_number, (measurement_datetime IS NULL, measurement_datetime, measurement_id)) AS first_v,
         arg_max(value_as_number, (measurement_datetime IS NULL, measurement_datetime, measurement_id)) AS last_v,
         avg(value_as_number) AS mean_v, stddev_samp(value_as_number) AS std_v,
         min(value_as_number) AS min_v, max(value_as_number) AS max_v, CAST(count(*) AS DOUBLE) AS count_v
  FROM paired_meas WHERE value_as_number IS NOT NULL GROUP BY encounter, measurement_concept_id
),
meas_cells AS (
  SELECT encounter, 'first_' || c AS feature, first_v AS value FROM cont_stats
  UNION ALL SELECT encounter, 'last_' || c, last_v FROM cont_stats
  UNION ALL SELECT encounter, 'mean_' || c, mean_v FROM cont_stats
  UNION ALL SELECT encounter, 'std_' || c, std_v FROM cont_stats WHERE std_v IS NOT NULL
  UNION ALL SELECT encounter, 'min_' || c, min_v FROM cont_stats
  UNION ALL SELECT encounter, 'max_' || c, max_v FROM cont_stats
  UNION ALL SELECT encounter, 'count_' || c, count_v FROM cont_stats
),
cat_feat AS (
  SELECT encounter, 'count_' || measurement_concept_id || '_' || value_as_concept_id AS feature,
         CAST(n AS DOUBLE) AS value
  FROM cat_counts WHERE encounter IN (SELECT encounter FROM cat_last)
  UNION ALL
  SELECT encounter, 'last_' || measurement_concept_id || '_' || value_as_concept_id, 1.0 FROM cat_last
),
cat_grid AS (
  SELECT e.encounter, f.feature, coalesce(x.value, 0.0) AS value
  FROM (SELECT DISTINCT encounter FROM cat_feat) e CROSS JOIN (SELECT DISTINCT feature FROM cat_feat) f
  LEFT JOIN cat_feat x ON x.encounter = e.encounter AND x.feature = f.feature
),
cont_cells AS (
  SELECT encounter, feature, value FROM obs_feat WHERE is_number
  UNION ALL SELECT * FROM meas_cells
  UNION ALL SELECT * FROM cat_grid
),
scaling AS (
  SELECT feature, count(value) AS n_present, avg(value) AS mean,
         CASE WHEN (SELECT count(*) FROM info) > 1
              THEN sqrt(var_pop(value) * count(value) / ((SELECT count(*) FROM info) - 1)) END AS std
  FROM cont_cells GROUP BY feature
),
cont_block AS (
  SELECT i.encounter, s.feature, (coalesce(x.value, s.mean) - s.mean) / s.std AS value
  FROM info i CROSS JOIN (SELECT * FROM scaling WHERE std > 0) s
  LEFT JOIN cont_cells x ON x.encounter = i.encounter AND x.feature = s.feature
),
cat_cells AS (
  SELECT encounter, feature, value FROM obs_feat WHERE NOT is_number
  UNION ALL
  SELECT c.encounter, 'proc_' || p.procedure_concept_id, CAST(count(*) AS DOUBLE)
  FROM x_proc p JOIN cohort c ON c.visit_occurrence_id = p.visit_occurrence_id GROUP BY ALL
  UNION ALL
  SELECT c.encounter, 'cond_' || x.condition_concept_id, CAST(count(*) AS DOUBLE)
  FROM x_cond x JOIN cohort c ON c.visit_occurrence_id = x.visit_occurrence_id GROUP BY ALL
),
cat_block AS (
  SELECT i.encounter, f.feature, coalesce(x.value, 0.0) AS value
  FROM info i CROSS JOIN (SELECT DISTINCT feature FROM cat_cells) f
  LEFT JOIN cat_cells x ON x.encounter = i.encounter AND x.feature = f.feature
),
demo_feat AS (
  SELECT person_id, 'age' AS feature, CAST(year(current_date) - year_of_birth AS DOUBLE) AS value FROM x_demo
  UNION ALL SELECT person_id, 'race_' || race_concept_id, 1.0 FROM x_demo
  UNION ALL SELECT person_id, 'eth_' || ethnicity_concept_id, 1.0 FROM x_demo
  UNION ALL SELECT person_id, 'gender_' || gender_concept_id, 1.0 FROM x_demo
),
kept AS (SELECT * FROM info WHERE person_id IN (SELECT person_id FROM demo_feat)),
long AS (
  SELECT encounter, person_id, 'readmission' AS feature, CAST(readmission AS DOUBLE) AS value FROM kept
  UNION ALL SELECT encounter, person_id, 'length_of_stay', length_of_stay FROM kept
  UNION ALL SELECT encounter, person_id, 'num_units', CAST(num_units AS DOUBLE) FROM kept
  UNION ALL SELECT encounter, person_id, 'num_previous_encounters', CAST(num_previous_encounters AS DOUBLE) FROM kept
  UNION ALL SELECT encounter, person_id, 'hospital_admission', CAST(hospital_admission AS DOUBLE) FROM kept
  UNION ALL SELECT encounter, person_id, 'kdigo', CAST(kdigo AS DOUBLE) FROM kept
  UNION ALL
  SELECT k.encounter, k.person_id, 'unit_' || u.careunit, CASE WHEN k.careunit = u.careunit THEN 1.0 ELSE 0.0 END
  FROM kept k CROSS JOIN (SELECT DISTINCT careunit FROM info WHERE careunit IS NOT NULL) u
  UNION ALL
  SELECT k.encounter, k.person_id, f.feature,
         CASE WHEN f.feature = 'age' THEN d.value ELSE coalesce(d.value, 0.0) END
  FROM kept k CROSS JOIN (SELECT DISTINCT feature FROM demo_feat) f
  LEFT JOIN demo_feat d ON d.person_id = k.person_id AND d.feature = f.feature
  UNION ALL SELECT k.encounter, k.person_id, b.feature, b.value FROM kept k JOIN cont_block b ON b.encounter = k.encounter
  UNION ALL SELECT k.encounter, k.person_id, b.feature, b.value FROM kept k JOIN cat_block b ON b.encounter = k.encounter
),
zstats AS (
  SELECT feature, avg(value) AS m, stddev_samp(value) AS s FROM long
  WHERE feature IN ('age', 'length_of_stay', 'num_units') GROUP BY feature
),
scaled AS (
  SELECT l.encounter, l.person_id, l.feature,
         CASE WHEN z.feature IS NULL THEN l.value
              WHEN z.s IS NULL OR z.s = 0 THEN NULL ELSE (l.value - z.m) / z.s END AS value
  FROM long l LEFT JOIN zstats z ON z.feature = l.feature
),
matrix AS (
  SELECT * FROM scaled WHERE feature IN (SELECT feature FROM scaled GROUP BY feature HAVING count(value) > 0)
)"""

_WITH_BLOCKS = f"{_WITH_EXTRACTS},{_LAST_CAT},{_LAST_OBS},{_INFO},{_BLOCKS}"

FEATURE_SCALING_PARAMETERS_SQL = f"""{_WITH_BLOCKS}
SELECT feature, n_present, mean, std, coalesce(std > 0, false) AS kept FROM scaling"""

CONTINUOUS_FEATURE_BLOCK_SQL = f"""{_WITH_BLOCKS}
SELECT encounter, feature, value FROM cont_block"""

CATEGORICAL_FEATURE_BLOCK_SQL = f"""{_WITH_BLOCKS}
SELECT encounter, feature, value FROM cat_block"""

READMISSION_FEATURE_MATRIX_SQL = f"""{_WITH_BLOCKS}
SELECT encounter, person_id, feature, value FROM matrix"""

COHORT_EXTRACT_TABLES_SQL = f"""{_WITH_EXTRACTS}
SELECT 'observations' AS extract, count(*) AS rows FROM x_obs
UNION ALL SELECT 'measurements', count(*) FROM x_meas
UNION ALL SELECT 'procedures', count(*) FROM x_proc
UNION ALL SELECT 'conditions', count(*) FROM x_cond
UNION ALL SELECT 'demographics', count(*) FROM x_demo"""
