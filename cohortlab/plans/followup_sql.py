"""Reference SQL of the follow-up, series, refresh and table-check jobs; see `plans.reference_sql`."""

from __future__ import annotations

from cohortlab.plans.reference_sql import _AKI, _BASE, _COHORT, _ENCOUNTERS, _INFO, _LABELS, _WITH_EXTRACTS

READMISSION_FREE_CURVE_SQL = f"""{_BASE},
subjects AS (
  SELECT c.person_id, c.encounter,
         (SELECT coalesce(min(kdigo), -1) FROM cohort k WHERE k.encounter = c.encounter) AS stage,
         min(c.hospital_admission_time) AS adm
  FROM cohort c GROUP BY c.person_id, c.encounter
),
followed AS (
  SELECT s.stage, n.next_encounter IS NOT NULL AS event,
         greatest(0, CAST(floor((epoch_us(CASE
           WHEN n.next_encounter IS NOT NULL THEN n.next_adm
           ELSE least((SELECT min(timezone('UTC', death_datetime)) FROM death d WHERE d.person_id = s.person_id),
                      (SELECT max(hospital_admission_time) FROM unit_stays)) END)
           - epoch_us(s.adm)) / 86400000000.0) AS BIGINT)) AS day
  FROM subjects s JOIN nxt n ON n.person_id = s.person_id AND n.encounter = s.encounter
),
days AS (
  SELECT stage, day, (SELECT count(*) FROM followed g WHERE g.stage = f.stage AND g.day >= f.day) AS at_risk,
         count(*) FILTER (event) AS events, count(*) FILTER (NOT event) AS censored
  FROM followed f GROUP BY stage, day
)
SELECT stage, day, at_risk, events, censored,
       product(1 - events / at_risk) OVER (PARTITION BY stage ORDER BY day) AS free_share
FROM days"""

MEASUREMENT_DAY_SERIES_SQL = f"""{_WITH_EXTRACTS},
stays AS (
  SELECT encounter, min(visit_occurrence_id) AS visit, min(hospital_admission_time) AS adm, min(hospital_discharge_time) AS dis
  FROM cohort GROUP BY encounter
),
readings AS (
  SELECT DISTINCT s.encounter, m.measurement_id, m.measurement_concept_id, m.value_as_number AS value,
         CAST(floor((epoch_us(m.measurement_datetime) - epoch_us(s.adm)) / 86400000000.0) AS INT) AS day,
         CAST(floor((epoch_us(s.dis) - epoch_us(s.adm)) / 86400000000.0) AS INT) AS last_day
  FROM x_meas m JOIN stays s ON s.visit = m.visit_occurrence_id
  WHERE m.value_as_number IS NOT NULL AND m.measurement_datetime BETWEEN s.adm AND s.dis
),
all_days AS (
  SELECT encounter, measurement_concept_id, CAST(unnest(range(min(day), max(last_day) + 1)) AS INT) AS day
  FROM readings GROUP BY encounter, measurement_concept_id
),
daily AS (
  SELECT encounter, measurement_concept_id, day, avg(value) AS mean_value, count(*) AS n_values
  FROM readings GROUP BY encounter, measurement_concept_id, day
)
SELECT a.encounter, a.measurement_concept_id, a.day,
       last_value(d.mean_value IGNORE NULLS) OVER (PARTITION BY a.encounter, a.measurement_concept_id ORDER BY a.day) AS mean_value,
       coalesce(d.n_values, 0) AS n_values
FROM all_days a LEFT JOIN daily d
  ON d.encounter = a.encounter AND d.measurement_concept_id = a.measurement_concept_id AND d.day = a.day"""

_BEFORE = "TIMESTAMP '2023-01-01 00:00:00'"

COHORT_REFRESH_SQL = f"""WITH old AS (
  WITH unit_stays AS (SELECT * FROM main.unit_stays WHERE hospital_admission_time < {_BEFORE}),
  condition_occurrence AS (
    SELECT * FROM main.condition_occurrence WHERE timezone('UTC', condition_start_datetime) < {_BEFORE}
  ),
  death AS (SELECT * FROM main.death WHERE timezone('UTC', death_datetime) < {_BEFORE}),
  {",".join([_ENCOUNTERS, _LABELS, _AKI, _COHORT])}
  SELECT DISTINCT encounter, readmission FROM cohort
),
new AS ({_BASE} SELECT DISTINCT encounter, readmission FROM cohort)
SELECT coalesce(old.encounter, new.encounter) AS encounter,
       CASE WHEN old.encounter IS NULL THEN 'added' WHEN new.encounter IS NULL THEN 'removed' ELSE 'relabelled' END AS change,
       old.readmission AS old_readmission, new.readmission AS new_readmission
FROM old FULL JOIN new ON new.encounter = old.encounter
WHERE old.readmission IS DISTINCT FROM new.readmission"""


_EVENTS = """
  SELECT 'condition_occurrence' AS table_name, condition_occurrence_id AS id, person_id, visit_occurrence_id AS visit,
         timezone('UTC', condition_start_datetime) AS t FROM condition_occurrence
  UNION ALL
  SELECT 'measurement', measurement_id, person_id, visit_occurrence_id, timezone('UTC', measurement_datetime) FROM measurement
  UNION ALL
  SELECT 'observation', observation_id, person_id, visit_occurrence_id, timezone('UTC', observation_datetime) FROM observation
  UNION ALL
  SELECT 'procedure_occurrence', procedure_occurrence_id, person_id, visit_occurrence_id, timezone('UTC', procedure_datetime)
  FROM procedure_occurrence"""

WAREHOUSE_TABLES_VALIDATION_SQL = f"""WITH events AS ({_EVENTS}),
problems AS (
  SELECT table_name, 'repeated_row' AS problem, person_id
  FROM (SELECT *, row_number() OVER (PARTITION BY table_name, id) AS copy FROM events) WHERE copy > 1
  UNION ALL
  SELECT table_name, 'unknown_person', person_id FROM events WHERE person_id NOT IN (SELECT person_id FROM person)
  UNION ALL
  SELECT table_name, 'unknown_visit', person_id FROM events e
  WHERE visit IS NOT NULL AND NOT EXISTS (SELECT 1 FROM unit_stays u WHERE u.visit_occurrence_id = e.visit)
  UNION ALL
  SELECT table_name, 'missing_time', person_id FROM events WHERE t IS NULL
  UNION ALL
  SELECT table_name, 'outside_stay', person_id FROM events e
  WHERE t IS NOT NULL
    AND EXISTS (SELECT 1 FROM unit_stays u WHERE u.visit_occurrence_id = e.visit AND u.hospital_discharge_time IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM unit_stays u WHERE u.visit_occurrence_id = e.visit
                      AND u.hospital_admission_time <= e.t AND e.t <= u.hospital_discharge_time)
)
SELECT table_name, problem, count(*) AS rows, count(DISTINCT person_id) AS persons FROM problems GROUP BY table_name, problem"""

RECOVERED_VISIT_IDS_SQL = f"""WITH events AS ({_EVENTS}),
lost AS (SELECT encounter FROM unit_stays GROUP BY encounter HAVING count(visit_occurrence_id) = 0),
candidates AS (
  SELECT DISTINCT u.encounter, e.visit
  FROM unit_stays u JOIN events e ON e.person_id = u.person_id AND e.t BETWEEN u.hospital_admission_time AND u.hospital_discharge_time
  WHERE u.encounter IN (SELECT encounter FROM lost) AND e.visit IS NOT NULL
    AND e.visit NOT IN (SELECT visit_occurrence_id FROM unit_stays WHERE visit_occurrence_id IS NOT NULL)
)
SELECT l.encounter, count(c.visit) AS candidates,
       CASE WHEN count(c.visit) = 1 AND max((SELECT count(*) FROM candidates o WHERE o.visit = c.visit)) = 1
            THEN min(c.visit) END AS visit_occurrence_id
FROM lost l LEFT JOIN candidates c ON c.encounter = l.encounter GROUP BY l.encounter"""

BASELINE_CHARACTERISTICS_SQL = f"""{_BASE},{_INFO},
described AS (
  SELECT i.*, p.gender_concept_id AS gender, p.race_concept_id AS race, p.ethnicity_concept_id AS ethnicity,
         year((SELECT max(hospital_admission_time) FROM cohort c WHERE c.encounter = i.encounter)) - p.year_of_birth AS age
  FROM info i LEFT JOIN person p ON p.person_id = i.person_id
),
coded AS (
  SELECT readmission, 'kdigo' AS characteristic, CAST(kdigo AS BIGINT) AS code FROM described WHERE kdigo IS NOT NULL
  UNION ALL SELECT readmission, 'gender', gender FROM described WHERE gender IS NOT NULL
  UNION ALL SELECT readmission, 'race', race FROM described WHERE race IS NOT NULL
  UNION ALL SELECT readmission, 'ethnicity', ethnicity FROM described WHERE ethnicity IS NOT NULL
),
values_of AS (
  SELECT readmission, 'length_of_stay' AS characteristic, 'all' AS level, length_of_stay AS x FROM described
  UNION ALL SELECT readmission, 'num_units', 'all', num_units FROM described
  UNION ALL SELECT readmission, 'num_previous_encounters', 'all', num_previous_encounters FROM described
  UNION ALL SELECT readmission, 'age', 'all', age FROM described
  UNION ALL
  SELECT c.readmission, c.characteristic, CAST(l.code AS VARCHAR), CASE WHEN c.code = l.code THEN 1.0 ELSE 0.0 END
  FROM coded c JOIN (SELECT DISTINCT characteristic, code FROM coded) l ON l.characteristic = c.characteristic
),
grouped AS (
  SELECT characteristic, level, count(x) FILTER (readmission = 1) AS n1, count(x) FILTER (readmission = 0) AS n0,
         avg(x) FILTER (readmission = 1) AS m1, avg(x) FILTER (readmission = 0) AS m0,
         CASE WHEN level = 'all' THEN var_samp(x) FILTER (readmission = 1) ELSE m1 * (1 - m1) END AS v1,
         CASE WHEN level = 'all' THEN var_samp(x) FILTER (readmission = 0) ELSE m0 * (1 - m0) END AS v0
  FROM values_of WHERE x IS NOT NULL GROUP BY characteristic, level
)
SELECT characteristic, level, n1 AS n_readmitted, n0 AS n_other, m1 AS mean_readmitted, m0 AS mean_other,
       CASE WHEN v1 + v0 > 0 THEN (m1 - m0) / sqrt((v1 + v0) / 2) END AS difference
FROM grouped"""


CREATININE_INJURY_STAGES_SQL = f"""WITH {_AKI},
readings AS (
  SELECT DISTINCT person_id, timezone('UTC', measurement_datetime) AS t, value_as_number AS value FROM measurement
  WHERE measurement_concept_id = 8100001 AND measurement_datetime IS NOT NULL AND isfinite(value_as_number) AND value_as_number > 0
),
lows AS (
  SELECT r.person_id, r.t, r.value, min(p.value) AS low7,
         min(p.value) FILTER (p.t >= r.t - INTERVAL 48 HOUR) AS low2
  FROM readings r JOIN readings p ON p.person_id = r.person_id AND p.t <= r.t AND p.t >= r.t - INTERVAL 7 DAY
  GROUP BY r.person_id, r.t, r.value
),
risen AS (
  SELECT *, CASE WHEN value + 1e-6 >= 3 * low7 THEN 3 WHEN value + 1e-6 >= 2 * low7 THEN 2
                 WHEN value + 1e-6 >= 1.5 * low7 OR value + 1e-6 - low2 >= 26.5 THEN 1 ELSE 0 END AS risen
  FROM lows
),
staged AS (SELECT *, CASE WHEN risen > 0 AND value + 1e-6 >= 353.6 THEN 3 ELSE risen END AS stage FROM risen)
SELECT u.encounter, CAST(max(s.stage) AS INT) AS stage, min(s.t) FILTER (s.stage > 0) AS onset,
       (SELECT max(kdigo) FROM unit_stays k WHERE k.encounter = u.encounter) AS recorded_stage,
       u.encounter IN (SELECT encounter FROM aki_enc) AS diagnosed
FROM unit_stays u JOIN staged s
  ON s.person_id = u.person_id AND s.t BETWEEN u.hospital_admission_time AND u.hospital_discharge_time
GROUP BY u.encounter"""

MEASUREMENT_DRIFT_SQL = """WITH readings AS (
  SELECT DISTINCT measurement_id, measurement_concept_id AS concept, timezone('UTC', measurement_datetime) AS t, value_as_number AS value
  FROM measurement WHERE measurement_datetime IS NOT NULL AND value_as_number IS NOT NULL AND NOT isnan(value_as_number)
),
counts AS (
  SELECT concept, CASE WHEN t >= TIMESTAMP '2022-01-01' THEN CAST(date_trunc('quarter', t) AS DATE) END AS quarter, value, count(*) AS n
  FROM readings GROUP BY ALL
),
quarters AS (SELECT concept, quarter, sum(n) AS n FROM counts WHERE quarter IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT q.concept, q.quarter, q.n, v.value,
         coalesce((SELECT sum(n) FROM counts c WHERE c.concept = q.concept AND c.quarter = q.quarter AND c.value = v.value), 0) AS new,
         coalesce((SELECT sum(n) FROM counts c WHERE c.concept = q.concept AND c.quarter IS NULL AND c.value = v.value), 0) AS old
  FROM quarters q JOIN (SELECT DISTINCT concept, value FROM counts) v ON v.concept = q.concept
),
shares AS (
  SELECT *, sum(new) OVER w / n AS new_share, sum(old) OVER w AS old_upto, sum(old) OVER (PARTITION BY concept, quarter) AS n_reference
  FROM grid WINDOW w AS (PARTITION BY concept, quarter ORDER BY value)
)
SELECT concept AS measurement_concept_id, quarter, CAST(n AS BIGINT) AS n, CAST(n_reference AS BIGINT) AS n_reference,
       CASE WHEN n_reference > 0 THEN max(abs(new_share - old_upto / n_reference)) END AS distance
FROM shares GROUP BY concept, quarter, n, n_reference"""

STAY_EVENT_SEQUENCES_SQL = f"""{_BASE},
stays AS (
  SELECT encounter, min(person_id) AS person_id, min(hospital_admission_time) AS adm, min(hospital_discharge_time) AS dis
  FROM cohort GROUP BY encounter
),
events AS (
  SELECT DISTINCT condition_occurrence_id AS id, person_id, timezone('UTC', condition_start_datetime) AS t,
         'condition:' || condition_concept_id AS code FROM condition_occurrence
  UNION ALL
  SELECT DISTINCT procedure_occurrence_id, person_id, timezone('UTC', procedure_datetime), 'procedure:' || procedure_concept_id
  FROM procedure_occurrence
  UNION ALL
  SELECT DISTINCT measurement_id, person_id, timezone('UTC', measurement_datetime),
         'measurement:' || measurement_concept_id || coalesce('=' || nullif(value_as_concept_id, 0), '') FROM measurement
  UNION ALL
  SELECT DISTINCT observation_id, person_id, timezone('UTC', observation_datetime),
         'observation:' || observation_concept_id || coalesce('=' || nullif(value_as_concept_id, 0), '') FROM observation
)
SELECT s.encounter, array_to_string(list(e.code ORDER BY e.t, e.code) FILTER (e.code IS NOT NULL), ' ') AS codes,
       array_to_string(list(CAST(floor((epoch_us(e.t) - epoch_us(s.adm)) / 86400000000.0) AS INT) ORDER BY e.t, e.code)
                       FILTER (e.code IS NOT NULL), ' ') AS days
FROM stays s LEFT JOIN events e ON e.person_id = s.person_id AND e.t BETWEEN s.adm AND s.dis GROUP BY s.encounter"""

MATCHED_COMPARISON_STAYS_SQL = f"""WITH {_ENCOUNTERS}, {_LABELS}, {_AKI},
fatal AS (
  SELECT u.person_id, u.encounter FROM unit_stays u JOIN death d ON d.person_id = u.person_id
  WHERE timezone('UTC', d.death_datetime) BETWEEN u.hospital_admission_time AND u.hospital_discharge_time
),
stays AS (
  SELECT p.*, p.encounter IN (SELECT encounter FROM aki_enc) AS injured,
         p.person_id IN (SELECT u.person_id FROM unit_stays u JOIN aki_enc a ON a.encounter = u.encounter) AS ever_injured
  FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM fatal f WHERE f.person_id = p.person_id AND f.encounter = p.encounter)
),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY adm, encounter) AS k FROM stays WHERE injured OR NOT ever_injured
),
ranked AS (
  SELECT f.*, p.gender_concept_id AS gender, p.year_of_birth // 10 AS decade, year(f.adm) AS y,
         row_number() OVER (PARTITION BY f.injured, gender, decade, y ORDER BY f.adm, f.person_id) AS rank,
         CASE WHEN EXISTS (SELECT 1 FROM labels l WHERE l.person_id = f.person_id AND l.encounter = f.encounter) THEN 1 ELSE 0 END AS readmitted
  FROM firsts f JOIN person p ON p.person_id = f.person_id WHERE f.k = 1
)
SELECT a.person_id AS case_person_id, a.encounter AS case_encounter, b.person_id AS control_person_id, b.encounter AS control_encounter,
       a.readmitted AS case_readmitted, b.readmitted AS control_readmitted
FROM ranked a JOIN ranked b ON a.injured AND NOT b.injured AND a.gender = b.gender AND a.decade = b.decade AND a.y = b.y AND a.rank = b.rank"""
