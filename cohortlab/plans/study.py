"""One study run: every intermediate result of the pipeline, built on demand.

`Study(spark, tables_dir)` gives attribute access to each step's DataFrame
(`study.cohort`, `study.extract_measurements`, `study.feature_matrix`, ...).
Each is built once per Study.  The results that many later steps read — the
cohort, the common concepts, the five extracts, the feature table — are
written as parquet stages under the run folder and read back, which cuts the
lineage (a lost executor costs a re-read, not a recomputation of the chain)
and lets a job resume from them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT, Settings
from cohortlab.operators import assemble as A
from cohortlab.operators import cohort as C
from cohortlab.operators import concepts as K
from cohortlab.operators import features as Fe
from cohortlab.operators import models as M
from cohortlab.operators import selection as S
from cohortlab.operators.univariate import univariate_logit_of_rows
from cohortlab.sources.files import inputs_fingerprint, mark_stage, read_stage, run_dir, stage_done, write_table
from cohortlab.sources.tables import Tables


class Study:
    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        settings: Settings = DEFAULT,
        out_dir: str | None = None,
        resume: bool = False,
        tables: Tables | None = None,
    ):
        self.spark = spark
        self.tables = tables or Tables(spark, tables_dir)
        self.tables_dir = tables_dir
        self.settings = settings
        self._out_dir = out_dir
        self.resume = resume

    # --- stage handling ----------------------------------------------------------------------

    @cached_property
    def out_dir(self) -> str:
        return self._out_dir or run_dir(self.spark, "study")

    def stage_path(self, name: str) -> str:
        return f"{self.out_dir.rstrip('/')}/{name}"

    def stage(self, name: str, build) -> DataFrame:
        """Write the result of `build()` as stage `name` and return it read back.

        With `resume`, a stage that was completely written before, from the same input
        files and settings, is read instead.
        """
        path = self.stage_path(name)
        if not self.resume:
            return write_table(build(), path)
        if stage_done(self.spark, path, self.fingerprint):
            return read_stage(self.spark, path)
        table = write_table(build(), path)
        mark_stage(self.spark, path, self.fingerprint)
        return table

    @cached_property
    def fingerprint(self) -> str:
        return inputs_fingerprint(self.spark, self.tables_dir, (self.settings, self.tables.known_until))

    # --- cohort ------------------------------------------------------------------------------

    @cached_property
    def encounters(self) -> DataFrame:
        return C.encounter_table(self.tables.unit_stays)

    @cached_property
    def readmission_labels(self) -> DataFrame:
        return C.readmission_labels(self.tables.unit_stays, self.settings.readmission_window_days)

    @cached_property
    def aki_condition_rows(self) -> DataFrame:
        return C.aki_condition_rows(
            self.tables.condition_occurrence, self.tables.unit_stays, self.settings.aki_concept_ids
        )

    @cached_property
    def aki_encounters(self) -> DataFrame:
        return self.stage(
            "aki_encounters", lambda: C.aki_encounters(self.tables.unit_stays, self.aki_condition_rows)
        )

    @cached_property
    def labelled_unit_rows(self) -> DataFrame:
        return C.labelled_unit_rows(self.tables.unit_stays, self.aki_encounters, self.readmission_labels)

    @cached_property
    def in_stay_deaths(self) -> DataFrame:
        return C.in_stay_death_encounters(self.tables.unit_stays, self.aki_encounters, self.tables.death)

    @cached_property
    def cohort(self) -> DataFrame:
        return self.stage("cohort", lambda: C.final_cohort(self.labelled_unit_rows, self.in_stay_deaths))

    # --- concepts and extracts ----------------------------------------------------------------

    def domain_rows(self) -> dict[str, DataFrame]:
        t = self.tables
        return {
            "observation": t.observation,
            "measurement": t.measurement,
            "procedure": t.procedure_occurrence,
            "condition": t.condition_occurrence,
        }

    def thresholds(self) -> dict[str, float]:
        s = self.settings
        return {
            "observation": s.observation_threshold,
            "measurement": s.measurement_threshold,
            "procedure": s.procedure_threshold,
            "condition": s.condition_threshold,
        }

    @cached_property
    def concept_prevalence(self) -> DataFrame:
        return K.all_domains(self.domain_rows(), self.cohort, None)

    @cached_property
    def common_concepts(self) -> DataFrame:
        return self.stage(
            "common_concepts",
            lambda: K.all_domains(self.domain_rows(), self.cohort, self.thresholds()).select(
                "domain", "concept_id", "frequency"
            ),
        )

    def common_of(self, domain: K.Domain) -> DataFrame:
        return self.common_concepts.where(F.col("domain") == domain.name).select(
            F.col("concept_id").alias(domain.concept), "frequency"
        )

    @cached_property
    def extract_observations(self) -> DataFrame:
        return self.stage(
            "extract_observations",
            lambda: K.extract_observations(self.tables.observation, self.cohort, self.common_of(K.OBSERVATION)),
        )

    @cached_property
    def extract_measurements(self) -> DataFrame:
        return self.stage(
            "extract_measurements",
            lambda: K.extract_measurements(self.tables.measurement, self.cohort, self.common_of(K.MEASUREMENT)),
        )

    @cached_property
    def extract_procedures(self) -> DataFrame:
        return self.stage(
            "extract_procedures",
            lambda: K.extract_procedures(self.tables.procedure_occurrence, self.cohort, self.common_of(K.PROCEDURE)),
        )

    @cached_property
    def extract_conditions(self) -> DataFrame:
        return self.stage(
            "extract_conditions",
            lambda: K.extract_conditions(self.tables.condition_occurrence, self.cohort, self.common_of(K.CONDITION)),
        )

    @cached_property
    def extract_demographics(self) -> DataFrame:
        return self.stage(
            "extract_demographics", lambda: K.extract_demographics(self.tables.person, self.cohort)
        )

    # --- feature blocks ----------------------------------------------------------------------

    @cached_property
    def categorical_measurement_features(self) -> DataFrame:
        return self.stage(
            "categorical_measurement_features",
            lambda: Fe.categorical_measurement_features(self.extract_measurements, self.cohort),
        )

    @cached_property
    def continuous_measurement_stats(self) -> DataFrame:
        return Fe.continuous_measurement_stats(self.extract_measurements, self.cohort)

    @cached_property
    def last_observation(self) -> DataFrame:
        return Fe.last_observation_before_discharge(self.extract_observations, self.cohort)

    @cached_property
    def observation_features(self) -> DataFrame:
        return self.stage("observation_features", lambda: Fe.observation_features(self.last_observation))

    @cached_property
    def procedure_counts(self) -> DataFrame:
        return Fe.event_counts(self.extract_procedures, self.cohort, "procedure_concept_id")

    @cached_property
    def condition_counts(self) -> DataFrame:
        return Fe.event_counts(self.extract_conditions, self.cohort, "condition_concept_id")

    @cached_property
    def demographic_features(self) -> DataFrame:
        return Fe.demographic_features(self.extract_demographics, self.settings.as_of_year)

    @cached_property
    def encounter_info(self) -> DataFrame:
        return self.stage("encounter_info", lambda: Fe.encounter_info(self.cohort, self.tables.planned_visits))

    @cached_property
    def continuous_cells(self) -> DataFrame:
        return self.stage(
            "continuous_cells",
            lambda: A.continuous_cells(
                self.observation_features,
                Fe.continuous_measurement_cells(self.continuous_measurement_stats),
                self.categorical_measurement_features,
                self.coded_measurement_names,
            ),
        )

    @cached_property
    def coded_measurement_names(self) -> list[str]:
        return A.feature_list(self.categorical_measurement_features)

    @cached_property
    def scaling_parameters(self) -> DataFrame:
        return A.scaling_parameters(self.continuous_cells, self.encounter_info)

    @cached_property
    def continuous_block(self) -> DataFrame:
        return A.continuous_block(self.continuous_cells, self.encounter_info)

    @cached_property
    def categorical_cells(self) -> DataFrame:
        return self.stage(
            "categorical_cells",
            lambda: A.categorical_cells(
                self.observation_features,
                Fe.count_cells(self.procedure_counts, "procedure_concept_id", "proc_", "procedure"),
                Fe.count_cells(self.condition_counts, "condition_concept_id", "cond_", "condition"),
            ),
        )

    @cached_property
    def categorical_block(self) -> DataFrame:
        return A.categorical_block(self.categorical_cells, self.encounter_info)

    @cached_property
    def feature_state(self) -> DataFrame:
        """Names, means and deviations of all features, learned from this study's encounters."""
        return self.stage(
            "feature_state",
            lambda: A.learn_features(
                self.encounter_info, self.demographic_features, self.scaling_parameters, self.categorical_cells
            ),
        )

    def rows_of(self, features: list[Row], fill: bool = False) -> DataFrame:
        """Feature values of this study's encounters by a state learned here or elsewhere."""
        return A.feature_rows(
            self.encounter_info, self.demographic_features, self.continuous_cells, self.categorical_cells, features, fill
        )

    @cached_property
    def feature_names(self) -> list[str]:
        return [f.feature for f in A.in_order(self.feature_state.collect())]

    @cached_property
    def feature_rows(self) -> DataFrame:
        """One row per encounter with its values in the order of `feature_names`."""
        return self.stage("feature_rows", lambda: self.rows_of(self.feature_state.collect()))

    @cached_property
    def feature_cells(self) -> DataFrame:
        """The feature table in long form, made from `feature_rows` as it is read."""
        return A.long_form(self.feature_rows, self.feature_names)

    @cached_property
    def feature_matrix(self) -> DataFrame:
        return self.stage("feature_matrix", lambda: self.feature_cells)

    @cached_property
    def feature_catalog(self) -> DataFrame:
        parts = (
            A.block_catalog(self.continuous_cells, "continuous")
            .unionByName(A.block_catalog(self.categorical_cells, "categorical"))
            .unionByName(A.info_catalog(self.encounter_info, self.demographic_features))
        )
        present = self.feature_matrix.select("feature").distinct().where(F.col("feature") != "readmission")
        return parts.join(present, "feature", "left_semi").dropDuplicates(["feature"])

    # --- selection ---------------------------------------------------------------------------

    @cached_property
    def univariate_logit(self) -> DataFrame:
        return self.stage(
            "univariate_logit",
            lambda: univariate_logit_of_rows(self.feature_rows, self.feature_names, self.settings.univariate_p_value),
        )

    @cached_property
    def univariate_selected(self) -> DataFrame:
        return self.univariate_logit.where(F.col("kept")).select("feature")

    @cached_property
    def correlation_pairs(self) -> DataFrame:
        names = A.feature_list(self.univariate_selected)
        return self.stage(
            "correlation_pairs",
            lambda: S.correlations(self.vectors_over(names), names),
        )

    @cached_property
    def pruned(self) -> DataFrame:
        return self.stage(
            "pruned_features",
            lambda: S.correlation_prune(
                self.univariate_selected, self.correlation_pairs, self.settings.correlation_threshold
            ),
        )

    @cached_property
    def split(self) -> DataFrame:
        s = self.settings
        return self.stage("split", lambda: M.train_test_split(self.feature_rows, s.test_share, s.seed))

    def vectors_over(self, features: list[str]) -> DataFrame:
        """(encounter, label, features) over the given features."""
        return S.vectors_of_rows(self.feature_rows, self.feature_names, features)

    def vectors(self, features: list[str], name: str) -> DataFrame:
        """Stage `name`: (encounter, label, features, is_test) over the given features."""
        return self.stage(name, lambda: self.vectors_over(features).join(self.split, "encounter"))

    @cached_property
    def pruned_names(self) -> list[str]:
        return A.feature_list(self.pruned)

    @cached_property
    def importance_forest(self):
        names = self.pruned_names
        if not names:
            return None
        data = self.vectors(names, "pruned_vectors").where(~F.col("is_test"))
        forest = M.forest(self.settings.forest_trees, self.settings.seed, scores=False)
        return M.fit_all({"forest": forest}, data, self.settings)["forest"]

    @cached_property
    def importances(self) -> DataFrame:
        names = self.pruned_names
        rows = M.importances(self.importance_forest, names) if names else []
        return self.spark.createDataFrame(rows, "feature string, importance double")

    @cached_property
    def forest_selected(self) -> DataFrame:
        names = self.pruned_names
        if not names:
            return self.importances
        return self.stage(
            "selected_features", lambda: self.importances.where(F.col("importance") >= F.lit(1.0 / len(names)))
        )

    @cached_property
    def top_importances(self) -> DataFrame:
        from pyspark.sql import Window

        order = [F.col("importance").desc(), F.col("feature").asc()]
        # distributed top-k first; the rank is numbered over the k kept rows only
        top = self.importances.orderBy(*order).limit(self.settings.top_k_importances)
        return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "feature", "importance")

    @cached_property
    def selected_names(self) -> list[str]:
        return A.feature_list(self.forest_selected)

    # --- models ------------------------------------------------------------------------------

    @cached_property
    def model_data(self) -> DataFrame:
        return self.vectors(self.selected_names, "model_vectors")

    @cached_property
    def train_data(self) -> DataFrame:
        return self.model_data.where(~F.col("is_test"))

    @cached_property
    def test_data(self) -> DataFrame:
        return self.model_data.where(F.col("is_test"))

    @cached_property
    def _models(self) -> dict:
        return {}

    def fitted(self, *names: str) -> dict:
        """The named models; those not fitted yet are, on one persisted copy of the training rows."""
        s = self.settings
        estimators = {
            "logistic": lambda: M.logistic(self.train_data.count(), s.logistic_c),
            "forest": lambda: M.forest(s.forest_trees, s.seed),
            "neural": lambda: M.neural(len(self.selected_names), s.neural_hidden, s.neural_epochs, s.seed),
        }
        missing = [name for name in names if name not in self._models]
        if missing:
            self._models.update(M.fit_all({name: estimators[name]() for name in missing}, self.train_data, s))
        return {name: self._models[name] for name in names}

    def test_scores(self, model: str) -> DataFrame:
        return M.score(self.fitted(model)[model], self.test_data)

    def train_scores(self, model: str) -> DataFrame:
        return M.score(self.fitted(model)[model], self.train_data)

    @cached_property
    def all_test_scores(self) -> DataFrame:
        self.fitted(*M.MODELS)
        out = None
        for m in M.MODELS:
            part = self.test_scores(m).select(F.lit(m).alias("model"), "encounter", "label", "score")
            out = part if out is None else out.unionByName(part)
        return self.stage("test_scores", lambda: out)

    @cached_property
    def all_train_scores(self) -> DataFrame:
        self.fitted(*M.MODELS)
        out = None
        for m in M.MODELS:
            part = self.train_scores(m).select(F.lit(m).alias("model"), "encounter", "label", "score")
            out = part if out is None else out.unionByName(part)
        return out

    @cached_property
    def forward_selected(self) -> DataFrame:
        from cohortlab.operators.forward import forward_select_of_vectors

        s = self.settings
        return self.stage(
            "forward_selected",
            lambda: forward_select_of_vectors(
                self.vectors_over(sorted(self.pruned_names)), self.pruned_names, s.logistic_c, s.forward_folds, s.seed
            ),
        )
