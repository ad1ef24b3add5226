"""Parameters of the cohort, feature, selection and model jobs.

Every threshold the jobs use lives here so that a run is fully described by
one `Settings` value.  The defaults reproduce the study the jobs were built
for: acute kidney injury (AKI) admissions and their 30-day readmission.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Condition concepts that mark acute kidney injury: the 40 codes 7100001-7100040.
AKI_CONCEPT_IDS: tuple[int, ...] = tuple(range(7100001, 7100041))


@dataclass(frozen=True)
class Settings:
    """Parameters of one run of the pipeline."""

    # cohort
    aki_concept_ids: tuple[int, ...] = AKI_CONCEPT_IDS
    readmission_window_days: int = 30

    # common concepts: share of cohort persons (observation) or visits (others)
    observation_threshold: float = 0.3
    measurement_threshold: float = 0.30
    procedure_threshold: float = 0.1
    condition_threshold: float = 0.1

    # features
    as_of_year: int = 2024

    # selection
    univariate_p_value: float = 0.001
    correlation_threshold: float = 0.95
    top_k_importances: int = 150

    # models
    test_share: float = 0.2
    seed: int = 42
    forest_trees: int = 100
    # most training rows that the forest is grown from; every task that grows a tree holds them
    forest_rows: int = 200_000
    # training rows in a partition; the network averages its weights over partitions after each pass
    partition_rows: int = 8_192
    # training rows that a task of the logistic fit sums up
    logistic_partition_rows: int = 65_536
    logistic_c: float = 1.0
    neural_hidden: tuple[int, ...] = (100, 1000)
    neural_epochs: int = 80
    forward_folds: int = 5

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULT = Settings()
