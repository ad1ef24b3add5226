"""DataFrame -> DataFrame steps of the pipeline: cohort, concepts, features, assembly,
selection, models and metrics, plus the ordered-scan operator they share."""
