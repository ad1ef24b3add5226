"""cohortlab: kidney-injury readmission cohorts, features and models on Spark.

Build a cohort of hospital encounters with acute kidney injury from an export
of care-unit stays and OMOP-style warehouse tables, label 30-day
readmissions, remove stays that end in death, find the concepts recorded for
enough of the cohort, turn the long event tables into one feature vector per
encounter, select features and train and score readmission models.

Everything runs as Spark DataFrame jobs and `pyspark.ml` pipelines.
"""

__version__ = "0.1.0"
