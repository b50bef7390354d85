"""carepath: Spark jobs for hospital encounter records of diabetic patients.

The package cleans the bulk encounter extract, derives analysis columns
(admission label, visit total, readmission flag, age group, diagnosis
category), reports on length of stay and readmission, tests associations,
ingests incremental CSV extracts and keeps a merged encounter table current.

Layout:
  schema        the declared 50-column encounter schema and the clinical code lists
  functions/    column expressions (pure ``Column`` builders, no I/O)
  operators/    DataFrame -> DataFrame transformations
  sources/      readers and writers (Parquet, CSV, catalog, extract lines)
  plans/        end-to-end jobs taking ``(spark, data_dir)``
  streaming/    Structured Streaming jobs over landed extract lines
"""

__all__ = ["schema"]
