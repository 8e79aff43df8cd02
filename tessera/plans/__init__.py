"""End-to-end jobs. Each takes ``(spark, folder)``, reads its input tables
as ``folder/<name>.parquet`` and returns a DataFrame; ``catalog.JOBS`` lists
them by name for the command-line runner."""
