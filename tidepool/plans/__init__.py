"""Named jobs.  Each takes ``(spark, folder)``, where ``folder`` holds one Parquet
file per input table, and returns the job's result as a DataFrame."""
