"""tidepool: DataFrame and Structured Streaming jobs for listening KPIs, course
analytics, table profiling, page and link processing, crawl dataflow, logs and
forecasts.

Every operator is a plain function from DataFrames to a DataFrame, so jobs compose
with ``DataFrame.transform`` and Catalyst sees the whole plan.  The named jobs in
``tidepool.plans`` take ``(spark, folder)`` where ``folder`` holds one Parquet file
per input table.
"""

__version__ = "0.1.0"
