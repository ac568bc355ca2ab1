"""Log and forecast feeds: ``app_logs`` lines and stored ``forecasts`` responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import utc_day
from tidepool.operators import semistructured as ops
from tidepool.session import read_table, table_path, work_path
from tidepool.sources import fs
from tidepool.sources.files import append_batch


def log_json_ingest(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """Decode JSON log lines into typed fields; lines that are not exactly one JSON
    object go to the reject table with their receipt time, host and raw text."""
    logs = read_table(spark, folder, "app_logs")
    valid, rejected = ops.split_json_lines(logs)
    append_batch(rejected.select("received_at", "host", "message"), rejects or work_path(spark, "log-rejects"),
                 fs.delivery_id(spark, table_path(folder, "app_logs")))
    return ops.log_fields(valid)


def forecast_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return ops.flatten_forecasts(read_table(spark, folder, "forecasts"))


def search_history_append(spark: SparkSession, folder: str, history: str | None = None,
                          batch_id: str | None = None) -> DataFrame:
    """Append one history record per successful search; a restarted run rewrites its
    own batch instead of appending it twice.  Returns the whole history."""
    rows = ops.search_history_rows(read_table(spark, folder, "forecasts"))
    history = history or work_path(spark, "search-history")
    append_batch(rows, history, batch_id or fs.delivery_id(spark, table_path(folder, "forecasts")))
    return spark.read.parquet(history).select("request_id", "location", "country", "date_searched")


def daily_log_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per daily log index and level: the check a log team runs after routing.

    The index is the one ``daily_log_routing`` assigns (event time, else receipt
    time, as a UTC day); the level is lower-cased, NULL for lines without one.
    """
    from tidepool.functions.json import string_field
    from tidepool.streaming.logs import with_daily_index

    routed = with_daily_index(read_table(spark, folder, "app_logs"))
    v = F.try_parse_json(F.col("message"))
    level = F.when(ops.single_json_object(F.col("message")), F.lower(string_field(v, "$.level")))
    return routed.groupBy("index", level.alias("level")).agg(F.count(F.lit(1)).alias("lines"))


def service_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and service: log lines, error share, mean and 95th-percentile latency.

    A line counts on the day of its event time, however late it arrives, and on that of its
    receipt if it has none.  The percentile comes from a sketch of fixed size.
    """
    valid, _ = ops.split_json_lines(read_table(spark, folder, "app_logs"))
    day = utc_day(ts=F.coalesce("event_time", "received_at"))
    errors = F.count_if(F.lower("level") == "error")
    return (ops.log_fields(valid).groupBy(day.alias("day"), "service")
            .agg(F.count(F.lit(1)).alias("lines"), errors.alias("errors"),
                 (errors / F.count(F.lit(1))).alias("error_rate"), F.avg("latency_ms").alias("mean_latency"),
                 F.percentile_approx("latency_ms", 0.95, 10_000).alias("p95_latency")))
