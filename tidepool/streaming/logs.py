"""Routing collected log lines into daily partitions by event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import utc_day
from tidepool.operators.semistructured import event_time
from tidepool.session import work_path
from tidepool.streaming.runner import run_available, stream_table

INDEX_PREFIX = "logstash-"


def with_daily_index(logs: DataFrame) -> DataFrame:
    """Adds ``index``: the prefix and the event time's UTC date as yyyy.MM.dd.

    Late lines go to the day of their event time however late they arrive."""
    day = F.date_format(utc_day(ts=event_time()), "yyyy.MM.dd")
    return logs.select(F.concat(F.lit(INDEX_PREFIX), day).alias("index"), "received_at", "source", "host",
                       "message")


def daily_log_routing(spark: SparkSession, folder: str, sink: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Stream log lines, unchanged, into one partition per day."""
    base = work_path(spark, "daily-logs")
    sink, checkpoint = sink or f"{base}/out", checkpoint or f"{base}/checkpoint"
    routed = with_daily_index(stream_table(spark, folder, "app_logs"))
    run_available(routed.writeStream.format("parquet").partitionBy("index"), checkpoint, sink)
    return spark.read.parquet(sink).select("index", "received_at", "source", "host", "message")
