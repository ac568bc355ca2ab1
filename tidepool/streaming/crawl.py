"""The crawl loop as a stream over stored pages.

Fetch requests (the fetcher queue plus the job's own frontier folder) pass the
seen-set filter; for each newly accepted URL the stored page is archived and
logged, and its article links that were never accepted are written back into the
frontier folder.  A streaming plan cannot hold a cycle, so each run with
``availableNow`` processes one crawl level and the next run picks up the frontier
files the previous one wrote.  The logs of a micro-batch are keyed by its batch id, so a
replayed batch replaces its own rows.  It may write its frontier again, where the seen-set
drops what has come before.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidepool.functions.urls import DEFAULT_HOST, archive_file_name
from tidepool.operators import pages as page_ops
from tidepool.operators.queue import decode_urls
from tidepool.plans.crawl import page_store
from tidepool.session import work_path
from tidepool.sources import fs
from tidepool.sources.files import append_batch
from tidepool.sources.store import read_store
from tidepool.streaming.queue import first_seen
from tidepool.streaming.runner import run_available, stream_folder, stream_table

MESSAGE_SCHEMA = StructType([StructField("msg_id", LongType()), StructField("queue", StringType()),
                             StructField("body", StringType())])


def _frontier_batch(spark: SparkSession, pages_root: str, root: str, host: str):
    def handle(accepted: DataFrame, batch_id: int) -> None:
        bid = f"{batch_id:012d}"
        append_batch(accepted.select("url", "first_msg_id"), f"{root}/accepted", bid)
        accepted = spark.read.parquet(f"{root}/accepted").where(F.col("batch_id") == bid)
        fetched = (read_store(spark, pages_root, accepted.select("url"))
                   .where(F.col("html").isNotNull() & (F.col("html") != "")).persist())
        try:
            append_batch(page_ops.archive_rows(fetched), f"{root}/archive", bid)
            log = fetched.select("url", F.concat(F.lit("pages/"), archive_file_name(F.col("url"))).alias("file_path"),
                                 F.col("fetched_at").alias("logged_at"))
            append_batch(log, f"{root}/fetch_log", bid)
            links = page_ops.article_links(page_ops.extract_links(fetched, host), host)
            found = (links.select(F.col("link").alias("url"), F.col("url").alias("source_url"))
                     .groupBy("url").agg(F.min("source_url").alias("source_url")))
            # Only accepted URLs among this batch's links matter: the semi-join keeps the
            # small side as the build side, so the growing accepted log is scanned, not
            # shuffled.
            seen = spark.read.parquet(f"{root}/accepted").select("url").join(found.select("url"), "url", "left_semi")
            append_batch(found.join(seen, "url", "left_anti"), f"{root}/emitted", bid)
        finally:
            fetched.unpersist()
        emitted = spark.read.parquet(f"{root}/emitted").where(F.col("batch_id") == bid)
        (emitted.select(F.xxhash64("url").alias("msg_id"), F.lit("fetcher_queue").alias("queue"),
                        F.col("url").alias("body"))
         .write.mode("append").parquet(f"{root}/frontier"))

    return handle


def crawl_frontier_stream(spark: SparkSession, folder: str, host: str = DEFAULT_HOST, root: str | None = None,
                          levels: int | None = None) -> DataFrame:
    """Run the crawl loop until no new page is found, or for ``levels`` levels; returns the emitted frontier
    (url, source_url, batch_id).  The archive, fetch log and accepted URLs are kept
    beside it under ``root``."""
    root = root or work_path(spark, "crawl")
    frontier = f"{root}/frontier"
    if not fs.exists(spark, frontier):
        spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(frontier)
    seeds = (stream_table(spark, folder, "crawl_messages").where(F.col("queue") == "fetcher_queue")
             .select("msg_id", "queue", "body"))
    requests = seeds.unionByName(stream_folder(spark, frontier, MESSAGE_SCHEMA))
    accepted = first_seen(decode_urls(requests).select("msg_id", "url"))
    writer = accepted.writeStream.outputMode("update").foreachBatch(
        _frontier_batch(spark, page_store(spark, folder), root, host))
    emitted = f"{root}/emitted"
    before = -1
    for _ in itertools.count() if levels is None else range(levels):
        run_available(writer, f"{root}/checkpoint")
        now = spark.read.parquet(emitted).count() if fs.exists(spark, emitted) else 0
        if now == before:
            break
        before = now
    if not fs.exists(spark, emitted):
        return spark.createDataFrame([], "url string, source_url string, batch_id string")
    return spark.read.parquet(emitted).select("url", "source_url", "batch_id")
