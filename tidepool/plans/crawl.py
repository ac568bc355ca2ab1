"""Crawl dataflow in batch form over ``web_pages`` and ``crawl_messages``."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.urls import DEFAULT_HOST
from tidepool.operators import graph
from tidepool.operators import pages as page_ops
from tidepool.operators.queue import decode_urls, parser_stage
from tidepool.session import checkpoint_root, read_table, table_path, work_path
from tidepool.sources import fs
from tidepool.sources.files import append_batch
from tidepool.sources.store import newest_manifest, read_store, upsert_by_key

log = logging.getLogger(__name__)


def link_graph(spark: SparkSession, folder: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Edges (src, dst) of the stored pages, from their latest fetch."""
    return page_ops.internal_links(read_table(spark, folder, "web_pages"), host)


def page_store(spark: SparkSession, folder: str) -> str:
    """Root of a store of the latest fetch of every page, split by URL.

    Jobs on the same delivery of pages share it; the first of them writes it.
    """
    root = f"{checkpoint_root(spark)}/tidepool-work/pages-{fs.delivery_id(spark, table_path(folder, 'web_pages'))}"
    if not newest_manifest(spark, root):
        try:
            upsert_by_key(spark, read_table(spark, folder, "web_pages"), root, ["url"], ["fetched_at", "html"])
        except FileExistsError:
            log.info("another job has written %s meanwhile", root)
    return root


def links_from(spark: SparkSession, folder: str, host: str = DEFAULT_HOST) -> Callable[[DataFrame], DataFrame]:
    """A function from pages (url) to their links (src, dst), which reads and parses only these pages."""
    root = page_store(spark, folder)
    return lambda pages: page_ops.links_of_latest(read_store(spark, root, pages), host)


def page_importance(spark: SparkSession, folder: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Importance of every page in the link graph; links to a section count for its page."""
    page = lambda c: F.substring_index(c, "#", 1).alias(c)
    return graph.page_importance(link_graph(spark, folder, host).select(page("src"), page("dst")).distinct())


def _seed_frame(spark: SparkSession, seeds: list[str] | DataFrame) -> DataFrame:
    if isinstance(seeds, DataFrame):
        return seeds.select("url")
    return spark.createDataFrame([(s,) for s in seeds], "url string")


def reachable(spark: SparkSession, folder: str, seeds: list[str] | DataFrame, max_depth: int = 2,
              host: str = DEFAULT_HOST) -> DataFrame:
    """Pages reached within ``max_depth - 1`` hops of the seeds."""
    return graph.reachable_pages(links_from(spark, folder, host), _seed_frame(spark, seeds), max_depth)


def discovered(spark: SparkSession, folder: str, seeds: list[str] | DataFrame, max_depth: int = 2,
               host: str = DEFAULT_HOST) -> DataFrame:
    """URLs linked from the pages a bounded crawl visits, seeds excluded."""
    return graph.discovered_links(links_from(spark, folder, host), _seed_frame(spark, seeds), max_depth)


def unseen_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate URLs from the filter queue that have not been fetched yet, each once."""
    msgs = read_table(spark, folder, "crawl_messages").where(F.col("queue") == "filter_queue")
    candidates = decode_urls(msgs).select("url").distinct()
    seen = read_table(spark, folder, "web_pages").select("url")
    return candidates.join(seen, "url", "left_anti")


def queue_messages(spark: SparkSession, folder: str, queue: str) -> DataFrame:
    return read_table(spark, folder, "crawl_messages").where(F.col("queue") == queue)


def parser_stage_filter(spark: SparkSession, folder: str, host: str = DEFAULT_HOST,
                        filter_queue: str | None = None) -> DataFrame:
    """The parser stage: distinct article links of each link-list message, each
    published as its own message on the filter queue."""
    kept = parse_links(read_table(spark, folder, "crawl_messages"), host)
    publish_urls(kept, filter_queue or work_path(spark, "filter-queue"),
                 batch_id=fs.delivery_id(spark, table_path(folder, "crawl_messages")))
    return kept


def parse_links(messages: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Article links kept by the parser stage, one row per (msg_id, url)."""
    return parser_stage(decode_urls(messages.where(F.col("queue") == "parser_queue")), host)


def publish_urls(urls: DataFrame, queue_path: str, batch_id: str) -> None:
    """Durably append one message per URL to a queue folder, once per batch."""
    append_batch(urls.select("msg_id", F.col("url").alias("body")), queue_path, batch_id)
