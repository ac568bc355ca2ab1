"""Page ETL and link extraction over the stored fetches ``web_pages``."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.urls import DEFAULT_HOST, archive_file_name
from tidepool.operators import pages as ops
from tidepool.session import read_table, table_path, work_path
from tidepool.sources import fs
from tidepool.sources.files import append_batch, list_documents, write_jdbc
from tidepool.sources.store import upsert_by_key


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "web_pages")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    return ops.page_text(_pages(spark, folder))


def words_by_length(spark: SparkSession, folder: str) -> DataFrame:
    return ops.words_by_length(_pages(spark, folder))


def extract_links(spark: SparkSession, folder: str, host: str = DEFAULT_HOST) -> DataFrame:
    return ops.extract_links(_pages(spark, folder), host)


def article_links(spark: SparkSession, folder: str, host: str = DEFAULT_HOST) -> DataFrame:
    links = ops.extract_links(ops.latest_fetch(_pages(spark, folder)), host)
    return ops.article_links(links, host)


def internal_links(spark: SparkSession, folder: str, host: str = DEFAULT_HOST) -> DataFrame:
    return ops.internal_links(_pages(spark, folder), host)


def language_links(spark: SparkSession, folder: str) -> DataFrame:
    return ops.language_links(_pages(spark, folder))


def page_metadata_job(spark: SparkSession, folder: str, table: str | None = None,
                      processed_at: str | None = None, processed_by: str = "tidepool",
                      jdbc_url: str | None = None, jdbc_table: str = "page_metadata",
                      jdbc_properties: dict | None = None) -> DataFrame:
    """Extract page metadata and append it to a SQL table with audit columns.

    Pages are read whole from the stored table and parsed on the executors; no page
    passes through the Spark driver.  The sink is a JDBC table when ``jdbc_url`` is given,
    else a Parquet table at ``table``.  Categories are stored as JSON array text.
    A rerun appends again.  Returns the rows of this run.
    """
    at = processed_at or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    rows = ops.page_metadata(_pages(spark, folder), at, processed_by).persist()
    stored = rows.withColumn("categories", F.to_json("categories"))
    if jdbc_url:
        write_jdbc(stored, jdbc_url, jdbc_table, jdbc_properties)
    else:
        stored.write.mode("append").parquet(table or work_path(spark, "page-metadata"))
    return rows


def page_archive(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Store each page under a file name made from its URL; later fetches replace
    earlier copies.  Returns the archive contents."""
    rows = ops.archive_rows(_pages(spark, folder))
    return upsert_by_key(spark, rows, archive or work_path(spark, "page-archive"), ["file_name"],
                         ["fetched_at", "url"])


def page_text_export(spark: SparkSession, archive_dir: str, out_dir: str) -> DataFrame:
    """Copy every ``*.html`` file of a folder of archived pages to a text file named after it.

    Files are copied in parallel and byte for byte; those that cannot be read are skipped, and
    a second run replaces the text files.  The manifest of written files (out_name, bytes) is
    stored beside them once all are there, and returned.
    """
    manifest = ops.export_text_files(list_documents(spark, archive_dir, ".html"), f"{out_dir}/files")
    manifest.write.mode("overwrite").parquet(f"{out_dir}/_manifest")
    return spark.read.parquet(f"{out_dir}/_manifest")


def page_archive_files(spark: SparkSession, folder: str, archive_dir: str) -> DataFrame:
    """Store each fetched page as one HTML file named from its URL; returns the manifest."""
    manifest = ops.archive_files(_pages(spark, folder), archive_dir)
    manifest.write.mode("overwrite").parquet(f"{archive_dir}-manifest")
    return spark.read.parquet(f"{archive_dir}-manifest")


def fetch_log_append(spark: SparkSession, folder: str, log: str | None = None,
                     batch_id: str | None = None) -> DataFrame:
    """Append one time-stamped record per stored fetch to the fetch log.

    The batch id defaults to one derived from the input table, so a restarted run
    rewrites its own batch instead of appending it twice.  Returns the whole log.
    """
    pages = _pages(spark, folder)
    rows = pages.select("url", F.concat(F.lit("pages/"), archive_file_name(F.col("url"))).alias("file_path"),
                        F.col("fetched_at").alias("logged_at"))
    log = log or work_path(spark, "fetch-log")
    append_batch(rows, log, batch_id or fs.delivery_id(spark, table_path(folder, "web_pages")))
    return spark.read.parquet(log).select("url", "file_path", "logged_at")


def first_fetch(log: DataFrame) -> DataFrame:
    """Per URL the record with the smallest logged_at, ties by file_path."""
    pick = F.min_by(F.struct("file_path", "logged_at"), F.struct("logged_at", "file_path"))
    return log.groupBy("url").agg(pick.alias("r")).select("url", "r.file_path", "r.logged_at")


def first_fetch_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return first_fetch(fetch_log_append(spark, folder))


# DuckDB statements over views named after the input tables.
_FILE = "replace(replace(replace(url, 'https://', ''), 'http://', ''), '/', '_') || '.html'"

PAGE_ARCHIVE_SQL = f"""
SELECT file_name, url, fetched_at, html FROM (
  SELECT {_FILE} AS file_name, url, fetched_at, html,
         row_number() OVER (PARTITION BY {_FILE} ORDER BY fetched_at DESC, url DESC) AS rn
  FROM web_pages) WHERE rn = 1
"""

FETCH_LOG_APPEND_SQL = f"SELECT url, 'pages/' || {_FILE} AS file_path, fetched_at AS logged_at FROM web_pages"

FIRST_FETCH_LOOKUP_SQL = f"""
SELECT url, file_path, logged_at FROM (
  SELECT url, 'pages/' || {_FILE} AS file_path, fetched_at AS logged_at,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at, 'pages/' || {_FILE}) AS rn
  FROM web_pages) WHERE rn = 1
"""
