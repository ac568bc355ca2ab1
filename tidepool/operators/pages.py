"""Page jobs on a table of fetched pages ``(url, fetched_at, html)``."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidepool.functions.columns import strip_ws
from tidepool.functions.urls import (absolute_root_relative, archive_file_name, article_candidate,
                                     base_url, export_file_name, is_article_url, is_internal_article_href)
from tidepool.operators.html import ANCHOR_FIELDS, anchors, parse_pages
from tidepool.operators.relational import keep_last
from tidepool.operators.text import WORD_TOKEN
from tidepool.sources.files import read_contents
from tidepool.sources.fs import qualified, worker_store
from tidepool.session import ship_package


def latest_fetch(pages: DataFrame) -> DataFrame:
    """Each URL once, from its latest fetch."""
    return keep_last(pages, ["url"], ["fetched_at", "html"])


def page_metadata(pages: DataFrame, processed_at: str, processed_by: str) -> DataFrame:
    """Canonical URL, stripped title, categories and content word count per page.

    A missing or empty title, or a canonical link without href, blanks all four
    fields and sets ``parse_ok`` false.
    """
    p = parse_pages(pages, keep=["url", "fetched_at"])
    ok = (F.col("title").isNotNull() & (F.col("title") != "") & (F.col("canonical_state") != 2)
          & ~F.col("parse_error"))
    words = F.coalesce(F.regexp_count(F.col("content_text"), F.lit(r"(?U)\S+")), F.lit(0)).cast("int")
    return p.select(
        F.col("url").alias("source_url"), "fetched_at",
        F.when(ok, F.coalesce(F.col("canonical_href"), F.lit(""))).otherwise(F.lit("")).alias("url"),
        F.when(ok, strip_ws(F.col("title"))).otherwise(F.lit("")).alias("page_name"),
        F.when(ok, F.col("categories")).otherwise(F.array().cast("array<string>")).alias("categories"),
        F.when(ok, words).otherwise(F.lit(0)).alias("word_count"),
        ok.alias("parse_ok"),
        F.lit(processed_at).alias("processed_at"), F.lit(processed_by).alias("processed_by"))


def page_text(pages: DataFrame) -> DataFrame:
    """Text of div#mw-content-text without script, style, sup and ref elements."""
    p = parse_pages(pages, keep=["url", "fetched_at"], fields=["content_text"])
    return p.select("url", "fetched_at", F.col("content_text").alias("text"))


def words_by_length(pages: DataFrame) -> DataFrame:
    """Per page the distinct all-ASCII-letter words of its whole text, longest first."""
    p = parse_pages(latest_fetch(pages), keep=["url"], fields=["document_text"])
    words = F.regexp_extract_all(F.lower(F.col("document_text")), F.lit(WORD_TOKEN), 0)
    kept = F.array_distinct(F.filter(words, lambda w: w.rlike("^[a-z]+$")))
    exploded = p.select("url", F.explode(kept).alias("word")).withColumn("length", F.length("word"))
    w = Window.partitionBy("url").orderBy(F.col("length").desc(), F.col("word").asc())
    return exploded.withColumn("rank", F.row_number().over(w))


def extract_links(pages: DataFrame, host: str) -> DataFrame:
    """Every <a href> of each page in document order, root-relative links made absolute."""
    p = anchors(parse_pages(pages, keep=["url", "fetched_at"], fields=ANCHOR_FIELDS))
    with_href = F.filter(F.col("anchors"), lambda a: a["href"].isNotNull())
    e = p.select("url", "fetched_at", F.posexplode(with_href).alias("pos", "a"))
    return e.select("url", "fetched_at", F.col("pos").cast("int").alias("pos"),
                    absolute_root_relative(F.col("a.href"), host).alias("link"))


def article_links(links: DataFrame, host: str, link: str = "link") -> DataFrame:
    """Distinct article links per source: stripped, '/wiki/' made absolute, on the
    host, no namespace colon, no file ending."""
    cand = article_candidate(F.col(link), host)
    return (links.select("url", cand.alias("link")).where(is_article_url(F.col("link"), host))
            .distinct())


def internal_links(pages: DataFrame, host: str) -> DataFrame:
    """Distinct edges (src, dst) from root-relative article hrefs without a colon."""
    return links_of_latest(latest_fetch(pages), host)


def links_of_latest(pages: DataFrame, host: str) -> DataFrame:
    """``internal_links`` of pages that have one row per URL."""
    p = anchors(parse_pages(pages, keep=["url"], fields=ANCHOR_FIELDS))
    e = p.select(F.col("url").alias("src"), F.explode("anchors").alias("a"))
    href = F.col("a.href")
    return (e.where(href.isNotNull() & is_internal_article_href(href))
            .select("src", F.concat(F.lit(base_url(host)), href).alias("dst")).distinct())


def language_links(pages: DataFrame) -> DataFrame:
    """Per page each hreflang code with its language name (title up to ' – ').

    Empty codes and names are skipped; the last link per code wins.
    """
    p = anchors(parse_pages(latest_fetch(pages), keep=["url"], fields=ANCHOR_FIELDS))
    e = p.select("url", F.posexplode("anchors").alias("pos", "a")).where(F.col("a.hreflang").isNotNull())
    named = e.select("url", "pos", F.col("a.hreflang").alias("code"),
                     F.substring_index(F.coalesce(F.col("a.title"), F.lit("")), " – ", 1).alias("name"))
    named = named.where((F.col("code") != "") & (F.col("name") != ""))
    return named.groupBy("url", "code").agg(F.max_by("name", "pos").alias("name"))


def archive_rows(pages: DataFrame) -> DataFrame:
    """One row per archive file name: the page of its latest fetch."""
    named = pages.select(archive_file_name(F.col("url")).alias("file_name"), "url", "fetched_at", "html")
    return keep_last(named, ["file_name"], ["fetched_at", "url"])


def write_files(df: DataFrame, name: str, content: str, out_dir: str) -> DataFrame:
    """Write each row's ``content``, bytes or text in UTF-8, to ``<out_dir>/<name>`` in parallel.

    Returns the manifest (name, bytes) of written files; a failed write fails the job.
    Every file appears whole or not at all, and replaces an earlier one.
    """
    ship_package(df.sparkSession)
    out_dir = qualified(df.sparkSession, out_dir)
    schema = StructType([StructField(name, StringType()), StructField("bytes", LongType())])

    def write(batches):
        store, root = worker_store(out_dir)
        store.create_dir(root, recursive=True)
        for batch in batches:
            names, sizes = [], []
            for n, data in zip(*(batch.column(c).to_pylist() for c in (name, content))):
                if data is None or n is None:
                    continue
                data = data.encode("utf-8") if isinstance(data, str) else data
                part = f"{root}/.{uuid.uuid4().hex}.part"
                with store.open_output_stream(part) as f:
                    f.write(data)
                store.move(part, f"{root}/{n}")
                names.append(n)
                sizes.append(len(data))
            yield pa.record_batch({name: pa.array(names, pa.string()), "bytes": pa.array(sizes, pa.int64())})

    return df.select(name, content).mapInArrow(write, schema)


def export_text_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Copy page files (path, file_name) unchanged to ``<out_dir>/<name>.txt`` in parallel.

    Only names are shuffled; tasks read and write the files.  One file is copied where several
    would have the same name.  Returns the manifest (out_name, bytes).
    """
    named = files.select(export_file_name(F.col("file_name")).alias("out_name"), "path")
    unique = named.groupBy("out_name").agg(F.min("path").alias("path"))
    return write_files(read_contents(unique, "path"), "out_name", "content", out_dir)


def archive_files(pages: DataFrame, out_dir: str) -> DataFrame:
    """Store each page as its own HTML file named from its URL (latest fetch wins);
    returns the manifest (file_name, bytes)."""
    return write_files(archive_rows(pages), "file_name", "html", out_dir)
