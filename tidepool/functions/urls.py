"""URL expressions for the crawl and page jobs.  Plain string functions are used
instead of URL parsing, because stored links may hold spaces and other text a
strict parser rejects."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.functions.columns import strip_ws

DEFAULT_HOST = "en.wikinet.example"
ARTICLE_PREFIX = "/wiki/"
# File endings that mark media or downloads rather than articles.
FILE_ENDINGS = ["jpg", "jpeg", "png", "gif", "svg", "pdf", "txt", "mp3", "mp4", "avi", "mov", "ogg", "wav",
                "zip", "tar", "gz", "rar"]


def base_url(host: str) -> str:
    return f"https://{host}"


def absolute_root_relative(href: Column, host: str) -> Column:
    """An href starting with '/' gets the base prefixed ('//x/y' included)."""
    return F.when(href.startswith("/"), F.concat(F.lit(base_url(host)), href)).otherwise(href)


def article_candidate(link: Column, host: str) -> Column:
    """Strip surrounding white space and make '/wiki/' links absolute."""
    s = strip_ws(link)
    return F.when(s.startswith(ARTICLE_PREFIX), F.concat(F.lit(base_url(host)), s)).otherwise(s)


def is_article_url(url: Column, host: str) -> Column:
    """http(s)://host/wiki/ followed by no ':' at all, and no file ending."""
    pattern = r"^https?://" + re.escape(host) + r"/wiki/[^:]*$"
    endings = r"(?i)\.(" + "|".join(FILE_ENDINGS) + r")$"
    return url.rlike(pattern) & ~url.rlike(endings)


def is_internal_article_href(href: Column) -> Column:
    """Root-relative article hrefs without a namespace colon."""
    return href.startswith(ARTICLE_PREFIX) & ~href.contains(":")


def archive_file_name(url: Column) -> Column:
    """Scheme removed, every '/' turned into '_', plus '.html'."""
    s = F.replace(F.replace(url, F.lit("https://"), F.lit("")), F.lit("http://"), F.lit(""))
    return F.concat(F.replace(s, F.lit("/"), F.lit("_")), F.lit(".html"))


def export_file_name(file_name: Column) -> Column:
    """'.html' removed, '...' turned into '_', plus '.txt'."""
    s = F.replace(F.replace(file_name, F.lit(".html"), F.lit("")), F.lit("..."), F.lit("_"))
    return F.concat(s, F.lit(".txt"))
