import datetime as dt
import os
from html.parser import HTMLParser

import pandas as pd
import pytest

from tidepool.operators import html as H
from tidepool.operators import pages as ops
from tidepool.plans import pages as plan
from tidepool.session import work_path
from tests.oracle import assert_matches

HOST = "en.wikinet.example"
# A made-up page for the test: unclosed paragraphs, a script holding markup-like
# text, a reference mark, entities and several kinds of links.
PAGE = ("<html><head><title> Café &amp; Co </title><link rel=\"canonical\" href=\"https://h/wiki/C\"></head>"
        "<body><div id=\"mw-content-text\"><p>One two<p>three <a href=\"/wiki/A\">four</a>"
        "<sup class=\"reference\"><a href=\"#cite\">[1]</a></sup><script>var s = \"</p><a href='x'>\";</script>"
        "<style>p{}</style><ref>note</ref> five</div>"
        "<div id=\"mw-normal-catlinks\"><a href=\"/wiki/Special:Categories\">Categories</a>: "
        "<a href=\"/wiki/Category:X\"> X things </a></div>"
        "<a href=\"//other/wiki/B\" hreflang=\"de\" title=\"B – Deutsch\">de</a>"
        "<a href=\"https://h/wiki/B\" hreflang=\"de\" title=\"B2 – Deutsch\">de</a>"
        "<a hreflang=\"fr\" title=\"\">fr</a><a href=\"/wiki/File:A.png\">f</a></body></html>")


def _df(spark, pages):
    return spark.createDataFrame([(u, dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc), h)
                                  for u, t, h in pages],
                                 "url string, fetched_at timestamp, html string")


def test_parse_page_fields():
    r = H.parse_page(PAGE)
    assert r["title"] == " Café & Co "
    assert r["canonical_state"] == 1 and r["canonical_href"] == "https://h/wiki/C"
    assert r["content_text"] == "One twothree four five"
    assert r["categories"] == ["X things"]
    assert r["anchor_href"] == ["/wiki/A", "#cite", "/wiki/Special:Categories", "/wiki/Category:X",
                                "//other/wiki/B", "https://h/wiki/B", None, "/wiki/File:A.png"]
    assert "var s" not in r["document_text"] and "Café & Co" in r["document_text"]


def test_metadata_blank_on_empty_title(spark):
    df = _df(spark, [("u1", "2026-03-01", PAGE), ("u2", "2026-03-01", "<title></title><p>x</p>"),
                     ("u3", "2026-03-01", "<title>t</title><link rel=canonical>")])
    got = {r.source_url: r for r in ops.page_metadata(df, "now", "me").collect()}
    a = got["u1"]
    assert (a.url, a.page_name, a.categories, a.word_count, a.parse_ok) == \
        ("https://h/wiki/C", "Café & Co", ["X things"], 4, True)
    for k in ("u2", "u3"):
        b = got[k]
        assert (b.url, b.page_name, b.categories, b.word_count, b.parse_ok) == ("", "", [], 0, False)


def test_links_language_and_internal(spark):
    df = _df(spark, [("https://h/wiki/P", "2026-03-01", PAGE)])
    links = [r.link for r in ops.extract_links(df, HOST).orderBy("pos").collect()]
    assert links[0] == f"https://{HOST}/wiki/A" and links[4] == f"https://{HOST}//other/wiki/B"
    assert len(links) == 7
    arts = sorted(r.link for r in ops.article_links(ops.extract_links(df, HOST), HOST).collect())
    assert arts == [f"https://{HOST}/wiki/A"]
    edges = sorted(r.dst for r in ops.internal_links(df, HOST).collect())
    assert edges == [f"https://{HOST}/wiki/A"]
    langs = [tuple(r) for r in ops.language_links(df).collect()]
    assert langs == [("https://h/wiki/P", "de", "B2")]


def test_words_by_length_ascii_only(spark):
    df = _df(spark, [("u", "2026-03-01", "<title>Zed</title>\n<p>café abc1 a_b naïve ok ok</p><script>longword</script>")])
    got = [(r.word, r.length, r.rank) for r in ops.words_by_length(df).orderBy("rank").collect()]
    assert got == [("zed", 3, 1), ("ok", 2, 2)]


def test_latest_fetch_wins(spark):
    df = _df(spark, [("u", "2026-03-01", "<title>a</title><a hreflang=x title='Old'>"),
                     ("u", "2026-03-02", "<title>a</title><a hreflang=x title='New'>")])
    assert [r.name for r in ops.language_links(df).collect()] == ["New"]


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            d = dict(attrs[::-1])
            if "href" in d:
                self.hrefs.append(d["href"] or "")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_extract_links_against_plain_scan(spark, request, which):
    folder = request.getfixturevalue(which)
    pages = pd.read_parquet(os.path.join(folder, "web_pages.parquet"))
    got = plan.extract_links(spark, folder).toPandas()
    assert len(got) == sum(len(_scan(h)) for h in pages.html)
    row = pages.iloc[0]
    when = row.fetched_at.tz_convert("UTC").tz_localize(None)
    mine = got[(got.url == row.url) & (got.fetched_at == when)].sort_values("pos")
    want = [f"https://{HOST}{h}" if h.startswith("/") else h for h in _scan(row.html)]
    assert mine.link.tolist() == want


def _scan(html):
    p = _Anchors()
    p.feed(html)
    return p.hrefs


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_archive_and_log_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(plan.page_archive(spark, folder, work_path(spark, "arch")), folder, plan.PAGE_ARCHIVE_SQL)
    log = work_path(spark, "log")
    plan.fetch_log_append(spark, folder, log)
    assert_matches(plan.fetch_log_append(spark, folder, log), folder, plan.FETCH_LOG_APPEND_SQL)
    assert_matches(plan.first_fetch(plan.fetch_log_append(spark, folder, log)), folder,
                   plan.FIRST_FETCH_LOOKUP_SQL)


def test_log_batches_append(spark, sf001):
    log = work_path(spark, "log2")
    plan.fetch_log_append(spark, sf001, log, batch_id="a")
    n = plan.fetch_log_append(spark, sf001, log, batch_id="a").count()
    assert plan.fetch_log_append(spark, sf001, log, batch_id="b").count() == 2 * n


def test_text_export(spark):
    base = work_path(spark, "export").replace("file:", "")
    # made-up pages: odd names and bytes that are no text
    pages = {"a_b.html": b"<p>one</p>\r\n", ".hidden.html": b"x", "_under...name.html": "\u00e9".encode(), "bytes.html": b"\xff\x00\n",
             "twice.html.html": b"12", "twice.html": b"34", "other.txt": b"no"}
    os.makedirs(f"{base}/pages/sub.html")
    for name, data in pages.items():
        with open(f"{base}/pages/{name}", "wb") as f:
            f.write(data)
    os.symlink("/nowhere", f"{base}/pages/broken.html")
    for _ in range(2):
        got = {r.out_name: r.bytes for r in plan.page_text_export(spark, f"{base}/pages", f"{base}/out").collect()}
        assert got == {"a_b.txt": 12, ".hidden.txt": 1, "_under_name.txt": 2, "bytes.txt": 3, "twice.txt": 2}
        written = {n: open(f"{base}/out/files/{n}", "rb").read() for n in os.listdir(f"{base}/out/files") if not n.endswith(".crc")}
        assert written.pop("twice.txt") in (b"12", b"34")
        assert written == {"a_b.txt": pages["a_b.html"], ".hidden.txt": b"x", "_under_name.txt": "\u00e9".encode(), "bytes.txt": b"\xff\x00\n"}


def test_metadata_job_appends(spark, sf001):
    table = work_path(spark, "meta")
    a = plan.page_metadata_job(spark, sf001, table, processed_at="t1")
    n = a.count()
    plan.page_metadata_job(spark, sf001, table, processed_at="t2").count()
    stored = spark.read.parquet(table)
    assert stored.count() == 2 * n and dict(stored.dtypes)["categories"] == "string"


def test_archive_files_round_trip(spark, sf001):
    base = work_path(spark, "files").replace("file:", "")
    manifest = plan.page_archive_files(spark, sf001, f"{base}/archive").toPandas()
    archive = plan.page_archive(spark, sf001).toPandas()
    assert sorted(manifest.file_name) == sorted(archive.file_name)
    out = plan.page_text_export(spark, f"{base}/archive", f"{base}/export").toPandas()
    assert sorted(out["bytes"]) == sorted(len(h.encode()) for h in archive.html)
