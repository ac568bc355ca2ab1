"""Whole-table checks of the page jobs against a second, simpler HTML scan."""

import os
import re
from html.parser import HTMLParser

import pandas as pd
import pytest

from tidepool.plans import pages as plan

HOST = "en.wikinet.example"
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
        "track", "wbr"}


class _Scan(HTMLParser):
    """Tracks only what the checks need: depth inside the content div, skipped
    elements, anchors and all non-script text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = []
        self.content = None
        self.anchors = []
        self.doc = []

    def handle_starttag(self, tag, attrs):
        a = {}
        for k, v in attrs:
            a.setdefault(k, "" if v is None else v)
        if tag == "a":
            self.anchors.append((a.get("href"), a.get("hreflang"), a.get("title")))
        if tag in VOID:
            return
        if tag == "div" and a.get("id") == "mw-content-text" and self.content is None:
            self.content = []
            self.open.append("#content")
        else:
            self.open.append(tag)

    def handle_endtag(self, tag):
        want = "#content" if tag == "div" and "div" not in self.open[self._last_content() + 1:] \
            and "#content" in self.open else tag
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i] == want or (want == "div" and self.open[i] == "div"):
                del self.open[i:]
                return

    def _last_content(self):
        return self.open.index("#content") if "#content" in self.open else len(self.open)

    def handle_data(self, data):
        if not any(t in ("script", "style") for t in self.open):
            self.doc.append(data)
        if "#content" in self.open:
            inner = self.open[self.open.index("#content") + 1:]
            if not any(t in ("script", "style", "sup", "ref") for t in inner):
                self.content.append(data)


def _scan(html):
    s = _Scan()
    s.feed(html)
    s.close()
    return s


def _pages(folder):
    return pd.read_parquet(os.path.join(folder, "web_pages.parquet"))


def _latest(folder):
    p = _pages(folder)
    return p.sort_values("fetched_at").groupby("url").tail(1)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_page_text(spark, request, which):
    folder = request.getfixturevalue(which)
    p = _pages(folder)
    want = sorted(((u, None if s.content is None else "".join(s.content))
                   for u, s in ((u, _scan(h)) for u, h in zip(p.url, p.html))), key=repr)
    got = sorted(((r.url, r.text) for r in plan.page_text(spark, folder).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_article_and_language_links(spark, request, which):
    folder = request.getfixturevalue(which)
    pat = re.compile(r"https?://" + re.escape(HOST) + r"/wiki/[^:]*$")
    ends = re.compile(r"\.(jpg|jpeg|png|gif|svg|pdf|txt|mp3|mp4|avi|mov|ogg|wav|zip|tar|gz|rar)$", re.I)
    arts, langs = set(), {}
    for url, html in zip(*[_latest(folder)[c] for c in ("url", "html")]):
        for href, lang, title in _scan(html).anchors:
            if href is not None:
                link = f"https://{HOST}{href}" if href.startswith("/") else href
                link = link.strip()
                if link.startswith("/wiki/"):
                    link = f"https://{HOST}{link}"
                if pat.match(link) and not ends.search(link):
                    arts.add((url, link))
            if lang is not None:
                name = (title or "").split(" – ")[0]
                if lang and name:
                    langs[(url, lang)] = name
    assert {(r.url, r.link) for r in plan.article_links(spark, folder).collect()} == arts
    assert {(r.url, r.code): r.name for r in plan.language_links(spark, folder).collect()} == langs


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_words_by_length(spark, request, which):
    import regex
    folder = request.getfixturevalue(which)
    want = set()
    for url, html in zip(*[_latest(folder)[c] for c in ("url", "html")]):
        text = "".join(_scan(html).doc).lower()
        for w in set(regex.findall(r"[\p{L}\p{N}_]+", text)):
            if re.fullmatch("[a-z]+", w):
                want.add((url, w))
    got = plan.words_by_length(spark, folder).toPandas()
    assert set(zip(got.url, got.word)) == want
    for _, g in got.groupby("url"):
        g = g.sort_values("rank")
        assert g["rank"].tolist() == list(range(1, len(g) + 1))
        assert list(zip(-g.length, g.word)) == sorted(zip(-g.length, g.word))
