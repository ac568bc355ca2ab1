import os
from collections import deque
from html.parser import HTMLParser

import pandas as pd
import pytest

from tidepool.operators import graph
from tidepool.plans import crawl
from tidepool.sources.store import newest_manifest

HOST = "en.wikinet.example"


def test_bfs_small(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")], "src string, dst string")
    seeds = spark.createDataFrame([("a",)], "url string")
    got = sorted(tuple(r) for r in graph.reachable_pages(edges, seeds, 2).collect())
    assert got == [("a", 0), ("b", 1)]
    got = sorted(tuple(r) for r in graph.discovered_links(edges, seeds, 2).collect())
    assert got == [("b", 1), ("c", 2)]
    got = sorted(tuple(r) for r in graph.reachable_pages(edges, seeds, 4).collect())
    assert got == [("a", 0), ("b", 1), ("c", 2), ("d", 3)]


def test_prune_small(spark):
    # root 1; left 2 (value 1) with children 4, 5; right 3 with children 6 (value 1), 7
    rows = [(1, None, 0), (2, 1, 1), (3, 1, 0), (4, 2, 0), (5, 2, 0), (6, 3, 1), (7, 3, 0), (8, 99, 0)]
    nodes = spark.createDataFrame(rows, "node_id long, parent_id long, value int")
    assert sorted(r.node_id for r in graph.prune_hierarchy(nodes).collect()) == [1, 2, 3, 6]


class _Hrefs(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        d = dict(attrs[::-1])
        if tag == "a" and d.get("href") is not None:
            self.hrefs.append(d["href"])


def _edges(folder):
    pages = pd.read_parquet(os.path.join(folder, "web_pages.parquet"))
    latest = pages.sort_values("fetched_at").groupby("url").tail(1)
    out = {}
    for url, html in zip(latest.url, latest.html):
        p = _Hrefs()
        p.feed(html)
        out[url] = {f"https://{HOST}{h}" for h in p.hrefs if h.startswith("/wiki/") and ":" not in h}
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_bfs_against_python(spark, request, which):
    folder = request.getfixturevalue(which)
    edges = _edges(folder)
    seeds = sorted(set(pd.read_parquet(os.path.join(folder, "web_pages.parquet")).url))[:3]
    depth = {s: 0 for s in seeds}
    q = deque(seeds)
    while q:
        u = q.popleft()
        for v in edges.get(u, ()):
            if v not in depth:
                depth[v] = depth[u] + 1
                q.append(v)
    want_reach = {u: d for u, d in depth.items() if d <= 1}
    got = {r.url: r.depth for r in crawl.reachable(spark, folder, seeds, 2).collect()}
    assert got == want_reach
    want_disc = {u: d for u, d in depth.items() if 1 <= d <= 2}
    got = {r.url: r.depth for r in crawl.discovered(spark, folder, seeds, 2).collect()}
    assert got == want_disc


def test_a_level_reads_only_its_pages(spark, sf001):
    url = spark.read.parquet(os.path.join(sf001, "web_pages.parquet")).select("url").limit(1)
    store = newest_manifest(spark, crawl.page_store(spark, sf001))
    read = {f.rsplit("/", 2)[-2] for f in crawl.links_from(spark, sf001)(url).inputFiles()}
    assert len(store.folders) == 8 and len([f for f in read if f.startswith("_part=")]) == 1


def _py_urls(body):
    import json

    def urls_of(v):
        if isinstance(v, list):
            return [e for e in v if isinstance(e, str)]
        if isinstance(v, str):
            return [v]
        return []

    try:
        v = json.loads(body)
    except ValueError:
        return [body]
    if isinstance(v, str):
        try:
            return urls_of(json.loads(v))
        except ValueError:
            return [v]
    return urls_of(v)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_unseen_and_parser_stage(spark, request, which):
    folder = request.getfixturevalue(which)
    msgs = pd.read_parquet(os.path.join(folder, "crawl_messages.parquet"))
    seen = set(pd.read_parquet(os.path.join(folder, "web_pages.parquet")).url)
    cand = {u for q, b in zip(msgs.queue, msgs.body) if q == "filter_queue" for u in _py_urls(b)}
    assert {r.url for r in crawl.unseen_urls(spark, folder).collect()} == cand - seen
    import re
    pat = re.compile(r"https?://" + re.escape(HOST) + r"/wiki/[^:]*$")
    ends = re.compile(r"\.(jpg|jpeg|png|gif|svg|pdf|txt|mp3|mp4|avi|mov|ogg|wav|zip|tar|gz|rar)$", re.I)
    want = set()
    for m, q, b in zip(msgs.msg_id, msgs.queue, msgs.body):
        if q != "parser_queue":
            continue
        for u in _py_urls(b):
            u = u.strip()
            if u.startswith("/wiki/"):
                u = f"https://{HOST}{u}"
            if pat.match(u) and not ends.search(u):
                want.add((m, u))
    got = {(r.msg_id, r.url) for r in crawl.parser_stage_filter(spark, folder).collect()}
    assert got == want


def test_prune_long_chain_and_forest(spark):
    # a chain 1 <- 2 <- ... <- 300 with only the deepest node non-zero, plus a zero tree
    rows = [(1, None, 0)] + [(i, i - 1, 0) for i in range(2, 300)] + [(300, 299, 1)]
    rows += [(1000, None, 0), (1001, 1000, 0), (1002, 1000, 0), (1003, 77777, 2)]
    nodes = spark.createDataFrame(rows, "node_id long, parent_id long, value int")
    kept = sorted(r.node_id for r in graph.prune_hierarchy(nodes).collect())
    assert kept == list(range(1, 301)) + [1003]


def test_prune_survives_parent_cycle(spark):
    rows = [(1, 2, 0), (2, 1, 0), (3, 1, 1), (4, None, 0)]
    nodes = spark.createDataFrame(rows, "node_id long, parent_id long, value int")
    assert sorted(r.node_id for r in graph.prune_hierarchy(nodes).collect()) == [1, 2, 3]
