"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
from tidepool.llm import item_search
from tidepool.llm.item_search import search_items

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)})))


def brute_force(docs, items, k):
    bags = [(doc_id, terms(text)) for doc_id, text in docs]
    documents = sum(bool(bag) for _, bag in bags)
    length = sum(bag.total() for _, bag in bags)
    holding = Counter(term for _, bag in bags for term in bag)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags:
            score = 0
            for term in set(terms(text)) & set(bag):
                norm = 10 + 90 * bag.total() * documents // length
                score += (math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
                          * (1_000_000_000 * bag[term] // (1000 * bag[term] + 8 * norm)))
            if score:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def made_up(seed=1, n=400):
    rng = np.random.default_rng(seed)
    text = lambda size: " ".join(f"W{int(x)}" if x % 3 else f"ä{int(x)}," for x in rng.zipf(1.4, size) % 500)
    docs = [(i, text(int(rng.integers(0, 80)))) for i in range(n)]
    # equal texts have equal scores; one very long text
    docs += [(n + i, docs[i % 7][1]) for i in range(60)] + [(1000, None), (1001, ""), (1002, "-- !"), (1003, text(60_000))]
    items = [(i, text(int(rng.integers(1, 30)))) for i in range(25)] + [(90, None), (91, "unheardof"), (92, docs[3][1])]
    return docs, items


def frames(spark, docs, items):
    return (spark.createDataFrame([(*d, 1.5) for d in docs], "doc_id long, text string, score double").repartition(6),
            spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"))


def test_search_equals_scoring_everything(spark):
    docs, items = made_up()
    assert sorted(map(tuple, search_items(*frames(spark, docs, items), k=10).collect())) == brute_force(docs, items, 10)


def test_items_may_need_several_indexes(spark, monkeypatch):
    docs, items = made_up(seed=2, n=100)
    monkeypatch.setattr(item_search, "INDEX_ITEMS", 12)
    monkeypatch.setattr(item_search, "INDEX_ENTRIES", 60)
    assert sorted(map(tuple, search_items(*frames(spark, docs, items), k=3).collect())) == brute_force(docs, items, 3)


def test_a_document_counts_once(spark):
    docs = [(1, "apple pie")] * 30 + [(2, "apple"), (None, "apple"), (3, "pear")] + [(i, "plum") for i in range(10, 60)]
    got = search_items(*frames(spark, docs, [(1, "apple"), (None, "pear")]), k=5).collect()
    assert sorted(r.doc_id for r in got) == [1, 2]


def test_nothing_to_search(spark):
    docs, items = frames(spark, [(1, "a")], [(1, "a")])
    assert search_items(docs.limit(0), items).count() == 0
    assert search_items(docs, items.limit(0)).count() == 0
