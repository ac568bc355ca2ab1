"""Ranked search turned round: the queries are indexed, and the documents stream past.

The terms of all items make one inverted index, small enough to broadcast.  Each document's
term counts go through it once; a task keeps the best documents of each item in a heap of
fixed size, and the heaps of all tasks are merged.  A document is scored by BM25 in whole
numbers, so any split of the work gives the same scores.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.scratch import map_arrow, saved
from tidepool.llm.words import Words, text_blocks
from tidepool.operators.relational import top_n_per_group
from tidepool.session import read_table

#: Terms are runs of letters and digits; every character beyond ASCII counts as a letter.
BREAKS = np.arange(256) < 128
BREAKS[48:58] = BREAKS[65:91] = BREAKS[97:123] = False

#: Terms with their items in one broadcast index (16 bytes each); more items take further passes.
INDEX_ENTRIES = 4_000_000
#: Items in one index, as a task holds a score for each of them and each text of a block.
INDEX_ITEMS = 5_000
BLOCK_BYTES = 1 << 20


class ItemIndex:
    """Inverted index: for the term ``terms[t]``, the items ``items[first[t]:first[t + 1]]``."""

    def __init__(self, ids: np.ndarray, item_terms: list[np.ndarray]):
        self.ids = ids
        term = np.concatenate([np.zeros(0, np.uint64), *item_terms])
        item = np.repeat(np.arange(len(ids)), [len(t) for t in item_terms])
        order = np.argsort(term, kind="stable")
        self.terms, first = np.unique(term[order], return_index=True)
        self.items, self.first = item[order], np.append(first, len(term))

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms in each text, then text, term and number of occurrences of each known term in it."""
        words = Words(texts, lower=True, breaks=BREAKS)
        at = np.minimum(np.searchsorted(self.terms, words.hashes), max(len(self.terms) - 1, 0))
        known = self.terms[at] == words.hashes if len(self.terms) else np.zeros(len(at), bool)
        text = np.repeat(np.arange(len(texts)), words.counts)[known]
        pair, n = np.unique(text * len(self.terms) + at[known], return_counts=True)
        return words.counts, pair // max(len(self.terms), 1), pair % max(len(self.terms), 1), n


def _count_documents(index):
    """Per task: how many documents hold each term of the index, and, as term -1 and -2, how
    many documents have a term and how many terms they have."""

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents, length = np.zeros(len(index.value.terms), np.int64), 0, 0
        for _, texts in text_blocks(batches, size=BLOCK_BYTES):
            lengths, _, term, _ = index.value.occurrences(texts)
            found += np.bincount(term, minlength=len(found))
            documents, length = documents + int((lengths > 0).sum()), length + int(lengths.sum())
        held = np.flatnonzero(found)
        yield pa.record_batch({"term": pa.array(np.append(held, [-1, -2])),
                               "n": pa.array(np.append(found[held], [documents, length]))})

    return step


def _keep(heap: list[tuple[int, int]], entry: tuple[int, int], k: int) -> None:
    """Put (score, -doc_id) into a heap of the ``k`` best, each document once."""
    same = next((e for e in heap if e[1] == entry[1]), None)
    if same:
        heap[heap.index(same)] = max(same, entry)
        heapq.heapify(heap)
    elif len(heap) < k:
        heapq.heappush(heap, entry)
    else:
        heapq.heappushpop(heap, entry)


def _best_documents(index, weights: np.ndarray, documents: int, length: int, k: int):
    """The ``k`` best documents of each item among those of one task."""

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ix = index.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in ix.ids]
        least = np.zeros(len(ix.ids))
        for rows, texts in text_blocks(batches, size=BLOCK_BYTES):
            doc_ids = rows.column("doc_id").to_numpy()
            lengths, text, term, n = ix.occurrences(texts)
            norm = 10 + 90 * lengths * documents // max(length, 1)
            part = weights[term] * (1_000_000_000 * n // (1000 * n + 8 * norm[text]))
            fan = np.diff(ix.first)[term]
            ends = np.cumsum(fan)
            item = ix.items[np.arange(fan.sum()) + np.repeat(ix.first[term] - ends + fan, fan)]
            # sums of whole numbers below 2**53 are exact
            scores = np.bincount(np.repeat(text, fan) * len(ix.ids) + item, np.repeat(part, fan),
                                 len(texts) * len(ix.ids)).reshape(len(texts), -1)
            for t, i in zip(*np.nonzero((scores >= least) & (scores > 0))):
                _keep(heaps[i], (int(scores[t, i]), -int(doc_ids[t])), k)
                if len(heaps[i]) == k:
                    least[i] = heaps[i][0][0]
        best = [(int(i), -d, s) for i, heap in zip(ix.ids, heaps) for s, d in heap]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*best) if best else ([], [], []))],
                              names=["item_id", "doc_id", "score"])

    return step


def _indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of a bounded size over all items, which the driver reads piece by piece."""
    ids: list[int] = []
    terms: list[np.ndarray] = []
    for row in items.toLocalIterator():
        words = Words(pa.array([row.text or ""], pa.large_string()), lower=True, breaks=BREAKS)
        found = np.unique(words.hashes)
        if ids and (len(ids) == INDEX_ITEMS or sum(map(len, terms)) + len(found) > INDEX_ENTRIES):
            yield ItemIndex(np.array(ids), terms)
            ids, terms = [], []
        ids.append(row.item_id)
        terms.append(found)
    if ids:
        yield ItemIndex(np.array(ids), terms)


def search_items(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank (from 1), doc_id, score.

    ``docs`` (doc_id long, text string) and ``items`` (item_id long, text string) may have
    other columns.  Null texts, and texts without a term, find nothing and are not found.
    Equal scores go by ascending doc_id.  Items repeated under one id are one item with the
    terms of all of them; a document with several rows stands by its best one.  Rows without
    an id are left out.
    Terms are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = (items.where("item_id is not null").groupBy("item_id")
             .agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text")).orderBy("item_id"))
    best = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for index in _indexes(items):
        shared = spark.sparkContext.broadcast(index)
        counts = (map_arrow(docs.select("text"), _count_documents(shared), "term long, n long")
                  .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
        term, n = counts.column("term").to_numpy(), counts.column("n").to_numpy()
        total = dict(zip(term[term < 0].tolist(), n[term < 0].tolist()))
        documents, length = total.get(-1, 0), total.get(-2, 0)
        weights = np.zeros(len(index.terms), np.int64)
        weights[term[term >= 0]] = np.floor(1000 * np.log((2 * documents + 2) / (2 * n[term >= 0] + 1)))
        found = map_arrow(docs, _best_documents(shared, weights, documents, length, k), "item_id long, doc_id long, score long")
        best = best.unionByName(saved(found, "heaps"))
    best = best.groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    ranked = top_n_per_group(best, ["item_id"], [F.desc("score"), F.asc("doc_id")], k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_items_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents of the whole ``documents`` table that rank highest for each ``benchmark`` item."""
    return search_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
