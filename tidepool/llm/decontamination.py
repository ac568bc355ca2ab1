"""Benchmark decontamination: find test items that were copied, or reworded, into documents.

Three-word seeds bring a document and a test item together, and a Smith-Waterman
alignment of the words around the seed scores how much of the item is there.  Every seed
of an item counts, however frequent: in an edited copy that spread widely, the seeds that
the edit left intact are just the frequent ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.scratch import map_arrow
from tidepool.llm.words import NON_LETTERS, Words, text_blocks
from tidepool.session import read_table

SEED_WORDS = 3
#: Longer items are aligned in pieces of this many words.
PIECE_WORDS = 200
#: Items compared in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 50_000
#: Seeds found that are looked at together; bounds a worker's memory.
HITS = 1_000_000
MATCH, MISMATCH, GAP = 2, -1, -1
#: Share of the best possible alignment score from which a piece counts as leaked.
LEAKED_FROM = 0.5


def _words(texts: pa.Array) -> Words:
    return Words(texts, lower=True, breaks=NON_LETTERS)


class Items:
    """Pieces of test items, with a sorted index of their seeds."""

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        words = _words(texts)
        self.item, self.words = [], []
        for item, first, count in zip(ids, words.first, words.counts):
            pieces = max(1, -(-int(count) // PIECE_WORDS))
            for part in np.array_split(words.hashes[first:first + count], pieces):
                if len(part) >= SEED_WORDS:
                    self.item.append(item)
                    self.words.append(part)
        step = np.uint64(0x9E3779B97F4A7C15)
        seeds, owner, place = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, w in enumerate(self.words):
            seeds.append((w[:-2] * step + w[1:-1]) * step + w[2:])
            owner.append(np.full(len(w) - 2, i))
            place.append(np.arange(len(w) - 2))
        seeds = np.concatenate(seeds)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner, self.place = seeds[order], np.concatenate(owner)[order], np.concatenate(place)[order]

    def hits(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(word position, entry of the seed index) for each seed found in the texts, in parts."""
        h, step = words.hashes, np.uint64(0x9E3779B97F4A7C15)
        if len(h) < SEED_WORDS or not len(self.seeds):
            return
        found = (h[:-2] * step + h[1:-1]) * step + h[2:]
        low = np.searchsorted(self.seeds, found)
        at = np.flatnonzero(self.seeds[np.minimum(low, len(self.seeds) - 1)] == found)
        low, several = low[at], np.searchsorted(self.seeds, found[at], side="right") - low[at]
        cuts = np.flatnonzero(np.diff(np.cumsum(several) // HITS)) + 1
        for at, low, several in zip(*(np.split(x, cuts) for x in (at, low, several))):
            entry = np.repeat(low - np.cumsum(several) + several, several) + np.arange(several.sum())
            yield np.repeat(at, several), entry


def align(items: list[np.ndarray], windows: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman scores of many word sequences, as a share of each item's best score."""
    out = np.zeros(len(items))
    for at in range(0, len(items), 512):
        a, b = items[at:at + 512], windows[at:at + 512]
        # 0 and 1 fill up short rows and never match each other
        left, right = np.zeros((len(a), max(map(len, a))), np.uint64), np.ones((len(a), max(map(len, b))), np.uint64)
        for i, (x, y) in enumerate(zip(a, b)):
            left[i, :len(x)], right[i, :len(y)] = x, y
        slope = -GAP * np.arange(right.shape[1] + 1)
        above, best = np.zeros((len(a), right.shape[1] + 1), np.int64), np.zeros(len(a), np.int64)
        for column in left.T:
            now = np.maximum(above + GAP, 0)
            step = np.where(right == column[:, None], MATCH, MISMATCH)
            now[:, 1:] = np.maximum(now[:, 1:], above[:, :-1] + step)
            above = np.maximum.accumulate(now + slope, axis=1) - slope
            best = np.maximum(best, above.max(axis=1))
        out[at:at + 512] = best / [MATCH * len(x) for x in a]
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text), ``benchmark`` (item_id, text) -> doc_id, item_id, score.

    One row per document and item of which it holds a copy, exact or edited, with the
    highest alignment score.  Texts that are null or have no words match nothing, nor do
    items of fewer than three words.  A repeated doc_id is one document.
    """
    benchmark = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    passes = max(1, -(-benchmark.count() // ITEMS_PER_PASS))
    found = None
    for k in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k)
        leaks = _find_in_pass(docs.where("doc_id is not null").select("doc_id", "text"), part)
        found = leaks if found is None else found.unionByName(leaks)
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def _find_in_pass(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    rows = benchmark.toArrow()
    items = Items(rows.column("item_id").to_numpy(), rows.column("text").cast(pa.large_string()).combine_chunks())
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        lengths = np.array([len(w) for w in items.words] or [1])
        for rows, texts in text_blocks(batches):
            words = _words(texts)
            for position, entry in items.hits(words):
                owner = items.owner[entry]
                doc = np.searchsorted(words.first + words.counts, position, side="right")
                start = position - items.place[entry]
                # seeds on nearly the same diagonal are one candidate
                _, one = np.unique(np.stack([doc, owner, start // np.maximum(lengths[owner] // 4, 1)]), axis=1, return_index=True)
                doc, owner, start = doc[one], owner[one], start[one]
                slack = lengths[owner] // 2 + 2
                low = np.maximum(start - slack, words.first[doc])
                high = np.minimum(start + lengths[owner] + slack, (words.first + words.counts)[doc])
                score = align([items.words[i] for i in owner], [words.hashes[a:b] for a, b in zip(low, high)])
                leaked = np.flatnonzero(score >= LEAKED_FROM)
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id").take(pa.array(doc[leaked])),
                    "item_id": pa.array([int(items.item[i]) for i in owner[leaked]], pa.int64()),
                    "score": pa.array(score[leaked])})

    return map_arrow(docs, compare, "doc_id long, item_id long, score double")


def documents_benchmark_leaks(spark, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the whole ``documents`` table."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
