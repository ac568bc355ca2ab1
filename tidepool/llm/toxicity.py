"""Toxicity score: logistic regression over hashed word n-grams, fitted by FTRL-proximal.

Every coordinate has its own learning rate, and the L1 term keeps the weight of all but
the telling n-grams at exactly zero, so the model is a short list of (bucket, weight).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.scratch import crc_bucket, map_arrow
from tidepool.llm.words import NON_LETTERS, Words, mix, text_blocks
from tidepool.session import read_table

#: Labelled documents to learn from at most: the rows with the smallest hash of their id.
TRAINING_ROWS = 30_000
HASH_BITS = 20
PASSES = 6
RATE, SMOOTH, L1, L2 = 2.0, 1.0, 10.0, 0.0
PREDICT_FROM = 0.5


def ngram_buckets(texts: pa.Array) -> list[np.ndarray]:
    """Per text, the distinct buckets of its words, pairs of words and pairs that skip one."""
    words = Words(texts, lower=True, breaks=NON_LETTERS)
    h = words.hashes
    shift = np.uint64(64 - HASH_BITS)
    single = (h >> shift).astype(np.int64)
    pairs = [(mix(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:]) >> shift).astype(np.int64) if len(h) > gap
             else np.zeros(0, np.int64) for gap in (1, 2)]
    out = []
    for f, n in zip(words.first, words.counts):
        out.append(np.unique(np.concatenate([single[f:f + n], pairs[0][f:f + max(n - 1, 0)],
                                             pairs[1][f:f + max(n - 2, 0)]])))
    return out


def fit_ftrl(texts: list[np.ndarray], labels: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, and the buckets with a weight, after PASSES over the rows in a fixed shuffle."""
    bias_at = 1 << HASH_BITS
    z, n = np.zeros(bias_at + 1), np.zeros(bias_at + 1)
    l1 = np.full(1, L1)

    def weights(at):
        raw = z[at]
        w = -(raw - np.sign(raw) * l1) / ((SMOOTH + np.sqrt(n[at])) / RATE + L2)
        return np.where(np.abs(raw) <= l1, 0.0, w)

    rng = np.random.default_rng(0)
    rows = [np.append(t, bias_at) for t in texts]
    for _ in range(PASSES):
        for i in rng.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            before = n[at]
            z[at] += g - (np.sqrt(before + g * g) - np.sqrt(before)) / RATE * w
            n[at] = before + g * g
    w = weights(np.arange(bias_at + 1))
    kept = np.flatnonzero(w[:-1])
    return float(w[-1]), kept, w[kept]


def _train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for rows, block in text_blocks(batches):
        texts += [t.astype(np.int32) for t in ngram_buckets(block)]
        labels.append(rows.column("toxic").to_numpy())
    if not texts:
        return
    bias, at, w = fit_ftrl(texts, np.concatenate(labels).astype(np.float64))
    yield pa.record_batch({"bucket": pa.array(np.append(at, -1)), "weight": pa.array(np.append(w, bias))})


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text), ``labels`` (doc_id, toxic 0/1) -> doc_id, held_out, score, predicted.

    A fifth of the ids, by their crc32, is held out: their labels are never learnt from.
    Every row gets a score; a null or empty text gets that of the bias alone.  Without
    labels every score is 0.5.  The fit runs in one task on a bounded sample, and its
    weights, at most 2 ** HASH_BITS, are sent to the scoring tasks.
    """
    known = (labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
             .where(crc_bucket(F.col("doc_id")) != 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")
    fitted = map_arrow(sample.repartition(1), _train, "bucket long, weight double").toArrow()
    table = np.zeros((1 << HASH_BITS) + 1)
    table[fitted.column("bucket").to_numpy()] = fitted.column("weight").to_numpy()
    kept = np.flatnonzero(table)
    model = docs.sparkSession.sparkContext.broadcast((kept, table[kept]))

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros((1 << HASH_BITS) + 1)
        weight[model.value[0]] = model.value[1]
        for rows, texts in text_blocks(batches):
            score = [1 / (1 + np.exp(-weight[t].sum() - weight[-1])) for t in ngram_buckets(texts)]
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "score": pa.array(score, pa.float64())})

    return (map_arrow(docs.select("doc_id", "text"), step, "doc_id long, score double")
            .select("doc_id", (crc_bucket(F.col("doc_id")) == 0).alias("held_out"), "score",
                    (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted")))


def documents_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity scores of the whole ``documents`` table, learnt from ``labels.toxic``."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
