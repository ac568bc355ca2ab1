"""Mixing documents so that the expected tokens of each domain match target weights.

A document may belong to several domains in part: a naive Bayes classifier, learnt from
labelled rows, gives its posterior over them.  Projected-gradient least squares then
finds a non-negative rate per document with which the expected tokens add up as wanted.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.scratch import map_arrow, saved
from tidepool.llm.words import NON_LETTERS, Words, text_blocks
from tidepool.session import read_table

log = logging.getLogger(__name__)

#: Labelled documents to learn from at most: the rows with the smallest hash of their id.
TRAINING_ROWS = 20_000
HASH_BITS = 14
MAX_STEPS = 30
#: Largest miss of a domain's share at which the fit ends.
TOLERANCE = 0.001
#: Languages of the corpus and the share of tokens each is to have.
LANGUAGE_TARGETS = {"de": 0.2, "en": 0.4, "es": 0.2, "fr": 0.2}


def _buckets(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = Words(texts, lower=True, breaks=NON_LETTERS)
    return words, (words.hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches):
        words, bucket = _buckets(texts)
        domain = np.repeat(rows.column("domain_at").to_numpy(), words.counts)
        key, n = np.unique(domain.astype(np.int64) << HASH_BITS | bucket, return_counts=True)
        yield pa.record_batch({"key": pa.array(key), "n": pa.array(n.astype(np.int64))})


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``docs`` with n_tokens and one column ``p_<i>`` per domain, in the order given.

    ``labelled`` has the columns text and domain_at, the place of its domain in the list.
    A text without words has the domains' shares of the labelled words as posterior.
    """
    counts = (map_arrow(labelled, _count_buckets, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
              .toArrow())  # at most one row per domain and bucket
    table = np.full(len(domains) << HASH_BITS, 0.1)
    table[counts.column("key").to_numpy()] += counts.column("n").to_numpy()
    table = table.reshape(len(domains), -1)
    prior = np.log(table.sum(axis=1) / table.sum())
    chance = np.log(table / table.sum(axis=1, keepdims=True)).T.copy()

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            words, bucket = _buckets(texts)
            total = np.zeros((len(bucket) + 1, len(domains)))
            np.cumsum(chance[bucket], axis=0, out=total[1:])
            # words are not independent: the evidence grows with the root of their number
            score = (total[words.first + words.counts] - total[words.first]) / np.sqrt(np.maximum(words.counts, 1))[:, None]
            score = np.exp(score + prior - (score + prior).max(axis=1, keepdims=True))
            score /= score.sum(axis=1, keepdims=True)
            tokens = Words(texts).counts
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(tokens.astype(np.int64)), *map(pa.array, score.T.copy())],
                [*rows.schema.names, "n_tokens", *(f"p_{i}" for i in range(len(domains)))])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_arrow(docs, step, f"{columns}, n_tokens long, " + ", ".join(f"p_{i} double" for i in range(len(domains))))


def fit_rates(members: DataFrame, targets: list[float]) -> Column:
    """The rate of a document as an expression over its posterior columns.

    Every step sums the expected tokens of each domain over all documents and moves the
    rates against what is missing, never below 0.  Dividing by a domain's tokens makes
    a step of 1 safe, as the scaled problem has no curvature above 1.
    """
    p = [F.col(f"p_{i}") for i in range(len(targets))]
    mass = None
    rate = F.lit(1.0)
    for _ in range(MAX_STEPS):
        got = members.agg(*(F.coalesce(F.sum(F.col("n_tokens") * x * rate), F.lit(0.0)) for x in p)).first()
        mass = mass or [max(x, 1e-9) for x in got]
        total = sum(mass)
        gap = [g - t * total for g, t in zip(got, targets)]
        if max(map(abs, gap)) <= TOLERANCE * total:
            break
        move = sum((x * F.lit(g / m) for x, g, m in zip(p, gap, mass)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - move)
    else:
        log.warning("after %d steps a share still misses its target by %.4f", MAX_STEPS, max(map(abs, gap)) / total)
    return rate


def supported_weights(docs: DataFrame, weights: dict[str, float], domain: str = "lang") -> dict[str, float]:
    """The weights of the domains that ``docs`` has; all of them if it has none."""
    found = {r[0] for r in docs.where(F.col(domain).isin(list(weights))).select(domain).distinct().collect()}
    if set(weights) - found:
        log.warning("no documents in %s: their share goes to the others", sorted(set(weights) - found))
    return {d: w for d, w in weights.items() if d in found} or weights


def mixing_rates(docs: DataFrame, weights: dict[str, float], domain: str = "lang") -> DataFrame:
    """``docs`` (doc_id, text, and a column that names the domain) -> doc_id, n_tokens, rate.

    ``rate`` is how many times the document is to be taken on average, so that the
    expected tokens keep their sum and are shared out by ``weights``.  The domain column
    only serves to learn from, on a bounded sample; rows with another or no domain, and
    null or empty texts, get a rate from their posterior like all others.  A domain that no
    row is labelled with cannot be told from the others, and is refused.
    """
    domains = sorted(weights)
    if supported_weights(docs, weights, domain) != weights:
        raise ValueError(f"no documents to learn some of these domains from: {domains}")
    place = F.array_position(F.array(*map(F.lit, domains)), F.col(domain)).cast("int") - 1
    known = (docs.where(F.col(domain).isin(domains) & F.col("doc_id").isNotNull())
             .select("doc_id", place.alias("domain_at")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "domain_at")
    members = saved(domain_posteriors(docs.select("doc_id", "text"), labelled, domains).drop("text"), "posteriors")
    share = [weights[d] / sum(weights.values()) for d in domains]
    return members.withColumn("rate", fit_rates(members, share)).withColumnsRenamed(
        {f"p_{i}": f"p_{d}" for i, d in enumerate(domains)})


def documents_mixing_rates(spark, folder: str) -> DataFrame:
    """Rates that bring the whole ``documents`` table to LANGUAGE_TARGETS."""
    docs = read_table(spark, folder, "documents")
    return mixing_rates(docs, supported_weights(docs, LANGUAGE_TARGETS))
