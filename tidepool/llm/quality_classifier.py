"""A learned quality score: boosted trees over the statistics of a text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.boosted_trees import fit_boosted_trees
from tidepool.llm.scratch import crc_bucket, map_arrow, saved
from tidepool.llm.text_stats import STATS, document_stats
from tidepool.session import read_table

#: Labelled documents to learn from at most: the rows with the smallest hash of their id.
TRAINING_ROWS = 40_000
PREDICT_FROM = 0.3


def features(stats: np.ndarray) -> np.ndarray:
    """Inputs of the trees from the columns of STATS: the size, and shares of it."""
    s = dict(zip(STATS, stats.astype(np.float64).T))
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1)
    per_word = ("n_bars", "n_exclamations", "n_stops", "n_repeat_words", "n_distinct_words", "n_long_words", "n_lines")
    return np.stack([np.log1p(s["n_words"]), s["word_chars"] / words, s["n_dup_lines"] / np.maximum(s["n_lines"], 1),
                     *(s[k] / words for k in per_word),
                     *(s[k] / chars for k in ("n_symbols", "n_digits", "n_upper", "n_lower"))], axis=1)


def _matrix(rows) -> np.ndarray:
    return np.stack([rows.column(k).to_numpy() for k in STATS], axis=1)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text), ``labels`` (doc_id, quality 0/1) -> doc_id, held_out, score, predicted.

    A fifth of the ids, by their crc32, is held out: their labels are never learnt from.
    Every row of ``docs`` gets a score, null and empty texts too.  Labels that are null
    or of no document are ignored; without any, every score is 0.5.
    """
    stats = saved(document_stats(docs), "stats")
    known = (labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
             .where(crc_bucket(F.col("doc_id")) != 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    # a bounded number of ids, so this side can be broadcast
    sample = stats.join(F.broadcast(known), "doc_id")
    rows = sample.toArrow()
    model = fit_boosted_trees(features(_matrix(rows)), rows.column("quality").to_numpy().astype(np.float64))

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.predict(features(_matrix(batch)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(score)})

    return (map_arrow(stats, step, "doc_id long, score double")
            .select("doc_id", (crc_bucket(F.col("doc_id")) == 0).alias("held_out"), "score",
                    (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted")))


def documents_quality_scores(spark, folder: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learnt from ``labels.quality``."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
