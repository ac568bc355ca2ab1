"""An inverted index over the text fields of a keyed store.

The index is a keyed store too, split by token: one row for each token, field and document,
with its uses and the field's length.  A search reads only the parts of its own tokens, and
then the documents found.  The index notes which version of the documents it describes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.relational import union_all
from tidepool.operators.serving import TEXT_TOKEN
from tidepool.sources.store import Manifest, earlier_manifest, newest_manifest, read_parts, read_store, upsert_by_key


def text_tokens(text: Column) -> Column:
    """All lower-cased tokens of a text, in order."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TEXT_TOKEN), 0), F.lower)


def _postings(docs: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """(token, field, key, uses, length): how often each document uses a token in a field."""
    return union_all([
        docs.select(F.col(key), text_tokens(F.col(f)).alias("tokens"))
        .select(key, F.size("tokens").alias("length"), F.explode("tokens").alias("token"))
        .groupBy("token", F.lit(f).alias("field"), key).agg(F.count("*").alias("uses"), F.first("length").alias("length"))
        for f in fields])


def _field_totals(docs: DataFrame, fields: list[str]) -> dict[str, tuple[int, int]]:
    """For each field, the documents that have tokens in it, and all of these tokens."""
    sizes = [F.size(text_tokens(F.col(f))) for f in fields]
    row = docs.agg(*[F.count_if(n > 0) for n in sizes], *[F.coalesce(F.sum(n), F.lit(0)) for n in sizes]).first()
    return {f: (row[i], row[i + len(fields)]) for i, f in enumerate(fields)}


def refresh_index(spark: SparkSession, store_root: str, index_root: str, key: str, fields: list[str]) -> Manifest:
    """Bring the index up to date with the store and return its manifest.

    Only documents in parts of the store that were written since the last refresh are read,
    and only the parts of the index that hold their tokens are rewritten.
    """
    docs, index = newest_manifest(spark, store_root), newest_manifest(spark, index_root)
    seen = index and index.info["fields"] == fields and earlier_manifest(spark, store_root, index.info["documents"])
    if seen and seen.number == docs.number:
        return index
    info = {"documents": docs.number, "fields": fields}
    order = ["token", "field", key]
    if seen and seen.parts == docs.parts and seen.split_by == docs.split_by:
        changed = [int(p) for p in seen.folders.keys() | docs.folders.keys() if seen.folders.get(p) != docs.folders.get(p)]
        old, new = (read_parts(spark, store_root, m, changed) for m in (seen, docs))
        gone, come = _field_totals(old, fields), _field_totals(new, fields)
        info["totals"] = {f: [a - b + c for a, b, c in zip(index.info["totals"][f], gone[f], come[f])] for f in fields}
        # what both versions say alike stays as it is
        old, new = _postings(old, key, fields), _postings(new, key, fields)
        upsert_by_key(spark, new.subtract(old), index_root, order, order, info=info, removed=old.join(new, order, "left_anti"))
    else:
        new = read_parts(spark, store_root, docs)
        info["totals"] = _field_totals(new, fields)
        upsert_by_key(spark, _postings(new, key, fields), index_root, order, order, recreate=True, split_by=["token"],
                      parts=docs.parts, info=info)
    return newest_manifest(spark, index_root)


class TextSearch:
    """Searches in the text fields of a store, through its index."""

    def __init__(self, spark: SparkSession, store_root: str, index_root: str, key: str, fields: list[str]):
        self._spark, self._store, self._index, self._key = spark, store_root, index_root, key
        self._totals = refresh_index(spark, store_root, index_root, key, fields).info["totals"]

    def _hits(self, query: str) -> DataFrame:
        wanted = self._spark.range(1).select(F.explode(F.array_distinct(text_tokens(F.lit(query)))).alias("token"))
        return read_store(self._spark, self._index, wanted)

    def _documents(self, hits: DataFrame, cols: list[str]) -> DataFrame:
        return read_store(self._spark, self._store, hits.select(self._key)).select(*dict.fromkeys([self._key, *cols])).join(hits, self._key)

    def any_token(self, field: str, query: str, cols: list[str]) -> DataFrame:
        """Documents whose field shares a token with the query; ``matched`` counts those shared."""
        hits = self._hits(query).where(F.col("field") == field).groupBy(self._key).agg(F.count("*").cast("int").alias("matched"))
        return self._documents(hits, cols).select(*cols, "matched")

    def ranked(self, query: str, cols: list[str], k1: float = 1.2, b: float = 0.75) -> DataFrame:
        """Documents with a query token in any field, best first.

        A field is scored by BM25 against its own statistics, and a document by its best field.
        """
        hits = self._hits(query)
        # one row for each token of the query and field
        using = hits.groupBy("token", "field").agg(F.count("*").alias("n")).collect()
        score = F.lit(0.0)
        for token, field, n in using:
            documents, length = self._totals[field]
            rarity = math.log(1 + (documents - n + 0.5) / (n + 0.5))
            part = rarity * (k1 + 1) * F.col("uses") / (F.col("uses") + k1 * (1 - b + b * F.col("length") / (length / documents)))
            score = F.when((F.col("token") == token) & (F.col("field") == field), part).otherwise(score)
        best = (hits.withColumn("score", score).groupBy(self._key, "field").agg(F.sum("score").alias("score"))
                .groupBy(self._key).agg(F.max("score").alias("score")))
        return self._documents(best, cols).select(*cols, "score").orderBy(F.desc("score"))
