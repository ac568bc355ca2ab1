"""Serving-side operators: search over a stored catalogue, bulk-index export and
key-value items."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.relational import rank_small, with_row_index

# Word tokens for full-text matching: maximal runs of Unicode letters and digits.
TEXT_TOKEN = r"[\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Distinct lower-cased tokens: runs are cut from the original text first."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TEXT_TOKEN), 0), F.lower))


def search_exact(df: DataFrame, field: str, query: str, cols: list[str]) -> DataFrame:
    """Documents whose keyword field equals the query exactly; NULL never matches."""
    return df.where(F.col(field) == F.lit(query)).select(*cols)


def search_any_token(df: DataFrame, field: str, query: str, cols: list[str]) -> DataFrame:
    """Documents whose text field shares at least one token with the query, case
    ignored; ``matched`` counts the distinct query tokens found."""
    q = tokens(F.lit(query))
    matched = F.size(F.array_intersect(tokens(F.col(field)), q))
    return (df.where(F.col(field).isNotNull())
            .select(*cols, matched.alias("matched"))
            .where(F.col("matched") > 0))


def top_terms(df: DataFrame, col: str, k: int, count_name: str) -> DataFrame:
    """The k most frequent non-NULL values with counts, ties by value, ranked."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.col(count_name).desc(), F.col(col).asc()).limit(k)
    ranked = rank_small(top, [F.col(count_name).desc(), F.col(col).asc()])
    return ranked.select("rank", col, count_name)


def top_rows(df: DataFrame, order: list[Column], k: int, cols: list[str]) -> DataFrame:
    ranked = rank_small(df.orderBy(*order).limit(k), order)
    return ranked.select("rank", *cols)


def bulk_pairs(df: DataFrame, index: str, key: str | None, order_by: str, batch_rows: int = 1000) -> DataFrame:
    """Bulk-index line pairs: an action object and the document object per row.

    Rows are numbered in ``order_by`` order and grouped into batches of
    ``batch_rows``.  NULL and NaN become JSON null in the document.  Without a key
    the action carries no id, so repeated rows stay separate documents.
    """
    numbered = with_row_index(df, [F.col(order_by)], "_row")
    doc_cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("float", "double"):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        doc_cols.append(c.alias(f.name))
    target = [F.lit(index).alias("_index")] + ([F.col(key).alias("_id")] if key else [])
    action = F.to_json(F.struct(F.struct(*target).alias("index")))
    doc = F.to_json(F.struct(*doc_cols), {"ignoreNullFields": "false"})
    return numbered.select(order_by, F.floor(F.col("_row") / batch_rows).cast("long").alias("batch"),
                           action.alias("action"), doc.alias("doc"), "_row")


#: Bulk files that one task writes.
FILES_PER_TASK = 100


def write_bulk_files(pairs: DataFrame, path: str, batch_rows: int = 1000) -> None:
    """Write the pairs as newline-delimited action and document lines, one file per batch, with
    the files and the rows inside each in order.

    Each task gets whole batches, the last of all excepted, and starts a new file after every
    ``batch_rows`` rows (twice as many lines).
    """
    tasks = (pairs.agg(F.max("batch")).first()[0] or 0) // FILES_PER_TASK + 1
    lines = pairs.select(F.concat_ws("\n", "action", "doc").alias("value"), (F.col("batch") / FILES_PER_TASK).cast("int").alias("task"), "_row")
    (lines.repartitionById(tasks, "task").sortWithinPartitions("_row").select("value")
     .write.mode("overwrite").option("maxRecordsPerFile", batch_rows).text(path))


def key_value_items(df: DataFrame, store: str, key: str, group_cols: list[str], order: list[Column],
                    numeric: dict[str, str] | None = None) -> DataFrame:
    """Items for a key-value store from one table.

    ``idx`` is the 0-based row position in ``order``; ``item_id`` is the key (or
    'unknown') and the position; ``grp`` is the first non-NULL group column;
    ``attrs`` is a JSON object of the row's non-NULL columns, with the columns in
    ``numeric`` cast so they encode as numbers.
    """
    numeric = numeric or {}
    numbered = with_row_index(df, order, "idx")
    attrs = F.to_json(F.struct(*[
        (F.col(c).try_cast(numeric[c]) if c in numeric else F.col(c)).alias(c) for c in df.columns]))
    return numbered.select(
        F.lit(store).alias("store"),
        F.concat(F.coalesce(F.col(key).cast("string"), F.lit("unknown")), F.lit("_"),
                 F.col("idx").cast("string")).alias("item_id"),
        F.coalesce(*[F.col(g) for g in group_cols]).alias("grp"),
        F.col("idx"),
        attrs.alias("attrs"))


def search_ranked(df: DataFrame, fields: list[str], query: str, cols: list[str], k1: float = 1.2, b: float = 0.75
                  ) -> DataFrame:
    """Documents with a query token in any of the fields, best first.

    A field is scored by BM25 against its own statistics, and a document by its best
    field.  One pass gathers the statistics of all fields, which are one row.
    """
    words = list(dict.fromkeys(w.lower() for w in re.findall(r"[^\W_]+", query)))
    found = df.select(*cols, *[F.transform(F.regexp_extract_all(F.coalesce(f, F.lit("")), F.lit(TEXT_TOKEN), 0), F.lower)
                               .alias(f"_{i}") for i, f in enumerate(fields)])
    uses = {(i, j): F.size(f"_{i}") - F.size(F.array_remove(f"_{i}", w))
            for i in range(len(fields)) for j, w in enumerate(words)}
    found = found.select(*cols, *[F.size(f"_{i}").alias(f"_len_{i}") for i in range(len(fields))],
                         *[n.alias(f"_n_{i}_{j}") for (i, j), n in uses.items()])
    filled = lambda i: F.when(F.col(f"_len_{i}") > 0, F.col(f"_len_{i}"))
    stats = found.agg(*[F.count(filled(i)).alias(f"_docs_{i}") for i in range(len(fields))],
                      *[F.avg(filled(i)).alias(f"_mean_{i}") for i in range(len(fields))],
                      *[F.count_if(F.col(f"_n_{i}_{j}") > 0).alias(f"_with_{i}_{j}") for i, j in uses]).first()

    def score(i: int) -> Column:
        total = F.lit(0.0)
        for j in range(len(words)):
            n, f = stats[f"_with_{i}_{j}"], F.col(f"_n_{i}_{j}")
            if n:
                rarity = math.log(1 + (stats[f"_docs_{i}"] - n + 0.5) / (n + 0.5))
                total += rarity * (k1 + 1) * f / (f + k1 * (1 - b + b * F.col(f"_len_{i}") / stats[f"_mean_{i}"]))
        return total

    any_used = F.greatest(F.lit(0), F.lit(0), *[F.col(f"_n_{i}_{j}") for i, j in uses]) > 0
    return (found.where(any_used).select(*cols, F.greatest(F.lit(0.0), *map(score, range(len(fields)))).alias("score"))
            .orderBy(F.desc("score")))
