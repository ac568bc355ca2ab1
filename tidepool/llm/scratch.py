"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import ship_package, work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Cuts the lineage: later steps, and retries after a lost executor, start from the
    written files instead of from the texts.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, step, schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(step, schema)


def bounded_sample(docs: DataFrame, rows: int) -> DataFrame:
    """The ``rows`` documents with the smallest hash of their doc_id.

    Only ids are ordered; as their number is bounded, they are broadcast to the texts.
    """
    ids = (docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
           .distinct())
    return docs.join(F.broadcast(ids), "doc_id", "left_semi")


def crc_bucket(doc_id, parts: int = 5):
    """crc32 of the id written as text, modulo ``parts``: a fixed fold per document."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(parts))
