"""The song catalogue ``tracks`` as a keyed search store.

``load_track_index`` applies the declared field types, keeps the last loaded row
per ``track_id`` and writes a new store version; the store queries read it back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, FloatType, IntegerType, LongType, StringType, StructField,
                               StructType)

from tidepool.operators import serving as ops
from tidepool.session import checkpoint_root, read_table, table_path, work_path
from tidepool.sources import fs
from tidepool.sources.files import conform
from tidepool.sources.store import newest_manifest, read_store, upsert_by_key
from tidepool.sources.text_index import TextSearch

log = logging.getLogger(__name__)

# Declared fields of a song document, in document order.
TRACK_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("track_id", StringType()),
    StructField("artists", StringType()),
    StructField("album_name", StringType()),
    StructField("track_name", StringType()),
    StructField("popularity", IntegerType()),
    StructField("duration_ms", IntegerType()),
    StructField("explicit", BooleanType()),
    StructField("danceability", FloatType()),
    StructField("energy", FloatType()),
    StructField("key", IntegerType()),
    StructField("loudness", FloatType()),
    StructField("mode", IntegerType()),
    StructField("speechiness", FloatType()),
    StructField("acousticness", FloatType()),
    StructField("instrumentalness", FloatType()),
    StructField("liveness", FloatType()),
    StructField("valence", FloatType()),
    StructField("tempo", FloatType()),
    StructField("time_signature", IntegerType()),
    StructField("track_genre", StringType()),
])
INDEX_NAME = "songs"
TEXT_FIELDS = ["track_name", "album_name", "artists"]


def load_track_index(spark: SparkSession, tracks: DataFrame, store_root: str, recreate: bool = True,
                     verify: bool = True) -> DataFrame:
    """Load catalogue rows into the store: rows apply in ``id`` order and a later row
    replaces the whole document of its ``track_id``.  Checks the document count."""
    docs = conform(tracks, TRACK_SCHEMA)
    store = upsert_by_key(spark, docs, store_root, ["track_id"], ["id"], recreate=recreate)
    if verify:
        counts = store.agg(F.count(F.lit(1)).alias("docs"), F.count_distinct("track_id").alias("keys")).first()
        expected = docs.agg(F.count_distinct("track_id")).first()[0] if recreate else counts.keys
        if counts.docs != counts.keys or counts.docs != expected:
            raise RuntimeError(f"store holds {counts.docs} documents for {expected} track ids")
        log.info("track index %s holds %d documents", store_root, counts.docs)
    return store


def _store_root(spark: SparkSession, folder: str, store_root: str | None = None) -> str:
    """Where the catalogue is stored: at ``store_root``, or in a store that all jobs on the same
    delivery of the catalogue share.  It is loaded if it holds nothing yet."""
    root = store_root or (f"{checkpoint_root(spark)}/tidepool-work/"
                          f"track-index-{fs.delivery_id(spark, table_path(folder, 'tracks'))}")
    if not newest_manifest(spark, root):
        try:
            load_track_index(spark, read_table(spark, folder, "tracks"), root)
        except FileExistsError:
            log.info("another job has loaded %s meanwhile", root)
    return root


def _store(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    return read_store(spark, _store_root(spark, folder, store_root))


def track_search(spark: SparkSession, folder: str, store_root: str | None = None) -> TextSearch:
    """Full-text search over the stored catalogue; its index lies beside the store."""
    root = _store_root(spark, folder, store_root)
    return TextSearch(spark, root, f"{root}-text", "track_id", TEXT_FIELDS)


def track_index_load(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load the catalogue into the keyed store (recreating it; a fresh one by
    default) and return its documents."""
    return load_track_index(spark, read_table(spark, folder, "tracks"),
                            store_root or work_path(spark, "track-index"))


def track_index_overview(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    store = _store(spark, folder, store_root)
    fields = store.schema.fields
    counted = store.agg(F.count(F.lit(1)).alias("_n"))
    return counted.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("field"), F.lit(f.dataType.simpleString()).alias("spark_type"),
                 F.col("_n").alias("n_docs"), F.lit(len(fields)).alias("n_fields")) for f in fields])))


def track_index_stats(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    store = _store(spark, folder, store_root)
    return store.agg(F.count(F.lit(1)).alias("n_docs"), F.avg("popularity").alias("avg_popularity"),
                     F.min("popularity").alias("min_popularity"), F.max("popularity").alias("max_popularity"),
                     (F.avg("duration_ms") / F.lit(60000.0)).alias("avg_duration_min"))


def top_genres(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    return ops.top_terms(_store(spark, folder, store_root), "track_genre", 10, "songs")


def most_popular_tracks(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    order = [F.col("popularity").desc_nulls_last(), F.col("track_id").asc()]
    return ops.top_rows(_store(spark, folder, store_root), order, 3,
                        ["track_id", "track_name", "artists", "album_name", "track_genre", "popularity"])


def search_genre(spark: SparkSession, folder: str, query: str, store_root: str | None = None) -> DataFrame:
    """Keyword search: documents whose genre equals ``query`` exactly."""
    return ops.search_exact(_store(spark, folder, store_root), "track_genre", query,
                            ["track_id", "track_name", "track_genre"])


def search_track_names(spark: SparkSession, folder: str, query: str, store_root: str | None = None) -> DataFrame:
    """Full-text search on song names: any shared word, case ignored."""
    return track_search(spark, folder, store_root).any_token("track_name", query, ["track_id", "track_name"])


def search_tracks_ranked(spark: SparkSession, folder: str, query: str, store_root: str | None = None) -> DataFrame:
    """Relevance search over song names, albums and artists, best match first."""
    return track_search(spark, folder, store_root).ranked(query, ["track_id", *TEXT_FIELDS])


def distinct_genres(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tracks").select("track_genre").distinct()


def track_bulk_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bulk-index line pairs for every catalogue row, written in files of 1,000 rows."""
    tracks = conform(read_table(spark, folder, "tracks"), TRACK_SCHEMA)
    pairs = ops.bulk_pairs(tracks, INDEX_NAME, "track_id", "id", 1000)
    ops.write_bulk_files(pairs, out or work_path(spark, "bulk-export"), 1000)
    return pairs.select("id", "batch", "action", "doc")


# DuckDB statements over views named after the input tables.
_STORE_SQL = """(SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY id DESC) AS rn FROM tracks) WHERE rn = 1)"""

TRACK_INDEX_STATS_SQL = f"""
SELECT count(*) AS n_docs, avg(popularity) AS avg_popularity, min(popularity) AS min_popularity,
       max(popularity) AS max_popularity, avg(duration_ms) / 60000.0 AS avg_duration_min
FROM {_STORE_SQL}
"""

TOP_GENRES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, track_genre) AS INT) AS rank, track_genre,
       count(*) AS songs
FROM {_STORE_SQL} WHERE track_genre IS NOT NULL GROUP BY track_genre
ORDER BY songs DESC, track_genre LIMIT 10
"""

MOST_POPULAR_TRACKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, track_id) AS INT) AS rank,
       track_id, track_name, artists, album_name, track_genre, popularity
FROM {_STORE_SQL} ORDER BY popularity DESC NULLS LAST, track_id LIMIT 3
"""

DISTINCT_GENRES_SQL = "SELECT DISTINCT track_genre FROM tracks"


def genre_popularity(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Per genre of the store: songs, mean popularity and mean duration in minutes,
    most songs first (ties by genre)."""
    store = _store(spark, folder, store_root)
    g = (store.where(F.col("track_genre").isNotNull()).groupBy("track_genre")
         .agg(F.count(F.lit(1)).alias("songs"), F.avg("popularity").alias("avg_popularity"),
              (F.avg("duration_ms") / F.lit(60000.0)).alias("avg_duration_min")))
    return g.orderBy(F.col("songs").desc(), "track_genre")


GENRE_POPULARITY_SQL = f"""
SELECT track_genre, count(*) AS songs, avg(popularity) AS avg_popularity, avg(duration_ms) / 60000.0 AS avg_duration_min
FROM {_STORE_SQL} WHERE track_genre IS NOT NULL GROUP BY 1
"""
