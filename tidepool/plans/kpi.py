"""The whole listening KPI job: play files in, popularity tables out, loaded into
a key-value store for serving."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidepool.operators import listening as ops
from tidepool.operators.relational import union_all
from tidepool.operators.serving import key_value_items
from tidepool.sources import fs
from tidepool.sources.files import read_csv_lenient, read_tree, write_single_csv
from tidepool.sources.store import upsert_by_key

log = logging.getLogger(__name__)

AGE_TABLE = "popular_songs_by_age_group"
TIME_TABLE = "popular_songs_by_time_period"
GROUP_COLUMNS = ["age_group", "time_period"]


def read_play_files(spark: SparkSession, root: str) -> DataFrame:
    """All play CSV files under ``root`` (any depth) as one table, by column
    position, every column as stored text.  An empty folder is an error."""
    plays = read_tree(spark, root, "csv")
    if len(plays.columns) < 3:
        raise ValueError(f"play files under {root} have {len(plays.columns)} columns")
    return plays.select(*[F.col(c).alias(n) for c, n in zip(plays.columns, ["user_id", "track_id", "listen_time"])])


def _typed_plays(plays: DataFrame) -> DataFrame:
    return plays.select(F.col("user_id").try_cast("long").alias("user_id"), "track_id", "listen_time")


def _table_order(group: str):
    return [F.col(group).asc(), F.col("listening_count").desc(), F.col("song_id").asc(),
            F.col("title").asc_nulls_last()]


def load_kpi_items(spark: SparkSession, kpi_root: str, items_root: str) -> DataFrame:
    """Load every KPI CSV under ``kpi_root`` as key-value items, one store per table.

    Lines with too many fields are skipped and short lines padded with NULL.  A
    repeated load replaces items with equal (store, item_id, grp).
    """
    tables = []
    for table_dir in fs.list_dirs(spark, kpi_root):
        files = fs.list_files(spark, table_dir, ".csv")
        if not files:
            continue
        store = table_dir.rsplit("/", 1)[-1].lower()
        header = spark.read.options(header="true").csv(files[0]).columns
        schema = StructType([StructField(c, StringType()) for c in header])
        table = read_csv_lenient(spark, table_dir, schema)
        group = next(c for c in header if c in GROUP_COLUMNS)
        typed = table.withColumn("listening_count", F.col("listening_count").try_cast("long"))
        tables.append(key_value_items(typed, store, "song_id", [g for g in GROUP_COLUMNS if g in header],
                                      _table_order(group)))
    if not tables:
        raise FileNotFoundError(f"no KPI tables under {kpi_root}")
    return upsert_by_key(spark, union_all(tables), items_root, ["store", "item_id", "grp"], ["idx"])


def run_listening_kpi_job(spark: SparkSession, listeners: DataFrame, tracks: DataFrame, plays_root: str,
                          out_root: str, items_root: str, report_top: int = 10) -> DataFrame:
    """Read the play files, build both popularity tables, write each as one CSV file,
    load them for serving and report the top songs per group.

    Returns both tables stacked as (kpi, grp, song_id, title, listening_count).  A
    rerun over the same input replaces the outputs and returns the same rows.
    """
    plays = _typed_plays(read_play_files(spark, plays_root))
    by_age = ops.popular_by_age_group(listeners, tracks, plays).persist()
    by_time = ops.popular_by_time_of_day(tracks, plays).persist()
    write_single_csv(by_age, f"{out_root}/{AGE_TABLE}", _table_order("age_group"))
    write_single_csv(by_time, f"{out_root}/{TIME_TABLE}", _table_order("time_period"))
    load_kpi_items(spark, out_root, items_root)
    for name, table, group in [("age group", by_age, "age_group"), ("time period", by_time, "time_period")]:
        for r in ops.top_songs(table, group, report_top).orderBy(group, "rank").collect():
            log.info("top songs per %s: %s #%d %s (%s) %d", name, r[group], r["rank"], r.song_id, r.title,
                     r.listening_count)
    stacked = [t.select(F.lit(kpi).alias("kpi"), F.col(group).alias("grp"), "song_id", "title", "listening_count")
               for kpi, t, group in [("age_group", by_age, "age_group"), ("time_of_day", by_time, "time_period")]]
    return stacked[0].unionByName(stacked[1])
