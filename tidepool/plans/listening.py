"""Listening KPIs: song popularity per listener age group and per time of day.

Inputs are ``listeners``, the catalogue ``tracks`` and the play log ``plays``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import listening as ops
from tidepool.operators.relational import intersect_values
from tidepool.session import read_table

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "listeners"), read_table(spark, folder, "tracks"),
            read_table(spark, folder, "plays"))


def popular_songs_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Play counts of each song per listener age group, with catalogue titles."""
    users, tracks, plays = _inputs(spark, folder)
    return ops.popular_by_age_group(users, tracks, plays)


def popular_songs_by_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Play counts of each song per time-of-day period, with catalogue titles."""
    _, tracks, plays = _inputs(spark, folder)
    return ops.popular_by_time_of_day(tracks, plays)


def top_songs_per_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most played songs in each age group."""
    return ops.top_songs(popular_songs_by_age_group(spark, folder), "age_group", 10)


def top_songs_per_time_period(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most played songs in each time-of-day period."""
    return ops.top_songs(popular_songs_by_time_of_day(spark, folder), "time_period", 10)


def listener_play_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """The listeners with the most and the fewest plays."""
    users, _, plays = _inputs(spark, folder)
    counts = ops.play_counts_per_listener(users, plays)
    return ops.extreme_keys(counts, "user_id", "plays_count")


def tracks_in_play_log(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue track ids that also occur in the play log."""
    _, tracks, plays = _inputs(spark, folder)
    a = tracks.select("track_id").where(F.col("track_id").isNotNull())
    b = plays.select("track_id").where(F.col("track_id").isNotNull())
    return intersect_values(a, b)


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Listening sessions of every user, ended by more than 30 minutes without a play."""
    return ops.listening_sessions(read_table(spark, folder, "plays"))


# DuckDB statements over views named after the input tables; tests compare the jobs
# above with them.
POPULAR_SONGS_BY_AGE_GROUP_SQL = """
WITH grouped AS (
  SELECT CASE WHEN l.user_age < 30 THEN 'young' WHEN l.user_age < 60 THEN 'middle_aged'
              ELSE 'senior' END AS age_group, p.track_id
  FROM plays p JOIN listeners l ON p.user_id = l.user_id
  WHERE p.track_id IS NOT NULL),
counts AS (SELECT age_group, track_id, count(*) AS listening_count FROM grouped GROUP BY 1, 2)
SELECT c.age_group, c.track_id AS song_id, t.track_name AS title, c.listening_count
FROM counts c JOIN tracks t ON c.track_id = t.track_id
"""

TIME_PERIOD_SQL = """
CASE WHEN try_strptime(listen_time, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'unknown'
     ELSE CASE WHEN CAST(substr(listen_time, 12, 2) AS INT) BETWEEN 6 AND 11 THEN 'morning'
               WHEN CAST(substr(listen_time, 12, 2) AS INT) BETWEEN 12 AND 13 THEN 'noon'
               WHEN CAST(substr(listen_time, 12, 2) AS INT) BETWEEN 14 AND 17 THEN 'afternoon'
               WHEN CAST(substr(listen_time, 12, 2) AS INT) BETWEEN 18 AND 21 THEN 'evening'
               WHEN CAST(substr(listen_time, 12, 2) AS INT) IN (22, 23, 0) THEN 'night'
               WHEN CAST(substr(listen_time, 12, 2) AS INT) BETWEEN 1 AND 5 THEN 'late_night'
               ELSE 'unknown' END END
"""

POPULAR_SONGS_BY_TIME_OF_DAY_SQL = f"""
WITH counts AS (
  SELECT {TIME_PERIOD_SQL} AS time_period, track_id, count(*) AS listening_count
  FROM plays WHERE track_id IS NOT NULL GROUP BY 1, 2)
SELECT c.time_period, c.track_id AS song_id, t.track_name AS title, c.listening_count
FROM counts c JOIN tracks t ON c.track_id = t.track_id
"""

TOP_SONGS_PER_AGE_GROUP_SQL = f"""
SELECT age_group, rank, song_id, title, listening_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY age_group
        ORDER BY listening_count DESC, song_id ASC, title ASC NULLS LAST) AS INT) AS rank
  FROM ({POPULAR_SONGS_BY_AGE_GROUP_SQL})) WHERE rank <= 10
"""

TOP_SONGS_PER_TIME_PERIOD_SQL = f"""
SELECT time_period, rank, song_id, title, listening_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY time_period
        ORDER BY listening_count DESC, song_id ASC, title ASC NULLS LAST) AS INT) AS rank
  FROM ({POPULAR_SONGS_BY_TIME_OF_DAY_SQL})) WHERE rank <= 10
"""

LISTENER_PLAY_EXTREMES_SQL = """
WITH c AS (
  SELECT l.user_id, count(p.user_id) AS plays_count
  FROM listeners l LEFT JOIN plays p ON p.user_id = l.user_id GROUP BY l.user_id)
SELECT * FROM (SELECT 'largest' AS which, user_id, plays_count FROM c
               ORDER BY plays_count DESC, user_id LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'smallest' AS which, user_id, plays_count FROM c
               ORDER BY plays_count ASC, user_id LIMIT 1)
"""

TRACKS_IN_PLAY_LOG_SQL = """
SELECT track_id FROM tracks WHERE track_id IS NOT NULL
INTERSECT
SELECT track_id FROM plays WHERE track_id IS NOT NULL
"""

LISTENING_SESSIONS_SQL = """
WITH p AS (SELECT user_id, track_id, try_strptime(listen_time, '%Y-%m-%d %H:%M:%S') AS t FROM plays
           WHERE user_id IS NOT NULL AND regexp_full_match(listen_time, '[0-9-]{10} [0-9:]{8}')),
f AS (SELECT *, coalesce(date_diff('second', lag(t) OVER (PARTITION BY user_id ORDER BY t), t) > 1800, true) AS opens
      FROM p WHERE t IS NOT NULL),
s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY t, opens DESC) AS session FROM f)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS plays_count,
       count(DISTINCT track_id) AS songs_count
FROM s GROUP BY user_id, session
"""
