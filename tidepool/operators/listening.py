"""Song popularity by listener age group and by time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import age_group, time_period
from tidepool.operators.relational import top_n_per_group
from tidepool.operators.windows import bounded_window, running_totals

DAY_SECONDS = 86_400


def _with_titles(counts: DataFrame, group_col: str, tracks: DataFrame) -> DataFrame:
    """Join counts to every catalogue row of the same track id.

    Counts are aggregated before this join, so the catalogue meets at most one row
    per (group, track) instead of every play.  A catalogue id listed k times gives
    k output rows, as the catalogue itself does.
    """
    titles = tracks.select(F.col("track_id"), F.col("track_name").alias("title"))
    return (counts.join(titles, "track_id", "inner")
            .select(group_col, F.col("track_id").alias("song_id"), "title", "listening_count"))


def popular_by_age_group(users: DataFrame, tracks: DataFrame, plays: DataFrame) -> DataFrame:
    """Plays per (age_group, song); plays of unknown or NULL users drop out.

    Plays are counted per user and song before the join, so a very busy user brings a row
    per song and not one per play.
    """
    listeners = users.select("user_id", age_group("user_age").alias("age_group"))
    per_user = (plays.where(F.col("track_id").isNotNull() & F.col("user_id").isNotNull())
                .groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("plays")))
    counts = (per_user.join(listeners, "user_id", "inner")
              .groupBy("age_group", "track_id").agg(F.sum("plays").alias("listening_count")))
    return _with_titles(counts, "age_group", tracks)


def popular_by_time_of_day(tracks: DataFrame, plays: DataFrame) -> DataFrame:
    """Plays per (time_period, song), whatever the user."""
    counts = (plays.select("track_id", time_period("listen_time").alias("time_period"))
              .where(F.col("track_id").isNotNull())
              .groupBy("time_period", "track_id")
              .agg(F.count(F.lit(1)).alias("listening_count")))
    return _with_titles(counts, "time_period", tracks)


def top_songs(popular: DataFrame, group_col: str, n: int = 10) -> DataFrame:
    """The n most played songs per group, ties by song id then title (NULL last)."""
    order = [F.col("listening_count").desc(), F.col("song_id").asc(), F.col("title").asc_nulls_last()]
    ranked = top_n_per_group(popular, [group_col], order, n)
    return ranked.select(group_col, "rank", "song_id", "title", "listening_count")


def play_counts_per_listener(users: DataFrame, plays: DataFrame) -> DataFrame:
    """Plays per known listener, 0 for listeners without plays.

    Plays are counted per user first (partial aggregation handles hot users), then
    joined to the listener table.
    """
    per_user = (plays.where(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("plays_count")))
    return (users.select("user_id").join(per_user, "user_id", "left")
            .select("user_id", F.coalesce("plays_count", F.lit(0)).alias("plays_count")))


def extreme_keys(df: DataFrame, key: str, value: str, label: str = "which") -> DataFrame:
    """The keys with the largest and the smallest value; ties go to the smallest key."""
    largest = F.min_by(F.struct(F.col(key), F.col(value)), F.struct(-F.col(value), F.col(key)))
    smallest = F.min_by(F.struct(F.col(key), F.col(value)), F.struct(F.col(value), F.col(key)))
    agg = df.agg(largest.alias("hi"), smallest.alias("lo"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("largest").alias(label), F.col("hi")[key].alias(key), F.col("hi")[value].alias(value)),
        F.struct(F.lit("smallest").alias(label), F.col("lo")[key].alias(key), F.col("lo")[value].alias(value)),
    )))


def listening_sessions(plays: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each user's plays cut into sessions wherever more than ``gap_seconds`` pass without one.

    Plays without a user or a well-formed time are left out.  Sessions are numbered over
    the distinct seconds of a user, day by day, so the plays of one busy user are spread.
    """
    # the offset makes the text a UTC time whatever the session's time zone
    time = F.try_to_timestamp(F.concat("listen_time", F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    heard = (plays.select("user_id", "track_id", F.unix_seconds(time).alias("second"))
             .where(F.col("user_id").isNotNull() & F.col("second").isNotNull())
             .groupBy("user_id", "second", "track_id").agg(F.count(F.lit(1)).alias("plays")))
    key, order = ["user_id"], [F.col("second")]
    seconds = bounded_window(heard.select("user_id", "second").distinct(), key, order, "second", DAY_SECONDS, 1, 0,
                             lambda w: {"previous": F.lag("second").over(w)})
    opens = F.when(F.col("second") - F.col("previous") <= gap_seconds, 0).otherwise(1)
    numbered = running_totals(seconds.withColumn("opens", opens), key, order, "second", DAY_SECONDS, {"session": "opens"})
    return (heard.join(numbered.select("user_id", "second", "session"), ["user_id", "second"])
            .groupBy("user_id", "session")
            .agg(F.timestamp_seconds(F.min("second")).alias("session_start"),
                 F.timestamp_seconds(F.max("second")).alias("session_end"), F.sum("plays").alias("plays_count"),
                 F.count_distinct("track_id").alias("songs_count"))
            .drop("session"))
