import pytest

from tidepool.functions.columns import age_group, time_period
from tidepool.operators import listening as ops
from tidepool.plans import listening as plan
from tests.oracle import assert_matches


def test_age_group_edges(spark):
    df = spark.createDataFrame([(29,), (30,), (59,), (60,), (None,)], "a int")
    got = [r[0] for r in df.select(age_group("a")).collect()]
    assert got == ["young", "middle_aged", "middle_aged", "senior", "senior"]


def test_time_period_edges(spark):
    texts = ["2026-03-01 00:10:00", "2026-03-01 01:00:00", "2026-03-01 06:00:00",
             "2026-03-01 12:59:59", "2026-03-01 14:00:00", "2026-03-01 18:00:00",
             "2026-03-01 22:00:00", "2026-03-01 10:00:00.123456", "2026-03-01T10:00:00Z",
             "01/03/2026 10:00", "", None, " 2026-03-01 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(time_period("t")).collect()]
    assert got == ["night", "late_night", "morning", "noon", "afternoon", "evening", "night",
                   "unknown", "unknown", "unknown", "unknown", "unknown", "unknown"]


def test_repeated_catalogue_id_and_unknown_user(spark):
    users = spark.createDataFrame([(1, 20)], "user_id long, user_age int")
    tracks = spark.createDataFrame([(1, "a", "A"), (2, "a", "A2"), (3, "b", None)],
                                   "id long, track_id string, track_name string")
    plays = spark.createDataFrame([(1, "a", "x"), (2, "a", "x"), (None, "b", "x"), (1, "b", "x"),
                                   (1, "a ", "x"), (1, None, "x")],
                                  "user_id long, track_id string, listen_time string")
    got = sorted(tuple(r) for r in ops.popular_by_age_group(users, tracks, plays).collect())
    assert got == [("young", "a", "A", 1), ("young", "a", "A2", 1), ("young", "b", None, 1)]


def test_top_songs_ties_and_repeats(spark):
    rows = [("g", "s1", "t", 5), ("g", "s1", "t", 5), ("g", "s0", None, 5), ("g", "s0", "b", 5)]
    df = spark.createDataFrame(rows, "age_group string, song_id string, title string, listening_count long")
    got = [tuple(r) for r in ops.top_songs(df, "age_group", 3).orderBy("rank").collect()]
    assert got == [("g", 1, "s0", "b", 5), ("g", 2, "s0", None, 5), ("g", 3, "s1", "t", 5)]


def test_extremes_tie_smallest_key(spark):
    df = spark.createDataFrame([(3, 5), (1, 5), (2, 0), (4, 0)], "user_id long, plays_count long")
    got = sorted(tuple(r) for r in ops.extreme_keys(df, "user_id", "plays_count").collect())
    assert got == [("largest", 1, 5), ("smallest", 2, 0)]


@pytest.mark.parametrize("job,sql", [
    (plan.popular_songs_by_age_group, plan.POPULAR_SONGS_BY_AGE_GROUP_SQL),
    (plan.popular_songs_by_time_of_day, plan.POPULAR_SONGS_BY_TIME_OF_DAY_SQL),
    (plan.top_songs_per_age_group, plan.TOP_SONGS_PER_AGE_GROUP_SQL),
    (plan.top_songs_per_time_period, plan.TOP_SONGS_PER_TIME_PERIOD_SQL),
    (plan.listener_play_extremes, plan.LISTENER_PLAY_EXTREMES_SQL),
    (plan.tracks_in_play_log, plan.TRACKS_IN_PLAY_LOG_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, sql)
