"""Plan checks: Python runs only in the steps meant for it, filters and column
pruning reach the Parquet scan, and results do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from tidepool.operators import listening as listening_ops
from tidepool.operators.relational import keep_last, with_row_index
from tidepool.plans import bank, courses, listening

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [listening.popular_songs_by_age_group, listening.top_songs_per_time_period,
                                 courses.course_score_correlation, courses.above_module_average,
                                 bank.numeric_profile, bank.box_stats, bank.correlation_matrix])
def test_no_python_in_relational_jobs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(n in plan for n in PYTHON_NODES)


def test_scan_pruned_and_filtered(spark, sf001):
    plan = _plan(listening.popular_songs_by_age_group(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,track_id:string>" in plan or \
        "struct<user_id:bigint,track_id:string>" in plan
    assert "IsNotNull(track_id)" in plan


def test_top_k_limits_before_shuffle(spark, sf001):
    plan = _plan(listening.top_songs_per_age_group(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_results_survive_repartitioning(spark, sf001):
    users = spark.read.parquet(f"{sf001}/listeners.parquet")
    tracks = spark.read.parquet(f"{sf001}/tracks.parquet")
    plays = spark.read.parquet(f"{sf001}/plays.parquet")
    a = sorted(map(tuple, listening_ops.popular_by_age_group(users, tracks, plays).collect()), key=repr)
    b = sorted(map(tuple, listening_ops.popular_by_age_group(users.repartition(3), tracks.repartition(5),
                                                               plays.repartition(11)).collect()), key=repr)
    assert a == b
    t = tracks.select("id", "track_id", "track_name", "popularity", "track_genre")
    k1 = sorted(map(tuple, keep_last(t, ["track_id"], ["id"]).collect()), key=repr)
    k2 = sorted(map(tuple, keep_last(t.repartition(7), ["track_id"], ["id"]).collect()), key=repr)
    assert k1 == k2


def test_row_index_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v")).repartition(9)
    rows = with_row_index(df, [F.col("v")], "idx").orderBy("idx").collect()
    assert [r.idx for r in rows] == list(range(5000))
    assert [r.v for r in rows] == sorted(r.v for r in rows)
