import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidepool.operators import sequences as ops
from tidepool.plans import events as plan
from tests.oracle import assert_matches


def test_history_small(spark):
    df = spark.createDataFrame([(i, 7, float(v)) for i, v in enumerate([1, 2, 3, 4])],
                               "event_id long, user_id long, value double")
    got = [r.history for r in ops.last_n_history(df, "user_id", ["event_id"], "value", 3).orderBy("event_id").collect()]
    assert got == [[1.0], [1.0, 2.0], [1.0, 2.0, 3.0], [2.0, 3.0, 4.0]]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(plan.recent_values_history(spark, folder), folder, plan.RECENT_VALUES_HISTORY_SQL)


def test_billing_small(spark):
    t0 = dt.datetime(2026, 3, 1)
    rows = [(1, t0, 5, 2, "start"), (2, t0 + dt.timedelta(seconds=30), 5, 2, "start"),
            (3, t0 + dt.timedelta(seconds=150), 5, 2, "stop"), (4, t0 + dt.timedelta(seconds=200), 5, 2, "stop"),
            (5, t0, 6, 1, "stop"), (6, t0 + dt.timedelta(seconds=10), 6, 1, "start")]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, machine_id long, machine_type int, kind string")
    as_of = F.lit(t0 + dt.timedelta(seconds=250)).cast("timestamp_ntz")
    got = sorted(tuple(r) for r in ops.usage_billing(df, {1: 2, 2: 5}, as_of).collect())
    assert got == [(5, 2, 1, 2, 10), (6, 1, 1, 4, 8)]


def test_ledger_small(spark):
    rows = [(1, 1, "deposit", 200), (2, 1, "withdraw", 50), (3, 2, "deposit", 50), (4, 2, "withdraw", 100),
            (5, 3, "deposit", 300), (6, 3, "withdraw", 100), (7, 3, "deposit", 50)]
    df = spark.createDataFrame(rows, "event_id long, account long, kind string, cents long")
    out = ops.ledger_replay(df, "account", ["event_id"]).orderBy("event_id").collect()
    assert [(r.accepted, r.balance) for r in out] == [(True, 200), (True, 150), (True, 50), (False, 50),
                                                      (True, 300), (True, 200), (True, 250)]


def test_ledger_survives_repartitioning(spark):
    rows = [(i, i % 5, "deposit" if i % 3 else "withdraw", (i * 37) % 101) for i in range(2000)]
    df = spark.createDataFrame(rows, "event_id long, account long, kind string, cents long")
    a = sorted(tuple(r) for r in ops.ledger_replay(df, "account", ["event_id"]).collect())
    b = sorted(tuple(r) for r in ops.ledger_replay(df.repartition(13), "account", ["event_id"]).collect())
    assert a == b


def test_paths_small(spark):
    rows = [("a", 1, 1, 1), ("a", 2, 1, -1), ("b", 1, -1, -1)]
    df = spark.createDataFrame(rows, "series string, o long, dx int, dy int")
    got = {r.step: r for r in ops.cumulative_paths(df, "series", ["o"]).collect()}
    assert got[1].n_series == 2 and got[1].mean_x == 0.0 and abs(got[1].mean_dist - 2 ** 0.5) < 1e-12
    assert got[2].n_series == 1 and got[2].mean_x == 2.0 and got[2].mean_y == 0.0
