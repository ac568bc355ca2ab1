import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidepool.operators import sequences as ops


def _rows(seed=7, n=3000):
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(n):
        key = 0 if i % 3 == 0 else rnd.randint(1, 40)
        eid = rnd.randint(0, 5000)
        rows.append((eid, t0 + dt.timedelta(seconds=rnd.randint(0, 400000)), key, float(rnd.randint(-50, 50)),
                     rnd.choice(["start", "stop"])))
    rows += rows[:20]
    return rows


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(_rows(), "event_id long, ts timestamp_ntz, k long, value double, kind string")


@pytest.mark.parametrize("width", [1, 37, 1000])
def test_history_split_equals_plain(spark, events, width):
    order = ["event_id", "ts", "value"]
    plain = ops.last_n_history(events, "k", order, "value", 3)
    split = ops.last_n_history(events, "k", order, "value", 3, split_width=width)
    key = lambda r: (r.k, r.event_id, r.ts, r.value, tuple(r.history))
    assert sorted(map(key, plain.collect())) == sorted(map(key, split.collect()))


@pytest.mark.parametrize("width", [1, 37, 1000])
def test_paths_split_equals_plain(spark, events, width):
    steps = events.select("k", "event_id", "ts", F.when(F.col("value") > 0, 1).otherwise(-1).alias("dx"),
                          F.when(F.col("kind") == "start", 1).otherwise(-1).alias("dy"))
    order = ["event_id", "ts", "dx", "dy"]
    plain = sorted(tuple(r) for r in ops.cumulative_paths(steps, "k", order).collect())
    split = sorted(tuple(r) for r in ops.cumulative_paths(steps, "k", order, split_width=width).collect())
    assert len(plain) == len(split)
    for a, b in zip(plain, split):
        assert a[:2] == b[:2] and all(abs(x - y) < 1e-9 for x, y in zip(a[2:], b[2:]))


@pytest.mark.parametrize("width", [10_000_000, 3_600_000_000, 86_400_000_000])
def test_billing_split_equals_plain(spark, events, width):
    m = events.select("event_id", "ts", F.col("k").alias("machine_id"),
                      (F.lit(1) + F.col("k") % 2).cast("int").alias("machine_type"), "kind")
    as_of = F.lit(dt.datetime(2026, 3, 10)).cast("timestamp_ntz")
    plain = sorted(tuple(r) for r in ops.usage_billing(m, {1: 2, 2: 5}, as_of).collect())
    split = sorted(tuple(r) for r in ops.usage_billing(m, {1: 2, 2: 5}, as_of, split_width=width).collect())
    assert plain == split
