import json

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tidepool.plans import events as event_plan
from tidepool.session import work_path
from tidepool.streaming import history, logs


def _paths(spark, name):
    base = work_path(spark, name)
    return f"{base}/out", f"{base}/ck"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_routing(spark, request, which):
    folder = request.getfixturevalue(which)
    sink, ck = _paths(spark, "daily")
    got = logs.daily_log_routing(spark, folder, sink, ck)
    n = spark.read.parquet(f"{folder}/app_logs.parquet").count()
    assert got.count() == n
    batch = logs.with_daily_index(spark.read.parquet(f"{folder}/app_logs.parquet"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in batch.collect())
    assert logs.daily_log_routing(spark, folder, sink, ck).count() == n


def test_daily_index_uses_event_time(spark):
    # Made-up log lines for the test: a late JSON line, plain text and cut JSON.
    rows = [("2026-03-05 01:00:00", '{"@timestamp": "2026-03-02T23:59:59Z", "level": "info"}'),
            ("2026-03-05 01:00:00", "plain text"), ("2026-03-05 01:00:00", '{"@timestamp": "2026-03-02T2')]
    df = spark.createDataFrame(rows, "r string, message string").select(
        F.to_timestamp("r").alias("received_at"), F.lit("tcp").alias("source"), F.lit("h").alias("host"), "message")
    got = [r["index"] for r in logs.with_daily_index(df).collect()]
    assert got == ["logstash-2026.03.02", "logstash-2026.03.05", "logstash-2026.03.05"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_recent_values_stream_equals_last_history(spark, request, which):
    folder = request.getfixturevalue(which)
    sink, ck = _paths(spark, "recent")
    got = {r.user_id: r.history for r in history.recent_values_stream(spark, folder, sink, ck).collect()}
    hist = event_plan.recent_values_history(spark, folder).toPandas()
    ev = pd.read_parquet(f"{folder}/events.parquet")
    want = {}
    kept = ev[ev.user_id.notna() & ev.value.notna()].sort_values(["user_id", "event_id", "ts", "value"],
                                                                 na_position="first")
    for u, g in kept.groupby("user_id"):
        want[int(u)] = [float(v) for v in g.value.tolist()[-3:]]
    assert got == want
    again = {r.user_id: r.history for r in history.recent_values_stream(spark, folder, sink, ck).collect()}
    assert again == got


def test_crawl_frontier(spark, sf001):
    from tidepool.streaming import crawl
    root = work_path(spark, "crawl-test")
    out = crawl.crawl_frontier_stream(spark, sf001, root=root, levels=2)
    emitted = out.toPandas()
    accepted = spark.read.parquet(f"{root}/accepted").toPandas()
    assert emitted.url.is_unique
    # every emitted link was unseen when emitted: never accepted in an earlier batch
    first_batch = accepted.groupby("url").batch_id.min()
    for u, b in zip(emitted.url, emitted.batch_id):
        assert u not in first_batch or first_batch[u] > b
    log = spark.read.parquet(f"{root}/fetch_log")
    pages = set(pd.read_parquet(f"{sf001}/web_pages.parquet").url)
    assert set(r.url for r in log.select("url").collect()) <= pages
    again = crawl.crawl_frontier_stream(spark, sf001, root=root, levels=1).count()
    assert again == len(emitted)
