import datetime as dt
import json
import os
import re

import pandas as pd
import pytest

from tidepool.plans import feeds as plan
from tidepool.session import work_path


def is_single_object(text):
    """Exactly one JSON object without repeated keys, by Python's parser."""
    def unique(pairs):
        if len({k for k, _ in pairs}) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def no_constant(name):
        raise ValueError(name)

    try:
        return isinstance(json.loads(text, object_pairs_hook=unique, parse_constant=no_constant), dict)
    except (TypeError, ValueError):
        return False


def test_single_object_rules():
    # Made-up JSON texts for the test, most of them deliberately broken.
    assert is_single_object(' {"a": 1} ')
    assert not is_single_object('{"a": 1} x')
    assert not is_single_object('{"a": 1, "a": 2}')
    assert not is_single_object('{"a": {"b": 1, "b": 2}}')
    assert not is_single_object('[1]') and not is_single_object('{"a": NaN}') and not is_single_object('{"a"')


def _py_instant(t):
    if not isinstance(t, str) or not re.fullmatch(
            r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)", t):
        return None
    return pd.Timestamp(t).tz_convert("UTC").tz_localize(None)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_log_ingest_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    logs = pd.read_parquet(os.path.join(folder, "app_logs.parquet"))
    want = []
    for m in logs.message:
        if not is_single_object(m):
            continue
        v = json.loads(m)
        s = lambda k: v.get(k) if isinstance(v.get(k), str) else None
        lat = v.get("latency_ms")
        lat = float(lat) if isinstance(lat, (int, float)) and not isinstance(lat, bool) else None
        want.append((_py_instant(v.get("@timestamp")), s("level"), s("service"), s("message"), lat))
    rejects = work_path(spark, "rejects")
    got = plan.log_json_ingest(spark, folder, rejects).toPandas()
    got_rows = [((None if pd.isna(t) else pd.Timestamp(t)), a, b, c, (None if pd.isna(d) else d))
                for t, a, b, c, d in zip(got.event_time, got.level, got.service, got.text, got.latency_ms)]
    assert sorted(map(repr, got_rows)) == sorted(map(repr, want))
    assert spark.read.parquet(rejects).count() + len(got) == len(logs)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_forecasts_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    f = pd.read_parquet(os.path.join(folder, "forecasts.parquet"))
    want = set()
    searches = set()
    for rid, status, payload, at in zip(f.request_id, f.status, f.payload, f.requested_at):
        if status != 200 or not is_single_object(payload):
            continue
        v = json.loads(payload)
        city = v.get("city") if isinstance(v.get("city"), dict) else {}
        if not isinstance(city.get("name"), str) or not isinstance(city.get("country"), str):
            continue
        searches.add((rid, city["name"], city["country"]))
        for i, e in enumerate(v.get("list") or []):
            t = dt.datetime.fromtimestamp(e["dt"], dt.timezone.utc)
            main = e.get("main") or {}
            hum = main.get("humidity", e.get("humidity"))
            want.add((rid, i, city["name"], city["country"], t.strftime("%A, %d %b %Y"), main.get("temp"),
                      None if hum is None else int(hum)))
    got = {(r.request_id, r.slot, r.location, r.country, r.day, r.temp, r.humidity)
           for r in plan.forecast_flatten(spark, folder).collect()}
    assert got == want
    hist = work_path(spark, "hist")
    plan.search_history_append(spark, folder, hist)
    again = plan.search_history_append(spark, folder, hist)
    assert {(r.request_id, r.location, r.country) for r in again.collect()} == searches
    assert again.count() == len(searches)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_level_counts_brute_force(spark, request, which):
    from collections import Counter
    folder = request.getfixturevalue(which)
    logs = pd.read_parquet(os.path.join(folder, "app_logs.parquet"))
    want = Counter()
    for at, m in zip(logs.received_at, logs.message):
        level, t = None, None
        if is_single_object(m):
            v = json.loads(m)
            level = v["level"].lower() if isinstance(v.get("level"), str) else None
            t = _py_instant(v.get("@timestamp"))
        t = t if t is not None else at.tz_convert("UTC").tz_localize(None)
        want[(f"logstash-{t:%Y.%m.%d}", level)] += 1
    got = {(r["index"], r.level): r.lines for r in plan.daily_log_level_counts(spark, folder).collect()}
    assert got == dict(want)
