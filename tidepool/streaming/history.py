"""Rolling per-key history as a stream, holding at most n values per key."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tidepool.operators.relational import keep_last
from tidepool.plans.events import history_events
from tidepool.session import ship_package, work_path
from tidepool.streaming.runner import run_available, stream_table



def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def last_n_state(events: DataFrame, key: str, n: int = 3) -> DataFrame:
    """Per key, the last n values by (event_id, ts, value), oldest first.

    State holds the n newest entries only.  Merging new rows with the state and
    keeping the n newest is exact whatever the arrival order.
    """
    ship_package(events.sparkSession)
    ordered = events.select(key, "event_id", F.timestamp_diff("MICROSECOND", _epoch(), F.col("ts")).alias("ts_us"),
                            "value")

    def step(k, batches, state):
        rows = [(r["event_id"], r["ts_us"], r["value"]) for r in state.get[0]] if state.exists else []
        for b in batches:
            ts = [None if pd.isna(x) else int(x) for x in b["ts_us"]]
            rows.extend(zip((int(e) for e in b["event_id"]), ts, (float(v) for v in b["value"])))
            rows = sorted(rows, key=lambda r: (r[0], -2**63 if r[1] is None else r[1], r[2]))[-n:]
        state.update(([{"event_id": e, "ts_us": t, "value": v} for e, t, v in rows],))
        newest = [{"event_id": e, "ts_us": t, "value": v} for e, t, v in reversed(rows)]
        yield pd.DataFrame({key: [k[0]], "history": [[r[2] for r in rows]], "newest": [newest]})

    out = f"{key} long, history array<double>, newest array<struct<event_id: long, ts_us: long, value: double>>"
    state = "rows array<struct<event_id: long, ts_us: long, value: double>>"
    return ordered.groupBy(key).applyInPandasWithState(step, out, state, "append", GroupStateTimeout.NoTimeout)


def recent_values_stream(spark: SparkSession, folder: str, sink: str | None = None,
                         checkpoint: str | None = None, n: int = 3) -> DataFrame:
    """Stream events and keep each user's last three values; returns the newest
    history per user."""
    base = work_path(spark, "recent-values")
    sink, checkpoint = sink or f"{base}/out", checkpoint or f"{base}/checkpoint"
    events = history_events(stream_table(spark, folder, "events"))
    run_available(last_n_state(events, "user_id", n).writeStream.format("parquet"), checkpoint, sink)
    emitted = spark.read.parquet(sink)
    # a later event only makes the list of newest events longer or larger, late ones too
    return keep_last(emitted, ["user_id"], ["newest"]).select("user_id", "history")
