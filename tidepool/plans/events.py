"""Per-user event histories over the shared ``events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import sequences as ops
from tidepool.session import read_table

HISTORY_ORDER = ["event_id", "ts", "value"]
# Event ids per range when a user's events are windowed in parallel pieces.
EVENT_RANGE = 1_000_000


def history_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull() & F.col("value").isNotNull())


def recent_values_history(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """At each event the user's last three values, oldest first."""
    kept = history_events(read_table(spark, folder, "events")).select("event_id", "ts", "user_id", "value")
    return ops.last_n_history(kept, "user_id", HISTORY_ORDER, "value", n, split_width=EVENT_RANGE).select(
        "event_id", "user_id", "value", "history")


RECENT_VALUES_HISTORY_SQL = """
SELECT event_id, user_id, value,
       list(value) OVER (PARTITION BY user_id ORDER BY event_id, ts, value
                         ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS history
FROM events WHERE user_id IS NOT NULL AND value IS NOT NULL
"""
