"""JSON ingestion: log lines into typed fields with a reject table, and stored
forecast responses into one row per time slot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import utc_day
from tidepool.functions.json import iso_instant, kind, number_field, single_json_object, string_field

DAY_FORMAT = "EEEE, dd MMM yyyy"


def split_json_lines(df: DataFrame, col: str = "message") -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): rows whose text is exactly one JSON object, and the rest."""
    tagged = df.withColumn("_valid", single_json_object(F.col(col)))
    return (tagged.where(F.col("_valid")).drop("_valid"), tagged.where(~F.col("_valid")).drop("_valid"))


def log_fields(valid: DataFrame, col: str = "message") -> DataFrame:
    """Typed fields of valid JSON log lines."""
    v = F.try_parse_json(F.col(col))
    return valid.select("received_at", "host",
                        iso_instant(string_field(v, "$['@timestamp']")).alias("event_time"),
                        string_field(v, "$.level").alias("level"),
                        string_field(v, "$.service").alias("service"),
                        string_field(v, "$.message").alias("text"),
                        number_field(v, "$.latency_ms").alias("latency_ms"))


def event_time(col: str = "message", fallback: str = "received_at") -> F.Column:
    """'@timestamp' of a JSON-object line when it is an ISO-8601 instant, else the
    fallback (receipt) time."""
    v = F.try_parse_json(F.col(col))
    parsed = iso_instant(string_field(v, "$['@timestamp']"))
    return F.coalesce(F.when(single_json_object(F.col(col)), parsed), F.col(fallback))


def valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Successful responses: status 200, one complete JSON object, city name and
    country as strings.  Adds the parsed payload ``_v``, city and country."""
    v = F.try_parse_json(F.col("payload"))
    p = forecasts.where(F.col("status") == 200).withColumn("_v", v)
    p = p.withColumn("location_name", string_field(F.col("_v"), "$.city.name")) \
         .withColumn("country", string_field(F.col("_v"), "$.city.country"))
    ok = (single_json_object(F.col("payload")) & kind(F.col("_v")).startswith("OBJECT")
          & F.col("location_name").isNotNull() & F.col("country").isNotNull())
    return p.where(ok)


def flatten_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per three-hour slot of each successful response."""
    ok = valid_forecasts(forecasts)
    slots = ok.select("request_id", "location_name", "country",
                      F.posexplode(F.try_variant_get(F.col("_v"), "$.list", "array<variant>")).alias("slot", "e"))
    e = F.col("e")
    secs = number_field(e, "$.dt", "bigint")
    humidity = F.coalesce(number_field(e, "$.main.humidity", "int"), number_field(e, "$.humidity", "int"))
    return slots.select(
        "request_id", F.col("slot").cast("int").alias("slot"), F.col("location_name").alias("location"),
        "country", F.timestamp_seconds(secs).alias("slot_time"),
        F.date_format(utc_day(epoch_seconds=secs), DAY_FORMAT).alias("day"),
        number_field(e, "$.main.temp", "double").alias("temp"), humidity.alias("humidity"))


def search_history_rows(forecasts: DataFrame) -> DataFrame:
    """One search-history record per successful search: the resolved city and
    country with the search time."""
    return valid_forecasts(forecasts).select("request_id", F.col("location_name").alias("location"), "country",
                                             F.col("requested_at").alias("date_searched"))


def ingest_json(df: DataFrame, col: str, fields: dict[str, tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Turn a JSON text column into typed fields.

    ``fields`` maps an output name to (path, type) with type 'string' or a numeric
    Spark type; a field of another JSON type gives NULL.  Returns (rows, rejects):
    rows whose text is exactly one JSON object with the typed fields added, and the
    remaining rows unchanged.
    """
    valid, rejected = split_json_lines(df, col)
    v = F.try_parse_json(F.col(col))
    cols = [(string_field(v, path) if to == "string" else number_field(v, path, to)).alias(name)
            for name, (path, to) in fields.items()]
    return valid.select("*", *cols), rejected
