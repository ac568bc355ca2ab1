"""Jobs over several deliveries, part files and text that is hard to store; all rows are made up."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F
from tidepool.operators.html import parse_page
from tidepool.operators.profiling import correlation_matrix, target_correlation
from tidepool.plans import pages
from tidepool.sources.files import read_csv_lenient, write_single_csv
from tidepool.streaming.history import recent_values_stream


def test_columns_that_do_not_vary_have_no_correlation(spark):
    df = spark.createDataFrame([(float(i), 3.0, i % 2) for i in range(9)], "a double, b double, t int")
    got = {(r.col_a, r.col_b): r["corr"] for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert abs(got["a", "a"] - 1) < 1e-12 and got["a", "b"] is got["b", "b"] is None
    assert {r.column_name for r in target_correlation(df, ["a", "b"], F.col("t"), "t").collect() if r["corr"] is None} == {"b"}


def test_open_links_and_paragraphs_lose_no_text():
    page = '<a name="top"><div id="mw-content-text">aaa <a href="/b">bbb</a> ccc</div><p>x'
    assert parse_page(page)["content_text"] == "aaa bbb ccc"
    page = '<p>intro<div id="mw-content-text">one</p> two<i><b><u><p>three<p>four</div>'
    assert parse_page(page)["content_text"] == "one twothreefour"


def test_text_with_line_breaks_survives_a_csv_file(spark):
    rows = [(1, 'line\nbreak, "quoted"'), (2, ""), (3, None), (4, " padded \\ "), (5, "\r\n")]
    df = spark.createDataFrame(rows, "id long, title string")
    path = tempfile.mkdtemp() + "/out"
    write_single_csv(df, path)
    got = {r.id: r.title for r in read_csv_lenient(spark, path, df.schema).collect()}
    assert {k: got[k] for k in (1, 2, 3, 4)} == dict(rows[:4]) and len(got) == 5


def test_each_delivery_is_logged_once(spark):
    folder, log = tempfile.mkdtemp(), tempfile.mkdtemp() + "/log"
    at = dt.datetime(2026, 3, 1)
    for day in range(2):
        rows = [(f"https://x/{day}{i}", at, "<p>") for i in range(5)]
        (spark.createDataFrame(rows, "url string, fetched_at timestamp, html string")
         .write.mode("overwrite").parquet(f"{folder}/web_pages.parquet"))
        for _ in range(2):  # a restarted run adds nothing
            assert pages.fetch_log_append(spark, folder, log).count() == 5 * (day + 1)


def test_late_events_in_a_later_part_file(spark, sf001):
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    events = spark.read.parquet(f"{sf001}/events.parquet")
    user = events.where("user_id is not null").first().user_id
    row = events.where(F.col("user_id") == user).limit(1)
    for ids in ([10], [5, 7], [7, 12, 1]):
        part = row.crossJoin(spark.createDataFrame([(i,) for i in ids], "i long")).withColumns(
            {"event_id": F.col("i").cast(events.schema["event_id"].dataType), "value": F.col("i").cast(events.schema["value"].dataType)})
        part.select(events.columns).write.mode("append").parquet(f"{folder}/events.parquet")
        got = recent_values_stream(spark, folder, f"{out}/sink", f"{out}/checkpoint").collect()
    assert [list(r.history) for r in got] == [[7.0, 10.0, 12.0]]
