import os
import tempfile

from tidepool.__main__ import jobs, main


def test_job_registry_lists_plans_and_streams():
    names = jobs()
    assert "listening.top_songs_per_age_group" in names and "logs.daily_log_routing" in names
    assert "catalogue.search_genre" not in names


def test_run_job_writes_output(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="tidepool-cli-"), "top")
    assert main(["courses.valid_courses", sf001, out]) == 0
    assert spark.read.parquet(out).count() > 0
