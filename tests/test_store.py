"""The keyed store rewrites only what a load touches."""

import pytest
from pyspark.sql import functions as F

from tidepool.session import work_path
from tidepool.sources import store
from tidepool.sources.store import newest_manifest, read_store, upsert_by_key

SCHEMA = "id long, name string, value int"


def load(spark, rows, root, **options):
    return upsert_by_key(spark, spark.createDataFrame(rows, SCHEMA), root, ["name"], ["id"], **options)


def contents(df):
    return sorted(map(tuple, df.collect()))


def test_a_small_load_rewrites_only_its_parts(spark):
    root = work_path(spark, "store")
    load(spark, [(i, f"n{i}", i) for i in range(500)], root, parts=16)
    before = newest_manifest(spark, root)
    got = load(spark, [(900, "n7", 1), (901, "new", 2), (899, "n7", 5)], root)
    after = newest_manifest(spark, root)
    assert 1 <= sum(before.folders[p] != f for p, f in after.folders.items()) <= 2 and len(after.folders) == 16
    assert contents(got) == sorted([(i, f"n{i}", i) for i in range(500) if i != 7] + [(900, "n7", 1), (901, "new", 2)])
    assert contents(store.read_parts(spark, root, before)) == sorted((i, f"n{i}", i) for i in range(500))


def test_a_failed_load_changes_nothing(spark):
    root = work_path(spark, "store")
    want = contents(load(spark, [(1, "a", 1), (2, "b", 2)], root))
    bad = spark.createDataFrame([(3, "a", "x")], "id long, name string, text string")
    bad = bad.select("id", "name", F.raise_error("text").cast("int").alias("value"))
    with pytest.raises(Exception):
        upsert_by_key(spark, bad, root, ["name"], ["id"])
    assert contents(read_store(spark, root)) == want


def test_lookup_reads_only_the_parts_of_its_keys(spark):
    root = work_path(spark, "store")
    load(spark, [(i, f"n{i}", i) for i in range(300)], root, parts=16)
    found = read_store(spark, root, spark.createDataFrame([("n5",), ("n5",), ("none",)], "name string"))
    assert contents(found) == [(5, "n5", 5)]
    assert len({f.rsplit("/", 2)[-2] for f in found.inputFiles()}) <= 2


def test_rows_can_be_removed_and_repeated(spark):
    root = work_path(spark, "store")
    load(spark, [(1, "a", 1), (2, "b", 2), (3, "c", 3)], root)
    gone = spark.createDataFrame([("a",), ("c",), ("x",)], "name string")
    for _ in range(2):
        assert contents(load(spark, [(4, "c", 4)], root, removed=gone)) == [(2, "b", 2), (4, "c", 4)]
    assert contents(load(spark, [], root)) == [(2, "b", 2), (4, "c", 4)]
    assert contents(load(spark, [], root, recreate=True)) == []
    assert contents(load(spark, [(1, "z", 1)], root)) == [(1, "z", 1)]
