import json
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidepool.operators import serving as ops
from tidepool.plans import catalogue as plan
from tidepool.session import work_path
from tidepool.sources.store import read_store
from tests.oracle import assert_matches

CASES = [
    (plan.track_index_stats, plan.TRACK_INDEX_STATS_SQL),
    (plan.top_genres, plan.TOP_GENRES_SQL),
    (plan.most_popular_tracks, plan.MOST_POPULAR_TRACKS_SQL),
    (plan.distinct_genres, plan.DISTINCT_GENRES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_index_load_keeps_last_and_nulls_nan(spark, request, which):
    folder = request.getfixturevalue(which)
    store = plan.track_index_load(spark, folder).toPandas()
    src = pd.read_parquet(os.path.join(folder, "tracks.parquet"))
    want = src.sort_values("id").groupby("track_id").tail(1)
    assert len(store) == len(want) == src.track_id.nunique()
    assert sorted(store.id) == sorted(want.id)
    assert not store[[f.name for f in plan.TRACK_SCHEMA if f.dataType.typeName() == "float"]].isin([float("nan")]).any().any() or store[[f.name for f in plan.TRACK_SCHEMA if f.dataType.typeName() == "float"]].isna().any().any()
    for c in [f.name for f in plan.TRACK_SCHEMA if f.dataType.typeName() == "float"]:
        assert not any(isinstance(v, float) and math.isnan(v) for v in store[c].dropna())


def test_upsert_replaces_and_keeps(spark):
    rows = [(1, "a", 10), (2, "b", 20), (3, "a", 30)]
    df = spark.createDataFrame(rows, "id long, track_id string, popularity int")
    from tidepool.sources.store import upsert_by_key
    root = work_path(spark, "store-test")
    upsert_by_key(spark, df, root, ["track_id"], ["id"], recreate=True)
    b = spark.createDataFrame([(4, "b", 40), (5, "c", 50)], "id long, track_id string, popularity int")
    first = sorted(tuple(r) for r in upsert_by_key(spark, b, root, ["track_id"], ["id"]).collect())
    again = sorted(tuple(r) for r in upsert_by_key(spark, b, root, ["track_id"], ["id"]).collect())
    assert first == again == [(3, "a", 30), (4, "b", 40), (5, "c", 50)]
    assert sorted(tuple(r) for r in read_store(spark, root).collect()) == first


def test_search_text_tokens(spark):
    df = spark.createDataFrame([("1", "Amber-River blues"), ("2", "river"), ("3", None), ("4", "Amberly")],
                               "track_id string, track_name string")
    got = sorted(tuple(r) for r in ops.search_any_token(df, "track_name", "amber RIVER!", ["track_id"]).collect())
    assert got == [("1", 2), ("2", 1)]


def test_bulk_export(spark, sf001):
    out = work_path(spark, "bulk-test")
    pairs = plan.track_bulk_export(spark, sf001, out).toPandas()
    src = pd.read_parquet(os.path.join(sf001, "tracks.parquet"))
    assert len(pairs) == len(src)
    pairs = pairs.sort_values("id")
    assert pairs.batch.tolist() == [i // 1000 for i in range(len(pairs))]
    first = pairs.iloc[0]
    assert json.loads(first.action) == {"index": {"_index": "songs", "_id": src.sort_values("id").iloc[0].track_id}}
    doc = json.loads(first.doc)
    assert set(doc) == set(src.columns)
    ids = pairs.id.tolist()
    assert _ids_by_file(out) == [ids[i:i + 1000] for i in range(0, len(ids), 1000)]


def _ids_by_file(out):
    """Document ids of each bulk file, in order of their names."""
    root = out.replace("file:", "")
    return [[json.loads(x)["id"] for x in open(os.path.join(root, f), encoding="utf-8").read().splitlines()[1::2]]
            for f in sorted(os.listdir(root)) if f.startswith("part-")]


def test_bulk_files_one_per_batch(spark, monkeypatch):
    monkeypatch.setattr(ops, "FILES_PER_TASK", 2)
    df = spark.range(6500).select(F.col("id"), F.concat(F.lit("t"), (F.col("id") % 700).cast("string")).alias("track_id"))
    out = work_path(spark, "bulk-batches")
    ops.write_bulk_files(ops.bulk_pairs(df.repartition(5), "songs", "track_id", "id", 1000), out, 1000)
    assert _ids_by_file(out) == [list(range(i, min(i + 1000, 6500))) for i in range(0, 6500, 1000)]
