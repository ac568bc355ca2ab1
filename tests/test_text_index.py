"""Searches through the index find what a scan of all documents finds."""

import pytest

from tidepool.operators import serving
from tidepool.session import work_path
from tidepool.sources.store import newest_manifest, read_store, upsert_by_key
from tidepool.sources.text_index import TextSearch, refresh_index

FIELDS = ["title", "note"]
ROWS = [(1, "a", "Amber-River blues", "river"), (2, "b", "river RIVER deep", None), (3, "c", None, "amber"),
        (4, "d", "Amberly", ""), (5, "e", "éclair river 7", "the amber, the river"), (6, "f", "?!", "blues")]


def load(spark, rows, root, **options):
    return upsert_by_key(spark, spark.createDataFrame(rows, "id long, song string, title string, note string"), root, ["song"],
                         ["id"], **options)


def assert_searches_equal_scan(spark, root, index):
    search, docs = TextSearch(spark, root, index, "song", FIELDS), read_store(spark, root)
    for query in ["amber RIVER!", "Éclair", "nothing here", "", "river river blues 7 the"]:
        want = sorted(map(tuple, serving.search_any_token(docs, "title", query, ["song"]).collect()))
        assert sorted(map(tuple, search.any_token("title", query, ["song"]).collect())) == want
        want = {r.song: (r.title, pytest.approx(r.score)) for r in serving.search_ranked(docs, FIELDS, query, ["song", "title"]).collect()}
        found = search.ranked(query, ["song", "title"]).collect()
        assert {r.song: (r.title, r.score) for r in found} == want
        assert [r.score for r in found] == sorted((r.score for r in found), reverse=True)


def test_searches_follow_loads(spark):
    root, index = work_path(spark, "docs"), work_path(spark, "index")
    load(spark, ROWS, root, parts=8)
    assert_searches_equal_scan(spark, root, index)
    load(spark, [(7, "b", "calm lake", "amber"), (8, "g", "river", "river")], root)
    load(spark, [(9, "a", None, None)], root)
    assert_searches_equal_scan(spark, root, index)
    load(spark, ROWS[:2], root, recreate=True, parts=4)
    assert_searches_equal_scan(spark, root, index)


def test_a_refresh_touches_only_new_tokens(spark):
    root, index = work_path(spark, "docs"), work_path(spark, "index")
    load(spark, [(i, f"s{i}", f"word{i} word{i + 1}", "same") for i in range(200)], root, parts=32)
    before = refresh_index(spark, root, index, "song", FIELDS)
    assert refresh_index(spark, root, index, "song", FIELDS) == before
    load(spark, [(900, "s5", "word5 changed", "same")], root)
    after = refresh_index(spark, root, index, "song", FIELDS)
    assert sum(after.folders[p] != before.folders[p] for p in after.folders) <= 2


def test_a_search_reads_only_its_tokens(spark):
    root, index = work_path(spark, "docs"), work_path(spark, "index")
    load(spark, [(i, f"s{i}", f"word{i}", None) for i in range(200)], root, parts=32)
    found = TextSearch(spark, root, index, "song", FIELDS)._hits("word7")
    assert found.count() == 1
    assert {f.rsplit("/", 2)[-2] for f in found.inputFiles()} < {f.rsplit("/", 1)[-1] for f in newest_manifest(spark, index).folders.values()}
