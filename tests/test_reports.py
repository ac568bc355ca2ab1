"""Reports and rankings against plain pandas and Python versions."""

import math
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.oracle import assert_matches
from tidepool.operators import graph, sequences, serving
from tidepool.plans import bank, corpus, feeds, listening
from tidepool.session import work_path


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_listening_sessions_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(listening.listening_sessions(spark, folder), folder, listening.LISTENING_SESSIONS_SQL)


@pytest.mark.parametrize("least", [0, -20])
def test_split_accounts_have_the_same_balances(spark, least):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(0, 8)) // 6, "deposit" if rng.random() < 0.52 else "withdraw",
             int(rng.integers(least, 100))) for i in range(4000)]
    df = spark.createDataFrame(rows, "event_id long, account long, kind string, cents long")
    whole = sorted(tuple(r) for r in sequences.ledger_replay(df, "account", ["event_id"]).collect())
    split = sorted(tuple(r) for r in sequences.ledger_replay(df, "account", ["event_id"], split_width=50).collect())
    assert split == whole and not all(r[4] for r in whole)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_contact_summary_against_pandas(spark, request, which):
    folder = request.getfixturevalue(which)
    df = pd.read_parquet(os.path.join(folder, "bank_contacts.parquet"))
    df["deposit_flag"] = (df.deposit == "yes").astype(int)
    got = {(r.grouping, r.group_value, r.column_name): r for r in bank.contact_summary_report(spark, folder).collect()}
    groups = [("all", None, df)] + [(g, str(int(v)) if g == "age" else v, part) for g in ("marital", "education", "age")
                                    for v, part in df.groupby(g)]
    assert len(got) == 8 * len(groups)
    for name, value, part in groups:
        for c in ("age", "balance", "day", "duration", "campaign", "pdays", "previous", "deposit_flag"):
            r, x = got[name, value, c], part[c].dropna().astype(float)
            assert (r.n, r["count"]) == (len(part), len(x))
            want = [x.mean(), x.std(), x.min(), x.quantile(0.25), x.median(), x.quantile(0.75), x.max()]
            for a, b in zip([r["mean"], r["std"], r["min"], r.q25, r.median, r.q75, r["max"]], want):
                assert (a is None and math.isnan(b)) or abs(a - b) <= (1e-6 if name == "all" else 0.00501)


def test_service_health(spark, sf001):
    got = feeds.service_health_report(spark, sf001).collect()
    lines = feeds.log_json_ingest(spark, sf001).toPandas()
    assert sum(r.lines for r in got) == len(lines)
    assert sum(r.errors for r in got) == (lines.level.str.lower() == "error").sum()
    day = lines.event_time.fillna(lines.received_at).dt.date
    for r in got:
        same = (day == r.day) & (lines.service.isna() if r.service is None else lines.service == r.service)
        x = np.sort(lines.latency_ms[same].dropna())
        assert r.lines == same.sum() and r.error_rate == r.errors / r.lines
        if len(x):
            assert abs(r.mean_latency - x.mean()) < 1e-6
            places = np.flatnonzero(x == r.p95_latency) + 1
            assert np.abs(places - 0.95 * len(x)).min() <= len(x) / 100 + 1


def test_ranked_search_scores(spark):
    rows = [(1, "Amber river", None), (2, "river, RIVER of stone", "amber"), (3, "Stone", "the amber hour of amber"), (4, None, None),
            (5, "", "nothing")]
    df = spark.createDataFrame(rows, "id long, name string, album string")
    got = [tuple(r) for r in serving.search_ranked(df, ["name", "album"], "amber river Amber", ["id"]).collect()]
    want = {}
    for at in (1, 2):
        held = {r[0]: re.findall(r"[^\W_]+", (r[at] or "").lower()) for r in rows}
        held = {k: v for k, v in held.items() if v}
        mean = sum(map(len, held.values())) / len(held)
        for k, v in held.items():
            score = 0.0
            for t in ("amber", "river"):
                n, f = sum(t in w for w in held.values()), Counter(v)[t]
                score += math.log(1 + (len(held) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(v) / mean))
            want[k] = max(want.get(k, 0.0), score)
    assert dict(got) == pytest.approx({k: s for k, s in want.items() if s > 0})
    assert [s for _, s in got] == sorted((s for _, s in got), reverse=True)
    assert serving.search_ranked(df, ["name"], "?!", ["id"]).count() == 0


def test_page_importance_solves_the_equation(spark):
    rng = np.random.default_rng(1)
    # most pages link to page 0, some link nowhere, and one links to itself
    links = sorted({(int(a), int(b)) for a, b in zip(rng.integers(0, 40, 150), rng.integers(0, 60, 150))}
                   | {(i, 0) for i in range(1, 40)} | {(7, 7)})
    df = spark.createDataFrame([(str(a), str(b)) for a, b in links], "src string, dst string")
    got = {r.url: r for r in graph.page_importance(df).collect()}
    pages = sorted({p for link in links for p in link})
    at, n = {p: i for i, p in enumerate(pages)}, len(pages)
    move = np.zeros((n, n))
    for a, b in links:
        move[at[b], at[a]] = 1 / sum(x == a for x, _ in links)
    move[:, move.sum(axis=0) == 0] = 1 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
    assert len(got) == n and abs(sum(r.importance for r in got.values()) - 1) < 1e-9
    for p in pages:
        assert abs(got[str(p)].importance / want[at[p]] - 1) < 0.01
        assert got[str(p)].links_in == sum(b == p for _, b in links)


def test_word_index_of_files(spark):
    base = work_path(spark, "word-index-test")
    texts = [("a", "One two\n\nTWO three."), ("b", "two"), (None, "one")]
    df = spark.createDataFrame(texts, "source string, text string")
    df.write.partitionBy("source").text(f"{base}/files")
    index = corpus.word_file_index(spark, f"{base}/files", f"{base}/index")
    want = {("one", "a", 1), ("two", "a", 2), ("three.", "a", 1), ("two", "b", 1), ("one", None, 1)}
    assert {tuple(r) for r in index.collect()} == want
    assert {r.value for r in spark.read.text(f"{base}/index").collect()} == {
        "\t".join([w, str(n), *([s] if s else [])]) for w, s, n in want}
