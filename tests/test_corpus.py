import os
from collections import Counter

import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from tidepool.operators import text as ops
from tidepool.plans import corpus as plan
from tests.oracle import assert_matches


def _docs(folder):
    return pd.read_parquet(os.path.join(folder, "documents.parquet"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_word_count_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    want = Counter()
    for t in _docs(folder).text.dropna():
        want.update(regex.findall(r"[^\p{White_Space}]+", t.lower()))
    got = {r.word: r["count"] for r in plan.word_count(spark, folder).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_char_frequency_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    want = Counter()
    for t in _docs(folder).text.dropna():
        want.update(t)
    got = {r.ch: r["count"] for r in plan.char_frequency(spark, folder).collect()}
    assert got == dict(want)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    assert {r.ch: r["count"] for r in ops.char_frequency_exploded(docs).collect()} == dict(want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_token_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(plan.token_counts(spark, folder), folder, plan.TOKEN_COUNTS_SQL)
    docs = _docs(folder)
    got = {r.doc_id: r.n_tokens for r in plan.token_counts(spark, folder).collect()}
    for d, t in zip(docs.doc_id, docs.text):
        assert got[d] == (None if t is None else len(regex.findall(r"[\p{L}\p{N}_]+", t)))


def _balanced(s):
    depth = 0
    for ch in s:
        depth += 1 if ch == "(" else -1 if ch == ")" else 0
        if depth < 0:
            return False
    return depth == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_balanced_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    docs = _docs(folder)
    got = {r.doc_id: r.balanced for r in plan.balanced_parentheses_check(spark, folder).collect()}
    for d, t in zip(docs.doc_id, docs.text):
        assert got[d] == (None if t is None else _balanced(t))


def test_small_cases(spark):
    df = spark.createDataFrame([(1, "Hello World Hello Hadoop"), (2, None),
                                (3, "How much wood would a woodchuck chuck if a woodchuck could chuck wood?")],
                               "doc_id long, text string")
    assert {r.word: r["count"] for r in ops.word_count(df.where("doc_id = 1")).collect()} == \
        {"hello": 2, "world": 1, "hadoop": 1}
    assert {r.doc_id: r.n_tokens for r in ops.token_counts(df).collect()} == {1: 4, 2: None, 3: 13}
    p = spark.createDataFrame([("(())",), ("(a + b)",), ("(()",), (")(",), ("",)], "t string")
    assert [r[0] for r in p.select(ops.balanced_parentheses(p.t)).collect()] == [True, True, False, False, True]


def test_merge_counts_skips_malformed(spark):
    # Made-up count lines for the test, several deliberately malformed.
    lines = spark.createDataFrame([("a\t2",), ("a\tx",), ("b",), ("  a\t3 ",), ("c\t-1",), ("d\t+4",),
                                   ("e\t1\t2",)], "line string")
    got = {r.word: r["count"] for r in ops.merge_counts(lines).collect()}
    assert got == {"a": 5, "c": -1, "d": 4}


def test_password_rules(spark):
    # Made-up passwords for the test; none is a real credential.
    df = spark.createDataFrame([("abc123",), ("abcdefgh",), ("Abcd1234",), ("Abcd@1234",), ("ÉCOLE#é12",)], "s string")
    tagged = df.select(ops.first_failed_rule(df.s, ops.password_rules(df.s)).alias("r"))
    assert [r.r for r in tagged.collect()] == ["too_short", "no_upper", "no_special", None, None]


def test_rule_counts_match_tags(spark, sf001):
    tagged = plan.row_rule_validation(spark, sf001, report=False)
    counts = {r.failed_rule: r.failures for r in ops.rule_failure_counts(tagged).collect()}
    users = pd.read_parquet(os.path.join(sf001, "listeners.parquet"))
    assert sum(counts.values()) == tagged.where("failed_rule IS NOT NULL").count()
    assert tagged.count() == len(users)


def test_binary_acceptor(spark):
    df = spark.createDataFrame([("00",), ("0110",), ("0",), ("01",), ("0120",), ("",), (None,)], "s string")
    rules = ops.binary_acceptor_rules(F.col("s"))
    tagged = df.select("s", ops.first_failed_rule(F.col("s"), rules).alias("failed_rule"))
    assert {r.s for r in tagged.collect() if r.failed_rule is None and r.s is not None} == {"00", "0110"}
    assert [tuple(r) for r in ops.rule_failure_counts(tagged.where("s is not null")).collect()] == [("not_accepted", 4)]
