"""Personal data against the plain patterns; all of it is made up."""

import hashlib
import random
import re

from tidepool.llm.personal_data import (
    KINDS,
    PATTERNS,
    SpanModel,
    _valid,
    all_spans,
    find_personal_data,
    known_spans,
    mask_personal_data,
)

CARD = "4539578763621486"


def expected(text):
    spans = [(k, m.start(), m.end()) for k, kind in enumerate(KINDS) for m in PATTERNS[kind].finditer(text or "")
             if _valid(kind, m[0])]
    said = ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in sorted(spans))
    return (*(sum(s[0] == k for s in spans) for k in range(4)), hashlib.sha256(said.encode()).hexdigest())


def rows_of():
    texts = [f"write to a.b{i}@mail{i}.example.com or +1 (0{i % 10}7) 555-77{i % 10}3 from 10.{i}.0.{i} now" for i in range(60)]
    texts += [f"paid with {CARD} on 2024-03-{i % 28 + 1:02d} for 12 {i} 7 things" for i in range(60)]
    return texts + ["", None, "x@y é a@b.c@d.e f@g.h,i@j.k", "999.1.1.1 1.2.3.4.5", "4539 5787-6362 1486 1234567890123456",
                    "call (017) 555-7713 today", "+1234 +12345678-"]


def test_known_formats_equal_plain_patterns(spark):
    texts = rows_of()
    got = find_personal_data(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                                   "doc_id long, text string, spans string")).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in got} == {
        i: expected(t) for i, t in enumerate(texts)}
    extra = [r for r in got if r.spans.count(":") // 2 > r.n_email + r.n_ip + r.n_card + r.n_phone]
    assert all("2024" not in (texts[r.doc_id] or "") for r in extra)
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_masking_leaves_nothing_known(spark):
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(rows_of())], "text string, doc_id long")
    got = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert got[0] == "write to <email> or <phone> from <ip> now"
    assert got[60] == "paid with <card> on 2024-03-01 for 12 0 7 things"
    assert all(expected(t)[:4] == (0, 0, 0, 0) for t in got.values()) and got[121] is None


def test_variants_beside_known_spans_are_read():
    model = SpanModel()
    model.fit([(f" 0{i}0 765432{i} ", [(KINDS.index("phone"), 1, 12)]) for i in range(10)])
    text = "+49 30 1234567 / 030 7654321 / +49 30 7654321 / 040 1234567"
    found = all_spans(text, known_spans(text), model)
    assert sorted(text[s:e] for _, s, e in found) == sorted(text.split(" / "))


def test_spans_of_random_strings_equal_plain_patterns():
    plain = PATTERNS | {"ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")}
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choices("ab1.@-+ é", k=24))
        want = [(k, *m.span()) for k, kind in enumerate(KINDS) for m in plain[kind].finditer(text) if _valid(kind, m[0])]
        assert known_spans(text) == want


def test_long_runs_take_linear_time():
    assert known_spans("a" * 2_000_000 + " " + "7" * 2_000_000 + "é@") == []


def test_thousands_of_leading_zeros():
    text = "0" * 5000 + ".1.1.1 and " + "9" * 5000 + ".1.1.1"
    assert [(kind, start, end) for kind, start, end in known_spans(text) if kind == KINDS.index("ip")] == [(KINDS.index("ip"), 0, 5006)]
