"""Secrets against Python's own regular expressions; all credentials are made up."""

import hashlib
import re

from tidepool.llm.secrets import find_secrets

BASE = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]
RANDOM = "zX9qLw72KvRt04PpYb63"


def expected(text):
    spans = [(m.start(), k, name, m.end()) for k, (name, p, g, least) in enumerate(BASE)
             for m in p.finditer(text or "") if len(m[g]) >= least]
    counts = [sum(s[1] == k for s in spans) for k in range(3)]
    said = ",".join(f"{n}:{a}:{b}" for a, _, n, b in sorted(spans))
    return (*counts, hashlib.sha256(said.encode()).hexdigest(), said)


def test_spans_equal_plain_patterns(spark):
    hexes = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(40)]
    texts = [f"ordinary words around it token = \"{h}\" and more words" for h in hexes]
    texts += ["secret:token:abcdefgh", "PASSWORD= 'hunter22' apikey:12345 Api_Key=123456", "AKIA" + "A1" * 8 + " AKIAX",
              "é😀 " + hexes[0] + hexes[1] + "g" + hexes[2], "", None, "none here", hexes[3], hexes[3],
              f"tail {RANDOM} of random", "some ordinary_identifier_name_2 here", "a" * 50 + "\n" + "f0" * 20]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, texts[1]), (0, "other text")]
    got = find_secrets(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, kind int")).collect()
    want = [(i, *expected(t)) for i, t in rows]
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    base = lambda r: ",".join(s for s in r.spans.split(",") if not s.startswith("random"))
    assert sorted(((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256, base(r)) for r in got), key=key) == sorted(want, key=key)
    extra = {r.doc_id: r.spans for r in got if "random" in r.spans}
    assert extra == {texts.index(f"tail {RANDOM} of random"): f"random:5:{5 + len(RANDOM)}"}
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
