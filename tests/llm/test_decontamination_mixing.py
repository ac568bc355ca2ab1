"""Benchmark leaks and mixing rates on made-up rows."""

import numpy as np
import pytest
from tidepool.llm.decontamination import align, find_leaks
from tidepool.llm.mixing import mixing_rates


def smith_waterman(a, b):
    table, best = np.zeros((len(a) + 1, len(b) + 1), int), 0
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (2 if x == y else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
            best = max(best, table[i, j])
    return best / (2 * len(a))


def test_alignment_equals_the_textbook_table():
    rng = np.random.default_rng(2)
    pairs = [(rng.integers(2, 8, int(rng.integers(1, 30))).astype(np.uint64),
              rng.integers(2, 8, int(rng.integers(1, 50))).astype(np.uint64)) for _ in range(80)]
    assert np.allclose(align(*map(list, zip(*pairs))), [smith_waterman(*p) for p in pairs])


def test_copies_and_edits_are_found_and_others_left(spark):
    rng = np.random.default_rng(4)
    items = [" ".join(f"w{chr(97 + x // 26)}{chr(97 + x % 26)}".replace("w", "w") for x in rng.integers(0, 600, 30)) for _ in range(12)]
    noise = lambda: " ".join(f"n{chr(97 + x // 26)}{chr(97 + x % 26)}" for x in rng.integers(0, 600, 80))
    docs, want = [], set()
    for i in range(60):
        words = items[i % 12].split()
        if i % 3 == 1:
            for at in range(4, 30, 7):
                words[at] = "edited"
        docs.append((i, f"{noise()} {' '.join(words)} {noise()}"))
        want.add((i, i % 12))
    # one item leaked into very many documents
    docs += [(100 + i, f"{noise()}\n{items[0].upper()}, {noise()}") for i in range(200)]
    want |= {(100 + i, 0) for i in range(200)}
    docs += [(1000 + i, noise()) for i in range(50)] + [(2000, None), (2001, ""), (None, items[1]), (0, docs[0][1])]
    bench = [(i, t) for i, t in enumerate(items)] + [(50, None), (51, "two words"), (52, "")]
    got = find_leaks(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int"),
                     spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    assert find_leaks(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string")).count() == 0
    assert find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                      spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_equal_edits_in_hundreds_of_documents_are_found(spark):
    # made-up passages: one edited form in 300 documents, beside one exact copy or none
    items = [" ".join(f"{name}{chr(97 + x // 26)}{chr(97 + x % 26)}" for x in range(32)) for name in "uv"]
    docs = []
    for item, text in enumerate(items):
        words = text.split()
        words[3::4] = ["edited"] * 8
        docs += [(1000 * item + i, f"before {' '.join(words)} after", item) for i in range(300)]
    docs.append((5000, f"before {items[1]} after", 1))
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string, item int"),
                     spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, item) for i, _, item in docs]


def test_rates_meet_the_targets(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(600):
        lang = "en" if i % 6 else "de"
        rows.append((i, " ".join(f"{lang}{chr(97 + x)}" for x in rng.integers(0, 26, int(rng.integers(1, 200)))), lang))
    rows += [(None, "enx", None), (9000, None, "en"), (9001, "", "fr")]
    got = mixing_rates(spark.createDataFrame(rows, "doc_id long, text string, lang string"), {"de": 3.0, "en": 1.0}).collect()
    assert len(got) == len(rows) and all(r.rate >= 0 for r in got)
    total = sum(r.n_tokens for r in got)
    assert abs(sum(r.rate * r.n_tokens * r.p_de for r in got) - 0.75 * total) < 0.01 * total
    assert mixing_rates(spark.createDataFrame([], "doc_id long, text string, lang string"), {"de": 1.0}).count() == 0


def test_a_domain_without_documents_is_refused(spark):
    docs = spark.createDataFrame([(1, "the cat", "en"), (2, "le chat", "fr")], "doc_id long, text string, lang string")
    with pytest.raises(ValueError):
        mixing_rates(docs, {"en": 1.0, "it": 1.0})
