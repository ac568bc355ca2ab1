"""Text statistics, quality verdicts and the models against plain Python and held-out rows."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from tidepool.llm.boosted_trees import fit_boosted_trees
from tidepool.llm.quality_classifier import score_quality
from tidepool.llm.quality_rules import judge_quality
from tidepool.llm.text_stats import text_stats
from tidepool.llm.toxicity import score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# made-up texts with odd spacing, repeated lines and repeated windows
TEXTS = ["", " \n ", "one", "one two", "a b c a b c", "a b c d a b c", "x\nx\nx \n\nx", "é ü\vñ # $$ |", "a a a a a",
         "line one\nline two\nline one", "end\n", "\n\nstart", "😀 <b> &amp; 100%", "a b c\na b c\r\na b c", "z" * 40]


def expected(text):
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeat = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeat))


def test_stats_equal_plain_python():
    rng = np.random.default_rng(3)
    texts = TEXTS + ["".join(rng.choice(list("ab \n"), int(rng.integers(1, 200)))) for _ in range(300)]
    got = text_stats(pa.array(texts, pa.large_string()))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(int(got[c][i]) for c in columns) for i in range(len(texts))] == [expected(t) for t in texts]


def test_vocabulary_is_the_mean_over_windows():
    rng = np.random.default_rng(7)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 300, n)) for n in (0, 1, 999, 1000, 1001, 2600)]
    got = text_stats(pa.array(texts, pa.large_string()))
    for i, words in enumerate(map(str.split, texts)):
        windows = [words[at:at + 1000] for at in range(max(1, len(words) - 999))]
        assert got["n_window_words"][i] == sum(map(len, windows))
        assert got["n_window_distinct"][i] == sum(len(set(w)) for w in windows)


def test_rules_keep_prose_and_drop_junk(spark):
    rng = np.random.default_rng(1)

    def prose(n):
        return ". ".join(" ".join(f"w{rng.integers(5000)}x" for _ in range(12)) for _ in range(n)) + "."

    rows = [(i, prose(10 + i % 7)) for i in range(300)]
    rows.append((500, prose(5000)))  # as long as a book
    rows += [(1000 + i, prose(10).replace(" ", "### ")) for i in range(20)]
    rows += [(2000 + i, "same words again " * 60) for i in range(20)] + [(3000, None), (3001, ""), (None, prose(9))]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    kept = {r.doc_id for r in got if r.kept}
    assert kept == {None, *range(300), 500}
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_trees_learn_a_boundary_that_no_line_gives():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = fit_boosted_trees(x[:3000], y[:3000])
    assert ((model.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert np.allclose(fit_boosted_trees(np.zeros((0, 3)), np.zeros(0)).predict(x[:2]), 0.5)


def held_out_accuracy(rows, labels, column):
    truth = {r.doc_id: r[column] for r in labels.collect() if r[column] is not None}
    tested = [r for r in rows if r.held_out and r.doc_id in truth]
    return np.mean([r.predicted == truth[r.doc_id] for r in tested])


def test_scores_on_held_out_rows(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    for score, column in ((score_quality, "quality"), (score_toxicity, "toxic")):
        rows = score(docs, labels).collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert held_out_accuracy(rows, labels, column) > 0.9


def test_scores_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "x y"), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(9, 1, None)], "doc_id long, quality int, toxic int")
    for score in (score_quality, score_toxicity):
        assert {r.score for r in score(docs, labels).collect()} == {0.5}
        assert score(docs.limit(0), labels).count() == 0
