"""Token files hold exactly the ids that the tokenizer gives."""

import os
import tempfile

import numpy as np
import pytest
from tidepool.llm.prefix_codes import STEP, PrefixCode, code_lengths
from tidepool.llm.token_files import read_token_files, read_token_span, write_token_files
from tokenizers import Tokenizer

# Made up for the test: odd characters, a special token in the text, a very long text and word.
TEXTS = ["One two, TWO. one's o.n.e", None, "", " \n\t ", "café café 一二 İstanbul a\u0001b \x01 x",
         "end<|endoftext|>of <|startoftext|>", "word. " * 50_000, "x" * 5000, "One two, TWO. one's o.n.e", "1,234.5; (a)b:c?!"]


def expected(tokenizer, rows):
    ids = [np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], np.uint32) for _, text in rows]
    starts = np.cumsum([0, *map(len, ids)])
    return [(doc, int(start), len(i), i.tobytes()) for (doc, _), start, i in zip(rows, starts, ids)], np.concatenate(ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_come_back(spark, name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [(10 * i - 30, text) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame([(*r, "x", 5) for r in reversed(rows)], "doc_id long, text string, ids string, part int")
    path = f"{tempfile.mkdtemp()}/files"
    write_token_files(docs.repartition(3), path, file)
    want, every = expected(Tokenizer.from_file(file), rows)
    assert sorted(map(tuple, read_token_files(spark, path).collect())) == want
    for start, end in [(0, 5), (STEP - 1, 3 * STEP + 1), (len(every) - 70, len(every) + 9), (7, 7)]:
        spans = sorted((r.start, bytes(r.ids)) for r in read_token_span(spark, path, start, end).collect())
        assert b"".join(s for _, s in spans) == every[start:end].tobytes()


def test_no_documents(spark):
    path = f"{tempfile.mkdtemp()}/files"
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert read_token_files(spark, path).count() == 0


def test_repeated_and_missing_ids(spark):
    path = f"{tempfile.mkdtemp()}/files"
    write_token_files(spark.createDataFrame([(1, "b a"), (None, "c"), (1, "b a")], "doc_id long, text string"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert sorted((r.start, r.doc_id, r.n_tokens) for r in read_token_files(spark, path).collect()) == [(0, None, 2), (2, 1, 3), (5, 1, 3)]


def shortest(counts, most):
    """Least total of bits, by trying all lengths that leave room for a prefix code."""
    best = [(1.0, 0)]
    for c in sorted(counts, reverse=True):
        best = [(room - 2.0 ** -n, cost + n * c) for room, cost in best for n in range(1, most + 1) if room >= 2.0 ** -n]
    return min(cost for _, cost in best)


def test_code_is_the_shortest_within_the_limit():
    rng = np.random.default_rng(3)
    for most in (3, 4):
        for _ in range(20):
            counts = rng.integers(1, 200, int(rng.integers(2, 7)))
            lengths = code_lengths(counts, most)
            assert lengths.max() <= most and (lengths * counts).sum() == shortest(counts.tolist(), most)


@pytest.mark.parametrize("n", [0, 1, STEP, STEP + 1, 5000])
def test_decoding_starts_anywhere(n):
    rng = np.random.default_rng(n)
    values = (rng.zipf(1.3, n) % 70_000).astype(np.uint32)
    found, counts = np.unique(values, return_counts=True)
    code = PrefixCode(found, code_lengths(counts))
    bits, positions = code.encode(values)
    assert code.decode(bits, positions, n).tolist() == values.tolist()
    if n > STEP:
        assert code.decode(bits, positions[1:], n - STEP).tolist() == values[STEP:].tolist()
