"""Near-copy groups against all-pairs comparison."""

import re

import numpy as np
import pytest
from tidepool.llm.count_tree import CountTree, count_vector, may_link
from tidepool.llm.near_copies import near_copy_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows if i is not None}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows, at = [], 0
    passage = " ".join(f"shared{i}" for i in range(60))
    for group in range(30):
        base = [f"w{rng.integers(3000)}" for _ in range(int(rng.integers(1, 700)))]
        for _ in range(int(rng.integers(1, 12))):
            words = list(base)
            for _ in range(int(rng.integers(0, 1 + len(base) // 25))):
                words[rng.integers(len(words))] = f"e{rng.integers(10**6)}"
            text = " ".join(words)
            rows.append((at, (passage + "\n" + text) if group % 3 == 0 else text.upper() if at % 2 else text))
            at += 1
    rows += [(at + 1, ""), (at + 2, None), (at + 3, " \n"), (at + 4, "One two"), (at + 5, "one  TWO"), (None, "one two")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, component string, set_key int")
    got = near_copy_groups(df.repartition(5)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == brute_force(rows)


def test_small_stars_keep_all_their_copies(spark):
    # copies that each append other words link with the short text alone
    rows = []
    for star in range(60):
        text = " ".join(f"s{star}w{i}" for i in range(104))
        rows += [(len(rows) + copy, text + "".join(f" s{star}c{copy}w{i}" for i in range(25 if copy else 0)))
                 for copy in range(3 + star % 3)]
    got = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)


def test_empty_table(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("n", [1, 40, 700])
def test_tree_finds_every_pair_that_may_link(n):
    rng = np.random.default_rng(n)
    sets = [rng.integers(0, 2**63, int(rng.integers(1, 300)), dtype=np.uint64) for _ in range(n)]
    sets += [s[: max(1, len(s) * 9 // 10)] for s in sets]
    counts, sizes = np.array([count_vector(s) for s in sets]), np.array([len(s) for s in sets])
    q, p = CountTree(counts, sizes).candidates(counts, sizes)
    bound = np.minimum(counts[:, None], counts[None]).sum(axis=2)
    assert set(zip(q.tolist(), p.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(
        may_link(bound, sizes[:, None], sizes[None])))))
