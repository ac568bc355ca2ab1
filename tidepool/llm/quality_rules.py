"""Quality filtering by weak supervision: rules vote, and their accuracy is estimated.

Each rule looks at one statistic of a text and votes good or bad, or abstains.  No rule
is trusted outright: expectation-maximisation finds how often each is right from the way
they agree over the whole corpus, and a text is kept by its posterior probability.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.scratch import saved
from tidepool.llm.text_stats import document_stats
from tidepool.session import read_table

#: Rules: the share to look at, as SQL over the statistics, the value up to which it speaks for a text, and the one
#: from which it speaks against it.
RULES = {
    "symbols": ("try_divide(n_symbols, word_chars)", 0.01, 0.05),
    "bars": ("try_divide(n_bars, n_words)", 0.01, 0.1),
    "exclamations": ("try_divide(n_exclamations, n_words)", 0.02, 0.2),
    "capitals": ("try_divide(n_upper, n_upper + n_lower)", 0.15, 0.4),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.1, 0.3),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.05, 0.6),
    "few_words_in_use": ("1 - try_divide(n_window_distinct, n_window_words)", 0.6, 0.8),
    "no_sentences": ("n_words / (n_stops + 1)", 40.0, 150.0),
}
KEEP_FROM = 0.8
SMOOTHING = 0.1
MAX_ROUNDS = 200
#: Rules are strict enough to be right in this share of their votes against a text at
#: least.  Without it, a defect that only one rule sees would be taken for that rule's error.
LEAST_PRECISION = 0.97


def vote(share: str, good: float, bad: float) -> Column:
    """2 for a text, 0 against it, 1 to abstain, as where the share is undefined."""
    value = F.expr(share)
    return F.when(value <= good, 2).when(value >= bad, 0).otherwise(1)


def rule_reliability(votes: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit by expectation-maximisation: the share of good texts, and each rule's votes.

    ``votes`` has a row per pattern of votes, seen ``counts`` times.  The second result
    is indexed by class (0 bad, 1 good), rule and vote.
    """
    weight = counts.astype(float)
    # a defect usually shows in one or two rules only, so one vote against starts as bad
    posterior = np.where((votes == 0).any(axis=1), 0.1, 0.95)
    table, share = np.full((2, votes.shape[1], 3), 1 / 3), 0.5
    for _ in range(MAX_ROUNDS):
        before = posterior
        for c, p in enumerate((1 - posterior, posterior)):
            for v in range(3):
                table[c, :, v] = ((votes == v) * (p * weight)[:, None]).sum(axis=0) + SMOOTHING
        against = table[:, :, 0].sum(axis=0)
        table[0, :, 0] = np.maximum(table[0, :, 0], LEAST_PRECISION * against)
        table[1, :, 0] = against - table[0, :, 0]
        table /= table.sum(axis=2, keepdims=True)
        share = ((posterior * weight).sum() + SMOOTHING) / (weight.sum() + 2 * SMOOTHING)
        posterior = pattern_posterior(votes, share, table)
        if np.abs(posterior - before).max(initial=0) < 1e-6:
            break
    return share, table


def pattern_posterior(votes: np.ndarray, share: float, table: np.ndarray) -> np.ndarray:
    """Probability that a text with these votes is good."""
    rule = np.arange(votes.shape[1])
    odds = np.log(share / (1 - share)) + (np.log(table[1, rule, votes]) - np.log(table[0, rule, votes])).sum(axis=1)
    return 1 / (1 + np.exp(-odds))


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) -> statistics, base_failed, p_good and kept, a row per row.

    Texts under 50 words, null and empty ones among them, and texts that mostly repeat
    themselves always fail.  The others are kept if they are good with a probability of KEEP_FROM.
    What comes to the driver is a count per pattern of votes, at most 3 ** len(RULES).
    """
    stats = document_stats(docs).withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    stats = saved(stats.withColumns({f"vote_{k}": vote(*rule) for k, rule in RULES.items()}), "votes")
    names = [f"vote_{k}" for k in RULES]
    seen = stats.groupBy(*names).count().toPandas()
    votes = seen[names].to_numpy(dtype=np.int64).reshape(-1, len(names))
    share, table = rule_reliability(votes, seen["count"].to_numpy())
    odds = F.lit(float(np.log(share / (1 - share))))
    for i, name in enumerate(names):
        logs = [float(x) for x in np.log(table[1, i]) - np.log(table[0, i])]
        odds = odds + F.element_at(F.array(*map(F.lit, logs)), F.col(name) + 1)
    return (stats.withColumn("p_good", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= KEEP_FROM)))


def documents_quality_rules(spark, folder: str) -> DataFrame:
    """Verdicts on the whole ``documents`` table."""
    return judge_quality(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")
