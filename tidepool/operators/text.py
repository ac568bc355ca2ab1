"""Corpus jobs: word counts, count merging, token counts, character frequency and
row-level text rules.  All run as built-in expressions plus one aggregation, so the
map side pre-aggregates before any shuffle."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import ship_package

# Maximal runs of characters that are not Unicode white space.
WHITESPACE_TOKEN = r"(?U)\S+"
# Maximal runs of Unicode letters, Unicode digits and underscore.
WORD_TOKEN = r"[\p{L}\p{N}_]+"
# One Unicode code point, line breaks included.
CODE_POINT = r"(?s)."


def whitespace_tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WHITESPACE_TOKEN), 0)


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Lower-cased whitespace tokens with punctuation attached, counted.

    """
    return (docs.select(text).select(F.explode(whitespace_tokens(F.col(text))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


_COUNT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def merge_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Reduce 'word<TAB>count' lines: sum counts per word, skipping lines without a
    tab or whose count is not an optional sign and decimal digits."""
    stripped = F.regexp_replace(F.col(line), F.lit(r"(?U)^\s+|\s+$"), F.lit(""))
    parts = F.split(stripped, "\t", 2)
    cnt_text = F.get(parts, 1)
    valid = (F.size(parts) == 2) & cnt_text.rlike(_COUNT_TEXT)
    pairs = (lines.select(F.get(parts, 0).alias("word"), cnt_text.alias("_c"), valid.alias("_ok"))
             .where(F.col("_ok"))
             .select("word", F.trim(F.col("_c")).try_cast("long").alias("_n"))
             .where(F.col("_n").isNotNull()))
    return pairs.groupBy("word").agg(F.sum("_n").alias("count"))


def count_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The map step as lines: per document one 'word<TAB>count' line per distinct
    whitespace token."""
    per_doc = (docs.select(doc_id, text).select(doc_id, F.explode(whitespace_tokens(F.col(text))).alias("w"))
               .groupBy(doc_id, "w").agg(F.count(F.lit(1)).alias("c")))
    return per_doc.select(F.concat_ws("\t", "w", F.col("c").cast("string")).alias("line"))


def token_counts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of word tokens per document; NULL text gives NULL."""
    return docs.select(key, text).select(
        key, F.regexp_count(F.col(text), F.lit(WORD_TOKEN)).cast("long").alias("n_tokens"))


def char_frequency(docs: DataFrame, text: str = "text") -> DataFrame:
    """Case-sensitive count of each code point over the corpus.

    Each task first counts the characters of its own documents (Python's
    ``Counter`` over ``str`` iterates code points in C), so only one row per
    distinct character and task reaches the shuffle instead of one per character.
    """
    def count(batches):
        c = Counter()
        for pdf in batches:
            for t in pdf[text]:
                if t is not None:
                    c.update(t)
        if c:
            yield pd.DataFrame({"ch": pd.Series(list(c.keys()), dtype=object),
                                "count": pd.Series(list(c.values()), dtype="int64")})

    ship_package(docs.sparkSession)
    partial = docs.select(text).mapInPandas(count, "ch string, count long")
    return partial.groupBy("ch").agg(F.sum("count").alias("count"))


def char_frequency_exploded(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same counts with built-in functions only: one row per character."""
    return (docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(CODE_POINT), 0)).alias("ch"))
            .groupBy("ch").agg(F.count(F.lit(1)).alias("count")))


def balanced_parentheses(text: Column) -> Column:
    """True when ')' never outnumbers '(' reading left to right and both end equal.

    Only the brackets are kept, then folded into (depth, ok); NULL text gives NULL.
    """
    brackets = F.regexp_replace(text, r"[^()]", "")
    chars = F.split(brackets, "")
    start = F.struct(F.lit(0).alias("d"), F.lit(True).alias("ok"))

    def step(acc, ch):
        d = F.when(ch == "(", acc["d"] + 1).when(ch == ")", acc["d"] - 1).otherwise(acc["d"])
        return F.struct(d.alias("d"), (acc["ok"] & (d >= 0)).alias("ok"))

    folded = F.aggregate(chars, start, step)
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(folded["ok"] & (folded["d"] == 0))


def first_failed_rule(value: Column, rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule (name, passes) the value fails; NULL when all pass."""
    expr = None
    for name, passes in rules:
        fails = ~F.coalesce(passes, F.lit(False))
        expr = F.when(fails, F.lit(name)) if expr is None else expr.when(fails, F.lit(name))
    return expr


def password_rules(s: Column) -> list[tuple[str, Column]]:
    """The ordered password rules: length, upper, lower, digit, special character."""
    return [("too_short", F.length(s) >= 8),
            ("no_upper", s.rlike(r"\p{Lu}")),
            ("no_lower", s.rlike(r"\p{Ll}")),
            ("no_digit", s.rlike(r"\p{Nd}")),
            ("no_special", s.rlike("[@#%&]"))]


def binary_acceptor_rules(s: Column) -> list[tuple[str, Column]]:
    """Strings of 0 and 1 that start and end with 0 (at least two characters)."""
    return [("not_accepted", s.rlike("^0[01]*0$"))]


def rule_failure_counts(tagged: DataFrame, col: str = "failed_rule") -> DataFrame:
    return tagged.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("failures"))


def word_folder_index(lines: DataFrame, folder: str = "source") -> DataFrame:
    """Occurrences of each word per folder of text files: (word, folder, count)."""
    return (lines.select(F.explode(whitespace_tokens(F.col("value"))).alias("word"), folder)
            .groupBy("word", folder).agg(F.count(F.lit(1)).alias("count")))
