"""Text jobs over the ``documents`` corpus and the listener handles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import text as ops
from tidepool.session import checkpoint_root, read_table

log = logging.getLogger(__name__)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return ops.word_count(read_table(spark, folder, "documents"))


def word_file_index(spark: SparkSession, files: str, out: str) -> DataFrame:
    """Index the text files under ``files``, stored in folders source=<name>, by word.

    The index is written to ``out`` as lines of word, count and source with tabs between,
    the source left off where it is unknown, and returned as a table.
    """
    lines = spark.read.schema("value string, source string").text(files)
    checkpoint_root(spark)
    index = ops.word_folder_index(lines).checkpoint()
    index.select(F.concat_ws("\t", "word", F.col("count").cast("string"), "source")).write.mode("overwrite").text(out)
    return index


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.token_counts(read_table(spark, folder, "documents"))


def char_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return ops.char_frequency(read_table(spark, folder, "documents"))


def balanced_parentheses_check(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return docs.select("doc_id", ops.balanced_parentheses(F.col("text")).alias("balanced"))


def row_rule_validation(spark: SparkSession, folder: str, report: bool = True) -> DataFrame:
    """Tag each listener handle with the first password rule it fails and report the
    failure count per rule."""
    users = read_table(spark, folder, "listeners")
    name = F.col("user_name")
    tagged = users.select("user_id", ops.first_failed_rule(name, ops.password_rules(name)).alias("failed_rule"))
    if report:
        for r in ops.rule_failure_counts(tagged).collect():
            log.info("rule %s failed %d times", r.failed_rule, r.failures)
    return tagged


# DuckDB statements over views named after the input tables.
TOKEN_COUNTS_SQL = r"""
SELECT doc_id, CAST(len(regexp_extract_all(text, '[\p{L}\p{N}_]+')) AS BIGINT) AS n_tokens FROM documents
"""
