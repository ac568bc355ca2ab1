"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes each result
to the shared scratch folder and gives the next stage the written table.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.decontamination import find_leaks
from tidepool.llm.mixing import LANGUAGE_TARGETS, mixing_rates, supported_weights
from tidepool.llm.near_copies import near_copy_groups
from tidepool.llm.personal_data import mask_personal_data
from tidepool.llm.quality_rules import judge_quality
from tidepool.llm.scratch import saved
from tidepool.session import read_table


def _one_per_id(docs: DataFrame) -> DataFrame:
    """Rows of a repeated doc_id count as one document; rows without an id go."""
    return docs.where("doc_id is not null").dropDuplicates(["doc_id"])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject, and rows without a doc_id."""
    kept = judge_quality(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    firsts = near_copy_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    return _one_per_id(docs.join(firsts, "doc_id", "left_semi")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a test item, exact or edited."""
    leaked = saved(find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its rate says, so that languages meet their targets.

    The part of a rate after the decimal point is the chance of one more copy, drawn from
    a hash of the doc_id.  Adds the columns rate and copy (from 1), in place of any of these names.
    """
    docs = docs.drop("rate", "copy")
    rates = mixing_rates(docs, supported_weights(docs, LANGUAGE_TARGETS)).select("doc_id", "rate")
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(F.col("rate") + drawn).cast("int")
    return (docs.join(rates, "doc_id").where(copies > 0)
            .select(*docs.columns, "rate", F.explode(F.sequence(F.lit(1), copies)).alias("copy")))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_people),
    ("language mix", mix_languages),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the whole ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
