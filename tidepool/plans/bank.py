"""Profiling of the marketing-call table ``bank_contacts``.

``deposit`` (yes/no) is the outcome; ``balance`` is the client's balance and
``campaign`` the number of calls made in this campaign.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import AGE_BANDS, code_map, equals_flag, right_closed_bins
from tidepool.operators import profiling as ops
from tidepool.operators.propensity import cross_scored, ranking_quality
from tidepool.session import read_table

log = logging.getLogger(__name__)

CATEGORICAL = ["job", "marital", "education", "default", "housing", "loan", "contact", "month",
               "poutcome", "deposit"]
NUMERIC = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]
CHARTED = ["age", "balance", "duration", "campaign", "pdays", "previous"]
MARITAL = ["divorced", "married", "single"]


def _bank(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bank_contacts")


def _deposit_flag() -> F.Column:
    return equals_flag("deposit", "yes")


def _banded(df: DataFrame) -> DataFrame:
    return df.withColumn("age_band", right_closed_bins("age", AGE_BANDS))


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    return ops.table_overview(_bank(spark, folder))


def sample_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sample_rows(_bank(spark, folder), 0.1, 42, 10)


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return ops.category_distribution(_bank(spark, folder), CATEGORICAL)


def deposit_by_job(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cross_counts(_bank(spark, folder), "job", "deposit")


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return ops.describe(_bank(spark, folder), NUMERIC)


def contact_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """First look at the calls: exact statistics of every number, overall and per group."""
    bank = _bank(spark, folder).withColumn("deposit_flag", _deposit_flag())
    return ops.grouped_summary(bank, ["marital", "education", "age"], NUMERIC + ["deposit_flag"])


def deposit_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each client subscribes, from what is known before the call."""
    known = [c for c in CATEGORICAL if c != "deposit"]
    numbers = [c for c in NUMERIC if c != "duration"]
    scored = cross_scored(_bank(spark, folder), "contact_id", F.col("deposit") == "yes", known, numbers)
    log.info("deposit propensity: area under the ROC curve %.3f, log loss %.4f", *ranking_quality(scored))
    return scored.select("contact_id", "probability")


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.numeric_profile(_bank(spark, folder), NUMERIC)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.null_profile(_bank(spark, folder))


def age_by_deposit(spark: SparkSession, folder: str) -> DataFrame:
    return ops.group_mean_std(_bank(spark, folder), "deposit", "age")


def numeric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return ops.histogram(_bank(spark, folder), CHARTED, 30)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of age, balance and duration, and of age per outcome."""
    bank = _bank(spark, folder)
    null = F.lit(None).cast("string")
    rows = [F.struct(F.lit(c).alias("column_name"), null.alias("grp"), F.col(c).cast("double").alias("x"))
            for c in ["age", "balance", "duration"]]
    rows.append(F.struct(F.lit("age").alias("column_name"),
                         F.when(F.col("deposit").isin("yes", "no"), F.col("deposit")).alias("grp"),
                         F.when(F.col("deposit").isin("yes", "no"), F.col("age").cast("double")).alias("x")))
    long = bank.select(F.inline(F.array(*rows)))
    stats = ops.box_stats(long, ["column_name", "grp"], "x")
    return stats.select("column_name", "grp", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers")


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ops.correlation_matrix(_bank(spark, folder), CHARTED)


def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return ops.target_correlation(_bank(spark, folder), CHARTED, _deposit_flag(), "deposit_flag")


def deposit_rate(spark: SparkSession, folder: str) -> DataFrame:
    r = ops.positive_rate(_bank(spark, folder), F.col("deposit") == F.lit("yes"))
    return r.select(F.col("rate").alias("deposit_rate"), "n_rows")


def balance_by_education(spark: SparkSession, folder: str) -> DataFrame:
    return ops.ranked_group_mean(_bank(spark, folder), "education", "balance", "mean_balance")


def high_balance_outliers(spark: SparkSession, folder: str) -> DataFrame:
    bank = _bank(spark, folder)
    mean, std = ops.mean_std_band(bank, "balance")
    return bank.where(F.col("balance") > mean + std).select("contact_id", "balance")


def duration_below_mean_band(spark: SparkSession, folder: str) -> DataFrame:
    bank = _bank(spark, folder)
    mean, std = ops.mean_std_band(bank, "duration")
    d = F.col("duration")
    return bank.where((d > mean - std) & (d < mean)).select("contact_id", "duration")


def balance_sign_totals(spark: SparkSession, folder: str) -> DataFrame:
    b = F.col("balance")
    return ops.conditional_sums(_bank(spark, folder), "balance",
                                {"positive_total": b > 0, "negative_total": b < 0})


def encode_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _bank(spark, folder).select("contact_id", _deposit_flag().alias("deposit_flag"),
                                       code_map("loan", {"no": 0, "yes": 1}).alias("loan_code"))


def age_bands(spark: SparkSession, folder: str) -> DataFrame:
    return _banded(_bank(spark, folder)).select("contact_id", "age", "age_band")


def balance_pivot_by_band(spark: SparkSession, folder: str) -> DataFrame:
    banded = _banded(_bank(spark, folder)).where(F.col("age_band").isNotNull() & F.col("marital").isNotNull())
    return ops.pivot_mean(banded, "age_band", "marital", MARITAL, "balance")


def band_cell_stats(spark: SparkSession, folder: str) -> DataFrame:
    banded = _banded(_bank(spark, folder)).where(F.col("age_band").isNotNull() & F.col("marital").isNotNull())
    return ops.cell_stats(banded, ["age_band", "marital"], "balance")


def conversion_per_call_effort(spark: SparkSession, folder: str) -> DataFrame:
    return ops.value_for_money(_bank(spark, folder), "job", _deposit_flag(), "campaign")


def young_single_contacts(spark: SparkSession, folder: str) -> DataFrame:
    bank = _bank(spark, folder)
    return (bank.where((F.col("marital") == F.lit("single")) & F.col("age").between(18, 25))
            .select("contact_id", "job", "age"))


def bank_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole profiling run as one report: one row per result row of each section.

    Sections: overview, sample, distributions, cross counts, statistics, nulls,
    histogram and box-plot numbers, correlations, group views and key insights.
    Each row carries its section name and the result row as a JSON object.
    """
    sections = {
        "overview": table_overview, "sample": sample_contacts,
        "distribution": category_distribution, "deposit_by_job": deposit_by_job,
        "describe": describe_numeric, "profile": numeric_profile, "nulls": null_profile,
        "age_by_deposit": age_by_deposit, "histogram": numeric_histograms, "box": box_stats,
        "correlation": correlation_matrix, "target_correlation": target_correlation,
        "deposit_rate": deposit_rate, "balance_by_education": balance_by_education,
        "balance_pivot": balance_pivot_by_band, "band_cells": band_cell_stats,
        "conversion": conversion_per_call_effort,
    }
    parts = []
    for name, job in sections.items():
        df = job(spark, folder)
        parts.append(df.select(F.lit(name).alias("section"),
                               F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("record")))
    parts.append(_insights(spark, folder))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _insights(spark: SparkSession, folder: str) -> DataFrame:
    """Headline findings derived from the sections: success rate, the strongest
    correlate of success, the richest education level and the best-converting job."""
    rate = deposit_rate(spark, folder).select(
        F.to_json(F.struct(F.lit("deposit_rate").alias("insight"), F.col("deposit_rate").alias("value"))).alias("r"))
    corr = (target_correlation(spark, folder).where(F.col("column_name") != "deposit_flag")
            .orderBy("rank").limit(1)
            .select(F.to_json(F.struct(F.lit("strongest_correlate").alias("insight"),
                                       F.col("column_name").alias("value"), "corr")).alias("r")))
    edu = (balance_by_education(spark, folder).where(F.col("rank") == 1)
           .select(F.to_json(F.struct(F.lit("richest_education").alias("insight"),
                                      F.col("education").alias("value"), "mean_balance")).alias("r")))
    job = (conversion_per_call_effort(spark, folder).where(F.col("value").isNotNull())
           .orderBy(F.col("value").desc(), "job").limit(1)
           .select(F.to_json(F.struct(F.lit("best_converting_job").alias("insight"),
                                      F.col("job").alias("value"), F.col("value").alias("score"))).alias("r")))
    out = rate.unionByName(corr).unionByName(edu).unionByName(job)
    return out.select(F.lit("insights").alias("section"), F.col("r").alias("record"))


# DuckDB statements over views named after the input tables.
def _union(parts):
    return "\nUNION ALL\n".join(f"SELECT * FROM ({p})" for p in parts)


TABLE_OVERVIEW_SQL = """
SELECT CAST(ordinal_position AS INT) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                      ELSE lower(data_type) END AS spark_type,
       (SELECT count(*) FROM bank_contacts) AS n_rows, 18 AS n_cols
FROM information_schema.columns WHERE table_name = 'bank_contacts'
"""

CATEGORY_DISTRIBUTION_SQL = _union([
    f"""SELECT '{c}' AS column_name, CAST("{c}" AS VARCHAR) AS value, count(*) AS count,
        round(count(*) * 100.0 / (SELECT count(*) FROM bank_contacts), 2) AS percentage
        FROM bank_contacts GROUP BY 2""" for c in CATEGORICAL])

DEPOSIT_BY_JOB_SQL = "SELECT job, deposit, count(*) AS count FROM bank_contacts GROUP BY 1, 2"

DESCRIBE_NUMERIC_SQL = _union([
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
        CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM bank_contacts"""
    for c in NUMERIC])

BANK_COLUMNS = ["contact_id", "age", "job", "marital", "education", "default", "balance", "housing",
                "loan", "contact", "day", "month", "duration", "campaign", "pdays", "previous",
                "poutcome", "deposit"]

NULL_PROFILE_SQL = _union([
    f"""SELECT '{c}' AS column_name, count(*) - count("{c}") AS null_count,
        round_even((count(*) - count("{c}")) * 100.0 / count(*), 2) AS null_pct FROM bank_contacts"""
    for c in BANK_COLUMNS])

AGE_BY_DEPOSIT_SQL = """
SELECT deposit, round_even(avg(age), 2) AS mean, round_even(stddev_samp(age), 2) AS std
FROM bank_contacts WHERE deposit IS NOT NULL GROUP BY 1
"""

BOX_STATS_SQL = _union([
    f"""WITH v AS (SELECT CAST({c} AS DOUBLE) AS x FROM bank_contacts WHERE {cond} AND {c} IS NOT NULL),
        q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
                     quantile_cont(x, 0.75) AS q3 FROM v)
        SELECT '{c}' AS column_name, {grp} AS grp, n, q1, median, q3,
               (SELECT min(x) FROM v WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
               (SELECT max(x) FROM v WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
               (SELECT count(*) FROM v WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
        FROM q"""
    for c, cond, grp in [("age", "true", "NULL"), ("balance", "true", "NULL"), ("duration", "true", "NULL"),
                         ("age", "deposit = 'yes'", "'yes'"), ("age", "deposit = 'no'", "'no'")]])

CORRELATION_MATRIX_SQL = _union([
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
        CASE WHEN stddev_pop({a}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) = 0
               OR stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) = 0 THEN NULL
             ELSE corr({a}, {b}) END AS corr FROM bank_contacts"""
    for a in CHARTED for b in CHARTED])

DEPOSIT_RATE_SQL = """
SELECT count(*) FILTER (WHERE deposit = 'yes') * 100.0 / count(*) AS deposit_rate, count(*) AS n_rows
FROM bank_contacts
"""

BALANCE_BY_EDUCATION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg(balance) DESC, education) AS INT) AS rank, education,
       avg(balance) AS mean_balance
FROM bank_contacts WHERE education IS NOT NULL GROUP BY education
"""

HIGH_BALANCE_OUTLIERS_SQL = """
SELECT contact_id, balance FROM bank_contacts
WHERE balance > (SELECT avg(balance) + stddev_samp(balance) FROM bank_contacts)
"""

DURATION_BELOW_MEAN_BAND_SQL = """
SELECT contact_id, duration FROM bank_contacts
WHERE duration > (SELECT avg(duration) - stddev_samp(duration) FROM bank_contacts)
  AND duration < (SELECT avg(duration) FROM bank_contacts)
"""

BALANCE_SIGN_TOTALS_SQL = """
SELECT CAST(coalesce(sum(balance) FILTER (WHERE balance > 0), 0) AS BIGINT) AS positive_total,
       CAST(coalesce(sum(balance) FILTER (WHERE balance < 0), 0) AS BIGINT) AS negative_total
FROM bank_contacts
"""

ENCODE_FLAGS_SQL = """
SELECT contact_id, CASE WHEN deposit = 'yes' THEN 1 ELSE 0 END AS deposit_flag,
       CASE loan WHEN 'no' THEN 0 WHEN 'yes' THEN 1 END AS loan_code
FROM bank_contacts
"""

_BAND = """CASE WHEN age > 0 AND age <= 12 THEN 'child' WHEN age > 12 AND age <= 18 THEN 'teen'
                WHEN age > 18 AND age <= 60 THEN 'adult' WHEN age > 60 THEN 'senior' END"""

AGE_BANDS_SQL = f"SELECT contact_id, age, {_BAND} AS age_band FROM bank_contacts"

BALANCE_PIVOT_BY_BAND_SQL = f"""
WITH b AS (SELECT {_BAND} AS age_band, marital, balance FROM bank_contacts)
SELECT age_band,
       round_even(avg(balance) FILTER (WHERE marital = 'divorced'), 2) AS divorced,
       round_even(avg(balance) FILTER (WHERE marital = 'married'), 2) AS married,
       round_even(avg(balance) FILTER (WHERE marital = 'single'), 2) AS single
FROM b WHERE age_band IS NOT NULL AND marital IS NOT NULL GROUP BY 1
"""

BAND_CELL_STATS_SQL = f"""
WITH b AS (SELECT {_BAND} AS age_band, marital, balance FROM bank_contacts)
SELECT age_band, marital, count(*) AS n, avg(balance) AS mean, stddev_samp(balance) AS std,
       min(balance) AS min, max(balance) AS max
FROM b WHERE age_band IS NOT NULL AND marital IS NOT NULL GROUP BY 1, 2
"""

CONVERSION_PER_CALL_EFFORT_SQL = """
WITH g AS (SELECT job, round_even(avg(CASE WHEN deposit = 'yes' THEN 1 ELSE 0 END), 2) AS rate,
                  round_even(avg(campaign), 2) AS calls, count(*) AS n
           FROM bank_contacts WHERE job IS NOT NULL GROUP BY job)
SELECT job, rate, calls, CASE WHEN calls = 0 THEN NULL ELSE round_even(rate / calls * 100, 4) END AS value, n
FROM g
"""

YOUNG_SINGLE_CONTACTS_SQL = """
SELECT contact_id, job, age FROM bank_contacts WHERE marital = 'single' AND age BETWEEN 18 AND 25
"""
