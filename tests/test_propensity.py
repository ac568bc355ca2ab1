import pytest
from pyspark.sql import functions as F

from tidepool.operators.propensity import cross_scored, ranking_quality
from tidepool.plans import bank
from tidepool.session import read_table


def test_calls_are_ranked_better_than_by_chance(spark, sf001):
    contacts = read_table(spark, sf001, "bank_contacts")
    got = bank.deposit_propensity(spark, sf001).toPandas()
    assert len(got) == contacts.count() and got.probability.between(0, 1).all()
    share = contacts.where("deposit = 'yes'").count() / len(got)
    assert abs(got.probability.mean() - share) < 0.02
    scored = spark.createDataFrame(got).join(
        contacts.select("contact_id", F.coalesce(F.col("deposit") == "yes", F.lit(False)).cast("double").alias("label")), "contact_id")
    area, loss = ranking_quality(scored)
    by_share = scored.withColumn("probability", F.lit(share))
    assert area >= 0.54 and loss < ranking_quality(by_share)[1]


def test_own_outcome_does_not_change_a_score(spark):
    rows = [(i, "a" if i % 3 else None, None if i % 7 == 0 else i % 5, i % 2 == 0 or i % 3 == 0) for i in range(200)]
    schema = "id long, kind string, size int, bought boolean"
    score = lambda data: {r.id: r.probability for r in cross_scored(
        spark.createDataFrame(data, schema), "id", F.col("bought"), ["kind"], ["size"]).collect()}
    changed = [(*r[:3], not r[3]) if r[0] == 42 else r for r in rows]
    assert score(rows)[42] == pytest.approx(score(changed)[42], abs=1e-9)
