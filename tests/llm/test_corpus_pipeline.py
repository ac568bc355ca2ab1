"""The corpus pipeline on made-up rows and on a whole table."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_on_real_and_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        docs = stage(spark, docs, odd).cache()
        assert 0 < docs.count() <= (before.count() if k < 4 else 10 * before.count())
        assert docs.columns[:len(columns)] == columns
    assert docs.select("doc_id", "copy").distinct().count() == docs.count()
    shares = {r.lang: r.n for r in docs.groupBy("lang").agg(F.sum("n_chars").alias("n")).collect()}
    assert shares["en"] < 0.55 * sum(shares.values())


def test_stages_take_an_empty_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0


def test_columns_named_like_the_mix(spark, odd):
    docs = (spark.read.parquet(f"{odd}/documents.parquet").limit(60)
            .withColumns({"rate": F.lit("x"), "copy": F.lit(0), "doc": F.lit(1)}))
    mixed = corpus_pipeline.mix_languages(spark, docs, odd)
    assert sorted(mixed.columns) == sorted(docs.columns) and mixed.where("copy >= 1 and rate > 0").count() == mixed.count()
