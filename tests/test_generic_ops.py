import pandas as pd

from tidepool.operators import profiling, relational, semistructured


def test_sql_over_views(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "id long, g string")
    out = relational.sql_over_views(spark, {"t_items": t}, [("t_a", "SELECT * FROM t_items WHERE g = 'a'")],
                                    "WITH c AS (SELECT count(*) AS n FROM t_a) SELECT n FROM c")
    assert out.first().n == 2


def test_keyed_sample_is_stable(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = {r.k for r in relational.sample_keyed(df, "k", 0.1, 42).collect()}
    b = {r.k for r in relational.sample_keyed(df.repartition(7), "k", 0.1, 42).collect()}
    assert a == b and 350 < len(a) < 650


def test_group_summary_against_pandas(spark):
    rows = [("m", 1.0), ("m", 2.0), ("m", 4.0), ("f", 10.0), (None, 3.0), ("f", None)]
    df = spark.createDataFrame(rows, "sex string, age double")
    got = {r.sex: r for r in relational.group_summary(df, ["sex"], {"age": ["count", "mean", "median", "std"]}).collect()}
    pdf = pd.DataFrame(rows, columns=["sex", "age"]).groupby("sex")["age"]
    assert set(got) == {"m", "f"}
    assert got["m"].age_median == pdf.median()["m"] and got["m"].age_std == round(pdf.std()["m"], 2)
    assert got["f"].age_count == 1 and got["f"].age_std is None


def test_global_stats(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "p int")
    r = relational.global_stats(df, {"p": ["count", "sum", "min", "max", "mean"]}).first()
    assert (r.n_rows, r.p_count, r.p_sum, r.p_min, r.p_max, r.p_mean) == (3, 2, 6, 1, 5, 3.0)


def test_describe_quartiles_against_pandas(spark):
    vals = [1.0, 2.0, 4.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    r = profiling.describe_quartiles(df, ["v"]).first()
    d = pd.Series(vals).describe()
    assert (r.q25, r.median, r.q75) == (d["25%"], d["50%"], d["75%"])


def test_ingest_json(spark):
    # Made-up JSON lines for the test, two of them malformed.
    df = spark.createDataFrame([('{"a": "x", "n": 2}',), ('{"a": 1}',), ("oops",), ('{"a": "y"} tail',)], "j string")
    rows, rejects = semistructured.ingest_json(df, "j", {"a": ("$.a", "string"), "n": ("$.n", "bigint")})
    assert sorted(((r.a, r.n) for r in rows.collect()), key=repr) == sorted([("x", 2), (None, None)], key=repr)
    assert rejects.count() == 2
