import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidepool.operators import profiling as ops
from tidepool.plans import bank as plan
from tests.oracle import assert_matches

CASES = [
    (plan.table_overview, plan.TABLE_OVERVIEW_SQL),
    (plan.category_distribution, plan.CATEGORY_DISTRIBUTION_SQL),
    (plan.deposit_by_job, plan.DEPOSIT_BY_JOB_SQL),
    (plan.describe_numeric, plan.DESCRIBE_NUMERIC_SQL),
    (plan.null_profile, plan.NULL_PROFILE_SQL),
    (plan.age_by_deposit, plan.AGE_BY_DEPOSIT_SQL),
    (plan.box_stats, plan.BOX_STATS_SQL),
    (plan.correlation_matrix, plan.CORRELATION_MATRIX_SQL),
    (plan.deposit_rate, plan.DEPOSIT_RATE_SQL),
    (plan.balance_by_education, plan.BALANCE_BY_EDUCATION_SQL),
    (plan.high_balance_outliers, plan.HIGH_BALANCE_OUTLIERS_SQL),
    (plan.duration_below_mean_band, plan.DURATION_BELOW_MEAN_BAND_SQL),
    (plan.balance_sign_totals, plan.BALANCE_SIGN_TOTALS_SQL),
    (plan.encode_flags, plan.ENCODE_FLAGS_SQL),
    (plan.age_bands, plan.AGE_BANDS_SQL),
    (plan.balance_pivot_by_band, plan.BALANCE_PIVOT_BY_BAND_SQL),
    (plan.band_cell_stats, plan.BAND_CELL_STATS_SQL),
    (plan.conversion_per_call_effort, plan.CONVERSION_PER_CALL_EFFORT_SQL),
    (plan.young_single_contacts, plan.YOUNG_SINGLE_CONTACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, sql)


def _bank_pd(folder):
    return pd.read_parquet(f"{folder}/bank_contacts.parquet")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_histograms_match_numpy(spark, request, which):
    folder = request.getfixturevalue(which)
    got = plan.numeric_histograms(spark, folder).toPandas()
    bank = _bank_pd(folder)
    for c in plan.CHARTED:
        x = bank[c].dropna().astype(float).to_numpy()
        counts, edges = np.histogram(x, bins=30)
        g = got[got.column_name == c].sort_values("bin")
        assert g["count"].tolist() == counts.tolist(), c
        assert np.allclose(g["lo"].to_numpy(), edges[:-1]) and np.allclose(g["hi"].to_numpy(), edges[1:])


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(5,), (5,), (None,)], "v int")
    got = ops.histogram(df, ["v"], 30).orderBy("bin").collect()
    assert sum(r["count"] for r in got) == 2 and got[0].lo == 4.5 and got[-1].hi == 5.5
    assert got[15]["count"] == 2


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_numeric_profile_against_numpy(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.column_name: r for r in plan.numeric_profile(spark, folder).collect()}
    bank = _bank_pd(folder)
    for c in plan.NUMERIC:
        x = np.sort(bank[c].dropna().astype(float).to_numpy())
        n = len(x)
        r = got[c]
        assert r["count"] == n
        assert math.isclose(r.mean, x.mean(), rel_tol=1e-9)
        assert math.isclose(r.std, x.std(ddof=1), rel_tol=1e-9)
        m2 = ((x - x.mean()) ** 2).mean()
        m3 = ((x - x.mean()) ** 3).mean()
        m4 = ((x - x.mean()) ** 4).mean()
        assert math.isclose(r.skewness, m3 / m2 ** 1.5, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r.kurtosis, m4 / m2 ** 2 - 3, rel_tol=1e-6, abs_tol=1e-9)
        for p, q in [(0.25, r.q25), (0.5, r.median), (0.75, r.q75)]:
            positions = np.nonzero(x == q)[0] + 1
            target = math.ceil(p * n)
            assert positions.size and min(abs(positions - target)) <= n / 10000 + 1


def test_moments_small_case(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,)], "v int")
    r = ops.numeric_profile(df, ["v"]).collect()[0]
    assert round(r.std, 4) == 4.0311 and round(r.skewness, 4) == 0.8483 and round(r.kurtosis, 4) == -0.9292
    d = ops.box_stats(df.selectExpr("'v' AS column_name", "CAST(v AS DOUBLE) AS x"), ["column_name"]).collect()[0]
    assert d.median == 3.0 and d.q1 == 1.75 and d.q3 == 5.5


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_target_correlation_against_pandas(spark, request, which):
    folder = request.getfixturevalue(which)
    got = plan.target_correlation(spark, folder).toPandas()
    bank = _bank_pd(folder)
    flag = (bank["deposit"] == "yes").astype(float)
    for c in plan.CHARTED:
        want = bank[c].astype(float).corr(flag)
        g = got[got.column_name == c]["corr"].iloc[0]
        assert (pd.isna(want) and pd.isna(g)) or math.isclose(g, want, rel_tol=1e-9, abs_tol=1e-12)
    assert got[got.column_name == "deposit_flag"]["corr"].iloc[0] == pytest.approx(1.0)
    ordered = got.sort_values("rank")["corr"].dropna().tolist()
    assert ordered == sorted(ordered, reverse=True)


def test_sample_is_subset(spark, sf001):
    s = plan.sample_contacts(spark, sf001)
    rows = s.collect()
    assert len(rows) == 10 and len({r.contact_id for r in rows}) == 10
    bank = spark.read.parquet(f"{sf001}/bank_contacts.parquet")
    assert s.join(bank, bank.columns, "left_anti").count() == 0


def test_cut_edges(spark):
    from tidepool.functions.columns import right_closed_bins
    df = spark.createDataFrame([(0.0,), (12.0,), (12.5,), (18.0,), (60.0,), (61.0,), (None,), (-3.0,)], "a double")
    got = [r[0] for r in df.select(right_closed_bins("a")).collect()]
    assert got == [None, "child", "teen", "teen", "adult", "senior", None, None]


def test_profile_job_has_all_sections(spark, sf001):
    sections = {r.section for r in plan.bank_profile_job(spark, sf001).select("section").distinct().collect()}
    assert {"overview", "sample", "distribution", "profile", "nulls", "histogram", "box", "correlation",
            "insights"} <= sections


def test_exact_quantiles_many_values_one_key(spark):
    import random
    rnd = random.Random(3)
    vals = [float(rnd.randint(-1000, 1000)) for _ in range(20000)] + [7.0] * 5000
    df = spark.createDataFrame([("k" if i % 3 else "j", v) for i, v in enumerate(vals)], "g string, x double")
    counts = df.groupBy("g", "x").agg(F.count(F.lit(1)).alias("_cnt"))
    got = {r.g: r for r in ops.exact_quantiles(counts, ["g"], "x", {"q1": 0.25, "m": 0.5, "q3": 0.9}).collect()}
    for g in ("j", "k"):
        x = np.array([v for i, v in enumerate(vals) if ("k" if i % 3 else "j") == g])
        want = np.quantile(x, [0.25, 0.5, 0.9])
        assert got[g].n == len(x)
        assert np.allclose([got[g].q1, got[g].m, got[g].q3], want)


def _bands(age):
    if pd.isna(age) or age <= 0:
        return None
    return "child" if age <= 12 else "teen" if age <= 18 else "adult" if age <= 60 else "senior"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pivot_and_conversion_against_pandas(spark, request, which):
    folder = request.getfixturevalue(which)
    bank = _bank_pd(folder)
    bank["age_band"] = bank.age.map(_bands)
    piv = (bank.dropna(subset=["age_band", "marital"])
           .pivot_table(index="age_band", columns="marital", values="balance", aggfunc="mean"))
    got = {r.age_band: r for r in plan.balance_pivot_by_band(spark, folder).collect()}
    for band in got:
        for m in plan.MARITAL:
            want = piv.loc[band, m] if band in piv.index and m in piv.columns else float("nan")
            g = got[band][m]
            assert (g is None and pd.isna(want)) or g == np.round(want, 2)
    bank["flag"] = (bank.deposit == "yes").astype(int)
    grp = bank.dropna(subset=["job"]).groupby("job")
    rate = grp.flag.mean().round(2)
    calls = grp.campaign.mean().round(2)
    value = (rate / calls.replace(0, np.nan) * 100).round(4)
    got = {r.job: r for r in plan.conversion_per_call_effort(spark, folder).collect()}
    assert set(got) == set(rate.index)
    for job in got:
        assert got[job].rate == rate[job] and got[job].n == grp.size()[job]
        assert (got[job].calls is None and pd.isna(calls[job])) or got[job].calls == calls[job]
        assert (got[job].value is None and pd.isna(value[job])) or got[job].value == value[job]
