"""Table profiling: overviews, distributions, moments, quantiles, nulls,
histograms, box-plot numbers and correlations.

Every profile of several columns is one aggregate over the table (one scan), whose
single wide row is then turned into one row per column with ``inline``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root

from tidepool.functions.columns import round_half_even


def _inline(df: DataFrame, structs: list[Column]) -> DataFrame:
    return df.select(F.inline(F.array(*structs)))


def table_overview(df: DataFrame) -> DataFrame:
    """Position, name and type of every column, with the row and column counts."""
    fields = df.schema.fields
    counted = df.agg(F.count(F.lit(1)).alias("_n"))
    return _inline(counted, [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("spark_type"), F.col("_n").alias("n_rows"),
                 F.lit(len(fields)).alias("n_cols"))
        for i, f in enumerate(fields)])


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42, n: int = 10) -> DataFrame:
    """Bernoulli sample of the rows, then at most ``n`` of them as a preview."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed).limit(n)


def category_distribution(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count and percent of all rows per value of each column; NULL is a value.

    The row total is a scalar subquery, so no window gathers a column's values.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select("p.*")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("percentage", F.round(F.try_divide(F.col("count") * F.lit(100.0), total), 2))


def cross_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.groupBy(a, b).agg(F.count(F.lit(1)).alias("count"))


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min and max of each column, as doubles."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__std"), F.min(c).cast("double").alias(f"{c}__min"),
                 F.max(c).cast("double").alias(f"{c}__max")]
    wide = df.agg(*aggs)
    return _inline(wide, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("count"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in cols])


def describe_quartiles(df: DataFrame, cols: list[str]) -> DataFrame:
    """``describe`` plus exact, linearly interpolated quartiles, as pandas reports.

    Quartiles come from distinct-value counts per column (see ``exact_quantiles``),
    so no column's rows are gathered in one place.
    """
    base = describe(df, cols)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols
    ])).alias("v")).select("v.*").where(F.col("x").isNotNull())
    counts = long.groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("_cnt"))
    q = exact_quantiles(counts, ["column_name"], "x", {"q25": 0.25, "median": 0.5, "q75": 0.75}).drop("n")
    return base.join(q, "column_name", "left")


def numeric_profile(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Moments, extremes and approximate quartiles of each column in one scan.

    Quartiles come from ``percentile_approx`` (rank error at most n / accuracy),
    whose sketch has a fixed size however many rows there are.  Skewness and
    kurtosis use population central moments; kurtosis is in excess of 3.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"),
                 F.skewness(x).alias(f"{c}__skew"), F.kurtosis(x).alias(f"{c}__kurt")]
    wide = df.agg(*aggs)
    return _inline(wide, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("count"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__q")[0].alias("q25"),
                 F.col(f"{c}__q")[1].alias("median"), F.col(f"{c}__q")[2].alias("q75"),
                 F.col(f"{c}__max").alias("max"), F.col(f"{c}__skew").alias("skewness"),
                 F.col(f"{c}__kurt").alias("kurtosis"))
        for c in cols])


def null_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NULL count and percent (2 places, half to even) of every column."""
    cols = cols or df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__n"),
                  *[F.count_if(F.col(c).isNull()).alias(f"{c}__null") for c in cols])
    pct = lambda c: round_half_even(F.try_divide(F.col(f"{c}__null"), F.col("__n")) * F.lit(100.0), 2)
    return _inline(wide, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("null_count"),
                 pct(c).alias("null_pct")) for c in cols])


def group_mean_std(df: DataFrame, key: str, col: str, places: int = 2) -> DataFrame:
    """Mean and sample std of ``col`` per non-NULL key, rounded half to even."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(round_half_even(F.avg(col), places).alias("mean"),
                 round_half_even(F.stddev_samp(col), places).alias("std")))


def histogram(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Equal-width bin counts from min to max per column; the last bin is closed.

    A constant column spans value - 0.5 to value + 0.5.  Edges are computed as
    ``lo + b * (hi - lo) / bins`` and a value is moved to the neighbouring bin when
    rounding put it across a computed edge, so each bin holds lo <= x < hi exactly.
    Empty bins are kept with count 0.
    """
    stats_wide = df.agg(*[F.min(F.col(c).cast("double")).alias(f"{c}__min") for c in cols],
                        *[F.max(F.col(c).cast("double")).alias(f"{c}__max") for c in cols])
    stats = _inline(stats_wide, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("mn"),
                 F.col(f"{c}__max").alias("mx")) for c in cols])
    flat = F.col("mn") == F.col("mx")
    stats = (stats.where(F.col("mn").isNotNull())
             .select("column_name",
                     F.when(flat, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("_lo"),
                     F.when(flat, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("_hi")))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))

    def edge(b: Column) -> Column:
        return F.when(b >= bins, F.col("_hi")).otherwise(b * step + F.col("_lo"))

    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols
    ])).alias("v")).select("v.*").where(F.col("x").isNotNull())
    placed = values.join(F.broadcast(stats), "column_name")
    raw = ((F.col("x") - F.col("_lo")) * (F.lit(float(bins)) / (F.col("_hi") - F.col("_lo")))).cast("int")
    b0 = F.least(raw, F.lit(bins - 1))
    b1 = F.when(F.col("x") < edge(b0), b0 - 1).otherwise(b0)
    b2 = F.when((F.col("x") >= edge(F.col("_b1") + 1)) & (F.col("_b1") != bins - 1),
                F.col("_b1") + 1).otherwise(F.col("_b1"))
    counts = (placed.withColumn("_b1", b1).withColumn("bin", b2)
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    frame = (stats.select("column_name", "_lo", "_hi",
                          F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
             .select("column_name", "bin", edge(F.col("bin")).alias("lo"),
                     edge(F.col("bin") + 1).alias("hi")))
    return (frame.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", "lo", "hi", F.coalesce("count", F.lit(0)).alias("count")))


def running_counts(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Running count ``_cum`` up to each distinct value per key, and the key's total
    ``_n``, computed as a parallel prefix sum.

    The (keys, value, _cnt) rows are range-partitioned on (keys, value); each
    partition sums its own run, and a small table of per-partition totals per key
    gives the offsets of earlier partitions.  No key's values meet in one task.
    """
    spark = counts.sparkSession
    checkpoint_root(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # written once, so that every later read sees the same borders
    ranged = (counts.repartitionByRange(n_parts, *keys, value)
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    local = ranged.withColumn("_lcum", F.sum("_cnt").over(
        Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)))
    totals = local.groupBy("_pid", *keys).agg(F.sum("_cnt").alias("_t"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *keys, F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"),
                            F.sum("_t").over(Window.partitionBy(*keys)).alias("_n"))
    cond = F.col("_pid") == F.col("_o_pid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    o = offsets.select(F.col("_pid").alias("_o_pid"), *[F.col(k).alias(f"_o_{k}") for k in keys], "_off", "_n")
    return (local.join(o, cond)
            .select(*keys, value, "_cnt", (F.col("_lcum") + F.col("_off")).alias("_cum"), "_n"))


def exact_quantiles(counts: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles with linear interpolation (position p x (n - 1), 0-based).

    ``counts`` holds one row per (keys, distinct value) with its multiplicity in
    ``_cnt``.  The value at 0-based position i is the smallest value whose running
    count exceeds i; running counts come from ``running_counts``, so the work stays
    spread over all tasks however many values a key has.
    """
    c = running_counts(counts, keys, value)
    n = F.max("_n")
    aggs = [n.alias("n")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        v_lo = F.min(F.when(F.col("_cum") > F.floor(pos), F.col(value)))
        v_hi = F.min(F.when(F.col("_cum") > F.ceil(pos), F.col(value)))
        pos_n = F.lit(p) * (n - 1)
        aggs.append((v_lo + (pos_n - F.floor(pos_n)) * (v_hi - v_lo)).alias(name))
    return c.groupBy(*keys).agg(*aggs)


def box_stats(long: DataFrame, keys: list[str], value: str = "x") -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier counts.

    ``long`` holds (keys..., x).  Values are first reduced to distinct values with
    counts, so both the quantile window and the whisker pass work on value domains.
    """
    counts = (long.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt")))
    q = exact_quantiles(counts, keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "n", "q1", "median", "q3",
                      (F.col("q1") - 1.5 * iqr).alias("_flo"), (F.col("q3") + 1.5 * iqr).alias("_fhi"))
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = e if cond is None else cond & e
    j = counts.join(fences, cond).select(
        *keys, F.col(value).alias("_x"), "_cnt", "n", "q1", "median", "q3", "_flo", "_fhi")
    x = F.col("_x")
    return (j.groupBy(*keys, "n", "q1", "median", "q3")
            .agg(F.min(F.when(x >= F.col("_flo"), x)).cast("double").alias("whisker_lo"),
                 F.max(F.when(x <= F.col("_fhi"), x)).cast("double").alias("whisker_hi"),
                 F.coalesce(F.sum(F.when((x < F.col("_flo")) | (x > F.col("_fhi")), F.col("_cnt"))),
                            F.lit(0)).alias("outliers")))


def correlation(a: Column, b: Column) -> Column:
    """Pearson correlation over rows with both values; NULL if either does not vary."""
    x, y = a.cast("double"), b.cast("double")
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present."""
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(correlation(F.col(a), F.col(b)).alias(f"{a}__{b}"))
    wide = df.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            name = f"{a}__{b}" if i <= j else f"{b}__{a}"
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(name).alias("corr")))
    return _inline(wide, rows)


def target_correlation(df: DataFrame, cols: list[str], target: Column, target_name: str) -> DataFrame:
    """Correlation of each column (and the target itself) with a 0/1 target, ranked."""
    t = target.cast("double")
    wide = df.agg(*[correlation(F.col(c), t).alias(c) for c in cols],
                  correlation(t, t).alias(target_name))
    long = _inline(wide, [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("corr"))
                          for c in cols + [target_name]])
    w = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("column_name"))
    return long.select(F.row_number().over(w).alias("rank"), "column_name", "corr")


def positive_rate(df: DataFrame, flag: Column) -> DataFrame:
    """Percent of all rows where ``flag`` holds (NULL counts as no), with the row count."""
    return df.agg(F.try_divide(F.count_if(F.coalesce(flag, F.lit(False))) * F.lit(100.0),
                               F.count(F.lit(1))).alias("rate"),
                  F.count(F.lit(1)).alias("n_rows"))


def ranked_group_mean(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Group means, highest first, numbered from 1 (ties by key).

    Ranks come from the range-partitioned row index, so many groups never meet in
    one task.
    """
    from tidepool.operators.relational import with_row_index

    means = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(col).alias(name))
    ranked = with_row_index(means, [F.col(name).desc(), F.col(key).asc()], "_idx")
    return ranked.select((F.col("_idx") + 1).cast("int").alias("rank"), key, name)


def mean_std_band(df: DataFrame, col: str):
    """Mean and sample std of a column as scalar-subquery columns."""
    stats = df.agg(F.avg(col).alias("m"), F.stddev_samp(col).alias("s"))
    return (stats.select("m").scalar(), stats.select("s").scalar())


def conditional_sums(df: DataFrame, col: str, conditions: dict[str, Column]) -> DataFrame:
    """The column's total under each named condition; 0 when nothing matches."""
    return df.agg(*[F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).alias(name)
                    for name, cond in conditions.items()])


def pivot_mean(df: DataFrame, index: str, columns: str, values: list[str], value: str,
               places: int = 2) -> DataFrame:
    """Mean of ``value`` by index (rows) and the listed column values (columns)."""
    p = df.groupBy(index).pivot(columns, values).agg(F.avg(value))
    return p.select(index, *[round_half_even(F.col(v), places).alias(v) for v in values])


def cell_stats(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Count, mean, sample std, min and max of ``col`` for each non-empty key pair."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias("mean"),
                                 F.stddev_samp(col).alias("std"), F.min(col).alias("min"),
                                 F.max(col).alias("max"))


def value_for_money(df: DataFrame, key: str, outcome: Column, price: str) -> DataFrame:
    """Per group: both means rounded to 2 places first, then outcome / price x 100
    rounded to 4 places (half to even), and the group size."""
    g = (df.where(F.col(key).isNotNull()).groupBy(key)
         .agg(round_half_even(F.avg(outcome), 2).alias("rate"),
              round_half_even(F.avg(price), 2).alias("calls"),
              F.count(F.lit(1)).alias("n")))
    value = round_half_even(F.try_divide(F.col("rate"), F.col("calls")) * F.lit(100.0), 4)
    return g.select(key, "rate", "calls", value.alias("value"), "n")


def grouped_summary(df: DataFrame, groupings: list[str], cols: list[str]) -> DataFrame:
    """Count, mean, std, extremes and exact quartiles of each column, for all rows and per
    value of each grouping column (rows where it is NULL are left out there).

    Only the numbers of groups are rounded, to 2 places.  Rows are reduced to distinct
    values with counts first, so no group's rows meet in one task.
    """
    groups = [F.struct(F.lit("all").alias("grouping"), F.lit(None).cast("string").alias("group_value"))]
    groups += [F.struct(F.lit(g).alias("grouping"), F.col(g).cast("string").alias("group_value")) for g in groupings]
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols])
    long = (df.select(F.explode(F.array(*groups)).alias("g"), values.alias("values"))
            .where("g.grouping = 'all' or g.group_value is not null").select("g.*", F.inline("values")))
    keys = ["grouping", "group_value", "column_name"]
    counts = long.groupBy(*keys, "x").agg(F.count(F.lit(1)).alias("_cnt"))
    base = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count("x").alias("count"), F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"), F.min("x").alias("min"), F.max("x").alias("max"))
    quartiles = exact_quantiles(counts.where("x is not null"), keys, "x", {"q25": 0.25, "median": 0.5, "q75": 0.75})
    quartiles = quartiles.drop("n").withColumnsRenamed({k: f"_{k}" for k in keys})
    match = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    shown = lambda c: F.when(F.col("grouping") == "all", F.col(c)).otherwise(round_half_even(F.col(c), 2)).alias(c)
    return base.join(quartiles, match, "left").select(
        *keys, "n", "count", shown("mean"), shown("std"), "min", shown("q25"), shown("median"), shown("q75"), "max")
