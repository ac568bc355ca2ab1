"""Generic relational operators: keyed dedup, ranking, set operations, row indexes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def keep_last(df: DataFrame, key: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the row that sorts last by ``order_by`` (the last loaded).

    Written as ``max_by`` over a struct so Spark aggregates partially before the
    shuffle; a key repeated millions of times never lands whole in one task.
    """
    cols = df.columns
    order = F.struct(*[F.col(c) for c in order_by])
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row"))
    return picked.select("_row.*")


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered from 1.

    ``row_number`` with a literal bound plans as WindowGroupLimit, which trims each
    group to ``n`` rows before the shuffle, so hot groups stay cheap.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def rank_small(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of an already small result (a handful of groups or columns)."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Union by position, duplicates kept.  An empty list is an error."""
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    return reduce(DataFrame.union, dfs)


def intersect_values(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs."""
    return a.intersect(b)


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols).distinct()


def with_row_index(df: DataFrame, order: list[Column], name: str = "idx") -> DataFrame:
    """Add a 0-based global row index following ``order``.

    Rows are range-partitioned and sorted, numbered inside each partition with the
    partition id, and shifted by the row counts of earlier partitions.  Only the
    per-partition counts (one row per partition) meet in one place; the data never
    passes through a single task.  The numbered rows are checkpointed so the index
    stays stable however often the result is read.
    """
    checkpoint_root(df.sparkSession)
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    mono = F.monotonically_increasing_id()
    local = (ranged.withColumn("_pid", F.spark_partition_id())
             .withColumn("_mono", mono)
             .checkpoint())
    first = local.groupBy("_pid").agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = first.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_first", "_offset")), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_mono") - F.col("_first"))
            .drop("_pid", "_mono", "_first", "_offset"))


def explode_struct_rows(df: DataFrame, rows: list[Column]) -> DataFrame:
    """Turn one wide row into many: ``rows`` are struct expressions of equal shape."""
    return df.select(F.inline(F.array(*rows)))


def scalar(df: DataFrame, expr: Column) -> Column:
    """A one-value aggregate of ``df`` usable inside another query's expressions.

    Planned as a scalar subquery: Spark runs it once and inlines the value, so no
    join or broadcast is needed.
    """
    return df.agg(expr).scalar()


def sql_over_views(spark, tables: dict[str, DataFrame], views: list[tuple[str, str]], query: str) -> DataFrame:
    """Register tables as temporary views, then stacked views defined in SQL (each
    may read the earlier ones), and run the final query (CTEs allowed)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for name, sql in views:
        spark.sql(sql).createOrReplaceTempView(name)
    return spark.sql(query)


def sample_keyed(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """A reproducible Bernoulli sample: a row is kept when the hash of (seed, key)
    falls below the fraction, whatever the partitioning."""
    h = F.conv(F.substring(F.md5(F.concat_ws("|", F.lit(str(seed)), F.col(key).cast("string"))), 1, 8), 16, 10)
    return df.where(h.cast("double") / F.lit(float(16 ** 8)) < F.lit(fraction))


def global_stats(df: DataFrame, spec: dict[str, list[str]]) -> DataFrame:
    """Whole-table statistics in one row: ``{column: [count, sum, min, max, mean]}``
    gives columns named ``<column>_<statistic>``."""
    fns = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max, "mean": F.avg}
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  *[fns[s](c).alias(f"{c}_{s}") for c, stats in spec.items() for s in stats])


def group_summary(df: DataFrame, key: list[str], spec: dict[str, list[str]], places: int | None = 2,
                  drop_null_keys: bool = True) -> DataFrame:
    """Several statistics per group, named ``<column>_<statistic>``.

    Statistics: count, mean, median (exact), std (sample), min, max, sum.  NULL keys
    are dropped by default, as pandas grouping does; results are rounded half to
    even when ``places`` is given.
    """
    from tidepool.functions.columns import round_half_even
    fns = {"count": F.count, "mean": F.avg, "median": F.median, "std": F.stddev_samp, "min": F.min,
           "max": F.max, "sum": F.sum}
    src = df
    if drop_null_keys:
        for k in key:
            src = src.where(F.col(k).isNotNull())
    aggs = []
    for c, stats in spec.items():
        for s in stats:
            e = fns[s](c)
            if places is not None and s in ("mean", "median", "std"):
                e = round_half_even(e, places)
            aggs.append(e.alias(f"{c}_{s}"))
    return src.groupBy(*key).agg(*aggs)
