"""Per-key ordered windows that stay parallel when one key holds a large share of
the rows.

Each key's rows are cut into ranges of a numeric order column (``split``, the first
order column), and every (key, range) group is windowed on its own:

- a window that looks ``before`` rows back and ``after`` rows ahead gets those
  neighbouring rows copied in from the adjacent non-empty ranges (at most
  ``before`` rows from each of the previous ``before`` ranges, likewise ahead);
- running sums and row numbers get per-range offsets: the totals of all earlier
  ranges of the key, from a small table with one row per (key, range).

The order inside a key must start with ``split``, so ranges follow the order; order
columns are given as plain (ascending) columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = "_range"
CONTEXT = "_context"


def with_ranges(df: DataFrame, split: str, width: int) -> DataFrame:
    return df.withColumn(RANGE, F.floor(F.col(split) / F.lit(width)).cast("long"))


def _range_index(ranged: DataFrame, key: list[str]) -> DataFrame:
    ranges = ranged.select(*key, RANGE).distinct()
    return ranges.withColumn("_ri", F.dense_rank().over(Window.partitionBy(*key).orderBy(RANGE)))


def neighbour_rows(ranged: DataFrame, key: list[str], order: list[Column], before: int, after: int
                   ) -> DataFrame:
    """Copies of the rows a bounded window in each (key, range) needs from other
    ranges, each tagged with the range it is copied into and ``_context`` true."""
    idx = _range_index(ranged, key)
    parts = []
    w = Window.partitionBy(*key, RANGE)
    for count, direction in [(before, 1), (after, -1)]:
        if count <= 0:
            continue
        ordering = [o.desc() for o in order] if direction == 1 else order
        edge = (ranged.withColumn("_rn", F.row_number().over(w.orderBy(*ordering)))
                .where(F.col("_rn") <= count).drop("_rn")
                .join(idx, [*key, RANGE]))
        offsets = F.sequence(F.lit(1), F.lit(count)) if direction == 1 else F.sequence(F.lit(-count), F.lit(-1))
        moved = (edge.withColumn("_to", F.explode(offsets)).withColumn("_to", F.col("_ri") + F.col("_to"))
                 .drop(RANGE, "_ri"))
        target = idx.select(*key, F.col("_ri").alias("_to"), F.col(RANGE))
        parts.append(moved.join(target, [*key, "_to"]).drop("_to"))
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out.withColumn(CONTEXT, F.lit(True))


def bounded_window(df: DataFrame, key: list[str], order: list[Column], split: str, width: int,
                   before: int, after: int, columns) -> DataFrame:
    """Apply ``columns(window)`` -> {name: expression} with a window partitioned by
    (key, range) over the rows plus their neighbours; only real rows are returned."""
    ranged = with_ranges(df, split, width)
    ctx = neighbour_rows(ranged, key, order, before, after)
    real = ranged.withColumn(CONTEXT, F.lit(False))
    both = real.unionByName(ctx.select(*real.columns)) if ctx is not None else real
    w = Window.partitionBy(*key, RANGE).orderBy(*order)
    out = both
    for name, expr in columns(w).items():
        out = out.withColumn(name, expr)
    return out.where(~F.col(CONTEXT)).drop(CONTEXT, RANGE)


def running_totals(df: DataFrame, key: list[str], order: list[Column], split: str, width: int,
                   sums: dict[str, str], row_number: str | None = None) -> DataFrame:
    """Running sums (and a 1-based row number) per key in order, computed per
    (key, range) and shifted by the totals of the key's earlier ranges."""
    ranged = with_ranges(df, split, width)
    totals = ranged.groupBy(*key, RANGE).agg(F.count(F.lit(1)).alias("_n"),
                                               *[F.sum(c).alias(f"_t_{name}") for name, c in sums.items()])
    earlier = Window.partitionBy(*key).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key, RANGE, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_o_n"),
                            *[F.coalesce(F.sum(f"_t_{name}").over(earlier), F.lit(0)).alias(f"_o_{name}")
                              for name in sums])
    w = Window.partitionBy(*key, RANGE).orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(offsets, [*key, RANGE])
    for name, c in sums.items():
        out = out.withColumn(name, F.sum(c).over(run) + F.col(f"_o_{name}"))
    if row_number:
        out = out.withColumn(row_number, F.row_number().over(w) + F.col("_o_n"))
    return out.drop(RANGE, "_o_n", *[f"_o_{n}" for n in sums])
