"""Ordered per-key work: rolling histories, running positions, machine billing and
ledger replay."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tidepool.operators.windows import RANGE, bounded_window, running_totals, with_ranges
from tidepool.session import checkpoint_root, ship_package


def last_n_history(df: DataFrame, key: str, order: list[str], value: str, n: int = 3,
                   name: str = "history", split_width: int | None = None) -> DataFrame:
    """At each event, the key's last ``n`` values up to it, oldest first.

    A bounded ROWS frame: each output row looks back at most n - 1 rows.  With
    ``split_width`` each key is cut into ranges of its first order column, so a key
    holding most of the rows still spreads over many tasks.
    """
    if split_width:
        return bounded_window(df, [key], [F.col(c) for c in order], order[0], split_width, n - 1, 0,
                              lambda w: {name: F.collect_list(value).over(w.rowsBetween(1 - n, 0))})
    w = Window.partitionBy(key).orderBy(*order).rowsBetween(1 - n, 0)
    return df.withColumn(name, F.collect_list(value).over(w))


def cumulative_paths(steps: DataFrame, series: str, order: list[str], dx: str = "dx",
                     dy: str = "dy", split_width: int | None = None) -> DataFrame:
    """Running position of each series, then per step number the number of series
    reaching it, the mean position and the mean distance from the origin.

    With ``split_width`` running sums are computed per range of the first order
    column and shifted by the totals of earlier ranges, so long series split.
    """
    if split_width:
        pos = running_totals(steps, [series], [F.col(c) for c in order], order[0], split_width,
                             {"_x": dx, "_y": dy}, row_number="step").withColumn("step", F.col("step").cast("long"))
    else:
        w = Window.partitionBy(series).orderBy(*order)
        run = w.rowsBetween(Window.unboundedPreceding, 0)
        pos = (steps.withColumn("step", F.row_number().over(w).cast("long"))
               .withColumn("_x", F.sum(dx).over(run)).withColumn("_y", F.sum(dy).over(run)))
    return (pos.groupBy("step")
            .agg(F.count(F.lit(1)).alias("n_series"), F.avg("_x").alias("mean_x"), F.avg("_y").alias("mean_y"),
                 F.avg(F.sqrt(F.col("_x") * F.col("_x") + F.col("_y") * F.col("_y"))).alias("mean_dist")))


def usage_billing(events: DataFrame, rates: dict[int, int], as_of: Column, machine: str = "machine_id",
                  machine_type: str = "machine_type", kind: str = "kind", ts: str = "ts",
                  order: list[str] | None = None, split_width: int | None = None) -> DataFrame:
    """Bill machines by running time.

    A start while stopped opens a run, a stop while running closes it, redundant
    events are ignored; so the state after any event is its own kind, and runs are
    the starts whose previous event is not a start.  Each run ends at the next stop
    (the next state change) or at ``as_of``.  Minutes per run are whole minutes of
    the run's seconds; cost is minutes times the machine type's rate.
    """
    order = order or [ts, "event_id", kind]
    if split_width:
        runs = _runs_by_stop_groups(events, machine, machine_type, kind, ts, order, split_width, as_of)
    else:
        w = Window.partitionBy(machine).orderBy(*order)
        changes = events.withColumn("_prev", F.lag(kind).over(w))
        changes = changes.where(F.col("_prev").isNull() | (F.col("_prev") != F.col(kind)))
        runs = changes.withColumn("_end", F.lead(ts).over(w))
        runs = runs.where(F.col(kind) == "start").withColumn("_end", F.coalesce(F.col("_end"), as_of))
    micros = F.timestamp_diff("MICROSECOND", F.col(ts), F.col("_end"))
    rate = F.try_element_at(F.create_map(*[F.lit(v) for kv in rates.items() for v in kv]), F.col(machine_type))
    rate = F.when(rate.isNull(), F.raise_error(F.lit("unknown machine type"))).otherwise(rate)
    minutes = F.floor(micros / F.lit(60_000_000)).cast("long")
    billed = runs.select(machine, machine_type, minutes.alias("_m"), rate.alias("_rate"))
    return (billed.groupBy(machine, machine_type)
            .agg(F.count(F.lit(1)).alias("runs"), F.sum("_m").alias("minutes"),
                 F.sum(F.col("_m") * F.col("_rate")).cast("long").alias("cost")))


def _runs_by_stop_groups(events: DataFrame, machine: str, machine_type: str, kind: str, ts: str,
                         order: list[str], split_width: int, as_of: Column) -> DataFrame:
    """Runs without per-machine windows over whole histories.

    Numbering each event by the stops strictly before it (a running count, split
    into time ranges) puts every run in one group: it starts at the group's first
    start and ends at the next stop, the stop whose own count closes the group.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast(events.schema[ts].dataType)
    numbered = events.withColumn("_at", F.timestamp_diff("MICROSECOND", epoch, F.col(ts))) \
                     .withColumn("_stop", F.when(F.col(kind) == "stop", 1).otherwise(0))
    cols = [F.col("_at")] + [F.col(c) for c in order]
    counted = running_totals(numbered, [machine], cols, "_at", split_width, {"_stops": "_stop"})
    counted = counted.withColumn("_group", F.col("_stops") - F.col("_stop"))
    first_start = F.min_by(F.col(ts), F.struct(*cols))
    starts = (counted.where(F.col(kind) == "start").groupBy(machine, machine_type, "_group")
              .agg(first_start.alias(ts)))
    stops = counted.where(F.col(kind) == "stop").select(
        F.col(machine).alias("_m"), (F.col("_stops") - 1).alias("_g"), F.col(ts).alias("_end"))
    joined = starts.join(stops, (F.col(machine) == F.col("_m")) & (F.col("_group") == F.col("_g")), "left")
    return joined.select(machine, machine_type, ts, F.coalesce(F.col("_end"), as_of).alias("_end"))


LEDGER_FIELDS = [StructField("accepted", BooleanType()), StructField("balance", LongType())]


def ledger_replay(txns: DataFrame, account: str = "account", order: list[str] | None = None,
                  kind: str = "kind", cents: str = "cents", split_width: int | None = None) -> DataFrame:
    """Replay transactions per account in order: deposits always apply, a withdrawal
    only if the balance covers it.  Adds ``accepted`` and ``balance``.

    A rejection makes this a fold rather than a running sum.  With ``split_width`` an
    account is cut into ranges of its first order column, and only ranges in which a
    withdrawal may fail are folded row by row.  The others are running sums, computed in
    parallel, and enter the fold as one deposit of their total.
    """
    order = order or ["event_id", "ts", cents, kind]
    if not split_width:
        return _fold_ledger(txns, account, order, kind, cents)
    checkpoint_root(txns.sparkSession)
    signed = F.when(F.col(kind) == "deposit", F.col(cents)).otherwise(-F.col(cents))
    in_range = Window.partitionBy(account, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = with_ranges(txns, order[0], split_width).withColumn("_run", F.sum(signed).over(in_range))
    ranges = _ranges_with_failures(rows, account, signed, cents)
    whole = ranges.where(~F.col("_may_fail")).select(
        account, RANGE, F.lit("deposit").alias(kind), F.col("_total").alias(cents), F.lit(True).alias("_whole"))
    single = rows.join(ranges.where("_may_fail").select(account, RANGE), [account, RANGE], "left_semi")
    folded = _fold_ledger(single.withColumn("_whole", F.lit(False)).unionByName(whole, allowMissingColumns=True),
                          account, [RANGE, *order], kind, cents).checkpoint()
    starts = folded.where("_whole").select(account, RANGE, (F.col("balance") - F.col(cents)).alias("_start"))
    summed = (rows.join(starts, [account, RANGE]).withColumn("accepted", F.lit(True))
              .withColumn("balance", F.col("_start") + F.col("_run")))
    columns = [*txns.columns, "accepted", "balance"]
    return summed.select(columns).unionByName(folded.where("not _whole").select(columns))


def _ranges_with_failures(rows: DataFrame, account: str, signed: Column, cents: str) -> DataFrame:
    """Per account and range its total, and whether a withdrawal in it may fail.

    The balance is never below what it would be if every withdrawal took what is there,
    down to 0.  That bound needs only totals and lowest running sums.  It does not hold
    from the first negative amount on, so everything from there may fail.
    """
    ranges = rows.groupBy(account, RANGE).agg(F.sum(signed).alias("_total"), F.min("_run").alias("_low"),
                                              F.min(cents).alias("_least"))
    until = Window.partitionBy(account).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(account).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    lowest = F.coalesce(F.min(F.col("_before") + F.col("_low")).over(before), F.lit(0))
    bound = F.col("_before") - F.least(F.lit(0), lowest)
    return ranges.select(account, RANGE, "_total",
                         ((bound + F.col("_low") < 0) | (F.min("_least").over(until) < 0)).alias("_may_fail"))


def _fold_ledger(txns: DataFrame, account: str, order: list[str], kind: str, cents: str) -> DataFrame:
    """The plain fold: each task streams its accounts' rows in order, with one balance in memory."""
    ship_package(txns.sparkSession)
    ordered = txns.repartition(account).sortWithinPartitions(account, *order)
    schema = StructType(list(ordered.schema.fields) + LEDGER_FIELDS)

    def replay(batches):
        current, balance = None, 0
        for pdf in batches:
            accts = pdf[account].to_numpy()
            kinds = pdf[kind].to_numpy()
            amounts = pdf[cents].to_numpy()
            accepted = np.zeros(len(pdf), dtype=bool)
            balances = np.zeros(len(pdf), dtype=np.int64)
            for i in range(len(pdf)):
                if accts[i] != current:
                    current, balance = accts[i], 0
                amt = int(amounts[i])
                if kinds[i] == "deposit":
                    balance += amt
                    accepted[i] = True
                elif balance >= amt:
                    balance -= amt
                    accepted[i] = True
                balances[i] = balance
            out = pdf.copy()
            out["accepted"] = accepted
            out["balance"] = pd.Series(balances, dtype="int64")
            yield out

    return ordered.mapInPandas(replay, schema)
