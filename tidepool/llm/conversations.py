"""Repair of chat conversations: the fewest edits that leave user and assistant taking turns.

The best edits of a conversation come from a Viterbi search, which runs in parallel within a
conversation too, as one of them may hold much of a table:

1. Turns are put in order, and each conversation is cut into pieces of bounded length.
2. Every piece is searched backwards at once, from a guess at what follows it.  Where the
   piece behind gives other costs than guessed, the piece is searched again, but only to the
   turn where old and new costs differ by a constant.  This is repeated until nothing changes.
3. The edits are then traced forwards, in the same way: from a guessed state, and again where
   the piece before ends in another one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tidepool.llm.scratch import map_arrow, saved
from tidepool.llm.turn_edits import ASSISTANT, END, NEXT, START, SYSTEM, USER, cost_of, trace, walk_back
from tidepool.session import ship_package

#: At most two to this power turns of a conversation are searched in one go.
PIECE_BITS = 16
_SPACES = " \t\n\v\f\r"
_INITIALS = "sua"
_ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}


def _ordered(turns: DataFrame) -> DataFrame:
    """All turns with ``at``, a number that grows along each conversation, without gaps in a piece."""
    by = [F.col("conv_id"), F.asc_nulls_first("turn"), F.col("role"), F.left("text", F.lit(32))]
    return saved(turns.where("conv_id is not null")
                 .select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
                 .repartitionByRange(*by).sortWithinPartitions(*by, "text")
                 .withColumn("at", F.monotonically_increasing_id()), "turns")


def _with_faults(ordered: DataFrame) -> DataFrame:
    """Turns without their text, with the first fault of each, if any."""
    turns = ordered.select(
        "conv_id", "turn", "at", F.substring("role", 1, 1).alias("initial"), F.md5(F.concat_ws("\0", "role", "text")).alias("said"),
        F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1)).alias("ending"))
    firsts = turns.groupBy("conv_id", "said").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (F.when(F.col("ending") == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("ending").isin(".", "!", "?"), "truncated"))
    return turns.join(firsts, "at", "left").select("conv_id", "turn", "at", "initial", fault.alias("fault"))


def _pieces(faults: DataFrame, bits: int) -> DataFrame:
    """(conv_id, piece, first_at, kinds): the kinds of turns of each piece, in order."""
    role = F.coalesce(*[F.when(F.col("initial") == c, F.lit(i)) for i, c in enumerate(_INITIALS)], F.lit(3))
    fault = F.when(F.col("fault").isin("blank", "duplicate"), 4).when(F.col("fault") == "truncated", 8).otherwise(0)
    return (faults.groupBy("conv_id", F.shiftright("at", bits).alias("piece"))
            .agg(F.min("at").alias("first_at"),
                 F.sort_array(F.collect_list(F.struct("at", F.lower(F.hex(role + fault)).alias("kind")))).alias("turns"))
            .select("conv_id", "piece", "first_at", F.array_join("turns.kind", "").alias("kinds")))


@F.arrow_udf(ArrayType(IntegerType()))
def _search_back(kinds: pa.Array, wanted: pa.Array, after: pa.Array, before: pa.Array) -> pa.Array:
    """Costs before each piece, if those after it are as ``wanted``."""
    rows = zip(*(column.to_pylist() for column in (kinds, wanted, after, before)))
    return pa.array([walk_back(k, tuple(w), b and (tuple(a), tuple(b))) for k, w, a, b in rows], pa.list_(pa.int32()))


@F.arrow_udf(StructType().add("edits", "string").add("end", "integer").add("cost", "long"))
def _trace_edits(kinds: pa.Array, after: pa.Array, state: pa.Array, last: pa.Array) -> pa.Array:
    """The edits of each piece from ``state`` on, the state after them and their cost."""
    found = []
    for k, a, s, ends in zip(*(column.to_pylist() for column in (kinds, after, state, last))):
        edits, end = trace(k, tuple(a), s, ends)
        found.append({"edits": edits, "end": end, "cost": cost_of(k, edits)})
    return pa.array(found, pa.struct([("edits", pa.string()), ("end", pa.int32()), ("cost", pa.int64())]))


def _settled(pieces: DataFrame, search: Callable[[DataFrame], DataFrame], used: str, neighbour: Column, guess: Column
             ) -> DataFrame:
    """Search every piece as if its neighbour gave it the ``guess``, then again wherever the
    neighbour gives something other than was ``used``, until all pieces agree."""
    done = saved(search(pieces.withColumn("wanted", guess)), "pieces")
    while True:
        checked = done.withColumn("wanted", F.coalesce(neighbour, guess))
        stale = F.col("wanted") != F.col(used)
        if checked.where(stale).isEmpty():
            return done
        done = saved(checked.where(~stale).drop("wanted").unionByName(search(checked.where(stale))), "pieces")


def _with_edits(pieces: DataFrame) -> DataFrame:
    """Adds the edits of each piece, their cost and the state that they start from."""
    along = Window.partitionBy("conv_id").orderBy("piece")
    nothing = F.lit(None).cast("array<int>")
    pieces = (pieces.withColumn("last", F.lead("piece").over(along).isNull())
              .withColumn("first", F.lag("piece").over(along).isNull())
              .withColumn("after", nothing).withColumn("before", nothing))
    searched = _settled(
        pieces,
        lambda df: (df.withColumn("before", _search_back("kinds", "wanted", "after", "before"))
                    .withColumn("after", F.col("wanted")).drop("wanted")),
        "after", F.lead("before").over(along), F.array(*map(F.lit, END)))
    return _settled(
        searched.drop("before"),
        lambda df: (df.withColumn("state", F.col("wanted")).withColumn("traced", _trace_edits("kinds", "after", "state", "last"))
                    .select("conv_id", "piece", "first_at", "kinds", "first", "last", "after", "state", "traced.*")),
        "state", F.lag("end").over(along), F.when(F.col("first"), START).otherwise(ASSISTANT))


def _repaired(rows: Iterable[dict]) -> Iterator[tuple[int, int, str, str]]:
    """Each conversation's turns in order, with a row of edits ahead of each piece -> repaired turns."""
    conv_id, edits, at, state, n = None, "", 0, START, 0
    for row in chain(rows, [None]):
        while edits[at:at + 1] == "I":
            at, state = at + 1, NEXT[state]
            yield conv_id, n, _ROLES[state], ""
            n += 1
        if row is None:
            return
        if row["edits"] is not None:
            if row["conv_id"] != conv_id:
                conv_id, state, n = row["conv_id"], START, 0
            edits, at = row["edits"], 0
            continue
        edit, at = edits[at], at + 1
        if edit != "D":
            state = _INITIALS.index(row["role"][0]) + 1 if edit == "K" else NEXT[state]
            yield conv_id, n, row["role"] if edit == "K" else _ROLES[state], row["text"]
            n += 1


def _apply_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turns = _repaired(row for batch in batches for row in batch.to_pylist())
    while part := list(islice(turns, 1000)):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part), (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                              names=["conv_id", "n", "role", "text"])


def _hash_conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turns = _repaired(row for batch in batches for row in batch.to_pylist())
    for conv_id, rows in groupby(turns, key=lambda turn: turn[0]):
        digest = hashlib.sha256()
        for _, n, role, text in rows:
            digest.update(f"{'\n' if n else ''}{role}:{text}".encode())
        yield pa.record_batch({"conv_id": pa.array([conv_id], pa.int64()), "repaired_sha256": pa.array([digest.hexdigest()])})


class Repair:
    """The repair of ``turns`` (conv_id long, turn long, role string, text string).

    Turns go in order of ``turn``, nulls first, and where these are equal by role and text.
    A turn is blank if it has no text but white space, a duplicate if its role and text came
    before, and truncated if it does not end in ``.``, ``!`` or ``?``; the first of these that
    holds is its fault.  Null and empty texts are blank, and a null role is no role.  Rows
    without a conv_id, and other columns, are left out.  An empty table gives empty results.
    """

    def __init__(self, turns: DataFrame, piece_bits: int = PIECE_BITS):
        ship_package(turns.sparkSession)
        self._turns = _ordered(turns)
        self._faults = saved(_with_faults(self._turns), "faults")
        self._pieces = _with_edits(_pieces(self._faults, piece_bits))

    def report(self) -> DataFrame:
        """Per conversation: missing turn numbers (gaps), faults, turns out of turn (illegal), the
        cost of the repair and its edits (audit), one letter each."""
        faults = self._faults.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
            *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
        before = F.lag(F.right("kinds", F.lit(1)), 1, "").over(Window.partitionBy("conv_id").orderBy("piece"))
        initials = F.translate(F.concat(before, "kinds"), "0123456789ab", "sua-" * 3)
        in_turn = F.regexp_count(initials, F.lit("s(?=u)|u(?=a)|a(?=u)"))
        edits = (self._pieces.withColumn("illegal", F.length(initials) - 1 - in_turn).groupBy("conv_id")
                 .agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
                      F.array_join(F.sort_array(F.collect_list(F.struct("piece", "edits"))).getField("edits"), "").alias("audit")))
        return faults.join(edits, "conv_id")

    def _turns_and_edits(self) -> DataFrame:
        """All turns of a conversation in one partition, in order, with a row of edits ahead of each piece.

        They pass through in a stream, so a long conversation needs time but no memory.
        """
        edits = self._pieces.select("conv_id", F.col("first_at").alias("at"), F.lit("").alias("role"), F.lit("").alias("text"), "edits")
        rows = self._turns.select("conv_id", "at", "role", "text", F.lit(None).cast("string").alias("edits")).unionByName(edits)
        return rows.repartition("conv_id").sortWithinPartitions("conv_id", "at", F.col("edits").isNull())

    def turns(self) -> DataFrame:
        """The repaired turns: conv_id, n (from 0), role, text."""
        return map_arrow(self._turns_and_edits(), _apply_edits, "conv_id long, n long, role string, text string")

    def fingerprints(self) -> DataFrame:
        """SHA-256 of each repaired conversation, written as lines ``role:text``; those left
        without any turn have none."""
        return map_arrow(self._turns_and_edits(), _hash_conversations, "conv_id long, repaired_sha256 string")
