"""Groups of near copies: documents whose word shingles have a Jaccard similarity >= 0.75.

The join is exact and its work follows the corpus, not the square of a group:

1. Every text becomes the set of its distinct 5-word shingles, and equal sets become
   one node, so exact copies are never compared.
2. Linked sets differ in at most a quarter of their shingles.  A set with more than that
   found in no other set has no link and leaves here, which is most of a corpus.
3. The rest are points of group counts (``count_tree``).  Two linked sets share one of
   their rarest shingles, which brings them to the same meeting place.
4. In each meeting place all sets are compared with a few pivots, which joins dense
   groups without listing their pairs.  Sets that are still in different components are
   then joined leaf by leaf through an R-tree of their points.
5. A pair that passes the tree's bound is verified on its real shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.count_tree import GROUPS, CountTree, count_vector, may_link
from tidepool.llm.scratch import map_arrow, saved
from tidepool.llm.words import Words, mix, text_blocks
from tidepool.session import read_table

SHINGLE_WORDS = 5
#: Sets from this size on are looked up by half of their shingles, which is ample to
#: tell whether a quarter of them is found nowhere else.
HALVED_FROM = 300
#: Shingles gathered before a task passes them on; bounds a worker's memory.
GATHERED = 1_000_000
#: Sets in one leaf of a meeting place.
LEAF = 1024
PIVOTS = 6
#: Meeting places of a set that travel with it, to tell where it met another before.
FIRST_PLACES = 16
#: Bits of the fixed-size map (16 MB) of the sets that stay after the first step.
MAP_BITS = 27

_HALF = np.uint64(1 << 63)


def _shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    runs, first, counts = Words(texts, lower=True).windows(SHINGLE_WORDS)
    return [np.unique(runs[f:f + c]) for f, c in zip(first, counts)]


def _set_key(shingles: np.ndarray) -> int:
    """64-bit fingerprint of a set of shingles."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _lower_half(shingles: np.ndarray) -> np.ndarray:
    return shingles[:np.searchsorted(shingles, _HALF)]


def _may_meet_halved(size: int) -> bool:
    """Whether a set of this size can link with one that is looked up by half of its shingles."""
    return 4 * size >= 3 * HALVED_FROM


def _tested(shingles: np.ndarray) -> np.ndarray:
    """The shingles that every set of similar size is known to report."""
    return _lower_half(shingles) if _may_meet_halved(len(shingles)) else shingles


def _describe_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches):
        sets = _shingle_sets(texts)
        yield pa.record_batch({
            "doc_id": rows.column("doc_id"),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_key": pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
            "n_tested": pa.array([len(_tested(s)) for s in sets], pa.int64()),
        })


def _report_shingles(parts: int):
    """Send each shingle, with the set it is from, to the partition of its hash range.

    Within a range 32 bits tell shingles apart; the rare pair that they confuse only
    lets a set stay that could have left.
    """
    width = np.uint64((1 << 64) // parts + 1)
    scale = np.uint64(int(width) >> 32) + np.uint64(1)

    def packed(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        keys = np.fromiter(sets, np.int64, len(sets))
        owner = np.repeat(np.arange(len(keys)), [len(s) for s in sets.values()])
        shingles = np.concatenate(list(sets.values()))
        order = np.argsort(shingles)
        shingles, owner = shingles[order], owner[order]
        part, start = np.unique(shingles // width, return_index=True)
        rows = {"part": part.astype(np.int32), "shingles": [], "owners": [], "keys": []}
        for a, b in zip(start, [*start[1:], len(shingles)]):
            own, index = np.unique(owner[a:b], return_inverse=True)
            rows["shingles"].append((shingles[a:b] % width // scale).astype(np.uint32).tobytes())
            rows["owners"].append(index.astype(np.uint16).tobytes())
            rows["keys"].append(keys[own].tobytes())
        return pa.record_batch({"part": pa.array(rows.pop("part"))}
                               | {k: pa.array(v, pa.binary()) for k, v in rows.items()})

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}
        held = 0
        for _, texts in text_blocks(batches):
            for s in _shingle_sets(texts):
                if len(s):
                    sets[_set_key(s)] = _lower_half(s) if len(s) >= HALVED_FROM else s
                    held += len(sets[_set_key(s)])
                if held >= GATHERED or len(sets) == 1 << 16:
                    yield packed(sets)
                    sets, held = {}, 0
        if held:
            yield packed(sets)

    return step


def _column_arrays(batches: Iterable[pa.RecordBatch], **kinds: type) -> list[list[np.ndarray]]:
    """The packed arrays of each binary column, row by row; at least one, empty, array each."""
    out = [[np.zeros(0, kind)] for kind in kinds.values()]
    for batch in batches:
        for found, (name, kind) in zip(out, kinds.items()):
            found.extend(np.frombuffer(x, kind) for x in batch.column(name).to_pylist())
    return out


def _count_shared(parts: int):
    """Of one hash range: per set, how many of its shingles another set has too.

    The counts are packed by range of the sets' keys, for ``_sum_shared``.
    """
    width = np.uint64((1 << 64) // parts + 1)

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, owners, keys = _column_arrays(batches, shingles=np.uint32, owners=np.uint16, keys=np.int64)
        shingle, key = np.concatenate(shingles), np.concatenate([k[o] for k, o in zip(keys, owners)])
        if not len(shingle):
            return
        order = np.argsort(shingle)
        shingle, key = shingle[order], key[order]
        start = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
        several = np.maximum.reduceat(key, start) != np.minimum.reduceat(key, start)
        found, n = np.unique(key[np.repeat(several, np.diff([*start, len(key)]))].view(np.uint64), return_counts=True)
        part, start = np.unique(found // width, return_index=True)
        yield pa.record_batch({
            "part": pa.array(part.astype(np.int32)),
            "keys": pa.array([x.tobytes() for x in np.split(found, start[1:])][:len(part)], pa.binary()),
            "counts": pa.array([x.astype(np.uint32).tobytes() for x in np.split(n, start[1:])][:len(part)], pa.binary())})

    return step


def _sum_shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts = _column_arrays(batches, keys=np.int64, counts=np.uint32)
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)
    yield pa.record_batch({"set_key": pa.array(found), "n_shared": pa.array(total)})


def _packed_point(shingles: np.ndarray) -> bytes:
    """Size of a set and its point, in as many bytes a group as the largest count needs."""
    counts = count_vector(shingles)
    return np.uint32(len(shingles)).tobytes() + counts.astype(np.min_scalar_type(counts.max())).tobytes()


def _build_points(stays):
    """Points and shingles of the texts whose set is marked in the broadcast map ``stays``."""

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = stays.value
        for rows, texts in text_blocks(batches):
            out = []
            for doc_id, s in zip(rows.column("doc_id").to_pylist(), _shingle_sets(texts)):
                if len(s):
                    key = _set_key(s)
                    bit = key & ((1 << MAP_BITS) - 1)
                    if marks[bit >> 6] >> np.uint64(bit & 63) & np.uint64(1):
                        out.append((doc_id, key, _packed_point(s), s.tobytes()))
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*out), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                    names=["doc_id", "set_key", "point", "shingles"])

    return step


def _list_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shingle; ``half`` tells lists of whole sets from lists of their lower half."""
    for batch in batches:
        for key, s in zip(batch.column("set_key").to_pylist(), batch.column("shingles").to_pylist()):
            shingles = np.frombuffer(s, np.uint64)
            lists = [(False, shingles)] if len(shingles) < HALVED_FROM else []
            if _may_meet_halved(len(shingles)):
                lists.append((True, _lower_half(shingles)))
            for half, listed in lists:
                n = len(listed)
                yield pa.record_batch({
                    "shingle": pa.array(listed.view(np.int64)), "half": pa.array(np.full(n, half)),
                    "set_key": pa.array(np.full(n, key, np.int64)),
                    # a link allows a quarter of the set to be missing
                    "needed": pa.array(np.full(n, len(shingles) // 4 + 1 - n, np.int32))})


def _points_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Group counts and sizes of packed points."""
    packed = column.to_pylist()
    counts = np.empty((len(packed), GROUPS), np.int32)
    for row, point in zip(counts, packed):
        row[:] = np.frombuffer(point, f"u{len(point) // GROUPS}", offset=4)
    return counts, np.array([int.from_bytes(point[:4], "little") for point in packed], np.int64)


def _bounded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose summed coordinate minima allow a link."""
    for batch in batches:
        for at in range(0, batch.num_rows, 8192):
            part = batch.slice(at, 8192)
            (a, size_a), (b, size_b) = _points_of(part.column("point_a")), _points_of(part.column("point_b"))
            keep = may_link(np.minimum(a, b).sum(axis=1), size_a, size_b)
            yield part.select(["a", "b"]).filter(pa.array(keep))


def _verified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose shingles have a Jaccard similarity of 0.75 or more."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
            a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= 75 * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _first_places(column: pa.Array) -> np.ndarray:
    out = np.full((len(column), FIRST_PLACES), np.iinfo(np.int64).max)
    for row, places in zip(out, column.to_pylist()):
        row[:len(places)] = places
    return out


def _join_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search an R-tree of one leaf's points with those of another.

    Two sets may share many places.  Where both are known to have met in a smaller one, they
    are left out, so that a pair comes out once or a few times, and always in its smallest.
    """
    for batch in batches:
        for place, left, right in zip(batch.column("place").to_pylist(), batch.column("left"), batch.column("right")):
            (counts, sizes), (tree_counts, tree_sizes) = (_points_of(side.values.field("point")) for side in (left, right))
            key_a, key_b = (side.values.field("set_key").to_numpy() for side in (left, right))
            part_a, part_b = (side.values.field("component").to_numpy() for side in (left, right))
            met_a, met_b = (_first_places(side.values.field("firsts")) for side in (left, right))
            q, p = CountTree(tree_counts, tree_sizes).candidates(counts, sizes)
            apart = part_a[q] != part_b[p]
            q, p = q[apart], p[apart]
            for at in range(0, len(q), 4096):
                a, b = q[at:at + 4096], p[at:at + 4096]
                before = (met_a[a][:, :, None] == met_b[b][:, None, :]) & (met_a[a] < place)[:, :, None]
                new = ~before.any(axis=(1, 2))
                yield pa.record_batch({"a": pa.array(key_a[a[new]]), "b": pa.array(key_b[b[new]])})


def _with_both(pairs: DataFrame, points: DataFrame, column: str) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(points.select(F.col("set_key").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs.select("a", "b", f"{column}_a", f"{column}_b")


def _links(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """The pairs of sets that really are linked."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()
    near = map_arrow(_with_both(pairs, points, "point"), _bounded, "a long, b long")
    return map_arrow(_with_both(near, points, "shingles"), _verified, "a long, b long")


def _linkable(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Points and shingles of the sets that have few enough shingles of their own."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    reports = map_arrow(docs.select("text"), _report_shingles(parts),
                        "part int, shingles binary, owners binary, keys binary")
    counts = map_arrow(reports.repartitionById(parts, "part").drop("part"), _count_shared(parts),
                       "part int, keys binary, counts binary")
    shared = map_arrow(counts.repartitionById(parts, "part").drop("part"), _sum_shared, "set_key long, n_shared long")
    chosen = (sets.where("set_key is not null and doc_id is not null").groupBy("set_key")
              .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"), F.max("n_tested").alias("n_tested"))
              .join(shared, "set_key").where("4 * (n_tested - n_shared) <= n").select("set_key", "doc_id"))
    chosen = saved(chosen, "linkable")
    found = map_arrow(docs, _build_points(_marked(chosen)), "doc_id long, set_key long, point binary, shingles binary")
    return saved(found.join(chosen, ["doc_id", "set_key"], "left_semi").dropDuplicates(["set_key"]), "points")


def _marked(chosen: DataFrame):
    """Broadcast map with one bit set for each chosen set; its size is fixed by MAP_BITS."""
    bit = F.col("set_key").bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    words = (chosen.groupBy(F.shiftright(bit, 6).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(set_key & 63 as int))")).alias("bits")).toArrow())
    marks = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    marks[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return chosen.sparkSession.sparkContext.broadcast(marks)


def _meeting_places(points: DataFrame) -> DataFrame:
    """(shingle, half, set_key): each set under the rarest of its shingles, by pigeonhole
    enough of them that two linked sets have one in common."""
    listed = map_arrow(points.select("set_key", "shingles"), _list_shingles,
                       "shingle long, half boolean, set_key long, needed int")
    frequency = listed.groupBy("shingle", "half").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    of_set = Window.partitionBy("set_key", "half")
    return saved(listed.join(frequency, ["shingle", "half"])
                 .withColumn("n_common", F.count("*").over(of_set))
                 .withColumn("rank", F.row_number().over(of_set.orderBy("n_sets", "shingle")))
                 .where("rank <= needed + n_common")
                 .select(F.xxhash64("shingle", "half").alias("place"), "set_key"), "places")


def _pivots() -> Column:
    """The pivots of a meeting place; each is drawn from all sets, so some may coincide."""
    return F.array_distinct(F.array(*(F.min_by("set_key", F.xxhash64("set_key", F.lit(i))) for i in range(PIVOTS))))


def _pivot_pairs(places: DataFrame) -> DataFrame:
    pivots = places.groupBy("place").agg(F.count("*").alias("n"), _pivots().alias("pivots"))
    return (places.join(pivots.where("n > 1"), "place")
            .select(F.col("set_key").alias("a"), F.explode("pivots").alias("b")))


def _leaf_pairs(places: DataFrame, components: DataFrame, points: DataFrame) -> DataFrame:
    """Pairs of sets that meet and are in different components, if the R-tree lets them pass."""
    placed = (places.join(components.withColumnRenamed("node", "set_key"), "set_key", "left")
              .withColumn("component", F.coalesce("component", "set_key")))
    open_places = (placed.groupBy("place")
                   .agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"),
                        F.min_by("component", F.xxhash64("set_key")).alias("main"),
                        F.bit_xor(F.xxhash64("set_key")).alias("members"), F.size(_pivots()).alias("n_pivots"))
                   # with at most one set that is no pivot, every pair has been compared
                   .where("low <> high and n > n_pivots + 1")
                   .groupBy("members", "n").agg(F.min(F.struct("place", "main")).alias("one"))
                   .select("one.*", "n"))
    firsts = places.groupBy("set_key").agg(F.slice(F.sort_array(F.collect_list("place")), 1, FIRST_PLACES).alias("firsts"))
    leaves = (placed.join(open_places, "place")
              .withColumn("aside", F.col("component") != F.col("main"))
              .withColumn("leaf", F.pmod(F.xxhash64("set_key"), F.ceil(F.col("n") / LEAF)))
              .join(points.select("set_key", "point").join(firsts, "set_key"), "set_key")
              .groupBy("place", "aside", "leaf")
              .agg(F.collect_list(F.struct("set_key", "component", "point", "firsts")).alias("members")))
    leaves = saved(leaves, "leaves")
    left = leaves.where("aside").select("place", F.col("leaf").alias("l"), F.col("members").alias("left"))
    right = leaves.select("place", F.col("leaf").alias("r"), "aside", F.col("members").alias("right"))
    return map_arrow(left.join(right, "place").where("not aside or l <= r").select("place", "left", "right"),
                     _join_leaves, "a long, b long")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id long, text string) -> doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that links reach from the document, itself
    included.  A null or empty text, or one without words, has no shingles and no link.
    Repeated rows each give a row; rows with a null doc_id keep a null component_id and
    link nothing.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sets = saved(map_arrow(docs, _describe_sets, "doc_id long, n_shingles long, set_key long, n_tested long"), "sets")
    points = _linkable(docs, sets)
    places = _meeting_places(points)
    links = saved(_links(_pivot_pairs(places), points), "links")
    components = connected_components(links)
    more = saved(_links(_leaf_pairs(places, components, points), points), "links")
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))
    firsts = (sets.where("set_key is not null and doc_id is not null").groupBy("set_key")
              .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
              .join(components.withColumnRenamed("node", "set_key"), "set_key", "left"))
    lowest = firsts.where("component is not null").groupBy("component").agg(F.min("first_id").alias("lowest"))
    grouped = (firsts.where("copies > 1 or component is not null").join(lowest, "component", "left")
               .select("set_key", F.coalesce("lowest", "first_id").alias("lowest")))
    return (sets.join(saved(grouped, "groups"), "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("lowest", "doc_id")).alias("component_id")))


def documents_near_copies(spark, folder: str) -> DataFrame:
    """Near-copy groups of the whole ``documents`` table."""
    return near_copy_groups(read_table(spark, folder, "documents"))
