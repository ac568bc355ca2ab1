"""Token ids of a corpus in compressed binary form, in order of doc_id.

A folder holds three Parquet tables:

``codes``
    value, bits: the canonical Huffman code, made from the counts of all ids.
``blocks``
    Whole documents, in order, up to about ``BLOCK`` ids: their coded ids, the bit position
    of every 64th of them, and the documents' ids and ends.  Each block decodes by itself.
``parts``
    part, first: how many ids come before each run of blocks.

The files are ordinary Spark output: a lost task is simply written again, and any store that
Spark can reach will do.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.prefix_codes import STEP, PrefixCode, code_lengths
from tidepool.llm.scratch import map_arrow, saved
from tidepool.llm.words import Words, text_blocks
from tidepool.session import read_table, work_path

BLOCK = 1 << 18
#: Words that a worker remembers with their ids.
REMEMBERED = 2_000_000
#: Bytes of text that a worker encodes at once.
ENCODED_BYTES = 1 << 21
END_ID = 1

_BLOCKS = ("part int, first long, n_ids long, doc_ids array<long>, ends array<long>, "
           "positions binary, bits binary")


def _spread(start: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions start[i] to start[i] + counts[i] - 1 of every i, in one array."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + counts, counts)


class _WordEncoder:
    """Encodes each different word once, for tokenizers that take texts word by word.

    Words end at white space, and before a stop or comma after a letter.  A worker knows
    them by 64-bit hashes, whatever the case of A-Z.
    """

    #: Byte that stands between words that are encoded together.
    BETWEEN = 1
    _LETTERS, _STOPS = np.zeros(256, bool), np.zeros(256, bool)
    _LETTERS[[*range(65, 91), *range(97, 123)]] = _STOPS[[*b".,;:!?"]] = True

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer
        self._between = self._encode(bytes([self.BETWEEN]))
        self._forget()

    def _forget(self) -> None:
        self._at: dict[int, int] = {}
        self._flat, self._counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode(self, text: bytes) -> np.ndarray:
        found = self._tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
        return np.array(found[0].ids, np.uint32)

    def _learn(self, hashes: list[int], words: list[bytes]) -> None:
        """Add words that are not known yet."""
        joinable = [len(self._between) == 1 and self.BETWEEN not in w for w in words]
        together = [i for i, ok in enumerate(joinable) if ok]
        alone = [i for i, ok in enumerate(joinable) if not ok]
        flat, counts, between = [self._flat], [self._counts], b" %c " % self.BETWEEN
        for at in range(0, len(together), 1000):
            ids = self._encode(between.join([*(words[i] for i in together[at:at + 1000]), b""]))
            ends = np.flatnonzero(ids == self._between[0])
            flat.append(np.delete(ids, ends))
            counts.append(np.diff(ends, prepend=-1) - 1)
        for i in alone:
            flat.append(self._encode(words[i]))
            counts.append(np.array([len(flat[-1])]))
        self._at.update(zip([hashes[i] for i in together + alone], range(len(self._at), len(self._at) + len(words))))
        self._flat, self._counts = np.concatenate(flat), np.concatenate(counts)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each text has."""
        words = Words(texts, lower=True)
        data = words.data
        stops = np.flatnonzero(self._STOPS[data[1:]] & self._LETTERS[data[:-1]]) + 1
        stops = stops[~np.isin(stops, words.offsets)]
        start, end = np.sort(np.concatenate([words.start, stops])), np.sort(np.concatenate([words.end, stops]))
        hashes, first, word = np.unique(words.span_hashes(start, end), return_index=True, return_inverse=True)
        if len(self._at) > REMEMBERED:
            self._forget()
        hashes = hashes.tolist()
        new = [i for i, h in enumerate(hashes) if h not in self._at]
        raw = data.tobytes()
        self._learn([hashes[i] for i in new], [raw[a:b] for a, b in zip(start[first[new]], end[first[new]])])
        word = np.fromiter(map(self._at.__getitem__, hashes), np.int64, len(hashes))[word]
        counts = self._counts[word]
        ids = self._flat[_spread((np.cumsum(self._counts) - self._counts)[word], counts)]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(ends[np.searchsorted(start, words.offsets)])


class _TextEncoder:
    """Encodes whole texts, for any tokenizer."""

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.fromiter(map(len, ids), np.int64, len(ids))


def takes_words(tokenizer) -> bool:
    """Whether a text has the ids of its words in turn, in upper or lower case alike."""
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    words = "Some words , ( and ) 12 m\u00f6re \u4e00 e\u0301 X ? 'Tis you 'll ...".split()
    apart = [i for word in words for i in ids(word)]
    return apart == ids("\n " + "  ".join(words)) == ids(" ".join(words).swapcase()) and ids("Go, on.") == ids("go , on .")


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> _WordEncoder | _TextEncoder:
    """Kept by the worker from task to task, with the words it knows."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    return (_WordEncoder if takes_words(tokenizer) else _TextEncoder)(tokenizer)


def _encode_texts(tokenizer_json, end_id: int, small: bool):
    """Ids of each text and the end id, as 16-bit numbers if ``small``, else as 32-bit ones."""

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = _encoder(tokenizer_json.value)
        for rows, texts in text_blocks(batches, size=ENCODED_BYTES):
            ids, counts = encode(texts)
            ids = np.insert(ids, np.cumsum(counts), end_id).astype(np.uint16 if small else np.uint32)
            ends = np.concatenate([[0], np.cumsum(counts + 1)])
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"),
                "ids": pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())})

    return step


def _count_ids(kind: type):
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            n = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind), minlength=len(total))
            n[:len(total)] += total
            total = n
        value = np.flatnonzero(total)
        yield pa.record_batch({"value": pa.array(value), "n": pa.array(total[value])})

    return step


def _write_blocks(kind: type, values: np.ndarray, lengths: np.ndarray):
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, first = PrefixCode(values, lengths), TaskContext.get().partitionId(), 0
        held: list[tuple[int, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            ids = np.concatenate([x for _, x in held])
            bits, positions = code.encode(ids)
            row = (part, first, len(ids), [d for d, _ in held], np.cumsum([len(x) for _, x in held]).tolist(),
                   positions.tobytes(), bits)
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary())
            return pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds)],
                                   names=["part", "first", "n_ids", "doc_ids", "ends", "positions", "bits"])

        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                held.append((doc_id, np.frombuffer(ids.as_buffer(), kind)))
                size += len(held[-1][1])
                if size >= BLOCK:
                    yield block()
                    first, size, held = first + size, 0, []
        if held:
            yield block()

    return step


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id long, text string) and write their ids to the new folder ``path``.

    ``tokenizer_file`` is a JSON file of the tokenizers library, which the driver reads.  Each
    document ends with ``end_id``; a null or empty text has only that.  Documents lie in
    ascending order of doc_id, those without one first, and repeated rows side by side.
    Other columns are left out.  An empty table gives empty files.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    small = max(Tokenizer.from_str(text).get_vocab_size() - 1, end_id) < 1 << 16
    kind = np.uint16 if small else np.uint32
    encoded = saved(map_arrow(docs.select("doc_id", "text"), _encode_texts(spark.sparkContext.broadcast(text), end_id, small),
                              "doc_id long, ids binary"), "token-ids")
    # no more rows than the vocabulary has entries
    counts = (map_arrow(encoded.select("ids"), _count_ids(kind), "value long, n long")
              .groupBy("value").agg(F.sum("n").alias("n")).orderBy("value").toArrow())
    values, lengths = counts.column("value").to_numpy(), code_lengths(counts.column("n").to_numpy())
    (spark.createDataFrame(pa.table({"value": values, "bits": lengths.astype(np.int32)}))
     .coalesce(1).write.parquet(f"{path}/codes"))
    # rows of a repeated doc_id may lie in several partitions
    order = [F.col("doc_id"), F.crc32("ids")]
    (map_arrow(encoded.repartitionByRange(*order).sortWithinPartitions(*order), _write_blocks(kind, values, lengths), _BLOCKS)
     .write.parquet(f"{path}/blocks"))
    # one row for each task that wrote blocks
    parts = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
     .coalesce(1).write.parquet(f"{path}/parts"))


def _code(spark: SparkSession, path: str) -> tuple[np.ndarray, np.ndarray]:
    codes = spark.read.parquet(f"{path}/codes").toArrow()
    return codes.column("value").to_numpy(), codes.column("bits").to_numpy()


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks, with ``start``: how many ids come before each in the whole corpus."""
    parts = spark.read.parquet(f"{path}/parts").withColumnRenamed("first", "before")
    return (spark.read.parquet(f"{path}/blocks").join(F.broadcast(parts), "part")
            .withColumn("start", F.col("before") + F.col("first")).drop("part", "before", "first"))


def _read_documents(values: np.ndarray, lengths: np.ndarray):
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = PrefixCode(values, lengths)
        for batch in batches:
            for row in batch.to_pylist():
                ids = code.decode(row["bits"], np.frombuffer(row["positions"], np.uint32), row["n_ids"])
                ends = np.array(row["ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.record_batch({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(row["start"] + starts),
                    "n_tokens": pa.array(ends - starts),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

    return step


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids before it in the corpus), n_tokens and ids.

    ``ids`` are unsigned 32-bit numbers, lowest byte first, and include the end id.
    """
    return map_arrow(_blocks(spark, path), _read_documents(*_code(spark, path)),
                     "doc_id long, start long, n_tokens long, ids binary")


def _read_span(values: np.ndarray, lengths: np.ndarray, start: int, end: int):
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = PrefixCode(values, lengths)
        for batch in batches:
            for row in batch.to_pylist():
                a, b = max(start - row["start"], 0), min(end - row["start"], row["n_ids"])
                skipped = a // STEP
                positions = np.frombuffer(row["positions"], np.uint32)[skipped:-(-b // STEP)]
                ids = code.decode(row["bits"], positions, b - skipped * STEP)[a - skipped * STEP:]
                yield pa.record_batch({"start": pa.array([row["start"] + a]), "ids": pa.array([ids.tobytes()], pa.binary())})

    return step


def read_token_span(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """The ids numbered ``start`` to before ``end`` in the whole corpus, one row (start, ids) per block.

    Decodes only from the nearest noted bit position on.
    """
    blocks = _blocks(spark, path).where((F.col("start") < end) & (F.col("start") + F.col("n_ids") > start))
    return map_arrow(blocks.select("start", "n_ids", "positions", "bits"),
                     _read_span(*_code(spark, path), start, end), "start long, ids binary")


def documents_token_files(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token files and describe what they hold.

    ``ids_crc32`` is the checksum of a document's ids.
    """
    path = work_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path,
                      tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
