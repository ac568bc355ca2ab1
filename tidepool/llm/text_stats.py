"""Statistics of whole texts, for quality rules and the quality classifier."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidepool.llm.scratch import map_arrow
from tidepool.llm.words import Words, char_counts, text_blocks


def _table(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


_CHAR_START = (np.arange(256) & 0xC0) != 0x80
_WORD_CHAR = _CHAR_START & ~_table(" \t\n\v\f\r")
_COUNTED = {
    "word_chars": _WORD_CHAR,
    "n_symbols": _table("#*$%&|<>"),
    "n_bars": _table("|"),
    "n_exclamations": _table("!"),
    "n_digits": _table("0123456789"),
    "n_upper": (np.arange(256) >= 65) & (np.arange(256) <= 90),
    "n_lower": (np.arange(256) >= 97) & (np.arange(256) <= 122),
    "n_stops": _table(".?!"),
}
#: Words in the windows by which vocabulary is measured, so that it does not depend on a text's length.
WINDOW_WORDS = 1000
#: Columns of ``document_stats``, all long.  The last two sum over all windows of consecutive
#: words, or the whole of a shorter text: their words, and the distinct ones of each.
STATS = ("n_words", *_COUNTED, "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_long_words",
         "n_window_words", "n_window_distinct")


def _repeats(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per value, whether its text has it more than once, and whether it had it before."""
    if not len(values):
        return np.zeros(0, bool), np.zeros(0, bool)
    order = np.lexsort((values, owner))
    v, o = values[order], owner[order]
    same = np.concatenate([[False], (v[1:] == v[:-1]) & (o[1:] == o[:-1])])
    several, before = np.empty(len(v), bool), np.empty(len(v), bool)
    before[order] = same
    several[order] = same | np.concatenate([same[1:], [False]])
    return several, before


def _window_distinct(values: np.ndarray, owner: np.ndarray, place: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text, the distinct words of each window, summed: a word counts where it is the window's first of its kind."""
    order = np.lexsort((place, values, owner))
    v, o, at = values[order], owner[order], place[order]
    earlier = np.full(len(v), -1)
    same = np.flatnonzero((v[1:] == v[:-1]) & (o[1:] == o[:-1])) + 1
    earlier[same] = at[same - 1]
    size = np.minimum(counts, WINDOW_WORDS)[o]
    windows = np.minimum(at, counts[o] - size) - np.maximum(earlier, at - size)
    total = np.zeros(len(counts), np.int64)
    np.add.at(total, o, np.maximum(windows, 0))
    return total


def text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """The columns of STATS for an Arrow array of texts without nulls."""
    words = Words(texts)
    n = len(words.offsets) - 1
    out = {"n_words": words.counts}
    for name, wanted in _COUNTED.items():
        out[name] = char_counts(words.data, words.offsets, wanted)

    # lines with a word; one equals an earlier one if its bytes do
    feeds = np.flatnonzero(words.data == 10)
    start = np.unique(np.concatenate([words.offsets[:-1], feeds + 1]))
    start = start[start < len(words.data)]
    start = start[words.data[start] != 10]
    end = np.unique(np.concatenate([words.offsets[1:], feeds]))
    end = end[np.searchsorted(end, start, side="right")]
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    owner = words.text_of(start)
    _, before = _repeats(words.span_hashes(start, end), owner)
    out["n_lines"] = np.bincount(owner, minlength=n)
    out["n_dup_lines"] = np.bincount(owner[before], minlength=n)

    # words inside a 3-word window that the text has twice or more
    runs, _, _ = words.windows(3)
    owner = np.repeat(np.arange(n), words.counts)
    place = np.arange(len(runs)) - np.repeat(words.first, words.counts)
    full = np.flatnonzero(place <= np.repeat(words.counts, words.counts) - 3)
    several, _ = _repeats(runs[full], owner[full])
    covered = np.zeros(len(runs) + 1, dtype=np.int32)
    np.add.at(covered, full[several], 1)
    np.subtract.at(covered, full[several] + 3, 1)
    out["n_repeat_words"] = np.bincount(owner[np.cumsum(covered)[:-1] > 0], minlength=n)
    _, before = _repeats(words.hashes, owner)
    out["n_distinct_words"] = np.bincount(owner[~before], minlength=n)
    size = np.minimum(words.counts, WINDOW_WORDS)
    out["n_window_words"] = size * (words.counts - size + 1)
    out["n_window_distinct"] = _window_distinct(words.hashes, owner, place, words.counts)
    out["n_long_words"] = np.bincount(owner[words.end - words.start > 15], minlength=n)
    return out


def _step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches):
        found = text_stats(texts)
        yield pa.record_batch({"doc_id": rows.column("doc_id")}
                              | {k: pa.array(found[k].astype(np.int64)) for k in STATS})


def document_stats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id long, text) -> doc_id and the columns of STATS, a row per row.

    A null text counts as empty: all its statistics are 0.
    """
    return map_arrow(docs.select("doc_id", "text"), _step,
                     "doc_id long, " + ", ".join(f"{k} long" for k in STATS))
