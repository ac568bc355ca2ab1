"""Personal data in texts: known formats, and variants that a span model recognises.

The known formats are patterns with a check.  They also label examples for a semi-Markov
conditional random field: it scores whole candidate spans by their features and finds,
by dynamic programming over spans of bounded length, the best boundaries and types
together.  The model reads the stretches around digits and @ that the patterns left over
and adds what it finds there.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.scratch import bounded_sample, map_arrow
from tidepool.session import read_table

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    # the look-behind keeps the search linear in long runs of digits
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: The email pattern from its @ on, and what may stand before it.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Stretches that the model reads: a chunk with an @, or digits with what joins them.
STRETCH = re.compile(r"[^\s@]{1,64}@[^\s@]{1,64}|[+(]?[0-9][0-9 ()./+-]{5,60}[0-9]")
TOKEN = re.compile(r"[0-9]+|[^\W0-9_]+|[\W_]")
#: Tokens in one span at most.
SPAN_TOKENS = 14
#: Texts, and stretches of them, that the model learns from at most.
TRAINING_TEXTS, TRAINING_STRETCHES = 20_000, 4_000
STEPS, RATE, DECAY = 60, 1.0, 1e-3
#: A span is added if it is this much likelier, as a log ratio, than leaving it out.
ADD_FROM = 2.0

Span = tuple[int, int, int]


def _passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _valid(kind: str, match: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        parts = [p.lstrip("0") or "0" for p in match.split(".")]
        return all(len(p) <= 3 and int(p) <= 255 for p in parts)
    digits = re.sub("[^0-9]", "", match)
    return 16 <= len(digits) <= 19 and _passes_luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The matches of the email pattern, found from each @ outwards.

    Matching from the left would try every start of a long run without an @.
    """
    done = 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < domain.start():
            done = domain.end()
            yield start, done


def known_spans(text: str) -> list[Span]:
    """(kind, start, end) of the patterns' matches that pass their check, by kind."""
    found = [(KINDS.index("email"), start, end) for start, end in _emails(text)]
    for kind in KINDS[1:]:
        found += [(KINDS.index(kind), m.start(), m.end()) for m in PATTERNS[kind].finditer(text) if _valid(kind, m[0])]
    return found


def span_features(text: str, start: int, end: int) -> list[str]:
    """What the model sees of a candidate: its make-up as a whole, and its borders."""
    span = text[start:end]
    digits = re.sub("[^0-9]", "", span)
    groups = re.findall("[0-9]+", span)
    n = len(digits)
    size = "0" if not n else "1-6" if n < 7 else "7" if n == 7 else "8-12" if n < 13 else "13-15" if n < 16 else "16-19" if n < 20 else "20+"
    letters = any(c.isalpha() for c in span)
    out = ["bias", f"digits={size}", f"letters={letters}", f"plus={span[:1] == '+'}",
           f"brackets={'(' in span and ')' in span}",
           f"at={'@' in span and '.' in span.partition('@')[2].strip('.')}",
           f"quad={len(groups) == 4 and span.count('.') == 3 and all(len(g) < 4 and int(g) < 256 for g in groups)}",
           f"luhn={size}:{_passes_luhn(digits)}" if n >= 16 else "luhn=short",
           f"ends={span[:1].isalnum() or span[:1] in '+('},{span[-1:].isalnum()}",
           f"cut={text[start - 1:start].isalnum() or text[end:end + 1].isalnum()}"]
    return out + [f"{a}&{b}" for a, b in ((out[1], out[3]), (out[1], out[4]), (out[1], out[2]))]


class SpanModel:
    """Semi-Markov model over the tokens of a stretch; type 0 is a token outside any span."""

    def __init__(self):
        self.weights: dict[tuple[int, str], float] = {}

    def _scored(self, text: str):
        tokens = [m.span() for m in TOKEN.finditer(text)]
        spans = {}
        for i in range(len(tokens)):
            for j in range(i + 1, min(i + SPAN_TOKENS, len(tokens)) + 1):
                start, end = tokens[i][0], tokens[j - 1][1]
                if not (text[start].isspace() or text[end - 1].isspace()):
                    features = span_features(text, start, end)
                    spans[i, j] = features, [sum(self.weights.get((k, f), 0.0) for f in features) for k in range(len(KINDS))]
        return tokens, spans

    def decode(self, text: str) -> list[tuple[int, int, int, float]]:
        """The best spans, with the score of each over leaving its tokens outside."""
        tokens, spans = self._scored(text)
        best: list[tuple[float, tuple | None]] = [(0.0, None)]
        for j in range(1, len(tokens) + 1):
            options = [(best[j - 1][0], (j - 1, -1, 0.0))]
            for i in range(max(0, j - SPAN_TOKENS), j):
                if (i, j) in spans:
                    k = int(np.argmax(spans[i, j][1]))
                    options.append((best[i][0] + spans[i, j][1][k], (i, k, spans[i, j][1][k])))
            best.append(max(options, key=lambda x: x[0]))
        found, j = [], len(tokens)
        while j:
            i, k, score = best[j][1]
            if k >= 0:
                found.append((k, tokens[i][0], tokens[j - 1][1], score))
            j = i
        return found[::-1]

    def fit(self, examples: list[tuple[str, list[Span]]]) -> None:
        """Maximise the likelihood of the labelled spans by gradient ascent."""
        parsed = []
        for text, spans in examples:
            tokens, scored = self._scored(text)
            starts = {s: i for i, (s, _) in enumerate(tokens)}
            ends = {e: i + 1 for i, (_, e) in enumerate(tokens)}
            gold = [(starts.get(s), ends.get(e), k) for k, s, e in spans]
            if all((i, j) in scored for i, j, _ in gold):
                parsed.append((len(tokens), [(i, j, f) for (i, j), (f, _) in scored.items()], gold))
        names = sorted({f for _, spans, _ in parsed for _, _, fs in spans for f in fs})
        index = {f: i for i, f in enumerate(names)}
        weight = np.zeros((len(names), len(KINDS)))
        size = np.zeros_like(weight)
        for _, spans, _ in parsed:
            for s, (i, j, fs) in enumerate(spans):
                spans[s] = i, j, np.array([index[f] for f in fs])
        for _ in range(STEPS if parsed else 0):
            gradient = -DECAY * len(parsed) * weight
            for n, spans, gold in parsed:
                where = np.stack([f for _, _, f in spans]) if spans else np.zeros((0, 1), np.int64)
                score = weight[where].sum(axis=1)
                ahead, back = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
                ahead[0] = back[n] = 0.0
                total = np.logaddexp.reduce(score, axis=1)
                by_end, by_start = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
                for s, (i, j, _) in enumerate(spans):
                    by_end[j].append((i, total[s]))
                    by_start[i].append((j, total[s]))
                for j in range(1, n + 1):
                    ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + t for i, t in by_end[j])])
                for i in range(n - 1, -1, -1):
                    back[i] = np.logaddexp.reduce([back[i + 1], *(back[j] + t for j, t in by_start[i])])
                if spans:
                    first, last = (np.array(x) for x in zip(*((i, j) for i, j, _ in spans)))
                    chance = np.exp(score + (ahead[first] + back[last] - ahead[n])[:, None])
                    for i, j, k in gold:
                        chance[np.flatnonzero((first == i) & (last == j)), k] -= 1
                    np.subtract.at(gradient, where, chance[:, None, :])
            size += gradient**2
            weight += RATE * gradient / np.sqrt(size + 1e-9)
        self.weights = {(k, f): float(weight[i, k]) for f, i in index.items() for k in range(len(KINDS))}


def _outside(spans: list[Span], start: int, end: int) -> bool:
    return all(e <= start or end <= s for _, s, e in spans)


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches with the known spans inside, each stretch's make-up once."""
    seen = set()
    for batch in batches:
        for text in batch.column("text"):
            text = text.as_py() or ""
            known = known_spans(text)
            for m in STRETCH.finditer(text):
                low, high = max(0, m.start() - 1), min(len(text), m.end() + 1)
                inside = [(k, s - low, e - low) for k, s, e in known if low <= s and e <= high]
                make = re.sub("[0-9]", "9", re.sub("[a-z]+", "a", text[low:high]))
                if make not in seen:
                    seen.add(make)
                    yield pa.record_batch({"text": pa.array([text[low:high]]), "spans": pa.array([inside],
                                           pa.list_(pa.list_(pa.int32())))})


def train_span_model(docs: DataFrame) -> SpanModel:
    """A model from a bounded number of texts, labelled by the known formats."""
    rows = (map_arrow(bounded_sample(docs.select("doc_id", "text"), TRAINING_TEXTS).select("text"), _examples,
                      "text string, spans array<array<int>>").limit(TRAINING_STRETCHES).collect())
    model = SpanModel()
    examples = {}
    for r in rows:
        examples.setdefault(re.sub("[0-9]", "9", re.sub("[a-z]+", "a", r.text)), (r.text, [tuple(s) for s in r.spans]))
    model.fit([(t, [s for i, s in enumerate(spans) if _outside(spans[:i], *s[1:])]) for t, spans in
               list(examples.values())[:300]])
    return model


def all_spans(text: str, known: list[Span], model: SpanModel) -> list[Span]:
    """Known spans and those that the model adds outside them."""
    added, free = [], 0
    for start, end in [*sorted((s, e) for _, s, e in known), (len(text), len(text))]:
        for m in STRETCH.finditer(text, free, max(free, start)):
            # one more character on each side, unless a known span has it
            low, high = max(free, m.start() - 1), min(start, m.end() + 1)
            added += [(k, low + s, low + e) for k, s, e, score in model.decode(text[low:high]) if score >= ADD_FROM]
        free = max(free, end)
    return known + [s for i, s in enumerate(added) if _outside(known + added[:i], *s[1:])]


def _said(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in sorted(spans))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) -> doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    Spans are kind:start:end in code points, end exclusive, ordered by kind and then by
    start.  The counts and ``base_sha256`` cover the known formats; ``spans`` has the
    model's too.  Null and empty texts have none; repeated rows each give a row.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_span_model(docs))

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                known = known_spans(text)
                out.append((*(sum(s[0] == k for s in known) for k in range(len(KINDS))),
                            hashlib.sha256(_said(known).encode()).hexdigest(), _said(all_spans(text, known, model.value))))
            names = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
            types = [pa.int64()] * len(KINDS) + [pa.string()] * 2
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                                  names=["doc_id", *names])

    return map_arrow(docs.select("doc_id", "text"), step, "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS)
                     + ", base_sha256 string, spans string")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as <email>."""
    model = docs.sparkSession.sparkContext.broadcast(train_span_model(docs))

    def masked(text: str | None) -> str | None:
        if not text:
            return text
        parts, at = [], 0
        for k, start, end in sorted(all_spans(text, known_spans(text), model.value), key=lambda s: (s[1], -s[2])):
            if start >= at:
                parts += [text[at:start], f"<{KINDS[k]}>"]
            at = max(at, end)
        return "".join(parts) + text[at:]

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array([masked(t.as_py()) for t in batch.column("text")], pa.string()))

    return map_arrow(docs, step, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema))


def documents_personal_data(spark, folder: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return find_personal_data(read_table(spark, folder, "documents"))
