"""Main text of web pages, selected by how much text each line has for its tags.

One pass over the parser's events cuts a page into lines, one per block element, each
with its text, its number of tags and the containers it is in.  The ratio of text to
tags is smoothed over neighbouring lines, a threshold separates text from boilerplate,
and the container that holds the dense lines is the article.  All of its lines are kept,
short ones too, except for parts that say what else they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidepool.llm.scratch import map_arrow
from tidepool.session import read_table

BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
CONTAINERS = frozenset("article body center details div main section table tbody td tr".split())
#: Elements that never hold article text.
LEFT_OUT = frozenset("""aside audio button canvas datalist dialog fieldset footer form head iframe menu nav noscript
object script select style svg template textarea title video""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark a part as something else than the article.
OTHER_PARTS = re.compile(r"""(?:^|[\s_-])(?:ads?|adverts?|advertisement|alert|banner|breadcrumbs?|comments?|complementary
|contentinfo|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo
|promoted|related|replies|reply|search|share|sharing|sidebar|signup|social|sponsored|sponsor|subscribe|toolbar|widget)
(?:$|[\s_-])""".replace("\n", ""), re.IGNORECASE)
SMOOTHING_LINES = 1.0
#: A container is the article if it holds this share of the dense text.
ARTICLE_SHARE = 0.9


class _Lines(HTMLParser):
    """Collects lines as [text parts, tags, path of containers]."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []
        self.path: tuple[int, ...] = ()
        self.kinds: list[str] = []
        self.hidden = 0
        self.lines: list[list] = [[[], 1, ()]]

    def _cut(self) -> None:
        if self.lines[-1][0]:
            self.lines.append([[], 0, ()])

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._cut()
        self.lines[-1][1] += 1
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        inside = any(self.kinds[i] in ("article", "main") for i in self.path)
        # the id of a heading only repeats its words
        named = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
        marks = " ".join(v for k, v in attrs if k in named and v)
        hides = (tag in LEFT_OUT or (tag == "header" and not inside)
                 or (tag not in ("html", "body", "article", "main") and bool(OTHER_PARTS.search(marks))))
        if hides or tag in CONTAINERS:
            self.open.append((tag, len(self.path), hides))
            self.hidden += hides
            if tag in CONTAINERS:
                self.path += (len(self.kinds),)
                self.kinds.append(tag)
        elif self.hidden:
            self.open.append((tag, len(self.path), False))

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self._cut()
        self.lines[-1][1] += 1
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.hidden -= sum(x[2] for x in self.open[at:])
                self.path = self.path[:self.open[at][1]]
                del self.open[at:]
                return

    def handle_data(self, data):
        if not self.hidden:
            line = self.lines[-1]
            if not line[0]:
                line[2] = self.path
            line[0].append(data)


def main_text(html: str) -> str:
    """The article's blocks, joined by line feeds; '' if the page has none."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    lines = [(" ".join("".join(parts).split()), tags, path) for parts, tags, path in parser.lines]
    lines = [x for x in lines if x[0]]
    if not lines:
        return ""
    size = np.array([len(text) for text, _, _ in lines], dtype=float)
    ratio = size / np.array([max(tags, 1) for _, tags, _ in lines])
    reach = int(3 * SMOOTHING_LINES)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING_LINES) ** 2)
    smooth = np.convolve(np.pad(ratio, reach, mode="edge"), kernel / kernel.sum(), mode="valid")
    dense = np.where(smooth >= min(smooth.std(), smooth.max()), size, 0.0)

    weight: dict[int, float] = {}
    for (_, _, path), w in zip(lines, dense):
        for part in path:
            weight[part] = weight.get(part, 0.0) + w
    named = [i for i in weight if parser.kinds[i] in ("article", "main")]
    chosen = max(named, key=lambda i: (weight[i], -i), default=None)
    if chosen is None or weight[chosen] < 0.5 * dense.sum():
        # the innermost container that still holds nearly all of the dense text
        whole = [i for i, w in weight.items() if w >= ARTICLE_SHARE * dense.sum()]
        chosen = max(whole, default=None)
    return "\n".join(text for text, _, path in lines if chosen is None or chosen in path)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) -> page_id, url, text, n_chars, a row per row.

    Character references are decoded and white space inside a block becomes one space.
    A null or empty page has the text '' and 0 characters.
    """
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = batch.slice(at, 64)
                texts = [main_text(x.as_py() or "") for x in rows.column("html")]
                yield pa.record_batch({
                    "page_id": rows.column("page_id"), "url": rows.column("url"), "text": pa.array(texts, pa.string()),
                    "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return map_arrow(pages.select("page_id", "url", "html"), step, "page_id long, url string, text string, n_chars long")


def pages_main_text(spark, folder: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_main_text(read_table(spark, folder, "pages"))
