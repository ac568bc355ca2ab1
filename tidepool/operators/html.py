"""One lenient HTML pass per page, run in Arrow batches with ``mapInArrow``.

Pages hold unclosed tags, entities and markup-like text inside scripts, so regular
expressions on the raw text are not enough.  The pass uses the standard library's
``html.parser`` (script and style content is raw text, entities are decoded) and a
small element stack that closes unclosed elements the way a browser does: an end
tag closes back to the nearest open element of that name, and void elements never
open.  One pass extracts everything the page jobs need, so each page is parsed once
per job and only the extracted fields travel on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from tidepool.session import ship_package

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
        "track", "wbr"}
# A paragraph left open ends where one of these begins.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2",
                  "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
# Elements that the end tag of a smaller element, such as span, cannot close.
BLOCKS = ENDS_PARAGRAPH | {"body", "button", "caption", "center", "dd", "details", "dt", "figcaption", "figure", "head", "html",
                           "iframe", "li", "noscript", "object", "script", "select", "style", "summary", "tbody", "td",
                           "template", "textarea", "tfoot", "th", "thead", "title", "tr"}
# Elements that end at their end tag even if a block was opened inside, which stays open.
FORMATTING = {"b", "big", "code", "em", "font", "i", "nobr", "s", "small", "strike", "strong", "tt", "u"}
CONTENT_ID = "mw-content-text"
CATLINKS_ID = "mw-normal-catlinks"
# Elements whose text is left out of the content text.
CONTENT_SKIP = {"script", "style", "sup", "ref"}
# Elements whose text is left out of the whole-document text.
DOCUMENT_SKIP = {"script", "style"}


class _Frame:
    __slots__ = ("tag", "content", "catlinks", "skip_content", "skip_doc", "anchor", "title")

    def __init__(self, tag, content=False, catlinks=False, skip_content=False, skip_doc=False,
                 anchor=None, title=False):
        self.tag, self.content, self.catlinks = tag, content, catlinks
        self.skip_content, self.skip_doc, self.anchor, self.title = skip_content, skip_doc, anchor, title


class PageParser(HTMLParser):
    """Collects title, canonical link, anchors, categories and text pieces."""

    def __init__(self, content_id: str = CONTENT_ID, catlinks_id: str = CATLINKS_ID):
        super().__init__(convert_charrefs=True)
        self.content_id, self.catlinks_id = content_id, catlinks_id
        self.stack = [_Frame("#root")]
        self.open_paragraphs = 0
        self.title_parts = None
        self.title_done = False
        self.canonical = None          # None: no canonical link; False: one without href
        self.anchors = []              # (href, hreflang, title)
        self.category_texts = []
        self._cat_parts = {}
        self.content_parts = None      # None until the content element opens
        self.content_seen = False
        self.doc_parts = []
        self.catlinks_seen = False

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, void=tag in VOID)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, void=True)

    def _open(self, tag, attrs, void):
        a = {}
        for k, v in attrs:
            if k not in a:
                a[k] = "" if v is None else v
        top = self.stack[-1]
        if tag == "link" and self.canonical is None and "canonical" in a.get("rel", "").lower().split():
            self.canonical = a["href"] if "href" in a else False
        anchor = top.anchor
        if tag == "a":
            if top.anchor is not None:
                self._end_anchor()
                top = self.stack[-1]
            self.anchors.append((a.get("href"), a.get("hreflang"), a.get("title")))
            anchor = len(self.anchors) - 1
            if top.catlinks:
                self._cat_parts[anchor] = []
        if tag in ENDS_PARAGRAPH and self.open_paragraphs:
            self._close_to("p")
            top = self.stack[-1]
        if void:
            return
        content = top.content
        if tag == "div" and a.get("id") == self.content_id and not self.content_seen:
            self.content_seen = True
            self.content_parts = []
            content = True
        catlinks = top.catlinks or (tag == "div" and a.get("id") == self.catlinks_id)
        is_title = tag == "title" and not self.title_done and self.title_parts is None
        if is_title:
            self.title_parts = []
        self.open_paragraphs += tag == "p"
        self.stack.append(_Frame(tag, content=content, catlinks=catlinks,
                                 skip_content=top.skip_content or tag in CONTENT_SKIP,
                                 skip_doc=top.skip_doc or tag in DOCUMENT_SKIP,
                                 anchor=anchor, title=is_title or top.title))

    def _close_to(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                for f in self.stack[i:]:
                    self.open_paragraphs -= f.tag == "p"
                    if f.title:
                        self.title_done = True
                del self.stack[i:]
                return True
        return False

    def _end_anchor(self):
        """End the open link alone; elements opened inside it stay open."""
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == "a":
                self.stack[i].tag = "#ended"
                for f in self.stack[i:]:
                    f.anchor = None
                if i == len(self.stack) - 1:
                    self.stack.pop()
                return

    def _end_inline(self, tag):
        """End an element within a line, but no block that was opened inside it."""
        in_block = False
        for frame in reversed(self.stack):
            if frame.tag == tag:
                if not in_block:
                    self._close_to(tag)
                elif tag in FORMATTING:
                    frame.tag = "#ended"
                return
            in_block = in_block or frame.tag in BLOCKS

    def handle_endtag(self, tag):
        if tag == "a":
            self._end_anchor()
        elif tag in BLOCKS:
            self._close_to(tag)
        else:
            self._end_inline(tag)

    def handle_data(self, data):
        top = self.stack[-1]
        if top.title and not self.title_done:
            self.title_parts.append(data)
        if not top.skip_doc:
            self.doc_parts.append(data)
        if top.content and not top.skip_content:
            self.content_parts.append(data)
        if top.anchor is not None and top.anchor in self._cat_parts:
            self._cat_parts[top.anchor].append(data)

    def close(self):
        super().close()
        self.category_texts = [
            "".join(parts).strip() for _, parts in sorted(self._cat_parts.items())]


PAGE_FIELDS = [
    StructField("title", StringType()),
    StructField("canonical_state", IntegerType()),   # 0 none, 1 with href, 2 without href
    StructField("canonical_href", StringType()),
    StructField("anchor_href", ArrayType(StringType())),
    StructField("anchor_hreflang", ArrayType(StringType())),
    StructField("anchor_title", ArrayType(StringType())),
    StructField("categories", ArrayType(StringType())),
    StructField("content_text", StringType()),
    StructField("document_text", StringType()),
    StructField("parse_error", BooleanType()),
]


ANCHOR_FIELDS = ["anchor_href", "anchor_hreflang", "anchor_title"]
ARROW_TYPES = {"string": pa.string(), "integer": pa.int32(), "boolean": pa.bool_(), "array": pa.list_(pa.string())}
#: Pages parsed at once; a worker holds the fields of no more, however many a batch has.
PAGES_AT_ONCE = 64


def parse_page(html: str | None, content_id: str = CONTENT_ID, catlinks_id: str = CATLINKS_ID) -> dict:
    """Extract the page fields from one document; a parser failure is flagged."""
    out = {"title": None, "canonical_state": 0, "canonical_href": None, "anchor_href": [],
           "anchor_hreflang": [], "anchor_title": [], "categories": [], "content_text": None,
           "document_text": None, "parse_error": False}
    if html is None:
        return out
    p = PageParser(content_id, catlinks_id)
    try:
        p.feed(html)
        p.close()
    except Exception:
        out["parse_error"] = True
    out["title"] = None if p.title_parts is None or not p.title_parts else "".join(p.title_parts)
    if p.canonical is None:
        out["canonical_state"] = 0
    elif p.canonical is False:
        out["canonical_state"] = 2
    else:
        out["canonical_state"], out["canonical_href"] = 1, p.canonical
    out["anchor_href"] = [h for h, _, _ in p.anchors]
    out["anchor_hreflang"] = [lang for _, lang, _ in p.anchors]
    out["anchor_title"] = [t for _, _, t in p.anchors]
    out["categories"] = [t for t in p.category_texts if t != "Categories"]
    out["content_text"] = None if p.content_parts is None else "".join(p.content_parts)
    out["document_text"] = "".join(p.doc_parts)
    return out


def parse_batches(batches: Iterable[pa.RecordBatch], html: str, keep: list[str], types: dict[str, pa.DataType],
                  content_id: str = CONTENT_ID, catlinks_id: str = CATLINKS_ID) -> Iterator[pa.RecordBatch]:
    """The ``keep`` columns of the pages and their parsed fields named in ``types``, in pieces."""
    for batch in batches:
        for at in range(0, batch.num_rows, PAGES_AT_ONCE):
            pages = batch.slice(at, PAGES_AT_ONCE)
            found = {n: [] for n in types}
            for page in pages.column(html):
                parsed = parse_page(page.as_py(), content_id, catlinks_id)
                for n, values in found.items():
                    values.append(parsed[n])
            yield pa.record_batch({c: pages.column(c) for c in keep}
                                  | {n: pa.array(values, types[n]) for n, values in found.items()})


def parse_pages(df: DataFrame, html: str = "html", keep: list[str] | None = None,
                content_id: str = CONTENT_ID, catlinks_id: str = CATLINKS_ID,
                fields: list[str] | None = None) -> DataFrame:
    """Add the parsed page fields to each row, all or those named in ``fields``; only ``keep``
    columns pass through.

    ``content_id`` and ``catlinks_id`` name the ids of the content and category
    elements (div elements).

    Columns are pruned before the Python step, which Catalyst cannot see into.
    """
    ship_package(df.sparkSession)
    keep = keep if keep is not None else [c for c in df.columns if c != html]
    src = df.select(*keep, html)
    wanted = [f for f in PAGE_FIELDS if fields is None or f.name in fields]
    out_schema = StructType([src.schema[c] for c in keep] + wanted)
    types = {f.name: ARROW_TYPES[f.dataType.typeName()] for f in wanted}
    return src.mapInArrow(lambda batches: parse_batches(batches, html, keep, types, content_id, catlinks_id), out_schema)


def anchors(parsed: DataFrame) -> DataFrame:
    """The parsed anchors zipped back into an array of (href, hreflang, title)."""
    return parsed.withColumn("anchors", F.arrays_zip(
        F.col("anchor_href").alias("href"), F.col("anchor_hreflang").alias("hreflang"),
        F.col("anchor_title").alias("title")))

