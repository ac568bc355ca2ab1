"""End tags in the wrong place lose no text.  The markup is made up for the test."""

import pyarrow as pa
import pytest

from tidepool.operators.html import PAGES_AT_ONCE, parse_batches, parse_page


@pytest.mark.parametrize("html,text", [
    ('<b><div id="mw-content-text">aaa</b> bbb</div> out', "aaa bbb"),
    ('<span><div id="mw-content-text">aaa</span> <i>b<p>c</i>d</p>e</div> out', "aaa bcde"),
    ('<div id="mw-content-text">a<sup>1</sup> b<b><sup>2</b> c</div>', "a b c"),
    ('<div id="mw-content-text">a</em></font></li> b<div>c</div></div> out', "a bc"),
    ('<div id="mw-content-text"><table><tr><td>a</b></td></tr></table>b</div>out', "ab"),
])
def test_content_text(html, text):
    assert parse_page(html)["content_text"] == text


def test_pages_are_parsed_in_small_pieces():
    pages = pa.record_batch({"url": [str(i) for i in range(200)], "html": [f"<a href='/{i}'>x</a>" for i in range(199)] + [None]})
    pieces = list(parse_batches([pages], "html", ["url"], {"anchor_href": pa.list_(pa.string())}))
    assert max(p.num_rows for p in pieces) <= PAGES_AT_ONCE
    rows = [r for p in pieces for r in p.to_pylist()]
    assert rows == [{"url": str(i), "anchor_href": [f"/{i}"] if i < 199 else []} for i in range(200)]
