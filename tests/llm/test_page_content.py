"""Main text of made-up pages with every kind of boilerplate."""

from tidepool.llm.page_content import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy this now</div>
<div class="cookie-notice">We use cookies</div>%s<aside><p>Sidebar words that are fairly long, to look like text</p></aside>
<div id="comments"><p>First! A reader comment that goes on and on and on, longer than most lines here.</p></div>
<form><label>Mail</label><input></form><footer>&copy; nobody</footer></body></html>"""
BODY = """<h1>Title &amp; more</h1><p><b>First  line,
of text.<br><p>Second &eacute; one &lt;x&gt;.</p><p>No.</p><ul><li>a point</li></ul><p>Last line of the article</p>"""
WANTED = "Title & more\nFirst line, of text.\nSecond é one <x>.\nNo.\na point\nLast line of the article"


def test_article_of_each_markup():
    for box in ("<article>%s</article>", "<main><div>%s</div></main>", '<div class="content">%s</div>'):
        assert main_text(PAGE % (box % BODY)) == WANTED


def test_cut_and_plain_pages():
    assert main_text("") == main_text("<html><body></body></html>") == ""
    assert main_text("just words") == "just words"
    assert main_text("<article><p>cut off in the mid") == "cut off in the mid"


def test_rows(spark):
    rows = [(1, "u", PAGE % f"<article>{BODY}</article>"), (2, None, None), (None, "v", ""), (1, "u", "<p>x</p>")]
    got = extract_main_text(spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, text int"))
    assert [(r.page_id, r.text, r.n_chars) for r in got.collect()] == [
        (1, WANTED, len(WANTED)), (2, "", 0), (None, "", 0), (1, "x", 1)]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_headings_keep_their_place_whatever_their_id():
    text = "A long enough sentence about the work of others, told in full. " * 3
    page = f'<article><h1>Title</h1><p>{text}</p><h2 id="related">Related work</h2><p>{text}</p><div id="related">More</div></article>'
    assert main_text(page).split("\n") == ["Title", text.strip(), "Related work", text.strip()]
