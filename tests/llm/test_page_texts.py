"""Main text of web pages. All pages are made up for the tests."""

import numpy as np

from marketlake.llm import main_text

TEXT = "word " * 40
PAGE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head><body class="has-sidebar">
<form id="all"><header><a href="/">Home</a> Site name</header><nav><ul><li><a href="/a">News</a><li><a href="/b">Mail</a></ul></nav>
<div class="cookie-notice">We store cookies. {TEXT}</div><!-- <p>not shown</p> -->
<div class="ad banner">Buy now</div><aside>Also read <a href="/c">this</a></aside>
<article class="post"><header><h1>A&nbsp;title &lt;1&gt;</h1></header>
<p>One <b>bold</b>\n  line<br>goes on &amp; on<p><a title="a > b" href='x'>Linked</a><p>Short
<script>var t = "</p><p>no";</script><form>Subscribe <input></form>
<section id="comments"><article><p>I liked it. {TEXT}</p></article></section></article>
<footer>&copy; Site</footer></form></body></html>"""
PLAIN = f"""<div><a href=/>Home</a></div><div><a href=/n>All news</a></div><h2>Some plain title here</h2><div>{TEXT}</div>
<div>{TEXT}<a href=/x>more</a></div><div>{TEXT}</div><div><a href=/1>Read this too</a></div><div><a href=/2>And this</a></div>"""


def test_main_text():
    assert main_text.main_text(PAGE) == "A title <1>\nOne bold line goes on & on\nLinked\nShort"
    words = " ".join(TEXT.split())
    assert main_text.main_text(PLAIN) == f"Some plain title here\n{words}\n{words} more\n{words}"


def test_broken_markup():
    for page, text in {
        "": "",
        "no markup, " + TEXT: " ".join(("no markup, " + TEXT).split()),
        "<article>a < b &am": "a < b &am",
        "<article>cut off<p cla": "cut off",
        "<article>a<!-- open": "a",
        "<article><p title='>one</p><p>two</p>": "one\ntwo",
        "<article></div></section>text": "text",
    }.items():
        assert main_text.main_text(page) == text


def test_named_places_decide():
    """Whatever the words and links, named main text stays and named surroundings go."""
    random = np.random.default_rng(1)
    words = random.integers(1, 90, 500)
    rows = np.column_stack((random.choice([-1, 1], 500), random.integers(0, 2, 500), words, random.integers(0, words + 1)))
    kept = main_text.shares(main_text.trained_tree(), main_text.features(rows.astype(float))) >= 0.5
    assert (kept == (rows[:, 0] > 0)).all()


def test_linear_time():
    """Markup that is never closed doesn't make the search start anew at each tag."""
    for part in ("<!--", "<p a='", "<", "<p ", "</x", "<script>", "<div>", "<a \"> \" "):
        main_text.main_text(part * 100_000 + "'")


def test_extract(spark):
    rows = [(1, "u", PAGE), (2, None, None), (None, "v", ""), (1, "u", PAGE)]
    # Extra columns whose names the operator uses itself.
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text", "2 as n_chars")
    found = main_text.extract(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    text = main_text.main_text(PAGE)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, "u", text, len(text)), (2, None, "", 0), (None, "v", "", 0), (1, "u", text, len(text))], key=str
    )
    assert main_text.extract(pages.limit(0)).collect() == []
