"""Main text of made-up web pages."""

import pytest

from tradelake.llm.page_text import extract_text, main_text

LONG = "A paragraph with enough words in it to be told from what stands around the article."


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<ul><li><a href=/>Home</a><li><a href=/b>News</a></ul>", ""),
        ("no markup at all", "no markup at all"),
        ("<article><h1>Title</h1><p>Short.</article>", "Title\n\nShort."),
        # References, white space and broken markup.
        ("<article><p>a &lt;b&gt; &amp;\n\t&nbsp; c&#233;<br>d<p><b>e</i> f</article>", "a <b> & cé d\n\ne f"),
        # Scripts may hold markup, comments may never end.
        ('<article><script>var a = "</p><p>x";</script><p>kept</p><!-- lost <p>gone', "kept"),
        # Parts that say what they are.
        (
            f"<header>Site</header><nav>Menu</nav><div class='cookie-notice'>We use cookies</div><article><h1>T</h1><p>{LONG}</p>"
            f"<div class=ad>Buy</div><p>End</p><form>Subscribe</form></article><aside>{LONG}</aside><div id=comments><p>{LONG}</div><footer>(c)</footer>",
            f"T\n\n{LONG}\n\nEnd",
        ),
        # Without an article element the spread of text decides.
        (
            f"<body class=has-sidebar><div><a>Home</a> <a>About</a></div><div><div><h1><a>Title</a></h1><p>{LONG}<p>Short.<p>{LONG}</div></div>"
            "<div><ul><li><a>one</a><li><a>two</a><li><a>three</a></ul></div><div><div><div>Imprint</div></div></div>",
            f"Title\n\n{LONG}\n\nShort.\n\n{LONG}",
        ),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_very_long_pages_are_read_whole():
    assert main_text("<article>" + "<p>word word</p>" * 50_000 + "</article>").count("word") == 100_000
    assert main_text("<div>" * 100_000 + "x" + "</p></li>" * 100_000) == "x"


def test_pages_of_a_table(spark, sf):
    rows = [(1, "<p>Some text", "x", 7), (1, "<p>Some text", "x", 7), (None, None, None, None)]
    table = spark.createDataFrame(rows, "page_id long, html string, text string, n_chars int")
    got = extract_text(table)
    assert got.columns == table.columns and [(r.text, r.n_chars) for r in got.collect()] == [("Some text", 9)] * 2 + [("", 0)]
    assert extract_text(table.limit(0)).isEmpty()
    pages = extract_text(spark.read.parquet(f"{sf}/pages.parquet")).collect()
    assert all(r.text and r.text.split("\n\n")[0] in " ".join(r.text.split()) and "©" not in r.text for r in pages)
