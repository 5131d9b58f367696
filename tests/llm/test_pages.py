"""Main text of made-up web pages."""

from frostline.llm import pages

LONG = "The river was cold and the snow on the stones was not yet gone when they came to the house by the lake."


def test_only_the_article_stays():
    html = f"""<!DOCTYPE html><html><head><title>Not this</title><style>p {{}}</style><script>var t = "</p>";</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
    <!-- <p>{LONG}</p> --><div class="cookie-notice"><p>{LONG}</p></div><div class=ad>{LONG}</div>
    <article><header><h1>A &amp; B</h1></header><p><b>First<br>line of&nbsp; text.</b><p>Short.<p>{LONG}</p>
    <div class="AdBox">{LONG}</div><form><p>{LONG}</p><button>Go</button></form><p>1 &lt; 2&#33;</p>
    <ul class="x"><li><a href="/1">One more link</a><li><a href="/2">and another one</a></ul></article>
    <aside>{LONG}</aside><section id="comments"><article class="comment"><p>{LONG}</p></article></section>
    <footer>&copy; {LONG}</footer></body></html>"""
    assert pages.main_text(html) == f"A & B\nFirst line of text.\nShort.\n{LONG}\n1 < 2!"


def test_pages_without_an_article_tag_are_judged_by_their_text():
    menu = '<div><a href="/a">Home and more of the site</a> <a href="/b">News</a></div>'
    names = "<div>" + "Alpha Beta Gamma Delta " * 6 + "</div>"
    html = f"<body>{menu}<h1>Title</h1><p>{LONG}<p>Yes.<p>{LONG}</p>{names}<p>All rights</p></body>"
    assert pages.main_text(html) == f"Title\n{LONG}\nYes.\n{LONG}"


def test_an_article_of_short_or_unusual_blocks_stays_whole():
    assert pages.main_text("<nav>Menu</nav><article><p>Hm.</p></article><footer>End</footer>") == "Hm."
    junk = "zxq " * 200
    assert pages.main_text(f"<article><p>{junk}</p><p>{LONG}</p></article>") == f"{junk.strip()}\n{LONG}"


def test_broken_markup():
    cases = {None: "", "": "", "a < b": "a < b", "<p": "<p", "x<!-- y": "x", "<script>x": "", "</div></p>x": "x", "<p a='>x": "x"}
    assert {html: pages.main_text(html) for html in cases} == cases
    assert pages.main_text("<div>" * 20_000 + "x" + "</b></td>" * 20_000) == "x"
    for part in ("<p ", "<!-- ", '<a "', "<li>"):
        pages.main_text(part * 100_000)


def test_every_page_gives_a_row(spark):
    rows = [(1, "u", f"<p>{LONG}</p>", "mine"), (1, "u", f"<p>{LONG}</p>", "mine"), (2, None, None, None), (None, "v", "<p>x 😀</p>", "")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, pages.extract_main_text(table).collect()), key=str)
    assert got == sorted([(1, "u", LONG, len(LONG))] * 2 + [(2, None, "", 0), (None, "v", "x 😀", 3)], key=str)
    assert pages.extract_main_text(table.limit(0)).collect() == []
