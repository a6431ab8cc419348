"""Main text of pages: exact marginals, real-looking page layouts, odd pages."""

from __future__ import annotations

import html
import math
import re
import time
from itertools import product

import pytest

from eventide.llm.html_text import Model, _tie, extract, fit, parse, train

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><a href=/>Site</a><p>All the news of the day, every day.</p></header>
<div class="cookieNotice">We use cookies to improve this long experience on our site. Accept them please.</div>
MAIN<aside><article><p>Another story that is long enough to look like a text of its own.</p></article></aside>
<section class="comments"><div><p>I think that this is a very good text, thank you for writing it.</p></div></section>
<footer>&copy; us</footer><script>var a = "<p>no</p>";</script></body></html>"""
BODY = """<h1>Title</h1><p>First <b>bold\n part</b> &amp; <a href=x>a link</a>.<br><p>Next</p><ul><li>One<li>Two</ul>
<form><input>Mail <button>Go</button></form><div class="ad">Buy this great thing now, it is very good for you.</div><p>Last.</p>"""


def test_marginals_equal_enumeration():
    nodes = parse("<body><div class=story><p>Some text here.</p><nav>x</nav></div><ul><li>One</ul>")
    model = Model()
    model.weights["same as parent"] = 0.7
    weights = {}
    for labels in product((0, 1), repeat=len(nodes)):
        energy = sum(y * sum(model.weights[k] * v for k, v in n.signs.items()) for y, n in zip(labels, nodes))
        energy += sum(0.7 * _tie(n, nodes[n.parent]) * (y == labels[n.parent]) for y, n in list(zip(labels, nodes))[1:])
        weights[labels] = math.exp(energy)
    total = sum(weights.values())
    want = [sum(w for y, w in weights.items() if y[i]) / total for i in range(len(nodes))]
    assert model.marginals(nodes)[0] == pytest.approx(want)


@pytest.mark.parametrize("wrapper", ["<article>{}</article>", '<main><div>{}</div></main>', '<div id="content">{}</div>'])
def test_layouts(wrapper):
    assert Model().main_text(PAGE.replace("MAIN", wrapper.format(BODY))) == "Title\nFirst bold part & a link.\nNext\nOne\nTwo\nLast."


@pytest.mark.parametrize("wrapper", ["<article>{}</article>", '<main><div>{}</div></main>', '<div class="post-content">{}</div>'])
def test_anchors_in_an_article_are_content(wrapper):
    body = """<h2 id="market-share"><a href="#market-share">Market share</a></h2><p id="c1ad">It grew.</p>
<section id="search"><h3>Search</h3><p data-id="ad" title="x class=ad">Engines differ.</p></section><p class="x1ad9 has-comments">Last.</p>
<div class="ad-box">Buy this.</div><div class="share-links">Tell all your friends about it.</div>"""
    assert Model().main_text(PAGE.replace("MAIN", wrapper.format(body))) == "Market share\nIt grew.\nSearch\nEngines differ.\nLast."


def test_odd_tags_hide_no_text():
    page = "<article><p data-x=it's>One isn't lost.</p><!--><p title='a>b' class=\"market-share\">Two.</p><!---><p x = \"1>2\">Three.</p><!-- > gone --><p>Four.</p></article>"
    assert Model().main_text(page) == "One isn't lost.\nTwo.\nThree.\nFour."


@pytest.mark.parametrize("piece", ['<p x="', "<p x='>", "<p x=", "<!--", '<a b="c" '])
def test_malformed_pages_take_linear_time(piece):
    start = time.process_time()
    parse(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 5


def test_formulas_stay_in_their_sentence():
    formula = "<math display='inline'><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow></semantics></math>"
    table = "<math><mtable><mtr><mtd><mn>1</mn></mtd><mtd><mn>0</mn></mtd></mtr></mtable></math>"
    page = f"<article><p>Energy is {formula}, as is known.</p><p>The row {table} is a unit.</p></article>"
    assert Model().main_text(page) == "Energy is E=mc2, as is known.\nThe row 1 0 is a unit."


def test_an_id_alone_does_not_outweigh_long_text():
    text = "Engines for finding things have long been a part of how people use the web, and they differ in what they show. " * 2
    page = f'<body><section id="search"><p>{text}</p><p>{text}</p><p>{text}</p></section><div id="footer"><p>About us</p></div>'
    assert Model().main_text(page) == "\n".join([text.strip()] * 3)


def test_articles_of_all_pages_are_extracted(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    got = {r.page_id: r.text for r in extract(pages, train(pages)).collect()}
    for row in pages.collect():
        inner = re.search("<article>(.*?)</article>", row.html, re.S)
        blocks = re.split("</?(?:p|h1)>", inner[1]) if inner else []
        lines = (" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks)
        assert got[row.page_id] == "\n".join(filter(None, lines))


def test_odd_pages(spark):
    deep = "<div>" * 20000 + "<p>Some deep text of a page that is long.</p>"
    rows = [(1, "u", None), (1, "u", ""), (None, None, "Only some text, without any tags."), (2, "v", deep), (3, "w", "<p a='>x<!-- "), (4, "x", "<article>" + "<p>a b" * 50000)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text")
    got = [r.text for r in extract(frame, Model()).collect()]
    assert got[:4] == ["", "", "Only some text, without any tags.", "Some deep text of a page that is long."]
    assert len(got) == 6 and got[5].count("\n") == 49999
    assert extract(frame.limit(0), fit([])).collect() == []
