"""Main text of pages built for the test."""

import pytest

from shelfline.llm.html_text import extracted, main_text

ARTICLE = [
    "A heading", "The first paragraph is long enough to be running text, with several words and a full stop.",
    "Another one follows it with more of the same kind of words, so that the window stays dense & full.", "A short end.",
]
BODY = f"<h1>{ARTICLE[0]}</h1><p>{ARTICLE[1]}<p>{ARTICLE[2].replace('&', '&amp;')}</p>\n<p>A  short&#32;<b>e</b>nd.</p>"
MENU = "<ul class='main-menu'><li><a href=/a>Home</a><li><a href=/b>News</a></ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>t</title><script>var a = '</p>';</script></head><body><nav>{MENU}</nav><article>{BODY}</article><footer>f</footer>",
        f"<body>{MENU}<div class='cookie-notice'><p>We use cookies to make this page better for everyone who reads it here.</p></div>"
        f"<div id=content>{BODY}</div><div id='comments'><p>A reader wrote a comment of quite some length, but it is no article.</p></div>",
        f"<!-- <p>no</p> --><header>Site</header><main>{BODY}<form>Name <input></form><style>p{{}}</style></main><aside>More to read elsewhere</aside>",
    ],
)
def test_article_only(page):
    assert main_text(page) == " ".join(ARTICLE)


@pytest.mark.parametrize("around", ["article", "main", "div id='content'"])
@pytest.mark.parametrize("part", ["section", "div"])
def test_all_parts_of_an_article(around, part):
    cells, references = ["One", "Two", "Three", "Four"], ["A linked reference", "Another linked reference"]
    parts = [f"<{part}><p>{ARTICLE[1]}</p><p>{ARTICLE[2]}</p></{part}>"] * 2
    table = "<table><tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr></table>"
    links = "<ul>" + "".join(f"<li><a href=/r>{r}</a></li>" for r in references) + "</ul>"
    page = f"<body><nav>{MENU}</nav><{around}><h1>{ARTICLE[0]}</h1>{table.join(parts)}{links}</{around.split()[0]}><footer>f</footer>"
    assert main_text(page) == " ".join([ARTICLE[0], *ARTICLE[1:3], *cells, *ARTICLE[1:3], *references])


TALK = "<p>A reader wrote a comment of quite some length, but it is no part of the article.</p>"
WRAPPED = {
    "layout class": f"<div class='wrap has-sidebar'>{BODY}</div>",
    "lacking class": f"<div class='entry no-comments'>{BODY}</div>",
    "sidebar around everything": f"<div class='page sidebar'><div>{BODY}</div><div class='sidebar'>Links</div></div>",
    "comments after": f"<div class='with-nav'><div class='post'>{BODY}</div><section class='comments'>{TALK * 9}</section></div>",
    "plain divs": f"<div><div>{MENU}</div><div>{BODY}</div><div>Imprint</div></div>",
    "table layout": f"<table><tr><td>{MENU}<td>{BODY}</td></tr></table>",
    "two articles": f"<article><p>{ARTICLE[1]}</p></article><article>{BODY}</article>",
    "section": f"<header><h1>Site</h1></header><section>{BODY}</section><footer>f</footer>",
    "header class": f"<div class='header'><h1>Site</h1></div><div role='main'>{BODY}</div>",
    "hidden note": f"<div hidden>{TALK}</div><article class='no-ads'>{BODY}<span class='ad'>Buy</span></article>",
}


@pytest.mark.parametrize("layout", WRAPPED)
def test_whole_article_in_any_layout(layout):
    assert main_text(f"<html><body>{WRAPPED[layout]}</body></html>") == " ".join(ARTICLE)


def test_captions_stay():
    page = f"<article><p>{ARTICLE[1]}</p><figure><img src=a><figcaption>What it shows</figcaption></figure><p>{ARTICLE[2]}</p></article>"
    assert main_text(page) == " ".join([ARTICLE[1], "What it shows", ARTICLE[2]])


def test_odd_pages(spark):
    long = "word " * 60000
    pages = [None, "", "   ", "no markup at all", "<p>open", "<<<>>>", "<div" * 500, f"<p>{long}</p>", "<div>" * 3000 + "deep"]
    rows = [(i % 8, "u", h, "old") for i, h in enumerate(pages)]
    found = extracted(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert len(found) == len(pages)
    texts = [r.text for r in found]
    assert {"no markup at all", "open", "deep", long.strip()} <= set(texts)
    assert all(r.n_chars == len(r.text) for r in found)
