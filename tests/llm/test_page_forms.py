"""Page forms on which a whole article, or a part of it, is easily lost."""

from __future__ import annotations

import random

import pytest

from leadlens.llm.pages import main_text, page_text

FIRST = "The first part of the article has a sentence of some length."
SECOND = "The second part is longer, and it has to be kept together with the first one."
BOTH = f"{FIRST}\n\n{SECOND}"


@pytest.mark.parametrize("between", ['<div class="ad"><p>Buy</p></div>', '<div class="ad"><p>Buy</p></div>' * 5, '<ul><li><a href="/">More</a></li></ul>' * 4])
def test_parts_around_adverts_are_kept(between):
    assert main_text(f"<body><div><p>{FIRST}</p>{between}<p>{SECOND}</p></div></body>") == BOTH


@pytest.mark.parametrize("names", ["content has-sidebar", "no-sidebar", "layout-sidebar-right", "content-sidebar"])
@pytest.mark.parametrize("element", ["div", "article"])
def test_wrappers_named_after_a_sidebar_are_kept(names, element):
    page = f'<div class="{names}"><{element}><p>{FIRST}</p><p>{SECOND}</p></{element}><div class="sidebar-left"><p>Links</p></div></div>'
    assert main_text(page) == BOTH


def test_a_dropped_element_around_the_article_is_kept():
    assert main_text(f'<form id="search"><nav>Menu</nav><main><p>{FIRST}</p><p>{SECOND}</p></main></form><p>Us</p>') == BOTH


def test_teasers_are_not_the_article():
    assert main_text(f'<div><p>{FIRST}</p><p>{SECOND}</p></div><aside><article><p>Read this, too</p></article></aside>') == BOTH


@pytest.mark.parametrize(
    "part",
    ['<h2 id="related-work">{}</h2>', '<section id="search-algorithms"><p>{}</p></section>', '<p><a href="/the/hidden/valley">{}</a></p>',
     '<p title="hidden treasures">{}</p>', '<p data-hidden="no">{}</p>', '<p>{}</p>'],
)
@pytest.mark.parametrize("element", ["div", "article"])
def test_parts_with_telling_words_are_kept(part, element):
    assert main_text(f"<{element}><p>{FIRST}</p>{part.format('Short.')}<p>{SECOND}</p></{element}>") == f"{FIRST}\n\nShort.\n\n{SECOND}"


@pytest.mark.parametrize("hidden", ["hidden", 'style="display: none"', 'id="comments"', 'role="navigation"', 'class="post-comments"'])
def test_hidden_and_furnishing_elements_go(hidden):
    assert main_text(f"<div><p>{FIRST}</p><div {hidden}><p>Not this</p></div><p>{SECOND}</p></div>") == BOTH


def test_a_text_in_two_articles_is_whole():
    assert main_text(f"<p>Site</p><article><p>{FIRST}</p></article><nav>Menu</nav><article><p>{SECOND}</p></article><p>Us</p>") == BOTH


def test_short_last_words_are_kept():
    menu = '<ul><li><a href="/">More</a></li></ul>' * 4
    assert main_text(f"<div><p>{FIRST}</p>{menu}<p>End.</p></div>") == f"{FIRST}\n\nEnd."


def test_texts_from_random_parts():
    """Pages built from known parts: articles come back whole, whatever stands between."""
    rng = random.Random(3)
    furniture = ['<nav><a href="/">Home</a></nav>', '<aside><p>Read more here</p></aside>', '<div class="ad"><p>Buy now</p></div>',
                 "<form>Mail <input></form>", "<script>let a = '<p>no</p>';</script>", "<!-- <p>no</p> -->", "<footer>(c) us</footer>"]
    for _ in range(200):
        parts = [" ".join(rng.choices("one two &amp; three four five".split(), k=rng.randint(1, 40))) for _ in range(rng.randint(1, 12))]
        tags = [rng.choice(["p", "h2", "blockquote", "li"]) for _ in parts]
        body = "".join(f"<{t}>{x}</{t}>" + rng.choice(["", "", *furniture]) for t, x in zip(tags, parts, strict=True))
        holder = rng.choice(["div", "article", "main", "section"])
        page = "".join(rng.choices(furniture, k=3)) + f"<{holder}>{body}</{holder}>" + "".join(rng.choices(furniture, k=3))
        assert main_text(page) == "\n\n".join(parts).replace("&amp;", "&")


def test_no_pages(spark):
    rows = spark.createDataFrame([("<p>x",), (None,)], "html string")
    assert [r[0] for r in rows.select(page_text("html")).collect()] == ["x", ""]
    assert rows.limit(0).select(page_text("html")).count() == 0
