import random
from itertools import product

import pytest

from districtflow.llm.main_text import extract_main_text, main_text
from districtflow.llm.min_cut import cheapest_labels

# A made-up page with everything that doesn't belong to an article around one.
PAGE = """<html><head><title>T</title></head><body class="page has-sidebar">
<header><h1>Site name</h1><nav><ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul></nav></header>
<div class="cookie-notice"><p>We use cookies to improve your experience on this website. Please accept them.</p><form><input><button>OK</button></form></div>
<div id="content"><h2>How rivers freeze</h2><p>Rivers freeze from the <a href=x>surface</a> down, because water is densest at four degrees.</p><p>Always.</p>
<div class="advert">Buy our wonderful skates today, the best skates in the whole wide world, really great ones.</div><script>if (a < b) { c("</p>") }</script>
<p>When the flow is fast,
   small crystals form &amp; float<br>as slush&#33;</p><ul><li>Frazil ice<li>Anchor ice</ul><!-- <p>no</p> --></div>
<aside><h3>Related</h3><p>Ten facts about lakes that will surprise you and your friends.</p></aside>
<section id="comments"><h3>3 comments</h3><p>I liked this article very much, thank you for writing it down for us.</p></section>
<footer><p>Copyright 2024. All rights reserved by the owners of this site.</p></footer></body></html>"""
ARTICLE = ["How rivers freeze", "Rivers freeze from the surface down, because water is densest at four degrees.", "Always.",
           "When the flow is fast, small crystals form & float as slush!", "Frazil ice", "Anchor ice"]


def test_article_without_what_surrounds_it():
    assert main_text(PAGE).split("\n") == ARTICLE
    assert main_text(PAGE.replace('id="content"', 'class="content-with-sidebar"').replace("<h2>", "<article><h2>")).split("\n") == ARTICLE


def test_names_of_the_layout_do_not_cost_the_article():
    said = " ".join(["The river carries less water in summer than it does in spring, when the snow melts."] * 2)
    article = "".join(f"<p>{said}</p>" for _ in range(3))
    comments = "<section id=comments>" + f"<p>I have to say that {said}</p>" * 9 + "</section>"
    expected = "\n".join([said] * 3)
    for page in (f'<div class="layout has-sidebar">{article}</div>', f'<article><div class="entry no-sidebar">{article}</div></article>',
                 f'<html class="no-js header"><div>{article}</div>', f'<div class="sidebar-left"><div id="share">{article}</div></div>'):
        assert main_text(page) == expected
        assert main_text(page.replace(article, article + comments)) == expected
    assert main_text(f"<div>{article}</div><div class=sidebar><p>{said}</p><p>{said}</p></div>") == expected
    assert main_text('<div class="layout has-sidebar"><p>A short text.</p></div>') == "A short text."


def test_links_and_formulas_of_an_article_stay():
    said = "The river carries less water in summer than it does in spring, when the snow melts."
    links = "<ul><li><a href=/1>Ice</a><li><a href=/2>How slush is formed</a></ul>"
    menu = f"<nav>{links}</nav><div class=related>{links}</div><aside>{links}</aside><div class=ad><a href=/b>Buy skates</a></div>"
    page = f"{menu}<article><div>{links}</div><p>{said}</p>{links}<p><a href=/3>Map</a></p><p>So <math><mi>a</mi>=2</math></p><p>{said}</p>{menu}</article>{menu}"
    assert main_text(page).split("\n") == [said, "Ice", "How slush is formed", "Map", "So a=2", said]


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<", ""), ("<script>x", ""), ("<nav>a b c</nav>", ""), ("only plain words here", "only plain words here"),
    ("<article><h1>A&am</h1><p><b>One.<br><p>Two", "A&am\nOne.\nTwo"), ("<main><p title='a>b'>x y.</p></main>", "x y.")])
def test_small_and_broken_pages(html, text):
    assert main_text(html) == text


def test_labels_are_the_cheapest():
    draw = random.Random(4)
    for _ in range(200):
        scores = [draw.randint(-6, 6) for _ in range(draw.randint(1, 7))]
        ties = [(a, b, draw.randint(0, 5)) for a in range(len(scores)) for b in range(a) if draw.random() < 0.5]

        def cost(labels):
            return (sum(abs(s) for s, label in zip(scores, labels) if s and label != (s > 0))
                    + sum(c for a, b, c in ties if labels[a] != labels[b]))

        assert cost(cheapest_labels(scores, ties)) == min(map(cost, product([False, True], repeat=len(scores))))


def test_table_keeps_rows_and_other_columns(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (1, None, None)], "page_id long, html string, text string")
    assert sorted((r["page_id"], r["text"]) for r in extract_main_text(pages).collect()) == [(1, ""), (1, "\n".join(ARTICLE))]
    assert extract_main_text(pages.limit(0)).count() == 0
