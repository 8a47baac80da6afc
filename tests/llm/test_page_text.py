"""Main texts of made-up pages: nothing of the article is lost, and long pages
take time in proportion to their length."""

import time

from tagloom.llm.html_text import extract_text

PROSE = "A long sentence of the article, with commas, that says a little more than the one before it. " * 3


def test_sections_named_like_furniture_stay_and_furniture_goes():
    page = (
        f'<body><div class="related-posts"><a href="/a">{PROSE}</a></div><article><p class="social-history">Born in 1900.</p>'
        f'<section id="related-work"><p>{PROSE}</p></section><p>So <math><mi>x</mi> = 2</math> holds.</p>'
        f'<ul class="share-this-article"><li><a href="/f">Post it</a></li></ul><div id="comments"><p>{PROSE}</p></div></article></body>'
    )
    assert extract_text(page) == "\n\n".join(["Born in 1900.", PROSE.strip(), "So x = 2 holds."])


def test_headline_and_lead_before_the_container_stay():
    lead = "The lead says in one sentence what the whole article is about."
    page = f"<body><div><h1>Headline</h1><p>{lead}</p><div><p>{PROSE}</p><p>{PROSE}</p></div><p>Imprint</p></div></body>"
    assert extract_text(page) == "\n\n".join(["Headline", lead, PROSE.strip(), PROSE.strip()])


def test_deep_pages_take_linear_time():
    def seconds(depth):
        start = time.process_time()
        extract_text("<div><p>x</p>" * depth)
        return time.process_time() - start

    seconds(2000)
    assert seconds(40_000) < 12 * seconds(10_000)
