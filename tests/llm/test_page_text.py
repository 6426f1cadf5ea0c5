"""Main text of known pages, of unseen invented layouts and of odd rows."""

from __future__ import annotations

import html
import itertools
import random
import re

import pytest

from genoflux.llm import page_text


@pytest.fixture(scope="module")
def model():
    return page_text.fit_page_model()


def article(page: str) -> str:
    """The blocks of a page's article element, read with patterns that suit these pages only."""
    inner = page.partition("<article>")[2].partition("</article>")[0]
    blocks = (re.sub(r"<[^>]*>", " ", block) for block in re.split(r"</?(?:p|h1)>", inner))
    return "\n".join(line for block in blocks if (line := " ".join(html.unescape(block).split())))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_articles_of_stored_pages(spark, folder, request):
    data = request.getfixturevalue(folder)
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{data}/pages.parquet").collect()}
    found = page_text.page_texts(spark, data).collect()
    assert len(found) == spark.read.parquet(f"{data}/pages.parquet").count()
    whole = [r for r in found if "</article>" in pages[r.page_id]]
    wrong = [r for r in whole if r.text != article(pages[r.page_id])]
    assert len(wrong) <= 0.01 * len(whole), (wrong[0].text[:300], article(pages[wrong[0].page_id])[:300])
    assert all(r.n_chars == len(r.text) for r in found)


def test_unseen_layouts(model):
    draw, right, found, wanted = random.Random(99), 0, 0, 0
    for _ in range(200):
        page = page_text.PageTree(page_text.invented_page(draw))
        odds = model.log_odds(page_text.np.array(page_text.node_features(page), float)).tolist()
        words = page_text.page_blocks(page, page_text.chosen_nodes(page.parents, page_text.settled_odds(page, odds))).split()
        right += sum(w[0] == "m" for w in words)
        found += len(words)
        wanted += sum(w[0] == "m" for t in page.texts for w in t.split())
    assert right / found >= 0.95 and right / wanted >= 0.95


PROSE = "The river rose for three days, and by the fourth the lower fields stood under water. Nobody in the village had seen it that high."
MENU = '<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul></nav>'
LAYOUTS = {  # made-up pages and their main text
    "inline elements": (f"<html><body>{MENU}<article><h1>A flood</h1><p>See <b>bold</b> <i>italic</i> words,\n and <a href='/x'>one</a> <em>link</em>. {PROSE}</p>"
                        f"<p>{PROSE}</p></article><footer>Copyright 2020</footer></body></html>",
                        f"A flood\nSee bold italic words, and one link. {PROSE}\n{PROSE}"),
    "a section called more": (f'<html><head><title>t</title><body><div class="header">My site</div><main><h1>A flood</h1><p>{PROSE}</p><section class="more"><h2>What came after</h2>'
                              f'<p>{PROSE} {PROSE}</p></section></main><div class="sidebar"><h3>Popular</h3><ul><li><a href="/1">One</a></li><li><a href="/2">Two</a></li></ul></div></body></html>',
                              f"A flood\n{PROSE}\nWhat came after\n{PROSE} {PROSE}"),
    "scripts and styles": (f'<body><div id="content"><h1>A flood</h1><script>var words = "{PROSE}";</script><style>p {{ color: red }}</style><p>{PROSE}</p><p>{PROSE}</p></div>'
                           f'<div class="comments"><h3>Comments</h3><p>I saw it too, it was awful.</p></div></body>', f"A flood\n{PROSE}\n{PROSE}"),
    "an advert between paragraphs": (f'<body>{MENU}<article><h1>A flood</h1><p>{PROSE}</p><div class="advert">Buy boots now, half price.</div><p>{PROSE}</p></article></body>',
                                     f"A flood\n{PROSE}\n{PROSE}"),
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_layouts_written_by_hand(spark, model, name):
    page, text = LAYOUTS[name]
    assert page_text.extract_text(spark.createDataFrame([(1, page)], "page_id long, html string"), model).first().text == text


def test_choice_is_the_likeliest_without_contradictions():
    draw = random.Random(3)
    for _ in range(50):
        parents = [-1, *(draw.randrange(i) for i in range(1, 9))]
        odds = [9.0, *(draw.uniform(-2, 2) for _ in range(8))]
        allowed = [c for c in itertools.product([False, True], repeat=9) if c[0] and all(c[p] or not c[i] for i, p in enumerate(parents) if i)]
        best = max(allowed, key=lambda c: sum(o for o, taken in zip(odds, c) if taken))
        assert tuple(page_text.chosen_nodes(parents, odds)) == best


def test_odd_pages(spark, model):
    texts = [None, "", "<", "<p>", "</div></p>", "<script>x", "<!-- ", "&amp", "<b>" * 3000]
    pages = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)], "page_id long, html string, text double")
    found = page_text.extract_text(pages, model).collect()
    assert len(found) == len(texts) and all(isinstance(r.text, str) for r in found)
    assert page_text.extract_text(pages.limit(0), model).count() == 0
