"""Main text of web pages, chosen by boosted trees over the nodes of the page.

Every element and every run of text is a node with features: its tag, depth and place, the
density of text and links in its subtree, its siblings, and what the names in its attributes
and those around it speak of. Trees give the odds that a node holds main text. Decoding then
picks the likeliest choice in which a node holds main text only if its parent does, so a menu
within a page's frame goes as a whole and an advert within an article goes alone. Two kinds of
nodes aren't left to the trees: what is never shown as text (scripts, styles, controls) goes, and
white space follows the element around it.

The trees are fitted on invented page layouts, whose parts are known by construction. Articles
there have sections whose names speak of something else, so a name alone doesn't decide.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoflux.llm.boosted_trees import BoostedTrees
from genoflux.llm.text_arrays import map_slices

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text is never shown as text.
SILENT = frozenset("head title script style noscript template svg iframe object select textarea button".split())
INLINE = frozenset("a abbr b bdi bdo br cite code del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
IN_HEAD = frozenset("title base meta link script style noscript template".split())
# Elements that end an open element of the same kind, and where that stops.
SELF_ENDING = {"p": "p", "li": "li", "dt": "dt", "dd": "dt", "tr": "tr", "td": "td", "th": "td", "option": "option"}
SCOPES = frozenset("body article section div main aside header footer nav table ul ol dl blockquote form td".split())
# Names in class, id and role that tell what a part of a page is for.
NAMES = {
    "main": "article content main post entry story body text prose page",
    "menu": "nav menu navbar breadcrumb breadcrumbs tabs toc pagination pager links skip",
    "head": "header masthead banner topbar branding logo hero",
    "foot": "footer copyright legal colophon bottom imprint",
    "side": "sidebar aside widget related recommended trending popular side rail more tags author share social",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay paywall disclaimer",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion banner-ad adsense teaser",
    "form": "form search login signup subscribe newsletter register contact",
    "reader": "comment comments reply replies discussion respond disqus feedback reviews thread",
}
GROUPS = {name: i for i, words in enumerate(NAMES.values()) for name in words.split()}
TAGS = {"nav": 1, "menu": 1, "header": 2, "footer": 3, "aside": 4, "dialog": 5, "form": 7, "article": 0, "main": 0}
KINDS = {"#text": 1, "p": 2, "h1": 3, "h2": 3, "h3": 3, "h4": 3, "li": 4, "td": 5, "th": 5, "blockquote": 2, "pre": 2, "div": 6, "section": 6, "ul": 7, "ol": 7, "table": 7}


class PageTree(HTMLParser):
    """The nodes of a page in order: tag, parent, attribute names' groups, and text of text nodes."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.groups, self.texts = ["#page"], [-1], [0], [""]
        self.open = [0]
        self.feed(html)
        self.close()

    def _add(self, tag: str, groups: int = 0, text: str = "") -> None:
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.groups.append(groups)
        self.texts.append(text)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD and any(self.tags[i] == "head" for i in self.open):
            self.handle_endtag("head")  # its end tag may be left out
        ends = SELF_ENDING.get(tag) or (None if tag in INLINE or tag in VOID else "p")
        if ends:
            for i in range(len(self.open) - 1, 0, -1):
                found = self.tags[self.open[i]]
                if SELF_ENDING.get(found) == ends:
                    del self.open[i:]
                    break
                if found in SCOPES:
                    break
        groups = 1 << TAGS[tag] if tag in TAGS else 0
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop", "aria-label") and value:
                for word in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower()):
                    if word in GROUPS:
                        groups |= 1 << GROUPS[word]
        self._add(tag, groups)
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[i]] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        self._add("#text", text=data)


def node_features(page: PageTree) -> list[tuple]:
    """One row of numbers per node."""
    n = len(page.tags)
    words, linked, nodes, stops, children = [0] * n, [0] * n, [1] * n, [0] * n, [0] * n
    above, depth, silent, in_link = [0] * n, [0] * n, [False] * n, [False] * n
    for i in range(1, n):
        p, tag = page.parents[i], page.tags[i]
        above[i], depth[i] = above[p] | page.groups[p], depth[p] + 1
        silent[i], in_link[i] = silent[p] or tag in SILENT, in_link[p] or tag == "a"
        children[p] += 1
        if tag == "#text" and not silent[i]:
            words[i] = len(page.texts[i].split())
            linked[i] = words[i] if in_link[i] else 0
            stops[i] = sum(map(page.texts[i].count, ".!?,;"))
    for i in range(n - 1, 0, -1):
        p = page.parents[i]
        words[p] += words[i]
        linked[p] += linked[i]
        nodes[p] += nodes[i]
        stops[p] += stops[i]
    total, before, rows = max(words[0], 1), 0, []
    for i in range(n):
        p = max(page.parents[i], 0)
        own, around = page.groups[i], above[i]
        rows.append((
            KINDS.get(page.tags[i], 0), min(depth[i], 20), before / total, words[i] / total, math.log1p(words[i]), linked[i] / max(words[i], 1),
            words[i] / nodes[i], stops[i] / max(words[i], 1), math.log1p(words[p]), linked[p] / max(words[p], 1), min(children[p], 50),
            words[p] / max(children[p], 1), silent[i], in_link[i], own & 1, around & 1, own > 1, around > 1,
            *((own | around) >> g & 1 for g in range(1, len(NAMES)))))
        if page.tags[i] == "#text":
            before += words[i]
    return rows


def is_blank(page: PageTree, i: int) -> bool:
    return page.tags[i] == "#text" and not page.texts[i].strip()


def settled_odds(page: PageTree, odds: list[float]) -> list[float]:
    """The trees' odds, but for nodes that a rule decides."""
    hidden, out = [False] * len(odds), list(odds)
    for i in range(1, len(odds)):
        hidden[i] = hidden[page.parents[i]] or page.tags[i] in SILENT
        if hidden[i]:
            out[i] = -math.inf
        elif is_blank(page, i):
            out[i] = 1e-9
    return out


def chosen_nodes(parents: list[int], odds: list[float]) -> list[bool]:
    """The likeliest choice of nodes in which every chosen node's parent is chosen too."""
    n = len(parents)
    with_ = list(odds)
    for i in range(n - 1, 0, -1):
        with_[parents[i]] += max(with_[i], 0.0)
    chosen = [True] * n
    for i in range(1, n):
        chosen[i] = chosen[parents[i]] and with_[i] > 0
    return chosen


def page_blocks(page: PageTree, chosen: list[bool]) -> str:
    """The chosen text: one line per block, white space within a block as one space."""
    blocks, last = [[]], None
    block = [0] * len(page.tags)
    for i in range(1, len(page.tags)):
        p = page.parents[i]
        block[i] = block[p] if page.tags[i] in INLINE or page.tags[i] == "#text" else i
        if page.tags[i] == "br":
            blocks[-1].append(" ")
        if block[i] != last and page.tags[i] == "#text" or page.tags[i] not in INLINE and page.tags[i] != "#text":
            last = block[i]
            blocks.append([])
        if page.tags[i] == "#text" and chosen[i]:
            blocks[-1].append(page.texts[i])
    lines = (" ".join("".join(parts).split()) for parts in blocks)
    return "\n".join(line for line in lines if line)


def invented_page(draw: random.Random) -> str:
    """A made-up page; the words of its main text all begin with ``m``."""
    def words(first: str, low: int, high: int) -> str:
        out = [first + "".join(draw.choices("aeiourstln", k=draw.randint(1, 8))) + draw.choice(["", "", "", "", "", ",", "."]) for _ in range(draw.randint(low, high))]
        return " ".join(out) + draw.choice([".", ".", ""])

    def named(tag: str, group: str, inner: str) -> str:
        name = draw.choice(NAMES[group].split())
        own = {v: k for k, v in TAGS.items()}.get(list(NAMES).index(group))
        if own and draw.random() < 0.5:
            return f"<{own}>{inner}</{own}>"
        return f'<{tag} {draw.choice(["class", "class", "id"])}="{draw.choice(["", "site-", "c "])}{name}">{inner}</{tag}>'

    def other(group: str) -> str:
        links = "".join(f'<li><a href="/x">{words("x", 1, 4)}</a></li>' for _ in range(draw.randint(2, 9)))
        prose = "".join(f"<p>{words('x', 4, 60)}</p>" for _ in range(draw.randint(1, 4)))
        inner = {"menu": f"<ul>{links}</ul>", "side": draw.choice([f"<h3>{words('x', 1, 4)}</h3><ul>{links}</ul>", prose]), "reader": f"<h3>{words('x', 1, 3)}</h3>{prose}",
                 "form": f"<label>{words('x', 1, 4)}</label><input><button>x</button>"}.get(group, draw.choice([words("x", 3, 30), prose, f"<p>{words('x', 3, 20)} <a href='/'>xa</a></p>"]))
        return named("div", group, inner)

    def part() -> str:
        return draw.choices([f"<p>{words('m', 3, 90)}</p>", f"<p>{words('m', 2, 30)} <a href='/'>{words('m', 1, 3)}</a> <b>{words('m', 1, 9)}</b>",
                             f"<h2>{words('m', 2, 8)}</h2>", "<ul>" + "".join(f"<li>{words('m', 2, 12)}</li>" for _ in range(4)) + "</ul>",
                             f"<blockquote>{words('m', 5, 40)}</blockquote>", f"<table><tr><td>{words('m', 1, 4)}<td>{words('m', 1, 4)}</table>"], [12, 4, 2, 2, 1, 1])[0]

    def section() -> str:
        # A part of the article whose name, taken alone, would speak against it.
        name = draw.choice(" ".join(NAMES[g] for g in ("menu", "head", "foot", "side", "notice")).split())
        prose = "".join(f"<p>{words('m', 8, 80)}</p>" for _ in range(draw.randint(1, 4)))
        tag = draw.choice(["section", "div"])
        return f'<{tag} {draw.choice(["class", "id"])}="{name}">{draw.choice(["", "<h2>" + words("m", 1, 6) + "</h2>"])}{prose}</{tag}>'

    def within(group: str) -> str:
        if group in ("side", "notice"):
            links = "".join(f'<li><a href="/x">{words("x", 1, 5)}</a></li>' for _ in range(draw.randint(2, 6)))
            return named("div", group, draw.choice([f"<h3>{words('x', 1, 3)}</h3><ul>{links}</ul>", words("x", 2, 7), f"<a href='/'>{words('x', 2, 8)}</a>"]))
        return other(group)

    inside = [f"<h1>{words('m', 3, 12)}</h1>", *(part() for _ in range(draw.randint(1, 9)))]
    if draw.random() < 0.4:
        inside.insert(draw.randint(1, len(inside)), within(draw.choice(["advert", "side", "form", "notice", "reader"])))
    if draw.random() < 0.4:
        inside.insert(draw.randint(1, len(inside)), section())
    main = "".join(inside)
    if draw.random() < 0.9:
        main = draw.choice([f"<article>{main}</article>", f"<main>{main}</main>", named("div", "main", main), f"<main><article>{main}</article></main>"])
    groups = [g for g in NAMES if g != "main"]
    around = lambda choices, most: "".join(other(draw.choice(choices)) for _ in range(draw.randint(0, most)))
    body = around(["menu", "head", "notice", "advert", "form"], 4) + main + around(groups, 5)
    if draw.random() < 0.3:
        body = f'<div class="{draw.choice(["wrapper", "container", "page"])}">{body}</div>'
    return f"<html><head><title>{words('x', 2, 8)}</title><script>var x = '<p>x</p>';</script></head><body>{body}</body></html>"


def fit_page_model(pages: int = 700, seed: int = 1) -> BoostedTrees:
    """Fit the trees on ``pages`` invented pages; a node holds main text if any text in it is."""
    draw, rows, labels = random.Random(seed), [], []
    for _ in range(pages):
        page = PageTree(invented_page(draw))
        holds = [tag == "#text" and text.lstrip().startswith("m") for tag, text in zip(page.tags, page.texts)]
        for i in range(len(holds) - 1, 0, -1):
            holds[page.parents[i]] |= holds[i]
        shown = [i for i in range(len(holds)) if not is_blank(page, i)]
        features = node_features(page)
        rows += [features[i] for i in shown]
        labels += [holds[i] for i in shown]
    return BoostedTrees(np.array(rows, float), np.array(labels, float))


def extract_text(pages: DataFrame, model: BoostedTrees, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text; empty for a null page and where there is none."""
    kept = [f for f in pages.schema.fields if f.name != "text"]
    schema = pages.select(*[F.col(f"`{f.name}`") for f in kept]).withColumn("text", F.lit("")).schema

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        trees = [PageTree(html or "") for html in batch.column(html_col).to_pylist()]
        rows = [node_features(tree) for tree in trees]
        odds = model.log_odds(np.array([row for page in rows for row in page], float)).tolist()
        texts, start = [], 0
        for tree in trees:
            own = odds[start:start + len(tree.tags)]
            start += len(tree.tags)
            texts.append(page_blocks(tree, chosen_nodes(tree.parents, settled_odds(tree, own))))
        yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(texts, pa.string())], [*(f.name for f in kept), "text"])

    return map_slices(pages, work, schema, html_col, slice_bytes=1_000_000)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page. Columns: page_id, url, text, n_chars."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages, fit_page_model()).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
