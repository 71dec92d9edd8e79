"""Main text of web pages by a tree-structured graphical model.

Each element and each run of text is a node that is content or not. Its tag, class words and shape
speak for one or the other, and so does its parent's state. Messages passed from the leaves to the
root and back give every run's exact probability of being content. The potentials are counts over a
few labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Made-up pages for training. ``data-main`` marks elements whose text is main text; ``data-off``
#: marks parts of them that are not.
LABELLED_PAGES = [
    """<html><head><title>x</title></head><body><nav><ul><li><a href=a>Home</a></li><li><a href=b>News</a>
    </li><li><a href=c>Contact</a></li></ul></nav><div class="ad">Buy two and save today.</div><article data-main>
    <h1>Rain expected</h1><p>Heavy rain is expected in the north on Monday and Tuesday.</p><p>Stay dry.</p><p><b>
    Later this week</b> the weather will turn warm and sunny again.</p></article><footer>&copy; Example News</footer>""",
    """<body><header class="site-header"><a href=/>Logo</a><form class="search"><input>Search</form></header><main>
    <article data-main class="post"><h1>A walk</h1><p>We set out early and reached the top by noon.</p><h2>The way
    down</h2><p>It was steep.</p><ul><li>Take water with you.</li><li>Take a good map.</li></ul><section
    class="comments" data-off><h3>Comments</h3><div class="comment"><p>Great walk, thanks for telling us all about
    it!</p></div><div class="comment"><p>Lovely.</p></div></section></article><aside class="sidebar"><h3>Popular</h3>
    <ul><li><a href=1>Ten lakes</a></li><li><a href=2>Five huts</a></li></ul></aside></main><footer><p>Terms and
    privacy</p></footer>""",
    """<body><div id="menu"><ul><li><a href=1>Start</a></li><li><a href=2>About</a></li></ul></div><div id="content"
    class="content" data-main><h1>Installing</h1><p>Unpack the archive and run the installer as usual.</p><pre>make
    install</pre><p>Then restart.</p><blockquote><p>Installing needs a free disk.</p></blockquote></div><div
    id="footer" class="footer">Last changed in May</div>""",
    """<body><div class="cookie-notice banner"><p>We use cookies to improve this site for you.</p><button>Accept
    </button></div><div class="header"><div class="nav"><a href=1>World</a> <a href=2>Sport</a></div></div><div
    class="article-body" data-main><h1>Cup final</h1><p>The home side won after extra time, as few had expected.</p>
    <div class="advertisement" data-off>Cheap tickets here</div><p>They scored twice.</p><div class="related share"
    data-off><a href=3>More sport</a><a href=4>Share</a></div></div><div class="sidebar widget"><p>Subscribe to our
    weekly letter and never miss a match.</p></div><div class="footer copyright">All rights reserved</div>""",
    """<body><div class="navbar menu"><a href=1>Forum</a></div><main class="main" data-main><section><h2>Question</h2>
    <p>How do I keep basil alive in the winter months?</p></section><section><p>Put it near a bright window, and do
    not water it too often.</p><table><tr><td>Light</td><td>six hours</td></tr></table></section></main><section
    id="comments" class="comments reviews"><p>This worked for me, many thanks to all of you!</p></section><aside
    class="promo ads"><p>Seeds at half the price, only this week!</p></aside><footer class="legal">Imprint</footer>""",
    """<body><ul class="breadcrumb"><li><a href=1>Blog</a></li></ul><div class="wrapper container"><div class="entry
    text" data-main><h1>On bread</h1><p>Good bread needs time, flour, water and a little salt.</p><p>And heat.</p>
    Serve it warm.</div><div class="newsletter subscribe"><form><p>Get our recipes by mail every week.</p></form></div>
    </div><div class="popup modal notice"><p>Before you go, have a look at our offers!</p></div>""",
]

#: Attributes up to a tag's end. Outside quotes they hold no "<", and no part is tried twice, so that the time
#: to find all tags grows with the page's length whatever it holds.
_ATTRIBUTES = r"((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b" + _ATTRIBUTES
    + r".*?(?:</\1\s*+>|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)" + _ATTRIBUTES, re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
              "q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base col embed hr link meta param source track".split())
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
              "ol p pre section table ul".split())


@dataclass
class Page:
    """Nodes of a page in page order, parents first: parent's number, features, and the text of the
    runs (None for elements). ``main`` holds the labels of a training page."""

    parent: list[int] = field(default_factory=lambda: [-1])
    features: list[tuple[str, ...]] = field(default_factory=lambda: [("page",)])
    text: list[str | None] = field(default_factory=lambda: [None])
    main: list[bool] = field(default_factory=lambda: [False])


def parse(source: str) -> Page:
    """The block elements and text runs of a page. Inline elements belong to the run around them;
    scripts, styles, titles and comments are left out; missing end tags are supplied."""
    page, open_, run, linked, at = Page(), [("", 0)], [], 0, 0
    in_link, n_open = False, Counter()

    def end_run() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            n = text.count(" ") + 1
            shape = f"{min(n.bit_length(), 6)} words", f"links {min(4 * linked // len(text), 4)}"
            page.parent.append(open_[-1][1])
            page.features.append(("text", *shape))
            page.text.append(text)
            page.main.append(page.main[open_[-1][1]])
        run.clear()
        linked = 0

    def add_text(text: str) -> None:
        nonlocal linked
        run.append(text)
        linked += len(text) if in_link else 0

    for found in _MARKUP.finditer(source):
        if found.start() > at:
            add_text(source[at:found.start()])
        at = found.end()
        if not found[4]:
            continue
        tag, closing, attributes = found[4].lower(), found[3], found[5]
        if tag in _INLINE:
            in_link = not closing if tag == "a" else in_link
            if tag == "br":
                run.append(" ")
            continue
        end_run()
        if closing:
            while n_open[tag]:
                ended = open_.pop()[0]
                n_open[ended] -= 1
                if ended == tag:
                    break
            continue
        if tag in _VOID:
            continue
        if tag in _ENDS_P and open_[-1][0] == "p" or open_[-1][0] in _CLOSES.get(tag, ()):
            n_open[open_.pop()[0]] -= 1
        names = {w for x in _NAMES.findall(attributes) for w in re.findall("[a-z]+", x.lower())}
        above = page.main[open_[-1][1]]
        page.parent.append(open_[-1][1])
        page.features.append((f"<{tag}>", *sorted(names)))
        page.text.append(None)
        page.main.append("data-main" in attributes or above and "data-off" not in attributes)
        open_.append((tag, len(page.parent) - 1))
        n_open[tag] += 1
    add_text(source[at:])
    end_run()
    return page


@dataclass(frozen=True)
class Potentials:
    """Log-odds of each feature for content, and the chance that a node is content by its parent's
    state (off, content)."""

    features: dict[str, float]
    follows: tuple[float, float]


def learn(pages: list[str], prior: float = 0.5) -> Potentials:
    """Potentials from labelled pages; ``prior`` is added to every count."""
    seen, edges, total = (Counter(), Counter()), Counter(), [0, 0]
    for page in map(parse, pages):
        for node in range(1, len(page.parent)):
            label = page.main[node]
            edges[page.main[page.parent[node]], label] += 1
            total[label] += 1
            seen[label].update(page.features[node])
    odds = {f: math.log((seen[1][f] + prior) / (total[1] + 2 * prior))
            - math.log((seen[0][f] + prior) / (total[0] + 2 * prior)) for f in {*seen[0], *seen[1]}}
    chance = [(edges[above, True] + prior) / (edges[above, True] + edges[above, False] + 2 * prior)
              for above in (False, True)]
    return Potentials(odds, (chance[0], chance[1]))


def content_marginals(page: Page, potentials: Potentials) -> list[float]:
    """Probability of being content of every node, by sum-product messages up and down the tree.
    The root is not content."""
    size, odds = len(page.parent), potentials.features
    off_on, on_on = potentials.follows
    own = [math.exp(max(-30.0, min(30.0, sum(odds.get(f, 0.0) for f in x)))) for x in page.features]
    below, up = [1.0] * size, [1.0] * size  # odds for content from all below; message to the parent
    for node in range(size - 1, 0, -1):
        here = min(own[node] * below[node], 1e100)
        up[node] = (1 - on_on + on_on * here) / (1 - off_on + off_on * here)
        below[page.parent[node]] = max(1e-100, min(below[page.parent[node]] * up[node], 1e100))
    marginal = [0.0] * size
    for node in range(1, size):
        above = marginal[page.parent[node]]
        if above:  # the parent's state, without what this node told it
            rest = above / max(1 - above, 1e-300) / up[node]
            above = rest / (1 + rest)
        prior = above * on_on + (1 - above) * off_on
        here = min(own[node] * below[node], 1e100) * prior
        marginal[node] = here / (here + 1 - prior)
    return marginal


def main_text(source: str | None, potentials: Potentials) -> str:
    """The runs that are more likely content than not, in page order, with an empty line between."""
    page = parse(source or "")
    chances = content_marginals(page, potentials)
    return "\n\n".join(t for t, p in zip(page.text, chances) if t is not None and p >= 0.5)


def extract_main_text(pages: DataFrame, source: str = "html", labelled: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of the HTML in ``source`` (an input column of that name
    is replaced). NULL and pages without main text give an empty text. ``labelled`` are training
    pages marked as ``LABELLED_PAGES``, the default. Each row is read by itself: repeated rows stay, an
    empty table stays empty, and the time for a page grows with its length."""
    potentials = learn(LABELLED_PAGES if labelled is None else labelled)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(x, potentials) for x in batch], dtype=object)

    return pages.withColumn("text", extract(F.col(source)))
