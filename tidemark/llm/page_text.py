"""The main text of web pages, by boosted trees over the elements of a page.

A page's block elements get features: words of their tag and attributes, those of their
ancestors, depth, density of text and links in the subtree, and their share among their
siblings. Boosted trees estimate how likely each element is a part of the article. The
most likely consistent choice for the whole page is then taken from the root down: the
article is a subtree, and what is cut out of it stays out with all below it.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import tables

#: Pages whose paragraphs the training pages are made of, at most, and how many are made.
SAMPLED, MADE = 200, 400
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr br input".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is none of the page's.
SILENT = {"script", "style", "template", "title", "noscript", "svg", "iframe", "textarea", "select", "button"}
NESTED = {"svg", "template"}  # the silent elements that may hold one of their own kind
#: Tags without text. What else a head holds is silent anyway, so that it does not matter where a head ends.
UNSEEN = {"head", "base", "link", "meta"}
#: Elements that a new element of the same kind ends.
ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = {"ul", "ol", "dl", "table"}
ARTICLE_WORDS = set("article main content post entry story body text prose maincontent articlebody postbody".split())
OTHER_WORDS = set(
    "nav navigation menu header masthead footer foot sidebar aside rail widget ad ads advert advertisement banner sponsor "
    "sponsored promo promotion cookie consent notice alert popup modal newsletter subscribe signup login form search comment "
    "comments reply replies discussion disqus respond share sharing social related recommended more breadcrumb breadcrumbs "
    "pagination pager copyright legal toolbar complementary contentinfo dialog".split())
WORD = re.compile(r"[a-z]+")


class Element:
    """A block element: its parts in order are texts and elements."""

    __slots__ = ("tag", "words", "parent", "parts", "links", "role")

    def __init__(self, tag: str, words: set[str], parent: Element | None):
        self.tag, self.words, self.parent, self.parts, self.links, self.role = tag, words, parent, [], 0, ""


class PageParser(HTMLParser):
    """Builds the block elements of a page, with text decoded and white space made single.

    An element ends with its end tag or where the one around it ends, silent ones too, so that
    a forgotten end tag never hides the rest of the page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", set(), None)
        self.open, self.places = [self.root], defaultdict(list)  # open elements, and where those of each tag stand among them
        self.silent, self.text, self.in_link = 0, [], False  # where the outermost silent element stands; 0 if none is open

    @property
    def at(self) -> Element:
        """The element that text belongs to."""
        return self.open[(self.silent or len(self.open)) - 1]

    def end_text(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.at.parts.append(text)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.silent and tag == self.open[self.silent].tag and tag not in NESTED:
            self._end(self.silent)
        if tag in UNSEEN:
            return
        if tag in INLINE:
            if not self.silent:
                self.in_link |= tag == "a"
                self.text += [" "] * (tag == "br")
            return
        if self.silent or tag in SILENT:
            new = Element(tag, set(), self.at)
            self.silent = self.silent or len(self.open)
        else:
            self.end_text()
            ended = self._last(ENDED.get(tag, {"p"}))
            if ended > (self._last(LISTS) if tag in ENDED else 0):
                self._end(ended)
            words = {w for k, v in attrs if k in ("class", "id", "role", "itemprop") and v for w in WORD.findall(v.lower())}
            new = Element(tag, words | {tag}, self.at)
            new.role = dict(attrs).get("data-made-role") or self.at.role
            self.at.parts.append(new)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(new)

    def _last(self, tags: set[str]) -> int:
        """Where the innermost open element among ``tags`` stands; 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _end(self, place: int) -> None:
        """Ends the open element at ``place`` and all within it."""
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()
        if self.silent >= place:
            self.silent = 0

    def handle_endtag(self, tag: str) -> None:
        if tag in UNSEEN:
            return
        if tag in INLINE:
            self.in_link &= tag != "a" or self.silent > 0
            return
        place = self._last({tag})
        if tag not in SILENT and (not self.silent or 0 < place < self.silent):
            self.end_text()
        if place:
            self._end(place)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
            self.at.links += len(data) * self.in_link


def parsed(html: str | None) -> list[Element]:
    """The elements of a page, each after its parent."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    parser.end_text()
    found = [parser.root]
    for x in found:
        found += [p for p in x.parts if isinstance(p, Element)]
    return found


def features(elements: list[Element]) -> np.ndarray:
    """One row of features per element."""
    n = len(elements)
    number = {id(x): i for i, x in enumerate(elements)}
    parent = np.array([number[id(x.parent)] if x.parent is not None else 0 for x in elements])
    own = np.array([sum(len(p) for p in x.parts if isinstance(p, str)) for x in elements], float)
    stops = np.array([sum(p.count(". ") + p.endswith(".") for p in x.parts if isinstance(p, str)) for x in elements], float)
    links, inside = np.array([x.links for x in elements], float), np.ones(n)
    text, depth, good, bad = own.copy(), np.zeros(n), np.zeros(n), np.zeros(n)
    above_good, above_bad = np.zeros(n), np.zeros(n)
    for i in range(n - 1, 0, -1):
        for total in (text, links, inside, stops):
            total[parent[i]] += total[i]
    for i, x in enumerate(elements):
        good[i], bad[i] = len(x.words & ARTICLE_WORDS) and x.tag != "body", len(x.words & OTHER_WORDS)
        if i:
            p = parent[i]
            depth[i] = depth[p] + 1
            # Steps up to the nearest ancestor or self with such a word; 20 if there is none.
            above_good[i], above_bad[i] = (0 if good[i] else min(above_good[p] + 1, 20)), (0 if bad[i] else min(above_bad[p] + 1, 20))
        else:
            above_good[i] = above_bad[i] = 20
    heading = np.array([x.tag in ("h1", "h2", "h3", "h4", "h5", "h6") for x in elements], float)
    return np.stack([good, bad, above_good, above_bad, above_good < above_bad, depth, np.log1p(text), links / (text + 1), text / inside,
                     100 * stops / (text + 1), text / (text[parent] + 1), heading, own / (text + 1)], axis=1).astype(float)


def made_page(source: random.Random, texts: list[str]) -> str:
    """A training page: sampled paragraphs, an article with a marked role and parts that are none of it."""
    some = lambda a, b: source.choices(texts, k=source.randint(a, b))
    short = lambda: source.choice(texts)[:source.randint(10, 80)]
    paragraphs = lambda a, b: "".join(f"<p>{t}</p>" for t in some(a, b))
    links = lambda: "<ul>" + "".join(f'<li><a href="#">{short()}</a></li>' for _ in range(source.randint(2, 9))) + "</ul>"

    def other() -> str:
        word = source.choice(sorted(OTHER_WORDS))
        tag = source.choice([word] if word in ("nav", "header", "footer", "aside", "form") else ["div", "section", "aside", "ul" if word == "menu" else "div"])
        body = source.choice([links, short, lambda: f"<p>{short()}</p>", lambda: paragraphs(1, 4), lambda: f"<div>{paragraphs(1, 2)}</div>"])()
        name = f' {source.choice(["class", "id"])}="{source.choice(["", "site-", "page-"])}{word}"' if tag != word and source.random() < 0.9 else ""
        return f'<{tag}{name} data-made-role="other">{body}</{tag}>'

    word = source.choice(sorted(ARTICLE_WORDS))
    tag = word if word in ("article", "main") else source.choice(["div", "section"])
    name = "" if tag == word or source.random() < 0.25 else f' class="{source.choice(["", "post-", "page-"])}{word}"'
    inner = [f"<h1>{short()}</h1>"] * (source.random() < 0.8) + [f"<p>{t}</p>" for t in some(1, 12)]
    inner += source.choices(["<h2>" + short() + "</h2>", f"<blockquote>{paragraphs(1, 1)}</blockquote>", f"<ul><li>{short()}</li><li>{short()}</li></ul>",
                             f"<div>{paragraphs(1, 3)}</div>"], k=source.randint(0, 2))
    for _ in range(source.choice([0, 0, 1, 2])):
        inner.insert(source.randint(0, len(inner)), other())
    article = f'<{tag}{name} data-made-role="article">{"".join(inner)}</{tag}>'
    if source.random() < 0.4:
        article = f"<div>{article}{other() if source.random() < 0.5 else ''}</div>"
    return "<body>" + "".join(other() for _ in range(source.randint(0, 4))) + article + "".join(other() for _ in range(source.randint(0, 4))) + "</body>"


Tree = tuple  # (feature, threshold, tree if at most, tree if above) or (value,)


def read_tree(lines: Iterator[str]) -> Tree:
    """A tree from its printed form: an If with a subtree, an Else with a subtree, or a Predict."""
    line = next(lines)
    if line.startswith("Predict"):
        return (float(line.split(":")[1]),)
    feature, limit = re.search(r"feature (\d+) <= ([-\d.eE]+)", line).groups()
    low = read_tree(lines)
    next(lines)
    return int(feature), float(limit), low, read_tree(lines)


def fit(pages: DataFrame, html: str = "html") -> list[tuple[float, Tree]]:
    """Weighted trees, fitted to pages made of the paragraphs of up to ``SAMPLED`` pages, drawn by a hash of the page."""
    drawn = pages.select(F.col(html).alias("html")).filter("html IS NOT NULL").orderBy(F.xxhash64("html"))
    rows = drawn.limit(SAMPLED).collect()
    texts = sorted({p.replace("&", "&amp;").replace("<", "&lt;") for r in rows for x in parsed(r["html"]) for p in x.parts if isinstance(p, str)})
    source, examples = random.Random(7), []
    for _ in range(MADE):
        elements = parsed(made_page(source, texts or ["Some text of no page."]))
        examples += [(x.tolist(), float(e.role == "article")) for x, e in zip(features(elements), elements)]
    table = pages.sparkSession.createDataFrame(examples, "x array<double>, label double").coalesce(1)
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1, featuresCol="features").fit(
        table.select(array_to_vector("x").alias("features"), "label"))
    printed = [iter([line.strip() for line in tree.toDebugString.splitlines()[1:] if line.strip()]) for tree in model.trees]
    return list(zip(model.treeWeights, map(read_tree, printed)))


def log_odds(trees: list[tuple[float, Tree]], x: np.ndarray) -> np.ndarray:
    total = np.zeros(len(x))

    def add(tree: Tree, rows: np.ndarray, weight: float) -> None:
        if len(tree) == 1:
            total[rows] += weight * tree[0]
        elif len(rows):
            low = x[rows, tree[0]] <= tree[1]
            add(tree[2], rows[low], weight)
            add(tree[3], rows[~low], weight)

    for weight, tree in trees:
        add(tree, np.arange(len(x)), weight)
    return 2 * total


def consistent(elements: list[Element], odds: np.ndarray) -> np.ndarray:
    """Which elements are part of the article, in the likeliest choice without contradictions.

    Going down, an element is before the article, in it, or cut out of it, and never goes
    back to an earlier one of these.
    """
    inside, outside = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    best = np.stack([outside, inside, outside], axis=1)
    number = {id(x): i for i, x in enumerate(elements)}
    for i in range(len(elements) - 1, 0, -1):
        best[number[id(elements[i].parent)]] += [best[i].max(), best[i, 1:].max(), best[i, 2]]
    state = np.zeros(len(elements), int)
    for i, x in enumerate(elements):
        least = state[number[id(x.parent)]] if i else 0
        state[i] = least + int(best[i, least:].argmax())
    return state == 1


def main_text(html: str | None, trees: list[tuple[float, Tree]]) -> str:
    """The blocks of the article in page order, one a line."""
    elements = parsed(html)
    chosen = {id(x) for x, y in zip(elements, consistent(elements, log_odds(trees, features(elements)))) if y}
    out, waiting = [], [elements[0]]
    while waiting:
        x = waiting.pop()
        if isinstance(x, tuple):
            out.append(x[0])
        else:
            waiting += [(p,) if isinstance(p, str) else p for p in reversed(x.parts) if id(x) in chosen or not isinstance(p, str)]
    return "\n".join(out)


def extracted(pages: DataFrame, trees: list[tuple[float, Tree]], html: str = "html") -> DataFrame:
    """``pages`` with the column ``html`` replaced by ``text``, the main text.

    A null or empty page, and one without an article, has an empty text. Rows are neither
    dropped nor merged; all other columns are kept, but for one that is called text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trees)
    kept = [c for c in pages.columns if c not in (html, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tables.pieces(batches, html, 4 << 20):
            texts = [main_text(h, shared.value) for h in part.column(html).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    schema = ", ".join([*(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept), "text string"])
    return pages.select(*kept, html).mapInArrow(run, schema)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = tables.read(spark, data_dir, "pages").select("page_id", "url", "html")
    return extracted(pages, fit(pages)).withColumn("n_chars", F.length("text").cast("long"))
