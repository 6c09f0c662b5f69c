"""The main text of web pages, found by boosted trees over the nodes of the page.

Every block element gets features: how much text it holds and how densely, how
much of it is links, what its tag and attributes say, how deep and where among
its siblings it stands. Boosted trees give it a probability of being main text.
The decisions are then taken for the page as a whole: on the way down from the
root, a page may enter the main text once and leave it once, so nothing inside
an excluded block comes back and no menu survives inside an article by chance.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.page_samples import sample_page

#: Generated pages on which the trees are trained; this bounds the training set at any size of the input.
TRAINING_PAGES = 800
TREES, DEPTH = 12, 5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
HIDDEN = frozenset("script style template noscript head title iframe object svg math select textarea button canvas audio video".split())
#: Tags that can stand in a head; any other tag, or text, ends a head that is still open.
HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: What a start tag closes if it is still open, up to the nearest of the tags that may hold it.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table body article section div main aside nav header footer form blockquote".split())
MAIN_WORDS = frozenset("article body content entry main post story text".split())
OTHER_WORDS = frozenset("ad ads advert banner breadcrumb comment comments consent cookie footer form header menu nav newsletter notice promo related reply share sidebar signup social sponsored subscribe widget".split())
TOKENS = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")
FEATURES = 20


class Block:
    __slots__ = ("tag", "parent", "depth", "attrs", "children", "chars", "own", "links", "tags", "stops", "at", "label")

    def __init__(self, tag: str, parent: int, depth: int, attrs: list[str], at: int, label: str | None):
        self.tag, self.parent, self.depth, self.attrs, self.at, self.label = tag, parent, depth, attrs, at, label
        self.children: list[int] = []
        self.chars = self.own = self.links = self.tags = self.stops = 0


class PageParser(HTMLParser):
    """The block elements of a page and its text pieces, each with the block it belongs to."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("", -1, 0, [], 0, None)]
        self.open = [("", 0)]  # tags that are open, each with its nearest block
        self.pieces: list[tuple[int, str]] = []  # (block or -1 for a break, text)
        self.hidden = self.linked = self.seen = 0

    def _pop(self, to: int) -> None:
        for tag, _ in self.open[to:]:
            self.hidden -= tag in HIDDEN
            self.linked -= tag == "a"
            if tag not in INLINE:
                self.pieces.append((-1, ""))
        del self.open[to:]

    def _end_head(self) -> None:
        for i, (tag, _) in enumerate(self.open):
            if tag == "head":
                self._pop(i)
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open[-1][0] == "head" and tag not in HEAD:
            self._end_head()
        at = self.open[-1][1]
        self.blocks[at].tags += 1
        if tag in VOID:
            self.pieces.append((at, " ") if tag == "br" else (-1, "") if tag == "hr" else (at, ""))
            return
        if tag not in INLINE:
            closes = CLOSES.get(tag, {"p"} if tag not in HIDDEN else ())
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in closes:
                    self._pop(i)
                    break
                if self.open[i][0] in HOLDERS:
                    break
            parent = self.open[-1][1]
            named = dict(attrs) if attrs else {}
            words = TOKENS.findall(f"{named.get('class') or ''} {named.get('id') or ''} {named.get('role') or ''}".lower()) if attrs else []
            at = len(self.blocks)
            self.blocks.append(Block(tag, parent, self.blocks[parent].depth + 1, words, self.seen, named.get("data-sample")))
            self.blocks[parent].children.append(at)
            self.pieces.append((-1, ""))
        self.open.append((tag, at))
        self.hidden += tag in HIDDEN
        self.linked += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self._pop(i)
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and not data.isspace():
            self._end_head()
        if self.hidden:
            return
        at = self.open[-1][1]
        self.pieces.append((at, data))
        n = len(data) if not data.isspace() else 0
        block = self.blocks[at]
        block.own += n
        block.links += n if self.linked else 0
        block.stops += data.count(".") + data.count(",")
        self.seen += n


def parse(html: str | None) -> PageParser:
    page = PageParser()
    page.feed(html or "")
    page.close()
    for i in range(len(page.blocks) - 1, -1, -1):  # children follow their parents
        b = page.blocks[i]
        b.chars += b.own
        if i:
            up = page.blocks[b.parent]
            up.chars += b.chars
            up.links += b.links
            up.tags += b.tags
            up.stops += b.stops
    return page


def features(page: PageParser) -> list[list[float]]:
    """A row of FEATURES numbers for each block."""
    rows, log = [], math.log1p
    above: list[tuple[int, int]] = []  # words of the attributes and tags from the root down
    total = page.blocks[0].chars + 1
    place = {c: i for b in page.blocks for i, c in enumerate(b.children)}
    for i, b in enumerate(page.blocks):
        good, bad = sum(w in MAIN_WORDS for w in b.attrs), sum(w in OTHER_WORDS for w in b.attrs)
        good += b.tag in ("article", "main")
        bad += b.tag in ("nav", "footer", "aside", "header", "form")
        up = above[b.parent] if i else (0, 0)
        above.append((up[0] + good, up[1] + bad))
        parent = page.blocks[b.parent] if i else b
        siblings = len(parent.children) if i else 1
        rows.append([
            log(b.chars), log(b.own), b.links / (b.chars + 1), log(b.tags), log(b.chars / (b.tags + 1)), float(b.depth),
            place.get(i, 0) / siblings, log(siblings), float(good), float(bad), float(up[0]), float(up[1]), b.chars / total,
            b.chars / (parent.chars + 1), b.at / total, b.stops / (b.chars + 1), float(b.tag == "p"), float(b.tag in ("li", "ul", "ol")),
            float(b.tag[:1] == "h" and b.tag[1:].isdigit()), float(b.tag in HIDDEN)])
    return rows


class Trees:
    """Boosted trees as arrays, so that a task scores all blocks of many pages at once."""

    def __init__(self, model):
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self.roots = [self._add(tree._call_java("rootNode")) for tree in model.trees]
        self.weights = list(model.treeWeights)

    def _add(self, node) -> int:
        at = len(self.nodes)
        self.nodes.append((-1, 0.0, at, at, node.prediction()))
        if node.subtreeDepth():
            split = node.split()
            self.nodes[at] = (split.featureIndex(), split.threshold(), self._add(node.leftChild()), self._add(node.rightChild()), 0.0)
        return at

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        feature, threshold, left, right, value = (np.array(c) for c in zip(*self.nodes))
        rows, margin = np.arange(len(x)), np.zeros(len(x))
        for root, weight in zip(self.roots, self.weights):
            at = np.full(len(x), root)
            for _ in range(DEPTH):
                at = np.where(x[rows, feature[at]] <= threshold[at], left[at], right[at])
            margin += weight * value[at]
        return 2 * margin


@lru_cache(maxsize=1)
def trained_trees(application: str, pages: int = TRAINING_PAGES) -> Trees:
    """Trees fitted to ``pages`` generated pages; the same for every input, so an application trains them once."""
    spark = SparkSession.getActiveSession()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for seed in batch["id"]:
                page = parse(sample_page(int(seed)))
                inside = [False]
                for b in page.blocks[1:]:
                    inside.append(b.label == "main" or b.label is None and inside[b.parent])
                out += [(x, float(y)) for x, y, b in zip(features(page), inside, page.blocks) if b.chars]
            yield pd.DataFrame(out, columns=["x", "label"])

    data = spark.range(pages, numPartitions=4).mapInPandas(rows, "x array<double>, label double") \
        .select(array_to_vector("x").alias("features"), "label")
    return Trees(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=5).fit(data))


def main_blocks(page: PageParser, odds: np.ndarray) -> list[bool]:
    """The blocks of the main text: the most probable choice in which every path from the root enters it and leaves it at most once."""
    n = len(page.blocks)
    best, choice = [[0.0] * 3 for _ in range(n)], [[0] * 3 for _ in range(n)]
    for i in range(n - 1, -1, -1):
        # states: not yet in the main text, in it, no longer in it
        b, score = page.blocks[i], best[i]
        weight = (1.0 + math.log1p(b.own)) * float(odds[i]) if b.chars else 0.0
        score[1] += weight
        if i:
            up = best[b.parent]
            for state, allowed in enumerate(((0, 1), (1, 2), (2,))):
                pick = max(allowed, key=score.__getitem__)
                choice[i][state] = pick
                up[state] += score[pick]
    states = [0] * n
    for i in range(1, n):
        states[i] = choice[i][states[page.blocks[i].parent]]
    return [s == 1 for s in states]


def block_texts(page: PageParser, chosen: list[bool]) -> str:
    """The chosen text: white space within a block becomes one space, blocks are joined by line breaks."""
    blocks, current = [], []
    for at, text in [*page.pieces, (-1, "")]:
        if at >= 0:
            if chosen[at]:
                current.append(text)
        elif current:
            line = SPACE.sub(" ", "".join(current)).strip()
            if line:
                blocks.append(line)
            current = []
    return "\n".join(blocks)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page; the text is empty if the page has none.

    Null and empty pages have an empty text. Broken markup is read as far as it
    goes: what is never closed ends with its parent. Repeated rows give repeated
    results; other columns are ignored; an empty table gives an empty result.
    """
    trees = trained_trees(pages.sparkSession.sparkContext.applicationId)

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        out: list[str] = []
        for at in range(0, len(html), 200):
            parsed = [parse(h) for h in html.iloc[at:at + 200]]
            rows = [features(p) for p in parsed]
            odds = trees.log_odds(np.array([r for page in rows for r in page]))
            ends = np.cumsum([len(r) for r in rows])
            out += [block_texts(p, main_blocks(p, odds[e - len(r):e])) for p, r, e in zip(parsed, rows, ends)]
        return pd.Series(out, dtype="object")

    found = pages.select("page_id", "url", text(F.col("html").cast("string")).alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
