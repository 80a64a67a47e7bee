"""Main text of web pages, chosen by boosted trees over the nodes of the document tree.

Every block element gets features: its tag and attribute words, those around it, depth, place
among its siblings, and how much text and how many links its subtree holds. Trees give the odds
that a node belongs to the article. The choice is then made for the whole tree at once: whatever
stands in a dropped node is dropped, and the choice with the highest total odds wins.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starmart.llm.batches import bounded_sample
from starmart.llm.boosting import Trees, fit_trees
from starmart.session import stored
from starmart.sources.tables import read_table

#: Pages read to train, about, at most.
MAX_SAMPLE = 2_000
INLINE = frozenset(
    "a abbr audio b bdi bdo big canvas cite code data del dfn em font i ins kbd label map mark math meter output picture progress q rb rp rt rtc ruby "
    "s samp slot small span strike strong sub sup time tt u var video".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("head script style template noscript title svg iframe object select textarea button".split())
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup "
    "li main menu nav ol p pre search section summary table ul".split()
)
#: An element of the first kind ends where the next of its kind begins.
SELF_ENDING = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Words of tags, classes and ids that speak for an article, and for what surrounds one.
ARTICLE_WORDS = frozenset("article main content post entry story body text blog page".split())
OTHER_WORDS = frozenset(
    "nav menu footer header sidebar aside ad ads advert advertisement banner sponsor promo cookie consent notice popup modal form login signup subscribe newsletter "
    "search share social related recommended comment comments reply respond breadcrumb pagination toolbar widget copyright legal".split()
)
WORDS = re.compile("[a-z]+")


@dataclass
class Node:
    """A block element; ``words`` are those of its tag, class, id and role."""

    tag: str
    words: list[str]
    parent: int
    place: int
    children: list[int] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    blocks: int = 0


class PageTree(HTMLParser):
    """Block elements of a page, and its text blocks in order, each with the node it stands in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#page", [], -1, 0)]
        self.blocks: list[tuple[int, str]] = []
        self.open, self.held = [0], []
        self.links = self.silent = self.holder = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.held).split())
        self.held.clear()
        if text:
            self.blocks.append((self.holder, text))
            self.nodes[self.holder].blocks += 1

    def leave(self, depth: int) -> None:
        """Close elements; silent ones, and those inside them, don't interrupt the text around."""
        silent = sum(self.nodes[node].tag in SILENT for node in self.open[depth:])
        if silent == self.silent and self.nodes[self.open[depth]].tag not in SILENT:
            self.end_block()
            self.links = 0
        self.silent -= silent
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links = 1
        if tag in ("br", "hr", "img"):
            self.held.append(" ")
        if tag in INLINE or tag in VOID:
            return
        if not self.silent and tag not in SILENT:
            last = self.nodes[self.open[-1]].tag
            if last == "p" and tag not in ENDS_PARAGRAPH:
                return
            if last == "p" or tag in SELF_ENDING.get(last, ()):
                self.leave(len(self.open) - 1)
            self.end_block()
        words = [tag, *(w for name, value in attrs if name in ("class", "id", "role") for w in WORDS.findall((value or "").lower()))]
        parent = self.open[-1]
        self.nodes[parent].children.append(len(self.nodes))
        self.nodes.append(Node(tag, words, parent, len(self.nodes[parent].children)))
        self.open.append(len(self.nodes) - 1)
        self.silent += tag in SILENT

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in INLINE or tag in VOID:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.nodes[self.open[depth]].tag == tag:
                self.leave(depth)
                break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.held.append(data)
            self.holder = self.open[-1]
            node = self.nodes[self.open[-1]]
            node.chars += len(data)
            node.linked += len(data) * self.links


def node_features(nodes: list[Node]) -> list[list[float]]:
    chars, linked, blocks = ([getattr(n, x) for n in nodes] for x in ("chars", "linked", "blocks"))
    size = [1] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        for total in (chars, linked, blocks, size):
            total[nodes[i].parent] += total[i]
    good, bad, depth, rows = [0] * len(nodes), [0] * len(nodes), [0] * len(nodes), []
    before = 0
    for i, node in enumerate(nodes):
        up = node.parent
        own_good, own_bad = sum(w in ARTICLE_WORDS for w in node.words), sum(w in OTHER_WORDS for w in node.words)
        if up >= 0:
            good[i], bad[i], depth[i] = good[up] + own_good, bad[up] + own_bad, depth[up] + 1
        siblings = len(nodes[up].children) if up >= 0 else 1
        rows.append([
            own_good, own_bad, good[i], bad[i], depth[i], node.place, siblings, node.place / siblings,
            node.tag == "p", len(node.tag) == 2 and node.tag[0] == "h", node.tag in ("li", "ul", "ol"),
            np.log1p(chars[i]), linked[i] / (chars[i] + 1), chars[i] / size[i], chars[i] / (blocks[i] + 1), chars[i] / (chars[0] + 1), before / (chars[0] + 1),
        ])
        before += node.chars
    return rows


def kept_nodes(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """The choice of highest total log-odds in which no kept node stands in a dropped one."""
    keep, drop = odds.tolist(), (-odds).tolist()
    best = keep[:]
    for i in range(len(nodes) - 1, 0, -1):
        best[nodes[i].parent] += max(best[i], drop[i])
        drop[nodes[i].parent] += drop[i]
    kept = [True]
    for i in range(1, len(nodes)):
        kept.append(kept[nodes[i].parent] and best[i] >= drop[i])
    return kept


def labelled(nodes: list[Node]) -> list[int] | None:
    """Labels of a page that marks its article itself; what holds an article counts as part of it."""
    inside = [False] * len(nodes)
    label = [0] * len(nodes)
    for i, node in enumerate(nodes):
        begins = node.tag in ("article", "main")
        inside[i] = not any(w in OTHER_WORDS for w in node.words) and (begins or (node.parent >= 0 and inside[node.parent]))
        label[i] = int(inside[i])
    for i in range(len(nodes) - 1, 0, -1):
        label[nodes[i].parent] |= label[i]
    return label if any(inside) else None


def fit_page_trees(pages: DataFrame) -> Trees:
    """Learn from about MAX_SAMPLE pages at most that name their article by a tag.

    Each page is also learned as if written with plain div elements, which have a telling class or none.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        good, bad = sorted(ARTICLE_WORDS), sorted(OTHER_WORDS)
        for batch in batches:
            rows = []
            for html in batch["html"]:
                nodes = PageTree(html).nodes
                labels = labelled(nodes)
                if labels is None:
                    continue
                rows += zip(labels, node_features(nodes), strict=True)
                pick = zlib.crc32(html.encode("utf-8", "replace"))
                for i, node in enumerate(nodes):
                    words = good if node.tag in ("article", "main") else bad if any(w in OTHER_WORDS for w in node.words) else None
                    if words:
                        node.tag, node.words = "div", ["div", words[(pick + i) % len(words)]] if (pick >> 8) % 4 else ["div"]
                rows += zip(labels, node_features(nodes), strict=True)
            yield pd.DataFrame(rows, columns=["label", "features"])

    sample = bounded_sample(pages.where(F.col("html").isNotNull()).select("page_id", "html"), "page_id", MAX_SAMPLE)
    return fit_trees(stored(sample.mapInPandas(examples, "label int, features array<double>"), "page-nodes"))


def main_text(html: Column, trees: Trees) -> Column:
    """Article text of a whole page: blocks in page order, one a line; '' for a null or empty page."""
    parts: dict[str, np.ndarray | float] = trees.__dict__
    judge: Callable = Trees.log_odds

    @pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        from types import SimpleNamespace

        frozen, texts = SimpleNamespace(**parts), []
        for start in range(0, len(pages), 64):
            parsed = [PageTree(p if isinstance(p, str) else "") for p in pages.iloc[start : start + 64]]
            odds = judge(frozen, np.array([row for page in parsed for row in node_features(page.nodes)], float))
            ends = np.cumsum([len(page.nodes) for page in parsed])[:-1]
            for page, own in zip(parsed, np.split(odds, ends), strict=True):
                kept = kept_nodes(page.nodes, own)
                texts.append("\n".join(text for node, text in page.blocks if kept[node]))
        return pd.Series(texts, dtype=object)

    return extract(html)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    found = pages.select("page_id", "url", main_text(F.col("html"), fit_page_trees(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
