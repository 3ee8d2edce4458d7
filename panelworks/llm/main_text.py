"""Main text of web pages by a tree-structured graphical model.

Every block element and every stretch of text of a page is a node that is frame
(the page and its wrappers), content or surrounding (menus, adverts, comments
and the like).  What a node looks like speaks for some labels, and potentials
between parent and child tie it to its place in the tree.  Messages passed up
and then down the tree give each node's exact marginal, and text whose most
likely label is content is kept.  The potentials are trained from labelled pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.page_samples import labelled_pages

LABELS = ("frame", "content", "surrounding")
#: Elements whose text is never shown as text.
_RAW = "annotation-xml|annotation|script|style|noscript|template|title|textarea|select|svg|iframe|object|canvas|audio|video"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*(?<=/)>|<({_RAW})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>(?:.*?</\1\s*>|.*\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|([^<]+|<)", re.S | re.I)
_NAMED = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden|style|data-label)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rt rp s samp small "
                    "span strike strong sub sup time tt u var wbr img input link meta base source track area col embed param "
                    # Formulas stand within their sentence.
                    "math semantics mrow mi mn mo ms mtext mspace msup msub msubsup mfrac msqrt mroot mover munder munderover mtable mtr mtd "
                    "mstyle mpadded mphantom menclose merror mmultiscripts mprescripts none".split())
_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Elements that end an open one of the same group.
_SIBLINGS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
_TAGS = {tag: i for i, tag in enumerate(
    "other text html body div section article main p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th blockquote pre figure figcaption "
    "nav header footer aside form button dialog address details fieldset menu".split())}
#: What class names, ids and roles say about an element.
_WORDS = {word: kind for kind, words in enumerate((
    "article content post entry story main text body",
    "nav navigation navbar menu breadcrumb breadcrumbs pagination toc tabs",
    "sidebar aside widget related recommended popular trending",
    "ad ads advert advertisement advertising banner promo promotion sponsored sponsor",
    "cookie cookies consent notice popup modal overlay alert gdpr disclaimer",
    "comment comments reply replies discussion respond disqus",
    "footer header masthead copyright contentinfo complementary",
    "share sharing social newsletter subscribe signup login search form"), 1) for word in words.split()}
_HIDDEN = 9


@dataclass
class Nodes:
    """The trees of many pages: parents come before their children."""

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    tags: list[int] = field(default_factory=list)
    words: list[int] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)

    def add(self, parent: int, tag: str, word: int = 0, size: int = 0, label: int | None = None, text: str | None = None) -> int:
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.tags.append(_TAGS.get(tag, 0))
        self.words.append(word)
        self.sizes.append(size)
        self.labels.append(self.labels[parent] if label is None else label)
        self.texts.append(text)
        return len(self.parents) - 1

    def add_page(self, page: str) -> None:
        """Parse a page, however badly nested; adds a root and everything below it."""
        opened = [("html", self.add(-1, "html", label=0))]
        pieces: list[str] = []
        linked = in_link = 0

        def flush() -> None:
            nonlocal linked
            if pieces:
                text = " ".join(html.unescape("".join(pieces)).split())
                pieces.clear()
                if text:
                    parent = opened[-1][1]
                    size = (1 if len(text) < 25 else 2 if len(text) < 100 else 3) + 3 * (2 * linked > len(text))
                    self.add(parent, "text", size=size, label=self.labels[parent] or 1, text=text)
                linked = 0

        def close(names: Iterable[str], within: Iterable[str] = ()) -> None:
            for place in range(len(opened) - 1, 0, -1):
                if opened[place][0] in names:
                    del opened[place:]
                    return
                if opened[place][0] in within:
                    return

        for raw, closing, tag, attributes, text in _TOKEN.findall(page):
            if text:
                pieces.append(text)
                linked += in_link * len(text)
            elif tag:
                tag = tag.lower()
                if tag == "a":
                    in_link = int(not closing)
                elif tag == "br":
                    pieces.append(" ")
                elif tag not in _INLINE:
                    flush()
                    if closing:
                        in_link = 0
                        close((tag,))
                        continue
                    if tag in ("html", "head", "hr"):
                        continue
                    if opened[-1][0] in _PARAGRAPHS:
                        opened.pop()
                    if tag in _SIBLINGS:
                        close(_SIBLINGS[tag].split(), ("ul", "ol", "dl", "table"))
                    word, label = self._described(attributes) if attributes.strip() else (0, None)
                    node = self.add(opened[-1][1], tag, word, label=label)
                    if not attributes.endswith("/"):
                        opened.append((tag, node))
        flush()

    @staticmethod
    def _described(attributes: str) -> tuple[int, int | None]:
        kind, label = 0, None
        for name, value in _NAMED.findall(attributes):
            name, value = name.lower(), value.strip("\"'").lower()
            if name == "data-label":
                label = LABELS.index(value) if value in LABELS else None
            elif name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
                kind = _HIDDEN
            elif name in ("class", "id", "role"):
                # A word for a surrounding outweighs one for content, as in "post-comments".
                kind = max([kind, *(_WORDS.get(word, 0) for word in re.split(r"[^a-z]+", value))])
        return kind, label


class ContentModel:
    """Log potentials of labels given a node's looks, and of a child's label given its parent's."""

    def __init__(self, pages: Iterable[str]):
        nodes = Nodes()
        for page in pages:
            nodes.add_page(page)
        labels, parents = np.array(nodes.labels), np.array(nodes.parents)

        def potentials(values: list[int], count: int, smoothing: float) -> np.ndarray:
            counts = np.full((count, len(LABELS)), smoothing)
            np.add.at(counts, (np.array(values), labels), 1)
            return np.log(counts / counts.sum(axis=0))

        self.tags = potentials(nodes.tags, len(_TAGS), 0.5)
        self.words = potentials(nodes.words, _HIDDEN + 1, 0.5)
        self.sizes = potentials(nodes.sizes, 7, 0.5)
        child = parents >= 0
        pairs = np.full((len(LABELS), len(LABELS)), 0.1)
        np.add.at(pairs, (labels[parents[child]], labels[child]), 1)
        self.pairs = np.log(pairs / pairs.sum(axis=1, keepdims=True))

    def marginals(self, nodes: Nodes) -> np.ndarray:
        """Probability of each label for every node, by sum-product message passing over all trees at once."""
        parents, depths = np.array(nodes.parents), np.array(nodes.depths)
        belief = self.tags[nodes.tags] + self.words[nodes.words] + self.sizes[nodes.sizes]
        levels = [np.flatnonzero(depths == depth) for depth in range(depths.max() + 1)]
        belief[levels[0]] += np.log([0.98, 0.01, 0.01])
        upward = np.zeros_like(belief)
        for level in reversed(levels[1:]):
            upward[level] = np.logaddexp.reduce(self.pairs[None] + belief[level, None, :], axis=2)
            np.add.at(belief, parents[level], upward[level])
        for level in levels[1:]:
            # What the parent knows without this child.
            rest = belief[parents[level]] - upward[level]
            rest -= rest.max(axis=1, keepdims=True)
            belief[level] += np.logaddexp.reduce(self.pairs[None] + rest[:, :, None], axis=1)
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)


def main_texts(model: ContentModel, pages: list[str | None]) -> list[str]:
    nodes, ends = Nodes(), []
    for page in pages:
        nodes.add_page(page or "")
        ends.append(len(nodes.parents))
    content = model.marginals(nodes).argmax(axis=1) == LABELS.index("content")
    kept = [text if keep else None for text, keep in zip(nodes.texts, content.tolist())]
    return [" ".join(filter(None, kept[start:end])) for start, end in zip([0, *ends], ends)]


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in place of it, as ``text_col``.

    Character references are decoded, white space within a block becomes one
    space, and blocks follow in page order, joined by a space.  Null and empty
    pages and pages without content give an empty text.  All rows stay.
    """
    others = [name for name in pages.columns if name not in (html_col, text_col)]
    model = ContentModel(labelled_pages())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column(len(others)).to_pylist()
            found = [text for start in range(0, len(contents), 500) for text in main_texts(model, contents[start : start + 500])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.string())], [*others, text_col])

    rows = pages.select(*others, F.coalesce(F.col(html_col), F.lit("")).alias(text_col))
    schema = rows.schema
    return rows.mapInArrow(extract, schema)
