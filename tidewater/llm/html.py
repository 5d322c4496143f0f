"""The main text of web pages.

A page is cut into flat text blocks. A decision tree judges each by its number of words and its
share of linked words, by those of its neighbours, and by whether its surroundings are marked
as navigation, notices and the like. The tree is trained on a small labelled table.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form frameset h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section "
    "summary table tbody td tfoot th thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = frozenset("script style template noscript head title svg math iframe object audio video canvas".split())
#: What can stand in a page's head; any other tag ends it.
_HEAD = frozenset("html head title base link meta style script noscript template".split())
#: Tags that end an open one of the second kind, unless one of the third lies between.
_ENDS = {
    **dict.fromkeys(["li"], (("li",), ("ul", "ol", "menu"))),
    **dict.fromkeys(["dt", "dd"], (("dt", "dd"), ("dl",))),
    **dict.fromkeys(["td", "th"], (("td", "th"), ("tr", "table"))),
    **dict.fromkeys(["tr"], (("tr",), ("table",))),
    **dict.fromkeys(["option"], (("option",), ("select",))),
    **dict.fromkeys(_BLOCKS - {"li", "dt", "dd", "td", "th", "tr", "option", "body", "html"}, (("p",), tuple(_BLOCKS - {"p"}))),
}
_ASIDE = frozenset("nav footer aside form menu search dialog button select textarea fieldset".split())
#: Words in class, id or role that mark what isn't the article.
_NAMES = frozenset(
    "ad ads adv advert advertisement alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies copyright disqus footer form header login masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promoted promotion related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Names like has-sidebar tell what is beside or inside a part, not what it is.
_ABOUT = re.compile(r"\b(?:has|no|with|without)[-_][A-Za-z]+")

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "marked")
#: Blocks labelled by hand: the features in their order (links: share of linked words), then 1 for main text.
LABELLED = [
    (6, 0, 0, 0, 30, 0, 0, 1), (1, 0, 25, 0, 40, 0, 0, 1), (9, 0, 1, 1, 60, 0, 0, 1), (3, 0, 0, 0, 2, 0, 0, 1),
    (80, 0, 9, 0, 45, 0, 0, 1), (45, 0.1, 80, 0, 30, 0, 0, 1), (12, 0, 45, 0.1, 5, 0, 0, 1), (200, 0.05, 12, 0, 0, 0, 0, 1),
    (30, 0.3, 60, 0, 70, 0, 0, 1), (2, 0, 2, 0, 2, 0, 0, 1), (5, 0, 60, 0, 1, 1, 0, 1), (25, 0, 0, 0, 0, 0, 0, 1),
    (4, 1, 60, 0, 45, 0, 0, 1), (8, 1, 40, 0, 90, 0, 0, 1), (1, 0, 1, 1, 0, 0, 0, 1), (18, 0.2, 3, 1, 4, 1, 0, 1),
    (1, 1, 0, 0, 1, 1, 0, 0), (2, 1, 1, 1, 1, 1, 0, 0), (1, 1, 2, 1, 20, 0, 0, 0), (5, 1, 3, 1, 4, 1, 0, 0),
    (3, 1, 30, 0, 2, 1, 0, 0), (12, 0.9, 10, 1, 11, 0.8, 0, 0), (7, 0.8, 6, 1, 0, 0, 0, 0), (4, 1, 5, 1, 50, 0, 0, 0),
    (1, 1, 0, 0, 1, 1, 1, 0), (9, 0, 1, 1, 8, 0, 1, 0), (40, 0, 60, 0, 20, 0, 1, 0), (120, 0, 80, 0, 70, 0, 1, 0),
    (12, 0.2, 90, 0, 0, 0, 1, 0), (3, 0, 0, 0, 0, 0, 1, 0), (25, 0.1, 12, 0, 30, 0, 1, 0), (6, 0, 70, 0, 0, 0, 1, 0),
    (160, 0, 140, 0, 150, 0, 1, 1), (220, 0, 60, 0, 180, 0, 1, 1), (180, 0.05, 200, 0, 40, 0, 1, 1), (300, 0, 0, 0, 0, 0, 1, 1),
]


class Blocks(HTMLParser):
    """``blocks``: text, words, linked words and mark of each flat block of a page.

    A form or named part that holds the page's title or navigation and most of its unlinked words is a wrapper
    around the page and marks nothing.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool]] = []
        self.open: list[tuple[str, bool, tuple[int, ...]]] = []  # tag, hidden, parts around it that mark it
        self.held: Counter[str] = Counter()  # open tags by name
        self.marks: list[tuple[int, ...]] = []  # of each block
        self.parts = 0
        self.wrappers: set[int] = set()
        self.text: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self._end_block()
        plain = [words - linked for _, words, linked, _ in self.blocks]
        inside = dict.fromkeys(self.wrappers, 0)
        for marks, words in zip(self.marks, plain, strict=True):
            for part in inside.keys() & set(marks):
                inside[part] += words
        wrappers = {part for part, words in inside.items() if 2 * words > sum(plain)}
        self.blocks = [(*b[:3], not wrappers.issuperset(marks)) for b, marks in zip(self.blocks, self.marks, strict=True)]

    def _state(self) -> tuple[bool, tuple[int, ...]]:
        return self.open[-1][1:] if self.open else (False, ())

    def _end_block(self):
        words = "".join(self.text).split()
        if words:
            self.blocks.append((" ".join(words), len(words), self.linked, False))
            self.marks.append(self._state()[1])
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCKS:
            self._end_block()
        if self.held["head"] and tag not in _HEAD:
            self._leave("head")
        if tag in _ENDS:
            others, around = _ENDS[tag]
            self._leave(*others, within=around)
        if tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            return
        hidden, marks = self._state()
        if tag == "body":
            hidden, marks = False, ()
        else:
            if tag in ("h1", "nav"):
                self.wrappers.update(p for p in marks if p > 0)
            names = {w.lower() for k, v in attrs if k in ("class", "id", "role") and v for w in _NAME.findall(_ABOUT.sub("", v))}
            within = self.held["article"] or self.held["main"]
            if tag in ("article", "main"):
                # An article in another one, or one named so, is a comment or a teaser.
                if tag == "main" or not (within or names & _NAMES):
                    marks = ()
            elif tag in _ASIDE or (tag == "header" and not within) or (
                    tag != "html" and not (within and tag == "header") and names & _NAMES):
                self.parts += 1
                # Only forms and parts marked by their names can be wrappers; the others get negative numbers.
                marks = (*marks, self.parts if tag == "form" or tag not in _ASIDE | {"header"} else -self.parts)
        self.open.append((tag, hidden or tag in _HIDDEN, marks))
        self.held[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in _BLOCKS:
            self._end_block()
        self._leave(tag)

    def _leave(self, *tags: str, within: tuple[str, ...] = ()):
        """Closes the last open tag of these and all in it, unless one of ``within`` was opened since."""
        if not any(self.held[t] for t in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                self.held.subtract(t for t, *_ in self.open[i:])
                del self.open[i:]
                break
            if self.open[i][0] in within:
                break

    def parse_marked_section(self, i, report=1):
        """Skips sections such as ``<![if IE]>``, known or not, like comments."""
        end = self.rawdata.find(">", i)
        return end + 1 or -1

    def handle_data(self, data):
        if not self._state()[0]:
            self.text.append(data)
            if self.held["a"]:
                self.linked += len(data.split())


def features(blocks: list[tuple[str, int, int, bool]]) -> list[tuple[float, ...]]:
    """``FEATURES`` of each block; beyond the page's ends there are no words."""
    sizes = [(0, 0.0), *((words, min(1.0, linked / words)) for _, words, linked, _ in blocks), (0, 0.0)]
    return [(*sizes[i + 1], *sizes[i], *sizes[i + 2], float(b[3])) for i, b in enumerate(blocks)]


def train(spark: SparkSession, labelled=LABELLED) -> tuple:
    """The decision tree as nested ``(feature, threshold, below or equal, above)`` with labels as leaves."""
    rows = spark.createDataFrame([(Vectors.dense(x[:-1]), float(x[-1])) for x in labelled], ["features", "label"])
    model = DecisionTreeClassifier(maxDepth=6, seed=1).fit(rows)

    def node(n):
        if n.getClass().getSimpleName() == "LeafNode":
            return n.prediction()
        split = n.split()
        return split.featureIndex(), split.threshold(), node(n.leftChild()), node(n.rightChild())

    return node(model._call_java("rootNode"))


def _is_main(tree, values: tuple[float, ...]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, below, above = tree
        tree = below if values[feature] <= threshold else above
    return tree == 1


def main_text(html: str | None, tree: tuple) -> str:
    blocks = Blocks(html or "").blocks
    return "\n\n".join(b[0] for b, x in zip(blocks, features(blocks), strict=True) if _is_main(tree, x))


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    ``text`` is the main text with character references decoded, white space within a block as one space
    and blocks joined by an empty line; empty for a null or empty html. Repeated rows give repeated results.
    Other columns are ignored.
    """
    tree = train(pages.sparkSession)

    def run(batches):
        for batch in batches:
            texts = [main_text(html, tree) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
