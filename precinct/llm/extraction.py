"""Main text of web pages: a chain over the blocks of a page tells the article from the rest.

A page is cut into its leaf blocks, each with the elements around it. A linear-chain
conditional random field labels the blocks from those elements and from how the text
looks, and the best labelling of the page (Viterbi) keeps the article's blocks.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.batches import byte_runs
from precinct.llm.chain import Chain, best_labels, train
from precinct.llm.page_layouts import MAIN_MARK, labelled_layouts
from precinct.sources.tables import read_table

#: Pages of the corpus to learn from at most, and characters of one at most.
SAMPLE_PAGES = 400
SAMPLE_CHARS = 50_000

#: Elements inside a line of text; any other one starts a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr output "
                   "progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed frame hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
UNREAD = frozenset("script style template noscript iframe object svg math canvas select textarea button audio video map".split())
#: Elements that end at the next of their kind, and the elements beyond which they don't reach.
CLOSED_BY = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
             "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                           "header hr main menu nav ol p pre section table ul".split())
#: Elements that hold the article, the surest first, and those that hold something else, where pages say so.
ARTICLE = ("article", "main")
ASIDE = frozenset("nav footer aside form dialog head title".split())
#: Names of boxes that hold adverts or readers' comments, also inside the article's element, and beginnings of names that may.
FOREIGN = frozenset(".ad .ads .advert .adverts .advertisement .advertisements .comment .comments".split())
MAYBE_FOREIGN = (".ads", ".advert", ".comment", ".discuss", ".disqus", ".promo", ".replies", ".sponsor")

NAME_PART = re.compile(r"[A-Za-z]+")
BLANKS = re.compile(r"\s+")


@dataclass
class Block:
    """A leaf block: its text, the names of the elements around it, how much of it is links, and which element holds it.

    ``leaf`` is the innermost of those elements.
    """

    text: str
    around: tuple[str, ...]
    linked: int
    holder: int = 0
    leaf: str = ""


class _Blocks(HTMLParser):
    """The blocks of one page, in time proportional to its length however deep its elements lie.

    If ``known`` names are given, ``around`` has only those, each once.
    """

    def __init__(self, known: frozenset[str] | None = None):
        super().__init__(convert_charrefs=True)
        self.known = known
        self.blocks: list[Block] = []
        self.open: list[str] = []
        #: Where in ``open`` each tag stands, and the number, tag and names of the open elements that are no part of a line.
        self.at: dict[str, list[int]] = defaultdict(list)
        self.boxes: list[tuple[int, str, tuple[str, ...]]] = []
        self.text: list[str] = []
        self.linked = self.unread = self.links = self.opened = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.cut()
            if tag in ENDS_PARAGRAPH:
                self.end({"p"}, {"table", "button"})
            elif tag in CLOSED_BY:
                self.end(*CLOSED_BY[tag])
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        self.opened += 1
        self.at[tag].append(len(self.open))
        self.open.append(tag)
        if tag not in INLINE:
            names = [tag]
            for key, value in attrs:
                if key in ("class", "id", "role") and value:
                    names.extend("." + p.lower() for p in NAME_PART.findall(value))
            around = self.boxes[-1][2] if self.boxes else ()
            if self.known is not None:
                names = [n for n in dict.fromkeys(names) if n in self.known and n not in around]
            self.boxes.append((self.opened, tag, (*around, *names) if names else around))
        self.unread += tag in UNREAD
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.cut()
        self.end({tag}, set())

    def finish(self) -> None:
        """Read what follows the last complete tag."""
        self.close()
        self.cut()

    def end(self, tags: set[str], beyond: set[str]) -> None:
        """End the innermost open element of ``tags`` and all inside it, unless one of ``beyond`` is inside."""
        def innermost(tags: set[str]) -> int:
            return max((self.at[t][-1] for t in tags if self.at[t]), default=-1)

        found = innermost(tags)
        if found <= innermost(beyond):
            return
        while len(self.open) > found:
            tag = self.open.pop()
            self.at[tag].pop()
            self.unread -= tag in UNREAD
            self.links -= tag == "a"
            if tag not in INLINE:
                self.boxes.pop()

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.text.append(data)
            if self.links:
                self.linked += len(data)

    def cut(self) -> None:
        if self.text:
            text = BLANKS.sub(" ", "".join(self.text)).strip()
            if text:
                _, leaf, around = self.boxes[-1] if self.boxes else (0, "", ())
                self.blocks.append(Block(text, around, self.linked, self.boxes[-2][0] if len(self.boxes) > 1 else 0, leaf))
            self.text.clear()
        self.linked = 0


def page_blocks(html: str, known: frozenset[str] | None = None) -> list[Block]:
    """The leaf blocks of a page in order, character references decoded and blanks made single."""
    parser = _Blocks(known)
    parser.feed(html)
    parser.finish()
    return parser.blocks


def block_features(blocks: list[Block]) -> list[list[str]]:
    """For each block, what its surroundings, its text and its place say."""
    out = []
    titled = {b.holder for b in blocks if "h1" in b.around}
    for k, b in enumerate(blocks):
        words = b.text.count(" ") + 1
        last = b.text[-1]
        out.append(["bias", *("in " + n for n in set(b.around)), "leaf " + b.leaf,
                    f"words {min(words.bit_length(), 7)}", f"linked {4 * b.linked // max(1, len(b.text))}",
                    "ends sentence" if last in ".!?…:\"”»" else "ends open", "commas" if b.text.count(",") > 1 else "no commas",
                    "first" if k == 0 else "last" if k == len(blocks) - 1 else "inner",
                    "beside title" if b.holder in titled else "apart", *(["rights"] if "©" in b.text else [])])
    return out


@dataclass
class PageModel:
    """Feature weights and label moves of the chain over blocks."""

    weights: dict[str, float]
    chain: Chain

    @cached_property
    def names(self) -> frozenset[str]:
        """The element names that say something about a block inside."""
        return frozenset(f.removeprefix("in ") for f in self.weights if f.startswith("in ")) | {"h1"}

    def main_text(self, html: str) -> str:
        """The article's blocks joined by blank lines; empty if there are none."""
        blocks = page_blocks(html, self.names)
        get = self.weights.get
        labels = best_labels([sum(get(f, 0.0) for f in fs) for fs in block_features(blocks)], self.chain)
        return "\n\n".join(b.text for b, y in zip(blocks, labels) if y)


def label_by_elements(blocks: list[Block]) -> list[int] | None:
    """1 for blocks inside the page's article element and no other kind inside it.

    None if the page has no such element, or if it leaves in doubt what is the article: by further
    articles inside the first, or by names that only may stand for adverts or comments.
    """
    holder = next((tag for tag in ARTICLE if any(tag in b.around for b in blocks)), None)
    if holder is None:
        return None
    out = []
    for b in blocks:
        inside = b.around[b.around.index(holder) + 1:] if holder in b.around else None
        own = next((k for k, n in enumerate(inside or ()) if n[0] != "."), len(inside or ()))
        out.append(int(inside is not None and not (ASIDE | FOREIGN) & set(inside[own:])))
        if out[-1] and (holder in inside or any(n.startswith(MAYBE_FOREIGN) for n in inside)):
            return None
    return out


def fit(pages: Iterable[str]) -> PageModel:
    """A model of labelled layouts and of those ``pages`` that mark their article themselves."""
    labelled: list[tuple[list[Block], list[int]]] = []
    for html in labelled_layouts():
        blocks = page_blocks(html)
        labels = [int(b.text.startswith(MAIN_MARK)) for b in blocks]
        labelled.append(([Block(b.text.removeprefix(MAIN_MARK).strip() or ".", b.around, b.linked, b.holder, b.leaf) for b in blocks], labels))
    for html in pages:
        blocks = page_blocks(html)
        if blocks and (labels := label_by_elements(blocks)) is not None:
            labelled.append((blocks, labels))
    rows = [fs for blocks, _ in labelled for fs in block_features(blocks)]
    seen = Counter(f for fs in rows for f in fs)
    known = {f: k for k, f in enumerate(sorted(f for f, n in seen.items() if n > 2))}
    sets = [[known[f] for f in fs if f in known] for fs in rows]
    first = np.zeros(len(rows) + 1, bool)
    first[np.cumsum([0, *(len(b) for b, _ in labelled)])] = True
    weights, chain = train(np.arange(len(rows)), first[:-1], np.array([y for _, ys in labelled for y in ys]), np.concatenate(sets).astype(np.int64),
                           np.cumsum([0, *map(len, sets)]), len(known), rounds=150)
    return PageModel({f: float(weights[k]) for f, k in known.items()}, chain)


def learn(pages: DataFrame, sample: int = SAMPLE_PAGES) -> PageModel:
    """A model from at most ``sample`` pages, those with the smallest hashes, of up to ``SAMPLE_CHARS`` characters."""
    # Ids are chosen first, so that no task sends more pages than the sample has.
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample).distinct()
    texts = pages.select("page_id", "html").where(F.length("html").between(1, SAMPLE_CHARS)).join(F.broadcast(chosen), "page_id")
    return fit(r["html"] for r in texts.orderBy("page_id", "html").limit(sample).collect())


def main_text(spark: SparkSession, html: Column, model: PageModel) -> Column:
    """The main text of a page; a null page counts as empty and gives an empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = [shared.value.main_text(p or "") for a, n in byte_runs(pages) for p in pages.slice(a, n).to_pylist()]
        return pa.array(texts, pa.string())

    return extract(html)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    pages = read_table(spark, base_dir, "pages")
    texts = pages.select("page_id", "url", main_text(spark, F.col("html"), learn(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
