"""The main text of web pages, as the highest-scoring run of words and tags.

A page is a sequence of words, which score above zero, and tags, which score
below. The run with the highest total is where the article is: long text with
few tags in it. One linear scan finds it. The scores come from pages whose own
markup says where their article is. The run only locates the article: the text
is that of the whole element around it, with its short first and last blocks.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.sources.tables import table_path

#: Pages with marked articles that are read at most to learn the scores.
SAMPLE_PAGES = 1000
#: Elements that mark a page's article.
MARKS = frozenset(["article", "main"])
#: Elements whose content is never part of the article.
LEFT_OUT = frozenset("aside button canvas dialog footer form head iframe map menu nav noscript object select svg template textarea".split())
#: Elements whose content is not markup.
RAW = "script|style|textarea|title|xmp"
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not end the text block they are in.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Tags that cost little where no page says what its article is.
TEXT_TAGS = ["aside", *(f"{end}{tag}" for tag in ("p", "br", "b", "i", "em", "strong", "h1", "h2", "h3", "blockquote") for end in ("", "/"))]
#: Values of class, id and role that name what is not the article.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus gdpr login modal navbar newsletter "
    "notice notices pagination popup promo promoted promotion recommended related reply respond share sharing sidebar social sponsor sponsored subscribe widget "
    "footer masthead menu nav navigation toolbar topbar".split()
)
#: Of these, those that name an advert even where they stand on a paragraph.
ADVERT_NAMES = frozenset("ad ads advert advertisement advertising promo promoted promotion sponsor sponsored".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Elements that hold whole articles or pages, as against blocks of text; the first is the page itself.
BOXES = frozenset(["", *"article body center div fieldset html main section td".split()])
#: Elements that may stand in the head; any other start tag ends it.
HEAD_TAGS = frozenset("base basefont bgsound link meta noscript script style template title".split())
#: For start tags that imply end tags: the elements they end, and those beyond which they end nothing.
IMPLIED_ENDS = {
    "body": (frozenset(["head"]), frozenset()),
    **dict.fromkeys(
        "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form header hgroup hr main menu nav ol p pre search section summary table ul".split()
        + sorted(HEADINGS),
        (frozenset(["p"]), frozenset("button caption object table td template th".split())),
    ),
    "li": (frozenset(["li", "p"]), frozenset("button dir menu object ol table td template th ul".split())),
    **dict.fromkeys(["dt", "dd"], (frozenset(["dt", "dd", "p"]), frozenset("button dl object table td template th".split()))),
    "option": (frozenset(["option"]), frozenset(["datalist", "optgroup", "select"])),
    "optgroup": (frozenset(["option", "optgroup"]), frozenset(["select"])),
    **dict.fromkeys(["td", "th"], (frozenset(["caption", "colgroup", "td", "th"]), frozenset(["table", "template", "tr"]))),
    "tr": (frozenset(["caption", "colgroup", "td", "th", "tr"]), frozenset(["table", "template"])),
    **dict.fromkeys(["tbody", "thead", "tfoot"], (frozenset("caption colgroup tbody td tfoot th thead tr".split()), frozenset(["table", "template"]))),
}

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/a-z][^>]*>|[^<]+|<",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")


@dataclass
class Element:
    """An element of a page; elements are numbered in the order of their start tags."""

    name: str
    rest: str
    parent: int
    #: Words in it and the elements in it.
    words: int = 0
    #: The number after that of the last element in it.
    end: int = 0
    aside: bool = False
    in_article: bool = False


class Piece(NamedTuple):
    """A tag's name or a piece of text, and the number of the element it stands in, opens or leaves."""

    tag: str
    text: str
    in_article: bool
    element: int


def _is_aside(name: str, rest: str, in_article: bool) -> bool:
    if name in LEFT_OUT or (name == "header" and not in_article):
        return True
    if name in ("html", "body") or name in INLINE or "=" not in rest:
        return False
    given = {key.lower(): "".join(value).lower().split() for key, *value in _ATTRIBUTE.findall(rest)}
    if name in HEADINGS:
        given.pop("id", None)  # the target of a link to this place
    names = {n for key in ("class", "id", "role") for n in given.get(key, ())}
    if name == "p":
        return bool(names & ADVERT_NAMES)
    return bool(names & ASIDE_NAMES) or ("header" in names and not in_article)


def _around_article(elements: list[Element]) -> set[int]:
    """The element that marks the page's article, and all that it stands in.

    It is the marking element with the most words, and any other in it that
    holds most of them. Comments and teasers may be marked as articles too.
    """
    marks = [number for number, element in enumerate(elements) if element.name in MARKS]
    around: set[int] = set()
    if marks:
        largest = max(marks, key=lambda number: elements[number].words)
        for number in marks:
            if number == largest or (largest < number < elements[largest].end and 2 * elements[number].words > elements[largest].words):
                while number >= 0 and number not in around:
                    around.add(number)
                    number = elements[number].parent
    return around


def _close(stack: list[int], elements: list[Element], opened: Counter, keep: int) -> None:
    """Close all but the first ``keep`` open elements."""
    while len(stack) > keep:
        opened[elements[stack.pop()].name] -= 1


def _end_implied(stack: list[int], elements: list[Element], opened: Counter, name: str) -> None:
    """Close the open elements that a start tag ends, as authors may leave out their end tags."""
    if elements[stack[-1]].name == "head" and name not in HEAD_TAGS:
        _close(stack, elements, opened, len(stack) - 1)
    ended, beyond = IMPLIED_ENDS.get(name, ((), ()))
    keep = len(stack)
    for place in range(len(stack) - 1, 0, -1) if any(opened[x] for x in ended) else ():
        inner = elements[stack[place]].name
        if inner in beyond:
            break
        if inner in ended:
            keep = place
    _close(stack, elements, opened, keep)


def parsed(page: str) -> tuple[list[Element], list[Piece]]:
    """The elements of the page, the first of them the page itself, and its pieces in order without what is set aside.

    An element set aside leaves the tag ``aside`` in its place; one that is or
    holds the marked article is never set aside. An end tag closes every
    element opened since its start tag; one without a start tag closes nothing.
    End tags that authors may leave out are implied.
    """
    elements, stack, opened = [Element("", "", -1)], [0], Counter()
    found: list[tuple[str, str, int, int]] = []
    # No tag begins after the last one has ended; looking for its end there would take a walk over the rest each time.
    ended = page.rfind(">") + 1
    page = page[:ended] + page[ended:].replace("<", "&lt;")
    for token in _TOKEN.finditer(page):
        name, inner = token["name"], stack[-1]
        if not name:
            text = token[0]
            if text[0] != "<" or text == "<":
                if elements[inner].name == "head" and not text.isspace():
                    _close(stack, elements, opened, len(stack) - 1)
                    inner = stack[-1]
                found.append(("", html.unescape(text), inner, inner))
                elements[inner].words += len(text.split())
            continue
        name = name.lower()
        if token["end"]:
            if opened[name]:
                place = len(stack) - 1
                while elements[stack[place]].name != name:
                    place -= 1
                _close(stack, elements, opened, place)
            found.append(("/" + name, "", inner, stack[-1]))
            continue
        _end_implied(stack, elements, opened, name)
        inner = stack[-1]
        if name not in VOID:
            stack.append(len(elements))
            opened[name] += 1
            elements.append(Element(name, token["rest"], inner))
        found.append((name, "", inner, stack[-1]))

    for number in range(len(elements) - 1, -1, -1):
        element = elements[number]
        element.end = max(element.end, number + 1)
        if number:
            outer = elements[element.parent]
            outer.words += element.words
            outer.end = max(outer.end, element.end)
    around = _around_article(elements)
    for number, element in enumerate(elements[1:], 1):
        outer = elements[element.parent]
        element.aside = outer.aside or (number not in around and _is_aside(element.name, element.rest, outer.in_article))
        element.in_article = outer.in_article or element.name in MARKS
    return elements, [
        Piece("aside" if elements[after].aside else tag, text, elements[after].in_article, after) for tag, text, before, after in found if not elements[before].aside
    ]


@dataclass
class RegionScores:
    """What a word adds to a run and what each tag takes from it."""

    word: float = 1.0
    tags: dict[str, float] = field(default_factory=lambda: dict.fromkeys(TEXT_TAGS, -0.1))
    #: For tags that no labelled page has.
    other: float = -1.0

    def region(self, pieces: list[Piece]) -> tuple[int, int]:
        """The run of pieces with the highest total, the first of equal ones."""
        best, chosen, total, start = 0.0, (0, 0), 0.0, 0
        for place, (tag, text, *_) in enumerate(pieces):
            total += self.tags.get(tag, self.other) if tag else self.word * len(text.split())
            if total <= 0:
                total, start = 0.0, place + 1
            elif total > best:
                best, chosen = total, (start, place + 1)
        return chosen


def whole_article(elements: list[Element], pieces: list[Piece], first: int, last: int) -> tuple[int, int]:
    """The run of pieces from ``first`` to ``last``, extended to all of the article it lies in.

    It takes in every marked article that it reaches into. Without one, it
    takes in the element that holds all its blocks, and a main heading that
    stands beside that element, before it. The body holds the rest of the page
    too, so there it only reaches from the first to the last heading, paragraph
    or text that stands directly in it.
    """
    held = sorted({piece.element for piece in pieces[first:last] if piece.text.strip()})
    if not held:
        return first, last

    def extended(chosen: Callable[[int], bool]) -> tuple[int, int]:
        places = [place for place, piece in enumerate(pieces) if piece.text.strip() and chosen(piece.element)]
        return min([first, *places[:1]]), max([last, *(place + 1 for place in places[-1:])])

    def outermost(chosen: Callable[[Element], bool]) -> list[int]:
        """For each element the outermost chosen one that it is or stands in, else 0."""
        outer = [0]
        for number, element in enumerate(elements[1:], 1):
            outer.append(outer[element.parent] or (number if chosen(element) else 0))
        return outer

    for mark in ("article", "main"):
        # An article may hold others, such as quoted ones.
        marked = outermost(lambda element: element.name == mark)
        articles = {marked[number] for number in held} - {0}
        if articles:
            return extended(lambda number: marked[number] in articles)

    box = held[0]
    while elements[box].end <= held[-1] or elements[box].name not in BOXES:
        box = elements[box].parent
    if elements[box].name in ("", "html", "body"):
        direct = outermost(lambda element: element.parent == box and (element.name in HEADINGS or element.name == "p"))
        return extended(lambda number: number == box or direct[number] > 0)
    beside = [n for n in range(elements[box].parent + 1, box) if elements[n].name == "h1" and elements[n].parent == elements[box].parent]
    start = beside[-1] if beside and not any(e.name == "h1" for e in elements[box : elements[box].end]) else box
    return extended(lambda number: start <= number < elements[box].end)


def main_text(page: str | None, scores: RegionScores) -> str:
    """The text blocks of the article around the best region, parted by an empty line."""
    elements, pieces = parsed(page or "")
    first, last = whole_article(elements, pieces, *scores.region(pieces))
    blocks: list[str] = []
    block, inside = [], False
    for place, (tag, text, *_) in enumerate([*pieces, Piece("p", "", False, 0)]):
        if not tag:
            block.append(text)
            inside |= first <= place < last and not text.isspace()
        elif tag.strip("/") in INLINE:
            block.append(" " if tag == "br" else "")
        elif tag.strip("/") in ("td", "th"):
            block.append(" ")
        else:
            if inside and (words := "".join(block).split()):
                blocks.append(" ".join(words))
            block, inside = [], False
    return "\n\n".join(blocks)


def scores_from(counts: dict[str, tuple[int, int]]) -> RegionScores:
    """Scores from how often each tag, and ``""`` for words, stands inside and outside of articles.

    A tag costs more the more often it stands outside, in units of words. Tags
    that mostly stand inside cost next to nothing.
    """
    if not counts.get("", (0, 0))[0]:
        return RegionScores()
    odds = {name: float(np.log((inside + 0.5) / (outside + 0.5))) for name, (inside, outside) in counts.items()}
    return RegionScores(word=1.0, tags={name: min(-0.01, 10 * value) for name, value in odds.items() if name} | {"aside": -0.01})


def learn_scores(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> RegionScores:
    """Scores from at most ``sample_pages`` pages that mark their article, those with the lowest hashes.

    The pages are counted first, so that only a few times as many as are
    wanted are sorted.
    """
    marked = pages.select(F.col(html_col).alias("html")).where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    below = 4 * sample_pages * (1 << 30) // max(1, marked.count())
    placed = marked.withColumn("place", F.pmod(F.xxhash64("html"), F.lit(1 << 30))).where(F.col("place") < below)
    sample = placed.orderBy("place").limit(sample_pages).select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for page in batch["html"].to_pylist():
                for tag, text, inside, _ in parsed(page)[1]:
                    found[tag, inside and tag.strip("/") not in MARKS] += 1 if tag else len(text.split())
        rows = [(tag, inside, number) for (tag, inside), number in found.items()]
        yield pa.RecordBatch.from_pylist([{"tag": t, "inside": i, "number": n} for t, i, n in rows], schema=form)

    form = pa.schema([("tag", pa.string()), ("inside", pa.bool_()), ("number", pa.int64())])
    counts = sample.mapInArrow(count, "tag string, inside boolean, number long").groupBy("tag").agg(
        F.sum(F.when(F.col("inside"), F.col("number")).otherwise(0)).alias("inside"), F.sum(F.when(~F.col("inside"), F.col("number")).otherwise(0)).alias("outside")
    )
    return scores_from({r["tag"]: (r["inside"], r["outside"]) for r in counts.collect()})


def extracted(pages: DataFrame, scores: RegionScores, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the html.

    A null or empty page, or one without words outside of its menus and the
    like, has an empty text. Markup may be broken or unclosed. Repeated rows
    are treated alike, and an empty table gives an empty result.
    """
    others = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, text_col)]
    rows = pages.select(*others, F.col(f"`{html_col}`").alias(text_col))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page, scores) for page in batch.column(batch.num_columns - 1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=batch.schema.names)

    return rows.mapInArrow(extract, rows.schema)


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return extracted(pages, learn_scores(pages)).withColumn("n_chars", F.length("text").cast("long"))
