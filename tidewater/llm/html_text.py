"""The main text of web pages, by rules on blocks in two passes."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A tag from its name on.  Quotes only count where they open the value of an attribute.
TAG = re.compile(r"(/?)([a-z][a-z0-9:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>", re.I)
# Elements whose content is no text.
HIDDEN = set("script style title template noscript textarea svg iframe".split())
HIDDEN_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in HIDDEN}
PLAIN_TAG = re.compile(r"(/?)([a-z][a-z0-9:-]*+)([^>]*+)>", re.I)
HREF = re.compile(r"\bhref\s*=", re.I)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Tags within a block; any other tag ends it.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup svg time tt u var wbr".split())
# Elements that are closed by their own end tag and say where a block stands.
REGIONS = set("article aside body button details dialog div dl fieldset figure footer form header main menu nav ol section select table ul".split())
# Regions that hold no main text, by tag and by the words of their class, id or role.
FURNITURE_TAGS = set("aside button dialog footer form menu nav select".split())
FURNITURE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog"
    " disclaimer discussion footer form masthead menu modal nav navbar navigation newsletter notice notification popup promo promoted reader-comments related"
    " replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
# What discussions are called; they can be longer than the text that they are about.
DISCUSSION_WORDS = set("comment comments discussion reader-comments replies reply respond".split())
# Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it not of on or she that the their they this to was we were which with you"
    " aber als auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nicht sich sie sind so und von war wie zu"
    " au aux avec ce ces dans de du elle en est et il ils je la le les mais ne nous ou par pas plus pour que qui sa se son sur un une vous"
    " al como con del el ella esta este fue ha las lo los más me muy no o para pero por si sin su sus una y ya".split()
)

# Letters of scripts in which none of these languages is written, and those that stand for whole syllables or words.
OTHER_SCRIPT = re.compile("[\u0370-\u1dff\u2e80-\ud7ff\uf900-\ufaff\U00020000-\U0003ffff]")
IDEOGRAPH = re.compile("[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

SHORT_CHARS = 70
LINK_SHARE = 0.4
STOP_SHARE = 0.15
# Stop words among the long blocks of a page whose language has a list.
KNOWN_LANGUAGE_SHARE = 0.25
# How much a character counts in the search for the region with the main text.
ARTICLE_WEIGHT = 4
DISCUSSION_WEIGHT = 0.1


@dataclass
class Block:
    """A stretch of text between tags that break lines."""

    mark: int  # number of the innermost regions around it that look like furniture, or 0
    article: int  # number of the article that it stands in, or 0
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    furniture: bool = False


@dataclass
class Mark:
    """Regions that look like furniture for the same reason, side by side."""

    outer: int  # number of the next such regions around them, or 0
    weight: float  # of its text in the search for the main text; 0 if it can't hold that


def find_furniture(blocks: list[Block], marks: list[Mark], starts: list[int]) -> None:
    """Say which blocks are furniture: those in marked regions, except wrappers.

    A form or a layout named after its sidebar may hold the whole page, and each paragraph
    may be a widget.  So the mark with more text of its own than any other, and than there
    is without a mark, stands for wrappers, and so do those around it.  Text of an article
    that begins under the mark counts more, that of discussions less.  ``starts`` has the
    mark under which each article begins.
    """
    weights = Counter({0: 0})
    for b in blocks:
        if b.linked <= LINK_SHARE * len(b.text):
            weights[b.mark] += len(b.text) * marks[b.mark].weight * (ARTICLE_WEIGHT if b.article and starts[b.article] == b.mark else 1)
    mark = max(weights, key=weights.get)
    wrappers = {0}
    if is_long(" ".join(b.text for b in blocks if b.mark == mark)):
        while mark:
            wrappers.add(mark)
            mark = marks[mark].outer
    for b in blocks:
        b.furniture = b.mark not in wrappers


def find_tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """The markup of a page in order: where it begins and ends, a slash for an end tag, the
    tag's name in small letters, and its attributes.

    Comments and elements without text have no name and end with their content.  The page is
    read once from front to back: if quotes leave a tag open to the end of the page, quotes
    don't count from there on.
    """
    quotes, at = True, page.find("<")
    while at >= 0:
        end, slash, name, attributes = 0, "", "", ""
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4) + 3 if page.find("-->", at + 4) >= 0 else len(page)
        elif page[at + 1 : at + 2] in ("!", "?"):
            end = page.find(">", at) + 1
        elif (page[at + 2 : at + 3] if page[at + 1 : at + 2] == "/" else page[at + 1 : at + 2]).isalpha():
            tag = TAG.match(page, at + 1) if quotes else None
            if not tag and (close := page.find(">", at)) >= 0:
                quotes, tag = False, PLAIN_TAG.match(page, at + 1, close + 1)
            elif not tag:
                return
            if tag:
                end, slash, name, attributes = tag.end(), tag[1], tag[2].lower(), tag[3]
                if name in HIDDEN and not slash and not (name == "svg" and attributes.endswith("/")):
                    close = HIDDEN_END[name].search(page, end)
                    end, name = close.end() if close else len(page), ""
        if end:
            yield at, end, slash, name, attributes
        at = page.find("<", end or at + 1)


def split_blocks(page: str) -> list[Block]:
    """The blocks of a page that have text, in order.  Unclosed tags are tolerated."""
    blocks, open_regions, link, at = [Block(0, 0)], [("", 0, 0)], 0, 0
    marks, numbers, starts, open_names = [Mark(0, 1)], {}, [0], Counter()

    def add(piece: str) -> None:
        if piece:
            piece = html.unescape(piece)
            blocks[-1].pieces.append(piece)
            blocks[-1].linked += len(piece.strip()) if link else 0

    for start, end, slash, name, attributes in find_tags(page):
        add(page[at:start])
        at = end
        if not name:
            continue
        if name == "a":
            # A link goes on over blocks, but not beyond the region in which it began.
            link = len(open_regions) if not slash and HREF.search(attributes) else 0
        if name == "br":
            add(" ")
        if name in INLINE or name == "br":
            continue
        if name in REGIONS and not slash:
            _, mark, article = open_regions[-1]
            words = {w for values in ATTRIBUTE.findall(attributes) for w in re.split(r"[\s_]+|(?<=[a-z])(?=[A-Z])", "".join(values))}
            words = {part.lower() for w in words for part in (w, *w.split("-"))}
            by_tag = name in FURNITURE_TAGS or name == "header" and not article
            if name == "main":
                mark = 0
            elif by_tag or name != "body" and not FURNITURE_WORDS.isdisjoint(words):
                weight = 0 if by_tag and name != "form" else 1 if DISCUSSION_WORDS.isdisjoint(words) else DISCUSSION_WEIGHT
                reason = (mark, name if by_tag else "", frozenset(words & FURNITURE_WORDS))
                if reason not in numbers:
                    numbers[reason] = len(marks)
                    marks.append(Mark(mark, min(weight, marks[mark].weight)))
                mark = numbers[reason]
            if name in ("article", "main") and not article:
                starts.append(mark)
                article = len(starts) - 1
            open_regions.append((name, mark, article))
            open_names[name] += 1
        elif open_names[name]:
            closed = ""
            while closed != name:
                closed = open_regions.pop()[0]
                open_names[closed] -= 1
            link = link if link <= len(open_regions) else 0
        blocks.append(Block(*open_regions[-1][1:]))
    add(page[at:])
    for block in blocks:
        block.text = " ".join("".join(block.pieces).split())
    blocks = [block for block in blocks if block.text]
    find_furniture(blocks, marks, starts)
    return blocks


def is_long(text: str) -> bool:
    """Whether a text is longer than most headings; an ideograph counts as three letters."""
    return len(text) + (0 if text.isascii() else 2 * len(IDEOGRAPH.findall(text))) >= SHORT_CHARS


def classify(blocks: list[Block], has_article: bool) -> list[bool | None]:
    """First pass: whether each block is main text on its own evidence; None if it can't tell.

    Stop words tell sentences from lists of words, but only in languages that have a list.
    On pages in others, and in blocks in other scripts, length and links decide.
    """
    labels = [False if has_article and not b.article or b.linked > LINK_SHARE * len(b.text) else None for b in blocks]
    shares = {}
    for i, block in enumerate(blocks):
        if labels[i] is None and is_long(block.text):
            words = block.text.lower().split()
            shares[i] = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)
    known = sum(share * len(blocks[i].text) for i, share in shares.items()) >= KNOWN_LANGUAGE_SHARE * sum(len(blocks[i].text) for i in shares)
    for i, share in shares.items():
        if not known or share >= STOP_SHARE or 2 * len(OTHER_SCRIPT.findall(blocks[i].text)) > len(blocks[i].text):
            labels[i] = True
    return labels


def main_text(page: str | None) -> str:
    """The main text of a page, its blocks joined by a space; empty if there is none.

    Long blocks with few links and, in languages with a list of them, many stop words are main text; menus, headers, footers,
    sidebars, notices, adverts, forms and comments are not, unless one wraps the main text.  Where a page marks an
    article that holds most of its good text, nothing else counts.  In the second pass the rest, such as headings and short
    paragraphs, takes the label of the nearest decided block, in the same article if there
    is one, and that of main text in case of a tie or where nothing is decided.  Furniture
    says nothing about the text beside it.
    """
    blocks = [b for b in split_blocks(page or "") if not b.furniture]
    # A page's article may also be a teaser below text that isn't marked as one.
    good = [b for b, label in zip(blocks, classify(blocks, False), strict=True) if label] or blocks
    first = classify(blocks, 2 * sum(len(b.text) for b in good if b.article) > sum(len(b.text) for b in good))
    far = len(blocks) + 1
    distance = {True: [far] * len(blocks), False: [far] * len(blocks)}
    for step in (1, -1):
        last = {True: -1, False: -1}
        order = range(len(blocks))[::step]
        for i in order:
            if i != order[0] and blocks[i].article != blocks[i - step].article:
                last = {True: -1, False: -1}
            if first[i] is not None:
                last[first[i]] = i
            for label, j in last.items():
                if j >= 0:
                    distance[label][i] = min(distance[label][i], abs(i - j))
    return " ".join(b.text for b, label, good, bad in zip(blocks, first, distance[True], distance[False], strict=True) if label or label is None and good <= bad)


def with_main_text(pages: DataFrame, page: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of each page; a null page has an empty one."""

    @F.pandas_udf(StringType())
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.withColumn(name, extract(F.coalesce(F.col(page), F.lit(""))))
