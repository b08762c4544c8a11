"""Extracting the main text of web pages.

A page is cut into blocks at its block-level tags. The first pass decides the
clear ones: parts that a page marks as navigation, adverts and the like, and
blocks made of links, are not text; long blocks with the small words that
running text is full of are. So is what a page marks as its article, where only
blocks made of links are in doubt. On pages in languages whose small words
aren't known, length and links decide. Short blocks say little by themselves. In the
second pass they take the side of their nearest decided neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.llm.corpus import packed, unpacked

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|title|textarea|select|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
#: Tags inside a line of text; every other tag ends a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is never main text.
ASIDE = frozenset("nav header footer aside button menu dialog head".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Tags that need no end of their own, by the tags that end them.
_CELLS = frozenset(["p", "td", "th"])
ENDS = {
    **dict.fromkeys("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split(), frozenset("p")),
    "li": frozenset(["p", "li"]), "dt": frozenset(["p", "dt", "dd"]), "dd": frozenset(["p", "dt", "dd"]), "td": _CELLS, "th": _CELLS, "tr": _CELLS | {"tr"}, "option": frozenset(["option"]),
}
#: Tags that hold the main text where a page has them.
MAIN = frozenset(["article", "main"])
#: Words in a class, id or role that mark what isn't main text, unless most of the text is there.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
HEADER = re.compile(r"(?:^|(?<=[\s_-]))header(?=$|[\s_-])", re.IGNORECASE)
#: Readers' comments, which are often longer than the text they are about.
COMMENTS = re.compile(r"(?:^|\s)(?:disqus\S*|comments?(?:[_-](?:area|body|container|content|list|section|thread|wrapper))?)(?=$|\s)", re.IGNORECASE)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Small words of running text in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in is that it for was on are as with be by at from this or an have not which"
    " der die das und ist nicht ein eine zu den von mit sich des auf für im dem auch"
    " le la les et des est un une que qui dans pour par sur pas plus au avec ne"
    " el los las y en es una por con para del se no lo como su al más".split()
)
LONG, SHORT = 200, 70
MANY_STOP_WORDS, SOME_STOP_WORDS = 0.30, 0.12
MANY_LINKS = 0.33
#: Under this share of stop words in its longer blocks, a page is in another language.
KNOWN_LANGUAGE = 0.20
#: Characters of scripts that say in one what others say in about three.
DENSE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\U00020000-\U0003ffff]")

TEXT, UNSURE, OTHER = 1, 0, -1


class Block(NamedTuple):
    text: str
    link_chars: int
    aside: bool
    main: bool
    #: Number of the innermost marked element around it.
    mark: int


class Mark(NamedTuple):
    """An element whose tag or name says that it isn't main text."""

    around: int
    comments: bool


def blocks(html: str) -> tuple[list[Block], list[Mark], set[int]]:
    """The blocks of a page, its marked elements, and the numbers of those with
    a main part or a main heading directly inside. Element 0 is the page."""
    out: list[Block] = []
    marks, leading = [Mark(0, False)], set()
    open_tags: list[tuple[str, bool, int]] = []
    n_open: Counter[str] = Counter()
    parts: list[str] = []
    links = link_chars = aside = main = at = mark = 0

    def end() -> None:
        nonlocal link_chars
        text = " ".join(unescape("".join(parts)).split())
        if text:
            out.append(Block(text, link_chars, aside > 0, main > 0, mark))
        parts.clear()
        link_chars = 0

    def close() -> str:
        nonlocal aside, main, mark
        name, off, mark = open_tags.pop()
        n_open[name] -= 1
        aside -= off
        main -= name in MAIN
        return name

    def add(text: str) -> None:
        nonlocal link_chars
        parts.append(text)
        if links:
            link_chars += len(text.strip())

    for token in TOKEN.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        if token[3] is None:
            continue
        tag, closing = token[3].lower(), bool(token[2])
        if tag in INLINE:
            if tag == "a":
                links = int(not closing)
            elif tag == "br":
                parts.append(" ")
            continue
        end()
        if not closing:
            while open_tags and open_tags[-1][0] in ENDS.get(tag, ()):
                close()
        if tag in VOID:
            continue
        if not closing:
            named = " ".join("".join(filter(None, m)) for m in NAMED.findall(token[4])) if token[4] else ""
            # The heading of an article is part of it.
            if main or tag in HEADINGS:
                named = HEADER.sub("", named)
            off = tag in ASIDE and not (tag == "header" and main)
            open_tags.append((tag, off, mark))
            n_open[tag] += 1
            aside += off
            if tag == "form" or (tag not in ("html", "body") and MARKS.search(named)):
                marks.append(Mark(mark, marks[mark].comments or bool(COMMENTS.search(named))))
                mark = len(marks) - 1
            if tag in MAIN or tag == "h1":
                leading.add(mark)
            main += tag in MAIN
        elif n_open[tag]:
            # Tags that were left open end with the one around them.
            while close() != tag:
                pass
            links = 0
    add(html[at:])
    end()
    return out, marks, leading


def small_words(text: str) -> float:
    """Share of stop words among the words of a text."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)


def size(text: str) -> int:
    """Length of a text in letters of an alphabet."""
    return len(text) + 2 * len(DENSE.findall(text))


def in_other_language(found: list[Block]) -> bool:
    """Whether stop words say nothing about a page, as it has hardly any."""
    long = [(size(b.text), small_words(b.text)) for b in found if not b.aside and b.link_chars <= MANY_LINKS * len(b.text) and size(b.text) >= SHORT]
    return sum(n * small for n, small in long) < KNOWN_LANGUAGE * sum(n for n, _ in long)


def running_chars(block: Block, other_language: bool) -> int:
    """Size of a block of running text, 0 for any other."""
    text, link_chars, aside, *_ = block
    if aside or link_chars > MANY_LINKS * len(text) or size(text) < SHORT:
        return 0
    return size(text) if other_language or small_words(text) >= SOME_STOP_WORDS else 0


def set_aside(found: list[Block], running: list[int], marks: list[Mark], leading: set[int]) -> list[bool]:
    """Whether each marked element is left out.

    A name such as ``has-sidebar`` or ``comments-open`` may be that of the
    whole page or of the article. So an element stays in if it has more running
    text than all that is outside marked elements, or is outside those that
    stay in. Comments do only if there is no other text.
    """
    direct, in_main = [0] * len(marks), [0] * len(marks)
    for b, n in zip(found, running, strict=True):
        direct[b.mark] += n
        in_main[b.mark] += size(b.text) * (b.main and not b.aside)
    inside, main_inside, leads = direct[:], in_main[:], [i in leading for i in range(len(marks))]
    for i in range(len(marks) - 1, 0, -1):
        around = marks[i].around
        inside[around] += inside[i]
        main_inside[around] += main_inside[i]
        leads[around] |= leads[i]
    out = [False] + [True] * (len(marks) - 1)
    free, free_main = direct[0], in_main[0]
    # Larger ones first, so each comes after those around it.
    for i in sorted(range(1, len(marks)), key=lambda i: (marks[i].comments, -inside[i], -main_inside[i], i)):
        if out[marks[i].around]:
            continue
        # A few lines can be a notice; with a main part or heading they are a short article.
        enough = inside[i] >= LONG or (leads[i] and (inside[i] or main_inside[i]))
        # An article outside is only outweighed by much more text.
        rest = max(free, 3 * free_main)
        if enough and (not rest if marks[i].comments else inside[i] > rest or main_inside[i] > rest):
            out[i] = False
            free, free_main = free + direct[i], free_main + in_main[i]
    return out


def first_pass(text: str, link_chars: int, aside: bool, main: bool, other_language: bool) -> int:
    linked = link_chars > MANY_LINKS * len(text)
    if aside or (linked and not main):
        return OTHER
    if main:
        return UNSURE if linked else TEXT
    if other_language:
        return TEXT if size(text) >= SHORT else UNSURE
    small = small_words(text)
    if len(text) >= SHORT and small >= (SOME_STOP_WORDS if len(text) >= LONG else MANY_STOP_WORDS):
        return TEXT
    return UNSURE if len(text) < LONG else OTHER


def main_text(html: str) -> str:
    """The main text of one page, a line for each block."""
    found, marks, leading = blocks(html)
    other_language = in_other_language(found)
    left_out = set_aside(found, [running_chars(b, other_language) for b in found], marks, leading)
    found = [b._replace(aside=b.aside or left_out[b.mark]) for b in found]
    if any(b.main and not b.aside for b in found):
        # Teasers can be articles too: the marked parts are the main text only if most running text is there.
        running = [running_chars(b, other_language) for b in found]
        if 2 * sum(n for n, b in zip(running, found, strict=True) if b.main) >= sum(running):
            found = [b._replace(aside=b.aside or not b.main) for b in found]
        else:
            found = [b._replace(main=False) for b in found]
    sides = [first_pass(*b[:4], other_language) for b in found]
    before, after, last = [], [], None
    for i, side in enumerate(sides):
        last = i if side != UNSURE else last
        before.append(last)
    last = None
    for i in reversed(range(len(sides))):
        last = i if sides[i] != UNSURE else last
        after.append(last)
    after.reverse()
    out = []
    for i, (text, _, _, main, _) in enumerate(found):
        side = sides[i]
        if side == UNSURE:
            near = [j for j in (after[i], before[i]) if j is not None and (found[j].main or not main)]
            if main:
                # Links in a marked main text belong to what follows there, as headings do, or else to what they end.
                side = sides[near[0]] if near else TEXT
            else:
                # What both neighbours are, or the nearer one.
                side = -min((abs(i - j), -sides[j]) for j in near)[1] if near else OTHER
        if side == TEXT:
            out.append(text)
    return "\n".join(out)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, and its length
    ``n_chars``; columns of those names are replaced.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks in page order. A page without
    main text, and a null one, has the empty text.
    """

    def work(html: pa.Array) -> pa.Array:
        return pa.array([main_text(h or "") for h in html.to_pylist()], pa.string())

    done = packed(pages).select("all", F.arrow_udf(work, "string")("all.html").alias("text"))
    return unpacked(done, pages, {"text": F.col("text"), "n_chars": F.length("text").cast("long")})
