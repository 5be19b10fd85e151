"""Main text of web pages by tag-path ratios.

Text and punctuation are summed for each tag path from the root to a text block, divided by the number
of blocks there, smoothed in page order, and compared with a threshold. Paths above it mark the
content. The element that holds it is then taken whole, so short paragraphs and headings between
the long ones stay, while parts that their tag or name gives away (menus, adverts, comments) never count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold main text, and those that name a part beside it but can also be wrapped around it.
UNSEEN = frozenset("head script style noscript template iframe object svg canvas select textarea button".split())
BESIDE = frozenset("nav footer aside dialog".split())
#: Elements whose start ends an open one of the same group.
SIBLINGS = {"body": {"head"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
MAIN = frozenset(["article", "main"])
PAGE = frozenset(["html", "body"])
#: Elements of running text; one of them may hold most of the text, but never the whole article.
RUNNING = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr th pre blockquote figure figcaption".split())
_ASIDE = (
    r"(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|notification|alert|newsletter|subscribe|popup|modal|"
    r"overlay|sidebar|side|widget\w*|related|recommend\w*|share|sharing|social|comments?|commentlist|respond|reply|replies|disqus\w*|menu|nav\w*|breadcrumbs?|"
    r"footer|masthead|topbar|toolbar|login|signup|search|pagination|pager|copyright|complementary|contentinfo)"
)
#: Words in a class, id or role that name parts other than the main text.
NAMED_ASIDE = re.compile(rf"(?:^|[\s_-]){_ASIDE}(?:$|[\s_-])", re.IGNORECASE)
#: Whole names of such parts: nothing but these words and words for a part of a page, as in related-posts but not related-work.
WHOLE_ASIDE = re.compile(
    rf"(?:^|\s)(?:(?:post|entry|site|page|main)[_-])?{_ASIDE}(?:[_-](?:{_ASIDE}|posts?|articles?|stories|links?|buttons?|icons?|list|items?|box|block|area|section|"
    r"wrap|wrapper|container|inner|body|form|bar|slot|unit|thread|title|meta|info|warning|danger|success|[0-9]+))*(?:$|\s)",
    re.IGNORECASE,
)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：]")


def _aside(tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> int:
    """0 for an element that may hold main text, 1 for a hint that it does not, 2 if its tag or whole name says so.

    An article or main element is never an aside; -1 tells one that its name gives away as a comment or the like.

    Inside an article or main element hints don't count, nor do ids of anything but plain div elements: they are link targets.
    """
    if tag in BESIDE:
        return 2
    if tag in PAGE:
        return 0
    named = [(k, v) for k, v in attrs if v and k in ("class", "id", "role")]
    if inside and (tag != "div" or any(k == "class" and "section" in v.split() for k, v in named)):
        named = [(k, v) for k, v in named if k != "id"]
    if named and NAMED_ASIDE.search(" ".join(v for _, v in named)):
        if any(WHOLE_ASIDE.search(v) for _, v in named):
            return -1 if tag in MAIN else 2
        if not inside and tag not in MAIN:
            return 1
    return int(tag == "form" or tag == "header" and not inside)


class _Blocks(HTMLParser):
    """Collects text blocks; each has its open elements as (number, tag) pairs.

    Elements whose number is in ``wrappers`` are taken as they are, whatever their tag or name says.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.elements: list[tuple[int, str, int]] = [(0, "", 0)]  # by number: parent's number, tag, what _aside says
        self.sizes = [0]  # by number: characters outside links, first the element's own
        self.open: list[tuple[int, str, bool]] = []  # number, tag, whether its text is no content
        self.blocks: list[tuple[list[tuple[int, str]], str, int]] = []  # open elements, text, characters in links
        self._text: list[str] = []
        self._linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append(([(n, tag) for n, tag, _ in self.open if tag not in INLINE], text, self._linked))
        self._text, self._linked = [], 0

    def _close(self, index: int) -> None:
        if any(tag not in INLINE for _, tag, _ in self.open[index:]):
            self.end_block()
        del self.open[index:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag not in INLINE:
            self.end_block()
            ended = SIBLINGS.get(tag, {"p"})
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][1] in ended:
                    self._close(i)
                    break
                if self.open[i][1] not in INLINE:
                    break
        if tag in VOID:
            return
        inside = any(t in MAIN for _, t, _ in self.open)
        unseen = tag in UNSEEN or any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        aside, number = 0 if unseen else _aside(tag, attrs, inside), len(self.elements)
        parent, _, above = self.open[-1] if self.open else (0, "", 0)
        self.elements.append((parent, tag, aside))
        self.sizes.append(0)
        self.open.append((number, tag, 2 if unseen or above == 2 else int(above or aside > 0 and number not in self.wrappers)))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][1] == tag:
                return self._close(i)
            if tag in INLINE and self.open[i][1] not in INLINE:
                return None

    def handle_data(self, data: str) -> None:
        number, _, state = self.open[-1] if self.open else (0, "", 0)
        if state == 2:
            return
        size, linked = len(data.strip()), any(tag == "a" for _, tag, _ in self.open[-4:])
        if not state:
            self._text.append(data)
            self._linked += size * linked
        self.sizes[number] += size * (not linked)

    def hiding(self) -> frozenset[int]:
        """Numbers of asides that are in fact wrapped around the main text.

        They hold an article or main element with more text than all that is not in asides, or the hint is
        only a word in their name or a form and they hold most of the page's text. If all text is in asides, whole names are no more than hints.
        """
        sizes, hints = self.sizes.copy(), (1, 2) if not self.blocks else (1,)
        for number in range(len(sizes) - 1, 0, -1):
            sizes[self.elements[number][0]] += sizes[number]
        shown, found = sum(len(text) - linked for _, text, linked in self.blocks), set()
        for number, (parent, tag, aside) in enumerate(self.elements):
            if tag in MAIN and aside == 0 and sizes[number] > shown:
                while parent:
                    found.add(parent)
                    parent = self.elements[parent][0]
            elif aside in hints and tag not in BESIDE and 2 * sizes[number] >= sizes[0] > 0:
                found.add(number)
        return frozenset(n for n in found if self.elements[n][2] > 0) - self.wrappers


def _read(html: str, wrappers: frozenset[int] = frozenset()) -> _Blocks:
    parser = _Blocks(wrappers)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser


def path_ratios(blocks: list) -> np.ndarray:
    """For each block the smoothed ratio of its tag path: unlinked text and punctuation a block, multiplied."""
    totals: dict[tuple, np.ndarray] = defaultdict(lambda: np.zeros(3))
    paths = [tuple(tag for _, tag in chain) for chain, _, _ in blocks]
    for path, (_, text, linked) in zip(paths, blocks):
        totals[path] += (max(len(text) - linked, 0), len(_PUNCTUATION.findall(text)), 1)
    ratios = np.array([totals[p][0] / totals[p][2] * (1 + totals[p][1] / totals[p][2]) for p in paths])
    padded = np.pad(ratios, 1, mode="edge")
    return 0.25 * padded[:-2] + 0.5 * ratios + 0.25 * padded[2:]


def main_text(html: str | None) -> str:
    """The page's main text: blocks in page order, joined by newlines; empty if there is none.

    Character references are decoded and white space in a block becomes one space.
    """
    page = _read(html or "")
    if any(aside > 0 for _, _, aside in page.elements) and (wrappers := page.hiding()):
        page = _read(html, wrappers)
    blocks = page.blocks
    if not blocks:
        return ""
    ratios = path_ratios(blocks)
    chosen = np.flatnonzero(ratios >= min(ratios.std(), ratios.max()))
    weight: dict[tuple[int, str], int] = defaultdict(int)
    for i in chosen:
        for element in blocks[i][0]:
            weight[element] += len(blocks[i][1])
    total = sum(len(blocks[i][1]) for i in chosen)
    named = [e for e, w in weight.items() if e[1] in MAIN and 2 * w >= total]
    if named:
        return "\n".join(blocks[i][1] for i in _inside(blocks, min(named), chosen))
    holders = {e: w for e, w in weight.items() if e[1] not in RUNNING}
    holder, common = (max((e for e, w in holders.items() if w >= share * total), default=None) for share in (0.9, 1))
    if common and common[1] not in PAGE and not any(2 * linked > len(text) for chain, text, linked in blocks if common in chain and holder not in chain):
        holder = common  # it adds no menu, so a short part beside the longest one belongs to the text
    if holder and holder[1] not in PAGE:
        # Many short paragraphs outweigh one long one beside them, such as a note on the author.
        sizes: dict[tuple[int, str], int] = defaultdict(int)
        for chain, text, linked in blocks:
            for element in chain:
                sizes[element] += max(len(text) - linked, 0) * (holder not in chain)
        apart = {e: n for e, n in sizes.items() if e[1] not in RUNNING and e[1] not in PAGE and not any(holder in chain and e in chain for chain, _, _ in blocks)}
        own = sum(len(text) - linked for chain, text, linked in blocks if holder in chain)
        larger = max(apart, key=lambda e: (apart[e], e), default=None)
        loose = [(text, linked) for chain, text, linked in blocks if 2 * linked <= len(text) and all(tag in RUNNING or tag in PAGE for _, tag in chain)]
        if sum(len(text) - linked for text, linked in loose) > max(own, apart.get(larger, 0)):
            return "\n".join(text for text, _ in loose)
        if larger and apart[larger] > own:
            holder = larger
        return "\n".join(text for chain, text, _ in blocks if holder in chain)
    return "\n".join(blocks[i][1] for i in _below_body(blocks, chosen))


def _inside(blocks: list, holder: tuple[int, str], chosen: np.ndarray) -> list[int]:
    """Places of the blocks in an article, without parts of it that are unlike the rest.

    Such a part follows main text, is a division of its own without a heading, list, table or other running text but
    paragraphs, and none of its tag paths passes the threshold: an advert or a row of replies.
    """
    within = [i for i, (chain, _, _) in enumerate(blocks) if holder in chain]
    content = [i for i in chosen if holder in blocks[i][0]]
    common = max(e for e in blocks[content[0]][0] if all(e in blocks[i][0] for i in content))
    part = {i: next((e for e in blocks[i][0] if e > common and e[1] not in RUNNING), None) for i in within if common in blocks[i][0]}
    kept = {part[i] for i in content} | {part[i] for i in part if i < content[0] or any(tag in RUNNING and tag != "p" for _, tag in blocks[i][0])}
    return [i for i in within if part.get(i) is None or part[i] in kept]


def _below_body(blocks: list, chosen: np.ndarray) -> list[int]:
    """Places of the main text's blocks where only the body holds all of it.

    These are the blocks from the first to the last chosen one, the rest of the elements that hold chosen ones, headings before
    them, and running text that stands in the body itself, unless it is mostly links.
    """
    part = [next((e for e in chain if e[1] not in PAGE), None) for chain, _, _ in blocks]
    running = [p is None or p[1] in RUNNING for p in part]
    held = {part[i] for i in chosen if not running[i]}
    kept = {i for i, (_, text, linked) in enumerate(blocks) if part[i] in held or running[i] and 2 * linked <= len(text)}
    first = min(chosen[0], min((i for i, p in enumerate(part) if p in held), default=chosen[0]))
    while first and re.fullmatch("h[1-6]", (blocks[first - 1][0] or [(0, "")])[-1][1]):
        first -= 1
    return sorted(kept | set(range(first, chosen[-1] + 1)))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with text, its main text, and n_chars, that text's code points; both replace columns of these names.

    A null or empty page gives an empty text.
    """

    @F.pandas_udf("string")
    def extract(values: pd.Series) -> pd.Series:
        return values.map(main_text)

    found = pages.withColumn("_main_text", extract(F.coalesce(F.col(html).cast("string"), F.lit(""))))
    return found.withColumns({"text": F.col("_main_text"), "n_chars": F.length("_main_text").cast("long")}).drop("_main_text")
