"""The main text of web pages, by two passes over their blocks.

A page is cut into blocks at block-level tags.  The first pass decides blocks by
their surroundings and their words: text inside navigation, footers, forms,
comments and the like is boilerplate, as are blocks made of links; long blocks
with enough stop words are text.  Short blocks and long ones with few stop words
stay open.  In the second pass an open block takes the label of the nearest
decided block on either side of the same article; it is dropped only if both are
boilerplate or the nearer one is, and headings count with the block that follows.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which one you
were her all she there would their we him been has when who will no more if out so said what up its about into than them
der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach
wird bei einer um am sind noch wie einem über einen so zum war haben nur oder aber vor zur bis mehr durch man sein wurde
de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec ou son aux d'une cette
el los las del y al lo como más pero sus le ya o este sí porque esta entre cuando muy sin sobre también me hasta hay donde
""".split())

# Tags whose text is never shown as text of the page.
_SILENT = frozenset("script style title noscript template svg math iframe object canvas audio video select textarea button datalist".split())
# Those whose content is no markup: without an end tag it runs to the end of the page.
_RAW = frozenset("script style title iframe textarea".split())
# Tags that hold menus, page headers and footers, side notes and forms.
_SIDE = frozenset("nav footer aside form menu dialog".split())
# Tags that run inside a line; any other tag ends a block.
_INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike
strong sub sup time tt u var wbr""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A start tag of the first closes an open one of the second.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
           "option": {"option"}}

# Words in class, id or role of an element that mark what is not the article.
_MARKED = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisements?|advertorial|sponsor(?:ed|s)?|promos?|banners?|comments?|disqus|respond|repl(?:y|ies)|"
    r"nav|navbar|navigation|menus?|breadcrumbs?|sidebar|side-bar|sidenav|footer|masthead|topbar|cookies?|consent|gdpr|notices?|"
    r"popup|modal|overlay|newsletter|subscribe|subscription|signup|login|share|sharing|social|related|recommended|widgets?|"
    r"pagination|pager|toolbar|copyright|disclaimer|legal|contentinfo|complementary|search)(?![a-z])", re.I)
# Words that say nothing about an element's text when they stand beside a marked one.
_PLAIN_NAMES = frozenset("""area bar block body box button buttons container form group holder icons inner item items links list panel posts
reader section side slot text thread unit user users wrap wrapper""".split())
_HEADER = re.compile(r"(?<![a-z])header(?![a-z])", re.I)  # an article's own header holds its title
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")

LONG_WORDS, STOP_SHARE, LINK_SHARE = 12, 0.15, 0.5


class _Blocks:
    """Blocks of one page: text, characters in links, whether it stands in a side element, whether it is a heading, and its article.

    Articles and main elements count from 1; 0 is outside of them.
    """

    def __init__(self):
        self.found: list[tuple[str, int, bool, bool, int]] = []
        self.within: list[list[int]] = []  # where the elements start that only their names mark, for each block
        self.parts: list[str] = []
        self.linked = 0

    def end(self, side: bool, heading: bool, article: int, within: list[int]) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.found.append((text, self.linked, side, heading, article))
                self.within.append(within)
            self.parts, self.linked = [], 0


def _is_side(tag: str, attributes: str, in_article: bool) -> bool:
    return tag in _SIDE or (tag == "header" and not in_article) or (
        tag not in ("html", "head", "body", "main", "article") and bool(_HIDDEN.search(attributes)))


def _is_named_side(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's names mark it; in an article only whole names do, as "market-share" may be what it is about."""
    if not attributes or tag in ("html", "head", "body", "main", "article"):
        return False
    names = [_CAMEL.sub("-", value).replace("_", "-").strip("\"'") for value in _NAMES.findall(attributes)]
    if not in_article:
        return any(_MARKED.search(name) or _HEADER.search(name) for name in names)
    return tag not in _HEADINGS and any(
        _MARKED.search(name) and all(_MARKED.fullmatch(part) or part.lower() in _PLAIN_NAMES or part.isdigit() for part in name.split("-"))
        for value in names for name in value.split())


def page_blocks(html: str) -> list[tuple[str, int, bool, bool, int]]:
    """The blocks of a page in order; broken markup is read as far as it goes and never fails.

    An element that only its name marks, such as "content has-sidebar", is no side element if it holds most of the page's long text.
    """
    blocks, has_main = _read(html, frozenset())
    if has_main:
        return blocks.found
    held, total = Counter(), 0
    for (text, linked, side, heading, _), within in zip(blocks.found, blocks.within):
        if (within or not side) and _first_pass(text, linked, False, heading):
            total += len(text)
            held.update(dict.fromkeys(within, len(text)))
    wrappers = frozenset(start for start, n in held.items() if 2 * n > total)
    return _read(html, wrappers)[0].found if wrappers else blocks.found


def _read(html: str, wrappers: frozenset[int]) -> tuple[_Blocks, bool]:
    """Blocks of a page, and whether it has a main element; names of elements that start at ``wrappers`` don't count."""
    blocks = _Blocks()
    open_tags: list[tuple[str, int]] = []  # every open element that isn't void, and what it adds to ``side``
    articles: list[tuple[int, int]] = []  # open main elements and outermost articles: place in ``open_tags`` and number
    named: list[tuple[int, int]] = []  # open elements that only their names mark: place in ``open_tags`` and start
    side = links = numbered = 0
    seen_main = False
    at, size = 0, len(html)

    def heading() -> bool:
        return any(t in _HEADINGS for t, _ in open_tags[-3:])

    def within() -> list[int]:
        while named and named[-1][0] >= len(open_tags):
            named.pop()
        return [start for _, start in named] if len(named) == side else []  # else a side element or hidden one is open too

    def article() -> int:
        while articles and articles[-1][0] >= len(open_tags):
            articles.pop()
        return articles[-1][1] if articles else 0

    def text(upto: int) -> None:
        if upto > at:
            shown = unescape(html[at:upto])
            blocks.parts.append(shown)
            if links:
                blocks.linked += len(shown.strip())

    while at < size:
        token = _TOKEN.search(html, at)
        if not token:
            text(size)
            break
        text(token.start())
        at = token.end()
        if not token[2]:
            continue
        tag, closing = token[2].lower(), bool(token[1])
        if tag == "br":
            blocks.parts.append(" ")
            continue
        if tag not in _INLINE:
            blocks.end(side > 0, heading(), article(), within())
        if closing:
            if any(t == tag for t, _ in open_tags):
                while open_tags:
                    name, added = open_tags.pop()
                    side -= added
                    links -= name == "a"
                    if name == tag:
                        break
        elif tag in _SILENT:
            if token[3].endswith("/"):  # empty, unless the slash belongs to an attribute and its end tag comes next
                following = re.compile(rf"<(/?){tag}(?![^\s/>])", re.I).search(html, at)
                if tag in ("svg", "math") or not following or not following[1]:
                    continue
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else size if tag in _RAW else at
        elif tag not in _VOID and not token[3].endswith("/"):
            for name in _CLOSES.get(tag, ()):
                if open_tags and open_tags[-1][0] == name:
                    side -= open_tags.pop()[1]
                    break
            within()  # forgets closed elements before others take their places
            in_article = article() > 0
            adds = int(_is_side(tag, token[3], in_article))
            if not adds and token.start() not in wrappers and _is_named_side(tag, token[3], in_article):
                adds = 1
                named.append((len(open_tags), token.start()))
            if tag in ("article", "main") and not seen_main and not any(t in _SIDE for t, _ in open_tags):
                adds, seen_main = -side, True  # a wrapper named after its sidebar still holds the article
            if tag == "main" or tag == "article" and not any(t == tag for t, _ in open_tags):
                numbered += 1
                articles.append((len(open_tags), numbered))
            open_tags.append((tag, adds))
            side += adds
            links += tag == "a"
    blocks.end(side > 0, heading(), article(), within())
    return blocks, seen_main


def _is_long_text(text: str) -> bool:
    words = text.lower().split()
    return len(words) >= LONG_WORDS and sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= STOP_SHARE * len(words)


def _first_pass(text: str, linked: int, side: bool, heading: bool) -> bool | None:
    """True for text, False for boilerplate, None for a block that stays open."""
    if side or linked > LINK_SHARE * len(text):
        return False
    return True if not heading and _is_long_text(text) else None


def _is_linked_paragraph(blocks: list[tuple[str, int, bool, bool, int]], i: int) -> bool:
    """Whether a block is a long text of an article that is all link, and not one of a run of links."""
    def is_link(k: int) -> bool:
        return 0 <= k < len(blocks) and blocks[k][4] == blocks[i][4] and not blocks[k][2] and blocks[k][1] > LINK_SHARE * len(blocks[k][0])

    return blocks[i][4] > 0 and is_link(i) and not is_link(i - 1) and not is_link(i + 1) and _is_long_text(blocks[i][0])


def main_text(html: str) -> str:
    """The page's article, one line for each block; empty if there is none."""
    blocks = page_blocks(html)
    labels = [True if _is_linked_paragraph(blocks, i) else _first_pass(*b[:4]) for i, b in enumerate(blocks)]
    if True not in labels:  # nothing long: what no surroundings speak against is the text
        return "\n".join(b[0] for b, label in zip(blocks, labels) if label is None)
    before, after = [], []
    for found, order in ((before, range(len(blocks))), (after, reversed(range(len(blocks))))):
        last: dict[int, tuple[int, bool]] = {}  # in each article, where the last decided block was and its label
        for i in order:
            _, _, side, _, article = blocks[i]
            found.append((abs(i - last[article][0]), last[article][1]) if article in last else None)
            if labels[i] is not None and not side:  # an element's surroundings say nothing about what stands beside it
                last[article] = i, labels[i]
    after.reverse()
    kept = []
    for i, block in enumerate(blocks):
        label = labels[i]
        if label is None:
            near = sorted((x for x in (after[i], before[i]) if x), key=lambda x: x[0])
            label = near[0][1] or near[-1][1] and near[0][0] == near[-1][0] if near else block[4] > 0
        if label:
            kept.append(block[0])
    return "\n".join(kept)


def extract_text(html: Column | str) -> Column:
    """The main text of an HTML column; null and empty pages give an empty text."""
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return F.arrow_udf(of, "string").asNondeterministic()(html)
