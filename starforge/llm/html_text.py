"""Main text of web pages by two passes of block rules.

Page parts whose element, role, class or id says that they aren't the article (menus, forms,
adverts, comments and the like) are left out. A name or a form only does so where the article
isn't inside: "has-sidebar" may stand on what wraps the whole page. The rest is cut into blocks at block-level tags.
The first pass judges each block alone: many links make it boilerplate, a fair length and
enough stop words make it article text. On pages in languages whose stop words aren't known, a
fair length without many links is enough. Short blocks stay undecided; in the second pass they
take the label of the nearest decided block, so a short paragraph stays with its article.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import DataFrame

from starforge.llm.frames import from_text

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    the of and to in a is that it was for on with as are be by at this from or an have not had
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an
    le la les de des du et en un une est que qui dans pour pas sur au avec par ce il elle sont
    el la los las de y en un una que es por con para no se del al lo como más su sus
    """.split()
)

# A block with a larger share of its characters in links is boilerplate.
LINK_SHARE = 0.4
# A block of at least so many characters with such a share of stop words is article text.
LONG_CHARS = 70
STOP_SHARE = 0.12
# A block of at least so many characters with fewer stop words than this share is boilerplate,
# unless the page says that it belongs to an article.
VERY_LONG_CHARS = 200
FEW_STOP_SHARE = 0.02

# The stop words tell nothing about a page where blocks that have them hold a smaller share of the
# text in blocks of a fair length: it is in another language.
KNOWN_SHARE = 0.2

# A marked part or form with more than this share of the page's text outside links holds the
# article, if no article element elsewhere does.
ARTICLE_SHARE = 2 / 3

# Elements whose content is never article text.
DROPPED = frozenset(
    """
    head title nav aside footer button select option textarea input label dialog menu
    noscript template iframe object canvas svg math audio video
    """.split()
)
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line; all others begin and end a block.
INLINE = frozenset(
    """
    a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span
    strike strong sub sup time tt u var wbr
    """.split()
)
# Elements that pages often leave unclosed.
UNCLOSED = frozenset("p li td tr th dt dd".split())
# Elements that a page's head may hold; any other one ends it.
IN_HEAD = frozenset("html head title base link meta noscript template basefont bgsound noframes".split())
# Elements that end an open paragraph when they begin, and those beyond which they don't.
ENDS_P = frozenset(
    """
    address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li listing main menu nav ol p plaintext
    pre search section summary table ul xmp
    """.split()
)
P_SCOPE = frozenset("applet button caption html marquee object table td template th".split())
# What else an element ends when it begins: items and cells whose end tag was left out.
_GROUPS = frozenset("tbody thead tfoot".split())
_CELLS = frozenset("td th".split())
ENDS = {
    "li": frozenset(["li"]),
    **dict.fromkeys(("dt", "dd"), frozenset(["dt", "dd"])),
    **dict.fromkeys(_CELLS, _CELLS),
    "tr": _CELLS | {"tr"},
    **dict.fromkeys(_GROUPS, _CELLS | _GROUPS | {"tr"}),
}
# Words in a class, id or role that mark a part as not being the article.
MARKED = frozenset(
    """
    ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion
    nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead
    cookie cookies consent notice alert popup modal newsletter subscribe signup login
    comment comments reply replies disqus share sharing social related recommended
    complementary contentinfo search dialog
    """.split()
)

# Of these, names that say nothing inside an article, whose text may hold such boxes.
NOTES = frozenset("notice alert".split())
# Headings: a part named "header" that has one belongs to what follows it.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# A quote only counts where it encloses a whole value; stray and unclosed ones are plain characters.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style)\b.*?(?:</(?P=raw)\s*>|\Z)
      | <[!?][^>]*>
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"(?=[\s/>])|=\s*'[^']*'(?=[\s/>])|[^>])*+)>""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HREF = re.compile(r"(?:^|\s)href\s*=", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)
# A line about rights, as at the foot of a site.
_RIGHTS = re.compile(r"^\W*(?:©|\(c\)|copyright\b)|\ball rights reserved\b", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")
_NAME_PART = re.compile(r"[a-z]+")


@dataclass
class Part:
    """A marked element or form, which may turn out to hold the article."""

    parent: int
    in_article: bool
    header: bool = False  # only its name says "header"
    has_main: bool = False
    has_heading: bool = False
    chars: int = 0  # of text outside links
    articles: int = 0  # those of them in article elements that begin inside


@dataclass
class Block:
    part: int = -1  # the innermost marked part around it
    parts: list[str] = field(default_factory=list)
    tag: str = ""  # the element that begins it
    linked: int = 0
    noted: int = 0  # characters in marked elements inside the line
    in_article: bool = False
    own_article: bool = False  # no marked part lies between it and its article element

    def text(self) -> str:
        """Its text with single spaces; none if all of it is in marked elements."""
        if self.noted and self.noted >= len("".join("".join(self.parts).split())):
            return ""
        return " ".join(unescape("".join(self.parts)).split())

    def is_linked(self) -> bool:
        return self.linked > LINK_SHARE * sum(map(len, self.parts))


def _marks(attributes: str, in_article: bool) -> set[str]:
    """What an element's names say against its being article text."""
    names = " ".join(next(filter(None, m), "") for m in _NAMES.findall(attributes))
    parts = set(_NAME_PART.findall(names.lower()))
    return parts & (MARKED - NOTES if in_article else MARKED | {"header"})


def _still_open(opened: list[tuple], names: Counter, tag: str) -> int:
    """How many open elements are left when ``tag`` begins, by HTML's rules for missing end tags."""
    left = len(opened)
    if names["head"] and (tag == "body" or (opened[-1][0] == "head" and tag not in IN_HEAD)):
        return next(i for i, x in enumerate(opened) if x[0] == "head")
    if names["p"] and tag in ENDS_P:
        for i in range(left - 1, -1, -1):
            if opened[i][0] == "p":
                left = i
                break
            if opened[i][0] in P_SCOPE:
                break
    ended = ENDS.get(tag, ())
    if any(names[x] for x in ended):
        in_table = tag not in ("li", "dt", "dd")
        for i in range(left - 1, -1, -1):
            name = opened[i][0]
            if name in ended:
                left = i
            elif name == "table" if in_table else name not in INLINE and name not in ("address", "div", "p"):
                break
    return left


def blocks(html: str) -> tuple[list[Block], list[Part]]:
    """The blocks of a page outside elements that never hold an article, and its marked parts."""
    found, marked = [], []
    names: Counter = Counter()  # of open elements
    # (tag, whether it hides what is inside, whether it is a marked one inside a line, marked part
    # and article around it)
    opened = []
    dropped = 0  # how many open elements hide what is inside
    notes = 0  # how many open elements inside a line are marked
    part = -1
    article = None  # the marked part around the innermost article element
    linked, at = False, 0
    block = Block()

    def close(left: int) -> None:
        nonlocal dropped, notes, part, article
        while len(opened) > left:
            name, hides, noted, part, article = opened.pop()
            names[name] -= 1
            dropped -= hides
            notes -= noted

    for token in _TOKEN.finditer(html):
        if names["head"] and opened[-1][0] == "head" and html[at : token.start()].strip():
            close(len(opened) - 1)
            block = Block(part)
        if not dropped and token.start() > at:
            block.parts.append(html[at : token.start()])
            block.linked += (token.start() - at) * linked
            if notes:
                block.noted += len("".join(html[at : token.start()].split()))
            block.in_article |= article is not None
            block.own_article |= article == part
        at = token.end()
        if not (tag := token["tag"]):
            continue
        tag = tag.lower()
        if tag not in INLINE:
            if block.parts:
                found.append(block)
        if tag == "a":
            linked = not token["end"] and bool(_HREF.search(token["attributes"]))
        elif tag in UNCLOSED:
            linked = False
        attributes = token["attributes"]
        if not token["end"]:
            close(_still_open(opened, names, tag))
        if tag in VOID:
            pass
        elif not token["end"]:
            inline = tag in INLINE
            marks = set() if tag in ("html", "body") else _marks(attributes, article is not None)
            named = bool(marks)
            is_article = tag in ("article", "main")
            hides = tag in DROPPED or (tag == "header" and article is None)
            hides = hides or (tag not in ("html", "body", "article", "main") and bool(_HIDDEN.search(attributes)))
            noted = inline and named and marks != {"header"}
            if not inline or dropped or hides or noted:
                opened.append((tag, hides, noted, part, article))
                names[tag] += 1
                dropped += hides
                notes += noted
            if tag in HEADINGS:
                around = part
                while around >= 0:
                    marked[around].has_heading = True
                    around = marked[around].parent
            if not dropped and not inline and not is_article and (named or tag == "form"):
                marked.append(Part(part, article is not None, header=marks == {"header"} and tag != "form"))
                part = len(marked) - 1
            elif not dropped and is_article:
                article = -2 if named and part >= 0 else part
                around = part if tag == "main" else -1
                while around >= 0:
                    marked[around].has_main = True
                    around = marked[around].parent
        elif names[tag]:
            close(next(i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == tag))
        if tag not in INLINE:
            block = Block(part, tag=tag)
    if names["head"] and opened[-1][0] == "head":
        close(len(opened) - 1)
    if not dropped:
        block.parts.append(html[at:])
        block.in_article |= article is not None
        block.own_article |= article == part
        found.append(block)
    return found, marked


def _shown(page: list[tuple[Block, str]], marked: list[Part]) -> set[int]:
    """The marked parts that hold the article, and -1 for what is outside all of them."""
    total = articles = 0
    own = [0] * len(marked)  # characters in article elements and in no further marked part
    for block, text in page:
        if not block.is_linked():
            total += len(text)
            inside = len(text) * block.own_article
            part = block.part
            if part < 0:
                articles += inside
            else:
                own[part] += inside
            while part >= 0:
                marked[part].chars += len(text)
                marked[part].articles += inside
                part = marked[part].parent
    shown = {-1}
    for i, part in enumerate(marked):
        most = part.chars > ARTICLE_SHARE * total and (part.in_article or not articles)
        heads = part.header and part.has_heading
        if part.parent in shown and (part.has_main or heads or part.articles > articles or most):
            shown.add(i)
            articles += own[i]
    return shown


def _stop_share(text: str) -> float:
    words = _WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def _verdicts(page: list[tuple[Block, str]]) -> tuple[list[bool | None], set[int]]:
    """Whether each block is article text by itself; None if it can't be told.

    Also the blocks that only speak against themselves by having few stop words.
    """
    shares = [None if block.is_linked() else _stop_share(text) for block, text in page]
    fair = [(len(text), share) for (_, text), share in zip(page, shares) if share is not None and len(text) >= LONG_CHARS]
    known = sum(n for n, share in fair if share >= STOP_SHARE) >= KNOWN_SHARE * sum(n for n, _ in fair)
    labels: list[bool | None] = []
    unusual = set()
    for i, ((block, text), share) in enumerate(zip(page, shares)):
        rights = len(text) < VERY_LONG_CHARS and not block.in_article and _RIGHTS.search(text)
        if share is None or rights:
            labels.append(False)
        elif len(text) >= LONG_CHARS and (share >= STOP_SHARE or not known):
            labels.append(True)
        elif len(text) >= VERY_LONG_CHARS and share < FEW_STOP_SHARE and not block.in_article:
            labels.append(False)
            unusual.add(i)
        else:
            labels.append(None)
    return labels, unusual


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by spaces, with single spaces inside."""
    found, marked = blocks(html)
    page = [(block, text) for block in found if (text := block.text())]
    if marked:
        shown = _shown(page, marked)
        page = [x for x in page if x[0].part in shown]
    labels, unusual = _verdicts(page)
    decided = [i for i, label in enumerate(labels) if label is not None and i not in unusual]
    last = max((i for i in decided if labels[i]), default=len(labels))
    kept, after = [], 0
    for i, (block, text) in enumerate(page):
        label = labels[i]
        if label is None or i in unusual:
            while after < len(decided) and decided[after] < i:
                after += 1
            around = decided[max(0, after - 1) : after + 1]
            if i in unusual:  # such as a long listing in the middle of an article
                label = len(around) == 2 and around[0] < i and all(labels[j] for j in around)
            else:
                near = [(abs(j - i), not labels[j]) for j in around]
                label = not min(near, default=(0, False))[1]  # of two as near, article text wins
                # What follows the article's last block belongs to it only if it is built alike.
                label = label and (i < last or block.in_article or block.tag in ("p", page[last][0].tag))
        if label:
            kept.append(text)
    return " ".join(kept)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Every page with its main ``text`` and ``n_chars`` (code points) in place of its HTML.

    NULL, empty and text-free pages have an empty text. A page whose blocks all stay undecided
    is kept whole. Repeated rows are pages of their own; columns named like the results are
    replaced.
    """
    return from_text(
        pages,
        html_column,
        "text string, n_chars bigint",
        lambda htmls: ((text, len(text)) for text in map(main_text, htmls)),
    )
