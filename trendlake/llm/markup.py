"""Parse a possibly malformed HTML page into a tree of block elements and their text blocks."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, replace
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

from xxhash import xxh3_64_intdigest


class ElementKind(IntEnum):
    """An element's structural role. For CELL and above, its identity includes its index among matching siblings."""

    TEXT = 0
    HEADING = 1
    TITLE = 2
    CELL = 3
    BOX = 4
    MAIN = 5
    ARTICLE = 6


class BoilerplateCue(IntEnum):
    """How strongly an element's own markup indicates that it is boilerplate.

    IF_USUAL depends on the site: the element is boilerplate if most pages have it at the same path.
    """

    NONE = 0
    LIKELY = 1
    CERTAIN = 2
    IF_USUAL = 3


# Block-level HTML tags and their kinds. All other tags are treated as inline formatting.
_TAG_KINDS = {
    **dict.fromkeys("p li dt dd th pre blockquote address".split(), ElementKind.TEXT),
    **dict.fromkeys("caption figcaption summary legend".split(), ElementKind.TEXT),
    **dict.fromkeys("h2 h3 h4 h5 h6".split(), ElementKind.HEADING),
    "h1": ElementKind.TITLE,
    **dict.fromkeys("thead tbody tfoot tr td".split(), ElementKind.CELL),
    **dict.fromkeys(
        "div section header footer nav aside form fieldset dialog menu".split(),
        ElementKind.BOX,
    ),
    **dict.fromkeys(
        "search ul ol dl table figure details hgroup center".split(), ElementKind.BOX
    ),
    "main": ElementKind.MAIN,
    "article": ElementKind.ARTICLE,
}

# Elements whose content is not rendered as text, and void elements, which have no content.
_NON_RENDERED_TAGS = frozenset(
    "script style title noscript noframes template iframe object svg canvas audio video "
    "select datalist textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Start tag -> (tags it implicitly closes, scope boundary tags that prevent this if opened more recently).
_IMPLICIT_CLOSE_RULES = {
    "li": (["li"], ["ul", "ol", "menu"]),
    **dict.fromkeys(("dt", "dd"), (["dt", "dd"], ["dl"])),
    **dict.fromkeys(("td", "th"), (["td", "th"], ["table"])),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(("tbody", "tfoot"), (["thead", "tbody"], ["table"])),
}

# Tags, ARIA roles and class/id keywords used to tell boilerplate from article content.
_BOILERPLATE_TAGS_AND_ROLES = frozenset(
    "nav aside footer dialog menu search navigation complementary contentinfo banner menubar alert "
    "alertdialog".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments commentlist disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie "
    "cookies copyright footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article content entry post story".split())

# Comment section headings in English, German, French and Spanish. A count or a call to action is
# unambiguous, while the bare word may also be the heading of an article section.
_COMMENTS_PATTERN = "(?:comments?|reply|replies|kommentare?|commentaires?|comentarios?)"
_COMMENT_HEADING = re.compile(
    rf"(?:(?P<bare>{_COMMENTS_PATTERN})|\d+ {_COMMENTS_PATTERN}|{_COMMENTS_PATTERN} ?\(\d+\)"
    rf"|(?:leave a|post a|readers?'?|schreibe einen|laisser un|deja un) {_COMMENTS_PATTERN}):?",
    re.IGNORECASE,
)

# A comment heading with fewer characters than this between it and the title is treated as part of a byline.
_MAX_BYLINE_CHARS = 100

# Synthetic tag that wraps a comment heading and the content after it, as pages may omit a container.
_IMPLIED_COMMENTS_TAG = "#comments"

# Names that describe a state or a topic, such as 'has-sidebar', rather than the element itself.
_QUALIFIER = re.compile(r"(?<!\S)(?:has|no|with|without|is|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{4,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#([0-9]{16,})")


class DomElement(NamedTuple):
    """A block element. `node` is a hash of its DOM path and is stable across the pages of a site.

    `parent` is an index into `ParsedPage.branches`. `label` is shared by elements with the same markup
    signature, and is 0 if the markup is generic.
    """

    node: int
    parent: int
    kind: int
    cue: int
    label: int


class TextBlock(NamedTuple):
    """A block of text, with the index of its element and its number of link text characters."""

    branch: int
    text: str
    n_linked: int


class ParsedPage(NamedTuple):
    """A page's elements (parents first) and text blocks. `styles` holds a hash of each element's child signatures."""

    branches: list[DomElement]
    styles: list[int]
    passages: list[TextBlock]


def text_hash(text: str, seed: int = 0) -> int:
    """Return a hash of `text` that fits in a signed 64-bit column."""
    return xxh3_64_intdigest(text, seed) >> 1


@lru_cache(1 << 14)
def _classify_element(
    tag: str, names: str, role: str, within: ElementKind
) -> tuple[str, ElementKind, BoilerplateCue]:
    """Return an element's signature, kind and cue. `within` is the highest kind among its ancestors."""
    words = {
        word.lower().rstrip("0123456789")
        for word in _NAME_WORD.findall(_QUALIFIER.sub("", names))
    }
    kind = ElementKind.MAIN if role == "main" and tag != "article" else _TAG_KINDS[tag]
    is_page_header = (
        "header" in (tag, *words)
        and kind == within == ElementKind.BOX
        and not words & _ARTICLE_WORDS
    )
    if (
        {tag, role} & _BOILERPLATE_TAGS_AND_ROLES
        or words & _COMMENT_WORDS
        or (is_page_header and tag == "header")
    ):
        cue = BoilerplateCue.CERTAIN
    elif (
        words & _BOILERPLATE_WORDS
        or is_page_header
        or tag == "form"
        or kind == within == ElementKind.ARTICLE
    ):
        cue = BoilerplateCue.LIKELY
    else:
        cue = BoilerplateCue.NONE
    # Use only the first two names, as later class names tend to vary between pages.
    name = _SERIAL_NUMBER.sub("", " ".join(names.split()[:2]))
    return f"{tag} {name} {role} {cue:d}" if name or role or cue else tag, kind, cue


@dataclass(slots=True)
class _OpenElement:
    """An entry in the stack of open elements. `branch` is None if the element is not rendered.

    For a synthetic comment section, `heading` is the tag of the heading that started it.
    """

    tag: str
    branch: int | None
    within: ElementKind = ElementKind.BOX
    n_children: Counter | None = None
    heading: str = ""


class _PageParser(HTMLParser):
    def __init__(self, site: int) -> None:
        super().__init__()
        self.branches = [DomElement(site, -1, ElementKind.BOX, BoilerplateCue.NONE, 0)]
        self.children = [[]]
        self.passages = []
        self._open = [_OpenElement("", 0)]
        self._depths = defaultdict(list)
        self._places = {}
        self._text = []
        self._owner = 0
        self._n_linked = 0
        self._link_depth = 0

    def end_passage(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.passages.append(
                    TextBlock(self._owner, text, min(self._n_linked, len(text)))
                )
            self._text, self._n_linked = [], 0

    def _innermost(self, tags: list[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close(self, depth: int) -> None:
        if self._open[depth].branch is not None:
            self.end_passage()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        if self._link_depth > depth:
            self._link_depth = 0

    def _close_implied(self, tag: str) -> None:
        if self._open[-1].tag == "p":
            self._close(len(self._open) - 1)
        if (
            _TAG_KINDS[tag] in (ElementKind.HEADING, ElementKind.TITLE)
            and tag <= self._open[-1].heading
        ):
            self._close(len(self._open) - 1)
        if tag in _IMPLICIT_CLOSE_RULES:
            close_depth, boundary_depth = map(
                self._innermost, _IMPLICIT_CLOSE_RULES[tag]
            )
            if close_depth > boundary_depth:
                self._close(close_depth)

    def _opened(self, tag: str, attributes: dict[str, str]) -> _OpenElement:
        names = f"{attributes.get('id', '')} {attributes.get('class', '')} {attributes.get('itemprop', '')}"
        return self._placed(
            tag,
            *_classify_element(
                tag, names, attributes.get("role", ""), self._open[-1].within
            ),
        )

    def _placed(
        self, tag: str, signature: str, kind: ElementKind, cue: BoilerplateCue
    ) -> _OpenElement:
        parent = self._open[-1]
        self.children[parent.branch].append(signature)
        path_segment = signature
        if kind >= ElementKind.CELL:
            parent.n_children = parent.n_children or Counter()
            parent.n_children[signature] += 1
            path_segment = f"{signature}/{parent.n_children[signature]}"
        index = self._places.setdefault(
            (parent.branch, path_segment), len(self.branches)
        )
        if index == len(self.branches):
            label = (
                text_hash(signature)
                if signature != tag or tag in ("section", "article")
                else 0
            )
            node = text_hash(path_segment, self.branches[parent.branch].node)
            self.branches.append(DomElement(node, parent.branch, kind, cue, label))
            self.children.append([])
        return _OpenElement(tag, index, max(parent.within, kind))

    def _push(self, element: _OpenElement) -> None:
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _follows_text(self) -> bool:
        """Check that the last text block is a whole heading and is too far below the title to be in a byline."""
        *preceding, heading = self.passages[-_MAX_BYLINE_CHARS - 1 :]
        below_title = takewhile(
            lambda block: self.branches[block.branch].kind != ElementKind.TITLE,
            reversed(preceding),
        )
        n_chars = sum(len(block.text) - block.n_linked for block in below_title)
        return n_chars >= _MAX_BYLINE_CHARS and preceding[-1].branch != heading.branch

    def _end_heading(self, tag: str) -> None:
        """Close a heading and, if it introduces comments, open a synthetic comment section.

        The section extends to the end of the heading's parent or the next heading of equal or higher rank.
        """
        n_blocks_before = len(self.passages)
        self._close(self._depths[tag][-1])
        match = len(self.passages) > n_blocks_before and _COMMENT_HEADING.fullmatch(
            self.passages[-1].text
        )
        if match and self._follows_text():
            cue = BoilerplateCue.IF_USUAL if match["bare"] else BoilerplateCue.CERTAIN
            section = self._placed(
                _IMPLIED_COMMENTS_TAG,
                f"{_IMPLIED_COMMENTS_TAG} {cue:d}",
                ElementKind.BOX,
                cue,
            )
            self.passages[-1] = self.passages[-1]._replace(branch=section.branch)
            self._push(replace(section, heading=tag))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in _TAG_KINDS:
            self._close_implied(tag)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and self._open[-1].branch is not None:
                self.end_passage()
            return
        is_hidden = attrs and (
            "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        if is_hidden or tag in _NON_RENDERED_TAGS or self._open[-1].branch is None:
            element = _OpenElement(tag, None)
        elif tag in _TAG_KINDS:
            self.end_passage()
            element = self._opened(tag, attributes)
        else:
            if tag == "a" and "href" in attributes:
                self._link_depth = len(self._open)
            return
        self._push(element)

    def handle_endtag(self, tag: str) -> None:
        if _TAG_KINDS.get(tag) is ElementKind.HEADING and self._depths.get(tag):
            self._end_heading(tag)
        elif self._depths.get(tag):
            self._close(self._depths[tag][-1])
        elif tag == "a":
            self._link_depth = 0
        elif tag in ("p", "br") and self._open[-1].branch is not None:
            self.end_passage()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.branch is not None:
            self._owner = element.branch
            self._text.append(data)
            # A title often links to its own page, so don't count it as link text.
            if self._link_depth and element.tag != "h1":
                self._n_linked += len(data) + 1

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The standard library parser may raise an error on it."""
        return self.parse_bogus_comment(i, report)


def parse_page(html: str, site: int) -> ParsedPage:
    """Parse a whole page. Character references are decoded, and a line break ends a text block."""
    parser = _PageParser(site)
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    # Truncate overlong character references: int() rejects thousands of digits, and eight digits
    # are already outside the Unicode range.
    parser.feed(
        _OVERLONG_CHAR_REF.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", html)
    )
    parser.close()
    parser.end_passage()
    return ParsedPage(
        parser.branches,
        [text_hash("\n".join(signatures)) for signatures in parser.children],
        parser.passages,
    )
