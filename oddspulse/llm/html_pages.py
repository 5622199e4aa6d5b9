"""Parse a web page into tokens for template inference: block elements with their roles, and their text.

An element's *role* is a hash of its path from the root (tag, class and index among siblings of the same kind),
so the same part of a site's layout has the same role on every page. Malformed markup is parsed leniently.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh64_intdigest

# Standard HTML tags, grouped by their effect on text flow.
CONTAINERS = set(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
LISTS = set("caption dd dl dt li ol table th tr ul".split())
TEXT_BLOCKS = (
    HEADINGS
    | LISTS
    | set(
        "address blockquote details figcaption figure hgroup legend p pre summary".split()
    )
)
VOID = set(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
INVISIBLE = set(
    "audio button canvas datalist label object select svg template video".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
# Open elements that a start tag implicitly closes, innermost first. Any block element closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
IMPLIED_END_TAGS["tr"] = ["td", "th", "tr"]

# Words in class names, ids and ARIA roles that indicate non-article content.
HEADER_WORDS = set("header masthead topbar".split())
BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert adverts advertisement breadcrumb breadcrumbs comment commentlist comments complementary
    consent contentinfo cookie dialog disqus footer gdpr modal nav navbar navigation pager pagination popup replies
    reply sidebar sponsor sponsored""".split()
)
# Ambiguous words that can indicate either boilerplate or article content.
SUSPECT_WORDS = set(
    """advertising aside banner cookies copyright foot menu newsletter notice promo recommended related share sharing
    signup social subscribe widget""".split()
)
# Words that describe a container's position or shape rather than its content.
LAYOUT_WORDS = set(
    """area article articles bar block body bottom box button buttons col column container content entry form global
    icons inline inner item items js left link links list main mobile outer page panel post posts primary reader right
    row secondary section site slot stories sub text thread top unit user wrap wrapper""".split()
)
# Headings that start a comment or ad section regardless of markup, and those that may start related content.
BOILERPLATE_HEADING = re.compile(
    r"""[\d\W]*+ ( (readers?'?\s)?comments? | comentarios | commentaires | kommentare | replies | (?<=\d\s)responses?
                 | leave\sa\s(reply|comment) | advertisement ) [\d\W]*""",
    re.IGNORECASE | re.VERBOSE,
)
SUSPECT_HEADING = re.compile(
    r"(related|recommended)(\s(articles|content|links|news|posts|stories))?\W*",
    re.IGNORECASE,
)
# Classes that describe a post's topic, and so may contain any word.
TOPIC_CLASS = re.compile(r"(?<![\w-])(?:tag|category|has|with|no)-\S+")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | (script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
DECLARED_TITLE = re.compile(r"<title[^<>]*+>([^<]*)", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+\d*(?![a-z\d])|[A-Z]+(?![a-z])|[a-zA-Z\d]+")
# Such references can exceed Python's integer parsing limit and are not valid code points.
OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{1000,};?")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Element bit flags: header, high link density, suspected boilerplate by name, and definite boilerplate.
# Only the last is conclusive on its own. The others need confirmation from the site template.
HEADER, LINKS, SUSPECT, FURNITURE = 1, 2, 4, 8
LINK_CONTAINERS = CONTAINERS - {"td"} | {"dl", "ol", "table", "ul"}

EMPTY_ATTRIBUTES = ("", "", 0, False)
ROOT_ROLE = 0
# Minimum fraction of the page's `<title>` that an article title must cover. The rest is often the site name.
MIN_TITLE_OVERLAP = 1 / 3


@dataclass(slots=True, eq=False)
class Element:
    """A block element. `kind` is the role without the sibling index; the counts include its descendants.

    `marks` includes flags inherited from ancestors, and `box` is the outermost element flagged `LINKS` or
    `SUSPECT` among this element and its ancestors.
    """

    tag: str
    parent: "Element | None"
    kind: int = ROOT_ROLE
    role: int = ROOT_ROLE
    marks: int = 0
    container: "Element | None" = None
    depth: int = 0
    name: str = ""
    anchor: str = ""
    box: "Element | None" = None
    prose: int = 0
    linked: int = 0
    in_list: bool = False
    is_title: bool = False
    has_title: bool = False
    has_main: bool = False

    def outwards(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class Block:
    """A run of text between block tags. `prose` counts its characters outside links."""

    owner: Element
    text: str
    prose: int
    ends_in_link: bool

    @property
    def token(self) -> int:
        return _hash_token(self.text, self.owner.role + 1)


@dataclass(slots=True)
class Page:
    """Elements and blocks in document order, also merged into one `sequence`, with element counts per kind."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    sequence: list[Element | Block] = field(default_factory=list)
    kinds: dict[int, int] = field(default_factory=dict)

    @property
    def title_token(self) -> int:
        """A hash of the page's titles, shared by duplicates of an article."""
        titles = (
            block.text
            for block in self.blocks
            if block.owner.is_title and block.owner.marks <= HEADER
        )
        return _hash_token("\n".join(titles), ROOT_ROLE)


def parse_page(html: str) -> Page:
    """Parse HTML into visible text blocks and elements flagged according to their markup."""
    parser = _PageParser()
    html = OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff"))
    parts = MARKUP.split(html)
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    _propagate_flags(parser.page.elements)
    if title_match := DECLARED_TITLE.search(html):
        _flag_declared_title(
            parser.page.blocks, " ".join(unescape(title_match[1]).split())
        )
    return parser.page


def _hash_token(name: str, seed: int) -> int:
    return xxh64_intdigest(name.encode(errors="replace"), seed) >> 1


def _parse_attributes(tag: str, attributes: str) -> tuple[str, str, int, bool]:
    """Return an element's normalized layout name, its id, its class and ARIA role flags, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }
    classes, anchor, roles = (values.get(name, "") for name in ("class", "id", "role"))
    # Ignore section and heading ids: they are link targets that describe the content.
    names = TOPIC_CLASS.sub(
        "", f"{classes} {'' if tag == 'section' or tag in HEADINGS else anchor} {roles}"
    )
    name = re.sub(r"\d{3,}|(?<=[-_])\d+", "", "".join(names.split()[:1]))
    flags = max(map(_classify_name, f"{classes} {roles}".split()), default=0)
    is_hidden = "hidden" in values or bool(HIDDEN_STYLE.search(values.get("style", "")))
    return name, "" if tag in HEADINGS else anchor, flags, is_hidden


def _split_name(name: str) -> set[str]:
    return {word.lower().rstrip("0123456789") for word in NAME_WORD.findall(name)} - {
        ""
    }


def _classify_name(name: str) -> int:
    """Return the flag for a class name, id or ARIA role, or 0 if none applies.

    Every word must be recognized: `cookie-bar` and `site-footer` match, `market-share` and `ad-revenue` do not.
    """
    words = _split_name(name) - LAYOUT_WORDS
    if not words or words - BOILERPLATE_WORDS - SUSPECT_WORDS - HEADER_WORDS:
        return 0
    return (
        FURNITURE
        if words & BOILERPLATE_WORDS
        else SUSPECT if words & SUSPECT_WORDS else HEADER
    )


def _flag_by_opening_heading(container: Element, heading: str) -> None:
    if _split_name(heading) == _split_name(container.anchor):
        container.anchor = ""
    if BOILERPLATE_HEADING.fullmatch(heading):
        container.marks |= FURNITURE
    elif SUSPECT_HEADING.fullmatch(heading):
        container.marks |= SUSPECT


class _PageParser:
    """Builds a `Page` using a stack of open tags, each with its block element, visibility and link state."""

    def __init__(self):
        root = Element("body", None)
        root.container = root
        self.page = Page([root], [], [root])
        self.stack = [("body", root, True, False)]
        self.depths = defaultdict(list)
        self.siblings = defaultdict(int)
        self.pieces = []
        self.linked = 0
        self.ends_in_link = False

    def add_text(self, text: str) -> None:
        _, _, visible, in_link = self.stack[-1]
        if visible:
            self.pieces.append(text := unescape(text))
            if length := len(text.strip()):
                self.linked += in_link and length
                self.ends_in_link = in_link

    def end_block(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            block = Block(
                self.stack[-1][1],
                text,
                max(len(text) - self.linked, 0),
                self.ends_in_link,
            )
            is_opening_heading = (
                block.owner.tag in HEADINGS
                and self.page.sequence[-2] is block.owner.container
            )
            if is_opening_heading and block.owner.container.parent:
                _flag_by_opening_heading(block.owner.container, text)
            block.owner.prose += block.prose
            block.owner.linked += self.linked
            self.page.blocks.append(block)
            self.page.sequence.append(block)
        self.pieces, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in TEXT_BLOCKS or tag in CONTAINERS
        if is_block or tag == "br" or tag == "hr":
            self.end_block()
        if tag in VOID or tag in INVISIBLE and attributes.endswith("/"):
            return
        if is_block:
            for implied_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self.stack[-1][1].tag == implied_tag:
                    self.end(implied_tag)
        _, element, visible, in_link = self.stack[-1]
        name, anchor, flags, is_hidden = (
            _parse_attributes(tag, attributes)
            if attributes and tag != "a"
            else EMPTY_ATTRIBUTES
        )
        if is_block:
            element = self._add_element(tag, element, name, anchor, flags)
        if (
            tag in INVISIBLE
            or is_hidden
            or flags == FURNITURE
            and not is_block
            and not self._in_code()
        ):
            visible = False
        self.depths[tag].append(len(self.stack))
        self.stack.append(
            (
                tag,
                element,
                visible,
                in_link or tag == "a" and "href" in attributes.lower(),
            )
        )

    def end(self, tag: str) -> None:
        if tag in HEADINGS and self.stack[-1][1].tag in HEADINGS:
            tag = self.stack[-1][1].tag
        is_block = tag in TEXT_BLOCKS or tag in CONTAINERS
        if is_block:
            self.end_block()
        if not self.depths[tag]:
            return
        depth = self.depths[tag][-1]
        if is_block or tag in INVISIBLE or self.stack[depth][1] is self.stack[-1][1]:
            while len(self.stack) > depth:
                self.depths[self.stack.pop()[0]].pop()

    def _in_code(self) -> bool:
        """Return whether a `pre` or `code` tag is open, where syntax highlighting uses classes such as "comment"."""
        return bool(self.depths["pre"] or self.depths["code"])

    def _add_element(
        self, tag: str, parent: Element, name: str, anchor: str, flags: int
    ) -> Element:
        kind = _hash_token(f"{tag}.{name}", parent.role)
        flags |= (
            FURNITURE if tag in BOILERPLATE_TAGS else HEADER if tag == "header" else 0
        )
        element = Element(
            tag,
            parent,
            kind,
            kind,
            flags,
            parent.container,
            parent.depth + 1,
            name,
            anchor,
        )
        element.in_list = tag in LISTS or tag == "td" or parent.in_list
        element.has_main = tag == "main"
        element.is_title = element.has_title = tag == "h1"
        if tag in CONTAINERS:
            self.siblings[parent, kind] += 1
            element.role = _hash_token(str(self.siblings[parent, kind]), kind)
            element.container = element
            self.page.kinds[kind] = self.page.kinds.get(kind, 0) + 1
        self.page.elements.append(element)
        self.page.sequence.append(element)
        return element


def _flag_declared_title(blocks: list[Block], declared_title: str) -> None:
    """Flag the block that best matches `<title>` as a title, in addition to any `h1`. Headings take priority."""
    candidates = [
        block
        for block in blocks
        if len(block.text) >= MIN_TITLE_OVERLAP * len(declared_title)
        and block.text in declared_title
        if block.owner.marks <= HEADER
    ]
    if candidates:
        title = max(
            candidates, key=lambda block: (block.owner.tag in HEADINGS, len(block.text))
        ).owner
        title.is_title = True
        for element in title.outwards():
            element.has_title = True


def _propagate_flags(elements: list[Element]) -> None:
    """Aggregate text counts bottom-up, clear flags on article wrappers, and propagate other flags to descendants."""
    for element in elements[:0:-1]:
        parent = element.parent
        parent.prose += element.prose
        if element.tag in LINK_CONTAINERS and element.linked > 9 * element.prose:
            element.marks |= LINKS
        elif element.tag not in HEADINGS:
            parent.linked += element.linked
        parent.has_title |= element.has_title
        element.has_main |= element.tag == "article" and element.has_title
        parent.has_main |= element.has_main
    for element in elements[1:]:
        contains_article = (
            element.has_main
            or element.has_title
            and 2 * element.prose > elements[0].prose
        )
        if contains_article and element.tag not in ("aside", "nav", "header"):
            element.marks = 0
        elif element.anchor:
            element.marks |= _classify_name(element.anchor)
        element.box = element.parent.box or (
            element if element.marks & (LINKS | SUSPECT) else None
        )
        element.marks |= element.parent.marks
