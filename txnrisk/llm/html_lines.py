"""Parse HTML into lines, one per text block, using the standard library's event-driven parser."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain prose, as opposed to layout containers.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
_LAYOUT_TAGS = frozenset(
    """article aside body center details dialog div fieldset footer form header hgroup html main menu nav section
    table tbody td tfoot th thead tr""".split()
)
_BLOCK_TAGS = PROSE_TAGS | _LAYOUT_TAGS | {"br", "hr"}
_EMPHASIS_TAGS = frozenset("b big code em font i s small span strong u".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Boilerplate is detected by tag, by ARIA role, and by keywords in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer discussion disqus foot footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply respond responses share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A parsed HTML element. `box` is the nearest layout container, which may be the element itself."""

    tag: str
    classes: str = ""
    parent: "Element | None" = None
    box: "Element | None" = None
    block: "Element | None" = None
    article: "Element | None" = None
    unseen: bool = False
    in_link: bool = False
    furniture: bool = False
    suspect: bool = False
    characters: int = 0
    landmarks: int = 0

    def boxes(self) -> Iterator["Element"]:
        """Yield the enclosing layout containers, innermost first."""
        container = self.box
        while container:
            yield container
            container = container.parent and container.parent.box


@dataclass(slots=True)
class Line:
    """A block's text, its non-link character count, and the number of tags since the previous line."""

    text: str
    plain_characters: int
    tags: int
    block: Element


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.current = Element("html")
        self.current.box = self.current.block = self.current
        self.elements, self.lines = [self.current], []
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        self._tags = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS and not self.current.unseen:
            self.end_line()
            while tag != "br" and (
                self.current.block.tag == "p"
                or self.current.block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self.current.block.tag)
        self._tags += 1
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag):
        self._tags += 1
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data):
        if not self.current.unseen:
            self._pieces.append(data)
            self._linked += len(" ".join(data.split())) if self.current.in_link else 0

    def parse_marked_section(self, i, report=1):
        # Treat `<![...>` as a comment, as browsers do. Some versions of the base class raise an error instead.
        return self.parse_bogus_comment(i, report)

    def end_line(self):
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(
                    text,
                    max(len(text) - self._linked, 0),
                    self._tags,
                    self.current.block,
                )
            )
            self.current.block.characters += self.lines[-1].plain_characters
            self._tags = 0
        self._pieces, self._linked = [], 0

    def _enter(self, tag: str, attributes: dict[str, str]):
        parent = self.current
        element = Element(
            tag,
            attributes.get("class", ""),
            parent,
            landmarks=int(tag in ("article", "h1", "main")),
        )
        element.box = element if tag in _LAYOUT_TAGS else parent.box
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.article = parent.article or (element if tag == "article" else None)
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        tokens = {
            word.lower()
            for word in _NAME_TOKEN_PATTERN.findall(
                f"{element.classes} {attributes.get('id', '')}"
            )
        }
        # An article's header contains its title, so it is not boilerplate.
        exempt = {"header"} if element.article or self._open["main"] else set()
        element.furniture = (
            tag in _BOILERPLATE_TAGS - exempt
            or attributes.get("role") in _BOILERPLATE_ROLES
        )
        element.suspect = tag == "form" or not _BOILERPLATE_KEYWORDS.isdisjoint(
            tokens - exempt
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        element.unseen = parent.unseen or tag in _NON_CONTENT_TAGS or is_hidden
        self.current = element
        self.elements.append(element)
        self._open[tag] += 1

    def _close(self, tag: str):
        closed = None
        while not closed or closed.tag != tag:
            closed = self.current
            if closed.block is closed and not closed.unseen:
                # A misnested emphasis end tag does not close blocks that were opened inside it.
                if tag in _EMPHASIS_TAGS:
                    return
                self.end_line()
            self.current = closed.parent
            self._open[closed.tag] -= 1


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its elements in document order, with boilerplate flagged by `furniture`.

    Forms and elements with a boilerplate keyword in their class or id are also flagged, unless they wrap the
    page, i.e. contain all of its titles and articles and most of the text outside other boilerplate.
    """
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    root, *elements = parser.elements
    for element in reversed(elements):
        if not element.furniture and (element.landmarks or not element.suspect):
            element.parent.characters += element.characters
            element.parent.landmarks += element.landmarks
    for element in elements:
        wraps_page = (
            2 * element.characters > root.characters
            and 0 < root.landmarks == element.landmarks
        )
        element.furniture |= element.parent.furniture or (
            element.suspect and not wraps_page
        )
    return parser.lines, parser.elements
