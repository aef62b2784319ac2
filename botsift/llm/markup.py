"""Strip HTML markup from a web page, producing one line of text per block."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

# Layout containers, other elements that start a new line, and void elements.
_LAYOUT_TAGS = frozenset("article center div main section td".split())
_BLOCK_TAGS = _LAYOUT_TAGS | frozenset(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr li menu nav ol p pre summary table th tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Tags, and words in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe label menu nav noscript object "
    "select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle alert aside complementary consent contentinfo copyright dialog disclaimer "
    "discussion disqus foot gdpr header masthead modal navbar navigation notice notification "
    "pagination paywall popup promo recommended related replies reply respond share sharing signup "
    "social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
# Stems that indicate boilerplate even in compound words such as "commentlist" or "topnav".
_BOILERPLATE_STEM_PATTERN = re.compile(
    "advert|banner|breadcrumb|comment(?!ary)|cookie|footer|newsletter|sidebar|^menu|menu$|nav$"
)
# Labels that identify a container as boilerplate when they are its first line.
_BOILERPLATE_LABEL_PATTERN = re.compile(
    r"(?i)[\W\d]*+(?:(?:reader |user )?(?:comments?|replies)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|(?P<advert>advert(?:isement)?s?|sponsored))[\W\d]*+"
)
# Tags and names that identify an article or, more generally, a content container.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|textarea|title)(?=[\s>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?i)\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![\w-])(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"(?<![0-9])(?:[A-Z]?[a-z]++|[A-Z]++)(?![0-9]+[a-z])")
_HIDDEN_PATTERN = re.compile(
    r"""(?i)^(?:"[^"]*+"|'[^']*+'|[^"'])*?\shidden(?![\w-])|display\s*:\s*none|aria-hidden=.?true"""
)


def _tokenize_names(names: str) -> set[str]:
    return (
        set(
            map(
                str.lower,
                _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names)),
            )
        )
        if names
        else set()
    )


class Element:
    """An HTML element with properties derived from its ancestors and content."""

    def __init__(self, tag: str, parent: "Element | None" = None, names: str = ""):
        self.tag = tag
        self.parent = parent
        self.names = names
        self.is_block = parent is None or tag in _BLOCK_TAGS or "-" in tag
        self.block = self if self.is_block else parent.block
        self.article = self if tag == "article" else parent and parent.article
        continues_layout = tag == "section" and parent.layout.has_lines
        self.layout = (
            self
            if parent is None or (tag in _LAYOUT_TAGS and not continues_layout)
            else parent.layout
        )
        # In preformatted text, class names such as "comment" are only for syntax highlighting.
        self.words = _tokenize_names("" if self.block.tag == "pre" else names)
        self.is_content = tag in _CONTENT_WORDS or not self.words.isdisjoint(
            _CONTENT_WORDS
        )
        self.in_content = self.is_content or bool(parent and parent.in_content)
        self.in_link = bool(parent and parent.in_link)
        self.muted = bool(parent and parent.muted)
        self.is_clutter = self.has_blocks = self.has_lines = self.holds_landmark = False
        self.holds_title = tag in ("h1", "main")
        self.holds_article = self.in_titled_content = False
        self.chars = self.first_line = 0

    @property
    def may_wrap_page(self) -> bool:
        """Whether this could be a page wrapper: neither ``main`` nor identified as an article."""
        return self.tag not in _CONTENT_WORDS and self.words.isdisjoint(_ARTICLE_WORDS)


class Line:
    """A block's text, with its link count and the number of characters outside links."""

    def __init__(self, block: Element):
        self.block = block
        self.text = ""
        self.links = 0
        self.unlinked = 0


def _is_boilerplate(element: Element, attributes: str) -> bool:
    indicators = element.words & _BOILERPLATE_WORDS | {element.tag} & _BOILERPLATE_TAGS
    indicators.update(filter(_BOILERPLATE_STEM_PATTERN.search, element.words))
    if indicators == {"header"}:
        is_content_header = element.tag in _HEADING_TAGS or element.layout.tag == "main"
        return not (
            is_content_header or element.article or element.words & _ARTICLE_WORDS
        )
    is_comment = element.tag == "article" and element.parent.article
    return bool(indicators or is_comment or _HIDDEN_PATTERN.search(attributes))


class _PageParser:
    """An HTML parser that tracks open elements and tolerates missing or unmatched end tags."""

    def __init__(self):
        self.elements = [Element("")]
        self.lines = []
        self.open = Counter()
        self.current = self.elements[0]
        self.line, self.pieces = Line(self.current), []

    def text(self, raw_text: str) -> None:
        if raw_text and not self.current.muted:
            self.pieces.append(unescape(raw_text))
            if not self.current.in_link:
                self.line.unlinked += len(self.pieces[-1].strip(" \t\r\n\xa0|·•»›>/,-"))

    def end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.line.text, self.line.block = text, self.current.block
            self.line.block.chars += len(text)
            self.current.layout.has_lines = True
            self.lines.append(self.line)
        self.line, self.pieces = Line(self.current), []

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or "-" in tag:
            self.end_line()
            block_tag = self.current.block.tag
            if (block_tag == "p" and tag != "br") or (
                block_tag == tag and tag in ("li", "td", "th")
            ):
                self.end(block_tag)
            self.current.block.has_blocks = True
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or attributes[-2:] in ("/", " /", '"/')
        ):
            return
        element = Element(
            tag, self.current, " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
        )
        element.is_clutter, element.first_line = _is_boilerplate(
            element, attributes
        ), len(self.lines)
        element.muted |= element.is_clutter and not element.is_block
        if tag == "a" and "href" in attributes.lower():
            element.in_link = True
            self.line.links += 1
        self.elements.append(element)
        self.open[tag] += 1
        self.current = element

    def end(self, tag: str) -> None:
        is_block = tag in _BLOCK_TAGS or "-" in tag
        if is_block:
            self.end_line()
        while self.open[tag] and (is_block or not self.current.is_block):
            closed, self.current = self.current, self.current.parent
            self.open[closed.tag] -= 1
            if closed.tag == tag:
                break


def _find_labelled_boilerplate(lines: list[Line], root: Element) -> Iterator[Element]:
    """Yield containers whose first line is a boilerplate label such as "3 comments".

    An advertisement label is ignored if its container holds most of the page's text.
    """
    for line_index, line in enumerate(lines):
        if label := _BOILERPLATE_LABEL_PATTERN.fullmatch(line.text):
            container = line.block
            while (
                container.parent
                and container.first_line == line_index
                and container.tag not in _LAYOUT_TAGS
            ):
                container = container.parent
            is_too_large = label["advert"] and 2 * container.chars > root.chars
            if (
                container.parent
                and container.first_line == line_index
                and not is_too_large
            ):
                yield container


def _propagate_boilerplate(elements: list[Element], lines: list[Line]) -> None:
    """Clear the boilerplate flag on article wrappers and propagate other flags to descendants."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.holds_article |= element.holds_title and element.tag in (
            "article",
            "main",
        )
        parent = element.parent
        parent.chars += element.chars
        parent.holds_title |= element.holds_title
        parent.holds_article |= element.holds_article
        parent.holds_landmark |= element.holds_landmark or element.tag in (
            "nav",
            "footer",
        )
    for container in _find_labelled_boilerplate(lines, root):
        container.is_clutter |= not (container.holds_title or container.is_content)
    title_count = sum(
        element.tag == "h1" and bool(element.article) for element in descendants
    )
    for element in descendants:
        text_fraction = element.chars / max(1, root.chars)
        is_wrapper = (element.holds_title and text_fraction > 0.6) or (
            element.holds_landmark and text_fraction > 0.95
        )
        is_wrapper |= element.holds_article and title_count <= 1
        may_wrap = element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
        element.is_clutter &= not (is_wrapper and may_wrap)
        element.is_clutter |= element.parent.is_clutter
        is_titled_content = element.is_content and element.holds_title
        element.in_titled_content = (
            is_titled_content or element.parent.in_titled_content
        )


def extract_text_lines(html: str) -> list[Line]:
    """Return a page's text blocks in order, with HTML entities decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        parser.text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(html[position:])
    parser.end_line()
    _propagate_boilerplate(parser.elements, parser.lines)
    return parser.lines
