"""Split an HTML page into leaf blocks: the runs of text between block-level tags."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Elements that start a new block, and elements that have no content.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol
    option p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_UNRENDERED = frozenset({"svg", "template"})
_TRACKED_TAGS = (
    BLOCK_TAGS | _UNRENDERED | {"a", "button", "label", "select", "small", "time"}
)
# Text with these marks is not part of the surrounding prose.
_NON_PROSE_MARKS = frozenset({"#hidden", "button"})
# These wrap the whole page, so their classes carry no signal about individual blocks.
_PAGE_TAGS = frozenset({"html", "head", "body"})
_CONTAINERS = frozenset("article aside div footer form main nav section".split())
# The open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Page sections, and the keywords that indicate them in tag names, classes, ids and roles.
SECTION_KEYWORDS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination tags toc",
    "header": "brand header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert banner consent cookie cookies dialog gdpr modal notice overlay popup",
    "advert": "ad ads advert advertisement adverts promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "byline": "author byline meta share sharing social",
    "comments": "comment comments discussion disqus feedback replies reply respond responses",
}
_SECTION_BY_KEYWORD = {
    word: section
    for section, words in SECTION_KEYWORDS.items()
    for word in words.split()
}
# Names with these prefixes describe an element's features or topic rather than its role.
_MODIFIER = re.compile(r"(?:has|with|without|no|tag|category|topic)[-_A-Z]")
# When one of these names is present, compound names like ``author-jo`` are only article metadata.
_ARTICLE_NAMES = frozenset({"article", "entry", "hentry", "post", "story"})

# Unclosed markup extends to the end of the page, as in a browser, so matching takes linear time.
# Self-closing tags, like the ``<title/>`` in many icons, are not treated as unclosed.
_MARKUP = re.compile(
    r"""<(?:
    !--(?:-?>|.*?(?:--!?>|\Z))
    |(script|style|title|textarea|iframe|noscript|noembed|noframes)(?=[\s/>])(?![^>]*+(?<=/)>)
        .*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |[!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """An open element and the context it inherits from its ancestors."""

    tag: str = ""
    block_tag: str = ""
    # Tracked tags of the element and its ancestors, plus their inferred sections as ``#section``.
    marks: frozenset[str] = frozenset()
    innermost_part: str = ""
    # Document-order indices of the nearest container, nearest block element, and its parent block.
    container: int = 0
    block: int = 0
    parent_block: int = 0
    # The index of the nearest element that indicates a non-content section.
    side_part: int = 0
    # Scope boundary: the stack depth of the nearest block element that is not a paragraph.
    wall: int = 0


class Block(NamedTuple):
    """A block's text, its link density, and the outermost element that directly holds any of it."""

    text: str
    link_share: float
    element: Element


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the page's blocks in order, decoding character references and collapsing whitespace.

    Buttons and hidden text are excluded from a block that has any other text.
    """
    stack, parts = _ElementStack(), _MARKUP.split(_LONG_CHAR_REF.sub(r"&#\1", html))
    stack.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            tag = tag.lower()
            if tag in BLOCK_TAGS:
                stack.end_block()
            if tag == "br":
                stack.add_text(" ")
            elif slash:
                stack.close(tag)
            elif tag not in _PAGE_TAGS:
                stack.open(tag, attributes)
        if text:
            stack.add_text(text)
    stack.end_block()
    return stack.blocks


class _TextNode(NamedTuple):
    """The text between two tags, and its parent element."""

    text: str
    depth: int
    element: Element


class _ElementStack:
    """A stack of open elements that tolerates missing and unmatched end tags."""

    def __init__(self) -> None:
        self.blocks, self._pieces = [], []
        self._stack = [Element()]
        self._depths = defaultdict(list)
        self._opened = 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.close("p")
            while (
                sibling := self._stack[self._stack[-1].wall].tag
            ) in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(sibling)
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        parent = self._stack[-1]
        depth = len(self._stack)
        sections = _infer_sections(tag, attributes)
        marks = {f"#{section}" for section in sections} | ({tag} & _TRACKED_TAGS)
        self._opened += 1
        self._depths[tag].append(depth)
        self._stack.append(
            Element(
                tag,
                tag if is_block else parent.block_tag,
                parent.marks if marks <= parent.marks else parent.marks | marks,
                min(sections, key="content".__eq__, default=parent.innermost_part),
                self._opened if tag in _CONTAINERS else parent.container,
                self._opened if is_block else parent.block,
                parent.block if is_block else parent.parent_block,
                self._opened if set(sections) - {"content"} else parent.side_part,
                depth if is_block and tag != "p" else parent.wall,
            )
        )

    def close(self, tag: str) -> None:
        depths = self._depths[tag]
        closes_nested_blocks = (tag in BLOCK_TAGS and tag != "p") or tag in _UNRENDERED
        if depths and (closes_nested_blocks or depths[-1] > self._stack[-1].wall):
            for _ in range(len(self._stack) - depths[-1]):
                self._depths[self._stack.pop().tag].pop()

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.marks.isdisjoint(_UNRENDERED):
            self._pieces.append(_TextNode(unescape(text), len(self._stack), element))

    def end_block(self) -> None:
        if self._pieces:
            nodes, self._pieces = self._pieces, []
            prose_nodes = [
                node
                for node in nodes
                if node.element.marks.isdisjoint(_NON_PROSE_MARKS)
            ]
            if block := _build_block(prose_nodes) or _build_block(nodes):
                self.blocks.append(block)


def _build_block(nodes: list[_TextNode]) -> Block | None:
    non_blank = [node for node in nodes if node.text.strip()]
    if not non_blank:
        return None
    text = " ".join("".join(node.text for node in nodes).split())
    link_chars = sum(len(node.text) for node in non_blank if "a" in node.element.marks)
    outermost = min(non_blank, key=lambda node: node.depth)
    return Block(
        text, link_chars / sum(len(node.text) for node in non_blank), outermost.element
    )


def _infer_sections(tag: str, attributes: str) -> list[str]:
    keywords, sections = [tag], []
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            keywords += _attribute_keywords(value.strip("\"'").split())
        elif name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            sections.append("hidden")
    return sections + [
        _SECTION_BY_KEYWORD[word] for word in keywords if word in _SECTION_BY_KEYWORD
    ]


def _attribute_keywords(names: list[str]) -> list[str]:
    """Return lowercase keywords from the names in an attribute that describe the element's role."""
    tokenized = [
        _NAME_WORD.findall(name) for name in names if not _MODIFIER.match(name)
    ]
    if not _ARTICLE_NAMES.isdisjoint(names):
        tokenized = [words for words in tokenized if len(words) == 1]
    return [word.lower() for words in tokenized for word in words]
