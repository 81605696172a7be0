"""Parse a web page into text blocks, each with its tag path from the root."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags, and words in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog foot footer header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget
    """.split())
_BLOCK_TAGS = (HEADINGS | BOILERPLATE_TAGS).union("""
    address article blockquote caption center dd details div dl dt fieldset figcaption figure hgroup
    hr legend li main ol p pre section summary table tbody td tfoot th thead tr ul
    """.split())
_ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))
# Tags whose content is not readable text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript select svg template video".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"(?i)</{tag}\b[^>]*>?|\Z")
    for tag in ("script", "style", "textarea", "title")
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open tags that each start tag implicitly closes, because their end tags are optional in HTML.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Unterminated markup matches to the end of the page, so no pattern has to backtrack.
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?"""
    r"|<!--(?s:.*?)(?:-->|\Z)|<[!?/][^>]*>?"
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)\s*(?:=\s*("[^"]*"?|'[^']*'?|\S*))?""")
# Python rejects very long integer strings; eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAMING_ATTRIBUTES = ("class", "id", "role")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
_DESCRIPTION = re.compile(r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class TagPath:
    """A sequence of block-level tags and their class names, starting at the page root.

    All ``elements`` with the same sequence share one path, except that unnamed containers are
    distinguished by position. ``furniture`` records why the path is boilerplate: a "tag" such as
    ``nav``, or a weaker "hint", which a nested ``main`` element overrides.
    """

    tag: str
    parent: TagPath | None = None
    furniture: str | None = None
    in_article: bool = False
    is_unnamed_box: bool = False
    elements: int = 0
    children: dict[tuple, TagPath] = field(default_factory=dict)

    @property
    def is_box(self) -> bool:
        """Whether the element is a layout container rather than text formatting."""
        if self.tag in ("section", "td"):
            return bool(self.children) and not self.in_article
        return self.tag in ("article", "center", "div", "main")


@dataclass(frozen=True)
class Block:
    """Text between two block tags, with character references decoded and whitespace collapsed."""

    path: TagPath
    text: str
    link_chars: int


_SKIPPED_PATH = TagPath("")


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return a page's tag paths, parents first, and its non-empty blocks in document order."""
    parser, pos = _BlockParser(), 0
    while markup := _MARKUP.search(html, pos):
        parser.add_text(html[pos : markup.start()])
        is_end_tag, tag, raw_attributes = markup.groups("")
        pos, tag = markup.end(), tag.lower()
        if is_end_tag:
            parser.end_tag(tag)
        elif tag in _RAW_TEXT_ENDS:
            pos = _RAW_TEXT_ENDS[tag].search(html, pos).end()
        elif tag and not (tag in _SKIPPED_TAGS and raw_attributes.endswith("/")):
            attributes = {
                name.lower(): value
                for name, value in _ATTRIBUTE.findall(raw_attributes)
            }
            parser.start_tag(tag, attributes)
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.paths, parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.paths = [TagPath("body", elements=1)]
        self.blocks = []
        self._open = [("body", self.paths[0])]
        self._open_tags = Counter()
        self._path = self.paths[0]
        self._parts = []
        self._link_chars = 0
        self._in_link = self._after_break = False

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS and self._open[-1][1] is not _SKIPPED_PATH:
            self.end_block()
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end_tag(open_tag)
        elif tag == "br":
            # Two consecutive line breaks end a paragraph.
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        path = self._open[-1][1]
        words = _name_words(attributes)
        if tag in _SKIPPED_TAGS or _is_hidden(attributes):
            path = _SKIPPED_PATH
        elif tag in _BLOCK_TAGS and path is not _SKIPPED_PATH:
            path = self._child(path, tag, words)
        elif BOILERPLATE_WORDS & words and path.tag != "pre":
            path = _SKIPPED_PATH
        self._in_link |= tag == "a" and "href" in attributes
        self._open.append((tag, path))
        self._open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and self._open[-1][1] is not _SKIPPED_PATH:
            self.end_block()
        self._in_link &= tag != "a"
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            open_tag, path = self._open[-1]
            # A misnested inline end tag must not close blocks opened after its start tag.
            if open_tag in _BLOCK_TAGS and path is not _SKIPPED_PATH:
                if tag not in _BLOCK_TAGS:
                    return
                self.end_block()
            self._open.pop()
            self._open_tags[open_tag] -= 1
            self._in_link &= open_tag != "a"

    def add_text(self, text: str) -> None:
        if text and self._open[-1][1] is not _SKIPPED_PATH:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text))
            self._path = self._open[-1][1]
            self._parts.append(text)
            self._after_break &= text.isspace()
            self._link_chars += len(text.strip()) if self._in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            path = self._path
            if path.is_unnamed_box and not path.children:
                # Unnamed leaf containers act as paragraphs, so such siblings share one path.
                path = self._child(path.parent, path.tag, frozenset(["#text"]))
            self.blocks.append(Block(path, text, min(self._link_chars, len(text))))
        self._parts, self._link_chars = [], 0

    def _child(self, parent: TagPath, tag: str, words: frozenset[str]) -> TagPath:
        path = parent.children.get((tag, words))
        if path is None or path.is_unnamed_box:
            path = parent.children[tag, words] = TagPath(
                tag,
                parent,
                _classify_boilerplate(parent, tag, words),
                in_article=parent.in_article or tag == "article",
                is_unnamed_box=tag in ("div", "td") and not words,
            )
            self.paths.append(path)
        path.elements += 1
        return path


def _classify_boilerplate(
    parent: TagPath, tag: str, words: frozenset[str]
) -> str | None:
    indicators = BOILERPLATE_WORDS & words | BOILERPLATE_TAGS & {tag}
    if parent.in_article or _ARTICLE_WORDS & words:
        # An article's header contains its title, so it is not boilerplate.
        indicators -= {"header"}
    if tag in indicators - {"form"} or parent.furniture == "tag":
        return "tag"
    return "hint" if (indicators or parent.furniture) and tag != "main" else None


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _INVISIBLE.search(attributes.get("style", ""))
    )


def _name_words(attributes: dict[str, str]) -> frozenset[str]:
    names = [value for name, value in attributes.items() if name in _NAMING_ATTRIBUTES]
    words = names and _NAME_WORDS.findall(_DESCRIPTION.sub("", " ".join(names)))
    return frozenset(map(str.lower, words))
