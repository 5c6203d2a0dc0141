"""Parse HTML into a tree of block elements, each with a hash of its text and child blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Elements treated as block-level. All others are treated as inline text.
BLOCK_TAGS = frozenset("""
    address article aside audio blockquote button canvas caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav object ol p pre section
    select summary svg table tbody td template tfoot th thead tr ul video
    """.split())
# Raw text elements, whose content is not markup and is never part of an article.
RAW_TAGS = "iframe noframes noscript script style textarea title".split()
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Boilerplate indicators: tags, ARIA roles, and words in a class or id.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe
    """.split())
# Class or id suffixes that identify a header or an article container.
_HEADER_WORDS = frozenset("header topbar".split())
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# A class with one of these words describes the content or the layout, as in "has-sidebar" or "tag-social".
_QUALIFIERS = frozenset("category has no tag with without".split())

# A block is a menu if it has at least this many links and its link density exceeds this threshold.
_MENU_LINKS, _MENU_LINK_SHARE = 2, 0.7

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Matches a comment, raw text element, tag (slash, name, attributes) or declaration. EOF terminates any of them.
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({'|'.join(RAW_TAGS)})(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|[!?][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Python rejects very long integer strings. Eight digits already exceed the Unicode range.
_NUMERIC_CHAR_REF_RE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Block:
    """A block element containing text. ``parts`` holds its child blocks and the trimmed text runs between them.

    ``chars``, ``digest`` and the ``holds_*`` flags cover the whole subtree; attributes are not hashed. ``links``,
    ``link_chars`` and ``plain_chars`` exclude nested boilerplate, so containing a menu does not make a block a menu.
    """

    tag: str
    is_furniture: bool = False
    is_header: bool = False
    is_named_content: bool = False
    parts: list[Block | str] = field(default_factory=list)
    chars: int = 0
    links: int = 0
    link_chars: int = 0
    plain_chars: int = 0
    holds_title: bool = False
    holds_main: bool = False
    digest: int = 0

    def walk(
        self, should_descend: Callable[[Block], bool] = lambda block: True
    ) -> Iterator[Block | str]:
        """Yield descendants in document order, skipping the children of blocks that fail ``should_descend``."""
        stack = self.parts[::-1]
        while stack:
            part = stack.pop()
            yield part
            if isinstance(part, Block) and should_descend(part):
                stack += part.parts[::-1]

    def blocks(
        self, should_descend: Callable[[Block], bool] = lambda block: True
    ) -> list[Block]:
        """Return the blocks yielded by ``walk``, omitting text runs."""
        return [part for part in self.walk(should_descend) if isinstance(part, Block)]


def parse_blocks(html: str) -> Block:
    """Parse HTML into a block tree. Accepts any input: unmatched end tags are ignored and missing ones inferred."""
    tokens = _MARKUP_RE.split(_NUMERIC_CHAR_REF_RE.sub(r"&#\1", html))
    builder = _BlockTreeBuilder()
    builder.add_text(tokens[0].lstrip("\ufeff"))
    for closing_slash, name, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        tag = name and name.lower()
        if tag in BLOCK_TAGS and closing_slash:
            builder.end(tag)
        elif tag in BLOCK_TAGS and not (tag == "svg" and attributes.endswith("/")):
            builder.begin(_create_block(tag, attributes))
        elif tag == "a":
            builder.set_in_link(not closing_slash and "href" in attributes.lower())
        elif tag in ("br", "hr"):
            builder.add_text(" ")
        if text:
            builder.add_text(text)
    return builder.finish()


class _BlockTreeBuilder:
    """Builds a block tree, tracking the stack of open blocks and the buffered text of the innermost one."""

    def __init__(self):
        self._in_link = False
        self._blocks = [Block("")]
        self._tags: Counter[str] = Counter()
        self._run: list[str] = []

    def set_in_link(self, in_link: bool) -> None:
        self._in_link = in_link
        self._blocks[-1].links += in_link

    def add_text(self, raw_text: str) -> None:
        self._run.append(unescape(raw_text))
        num_chars = len(self._run[-1].strip())
        if self._in_link:
            self._blocks[-1].link_chars += num_chars
        else:
            self._blocks[-1].plain_chars += num_chars

    def begin(self, block: Block) -> None:
        self._end_run()
        while self._blocks[-1].tag in _IMPLIED_END_TAGS.get(block.tag, ("p",)):
            self._close()
        self._blocks.append(block)
        self._tags[block.tag] += 1

    def end(self, tag: str) -> None:
        self._end_run()
        self._in_link = False
        remaining = max(self._tags[tag] - 1, 0)
        while self._tags[tag] > remaining:
            self._close()

    def finish(self) -> Block:
        self._end_run()
        while len(self._blocks) > 1:
            self._close()
        return self._blocks[0]

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            self._blocks[-1].parts.append(text)
            self._blocks[-1].chars += len(text)
        self._run.clear()

    def _close(self) -> None:
        block = self._blocks.pop()
        self._tags[block.tag] -= 1
        if block.parts:
            _attach_to_parent(block, self._blocks[-1])


def _create_block(tag: str, attribute_text: str) -> Block:
    block = Block(
        tag,
        tag in BOILERPLATE_TAGS,
        tag == "header",
        holds_title=tag == "h1",
        holds_main=tag == "main",
    )
    if attribute_text:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_RE.findall(attribute_text)
        }
        names = (
            []
            if tag in HEADINGS
            else _tokenize_class_names(
                f"{attributes.get('class', '')} {attributes.get('id', '')}"
            )
        )
        role = attributes.get("role", "").lower()
        block.holds_main |= role == "main"
        block.is_header |= any(words[-1] in _HEADER_WORDS for words in names)
        block.is_named_content = any(words[-1] in _CONTENT_WORDS for words in names)
        block.is_furniture |= (
            role in BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_RE.search(attributes.get("style", "")))
            or not all(map(BOILERPLATE_WORDS.isdisjoint, names))
        )
    return block


def _tokenize_class_names(classes: str) -> list[list[str]]:
    """Split each class or id into lowercase words, skipping names that contain a qualifier."""
    names = (
        [word.lower() for word in _NAME_PART_RE.findall(name)]
        for name in classes.split()
    )
    return [words for words in names if words and _QUALIFIERS.isdisjoint(words)]


def _attach_to_parent(block: Block, parent: Block) -> None:
    content = "\n".join(
        [part if isinstance(part, str) else f" {part.digest}" for part in block.parts]
    )
    block.digest = xxhash.xxh3_64_intdigest(f"{block.tag}\n{content}".encode()) >> 1
    parent.parts.append(block)
    parent.chars += block.chars
    is_link_dense = block.link_chars > _MENU_LINK_SHARE * (
        block.link_chars + block.plain_chars
    )
    block.is_furniture |= (
        is_link_dense and block.links >= _MENU_LINKS and not block.holds_title
    )
    if not block.is_furniture:
        parent.links += block.links
        parent.link_chars += block.link_chars
        parent.plain_chars += block.plain_chars
    parent.holds_title |= block.holds_title
    parent.holds_main |= block.holds_main
