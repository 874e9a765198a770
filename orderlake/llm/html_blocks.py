"""Cut a web page into its leaf blocks: stretches of text that no block element interrupts."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

#: Elements that stand inside a line of text and so don't end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
#: Elements without content, which never hold later text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
RAW = "script|style|template|noscript|textarea|title|svg|iframe|select"
#: Elements that a new element of the same kind closes, as their end tags may be left out.
SELF_CLOSING = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}

MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*+>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:\"[^\"<]*+\"|'[^'<]*+'|[^>\"'])*+|[^>]*+)>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
WORD = re.compile(r"[^\W_]+")


@dataclass
class Block:
    """One block: its text, the names of the elements around it and how many characters are links."""

    text: str
    path: frozenset[str]
    parent: str
    link_chars: int


@dataclass
class _Reader:
    blocks: list[Block] = field(default_factory=list)
    # Open block elements with the names of everything around them.
    open: list[tuple[str, frozenset[str]]] = field(default_factory=lambda: [("", frozenset())])
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    in_link: bool = False

    def text(self, part: str) -> None:
        self.parts.append(part)
        if self.in_link:
            self.link_chars += len(part)

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            tag, path = self.open[-1]
            self.blocks.append(Block(text, path, tag, self.link_chars))
        self.parts, self.link_chars = [], 0

    def close(self, tags: str) -> None:
        """Close the innermost open element of these kinds and all inside it, if there is one nearby."""
        for depth in range(len(self.open) - 1, max(0, len(self.open) - 100), -1):
            if self.open[depth][0] in tags.split():
                del self.open[depth:]
                return

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1][0] == "p":
            self.open.pop()
        if tag in SELF_CLOSING and self.open[-1][0] in SELF_CLOSING[tag].split():
            self.open.pop()
        if tag not in VOID:
            names = {tag, *(w.lower() for found in NAMES.findall(attributes) for w in WORD.findall(" ".join(found)))}
            path = self.open[-1][1]
            self.open.append((tag, path if names <= path else path | names))


def leaf_blocks(page: str) -> list[Block]:
    """The page's blocks in order, character references decoded and white space made single.

    Scripts, styles, comments and the title in the page's head are no blocks. Tags left
    open or closed twice are put up with; a ``<`` that starts no tag is text.
    """
    reader, at = _Reader(), 0
    for found in MARKUP.finditer(page):
        if found.start() > at:
            reader.text(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag in INLINE:
            if tag == "a":
                reader.in_link = not found["end"]
            elif tag == "br":
                reader.text(" ")
        elif tag:
            reader.end_block()
            if found["end"]:
                reader.close(tag)
            else:
                reader.start(tag, found["attributes"])
    reader.text(page[at:])
    reader.end_block()
    return reader.blocks
