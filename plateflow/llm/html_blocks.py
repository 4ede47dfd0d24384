"""Text blocks of a web page, with the elements around them."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

# Comments and elements without readable text, tags, and text between tags.
# An element that is never closed reaches to the end of the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][\w:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-z][\w:-]*)([^>]*)>|([^<]+|<)""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that do not end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())


@dataclass
class Block:
    text: str
    path: tuple[str, ...]  # elements around it, with their class, id and role words
    linked: float  # share of its characters inside links


def read_blocks(page: str | None, mark: str | None = None) -> list[Block]:
    """Blocks of a page in order.  White space in a block is one space and
    character references are decoded; blocks without text are left out.  With
    ``mark``, the value of that attribute ends an element's part of the path,
    as ``*value``; training pages carry one."""
    marked = re.compile(rf'\b{re.escape(mark)}="([^"]*)"') if mark else None
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    open_count: dict[str, int] = {}
    parts: list[str] = []
    linked, in_link = 0, False

    def end_block() -> None:
        nonlocal linked
        if parts:
            raw = "".join(parts)
            if text := " ".join(html.unescape(raw).split()):
                blocks.append(Block(text, tuple(name for _, names in stack for name in names), linked / len(raw)))
            parts.clear()
        linked = 0

    def close(tag: str) -> None:
        while stack:
            name, _ = stack.pop()
            open_count[name] -= 1
            if name == tag:
                return

    for m in _TOKEN.finditer(page or ""):
        text = m[8]
        if text is not None:
            parts.append(text)
            linked += in_link * len(text)
            continue
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        closing = bool(m[2] or m[5])
        if tag == "a":
            in_link = not closing
        if tag in INLINE:
            continue
        end_block()
        if closing:
            if open_count.get(tag):
                close(tag)
        elif tag not in VOID:
            if open_count.get("p") and tag in ("p", "div", "ul", "ol", "table", "section", "article", "footer", "h1", "h2", "h3"):
                close("p")  # a paragraph ends where the next block element begins
            attributes = m[4] or m[7] or ""
            names = [f"{tag}", *(f".{w.lower()}" for found in _NAMES.findall(attributes)
                                 for w in re.split(r"[\s_-]+", "".join(found)) if w)] if attributes else [tag]
            if marked and (found := marked.search(attributes)):
                names.append("*" + found[1])
            stack.append((tag, tuple(names)))
            open_count[tag] = open_count.get(tag, 0) + 1
    end_block()
    return blocks
