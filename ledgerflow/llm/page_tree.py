"""HTML pages as trees of block elements."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

# A quote only has a meaning where a value begins; elsewhere it is a character like any other.
VALUE = r"""\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|=?[^\s/>=]++(?:{VALUE})?+|=)*+)>", re.DOTALL
)
HINT = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
LABEL = re.compile(r"\bdata-content=\"([01])\"")
WORD = re.compile(r"[a-z]+")
# Their text is never shown as such.
HIDDEN = {
    "script", "style", "template", "title", "noscript", "svg", "iframe", "textarea", "select", "annotation", "annotation-xml",
}
# HTML elements that cannot stand in a drawing: one of them ends it, with or without its end tag.
ENDS_DRAWING = (
    "b|big|blockquote|body|br|center|code|dd|div|dl|dt|em|embed|h[1-6]|head|hr|i|img|li|listing|menu|meta|nobr|ol|p|pre|ruby|s|"
    "small|span|strike|strong|sub|sup|table|tt|u|ul|var"
)
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
    "math", "mi", "mn", "mo", "ms", "mtext", "mrow", "mfrac", "msqrt", "mroot", "msub", "msup", "msubsup", "munder", "mover",
    "munderover", "mtable", "mtr", "mtd", "mspace", "mstyle", "mpadded", "mphantom", "merror", "semantics", "object",
    "br", "img", "input", "meta", "link", "source", "track", "embed", "area", "base", "param", "picture", "ruby", "rt", "rp",
}
# A new element of the first kind ends open ones of the others.
ENDS = {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tbody": {"tr", "td", "th", "p", "thead"}, "option": {"option"},
}


@dataclass
class PageTree:
    """Block elements in page order, parents first, and the texts between their tags."""

    parent: list[int] = field(default_factory=lambda: [-1])
    tag: list[str] = field(default_factory=lambda: ["page"])
    hints: list[set[str]] = field(default_factory=lambda: [set()])
    label: list[int | None] = field(default_factory=lambda: [None])
    texts: list[tuple[int, str, int]] = field(default_factory=list)  # element, text, characters in links


def parse(page: str) -> PageTree:
    """The tree of a page; wrong or missing tags are mended as browsers do in the common cases."""
    tree, opened = PageTree(), [0]
    parts: list[str] = []
    linked, in_link, at, size = 0, False, 0, len(page)

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text := html.unescape(text))
            linked += len(text) * in_link

    def open_body() -> None:
        """Text and blocks stand in a body, whether or not the page has tags for it."""
        if tree.tag[opened[-1]] in ("page", "html"):
            if "body" not in tree.tag:
                tree.parent.append(opened[-1])
                tree.tag.append("body")
                tree.hints.append(set())
                tree.label.append(tree.label[opened[-1]])
            opened.append(tree.tag.index("body"))

    def flush() -> None:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            open_body()
            tree.texts.append((opened[-1], text, min(linked, len(text))))
        parts.clear()
        linked = 0

    while at < size and (m := TAG.search(page, at)):
        add(page[at : m.start()])
        at = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        if name in HIDDEN:
            if not m[1] and not m[3].endswith("/"):
                begins = rf"|(?=<(?:{ENDS_DRAWING})[\s/>])" if name == "svg" else ""
                end = re.compile(rf"</{name}\s*>{begins}", re.IGNORECASE).search(page, at)
                at = end.end() if end else size
        elif name in INLINE:
            if name == "a":
                in_link = not m[1]
            elif name == "br":
                parts.append(" ")
        elif m[1]:
            flush()
            in_link = False
            if any(tree.tag[i] == name for i in opened[:0:-1]):
                while tree.tag[opened.pop()] != name:
                    pass
        else:
            flush()
            in_link = False
            while len(opened) > 1 and tree.tag[opened[-1]] in ENDS.get(name, {"p"}):
                opened.pop()
            if name not in ("html", "head", "body"):
                open_body()
            words = {w for values in HINT.findall(m[3]) for w in WORD.findall("".join(values).lower())}
            known = LABEL.search(m[3])
            tree.parent.append(opened[-1])
            tree.tag.append(name)
            tree.hints.append(words)
            tree.label.append(int(known[1]) if known else tree.label[opened[-1]])
            if name != "hr" and not m[3].endswith("/"):
                opened.append(len(tree.tag) - 1)
    add(page[at:])
    flush()
    return tree
