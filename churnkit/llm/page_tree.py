"""HTML pages as trees of blocks and their texts."""

from __future__ import annotations

import functools
import html
import re

# A tag with its attributes (quoted ones may hold ">"), or what is no text: comments and declarations.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?|<(/?)([a-z][^\s/>]*+)((?>=\s*(?>"[^"]*"|'[^']*'|)|[^>=]++)*+)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements whose content is no markup and never part of the text.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "noembed", "noframes"}
#: Elements that hold controls or drawings instead of text.
CONTROLS = {"select", "button", "svg", "math", "template", "object", "canvas", "video", "audio", "datalist"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
    "hgroup", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table",
    "tbody", "td", "tfoot", "th", "thead", "tr", "ul", *CONTROLS,
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CELLS = {"td", "th", "caption"}
#: What an opening tag closes, searched upwards through the elements named second.
_CLOSES = {
    "li": ({"li"}, {"address", "div", "p"}),
    "dt": ({"dt", "dd"}, {"address", "div", "p"}), "dd": ({"dt", "dd"}, {"address", "div", "p"}),
    "td": (_CELLS, BLOCKS - {"table", "tr"}), "th": (_CELLS, BLOCKS - {"table", "tr"}),
    "tr": ({"tr"}, BLOCKS - {"table"}), **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot"}, BLOCKS - {"table"})),
    **dict.fromkeys(_HEADINGS, (_HEADINGS, set())),
}


class PageTree:
    """Blocks of one page in order; a text is a leaf below the block that holds it.

    ``parents``, ``tags``, ``names`` (words of class, id and role), ``texts``,
    ``linked`` (letters of the text inside links) and ``depths`` have an entry for
    each node; blocks have no text. The first node is the page. Unclosed and misplaced tags
    are mended as browsers do, inline tags only separate nothing, and character
    references are decoded. White space inside a text becomes one space.
    """

    def __init__(self, page: str) -> None:
        self.parents, self.tags, self.names = [0], ["page"], [()]
        self.texts: list[str] = [""]
        self.linked, self.depths = [0], [0]
        self._open = [0]
        self._parts: list[str] = []
        self._link, self._in_links = False, 0
        place = 0
        while found := _MARKUP.search(page, place):
            self._add(page[place:found.start()])
            place = found.end()
            closing, tag, attributes = found.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if tag in BLOCKS:
                self._end_text()
                (self._close if closing else self._start)(tag, attributes)
            elif tag == "a":
                self._link = not closing
            elif tag == "br":
                self._parts.append(" ")
            elif tag == "hr":
                self._end_text()
            elif tag in RAW and not closing:
                end = _raw_end(tag).search(page, place)
                place = end.end() if end else len(page)
        self._add(page[place:])
        self._end_text()

    def _add(self, text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            self._parts.append(text)
            if self._link:
                self._in_links += len(text)

    def _end_text(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self._node(self.tags[self._open[-1]], (), text, self._in_links)
        self._parts, self._in_links = [], 0

    def _node(self, tag: str, names: tuple[str, ...], text: str, linked: int) -> None:
        self.parents.append(self._open[-1])
        self.tags.append(tag)
        self.names.append(names)
        self.texts.append(text)
        self.linked.append(linked)
        self.depths.append(len(self._open))

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in CONTROLS and self.tags[self._open[-1]] == "p":
            self._open.pop()
        closed, passed = _CLOSES.get(tag, ((), ()))
        for depth in range(len(self._open) - 1, 0, -1):
            above = self.tags[self._open[depth]]
            if above in closed:
                del self._open[depth:]
                break
            if above not in passed:
                break
        self._node(tag, _words(attributes), "", 0)
        self._open.append(len(self.tags) - 1)

    def _close(self, tag: str, _: str) -> None:
        self._link = False
        for depth in range(len(self._open) - 1, 0, -1):
            above = self.tags[self._open[depth]]
            if above == tag:
                del self._open[depth:]
                return
            if above in _CELLS and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                return


@functools.cache
def _raw_end(tag: str) -> re.Pattern:
    return re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE)


@functools.lru_cache(maxsize=20_000)
def _words(attributes: str) -> tuple[str, ...]:
    """The words in an element's class, id and role: ``"main-menu navBar"`` has main, menu, nav and bar."""
    named = " ".join("".join(found) for found in _NAMES.findall(attributes))
    return tuple(sorted({w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", named)}))
