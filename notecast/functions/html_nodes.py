"""Element rows of one HTML page, as an HTML5 tree builder would nest them.

Release pages are often sloppy (unclosed ``p``, nested ``div``, stray end tags,
``</p>`` inside a script), so the walker keeps a stack of open elements and
applies the HTML5 rules that matter for these tags: block start tags close an
open paragraph, a stray ``</p>`` creates an empty paragraph, end tags only close
elements in scope, closing a block also closes the paragraphs and list items
inside it, and tags inside a ``textarea``, ``title`` or ``iframe`` are text.

For each page it returns the elements extraction works on: ``h2``, ``div``,
``p`` and ``ul`` elements inside the first ``section`` whose class tokens
include ``releases``, then ``p`` elements that open after that section
closes. Text is all descendant text with entities decoded, untrimmed.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from html import unescape

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "meta",
        "param", "source", "track", "wbr"}
IGNORED = {"html", "head", "body"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
IMPLIED_END = {"dd", "dt", "li", "optgroup", "option", "p", "rb", "rp", "rt", "rtc"}
SCOPE_BOUNDARY = {"applet", "caption", "html", "table", "td", "th", "marquee", "object",
                  "template"}
BUTTON_SCOPE = SCOPE_BOUNDARY | {"button"}
LIST_SCOPE = SCOPE_BOUNDARY | {"ol", "ul"}
CLOSES_P = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir",
            "div", "dl", "fieldset", "figcaption", "figure", "footer", "header", "hgroup",
            "main", "menu", "nav", "ol", "p", "search", "section", "summary", "ul", "pre",
            "listing", "form", "table", "hr", "xmp", "plaintext", "li", "dd", "dt"} | HEADINGS
FORMATTING = {"a", "b", "big", "code", "em", "font", "i", "nobr", "s", "small", "strike",
              "strong", "tt", "u"}
SPECIAL = (CLOSES_P | SCOPE_BOUNDARY | VOID | IGNORED |
           {"button", "frameset", "frame", "iframe", "noembed", "noframes", "noscript",
            "script", "select", "style", "tbody", "textarea", "tfoot", "thead", "title", "tr",
            "applet", "basefont", "bgsound"})
SELECTED = {"h2", "div", "p", "ul"}
ASCII_SPACE = re.compile(r"[ \t\n\f\r]+")

# Elements that hold text only; the character references of the first two are decoded.
TEXT_ONLY = ("title", "textarea", "script", "style", "xmp", "iframe", "noembed", "noframes")
TEXT_ENDS = {tag: re.compile(rf"</{tag}(?=[ \t\n\f\r/>])", re.IGNORECASE) for tag in TEXT_ONLY}
ATTRIBUTE = re.compile(r"""(?x) ([^ \t\n\f\r/>] [^ \t\n\f\r/>=]*)
    (?: [ \t\n\f\r]* = [ \t\n\f\r]* (?: "([^"]*)" | '([^']*)' | ([^ \t\n\f\r>"'] [^ \t\n\f\r>]*) ) )?""")
# A start tag with its attributes, an end tag, or a comment. A tag that the page's end cuts off has no ">".
MARKUP = re.compile(r"""(?xs) < (?:
    ([a-zA-Z] [^ \t\n\f\r/>]*+)
    ((?> [ \t\n\f\r/]+ | [^ \t\n\f\r/>] [^ \t\n\f\r/>=]*+ (?: [ \t\n\f\r]*+ = [ \t\n\f\r]*+
        (?> "[^"]*+(?:"|\Z) | '[^']*+(?:'|\Z) | [^ \t\n\f\r>"'] [^ \t\n\f\r>]*+ | (?=>) ) )?+ )*+)
    (>|\Z)
    | / ([a-zA-Z] [^ \t\n\f\r/>]*+) [^>]*+ (>|\Z)
    | !-- (?: -?> | .*? (?: --!?> | \Z ) )
    | [!?/] [^>]*+ (?: > | \Z ) )""")


def read_markup(html: str, start: Callable[[str, str], None], end: Callable[[str], None],
                text: Callable[[str], None]) -> None:
    """Call ``start`` (tag, attributes as written), ``end`` (tag) and ``text`` (decoded) in order of the page."""
    # Input preprocessing: CR and CRLF become LF; NUL characters in text are dropped by the tree builder.
    html = html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    place, size = 0, len(html)
    while place < size:
        found = MARKUP.search(html, place)
        stop = found.start() if found else size
        if stop > place:
            text(unescape(html[place:stop]))
        if not found:
            return
        place = found.end()
        tag, attributes, complete, ended, end_complete = found.groups()
        if ended and end_complete:
            end(ended.lower())
        elif tag and complete:
            tag = tag.lower()
            start(tag, attributes)
            if tag in ("textarea", "pre", "listing") and html.startswith("\n", place):
                place += 1
            if tag in TEXT_ENDS or tag == "plaintext":
                closed = TEXT_ENDS[tag].search(html, place) if tag in TEXT_ENDS else None
                stop = closed.start() if closed else size
                if stop > place:
                    text(unescape(html[place:stop]) if tag in TEXT_ONLY[:2] else html[place:stop])
                place = stop


def attribute_values(written: str) -> dict[str, str]:
    """Attributes by lower-case name, entities decoded; the first of a name counts, and one without value is empty."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(written):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def class_tokens(values: dict[str, str]) -> list[str] | None:
    return [token for token in ASCII_SPACE.split(values["class"]) if token] if "class" in values else None


class _Element:
    __slots__ = ("tag", "start", "end", "row")

    def __init__(self, tag: str, start: int, row: list | None):
        self.tag = tag
        self.start = start
        self.end = -1
        self.row = row


class _Walker:
    def __init__(self, container_tag: str, container_class: str | None,
                 selected: frozenset[str], after_tag: str):
        self.after_tag = after_tag
        self.container_tag = container_tag
        self.container_class = container_class
        self.selected = selected
        self.stack: list[_Element] = []
        self.chunks: list[str] = []
        self.recorded: list[_Element] = []
        self.section: _Element | None = None
        self.section_closed = False
        self.section_seen = False

    # -- stack helpers -------------------------------------------------
    def _in_scope(self, tags: set[str], boundary: set[str]) -> bool:
        for el in reversed(self.stack):
            if el.tag in tags:
                return True
            if el.tag in boundary:
                return False
        return False

    def _pop(self) -> _Element:
        el = self.stack.pop()
        el.end = len(self.chunks)
        if el is self.section:
            self.section_closed = True
        return el

    def _pop_until(self, tags: set[str]) -> None:
        while self.stack:
            if self._pop().tag in tags:
                return

    def _implied_end(self, exclude: str | None = None) -> None:
        while self.stack and self.stack[-1].tag in IMPLIED_END and self.stack[-1].tag != exclude:
            self._pop()

    def _close_p(self) -> None:
        self._implied_end("p")
        self._pop_until({"p"})

    def _inside_section(self) -> bool:
        return self.section is not None and not self.section_closed

    def _push(self, tag: str, written: str) -> None:
        row = None
        if tag in self.selected and (self._inside_section() or (self.section_closed and tag == self.after_tag)):
            values = attribute_values(written)
            row = [not self.section_closed, tag, values.get("id"), class_tokens(values)]
        el = _Element(tag, len(self.chunks), row)
        if row is not None:
            self.recorded.append(el)
        if tag == self.container_tag and self.section is None and self._is_container(written):
            self.section = el
            self.section_seen = True
        self.stack.append(el)

    def _is_container(self, written: str) -> bool:
        return self.container_class is None or self.container_class in (class_tokens(attribute_values(written)) or ())

    # -- markup --------------------------------------------------------
    def start(self, tag: str, written: str) -> None:
        if tag in IGNORED:
            return
        if tag in CLOSES_P and self._in_scope({"p"}, BUTTON_SCOPE):
            self._close_p()
        if tag in HEADINGS and self.stack and self.stack[-1].tag in HEADINGS:
            self._pop()
        if tag == "li":
            for el in reversed(self.stack):
                if el.tag == "li":
                    self._implied_end("li")
                    self._pop_until({"li"})
                    break
                if el.tag in SPECIAL and el.tag not in {"address", "div", "p"}:
                    break
        if tag in VOID:
            return
        self._push(tag, written)

    def end(self, tag: str) -> None:
        if tag in IGNORED:
            return
        if tag == "p":
            if not self._in_scope({"p"}, BUTTON_SCOPE):
                self._push("p", "")
            self._close_p()
        elif tag == "li":
            if self._in_scope({"li"}, LIST_SCOPE):
                self._implied_end("li")
                self._pop_until({"li"})
        elif tag in HEADINGS:
            if self._in_scope(HEADINGS, SCOPE_BOUNDARY):
                self._implied_end()
                self._pop_until(HEADINGS)
        elif tag in FORMATTING:
            self._end_formatting(tag)
        elif tag in SPECIAL:
            if self._in_scope({tag}, SCOPE_BOUNDARY):
                self._implied_end(tag)
                self._pop_until({tag})
        else:
            for i in range(len(self.stack) - 1, -1, -1):
                el = self.stack[i]
                if el.tag == tag:
                    self._implied_end(tag)
                    while len(self.stack) > i:
                        self._pop()
                    break
                if el.tag in SPECIAL:
                    break

    def _end_formatting(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            el = self.stack[i]
            if el.tag == tag:
                above = self.stack[i + 1:]
                if any(a.tag in SPECIAL for a in above):
                    # The open block keeps receiving text; only the
                    # formatting element itself ends here.
                    el.end = len(self.chunks)
                    del self.stack[i]
                else:
                    while len(self.stack) > i:
                        self._pop()
                return
            if el.tag in SPECIAL:
                return

    def walk(self, html: str) -> None:
        read_markup(html, self.start, self.end, self.chunks.append)
        while self.stack:
            self._pop()


def page_nodes(html: str | None, container_tag: str = "section",
               container_class: str | None = "releases",
               selected=SELECTED, after_tag: str = "p") -> tuple[bool, list[tuple]]:
    """(has_section, rows) for one page; rows are (seq, in_scope, tag, id, classes, text).

    ``container_class=None`` takes the first ``container_tag`` element
    whatever its classes; ``selected`` names the tags listed inside it and
    ``after_tag`` the tag also listed after it closes.
    """
    if not html:
        return False, []
    walker = _Walker(container_tag, container_class, frozenset(selected), after_tag)
    walker.walk(html)
    chunks = walker.chunks
    rows = []
    for seq, el in enumerate(walker.recorded):
        in_scope, tag, el_id, classes = el.row
        end = el.end if el.end >= 0 else len(chunks)
        rows.append((seq, in_scope, tag, el_id, classes, "".join(chunks[el.start:end])))
    return walker.section_seen, rows


TABLE_PARTS = {"caption", "col", "colgroup", "tbody", "td", "tfoot", "th", "thead", "tr"}


def element_ids(html: str | None) -> list[str]:
    """The distinct non-empty ids of all elements of a page, entities decoded."""
    ids, tables = set(), 0

    def start(tag: str, written: str) -> None:
        nonlocal tables
        # A table's parts are dropped by the tree builder where no table is open.
        if tag in TABLE_PARTS and not tables:
            return
        tables += tag == "table"
        ids.add(attribute_values(written).get("id"))

    def end(tag: str) -> None:
        nonlocal tables
        tables -= tag == "table" and tables > 0

    read_markup(html or "", start, end, lambda text: None)
    return sorted(ids - {None, ""})
