"""A small HTML tree for pulling fields out of stored pages inside Spark tasks.

Pages are parsed with the standard library's ``html.parser``: script and style bodies are
never parsed as markup, comments are dropped, character references are decoded, and the
common unclosed tags (``li``, ``p``, ``td``, ``tr``, ``option``) are closed the way browsers
close them.  The matching helpers cover what the page jobs need: tag, class set, exact or
substring attribute values, descendants, next sibling and element text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset(("script", "style"))
# Start tags that implicitly close an open <p>.
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
LIST_SCOPE = frozenset(("ul", "ol", "menu"))
TABLE_SCOPE = frozenset(("table",))


@dataclass(eq=False)
class Node:
    tag: str
    attrs: dict = field(default_factory=dict)
    children: list = field(default_factory=list)
    parent: Node | None = None

    @property
    def classes(self) -> set:
        return set((self.attrs.get("class") or "").split())

    def elements(self) -> Iterator[Node]:
        """Descendant elements in document order (not including self)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))

    def text(self) -> str:
        """Concatenated text of all descendants, script and style bodies excluded."""
        out: list[str] = []
        stack: list = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                out.append(n)
            elif n.tag not in RAW_TEXT:
                stack.extend(reversed(n.children))
        return "".join(out)

    def next_element(self) -> Node | None:
        """The next sibling element."""
        if self.parent is None:
            return None
        sibs = self.parent.children
        i = next(k for k, c in enumerate(sibs) if c is self)
        for c in sibs[i + 1:]:
            if isinstance(c, Node):
                return c
        return None

    def following_elements(self) -> list[Node]:
        if self.parent is None:
            return []
        sibs = self.parent.children
        i = next(k for k, c in enumerate(sibs) if c is self)
        return [c for c in sibs[i + 1:] if isinstance(c, Node)]


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document")
        self.stack = [self.root]

    def parse_marked_section(self, i, report=1):
        # ``<![...>`` means nothing in a page; browsers read it as a comment.
        return self.parse_bogus_comment(i, report)

    def _close_to(self, tag: str, scope: frozenset = frozenset()) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                del self.stack[i:]
                return
            if t in scope:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            self._close_to("li", LIST_SCOPE)
        elif tag in ("td", "th"):
            self._close_to("td", TABLE_SCOPE | {"tr"})
            self._close_to("th", TABLE_SCOPE | {"tr"})
        elif tag == "tr":
            self._close_to("tr", TABLE_SCOPE)
        elif tag == "option":
            self._close_to("option", frozenset(("select",)))
        if tag in CLOSES_P:
            self._close_to("p", frozenset(("button", "table", "td", "th")))
        parent = self.stack[-1]
        # Of a repeated attribute the first counts.
        node = Node(tag, {k: (v if v is not None else "") for k, v in reversed(attrs)}, [], parent)
        parent.children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        self._close_to(tag)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Node:
    """Parse a page into a tree; ``None`` gives an empty document."""
    b = _Builder()
    if html:
        b.feed(html)
        b.close()
    return b.root


@dataclass(frozen=True)
class Match:
    """An element test: tag, required classes, exact attribute values, attribute substrings."""

    tag: str | None = None
    classes: tuple = ()
    attrs: tuple = ()          # ((name, exact value), ...)
    attr_contains: tuple = ()  # ((name, substring), ...)
    has_attr: tuple = ()       # (name, ...)

    def __call__(self, n: Node) -> bool:
        if self.tag is not None and n.tag != self.tag:
            return False
        if self.classes and not set(self.classes) <= n.classes:
            return False
        for k, v in self.attrs:
            if n.attrs.get(k) != v:
                return False
        for k, v in self.attr_contains:
            if v not in (n.attrs.get(k) or ""):
                return False
        for k in self.has_attr:
            if k not in n.attrs:
                return False
        return True


def find_all(root: Node, match: Match) -> list[Node]:
    return [n for n in root.elements() if match(n)]


def find(root: Node | None, match: Match) -> Node | None:
    if root is None:
        return None
    for n in root.elements():
        if match(n):
            return n
    return None


def first_text(root: Node | None, match: Match) -> str | None:
    n = find(root, match)
    return None if n is None else n.text()
