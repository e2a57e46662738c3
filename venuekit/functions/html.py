"""A small HTML tree for the page parsers that run inside Spark tasks.

Built on the standard library's ``html.parser``: entities are decoded in text and attribute
values, void elements never take children, and an end tag closes the innermost open element of
that name (stray end tags are ignored), as lenient HTML parsers do. Only what the page jobs need
is offered: descendant search by tag and class, attributes and descendant text.

Most pages are plain markup, without comments, scripts or stray angle brackets. One regular expression cuts those
into tags and text, several times as fast; ``html.parser`` reads all others. Both give the same tree.

Elements know their children but not their parent. Without such cycles a page's tree is freed as soon as it is no longer used.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
DOCTYPE = re.compile(r"(?i)<!doctype[^<>]*>")
#: Elements whose content is not markup; a title without any is as good as others.
RAW_TAGS = frozenset("script style textarea xmp iframe noembed noframes noscript plaintext".split())
ATTRIBUTE = r"""[ \t\n]+([a-zA-Z][a-zA-Z0-9:_-]*)(?:="([^"<>]*)")?"""
PLAIN_TAG = re.compile(rf"<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:{re.sub(r'[(](?=[^?])', '(?:', ATTRIBUTE)})*)[ \t\n]*(/?)>")
ATTRIBUTES = re.compile(ATTRIBUTE)


class Node:
    """An element; its attributes are read when first asked for."""

    __slots__ = ("tag", "_attrs", "children")

    def __init__(self, tag: str, attrs: dict | str):
        self.tag = tag
        self._attrs = attrs
        self.children: list = []

    @property
    def attrs(self) -> dict:
        if self._attrs.__class__ is str:
            found = [(m[1].lower(), None if m[2] is None else unescape(m[2])) for m in ATTRIBUTES.finditer(self._attrs)]
            self._attrs = _attr_dict(found)
        return self._attrs

    def get(self, name: str, default=None):
        """Attribute value; an attribute written without a value reads as ''."""
        if name not in self.attrs:
            return default
        value = self.attrs[name]
        return "" if value is None else value

    def classes(self) -> list[str]:
        return (self.get("class") or "").split()

    def mentions(self, text: str) -> bool:
        """False if no attribute can have ``text`` in its value; quick, as most elements are passed over."""
        attrs = self._attrs
        return attrs.__class__ is not str or text in attrs or "&" in attrs

    def has_class(self, name: str) -> bool:
        return self.mentions(name) and name in self.classes()

    def iter(self):
        """Descendant elements in document order."""
        stack = [c for c in reversed(self.children) if c.__class__ is Node]
        while stack:
            node = stack.pop()
            yield node
            children = node.children
            for i in range(len(children) - 1, -1, -1):
                if children[i].__class__ is Node:
                    stack.append(children[i])

    def find_all(self, tag: str | None = None, cls: str | None = None, pred=None) -> list[Node]:
        out = []
        for n in self.iter():
            if tag is not None and n.tag != tag:
                continue
            if cls is not None and not n.has_class(cls):
                continue
            if pred is not None and not pred(n):
                continue
            out.append(n)
        return out

    def find(self, tag: str | None = None, cls: str | None = None, pred=None) -> Node | None:
        for n in self.iter():
            if tag is not None and n.tag != tag:
                continue
            if cls is not None and not n.has_class(cls):
                continue
            if pred is not None and not pred(n):
                continue
            return n
        return None

    def text(self) -> str:
        """All descendant text, concatenated in document order."""
        parts = []
        stack = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            else:
                stack.extend(reversed(item.children))
        return "".join(parts)


def _close(opened: list[Node], tag: str) -> None:
    """Close the innermost open element of that name and all within it; the first of ``opened`` is the document."""
    for i in range(len(opened) - 1, 0, -1):
        if opened[i].tag == tag:
            del opened[i:]
            return


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.opened = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, _attr_dict(attrs))
        self.opened[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.opened.append(node)

    def handle_startendtag(self, tag, attrs):
        self.opened[-1].children.append(Node(tag, _attr_dict(attrs)))

    def handle_endtag(self, tag):
        _close(self.opened, tag)

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...`` up to the next ``>``, as browsers do: to them it is a comment."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_data(self, data):
        self.opened[-1].children.append(data)


def _attr_dict(attrs) -> dict:
    out = {}
    for k, v in attrs:
        if k not in out:
            out[k] = v
    return out


def _parse_plain(html: str) -> Node | None:
    """The tree of a page that is plain markup, else None."""
    start = DOCTYPE.match(html)
    if start:
        html = html[start.end() :]
    parts = PLAIN_TAG.split(html)
    names = [name.lower() for name in parts[2::5]]
    if len(names) != html.count("<") or not RAW_TAGS.isdisjoint(names):
        return None
    opened_title = False
    root = Node("#document", {})
    opened = [root]
    if parts[0]:
        root.children.append(unescape(parts[0]))
    for closing, tag, attrs, empty, text in zip(parts[1::5], names, parts[3::5], parts[4::5], parts[5::5]):
        if opened_title and not (closing and tag == "title"):
            return None
        opened_title = tag == "title" and not closing
        if closing:
            _close(opened, tag)
        else:
            node = Node(tag, attrs)
            opened[-1].children.append(node)
            if not empty and tag not in VOID_TAGS:
                opened.append(node)
        if text:
            opened[-1].children.append(unescape(text))
    return None if opened_title else root


def _parse_any(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def parse(html: str | None) -> Node:
    """Parse a page into a tree; None gives an empty one."""
    return _parse_plain(html or "") or _parse_any(html or "")


def stripped_text(node: Node | None) -> str | None:
    """Descendant text stripped of white space at both ends; None for a missing node."""
    return None if node is None else node.text().strip()
