"""A reference element tree built on the standard library's HTML parser, for testing selectors."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "wbr",
}


@dataclass(eq=False)
class Node:
    tag: str = ""
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    @property
    def classes(self) -> list[str]:
        return self.attributes.get("class", "").split()

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node) and child.tag not in ("script", "style"):
                yield from child.walk()

    def all(self, tag: str, predicate=lambda node: True) -> list["Node"]:
        return [
            n
            for n in self.walk()
            if isinstance(n, Node) and n.tag == tag and predicate(n)
        ]

    def nth(self, index: int, tag: str, predicate=lambda node: True) -> "Node":
        """Return the matching descendant at `index`, or an empty node if there is none."""
        matches = self.all(tag, predicate)
        return matches[index] if index < len(matches) else Node()

    @property
    def pieces(self) -> list[str]:
        return [
            text.strip()
            for text in self.walk()
            if isinstance(text, str) and text.strip()
        ]

    @property
    def glued(self) -> str:
        return "".join(self.pieces)

    @property
    def spaced(self) -> str:
        return " ".join(self.pieces)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node()]
        self.in_text = False

    def handle_startendtag(self, tag, attrs):
        self.in_text = False
        self.path[-1].children.append(
            Node(tag, {name: value or "" for name, value in attrs})
        )

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.path.append(self.path[-1].children[-1])

    def handle_endtag(self, tag):
        self.in_text = False
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_comment(self, data):
        self.in_text = False

    handle_decl = handle_pi = handle_comment

    def handle_data(self, data):
        """Merge consecutive text chunks, since the parser splits text containing a bare "<"."""
        children = self.path[-1].children
        children.append(children.pop() + data if self.in_text else data)
        self.in_text = True


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]
