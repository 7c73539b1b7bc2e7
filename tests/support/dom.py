"""An element tree built with the standard library's HTML parser, independent of venuemill's own parser."""

from html.parser import HTMLParser

VOID_ELEMENTS = {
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
    "param",
    "source",
    "track",
    "wbr",
}


class Element:
    def __init__(self, name: str = "", attributes=()):
        self.name = name
        self.attributes = {key: value or "" for key, value in attributes}
        self.children = []

    def __bool__(self) -> bool:
        """Return False for the placeholder that ``find`` returns when no element matches."""
        return bool(self.name)

    def get(self, attribute: str, default=None):
        return self.attributes.get(attribute, default)

    @property
    def text(self) -> str:
        if self.name in ("script", "style"):
            return ""
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def find_all(self, name: str, *classes: str, where=bool) -> list["Element"]:
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                has_class = not classes or set(classes) & set(
                    child.get("class", "").split()
                )
                if child.name == name and has_class and where(child):
                    matches.append(child)
                matches += child.find_all(name, *classes, where=where)
        return matches

    def find(self, name: str, *classes: str, where=bool) -> "Element":
        return next(iter(self.find_all(name, *classes, where=where)), Element())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("#page")]

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.open.append(self.open[-1].children[-1])

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(Element(tag, attrs))

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.name == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]
