"""Web pages as trees of elements, to look up parts by tag, attribute and class.

End tags may be missing: a list item ends where the next one starts, a cell or
row where the next cell, row or table end comes.  Tag and attribute names are
lower-case; comments and scripts hold no elements.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from tablecraft.functions.html import ForgivingParser, collapse

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SECTIONS = {"thead", "tbody", "tfoot"}
# Where a part of a table belongs: what is open in between ends when it starts.
PARENTS = {"td": {"tr", "table"} | SECTIONS, "th": {"tr", "table"} | SECTIONS, "tr": {"table"} | SECTIONS,
           **dict.fromkeys(["caption", *SECTIONS], {"table"})}
FOOTNOTE = re.compile(r"\[[0-9]*\]")


class Element:
    """A tag with its attributes and its content: texts and elements."""

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes, self.content = tag, attributes, []

    def has_class(self, name: str) -> bool:
        return name in self.attributes.get("class", "").split()

    def parts(self, closed: str = "") -> Iterator[Element | str]:
        """Everything inside, in page order; elements with the tag ``closed`` are given, but not looked into."""
        waiting = self.content[::-1]
        while waiting:
            part = waiting.pop()
            yield part
            if isinstance(part, Element) and part.tag != closed:
                waiting += part.content[::-1]

    def elements(self, *tags: str, closed: str = "") -> Iterator[Element]:
        """Elements inside, in page order, with one of ``tags`` if any are given."""
        return (p for p in self.parts(closed) if isinstance(p, Element) and (not tags or p.tag in tags))

    def text(self, closed: str = "") -> str:
        """Text with white space collapsed, without that of elements with the tag ``closed``."""
        return collapse("".join(p for p in self.parts(closed) if isinstance(p, str)))


class _TreeBuilder(ForgivingParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", {})]

    def _close_down_to(self, ends: set[str], stops: set[str]) -> bool:
        """End the innermost open element with a tag in ``ends``, unless one in ``stops`` lies inside it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in ends:
                del self.open[i:]
                return True
            if self.open[i].tag in stops:
                return False
        return False

    def handle_starttag(self, tag, attrs):
        if tag in PARENTS:
            if not any(e.tag == "table" for e in self.open):
                return
            while self.open[-1].tag not in PARENTS[tag]:
                self.open.pop()
        elif tag == "li":
            self._close_down_to({"li"}, {"ul", "ol", "td", "th"})
        attributes: dict[str, str] = {}
        for name, value in attrs:
            attributes.setdefault(name, value or "")
        element = Element(tag, attributes)
        self.open[-1].content.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._close_down_to({tag}, {"table"} if tag in PARENTS else set() if tag == "table" else {"td", "th"})

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].content.append(data)


def read_elements(html: str | None) -> Element:
    """The page as one element without a tag."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def _span(cell: Element, name: str, most: int) -> int:
    number = re.match(r"\s*\+?(\d+)", cell.attributes.get(name, ""), re.ASCII)
    return min(int(number[1]), most) if number else 1


def table_grid(table: Element) -> list[dict[int, Element]]:
    """The cells of each row that has some, by column.

    A cell stands in every place it spans; a place taken from above or by an
    earlier cell is passed over.  A cell that spans rows ends with its section, or
    there if its ``rowspan`` is 0.
    """
    grid, spans, section = [], {}, None
    owners = {id(row): part for part in table.elements(*SECTIONS, closed="table") for row in part.content}
    for row in table.elements("tr", closed="table"):
        if owners.get(id(row)) is not section:
            spans, section = {}, owners.get(id(row))
        places = {column: cell for column, (cell, _) in spans.items()}
        spans = {column: (cell, left - 1) for column, (cell, left) in spans.items() if left != 1}
        column, own = 0, [e for e in row.content if isinstance(e, Element) and e.tag in ("td", "th")]
        for cell in own:
            while column in places:
                column += 1
            rows = _span(cell, "rowspan", 65_534)
            for column in range(column, column + max(_span(cell, "colspan", 1000), 1)):
                if column not in places:
                    places[column] = cell
                    if rows != 1:
                        spans[column] = (cell, rows - 1)
            column += 1
        if own:
            grid.append(places)
    return grid
