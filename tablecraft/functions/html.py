"""A forgiving single-pass HTML reader built on the standard library's parser.

Stored pages are not well-formed XML (unclosed ``<p>``, markup inside
scripts), so Spark's ``xpath`` functions reject them.  ``PageReader`` walks a
page once and collects what the page jobs need: the title, link targets, the
first heading, the top-level entries of the first list, and every table as
rows of cells.  Tag and attribute names are case-insensitive, character
references are decoded, and the content of comments, ``script`` and
``style`` is ignored.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

_SPACE = re.compile(r"\s+")
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_SKIP = {"script", "style"}


def collapse(text: str) -> str:
    """White-space runs to one space, trimmed."""
    return _SPACE.sub(" ", text).strip()


class ForgivingParser(HTMLParser):
    """The standard parser, but broken comments are read as browsers do.

    A ``<![`` section ends at the next ``>``, and a comment without an end goes on to
    the end of the page.
    """

    ending = False

    def parse_marked_section(self, i, report=1):
        return self._to_the_end(self.parse_bogus_comment(i, 0))

    def parse_comment(self, i, report=1):
        return self._to_the_end(super().parse_comment(i, report))

    def _to_the_end(self, end: int) -> int:
        return len(self.rawdata) if end < 0 and self.ending else end

    def close(self):
        self.ending = True
        super().close()


class PageReader(ForgivingParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.title: str | None = None
        self.hrefs: list[str] = []
        self.first_heading: str | None = None
        self.outline: list[str] = []
        self.tables: list[list[list[str]]] = []
        self._skip = 0
        self._title_buf: list[str] | None = None
        self._title_done = False
        self._heading_buf: list[str] | None = None
        self._list_depth = 0
        self._first_list_done = False
        self._li_buf: list[str] | None = None
        self._table_stack: list[list[list[str]]] = []
        self._cell_buf: list[str] | None = None
        self._outer_cells: list[list[str] | None] = []

    # -- tags ---------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag in _SKIP:
            self._skip += 1
            return
        if tag == "title" and not self._title_done and self._title_buf is None:
            self._title_buf = []
        elif tag == "a":
            for k, v in attrs:
                if k == "href" and v is not None:
                    self.hrefs.append(v.strip())
                    break
        elif tag in _HEADINGS and self.first_heading is None and self._heading_buf is None:
            self._heading_buf = []
        elif tag in ("ul", "ol") and not self._first_list_done:
            self._list_depth += 1
        elif tag == "li" and self._list_depth == 1 and not self._first_list_done:
            self._close_li()
            self._li_buf = []
        elif tag == "table":
            # A table inside a cell has cells of its own; the outer one goes on after it.
            self._outer_cells.append(self._cell_buf)
            self._cell_buf = None
            self._table_stack.append([])
        elif tag == "tr" and self._table_stack:
            self._close_cell()
            self._table_stack[-1].append([])
        elif tag in ("td", "th") and self._table_stack:
            self._close_cell()
            if not self._table_stack[-1]:
                self._table_stack[-1].append([])
            self._cell_buf = []

    def handle_endtag(self, tag):
        if tag in _SKIP:
            self._skip = max(0, self._skip - 1)
            return
        if tag == "title" and self._title_buf is not None:
            self.title = collapse("".join(self._title_buf))
            self._title_buf, self._title_done = None, True
        elif tag in _HEADINGS and self._heading_buf is not None:
            self.first_heading = collapse("".join(self._heading_buf))
            self._heading_buf = None
        elif tag == "li" and self._li_buf is not None and self._list_depth == 1:
            self._close_li()
        elif tag in ("ul", "ol") and self._list_depth > 0 and not self._first_list_done:
            self._list_depth -= 1
            if self._list_depth == 0:
                self._close_li()
                self._first_list_done = True
        elif tag in ("td", "th"):
            self._close_cell()
        elif tag == "table" and self._table_stack:
            self._close_table()

    def handle_data(self, data):
        if self._skip:
            return
        for buf in (self._title_buf, self._heading_buf, self._cell_buf):
            if buf is not None:
                buf.append(data)
        # An outline entry keeps its own text, not that of nested lists.
        if self._li_buf is not None and self._list_depth == 1:
            self._li_buf.append(data)

    def close(self):
        super().close()
        self.finish()

    def finish(self):
        """Keep what is still open at the end of the page."""
        if self._title_buf is not None:
            self.title = collapse("".join(self._title_buf))
        if self._heading_buf is not None and self.first_heading is None:
            self.first_heading = collapse("".join(self._heading_buf))
        self._close_li()
        while self._table_stack:
            self._close_table()

    # -- helpers ------------------------------------------------------------
    def _close_table(self):
        self._close_cell()
        self.tables.append(self._table_stack.pop())
        self._cell_buf = self._outer_cells.pop()

    def _close_li(self):
        if self._li_buf is not None:
            self.outline.append(collapse("".join(self._li_buf)))
            self._li_buf = None

    def _close_cell(self):
        if self._cell_buf is not None and self._table_stack:
            self._table_stack[-1][-1].append(collapse("".join(self._cell_buf)))
        self._cell_buf = None


def read_page(html: str | None) -> PageReader:
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    return reader


def key_values(cells: list[str], skip: int = 2) -> dict[str, str]:
    """Pair cells after the first ``skip`` as key, value; a repeated key keeps its last value."""
    rest = cells[skip:]
    out: dict[str, str] = {}
    for i in range(0, len(rest) - 1, 2):
        out[rest[i]] = rest[i + 1]
    return out


def header_rows(table: list[list[str]]) -> list[dict[str, str]]:
    """Rows of a table as maps from the header row's names to the cells."""
    if not table:
        return []
    header = table[0]
    rows = []
    for r in table[1:]:
        if not r:
            continue
        rows.append({(header[i] if i < len(header) and header[i] else f"column_{i}"): v for i, v in enumerate(r)})
    return rows
