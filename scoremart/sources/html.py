"""The elements of a page as flat rows, read with the standard library's ``html.parser``.

A row tells where its element lies: ``at`` is its place in document order, ``last`` that of its last descendant, ``up`` its parent
and ``next`` the element after it under the same parent. Elements that hold values also have their text. What the rows mean is left
to the expressions of ``scoremart.sources.extract``.

A page that lists thousands of rows in a table can be read in parts, so that no more than a part is held at once. Each part repeats the
elements around the table rows; ``gone`` tells how many rows of a table body earlier parts held.

Void elements hold nothing; an end tag closes the nearest open element of its name and is ignored when none is open; a truncated page
leaves elements open to its end.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa

VOID = frozenset("area base basefont br col embed frame hr img input keygen link menuitem meta param source track wbr".split())
# Elements whose text is read: cells, links, labels and titles, and whatever is marked as a score.
VALUES, VALUE_CLASS = frozenset(("a", "span", "td", "title")), "score"

BYTES_AT_ONCE = 1 << 20
# Characters in a part of a page that is cut between table rows. Expressions look up each row's elements in its part, so short parts save time.
PART_LENGTH = 1 << 16

FIELDS = ["at", "last", "up", "next", "tag", "classes", "id", "href", "text", "stripped", "head", "gone"]
_KINDS = [*[pa.int32()] * 4, pa.string(), pa.list_(pa.string()), *[pa.string()] * 5, pa.int32()]

# Most pages hold nothing but tags with quoted attributes and text. Their tags are found by one expression, which is several times as fast
# as the parser and gives the same. Any other markup is left to the parser.
_NAME = r"(?!(?:script|style|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext)\b)[a-z][a-z0-9]*+"
_QUOTED = r'[ \n]++[a-z][a-z-]*+="[^"&<>]*+(?:&amp;[^"&<>]*+)*+"'
_PLAIN = re.compile(rf"(?:<!DOCTYPE html>)?[^<]*+(?:<(?:title>[^<]*+</title|/{_NAME}|{_NAME}(?:{_QUOTED})*+)>[^<]*+)*+")
_TAG = re.compile(r"<(/?)([a-z][a-z0-9]*)([^>]*)>([^<]*)")
_ATTRIBUTE = re.compile(r'([a-z-]+)="([^"]*)"')
_TABLE_ROW = re.compile(r"<tr[\s>]", re.I)


@lru_cache(maxsize=4096)
def _attributes(quoted: str) -> tuple[list[str], str | None, str | None]:
    """Classes, id and href of a tag with quoted attributes."""
    given = {name: value.replace("&amp;", "&") for name, value in _ATTRIBUTE.findall(quoted)}
    return given.get("class", "").split(), given.get("id"), given.get("href")


def _has_text(row: list) -> bool:
    return row[4] in VALUES or VALUE_CLASS in row[5]


class PageElements(HTMLParser):
    """Collects the rows of one page, each in the order of FIELDS."""

    def __init__(self, html: str = ""):
        super().__init__(convert_charrefs=True)
        self.parsed = False
        self.rows: list[list] = []
        self.open: list[int] = [-1]
        self.latest_child: dict[int, int | None] = {-1: None}
        # Text pieces so far, where each element's begin, each element's first child if it is text, and the present piece.
        self.texts, self.starts, self.heads, self.piece = [], [], {}, []
        # How many of the rows an earlier part held too.
        self.seen = 0
        self.read(html)
        self.end()

    def read(self, html: str) -> None:
        """Adds the next piece of the page, which ends before a tag."""
        if self.parsed or not _PLAIN.fullmatch(html):
            self.parsed = True
            return self.feed(html)
        for end, tag, attributes, text in _TAG.findall(html):
            if end:
                self.handle_endtag(tag)
            else:
                self.begin(tag, *_attributes(attributes))
            if text:
                self.piece.append(unescape(text))

    def end(self) -> None:
        self.close()
        self.end_text()
        self.leave(1)

    def handle_starttag(self, tag, attrs):
        given = dict(attrs)
        self.begin(tag, (given.get("class") or "").split(), given.get("id"), given.get("href"))

    def begin(self, tag: str, classes: list[str], id_: str | None, href: str | None) -> None:
        self.end_text()
        at, up = len(self.rows), self.open[-1]
        if self.latest_child.get(up) is not None:
            self.rows[self.latest_child[up]][3] = at
        self.latest_child[up] = at
        self.heads.setdefault(up, "")
        self.rows.append([at, at, up, None, tag, classes, id_, href, None, None, None, 0])
        self.starts.append(len(self.texts))
        self.open.append(at)
        if tag in VOID:
            self.leave(len(self.open) - 1)

    def handle_endtag(self, tag):
        self.end_text()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.rows[self.open[depth]][4] == tag:
                return self.leave(depth)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.leave(len(self.open) - 1)

    def handle_data(self, data):
        self.piece.append(data)

    def end_text(self, *_):
        """Adds the text since the last markup as one piece, however the parser cut it."""
        if self.piece:
            self.texts.append("".join(self.piece))
            self.heads.setdefault(self.open[-1], self.texts[-1])
            self.piece.clear()

    handle_comment = handle_decl = handle_pi = unknown_decl = end_text

    def leave(self, depth: int) -> None:
        """Close the open elements from a depth on."""
        for at in self.open[depth:]:
            row = self.rows[at]
            row[1] = len(self.rows) - 1
            if _has_text(row):
                texts = self.texts[self.starts[at] :]
                row[8:11] = "".join(texts), "".join(map(str.strip, texts)), self.heads.get(at) or ""
        del self.open[depth:]

    def cut(self) -> tuple[int, list[list]] | None:
        """Hands over the part read so far: how many of its rows were seen before, and all of them. None while a table row is open.

        Closed table rows are then forgotten, unless they hold a table or a named block, in which others may look for more.
        """
        inside = [self.rows[at] for at in self.open[1:]]
        # What stays is repeated in each part, so a part is at least twice as long. Markup that is not complete, such as a comment, is not cut.
        if self.rawdata or len(self.rows) < 2 * self.seen or any(row[4] == "tr" or _has_text(row) for row in inside):
            return None
        self.end_text()
        part, seen = self.rows, self.seen
        for row in inside:
            row[1] = len(part) - 1
        kept, at = [], 0
        while at < len(part):
            below = part[at : part[at][1] + 1] if part[at][4] == "tr" else ()
            if not below or any(row[4] in ("table", "tbody") or (row[4] == "div" and row[6]) for row in below):
                kept.append(at)
                at += 1
            else:
                at += len(below)
        place = {-1: -1} | {old: new for new, old in enumerate(kept)}
        self.rows = [[new, bisect_right(kept, part[old][1]) - 1, place[part[old][2]], place.get(part[old][3]), *part[old][4:]] for new, old in enumerate(kept)]
        for row in part:
            if row[4] == "tr" and row[0] not in place:
                body = row[2]
                while body >= 0 and part[body][4] != "tbody":
                    body = part[body][2]
                if body >= 0:
                    self.rows[place[body]][11] += 1
        self.latest_child = {place[up]: place.get(self.latest_child.get(up)) for up in self.open}
        self.open = [place[up] for up in self.open]
        self.seen, self.texts, self.starts, self.heads = len(self.rows), [], [0] * len(self.rows), {}
        return seen, part


def page_parts(html: str, least: int | None = None) -> Iterator[tuple[int, int, list[list]]]:
    """Parts of a page: characters read, how many elements were seen before, and all elements.

    A page is one part, or cut at the first chance between table rows after the least number of characters.
    """
    page, start, end = PageElements(), 0, 0
    while end < len(html):
        row = _TABLE_ROW.search(html, end + least) if least else None
        begin, end = end, row.start() if row else len(html)
        page.read(html[begin:end])
        if row and (part := page.cut()):
            yield end - start, *part
            start = end
    page.end()
    yield end - start, page.seen, page.rows


def _batch(pages: pa.RecordBatch, parts: list[tuple[int, int, list[list]]], with_seen: bool) -> pa.RecordBatch:
    """Parts of pages, each with the number of its page, as a batch with the other columns of the pages."""
    numbers, seen, elements = zip(*parts, strict=True)
    ends = [0]
    for rows in elements:
        ends.append(ends[-1] + len(rows))
    columns = list(zip(*(row for rows in elements for row in rows), strict=True)) or [()] * len(FIELDS)
    values = pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, _KINDS, strict=True)], FIELDS)
    found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
    columns = {name: pages.column(name).take(pa.array(numbers)) for name in pages.schema.names[:-1]}
    return pa.RecordBatch.from_pydict(columns | ({"seen": pa.array(seen, pa.int32())} if with_seen else {}) | {"elements": found})


def read_elements(batches: Iterator[pa.RecordBatch], by_table_row: bool = False) -> Iterator[pa.RecordBatch]:
    """Turns the last column of each batch, the HTML of pages, into a list of their elements.

    The rows of a page take many times the memory of its HTML, so only those of about BYTES_AT_ONCE are held at once, however large the
    batch. A single page may be larger, unless it is cut between table rows. Then each part also tells how many elements were ``seen`` before.
    """
    for batch in batches:
        held, size = [], 0
        for number, html in enumerate(batch.column(batch.num_columns - 1)):
            for length, seen, rows in page_parts(html.as_py(), PART_LENGTH if by_table_row else None):
                if held and size + length > BYTES_AT_ONCE:
                    yield _batch(batch, held, by_table_row)
                    held, size = [], 0
                held.append((number, seen, rows))
                size += length
        if held:
            yield _batch(batch, held, by_table_row)
