"""Extract the main text of web pages by comparing each with a neighbour of its host.

Pages are sorted by host and URL path. Each is paired with the page before or after it
that shares more of its path, and a longest common subsequence aligns their lines.
Lines that both have are template and are deleted. Markup then settles
what comparing two pages cannot: lines in menus, footers, adverts and the like
go even if they differ, and lines inside the element that holds the article stay even
if the neighbour quotes them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements that never hold article text.
LEFT_OUT = {"nav", "footer", "aside", "form", "script", "style", "noscript", "template", "button", "select", "textarea",
            "iframe", "svg", "canvas", "dialog", "menu", "head", "title", "object", "audio", "video"}
#: Words in a class or id that mark notices, adverts, sidebars and comments.
MARKED_OUT = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|sidebar|"
                        r"comments?|disqus|menu|nav\w*|breadcrumbs?|footer|share|sharing|social|related|newsletter|subscribe)(?=$|[\s_-])", re.I)
ARTICLE = {"article", "main"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ENDS_BEFORE_LIKE = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


class _Lines(HTMLParser):
    """Collects a page's blocks as (text, place): 1 in the article, -1 in what is left out, else 0."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.open: list[tuple[str, int]] = [("", 0)]
        self.text: list[str] = []

    def _end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((line, self.open[-1][1]))
        self.text = []

    def _close(self, depth: int) -> None:
        self._end_line()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
            return
        if tag not in INLINE:
            self._end_line()
        if tag in VOID:
            return
        if tag in ENDS_BEFORE_LIKE:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == tag:
                    self._close(depth)
                    break
                if self.open[depth][0] not in INLINE:
                    break
        place = self.open[-1][1]
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        if tag in LEFT_OUT or tag == "header" and place < 1 or named and tag not in ARTICLE | {"body", "html"} and MARKED_OUT.search(named):
            if tag in INLINE:
                self._end_line()
            place = -1
        elif place == 0 and (tag in ARTICLE or "articleBody" in named or named == "main"):
            place = 1
        self.open.append((tag, place))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                if tag not in INLINE or self.open[depth][1] != self.open[depth - 1][1]:
                    self._close(depth)
                elif depth == len(self.open) - 1:
                    self.open.pop()
                return
            if tag in INLINE and self.open[depth][0] not in INLINE:
                return
        if tag not in INLINE:
            self._end_line()

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """Return the blocks of a page in order, white space reduced, with their place."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser._end_line()
    return parser.lines


def shared_lines(lines: list[str], other: list[str]) -> set[int]:
    """Return the positions in ``lines`` of a longest common subsequence with ``other``."""
    places = defaultdict(list)
    for j in range(len(other) - 1, -1, -1):
        places[other[j]].append(j)
    ends: list[int] = []  # for each length, the smallest end in ``other``
    chains: list[tuple] = []
    for i, line in enumerate(lines):
        for j in places.get(line, ()):
            k = bisect_left(ends, j)
            link = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(link)
            elif j < ends[k]:
                ends[k], chains[k] = j, link
    found, link = set(), chains[-1] if chains else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_text(page: list[tuple[str, int]], neighbour: list[tuple[str, int]] | None) -> str:
    """Return the blocks of ``page`` that are its article, an empty line between each two."""
    shared = shared_lines([x for x, _ in page], [x for x, _ in neighbour]) if neighbour else set()
    has_article = any(place == 1 for _, place in page)
    return "\n\n".join(x for i, (x, place) in enumerate(page) if place == 1 or place == 0 and not has_article and i not in shared)


def _alike(a: str, b: str) -> int:
    """Count the leading path segments that two paths share."""
    n = 0
    for x, y in zip(a.split("/"), b.split("/")):
        if x != y:
            break
        n += 1
    return n


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Return (page_id, url, text, n_chars) for every row; text is empty where there is none.

    A null or empty page has no text. A page with a null URL, or the only one of its host
    in its range of the sort, is judged by markup alone. Hosts are split over tasks by path, so one with very
    many pages is no single task.
    """
    rows = pages.select(pages[page_id], pages[url], pages[html]).toDF("page_id", "url", "html")
    part = lambda i: F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)([^?#]*)", i)
    order = ["host", "path", "page_id"]
    dealt = rows.withColumns({"host": F.lower(part(1)), "path": part(2)}).repartitionByRange(*order).sortWithinPartitions(*order)

    result = T.StructType([pages.schema[page_id], pages.schema[url]] + T.StructType.fromDDL("text string, n_chars long").fields)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = now = None
        waiting: list[pa.RecordBatch] = []  # ids of the page whose neighbour is still to come
        for batch in batches:
            ids, out = batch.select([0, 1]), []
            for host, path, html in zip(*(batch.column(i).to_pylist() for i in (3, 4, 2)), strict=True):
                after = (host, path, page_lines(html))
                if now:
                    out.append(_text(now, before, after))
                before, now = now, after
            if len(batch):
                yield named(waiting + [ids.slice(0, len(ids) - 1)], out)
                waiting = [ids.slice(len(ids) - 1)]
        if now:
            yield named(waiting, [_text(now, before, None)])

    def named(ids: list[pa.RecordBatch], out: list[str]) -> pa.RecordBatch:
        columns = [pa.concat_arrays([x.column(i) for x in ids]) for i in (0, 1)]
        return pa.RecordBatch.from_arrays(columns + [pa.array(out, pa.string()), pa.array(map(len, out), pa.int64())], names=result.names)

    return dealt.mapInArrow(texts, result)


def _text(now: tuple, before: tuple | None, after: tuple | None) -> str:
    near = [(_alike(x[1], now[1]), x[2]) for x in (before, after) if x and x[0] == now[0] and now[0]]
    return main_text(now[2], max(near, key=lambda x: x[0])[1] if near else None)
