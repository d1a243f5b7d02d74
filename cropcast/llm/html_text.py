"""The main text of web pages.

Pages of one host share their frame.  Pages are sorted by host and path, each is
paired with its nearest neighbour there that is no copy of it, the two pages'
text lines are aligned by their longest common subsequence, and lines that both
have are deleted as frame.  Markup that names its purpose is believed first: menus, adverts
and the like never count as text, unless the part so named holds the article.
Where a page marks its article, the lines outside it go as well.  Its paragraphs,
headings and lists stay, even if another page has the same ones.

The pages are range-partitioned by host and path, so a host with any share of
all pages spreads over as many tasks as it needs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta source track wbr".split())
SKIPPED = set("head script style noscript template iframe object svg math canvas audio video nav menu aside footer "
              "button select textarea dialog".split())
BLOCKS = set("address article blockquote body caption center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 "
             "h5 h6 header hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Blocks that hold written text.
PROSE = set("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
#: Words in a class, id or role that mark a part as not the text.
FRAME = set("ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie "
            "cookies consent disqus dialog footer form login menu modal nav navbar navigation newsletter notice notices "
            "popup promo promotion related reply replies respond search share sharing sidebar signup social sponsor "
            "sponsored subscribe toolbar widget alert contentinfo complementary".split())


#: Pages that share this much of their text, in percent, are copies and tell nothing about each other's frame.
COPY = 80
ROWS = 1000


class _Lines(HTMLParser):
    """Collects ``(text, place, parts)`` for every block of a page.

    ``place`` is 0 outside the marked article, 1 inside, and 2 for written text inside.
    ``parts`` are the parts around the block whose names call them frame.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.open: list[tuple[str, bool, bool, tuple[int, ...]]] = [("", False, False, ())]
        self.text: list[str] = []
        #: Characters in links of each named part, and the parts that hold the article.
        self.linked: list[int] = []
        self.holding: tuple[int, ...] | None = None

    def end_line(self) -> None:
        if line := " ".join("".join(self.text).split()):
            block = next((tag for tag, *_ in reversed(self.open) if tag in BLOCKS), "")
            _, _, article, parts = self.open[-1]
            self.lines.append((line, article + (article and block in PROSE), parts))
        self.text = []

    def frame(self) -> set[int]:
        """The named parts that are frame indeed.

        A part that holds the article is not, nor, on pages without one, is a part with
        most of the text and few links.
        """
        if self.holding is not None:
            return set(range(len(self.linked))).difference(self.holding)
        held = [0] * len(self.linked)
        for line, _, parts in self.lines:
            for part in parts:
                held[part] += len(line)
        total = sum(len(line) for line, *_ in self.lines)
        return {i for i, n in enumerate(held) if 2 * n <= total or 2 * self.linked[i] >= n}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in SKIPPED:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag == "p" and self.open[-1][0] == "p":
            self.open.pop()
        _, skipped, article, parts = self.open[-1]
        named = {k: v or "" for k, v in attrs}
        words = set(re.split(r"[^a-z0-9]+", " ".join(named.get(k, "") for k in ("class", "id", "role")).lower()))
        if tag not in ("html", "body", "article", "main"):
            skipped = skipped or tag in SKIPPED or tag == "header" and not article or "hidden" in named
            if not skipped and (tag == "form" or tag in BLOCKS and words & FRAME):
                parts = (*parts, len(self.linked))
                self.linked.append(0)
        article = article or tag in ("article", "main") or "main" in named.get("role", "").split()
        if article and not skipped and self.holding is None:
            self.holding = parts
        self.open.append((tag, skipped, article, parts))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in SKIPPED:
            self.end_line()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        _, skipped, _, parts = self.open[-1]
        if skipped:
            return
        self.text.append(data)
        if parts and any(tag == "a" for tag, *_ in self.open):
            for part in parts:
                self.linked[part] += len(data)


def text_lines(html: str | None) -> list[tuple[str, int]]:
    """The text blocks of a page outside its named frame, in order, each with its ``place`` in the marked article."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    frame = parser.frame()
    return [(line, place) for line, place, parts in parser.lines if frame.isdisjoint(parts)]


def shared_lines(mine: list[str], other: list[str]) -> set[int]:
    """Positions in ``mine`` on a longest common subsequence with ``other``.

    Equal ends are matched first.  The rest is aligned row by row with one bit
    per line of ``other``, so memory is one number per line.
    """
    head = 0
    while head < min(len(mine), len(other)) and mine[head] == other[head]:
        head += 1
    tail = 0
    while tail < min(len(mine), len(other)) - head and mine[-1 - tail] == other[-1 - tail]:
        tail += 1
    a, b = mine[head: len(mine) - tail], other[head: len(other) - tail]
    at: dict[str, int] = {}
    for j, line in enumerate(b):
        at[line] = at.get(line, 0) | 1 << j
    full, rows = (1 << len(b)) - 1, []
    row = full
    for line in a:
        rows.append(row)
        hits = row & at.get(line, 0)
        row = ((row + hits) | (row - hits)) & full
    rows.append(row)
    # A zero bit j marks a column where the common length rises; walk back along it.
    shared, j = set(range(head)) | set(range(len(mine) - tail, len(mine))), len(b)
    length = lambda i, j: j - (rows[i] & ((1 << j) - 1)).bit_count()
    i = len(a)
    while i and j:
        if a[i - 1] == b[j - 1]:
            shared.add(head + i - 1)
            i, j = i - 1, j - 1
        elif length(i - 1, j) >= length(i, j - 1):
            i -= 1
        else:
            j -= 1
    return shared


def body(lines: list[tuple[str, int]]) -> list[int]:
    """Positions of the lines in the marked article, or of all lines where none is marked."""
    return [i for i, (_, inside) in enumerate(lines) if inside] or list(range(len(lines)))


def main_text(lines: list[tuple[str, int]], neighbour: list[tuple[str, int]] | None) -> str:
    """The lines that the neighbouring page does not share, of a marked article all its written text and no line outside."""
    shared = shared_lines([line for line, _ in lines], [line for line, _ in neighbour]) if neighbour else set()
    own = [i for i in body(lines) if i not in shared or lines[i][1] == 2]
    if not own and any(inside for _, inside in lines):
        own = body(lines)
    return "\n".join(lines[i][0] for i in own)


def copies(mine: list[tuple[str, int]], other: list[tuple[str, int]]) -> bool:
    """Whether two pages have the same text, or nearly."""
    if mine == other:
        return True
    shared, own = shared_lines([line for line, _ in mine], [line for line, _ in other]), body(mine)
    most = max(sum(len(lines[i][0]) for i in body(lines)) for lines in (mine, other))
    return 100 * sum(len(mine[i][0]) for i in own if i in shared) >= COPY * most


def _common(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _texts(pages: Iterator[tuple]) -> Iterator[tuple]:
    """``key, url, text`` of pages that arrive by host and path as ``key, url, host, path, lines``.

    Adjacent copies wait together for the first page after them, and all of them
    are compared with that page or the last one before them.  Lines that
    waiting pages share are held once.
    """
    def ended(before, run, after):
        for key, url, host, path, lines in run:
            near = [x for x in (before, after) if x and x[2] == host]
            best = max(near, key=lambda x: _common(x[3], path), default=None)
            yield key, url, main_text(lines, best and best[4])

    before, run, held = None, [], {}
    for key, url, host, path, lines in pages:
        if not lines:
            yield key, url, ""
            continue
        if run and not (run[-1][2] == host and copies(lines, run[-1][4])):
            yield from ended(before, run, (key, url, host, path, lines))
            before, run, held = run[-1], [], {}
        run.append((key, url, host, path, [held.setdefault(line, line) for line in lines]))
    yield from ended(before, run, None)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found = _texts(row for batch in batches for row in zip(
        batch["key"], batch["url"], batch["host"], batch["path"], map(text_lines, batch["html"])))
    while rows := list(islice(found, ROWS)):
        yield pd.DataFrame(rows, columns=["key", "url", "text"])


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: ``key, url, text``, one row per input row.

    Blocks are joined by line feeds, white space within them is one space.
    Null and empty pages, and pages of nothing but frame, give an empty text.
    Null urls form a host of their own.  Exact and near copies tell nothing
    about the frame, so they are passed over, as are pages without text; a page
    without any other neighbour keeps all its lines.  Where the sorted pages are cut
    into partitions, a page only sees the neighbour on its side.  Other columns
    are ignored.
    """
    address = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    keyed = pages.select(
        F.col(key).alias("key"), F.col(url).alias("url"), F.lower(F.regexp_extract(address, r"^[^/?#]*", 0)).alias("host"),
        F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1).alias("path"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    kind = keyed.schema["key"].dataType.simpleString()
    return keyed.repartitionByRange("host", "path", "key").sortWithinPartitions("host", "path", "key").mapInPandas(
        _extract, f"key {kind}, url string, text string").withColumnRenamed("key", key)
