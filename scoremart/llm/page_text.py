"""Main text of web pages, by markup and by the difference to the page with the nearest URL.

Each page becomes lines, one for each block of text. Elements that hold no main text by their name, role or class, such as
menus, footers, adverts and comments, are left out. What a page declares as its article stays. All other lines
are compared with the page of the same host whose URL path is nearest and that is not a copy: the lines are aligned by their
longest common subsequence, and shared lines, which come from the site's template, are deleted.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
HIDDEN = "script|style|template|noscript|textarea|select|svg|math|iframe|object|title|button|canvas|audio|video"
# Elements and roles beside the main text.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "navigation", "banner", "contentinfo", "complementary", "search", "alert"}
# Words of class and id attributes that mark such parts.
ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|cookies?|consent|notice|popup|modal"
    r"|newsletter|subscribe|share|sharing|social|related|recommended|comments?|replies|disqus|login|toolbar|pagination|pager)(?:$|[\s_-])",
    re.I,
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li"
    " main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose end tag may be omitted, and the start tags that end them.
_ROWS = frozenset(("tr", "tbody", "tfoot", "thead"))
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": _ROWS, "td": _ROWS | {"td", "th"}, "th": _ROWS | {"td", "th"}}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

_HIDDEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[!?][^>]*>)")
_LETTERS = re.compile(r"[^\W\d_]+")
_NAMED = re.compile(r"\b(class|id|role|hidden|aria-hidden)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or (tag == "header" and not in_article):
        return True
    for name, *values in _NAMED.findall(attributes) if attributes.strip() else ():
        name, value = name.lower(), "".join(values)
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value.lower() in ASIDE):
            return True
        if name in ("class", "id") and tag not in ("html", "body", "article", "main"):
            # In an article only a whole name counts, since headings and sections are named by their subject, as in related-work.
            found = any(map(ASIDE_NAME.fullmatch, value.split())) if in_article else ASIDE_NAME.search(value)
            if found:
                return True
    return False


def _left_open(inside: list[str], end: str, tag: str, in_article: bool) -> tuple[int, bool]:
    """How many of the open elements (the outermost is the one left out) stay open at a tag, and whether the tag belongs to them."""
    if end:
        if tag in inside:
            return len(inside) - 1 - inside[::-1].index(tag), True
        parent = (inside[0] in ENDED_BY and tag in BLOCKS and tag != "p") or (in_article and tag in ("article", "main"))
        return (0, False) if parent else (len(inside), True)
    left = len(inside)
    for i in range(len(inside) - 1, -1, -1):
        if tag in ENDED_BY.get(inside[i], ()):
            left = i
        elif inside[i] not in ("p", "div", "address") or tag in ("p", "div", "address"):
            break
    return left, left > 0


def page_lines(html: str) -> tuple[list[str], list[bool]]:
    """Text of each block in page order, and whether it lies in an element declared as article or main part.

    An element left out ends with its own end tag, or where an article begins, so that a missing end tag loses no article. If
    its end tag may be omitted, it also ends at the next sibling's start tag and at its parent's end tag.
    """
    lines, declared, held = [], [], []
    inside: list[str] = []
    articles = 0

    def close() -> None:
        text = " ".join(unescape("".join(held)).split())
        if text:
            lines.append(text)
            declared.append(articles > 0)
        held.clear()

    at, html = 0, _HIDDEN.sub(" ", html)
    for found in _TAG.finditer(html):
        if not inside:
            held.append(html[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        end, tag = found[1], found[2].lower()
        if inside and not (tag in ("article", "main") and not end and not articles):
            if tag not in BLOCKS and tag != inside[0]:
                continue
            left, within = _left_open(inside, end, tag, articles > 0)
            del inside[left:]
            if within:
                if not end and tag not in VOID:
                    inside.append(tag)
                continue
        inside.clear()
        if tag in BLOCKS:
            close()
        elif tag == "br":
            held.append(" ")
        if tag in ("article", "main"):
            articles = max(0, articles + (-1 if end else 1))
        elif not end and tag not in VOID and _is_aside(tag, found[3], articles > 0):
            close()
            inside.append(tag)
    if not inside:
        held.append(html[at:])
    close()
    return lines, declared


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in a of the lines of a longest common subsequence with b."""
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line].append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(link)
            else:
                ends[k], chains[k] = j, link
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.list_(pa.string()), pa.list_(pa.bool_())]
    for batch in batches:
        found = [page_lines(html.as_py() or "") for html in batch.column(3)]
        columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], ["row", "page_id", "url", "lines", "declared"])


def _words(lines: Iterable[str]) -> set[str]:
    return {word for line in lines for word in _LETTERS.findall(line.lower())}


def _are_copies(own: set[str], other: set[str], shared: set[str]) -> bool:
    """Whether two pages are copies, by the words of the lines that only one of them has.

    Edited copies have nearly the same words there. If one page has none, the other is a copy with additions, unless these
    outweigh what is shared.
    """
    if own and other:
        return 2 * len(own & other) >= len(own | other)
    return len(own | other) < len(shared)


def template_lines(lines: list[str], declared: list[bool], others: list[dict]) -> set[int]:
    """Positions of the undeclared lines shared with the first of at most two other pages, nearest first, that is not a copy.

    Where both readings remain possible beside a copy, the lines stay.
    """
    free = [i for i, inside in enumerate(declared) if not inside]
    found = []
    for other in others:
        theirs = [line for line, inside in zip(other["lines"], other["declared"], strict=True) if not inside]
        gone = {free[i] for i in shared_lines([lines[i] for i in free], theirs)}
        shared = Counter(lines[i] for i in gone)
        own = _words(line for i, line in enumerate(lines) if i not in gone)
        found.append((gone, own, bool(gone) and _are_copies(own, _words(Counter(other["lines"]) - shared), _words(shared))))

    def holds_own_text(one: tuple, other: tuple) -> bool:
        """Whether one page has most of what the other one shows to be this page's own text, as only a copy does."""
        return 2 * len(other[1] & _words(lines[i] for i in one[0] - other[0])) > len(other[1])

    if len(found) == 2:
        near, far = found
        if not far[2] and holds_own_text(near, far):
            return far[0]
        if near[2] or (far[2] and not holds_own_text(far, near)):
            return set()
    return found[0][0] if found and not found[0][2] else set()


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for lines, declared, others in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
            gone = template_lines(lines, declared, others or [])
            texts.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def nearest_pages(pages: DataFrame) -> DataFrame:
    """For each page (row, url, content), the nearest pages of its host with other content: (row, place, nearest).

    Pages are sorted by host and path in ranges of similar size. A page takes the last one before it and the first one after it
    whose content differs; place 0 is the one with which it shares more leading characters. A host without other content has none.
    """
    host, path = F.regexp_extract("url", r"^(?:[a-zA-Z]+:)?//([^/?#]*)", 1), F.regexp_extract("url", r"^(?:[a-zA-Z]+:)?//[^/?#]*([^#]*)", 1)
    order = ["host", "path", "row"]
    keys = pages.select(F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"), "row", "content")
    keys = keys.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    one = F.struct(*order, "content")

    up, down = Window.partitionBy("part").orderBy(*order), Window.partitionBy("part").orderBy(*(F.desc(c) for c in order))
    near = keys.withColumn("b", F.when(F.lag("content").over(up) != F.col("content"), F.lag(one).over(up)))
    near = near.withColumn("a", F.when(F.lag("content").over(down) != F.col("content"), F.lag(one).over(down)))
    near = near.withColumn("b", F.last("b", ignorenulls=True).over(up)).withColumn("a", F.last("a", ignorenulls=True).over(down))

    # What lies beyond a part's first and last content, from the ends of the other parts.
    ends = near.groupBy("part").agg(F.min(F.struct(one.alias("page"), "a")).alias("low"), F.max(F.struct(one.alias("page"), "b")).alias("high"))
    for name, mine, theirs, inner, parts in (("before", "low", "high", "b", Window.orderBy("part")), ("after", "high", "low", "a", Window.orderBy(F.desc("part")))):
        ends = ends.withColumn("next", F.lag(theirs).over(parts))
        other = F.when(F.col("next.page.content") != F.col(f"{mine}.page.content"), F.col("next.page")).otherwise(F.col(f"next.{inner}"))
        ends = ends.withColumn(name, other).withColumn(name, F.last(name, ignorenulls=True).over(parts))
    near = near.join(ends.select("part", "before", "after"), "part")
    near = near.select(*order, F.coalesce("b", "before").alias("before"), F.coalesce("a", "after").alias("after"))

    def common(other: str):
        same = F.expr(f"size(filter(sequence(0, length(path)), i -> left(path, i) = left({other}.path, i)))")
        return F.struct(F.when(F.col(f"{other}.host") == F.col("host"), same).alias("n"), F.col(f"{other}.row").alias("at"))

    best = F.sort_array(F.filter(F.array(common("before"), common("after")), lambda x: x["n"].isNotNull()), asc=False)
    return near.select("row", F.posexplode(best).alias("place", "best")).select("row", "place", F.col("best.at").alias("nearest"))


def extract_page_text(pages: DataFrame) -> DataFrame:
    """Extracts the main text of pages (page_id, url, html).

    Returns page_id, url, text (blocks joined by newlines, empty if there are none) and n_chars. Character references are
    decoded and white space within a block becomes one space. NULL html gives an empty text, and a page without url
    is compared with other pages without one. Every input row gives one row; rows with equal id and url are compared as one.
    """
    row = F.xxhash64("page_id", "url").alias("row")
    rows = pages.select(row, F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    lines = rows.mapInArrow(_extract, "row long, page_id long, url string, lines array<string>, declared array<boolean>")
    undeclared = F.exists("declared", lambda x: ~x)
    # Only pages with lines outside a declared article are compared; all others end where they were read.
    whole = lines.where(~undeclared).select("page_id", "url", F.array_join("lines", "\n").alias("text"))
    lines = lines.where(undeclared).checkpoint()
    # Texts that differ in figures only, such as counters and dates, are the same content.
    content = F.xxhash64(F.regexp_replace(F.array_join("other.lines", "\n"), "[0-9]+", ""))
    others = lines.groupBy("row").agg(F.min(F.struct("url", "lines", "declared")).alias("other")).withColumn("content", content)
    pairs = nearest_pages(others.select("row", "other.url", "content")).join(others.select(F.col("row").alias("nearest"), "other"), "nearest")
    pairs = pairs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", "other"))).alias("others"))
    pairs = pairs.select("row", F.transform("others", lambda x: x["other"]).alias("others"))
    found = lines.join(pairs, "row", "left").select("page_id", "url", "lines", "declared", "others")
    found = found.mapInArrow(_difference, "page_id long, url string, text string").union(whole)
    return found.withColumn("n_chars", F.length("text").cast("long"))
