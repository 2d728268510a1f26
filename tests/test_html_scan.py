"""The flat element rows of pages: places, values, and the rules for odd markup. All markup is made up for the tests."""

import time

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoremart.sources import extract
from scoremart.sources.html import BYTES_AT_ONCE, FIELDS, VOID, PageElements, page_parts, read_elements


def _rows(markup):
    return [dict(zip(FIELDS, row, strict=True)) for row in PageElements(markup).rows]


def _values(markup, tag="td"):
    return [(r["text"], r["stripped"], r["head"]) for r in _rows(markup) if r["tag"] == tag]


def test_places_of_elements():
    rows = _rows("<div id=x class=' a  b '><span>1</span> t <a href='/y'>2<br>3</a></div><p>")
    assert [(r["tag"], r["at"], r["last"], r["up"], r["next"]) for r in rows] == [
        ("div", 0, 3, -1, 4), ("span", 1, 1, 0, 2), ("a", 2, 3, 0, None), ("br", 3, 3, 2, None), ("p", 4, 4, -1, None)]
    assert (rows[0]["id"], rows[0]["classes"], rows[0]["text"], rows[2]["href"], rows[2]["text"]) == ("x", ["a", "b"], None, "/y", "23")


@pytest.mark.parametrize(("markup", "expected"), [
    ("<td> a &amp; b <b> c </b></td>", [(" a & b  c ", "a & bc", " a & b ")]),
    ("<td><b>x</b> y</td>", [("x y", "xy", "")]),
    ("<td>L1 < 32 KB <!-- note --> each</td>", [("L1 < 32 KB  each", "L1 < 32 KBeach", "L1 < 32 KB ")]),
    ("<td>open<td>twice", [("opentwice", "opentwice", "open"), ("twice", "twice", "twice")]),
    ("</td><td>1</tr></td>2", [("1", "1", "1")]),
    ("<td/>x", [("", "", "")]),
    ("<td><script>if (a < b) { x = '</td>'; }</script></td>", [("if (a < b) { x = '</td>'; }", "if (a < b) { x = '</td>'; }", "")]),
    ("", []),
])
def test_values_of_cells(markup, expected):
    assert _values(markup) == expected


_PIECES = ["<div", "<span", "<td", "<br", " class=\"score\"", " id=a", ">", "/>", "</div>", "</span>", "</td>", "</", "<", "<!--", "-->", "<script>", "</script>", "text", " ", "&amp;", "&"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(_PIECES), max_size=30))
def test_random_markup_gives_a_tree(pieces):
    rows = _rows("".join(pieces))
    for i, row in enumerate(rows):
        assert row["at"] == i <= row["last"] < len(rows)
        assert row["up"] < i and (row["up"] < 0 or rows[row["up"]]["last"] >= row["last"])
        assert row["tag"] not in VOID or row["last"] == i
        siblings = [r["at"] for r in rows if r["up"] == row["up"] and r["at"] > i]
        assert row["next"] == (siblings[0] if siblings else None)


_TABLES = ["<div id=a>", "</div>", "<table>", "</table>", "<tbody>", "</tbody>", "<tr>", "<tr>", "</tr>", "</tr>", "<td>", "</td>", "<td>1</td>", "<tr><td>2</td></tr>", "<!--", "-->", "&lt;"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(_TABLES), max_size=40))
@example(["<td>", "-->", "<!--", "<tr>"])
def test_parts_of_a_page_hold_its_elements_once(pieces):
    def body_rows(rows, top):
        bodies = [r for r in rows if r[4] == "tbody" and top[0] < r[0] <= top[1]]
        return [r for r in rows if r[4] == "tr" and any(b[0] < r[0] <= b[1] for b in bodies)], sum(b[11] for b in bodies)

    def read(least):
        """Every element with its values; and each row of the first table's bodies with its number."""
        values, numbered = [], []
        for _, seen, rows in page_parts("".join(pieces), least):
            values += [(*r[4:11],) for r in rows[seen:]]
            table = next((r for r in rows if r[4] == "table"), None)
            found, gone = body_rows(rows, table) if table else ([], 0)
            numbered += [(gone + i, len(values) - len(rows) + r[0]) for i, r in enumerate(found) if r[0] >= seen]
        return values, numbered

    assert read(1) == read(None)


def test_plain_markup_reads_like_any_other():
    plain = '<!DOCTYPE html><title>A &amp; b</title><div class="score x" id="i"> 1 &lt; 2 <a href="/?a=1&amp;b=2">t</a><br>u</div>\n<p class="">'
    found, parsed = PageElements(plain), PageElements(plain + "<!-- -->")
    assert (found.parsed, parsed.parsed) == (False, True) and found.rows == parsed.rows


def test_a_long_ranking_is_read_in_parts(spark):
    row = '<tr><td class="name"><a href="/p">M{0}</a> 3 GHz</td><td class="score">{0}</td></tr>'
    table = '<table class="table"><thead><tr><th>Name</th></tr></thead><tbody>' + "".join(map(row.format, range(30_000))) + "</tbody></table>"
    html = f'<div id="single-core">{table}{table}</div><div id="multi-core">{table}</div>'
    pages = _ranking_pages(spark, 1, 0).withColumn("html", F.lit(html))
    sizes = [r[0] for r in extract.page_elements(pages, by_table_row=True).select(F.size("elements")).collect()]
    assert len(sizes) > 4 and max(sizes) < 80_000
    found = extract.extract_rankings(pages).groupBy("section").agg(F.count("*"), F.count_distinct("position"), F.count_if(F.expr("position = score + 1 and cpu_model = 'M' || score")))
    assert sorted(map(tuple, found.collect())) == [("multi-core", 30_000, 30_000, 30_000), ("single-core", 30_000, 30_000, 30_000)]


def test_few_pages_are_held_at_once():
    pages = ["<p>" * n + "x" * (BYTES_AT_ONCE // 4) for n in range(20)]
    batch = pa.record_batch([pa.array(range(20)), pa.array(pages)], ["page_id", "html"])
    found = list(read_elements([batch, batch.slice(0, 0)]))
    assert max(b.num_rows for b in found) <= 4
    assert [(i, len(e)) for b in found for i, e in zip(*(c.to_pylist() for c in b.columns), strict=True)] == [(n, n) for n in range(20)]


def _ranking_pages(spark, pages, rows):
    row = "<tr><td class=name><a>M{0}</a> 3 GHz</td><td class=score>1</td></tr>"
    html = "<table><tbody>" + "".join(row.format(i) for i in range(rows)) + "</tbody></table>"
    url = F.lit("https://example.org/processor-benchmarks").alias("url")
    return spark.range(pages).select(F.col("id").alias("page_id"), F.lit(1).alias("crawl_id"), url, F.lit(html).alias("html"))


def test_pages_are_dealt_out_over_tasks(spark):
    parts = extract.page_elements(_ranking_pages(spark, 200, 1).coalesce(1)).select(F.spark_partition_id()).distinct()
    assert parts.count() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_pages_are_dealt_out_without_sorting_their_html(spark, capsys):
    extract.page_elements(_ranking_pages(spark, 200, 1)).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(page_id" in plan and "RoundRobinPartitioning" not in plan


def test_time_of_a_ranking_grows_with_its_rows(spark):
    def seconds(rows):
        start = time.perf_counter()
        assert extract.extract_ranking_names(_ranking_pages(spark, 1, rows)).count() == rows
        return time.perf_counter() - start

    seconds(10)
    assert seconds(8000) < 20 * seconds(800)


def test_names_of_a_table_within_a_ranking_row(spark):
    inner = "<table><tr><td class=name><a>inner</a></td></tr></table>"
    html = f"<table><thead><tr><td class=name><a>head</a></td></tr></thead><tbody><tr><td class=name>{inner}</td><td class=name><a>outer</a></td></tr></tbody></table>"
    pages = _ranking_pages(spark, 1, 0).withColumn("html", F.lit(html))
    assert sorted(r["cpu_model"] for r in extract.extract_ranking_names(pages).collect()) == ["inner", "outer"]
