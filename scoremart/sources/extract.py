"""Extraction jobs: landed pages in, typed rows out.

Each job filters the pages to its kind first (the filter runs before any
Python, and only the page's keys and ``html`` cross into the Python worker). The
worker only turns a page into rows of elements. Which elements hold which value is told by
native expressions over those rows, without moving them, and the values are typed with the
expressions of ``scoremart.functions.cleaning``. Problems in a page
never fail the job: they become rows of ``page_quarantine``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from scoremart.functions import cleaning
from scoremart.sources.html import read_elements
from scoremart.sources.pages import DETAIL, LATEST, RANKING, SEARCH, pages_of_kind, with_page_fields

# Page columns that travel with the elements, so no join back to the pages is needed.
CARRIED = ["page_id", "crawl_id", "kind", "search_term", "page_no", "fetched_at", "cpu_result_id"]

PAGE, SEEN = "elements", "seen"
_ELEMENTS = "array<struct<at:int,last:int,up:int,next:int,tag:string,classes:array<string>,id:string,href:string,text:string,stripped:string,head:string,gone:int>>"


def page_elements(pages: DataFrame, by_table_row: bool = False) -> DataFrame:
    """The carried columns of each page and its elements in document order.

    A page comes as one row, or cut between table rows into parts of bounded size. Of the elements of a part, the first ``seen`` are
    there for what lies in them, and were in earlier parts.
    """
    carried = [c for c in CARRIED if c in pages.columns]
    # Parsing costs far more than moving a page, and pages compress so well that partitions of the usual size would hold far too
    # many of them. So they are dealt out evenly over all shuffle partitions. Without a key, Spark would first sort the pages of each
    # task, HTML and all, in memory.
    rows = pages.select(*carried, "html").repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "page_id")
    schema = rows.drop("html").schema
    if by_table_row:
        schema = schema.add(SEEN, "integer")
    return rows.mapInArrow(partial(read_elements, by_table_row=by_table_row), schema.add(PAGE, DataType.fromDDL(_ELEMENTS)))


# -- finding elements ----------------------------------------------------------

def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body of a value that is computed once, however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _first(elements: Column) -> Column:
    return F.get(elements, F.lit(0))


def _below(element: Column, top: Column) -> Column:
    return (element["at"] > top["at"]) & (element["at"] <= top["last"])


def _is(element: Column, tag: str | None, *classes: str) -> Column:
    found = F.lit(True) if tag is None else element["tag"] == tag
    for name in classes:
        found = found & F.array_contains(element["classes"], name)
    return found


def _all(elements: Column | str, tag: str | None, *classes: str) -> Column:
    return F.filter(elements, lambda e: _is(e, tag, *classes))


def _inside(top: Column) -> Column:
    """The elements below one; none if it is NULL. They follow it directly, so that no others need to be looked at."""
    return F.slice(PAGE, F.coalesce(top["at"], F.lit(0)) + 2, F.coalesce(top["last"] - top["at"], F.lit(0)))


def _all_below(top: Column, tag: str | None, *classes: str) -> Column:
    return _all(_inside(top), tag, *classes)


def _body_rows(inside: Column | str) -> Column:
    """Table rows that lie in a table body, among the given elements."""
    return _let(_all(inside, "tbody"), lambda bodies: F.filter(_all(inside, "tr"), lambda tr: F.exists(bodies, lambda body: _below(tr, body))))


def _new(elements: Column) -> Column:
    """Those that no earlier part of the page held."""
    return F.filter(elements, lambda e: e["at"] >= F.col(SEEN))


# -- what pages hold -----------------------------------------------------------

# Label text and label class of each field that follows its label span.
ENTRY_LABELS = {
    "uploaded_text": ("Uploaded", "list-col-subtitle"),
    "platform_text": ("Platform", "list-col-subtitle"),
    "single_core_text": ("Single-Core Score", "list-col-subtitle-score"),
    "multi_core_text": ("Multi-Core Score", "list-col-subtitle-score"),
}


def _labelled(cells: Column, label: str, name: str) -> Column:
    """Text of the span that follows the first label span with one."""
    labels = F.filter(cells, lambda e: _is(e, "span", name) & F.contains(e["text"], F.lit(label)))
    return _first(_all(F.transform(labels, lambda e: F.get(PAGE, e["next"])), "span"))["text"]


def _entry(cells: Column, position: Column) -> Column:
    link = F.filter(cells, lambda e: _is(e, "a") & e["href"].startswith("/v6/cpu/"))
    model = _all(cells, "span", "list-col-model")
    return F.struct(
        (position + 1).cast("long").alias("position"), _first(link)["href"].alias("href"), _first(link)["text"].alias("system_text"),
        _first(model)["text"].alias("model_text"), (F.size(model) > 0).alias("has_model_span"),
        *[_labelled(cells, label, name).alias(field) for field, (label, name) in ENTRY_LABELS.items()])


def result_entries() -> Column:
    """Raw fields of each results entry in the second block of the page's main column."""
    main = _first(_all(PAGE, "div", "col-12", "col-lg-9"))
    block = _let(main, lambda m: F.get(F.filter(PAGE, lambda e: _is(e, "div") & (e["up"] == m["at"])), F.lit(1)))
    entries = _let(block, lambda b: F.filter(_inside(b), lambda e: _is(e, "div") & (F.array_join(e["classes"], " ") == "col-12 list-col")))
    cells = F.transform(entries, lambda top: F.filter(_inside(top), lambda e: e["tag"].isin("a", "span")))
    return F.transform(cells, _entry)


def page_labels() -> Column:
    """Link labels of the first pagination list."""
    def of(inside: Column) -> Column:
        links = F.filter(_all(inside, "a", "page-link"), lambda a: F.exists(inside, lambda li: _is(li, "li", "page-item") & _below(a, li)))
        return F.transform(links, lambda a: cleaning.strip(a["text"]))

    return _let(_let(_first(_all(PAGE, "ul", "pagination")), _inside), of)


def listing_model_texts() -> Column:
    """Model text of every listing block; NULL where a block has none."""
    return F.transform(_all(PAGE, "div", "list-col-inner"), lambda block: _first(_all_below(block, "span", "list-col-model"))["text"])


def ranking_names() -> Column:
    """Link text of every name cell whose row lies in a table body."""
    def of_row(inside: Column) -> Column:
        # Cells of a table within the row belong to that table's rows.
        return _let(_all(inside, "tr"), lambda rows: F.filter(_all(inside, "td", "name"), lambda cell: ~F.exists(rows, lambda tr: _below(cell, tr))))

    cells = F.flatten(F.transform(_new(_body_rows(PAGE)), lambda tr: _let(_inside(tr), of_row)))
    return F.filter(F.transform(cells, lambda cell: _first(_all_below(cell, "a"))["text"]), lambda text: text.isNotNull())


RANKING_SECTIONS = ["single-core", "multi-core"]


def ranking_rows() -> Column:
    """Raw cells of each body row of the first ranking table of both sections."""
    def rows_of(section: str) -> Column:
        def row(tr: Column, position: Column) -> Column:
            name, score = (_first(_all_below(tr, "td", c)) for c in ("name", "score"))
            link = _let(name, lambda cell: _first(_all_below(cell, "a")))
            return F.struct(F.lit(section).alias("section"), (position + 1).cast("long").alias("position"), link["text"].alias("link_text"),
                            name["text"].alias("name_text"), score["text"].alias("score_text"))

        def rows(inside: Column) -> Column:
            # Rows of the table that earlier parts of the page held and that are not repeated in this one.
            gone = F.aggregate(_all(inside, "tbody"), F.lit(0), lambda n, body: n + body["gone"])
            numbered = _let(gone, lambda n: F.transform(_body_rows(inside), lambda tr, i: F.struct(tr.alias("tr"), (n + i).alias("position"))))
            return F.transform(F.filter(numbered, lambda r: r["tr"]["at"] >= F.col(SEEN)), lambda r: row(r["tr"], r["position"]))

        top = _first(F.filter(PAGE, lambda e: _is(e, "div") & (e["id"] == section)))
        table = _let(top, lambda t: _first(_all_below(t, "table", "table")))
        return _let(_let(table, _inside), rows)

    return F.concat(*[rows_of(section) for section in RANKING_SECTIONS])


def _last_wins(pairs: Column) -> Column:
    """A map of (key, value) structs in which the last of equal keys counts."""
    return _let(pairs, lambda all_: F.map_from_entries(
        F.filter(all_, lambda p, i: ~F.exists(F.slice(all_, i + 2, F.size(all_)), lambda q: q["key"] == p["key"]))))


def _spec_table(inside: Column) -> Column:
    """Rows of exactly two cells, as a map from the first to the second."""
    cells = F.transform(_body_rows(inside), lambda tr: _all_below(tr, "td"))
    pairs = F.transform(F.filter(cells, lambda row: F.size(row) == 2), lambda row: F.struct(
        F.get(row, F.lit(0))["stripped"].alias("key"), F.get(row, F.lit(1))["stripped"].alias("value")))
    return _last_wins(pairs)


def _workload_table(inside: Column) -> Column:
    """Score and description of each row that has a name and a score."""
    rows = F.transform(_body_rows(inside), lambda tr: F.struct(
        _first(_all_below(tr, "td", "name")).alias("name"), _first(_all_below(tr, "td", "score")).alias("score"),
        _first(_all_below(tr, "span", "description")).alias("description")))
    rows = F.filter(rows, lambda row: row["name"].isNotNull() & row["score"].isNotNull())
    return _last_wins(F.transform(rows, lambda row: F.struct(row["name"]["stripped"].alias("key"), F.struct(
        cleaning.strip(row["score"]["head"]).alias("score"), F.coalesce(row["description"]["stripped"], F.lit("")).alias("description")).alias("value"))))


def _system_value(label: str) -> Column:
    """Text of the cell after the one that holds nothing but the label."""
    name = _first(F.filter(PAGE, lambda e: _is(e, "td", "system-name") & (e["at"] == e["last"]) & (e["text"] == label)))
    return _let(name, lambda cell: _first(F.filter(PAGE, lambda e: _is(e, "td") & (e["up"] == cell["up"]) & (e["at"] > cell["at"])))["stripped"])


def _table(name: str, number: int, read: Callable[[Column], Column]) -> Column:
    """What read makes of the elements of one of the tables with a class; of none, if there are fewer."""
    return _let(_let(F.get(_all(PAGE, "table", name), F.lit(number)), _inside), read)


def detail_fields() -> dict[str, Column]:
    """Raw header values, specification maps and workload maps of a detail page."""
    scores = F.flatten(F.transform(_all(PAGE, None, "score-container"), lambda c: _all_below(c, None, "score")))
    return {
        "title": _first(_all(PAGE, "title"))["text"],
        "single_core_score": F.get(scores, F.lit(0))["text"],
        "multi_core_score": F.get(scores, F.lit(1))["text"],
        "upload_date": _system_value("Upload Date"),
        "views": _system_value("Views"),
        "system_tables": F.size(_all(PAGE, "table", "system-table")).cast("long"),
        **{name: _table("system-table", i, _spec_table) for i, name in enumerate(["system_info", "cpu_info", "memory_info"], start=1)},
        **{name: _table("benchmark-table", i, _workload_table) for i, name in enumerate(["single_core_benchmarks", "multi_core_benchmarks"])},
    }


def _keys(read: DataFrame) -> list[str]:
    return [c for c in read.columns if c not in (PAGE, SEEN)]


# -- typed outputs -----------------------------------------------------------

def type_entries(entries: DataFrame) -> DataFrame:
    """Typed result fields of located entries (listing or extracted).

    Adds cpu_result_id, system, cpu_model, frequency, cores, uploaded,
    platform, single_core_score and multi_core_score.
    """
    info = cleaning.split_cpu_info("model_text")
    return entries.withColumns({
        "cpu_result_id": cleaning.result_id_from_url("href"),
        "system": F.when(F.col("href").isNotNull(), cleaning.strip("system_text")),
        "cpu_model": info["cpu_model"],
        "frequency": info["frequency"],
        "cores": info["cores"],
        "uploaded": cleaning.listing_date("uploaded_text"),
        "platform": cleaning.strip("platform_text"),
        "single_core_score": cleaning.result_score("single_core_text"),
        "multi_core_score": cleaning.result_score("multi_core_text"),
    })


def located_entries(pages: DataFrame, kinds=(SEARCH, LATEST)) -> DataFrame:
    """Raw fields of every results entry on search and latest-listing pages,
    with the page's crawl, kind, search term and page number."""
    chosen = pages_of_kind(pages, *kinds)
    read = page_elements(chosen)
    return read.select(*_keys(read), F.inline(result_entries()))


RESULT_COLUMNS = ["page_id", "position", "cpu_result_id", "system", "cpu_model", "frequency", "cores",
                  "uploaded", "platform", "single_core_score", "multi_core_score"]


def extract_results(pages: DataFrame) -> DataFrame:
    """Typed result rows of every entry that has a model span."""
    entries = located_entries(pages).where(F.col("has_model_span"))
    return type_entries(entries).select(*RESULT_COLUMNS)


def extract_page_count(pages: DataFrame) -> DataFrame:
    """Total page count of each search, from its first page."""
    first = pages_of_kind(pages, SEARCH).where(F.col("page_no") == 1)
    read = page_elements(first)
    labels = read.select(*_keys(read), F.coalesce(page_labels(), F.array().cast("array<string>")).alias("labels"))
    numbers = F.transform(F.filter("labels", lambda x: x.rlike(r"^[0-9]+$")), lambda x: x.try_cast("long"))
    counted = labels.withColumn("total_pages", F.coalesce(F.array_max(numbers), F.lit(1).cast("long")))
    return counted.select("page_id", "crawl_id", "search_term", "total_pages")


def extract_listing_names(pages: DataFrame) -> DataFrame:
    """Distinct model names shown on latest-listing pages, per crawl."""
    latest = pages_of_kind(pages, LATEST)
    texts = page_elements(latest).select("crawl_id", F.explode(listing_model_texts()).alias("text"))
    named = texts.select(
        "crawl_id", cleaning.cpu_model_of("text").alias("cpu_model"))
    return named.distinct()


def extract_ranking_names(pages: DataFrame) -> DataFrame:
    """Distinct model names linked in ranking tables, per crawl."""
    ranking = pages_of_kind(pages, RANKING)
    texts = page_elements(ranking, by_table_row=True).select("crawl_id", F.explode(ranking_names()).alias("text"))
    named = texts.select(
        "crawl_id", cleaning.strip("text").alias("cpu_model"))
    return named.distinct()


def located_ranking_rows(pages: DataFrame) -> DataFrame:
    ranking = pages_of_kind(pages, RANKING)
    read = page_elements(ranking, by_table_row=True)
    return read.select(*_keys(read), F.inline(ranking_rows()))


def _named(rows: DataFrame) -> DataFrame:
    return rows.where(F.coalesce(cleaning.strip("link_text"), F.lit("")) != "")


def type_ranking_rows(rows: DataFrame) -> DataFrame:
    spec = cleaning.ranking_spec("name_text", "link_text")
    return rows.withColumns({
        "cpu_model": cleaning.strip("link_text"),
        "spec_text": spec["spec_text"],
        "frequency": spec["frequency"],
        "cores": spec["cores"],
        "score": cleaning.ranking_score("score_text"),
    })


RANKING_COLUMNS = ["page_id", "crawl_id", "section", "position", "cpu_model", "frequency", "cores", "score"]


def extract_rankings(pages: DataFrame) -> DataFrame:
    """Name, frequency, cores and score of each named ranking row with a clean score."""
    rows = _named(located_ranking_rows(pages)).where(~cleaning.ranking_score_is_junk("score_text"))
    return type_ranking_rows(rows).select(*RANKING_COLUMNS)


def ranking_spec(pages: DataFrame) -> DataFrame:
    """Spec text, frequency and cores of each extracted ranking row."""
    rows = _named(located_ranking_rows(pages)).where(~cleaning.ranking_score_is_junk("score_text"))
    return type_ranking_rows(rows).select("page_id", "section", "position", "spec_text", "frequency", "cores")


def located_details(pages: DataFrame) -> DataFrame:
    """Raw header fields, spec maps and workload maps of each detail page."""
    detail = pages_of_kind(pages, DETAIL)
    read = page_elements(detail)
    return read.select(*_keys(read), *[value.alias(name) for name, value in detail_fields().items()])


def extract_detail_header(pages: DataFrame) -> DataFrame:
    """Title, headline scores, upload date and views of each detail page, as text."""
    found = located_details(pages)
    return found.select(
        "page_id", "cpu_result_id", cleaning.strip("title").alias("title"),
        cleaning.strip("single_core_score").alias("single_core_score"),
        cleaning.strip("multi_core_score").alias("multi_core_score"), "upload_date", "views")


def extract_spec_tables(pages: DataFrame) -> DataFrame:
    """System, CPU and memory maps and the codename of pages with four system tables."""
    found = located_details(pages).where(F.col("system_tables") >= 4)
    return found.select("page_id", "system_info", "cpu_info", "memory_info",
                        F.try_element_at("cpu_info", F.lit("Codename")).alias("cpu_codename"))


def extract_workloads(pages: DataFrame) -> DataFrame:
    """Single-core and multi-core workload maps of each detail page."""
    return located_details(pages).select("page_id", "single_core_benchmarks", "multi_core_benchmarks")


# -- rejects -----------------------------------------------------------------

QUARANTINE_SCHEMA = "page_id bigint, kind string, section string, position bigint, reason string"


def quarantine_entries(entries: DataFrame) -> DataFrame:
    """Rejected results entries: no model span, or an unparseable upload date; an entry with both has a row for each."""
    reasons = F.array_compact(F.array(F.when(~F.col("has_model_span"), F.lit("missing_model_span")),
                                      F.when(cleaning.listing_date_is_bad("uploaded_text"), F.lit("unparseable_date"))))
    return entries.select("page_id", "kind", F.lit(None).cast("string").alias("section"), "position", F.explode(reasons).alias("reason"))


def quarantine_rankings(rows: DataFrame) -> DataFrame:
    """Named ranking rows whose score is junk."""
    junk = _named(rows).where(cleaning.ranking_score_is_junk("score_text"))
    return junk.select("page_id", F.lit(RANKING).alias("kind"), "section", "position",
                       F.lit("bad_ranking_score").alias("reason"))


def quarantine_details(details: DataFrame) -> DataFrame:
    return details.where(F.col("system_tables") < 4).select(
        "page_id", F.lit(DETAIL).alias("kind"), F.lit(None).cast("string").alias("section"),
        F.lit(None).cast("long").alias("position"), F.lit("too_few_system_tables").alias("reason"))


def quarantine_missing(pages: DataFrame) -> DataFrame:
    """Pages that landed without HTML."""
    return with_page_fields(pages).where(F.col("html").isNull()).select(
        "page_id", "kind", F.lit(None).cast("string").alias("section"),
        F.lit(None).cast("long").alias("position"), F.lit("missing_html").alias("reason"))


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Every rejected page, entry or ranking row with its reason."""
    return (quarantine_missing(pages)
            .unionByName(quarantine_entries(located_entries(pages)))
            .unionByName(quarantine_details(located_details(pages)))
            .unionByName(quarantine_rankings(located_ranking_rows(pages))))
