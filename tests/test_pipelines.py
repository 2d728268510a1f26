"""Writing jobs: store modes, idempotent syncs, restartable streaming ingest, sinks."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from scoremart import jobs, schemas
from scoremart.plans import sync
from scoremart.session import scratch_path
from scoremart.sources import extract, text
from scoremart.sources.pages import SEARCH
from scoremart.sources.store import TableStore, TargetNotEmpty
from scoremart.sources.tables import read_table
from tests.oracle import spark_rows

AS_OF = "2026-01-01 00:00:00"


def _store(spark, base=None):
    return TableStore(spark, scratch_path(spark, "test-store"), base=base)


def test_write_modes(spark, sf0001):
    rankings = read_table(spark, sf0001, "cpu_model_benchmarks")
    n = rankings.count()
    store = _store(spark)
    store.write("cpu_model_benchmarks", rankings.limit(0), "fail")
    store.write("cpu_model_benchmarks", rankings, "fail")
    assert store.read("cpu_model_benchmarks").count() == n
    with pytest.raises(TargetNotEmpty):
        store.write("cpu_model_benchmarks", rankings, "whatever")
    store.write("cpu_model_benchmarks", rankings, "append")
    assert store.read("cpu_model_benchmarks").count() == 2 * n
    store.write("cpu_model_benchmarks", rankings, "replace")
    assert store.read("cpu_model_benchmarks").count() == n


def test_replace_reads_its_own_table(spark, sf0001):
    store = _store(spark, base=sf0001)
    before = store.read("cpu_model_results")
    distinct = before.distinct().count()
    store.replace("cpu_model_results", before.dropDuplicates())
    assert store.read("cpu_model_results").count() == distinct
    assert before.count() >= distinct


def test_ingest_is_idempotent(spark, sf001):
    store = _store(spark, base=sf001)
    entries = read_table(spark, sf001, "listing_entries")
    first = spark_rows(sync.ingest_listing_entries(store, entries, AS_OF).facts)
    again = sync.ingest_listing_entries(store, entries, AS_OF).facts
    assert again.count() == 0
    ids = store.read("cpu_model_names").groupBy("cpu_model_id").count().where("count > 1")
    stored_dupes = read_table(spark, sf001, "cpu_model_names").groupBy("cpu_model_id").count().where("count > 1")
    assert ids.count() == stored_dupes.count()
    assert len(first) == jobs.ingest_listing_entries(spark, sf001).count()


def test_sync_names_twice_adds_nothing(spark, sf001):
    store = _store(spark, base=sf001)
    pages = read_table(spark, sf001, "crawl_pages")
    crawl = jobs.latest_crawl(spark, sf001, "latest", "ranking")
    added = sync.sync_names(store, pages, crawl).count()
    assert sync.sync_names(store, pages, crawl).count() == 0
    assert store.read("cpu_model_names").count() == read_table(spark, sf001, "cpu_model_names").count() + added


def _search_page(page_id, crawl, term, page, entries):
    """A search results page; each entry is (result id, model, upload text)."""
    rows = "".join(
        f"<div class='col-12 list-col'><div class='row'><div class='col-12 col-lg-4'><span class='list-col-subtitle'>System</span><a href='/v6/cpu/{i}'>Box</a>"
        f"<span class='list-col-model'>{model}\n3000 MHz\n(8 cores)</span></div><div><span class='list-col-subtitle'>Uploaded</span><span class='list-col-text'>{date}</span></div>"
        f"</div></div>" for i, model, date in entries)
    block = f"<div class='col-12 col-lg-9'><div class='row'></div><div class='row'>{rows}</div></div>"
    return (page_id, f"https://scores.example/search?q={term}&page={page}", block, crawl, dt.datetime(2026, 1, crawl))


def _small_store(spark):
    store = _store(spark)
    store.replace("cpu_model_names", spark.createDataFrame([(1, "Alpha")], schemas.CPU_MODEL_NAMES))
    store.replace("system_names", spark.createDataFrame([(1, "Box")], schemas.SYSTEM_NAMES))
    store.replace("cpu_model_results", spark.createDataFrame([(1, None, None, dt.datetime(2025, 12, 10), None, 1, 1, 1, 1)], schemas.CPU_MODEL_RESULTS))
    return store


def test_names_added_by_other_jobs_are_searched(spark):
    pages = spark.createDataFrame([
        _search_page(1, 5, "Alpha", 1, [(10, "Alpha", "Dec 20, 2025"), (11, "Gamma", "Dec 15, 2025")]),
        _search_page(2, 5, "Beta", 1, [(20, "Beta", "Dec 19, 2025"), (21, "Beta", "Dec 18, 2025")]),
        _search_page(3, 5, "Gamma", 1, [(30, "Gamma", "Dec 30, 2025")]),
    ], schemas.CRAWL_PAGES)
    entries = extract.located_entries(pages)
    loads = {
        "pages": lambda store: sync.sync_results(store, pages, 5, AS_OF),
        "entries": lambda store: sync.ingest_listing_entries(store, entries, AS_OF),
    }
    for load in loads.values():
        store = _small_store(spark)

        def ids(load=load, store=store):
            return sorted(r.cpu_result_id for r in load(store).facts.collect())

        assert ids() == [10, 11]
        # Gamma came with the run itself and is not searched by it; Beta comes from elsewhere.
        assert ids() == []
        store.append("cpu_model_names", spark.createDataFrame([(9, "Beta")], schemas.CPU_MODEL_NAMES))
        assert ids() == [20, 21]
        assert ids() == []
    # Another batch with the same as_of has its own worklist.
    other = entries.where("page_id = 3")
    assert [r.cpu_result_id for r in sync.ingest_listing_entries(store, other, AS_OF).facts.collect()] == [30]


def test_export_keeps_empty_names_apart(spark):
    rows = [(1, None), (2, ""), (3, '"'), (4, "Acme X1"), (5, "")]
    named = spark.createDataFrame(rows, "cpu_result_id long, cpu_model string")
    counts = text.partitioned_export(named, named, scratch_path(spark, "test-export"))
    assert {r.cpu_model: r["rows"] for r in counts.collect()} == {None: 1, "": 2, '"': 1, "Acme X1": 1}


@pytest.mark.parametrize("header", [True, False])
def test_report_export_keeps_order_over_several_files(spark, sf0001, header):
    assert spark_rows(jobs.report_export(spark, sf0001, header=header)) == spark_rows(jobs.display_strings(spark, sf0001))
    # Made-up cells with quotes, line breaks and white space; one equals the header.
    cells = [("a", "b"), ("", ' "q" '), ("x,y", "line1\nline2"), *((f"{i:03}", "") for i in range(60))]
    rows = spark.createDataFrame(cells, "a string, b string").repartitionByRange(5, "a").sortWithinPartitions("a")
    path = scratch_path(spark, "test-ordered")
    text.write_in_order(rows, path, header=header)
    assert [tuple(r) for r in text.read_in_order(spark, path, ["a", "b"], header=header).collect()] == sorted(cells)
    files = sorted(f for f in os.listdir(path.removeprefix("file:")) if f.startswith("part-"))
    assert len(files) == 5 + header
    whole = "".join(open(os.path.join(path.removeprefix("file:"), f), newline="").read() for f in files)
    assert whole.startswith('"a","b"\n' if header else '"",') and whole.count('"a","b"\n') == 1 + header


def test_published_report_keeps_order(spark, sf0001):
    published = spark_rows(jobs.publish_report(spark, sf0001))
    assert [r[:-1] for r in published] == spark_rows(jobs.display_strings(spark, sf0001))


def test_text_table_round_trip_keeps_text(spark):
    # Made-up cells with the awkward shapes text tables carry.
    rows = [("007", "a,b", ' "q" ', "line1\nline2", None, "")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    path = scratch_path(spark, "test-text")
    text.write_text_table(df, path, header=True)
    back = text.read_text_table(spark, path).collect()
    assert [tuple(r) for r in back] == [("007", "a,b", ' "q" ', "line1\nline2", "", "")]


def test_partitioned_export_counts(spark, sf0001):
    counts = jobs.partitioned_export(spark, sf0001)
    facts = read_table(spark, sf0001, "cpu_model_results")
    names = read_table(spark, sf0001, "cpu_model_names")
    assert counts.agg(F.sum("rows")).first()[0] == facts.join(names, "cpu_model_id", "left").count()


def test_delete_since_refuses_duplicated_names(spark, odd):
    names = read_table(spark, odd, "cpu_model_names")
    dup = names.groupBy("cpu_model").count().where("count > 1 AND cpu_model IS NOT NULL").first()
    if dup is None:
        pytest.skip("no repeated name in the odd tables")
    with pytest.raises(ValueError):
        jobs.delete_since(spark, odd, model=dup.cpu_model, since=dt.datetime(2024, 1, 1))


def test_nested_append_adds_cleaned_drafts(spark, sf0001):
    out = jobs.nested_append(spark, sf0001)
    drafts = read_table(spark, sf0001, "detail_drafts").count()
    details = read_table(spark, sf0001, "cpu_model_details").count()
    assert out.count() == drafts + details
    assert set(out.schema["system_info"].dataType.simpleString().split("<")[0:1]) == {"map"}
    assert [f.name for f in schemas.CPU_MODEL_DETAILS.fields] == out.columns


def test_vacuum_removes_only_own_hidden_segments(spark):
    root = scratch_path(spark, "test-vacuum")
    rows = lambda n: spark.createDataFrame([(i,) for i in range(n)], "n long")
    earlier = TableStore(spark, root)
    first = earlier.replace("probe", rows(1))
    current = TableStore(spark, root)
    second = current.append("probe", rows(2))
    current.replace("probe", rows(3))
    assert current.vacuum("probe") == [second]
    assert current.segment_paths("probe")[0] == first
    assert current.read("probe").count() == 3
