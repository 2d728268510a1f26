"""Detail backfill, ranking snapshot and full refresh on tables the tests build."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from scoremart import schemas
from scoremart.functions import records
from scoremart.plans import crawls, sync
from scoremart.session import scratch_path
from scoremart.sources.store import TableStore
from scoremart.sources.tables import read_table
from tests.oracle import spark_rows
from tests.test_extract import DETAIL_PAGE, HOST, RANKING_PAGE, SEARCH_PAGE

AS_OF = "2026-01-01 00:00:00"


def _base(spark):
    """A folder with small warehouse tables: models 1 and 2 have results, model 3 a detail row."""
    base = tempfile.mkdtemp(prefix="syncs-", dir="/tmp")
    facts = [(101, "1 MHz", 2, dt.datetime(2025, 1, 1), "Linux", 10, 20, 1, 1),
             (100, "1 MHz", 2, dt.datetime(2025, 1, 2), "Linux", 11, 21, 1, 1),
             (201, "1 MHz", 2, None, "Linux", 12, 22, 2, 1),
             (301, "1 MHz", 2, dt.datetime(2025, 1, 3), "Linux", 13, 23, 3, 1)]
    spark.createDataFrame(facts, schemas.CPU_MODEL_RESULTS).write.parquet(f"{base}/cpu_model_results.parquet")
    detail = spark.createDataFrame([(301, "t", None, None, 3, "Zed", None, None, None, None, None, None, None)],
                                   schemas.CPU_MODEL_DETAILS)
    detail.write.parquet(f"{base}/cpu_model_details.parquet")
    spark.createDataFrame([(1, "Acme X1"), (2, "Acme X2"), (3, "Acme X3")], schemas.CPU_MODEL_NAMES) \
        .write.parquet(f"{base}/cpu_model_names.parquet")
    spark.createDataFrame([(1, "Acme Box")], schemas.SYSTEM_NAMES).write.parquet(f"{base}/system_names.parquet")
    spark.createDataFrame([("Old", None, None, 1, 2)], schemas.CPU_MODEL_BENCHMARKS) \
        .write.parquet(f"{base}/cpu_model_benchmarks.parquet")
    return base


def _pages(spark):
    rows = [
        (1, f"{HOST}/v6/cpu/101", DETAIL_PAGE.replace("Alpha", "Older"), 5, "2025-01-01 00:00:00"),
        (2, f"{HOST}/v6/cpu/101", DETAIL_PAGE, 6, "2025-02-01 00:00:00"),
        (3, f"{HOST}/v6/cpu/201", "<title>short</title>", 6, "2025-02-01 00:00:00"),
        (4, f"{HOST}/processor-benchmarks", RANKING_PAGE, 6, "2025-02-01 00:00:00"),
        (5, f"{HOST}/v6/cpu/301", DETAIL_PAGE, 6, "2025-02-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, crawl_id long, fetched_at string")
    return df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))


def test_sync_details_takes_newest_page_and_is_idempotent(spark):
    store = TableStore(spark, scratch_path(spark, "test-details"), base=_base(spark))
    added = sync.sync_details(store, _pages(spark)).collect()
    assert [(r.cpu_model_id, r.cpu_result_id, r.cpu_codename) for r in added] == [(1, 101, "Alpha")]
    row = added[0]
    assert (row.title, row.views, row.single_core_score, row.upload_date) == \
        ("Acme Box", 1234, 2100, dt.datetime(2025, 12, 14, 4, 30))
    assert row.system_info["Model"] == "Acme Box 2" and row.system_info["Power Plan"] is None
    assert row.single_core_benchmarks["Clang"]["score"] == "2050"
    rejects = [r.reason for r in store.read(sync.QUARANTINE).collect()]
    assert rejects == ["too_few_system_tables"]
    assert sync.sync_details(store, _pages(spark)).count() == 0
    assert store.read("cpu_model_details").count() == 2


def test_sync_rankings_replaces_snapshot(spark):
    store = TableStore(spark, scratch_path(spark, "test-rankings"), base=_base(spark))
    snap = {r.cpu_model: r for r in sync.sync_rankings(store, _pages(spark), 6).collect()}
    assert set(snap) == {"Acme X1", "Acme X2"}
    assert (snap["Acme X1"].single_core_score, snap["Acme X1"].frequency) == (2160, "3.3 GHz")
    assert (snap["Acme X2"].single_core_score, snap["Acme X2"].multi_core_score) == (None, 9000)
    assert store.read("cpu_model_benchmarks").count() == 2
    unchanged = sync.sync_rankings(store, _pages(spark), 99)
    assert unchanged.count() == 2


def test_full_refresh_rerun_changes_nothing(spark, sf001):
    store = TableStore(spark, scratch_path(spark, "test-refresh"), base=sf001)
    pages = read_table(spark, sf001, "crawl_pages")
    crawl = pages.agg(F.max("crawl_id")).first()[0]
    first = sorted(spark_rows(sync.full_refresh(store, pages, crawl, AS_OF)), key=str)
    tables = {t: sorted(spark_rows(store.read(t)), key=str)
              for t in ["cpu_model_results", "cpu_model_names", "system_names", "cpu_model_benchmarks"]}
    details = store.read("cpu_model_details").count()
    again = sorted(spark_rows(sync.full_refresh(store, pages, crawl, AS_OF)), key=str)
    assert again == first
    for table, rows in tables.items():
        assert sorted(spark_rows(store.read(table)), key=str) == rows, table
    assert store.read("cpu_model_details").count() == details


def test_records_as_maps_show_every_declared_field(spark, sf0001):
    shown = records.records_as_maps(read_table(spark, sf0001, "cpu_model_details"))
    assert shown.schema["cpu_info"].dataType == schemas.FLAT_MAP
    row = shown.where(F.col("cpu_info").isNotNull()).first()
    assert sorted(row.cpu_info) == sorted(schemas.CPU_INFO_FIELDS)


def _fetched(spark, rows):
    df = spark.createDataFrame([(*r, 9, "2025-03-01 00:00:00") for r in rows], "page_id long, url string, html string, crawl_id long, fetched_at string")
    return df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))


def test_fetched_details_tell_what_became_of_each_awaited_model(spark):
    base = _base(spark)
    more = [(401, None, None, None, None, 1, 1, 4, 1), (501, None, None, None, None, 1, 1, 5, 1), (None, None, None, None, None, 1, 1, 6, 1)]
    store = TableStore(spark, scratch_path(spark, "test-fetched"), base=base)
    store.append("cpu_model_results", spark.createDataFrame(more, schemas.CPU_MODEL_RESULTS))
    store.append("crawl_pages", _fetched(spark, [(1, f"{HOST}/v6/cpu/999", "landed before")]))
    fetched = _fetched(spark, [(1, f"{HOST}/v6/cpu/501", DETAIL_PAGE), (2, f"{HOST}/v6/cpu/101", DETAIL_PAGE), (3, f"{HOST}/v6/cpu/101", DETAIL_PAGE),
                               (4, f"{HOST}/v6/cpu/201", "<title>short</title>"), (5, f"{HOST}/v6/cpu/401", None), (6, f"{HOST}/v6/cpu/777", DETAIL_PAGE)])
    waiting = {(2, 201, "broken"), (4, 401, "failed"), (5, 501, "missing"), (6, None, "missing")}
    for expected in ({(1, 101, "loaded")} | waiting, waiting):
        found = sync.load_fetched_details(store, fetched).collect()
        assert len(found) == len(expected) and {tuple(r)[:3] for r in found} == expected
        assert all((r.cpu_codename == "Alpha") == (r.outcome == "loaded") for r in found)
        assert store.read("crawl_pages").count() == 6
        assert store.read("cpu_model_details").count() == 2


def test_backfill_loads_what_paging_passed_over_once(spark):
    store = TableStore(spark, scratch_path(spark, "test-backfill"), base=_base(spark))
    # The same search page in two crawls, and as a latest listing, with a date long before any cutoff.
    landed = _fetched(spark, [(1, f"{HOST}/search?q=Other&page=3", SEARCH_PAGE), (2, f"{HOST}/v6/cpu?page=2", SEARCH_PAGE), (3, f"{HOST}/search?q=Gone&page=1", None)])
    added = sync.backfill_results(store, landed)
    rows = {tuple(r) for r in added.facts.select("cpu_result_id", "cpu_model_id", "system_id", "single_core_score").collect()}
    assert rows == {(101, 1, 3, 2100), (None, 2, 2, None)} and added.facts.count() == 2
    assert {r.system for r in added.systems.collect()} == {None, "Acme Box & Co"}
    reasons = {(r.page_id, r.reason) for r in store.read(sync.QUARANTINE).collect()}
    assert reasons >= {(1, "missing_model_span"), (1, "unparseable_date"), (3, "missing_html")}
    again = sync.backfill_results(store, landed)
    assert again.facts.isEmpty() and again.models.isEmpty() and again.systems.isEmpty()


def test_crawl_summary_counts_what_is_new_in_its_first_crawl(spark):
    first = _fetched(spark, [(1, f"{HOST}/search?q=Acme+X1&page=1", SEARCH_PAGE), (2, f"{HOST}/search?q=Acme+X1&page=2", None)])
    later = _fetched(spark, [(3, f"{HOST}/search?q=Acme+X1&page=1", SEARCH_PAGE), (4, f"{HOST}/processor-benchmarks", RANKING_PAGE)])
    later = later.withColumn("crawl_id", F.lit(10).cast("long"))
    row = (9, 2, 1, 10, 2, 1, 1, 2)
    assert spark_rows(crawls.crawl_summary(first)) == [row]
    assert sorted(spark_rows(crawls.crawl_summary(first.union(later)))) == [row, (10, 2, 0, 11, 2, 2, 0, 0)]
