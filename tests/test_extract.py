"""Extraction from pages rendered in the test, and from the landed pages."""

from pyspark.sql import functions as F

from scoremart.plans import sync
from scoremart.sources import extract, pages
from scoremart.sources.tables import read_table

HOST = "https://scores.example"

# Made-up pages following the markup the extraction jobs expect.
SEARCH_PAGE = """<html><body><div class="row"><div class="col-12 col-lg-9">
<div>heading</div>
<div>
<div class="col-12 list-col"><div class="list-col-inner">
  <a href="/v6/cpu/101">Acme Box &amp; Co </a>
  <span class="list-col-model">Acme X1
    3200 MHz
    (8 cores)</span>
  <span class="list-col-subtitle">Uploaded</span><span>Feb 28, 2023

someone</span>
  <span class="list-col-subtitle">Platform</span><span> Linux </span>
  <span class="list-col-subtitle-score">Single-Core Score</span><span>2,100</span>
  <span class="list-col-subtitle-score">Multi-Core Score</span><span>N/A</span>
</div></div>
<div class="col-12 list-col"><div class="list-col-inner">
  <span class="list-col-subtitle">Uploaded</span><span>soon</span>
</div></div>
<div class="col-12 list-col"><div class="list-col-inner">
  <span class="list-col-model">Acme X2</span>
</div></div>
</div>
<ul class="pagination"><li class="page-item"><a class="page-link">1</a></li>
<li class="page-item"><a class="page-link"> 12 </a></li><li class="page-item"><a class="page-link">Next</a></li></ul>
</div></div></body></html>"""

RANKING_PAGE = """<div id="single-core"><table class="table"><tbody>
<tr><td class="name"><a>Acme X1</a> 3.2 GHz (8 cores)</td><td class="score">2,150</td></tr>
<tr><td class="name"> 2.0 GHz (4 cores)</td><td class="score">999</td></tr>
<tr><td class="name"><a>Acme X1</a> 3.3 GHz (8 cores)</td><td class="score">2,160</td></tr>
<tr><td class="name"><a>Junk</a></td><td class="score">12a</td></tr>
</tbody></table></div>
<div id="multi-core"><table class="table"><tbody>
<tr><td class="name"><a>Acme X2</a> 4 GHz</td><td class="score">9,000</td></tr>
</tbody></table></div>"""

DETAIL_PAGE = """<title> Acme Box </title>
<div class="score-container"><div class="score">2100</div><div class="score">12345</div></div>
<table class="system-table"><tbody>
  <tr><td class="system-name">Upload Date</td><td>December 14 2025 04:30 AM</td></tr>
  <tr><td class="system-name">Views</td><td>1,234</td></tr></tbody></table>
<table class="system-table"><tbody><tr><td>Model</td><td>Acme <b>Box</b></td></tr>
  <tr><td>Model</td><td>Acme Box 2</td></tr><tr><td>a</td><td>b</td><td>c</td></tr></tbody></table>
<table class="system-table"><tbody><tr><td>Codename</td><td>Alpha</td></tr></tbody></table>
<table class="system-table"><tbody><tr><td>Size</td><td>32 GB</td></tr></tbody></table>
<table class="benchmark-table"><tbody><tr><td class="name">Clang</td>
  <td class="score">2050 <br><span class="description">10.1 Klines/sec</span></td></tr>
  <tr><td class="name">HDR</td><td class="score">99</td></tr></tbody></table>"""


def _pages(spark):
    rows = [
        (1, f"{HOST}/search?q=Acme+X1&page=1", SEARCH_PAGE, 7),
        (2, f"{HOST}/processor-benchmarks", RANKING_PAGE, 7),
        (3, f"{HOST}/v6/cpu/101", DETAIL_PAGE, 7),
        (4, f"{HOST}/v6/cpu/102", "<title>x</title><table class='system-table'></table>", 7),
        (5, f"{HOST}/v6/cpu?page=3", None, 7),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, crawl_id long")
    return df.withColumn("fetched_at", F.lit("2025-01-01 00:00:00").cast("timestamp"))


def test_page_scan_kinds(spark):
    got = {r.page_id: r for r in pages.page_scan(_pages(spark)).collect()}
    assert (got[1].kind, got[1].search_term, got[1].page_no) == ("search", "Acme X1", 1)
    assert (got[3].kind, got[3].cpu_result_id) == ("detail", 101)
    assert (got[5].kind, got[5].page_no) == ("latest", 3)
    assert got[2].kind == "ranking"


def test_extract_results_rows(spark):
    rows = {r.position: r for r in extract.extract_results(_pages(spark)).collect()}
    assert set(rows) == {1, 3}
    first = rows[1]
    assert (first.cpu_result_id, first.system, first.cpu_model, first.frequency, first.cores) == \
        (101, "Acme Box & Co", "Acme X1", "3200 MHz", 8)
    assert (first.platform, first.single_core_score, first.multi_core_score) == ("Linux", 2100, None)
    assert str(first.uploaded) == "2023-02-28 00:00:00"
    assert (rows[3].cpu_result_id, rows[3].system, rows[3].uploaded) == (None, None, None)


def test_page_count_and_quarantine(spark):
    counts = extract.extract_page_count(_pages(spark)).collect()
    assert [r.total_pages for r in counts] == [12]
    reasons = sorted((r.page_id, r.reason, r.position) for r in extract.page_quarantine(_pages(spark)).collect())
    assert reasons == [(1, "missing_model_span", 2), (1, "unparseable_date", 2), (2, "bad_ranking_score", 4),
                       (4, "too_few_system_tables", None), (5, "missing_html", None)]


def test_rankings(spark):
    got = sorted((r.section, r.position, r.cpu_model, r.frequency, r.cores, r.score)
                 for r in extract.extract_rankings(_pages(spark)).collect())
    assert got == [("multi-core", 1, "Acme X2", "4 GHz", None, 9000),
                   ("single-core", 1, "Acme X1", "3.2 GHz", 8, 2150),
                   ("single-core", 3, "Acme X1", "3.3 GHz", 8, 2160)]


def test_detail_page(spark):
    header = extract.extract_detail_header(_pages(spark)).where("page_id = 3").first()
    assert (header.title, header.single_core_score, header.upload_date, header.views) == \
        ("Acme Box", "2100", "December 14 2025 04:30 AM", "1,234")
    spec = extract.extract_spec_tables(_pages(spark)).collect()
    assert [r.page_id for r in spec] == [3]
    assert spec[0].system_info == {"Model": "Acme Box 2"} and spec[0].cpu_codename == "Alpha"
    work = extract.extract_workloads(_pages(spark)).where("page_id = 3").first()
    assert work.single_core_benchmarks["Clang"] == ("2050", "10.1 Klines/sec")
    assert work.single_core_benchmarks["HDR"] == ("99", "")
    assert work.multi_core_benchmarks == {}


def test_truncated_page_keeps_complete_entries(spark):
    cut = SEARCH_PAGE[: SEARCH_PAGE.index("Acme X2")]
    entries = extract.located_entries(_pages(spark).where("page_id = 1").withColumn("html", F.lit(cut))).orderBy("position").collect()
    assert len(entries) == 3 and entries[2].model_text == ""


def test_names_on_listing_and_ranking_pages(spark):
    rows = [(1, f"{HOST}/v6/cpu?page=1", SEARCH_PAGE, 7), (2, f"{HOST}/v6/cpu?page=2", SEARCH_PAGE, 7), (3, f"{HOST}/processor-benchmarks", RANKING_PAGE, 7),
            (4, f"{HOST}/search?q=x&page=1", SEARCH_PAGE.replace("Acme X1", "Elsewhere"), 7), (5, f"{HOST}/processor-benchmarks", "<td class=name><a>No row</a></td>", 8)]
    landed = spark.createDataFrame(rows, "page_id long, url string, html string, crawl_id long").withColumn("fetched_at", F.lit("2025-01-01").cast("timestamp"))
    found = {f.__name__: sorted(map(tuple, f(landed).collect()), key=str) for f in (extract.extract_listing_names, extract.extract_ranking_names, sync.all_model_names)}
    assert found["extract_listing_names"] == [(7, "Acme X1"), (7, "Acme X2"), (7, None)]
    assert found["extract_ranking_names"] == [(7, "Acme X1"), (7, "Acme X2"), (7, "Junk")]
    assert found["all_model_names"] == [(7, "Acme X1"), (7, "Acme X2"), (7, "Junk"), (7, None)]


def test_landed_results_match_located_entries(spark, sf0001):
    """Entries located on the landed search pages type the same as the listing rule."""
    landed = read_table(spark, sf0001, "crawl_pages")
    got = extract.extract_results(landed)
    assert got.count() > 0
    assert got.where(F.col("cpu_model").isNull()).count() == 0
