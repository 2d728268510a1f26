"""How complete each crawl is: which planned pages landed, and what its pages added."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremart.operators import rankings
from scoremart.sources import extract
from scoremart.sources.pages import LATEST, SEARCH, page_scan


def landed_range(pages: DataFrame, start: int = 1, end: int | None = None, cap: int | None = None) -> DataFrame:
    """Pages to fetch per search term and crawl, and whether each was landed."""
    scanned = page_scan(pages)
    terms = rankings.range_terms(extract.extract_page_count(pages), scanned.where(F.col("kind") == LATEST))
    wanted = rankings.page_range(terms, start, end, cap)
    landed = scanned.where(F.col("kind").isin(SEARCH, LATEST)).select(
        "crawl_id", F.when(F.col("kind") == SEARCH, F.col("search_term")).alias("_term"),
        F.col("page_no").alias("_page"), F.lit(True).alias("landed")).distinct()
    joined = wanted.join(landed, (wanted.crawl_id == landed.crawl_id)
                         & wanted.search_term.eqNullSafe(landed._term) & (wanted.page_no == landed._page), "left")
    return joined.select(wanted.crawl_id, "search_term", "page_no",
                         F.coalesce("landed", F.lit(False)).alias("landed"))


def crawl_summary(pages: DataFrame) -> DataFrame:
    """Per crawl: pages landed, failed and missing, entries read, items rejected, and results and models not seen before.

    A result or model is new in the lowest crawl that shows it, so later crawls never change earlier rows.
    """
    located = extract.located_entries(pages).checkpoint()
    entries = extract.type_entries(located.where("has_model_span")).select("crawl_id", "cpu_result_id", "cpu_model")
    rejects = reduce(DataFrame.unionByName, [
        extract.quarantine_entries(located), extract.quarantine_details(extract.located_details(pages)),
        extract.quarantine_rankings(extract.located_ranking_rows(pages))])
    items = rejects.select("page_id", "kind", "section", "position").distinct().join(pages.select("page_id", "crawl_id"), "page_id")

    def first_seen(column: str, name: str) -> DataFrame:
        first = entries.where(F.col(column).isNotNull()).groupBy(column).agg(F.min("crawl_id").alias("crawl_id"))
        return first.groupBy("crawl_id").agg(F.count(F.lit(1)).alias(name))

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("crawl_id").agg(F.count(F.lit(1)).alias(name))

    missing = landed_range(pages).where(~F.col("landed")).select("crawl_id", "search_term", "page_no").distinct()
    crawls = pages.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("pages"), F.count_if(F.col("html").isNull()).alias("failed_pages"))
    parts = [counted(missing, "missing_pages"), counted(entries, "entries"), counted(items, "rejected_items"),
             first_seen("cpu_result_id", "new_results"), first_seen("cpu_model", "new_models")]
    return reduce(lambda out, part: out.join(part, "crawl_id", "left"), parts, crawls).na.fill(0)
