"""What the next crawl has to fetch, told from what the warehouse lacks and which landed pages are usable."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremart.operators import dimensions, incremental
from scoremart.plans import sync
from scoremart.sources import extract
from scoremart.sources.pages import DETAIL, LATEST, LATEST_PAGE_TOTAL, RANKING, SEARCH, newest_page_ids, pages_of_kind


def search_page_counts(pages: DataFrame) -> DataFrame:
    """Number of result pages of each search term, from the newest landed first page of that term."""
    first = pages_of_kind(pages, SEARCH).where("page_no = 1 and search_term is not null")
    newest = newest_page_ids(first.select("search_term", "fetched_at", "page_id"), ["search_term"])
    chosen = pages.join(newest.select("page_id"), "page_id", "left_semi")
    return extract.extract_page_count(chosen).select("search_term", "total_pages")


def missing_details(pages: DataFrame, facts: DataFrame, details: DataFrame) -> DataFrame:
    """Result ids whose detail page is awaited and has not landed in usable form."""
    backlog = incremental.detail_backlog(facts, details).where("cpu_result_id is not null").checkpoint()
    attached = sync.attach_details(backlog, pages).checkpoint()
    usable = extract.extract_spec_tables(pages.join(attached.select("page_id"), "page_id", "left_semi"))
    done = attached.join(usable.select("page_id"), "page_id", "left_semi").select("cpu_result_id")
    return backlog.select("cpu_result_id").distinct().join(done, "cpu_result_id", "left_anti")


def fetch_plan(pages: DataFrame, names: DataFrame, facts: DataFrame, details: DataFrame) -> DataFrame:
    """Every page the next crawl has to fetch: kind, search_term, page_no and cpu_result_id, NULL where a kind has none.

    The ranking page and all latest-listing pages are always fetched; each worklist name is searched as far as its
    last search went; detail pages are fetched for processors without details, again if the landed page failed or is broken.
    """
    spark = pages.sparkSession

    def planned(rows: DataFrame, kind: str, **columns: Column) -> DataFrame:
        kinds = {"search_term": "string", "page_no": "long", "cpu_result_id": "long"}
        return rows.select(F.lit(kind).alias("kind"), *[columns.get(c, F.lit(None)).cast(t).alias(c) for c, t in kinds.items()])

    terms = dimensions.exclude_models(names).select(F.col("cpu_model").alias("search_term")).distinct()
    searches = terms.join(search_page_counts(pages), "search_term", "left")
    searches = searches.select("search_term", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.coalesce("total_pages", F.lit(1))))).alias("page_no"))
    return reduce(DataFrame.union, [
        planned(spark.range(1), RANKING),
        planned(spark.range(1, LATEST_PAGE_TOTAL + 1), LATEST, page_no=F.col("id")),
        planned(searches, SEARCH, search_term=F.col("search_term"), page_no=F.col("page_no")),
        planned(missing_details(pages, facts, details), DETAIL, cpu_result_id=F.col("cpu_result_id")),
    ])
