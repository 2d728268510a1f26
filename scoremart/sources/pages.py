"""The landed-page source: page kind and URL parameters of each fetched page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEARCH, LATEST, DETAIL, RANKING, OTHER = "search", "latest", "detail", "ranking", "other"
LATEST_PAGE_TOTAL = 100  # the latest listing always has this many pages


def _query_value(url: Column, key: str) -> Column:
    return F.try_parse_url(url, F.lit("QUERY"), F.lit(key))


def page_kind(url: Column) -> Column:
    path = F.try_parse_url(url, F.lit("PATH"))
    return (F.when(path == "/search", F.lit(SEARCH))
            .when(path == "/v6/cpu", F.lit(LATEST))
            .when(path.rlike(r"^/v6/cpu/[0-9]+$"), F.lit(DETAIL))
            .when(path == "/processor-benchmarks", F.lit(RANKING))
            .otherwise(F.lit(OTHER)))


def search_term(url: Column) -> Column:
    """The q parameter, URL-decoded with '+' as a space."""
    return F.try_url_decode(_query_value(url, "q"))


def page_number(url: Column) -> Column:
    raw = _query_value(url, "page")
    return F.when(raw.rlike(r"^[0-9]+$"), raw.try_cast("long"))


def detail_result_id(url: Column) -> Column:
    path = F.try_parse_url(url, F.lit("PATH"))
    tail = F.substring_index(path, "/", -1)
    return F.when(page_kind(url) == DETAIL, tail.try_cast("long"))


def with_page_fields(pages: DataFrame) -> DataFrame:
    """Add kind, search_term, page_no and cpu_result_id derived from the URL."""
    url = F.col("url")
    return pages.withColumns({
        "kind": page_kind(url),
        "search_term": search_term(url),
        "page_no": page_number(url),
        "cpu_result_id": detail_result_id(url),
    })


def page_scan(pages: DataFrame) -> DataFrame:
    """One row per landed page with its kind and URL parameters."""
    return with_page_fields(pages).select("page_id", "crawl_id", "fetched_at", "kind",
                                          "search_term", "page_no", "cpu_result_id")


def pages_of_kind(pages: DataFrame, *kinds: str) -> DataFrame:
    """Landed pages of the given kinds that hold HTML, with their URL fields."""
    scanned = with_page_fields(pages)
    return scanned.where(F.col("kind").isin(*kinds) & F.col("html").isNotNull())


def newest_page_ids(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the page id with the newest fetch time, then the highest page id.

    Only the light columns are aggregated; the HTML is joined back afterwards.
    """
    best = F.max_by(F.col("page_id"), F.struct(F.col("fetched_at"), F.col("page_id")))
    return pages.groupBy(*keys).agg(best.alias("page_id"))


# Reference SQL (DuckDB) of the page scan over the landed pages.
PAGE_SCAN_SQL = """
WITH parts AS (
  SELECT *, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path,
         regexp_extract(url, '[?&]q=([^&#]*)', 1) AS q, regexp_matches(url, '[?&]q=') AS has_q,
         regexp_extract(url, '[?&]page=([^&#]*)', 1) AS page
  FROM crawl_pages
)
SELECT page_id, crawl_id, fetched_at,
       CASE WHEN path = '/search' THEN 'search' WHEN path = '/v6/cpu' THEN 'latest'
            WHEN regexp_full_match(path, '/v6/cpu/[0-9]+') THEN 'detail'
            WHEN path = '/processor-benchmarks' THEN 'ranking' ELSE 'other' END AS kind,
       CASE WHEN has_q THEN url_decode(replace(q, '+', ' ')) END AS search_term,
       CASE WHEN regexp_full_match(page, '[0-9]+') THEN TRY_CAST(page AS BIGINT) END AS page_no,
       CASE WHEN regexp_full_match(path, '/v6/cpu/[0-9]+')
            THEN TRY_CAST(regexp_extract(path, '[0-9]+$') AS BIGINT) END AS cpu_result_id
FROM parts
"""
