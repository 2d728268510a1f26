"""Ranking-page operators: last row per name, merge of the two sections, page ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremart.sources.pages import LATEST_PAGE_TOTAL

SINGLE_SECTION, MULTI_SECTION = "single-core", "multi-core"


def last_row_wins(rows: DataFrame, keys=("page_id", "section", "cpu_model"), order: str = "position") -> DataFrame:
    """Per key, the row with the highest ``order`` value, all columns unchanged."""
    cols = rows.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
    return rows.groupBy(*keys).agg(best.alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_rankings(rows: DataFrame) -> DataFrame:
    """One row per (page, name) from the single-core and multi-core sections.

    Frequency and cores come from the single-core row whenever that row
    exists, even when NULL there; otherwise from the multi-core row.
    """
    def side(section: str, prefix: str) -> DataFrame:
        return rows.where(F.col("section") == section).select(
            "page_id", "cpu_model", F.lit(True).alias(f"{prefix}_present"),
            F.col("frequency").alias(f"{prefix}_frequency"), F.col("cores").alias(f"{prefix}_cores"),
            F.col("score").alias(f"{prefix}_score"))

    single, multi = side(SINGLE_SECTION, "s"), side(MULTI_SECTION, "m")
    merged = single.join(multi, ["page_id", "cpu_model"], "full_outer")
    from_single = F.coalesce(F.col("s_present"), F.lit(False))
    return merged.select(
        "page_id", "cpu_model",
        F.when(from_single, F.col("s_frequency")).otherwise(F.col("m_frequency")).alias("frequency"),
        F.when(from_single, F.col("s_cores")).otherwise(F.col("m_cores")).alias("cores"),
        F.col("s_score").alias("single_core_score"), F.col("m_score").alias("multi_core_score"))


def page_range(terms: DataFrame, start: int = 1, end: int | None = None, cap: int | None = None) -> DataFrame:
    """Expand (crawl_id, search_term, total) into the page numbers to fetch.

    Pages run from max(start, 1) to the smallest of end, total and cap that
    are given; a missing or non-positive cap means no cap. An empty range
    gives no rows (``sequence`` would count down otherwise).
    """
    lo = F.lit(max(start, 1)).cast("long")
    bounds = [F.col("total")]
    if end is not None:
        bounds.append(F.lit(end).cast("long"))
    if cap is not None and cap > 0:
        bounds.append(F.lit(cap).cast("long"))
    hi = F.least(*bounds) if len(bounds) > 1 else bounds[0]
    ranged = terms.where(lo <= hi).withColumn("page_no", F.explode(F.sequence(lo, hi)))
    return ranged.select("crawl_id", "search_term", "page_no")


def range_terms(page_counts: DataFrame, latest_crawls: DataFrame) -> DataFrame:
    """Searches with their total page count, plus the latest listing of each crawl."""
    searches = page_counts.groupBy("crawl_id", "search_term").agg(F.max("total_pages").alias("total"))
    latest = latest_crawls.select("crawl_id").distinct().select(
        "crawl_id", F.lit(None).cast("string").alias("search_term"),
        F.lit(LATEST_PAGE_TOTAL).cast("long").alias("total"))
    return searches.unionByName(latest)
