"""Incremental-load building blocks: watermarks, backlogs, paging and dedup.

Incremental paging walks newest-first search results and stops at the
first page that loses an entry. The stop is a per-(crawl, term)
aggregate joined back to the entries, so every search is handled in one
distributed pass; the aggregate merges partials, so a hot term is fine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremart.functions import cleaning
from scoremart.operators import dimensions, stats
from scoremart.schemas import FACT_COLUMNS

LOOK_BACK_DAYS = 30  # look-back for models with no stored results


def ntz_literal(value: dt.datetime | str) -> Column:
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp_ntz(F.lit(value))


def newest_uploads(facts: DataFrame) -> DataFrame:
    """(cpu_model_id, last_uploaded) over facts with a model id."""
    return stats.latest_by_model(facts.where(F.col("cpu_model_id").isNotNull())).select(
        "cpu_model_id", "last_uploaded")


def advance_uploads(newest: DataFrame, appended: DataFrame) -> DataFrame:
    """Newest uploads after appending rows: merge without rescanning old facts."""
    return newest.unionByName(newest_uploads(appended)).groupBy("cpu_model_id").agg(
        F.max("last_uploaded").alias("last_uploaded"))


def model_watermarks(names: DataFrame, facts: DataFrame, as_of: dt.datetime | str,
                     newest: DataFrame | None = None) -> DataFrame:
    """Every worklist model with its newest stored upload, else as_of minus 30 days.

    ``newest`` may carry per-model newest uploads kept up to date by the
    caller instead of aggregating the facts again.
    """
    if newest is None:
        newest = newest_uploads(facts)
    latest = newest.select("cpu_model_id", F.col("last_uploaded").alias("_latest"))
    worklist = dimensions.exclude_models(names).select("cpu_model_id", "cpu_model")
    fallback = ntz_literal(as_of) - F.expr(f"INTERVAL {LOOK_BACK_DAYS} DAYS")
    joined = worklist.join(latest, "cpu_model_id", "left")
    return joined.select("cpu_model_id", "cpu_model",
                         F.coalesce("_latest", fallback).alias("last_uploaded"))


def term_cutoffs(watermarks: DataFrame) -> DataFrame:
    """Cutoff per search term: the earliest watermark of that exact name."""
    return watermarks.groupBy(F.col("cpu_model").alias("search_term")).agg(
        F.min("last_uploaded").alias("cutoff"))


def cutoff_filter(entries: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Entries kept by incremental paging against their term's cutoff.

    An entry loses when its first upload line is non-empty and is either not
    a date or before the cutoff. Per (crawl, term), pages before the first
    losing page are kept whole, that page keeps its non-losing entries, and
    later pages are dropped. Terms without a cutoff keep everything. Adds
    ``uploaded``, ``loses`` and ``bad_date``.
    """
    dated = entries.join(cutoffs, "search_term", "left").withColumns({
        "uploaded": cleaning.listing_date("uploaded_text"),
        "bad_date": cleaning.listing_date_is_bad("uploaded_text"),
    })
    dated = dated.withColumn(
        "loses", F.col("bad_date") | F.coalesce(F.col("uploaded") < F.col("cutoff"), F.lit(False)))
    stops = dated.groupBy("crawl_id", "search_term").agg(
        F.min(F.when(F.col("loses"), F.col("page_no"))).alias("_stop"))
    kept = dated.join(stops, ["crawl_id", "search_term"]).where(
        F.col("_stop").isNull() | (F.col("page_no") < F.col("_stop"))
        | ((F.col("page_no") == F.col("_stop")) & ~F.col("loses")))
    return kept.drop("_stop", "cutoff")


def bad_dates(entries: DataFrame) -> DataFrame:
    """Listing entries whose upload line is neither empty nor a date, with that text."""
    bad = entries.where(cleaning.listing_date_is_bad("uploaded_text"))
    return bad.select("crawl_id", "search_term", "page_no", "position", "uploaded_text",
                      F.lit("unparseable_date").alias("reason"))


def detail_backlog(facts: DataFrame, details: DataFrame) -> DataFrame:
    """Models with results but no detail row, each with its highest result id.

    NULL ids are dropped on both sides first, so one NULL in the details does
    not empty the backlog.
    """
    latest = facts.where(F.col("cpu_model_id").isNotNull()).groupBy("cpu_model_id").agg(
        F.max("cpu_result_id").alias("cpu_result_id"))
    have = details.where(F.col("cpu_model_id").isNotNull()).select("cpu_model_id").distinct()
    return latest.join(have, "cpu_model_id", "left_anti")


def null_safe_match(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def not_stored(rows: DataFrame, stored: DataFrame, columns: list[str] = FACT_COLUMNS) -> DataFrame:
    """Distinct rows over ``columns`` that the stored table does not hold (NULL-safe).

    A stored row can only equal a batch row with the same upload time, so the
    stored side is first limited to uploads at or after the batch's earliest
    (or NULL). That predicate reaches the Parquet scan, which skips row groups
    of older uploads. Then only stored rows with a result id of the batch are
    compared, so that one old upload in the batch does not move all facts.
    """
    batch = rows.select(*columns).distinct().checkpoint(eager=True)
    held = stored.select(*columns)
    if "uploaded" in columns:
        earliest = batch.agg(F.min("uploaded").alias("lo")).first()["lo"]
        recent = F.col("uploaded").isNull()
        if earliest is not None:
            recent = recent | (F.col("uploaded") >= ntz_literal(earliest))
        held = held.where(recent)
    if stats.RESULT_ID in columns:
        ids = batch.select(F.col(stats.RESULT_ID).alias("_id")).distinct()
        held = held.join(ids, F.col(stats.RESULT_ID).eqNullSafe(F.col("_id")), "left_semi")
    return batch.join(held, null_safe_match(batch, held, columns), "left_anti")


def dedupe(facts: DataFrame) -> DataFrame:
    """One copy of each distinct row over all columns, NULL equal to NULL."""
    return facts.dropDuplicates()


def delete_since(facts: DataFrame, model_id: int | None, since: dt.datetime | str) -> tuple[DataFrame, Column]:
    """Facts without the given model's rows uploaded at or after ``since``.

    Returns the kept rows and the predicate of the removed ones. NULL upload
    times never match, so those rows stay.
    """
    if model_id is None:
        hit = F.lit(False)
    else:
        hit = F.coalesce((F.col("cpu_model_id") == F.lit(model_id))
                         & (F.col("uploaded") >= ntz_literal(since)), F.lit(False))
    return facts.where(~hit), hit


# Reference SQL (DuckDB) over the tables registered under their own names,
# for a run with as_of 2026-01-01 00:00:00.

MODEL_WATERMARKS_SQL = """
SELECT n.cpu_model_id, n.cpu_model,
       coalesce(l.last_uploaded, TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 30 DAY) AS last_uploaded
FROM cpu_model_names n
LEFT JOIN (SELECT cpu_model_id, max(uploaded) AS last_uploaded FROM cpu_model_results
           WHERE cpu_model_id IS NOT NULL GROUP BY cpu_model_id) l USING (cpu_model_id)
WHERE n.cpu_model IS NOT NULL AND n.cpu_model <> 'ARM'
"""

WORKLIST_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY cpu_model_id, cpu_model, last_uploaded) AS position, *
FROM ({MODEL_WATERMARKS_SQL}) w
"""

DETAIL_BACKLOG_SQL = """
SELECT cpu_model_id, max(cpu_result_id) AS cpu_result_id
FROM cpu_model_results
WHERE cpu_model_id IS NOT NULL
  AND cpu_model_id NOT IN (SELECT cpu_model_id FROM cpu_model_details WHERE cpu_model_id IS NOT NULL)
GROUP BY cpu_model_id
"""

DEDUPE_RESULTS_SQL = "SELECT DISTINCT * FROM cpu_model_results"

DISTINCT_BATCH_SQL = "SELECT DISTINCT * FROM listing_entries"

EXCLUDE_MODELS_SQL = "SELECT * FROM cpu_model_names WHERE cpu_model IS NOT NULL AND cpu_model <> 'ARM'"

CUTOFF_FILTER_SQL = f"""
WITH cutoffs AS (
  SELECT cpu_model AS search_term, min(last_uploaded) AS cutoff FROM ({MODEL_WATERMARKS_SQL}) w GROUP BY 1
),
dated AS (
  SELECT e.*, c.cutoff,
         regexp_replace(split_part(regexp_replace(e.uploaded_text, '^\\s+|\\s+$', '', 'g'), chr(10), 1),
                        '^\\s+|\\s+$', '', 'g') AS line
  FROM listing_entries e LEFT JOIN cutoffs c USING (search_term)
),
parsed AS (
  SELECT *, CAST(try_strptime(line, ['%b %d, %Y', '%B %d, %Y', '%Y-%m-%d']) AS TIMESTAMP) AS uploaded FROM dated
),
flagged AS (
  SELECT *, (coalesce(line, '') <> '' AND uploaded IS NULL) OR coalesce(uploaded < cutoff, false) AS loses
  FROM parsed
),
stops AS (
  SELECT crawl_id, search_term, min(CASE WHEN loses THEN page_no END) AS stop FROM flagged GROUP BY 1, 2
)
SELECT f.crawl_id, f.search_term, f.page_no, f.position, f.uploaded
FROM flagged f JOIN stops s USING (crawl_id, search_term)
WHERE s.stop IS NULL OR f.page_no < s.stop OR (f.page_no = s.stop AND NOT f.loses)
"""

# The registered deletion: among names listed once, the model with the most
# rows, from the first day of its newest upload month.
DELETE_SINCE_SQL = """
WITH once AS (
  SELECT cpu_model, min(cpu_model_id) AS cpu_model_id FROM cpu_model_names
  WHERE cpu_model IS NOT NULL GROUP BY cpu_model HAVING count(*) = 1
),
counts AS (
  SELECT cpu_model_id, count(*) AS n, max(uploaded) AS newest FROM cpu_model_results GROUP BY cpu_model_id
),
top AS (
  SELECT o.cpu_model_id, coalesce(date_trunc('month', c.newest), TIMESTAMP '2026-01-01 00:00:00') AS since
  FROM once o JOIN counts c USING (cpu_model_id) ORDER BY c.n DESC, o.cpu_model LIMIT 1
)
SELECT r.* FROM cpu_model_results r
WHERE NOT coalesce(r.cpu_model_id = (SELECT cpu_model_id FROM top)
                   AND r.uploaded >= (SELECT since FROM top), false)
"""
