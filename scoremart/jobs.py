"""One function per job, reading its input tables from a folder.

Each takes ``(spark, folder)``, where ``folder`` holds ``<table>.parquet``
for every input table, and returns a lazy DataFrame. Jobs that write go
through a ``TableStore`` rooted below the session's checkpoint folder, with
the given folder as its read-only base, so the inputs are never modified.
Parameters that a scheduled run would pass (crawl, as_of, mode, ...) have
keyword arguments; the defaults documented on each job are what a plain
``job(spark, folder)`` call uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoremart import schemas
from scoremart.functions import batches, cleaning, records
from scoremart.operators import audit, catalogue, comparable, dimensions, incremental, performance, profiles, rankings, sequence, stats
from scoremart.plans import crawls, fetch, names
from scoremart.plans import report as report_plan
from scoremart.plans import sync
from scoremart.session import scratch_path
from scoremart.sources import extract, tables, text
from scoremart.sources import pages as pages_mod
from scoremart.sources.copy import ParquetSource, copy_tables
from scoremart.sources.pages import pages_of_kind
from scoremart.sources.store import TableStore
from scoremart.sources.tables import read_table
from scoremart.streaming import ingest


def _report_inputs(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "cpu_model_results"), read_table(spark, folder, "cpu_model_names"),
            read_table(spark, folder, "cpu_model_benchmarks"), read_table(spark, folder, "cpu_model_details"))


# -- report family ---------------------------------------------------------

def score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-model score report in published order."""
    return report_plan.score_report(*_report_inputs(spark, folder))


def report_join(spark: SparkSession, folder: str) -> DataFrame:
    """Per-model groups joined to names, codenames and ranking rows."""
    facts, names, rankings, details = _report_inputs(spark, folder)
    per_model = facts.groupBy("cpu_model_id").agg(F.count(F.lit(1)).alias("data_count"))
    joined = report_plan.report_join(per_model, names, rankings, stats.codename_by_model(details))
    return joined.select("cpu_model_id", "cpu_model", "cpu_codename", "benchmark_single_core_score",
                         "benchmark_multi_core_score", "data_count")


def report_order(spark: SparkSession, folder: str) -> DataFrame:
    """The report with its published position."""
    return report_plan.report_order(report_plan.report_rows(*_report_inputs(spark, folder)))


def report_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Display labels of the report columns; checked against the report's schema."""
    labels = report_plan.report_labels(spark)
    renamed = report_plan.with_labels(report_plan.report_rows(*_report_inputs(spark, folder)))
    if renamed.columns != report_plan.REPORT_LABELS:
        raise AssertionError("report columns and labels disagree")
    return labels


def display_strings(spark: SparkSession, folder: str) -> DataFrame:
    """The report as display text."""
    report = score_report(spark, folder)
    return report_plan.display_strings(report)


def refresh_stamp(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The report with its refresh stamp of the run time as_of, in UTC (default: now)."""
    as_of = as_of or dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0)
    return report_plan.refresh_stamp(score_report(spark, folder), as_of)


def score_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.score_stats(read_table(spark, folder, "cpu_model_results"))


def score_median(spark: SparkSession, folder: str) -> DataFrame:
    return stats.score_median(read_table(spark, folder, "cpu_model_results"))


def trimmed_means(spark: SparkSession, folder: str) -> DataFrame:
    return stats.trimmed_means(read_table(spark, folder, "cpu_model_results"))


def score_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return stats.score_ranks(read_table(spark, folder, "cpu_model_results"))


def round_scores(spark: SparkSession, folder: str) -> DataFrame:
    return report_plan.round_scores(read_table(spark, folder, "cpu_model_results"))


def codename_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return stats.codename_by_model(read_table(spark, folder, "cpu_model_details"))


def latest_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return stats.latest_by_model(read_table(spark, folder, "cpu_model_results"))


def monthly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and upload month: result count, mean and best of both scores."""
    return profiles.monthly_scores(read_table(spark, folder, "cpu_model_results"))


def platform_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and platform: result count and share of the model's results."""
    return profiles.platform_share(read_table(spark, folder, "cpu_model_results"))


def score_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Results more than three deviations from their model's mean on either score."""
    return profiles.score_outliers(read_table(spark, folder, "cpu_model_results"))


def workload_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and rank of each processor model on each workload."""
    return performance.workload_ranking(read_table(spark, folder, "cpu_model_details"), read_table(spark, folder, "cpu_model_names"))


def system_performance(spark: SparkSession, folder: str) -> DataFrame:
    """How far each system's results lie from what is typical for the same processor models."""
    return performance.system_performance(read_table(spark, folder, "cpu_model_results"), read_table(spark, folder, "system_names"))


def processor_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Specifications of each processor beside its typical scores."""
    facts, names, _, details = _report_inputs(spark, folder)
    return catalogue.processor_catalogue(details, names, facts)


def comparable_processors(spark: SparkSession, folder: str) -> DataFrame:
    """The five processors that perform most like each one."""
    facts, names, *_ = _report_inputs(spark, folder)
    return comparable.comparable_processors(facts, names)


def report_changes(spark: SparkSession, folder: str, since: str = catalogue.RECENT_SINCE) -> DataFrame:
    """How uploads since a time moved the typical scores and places of processors."""
    facts, names, *_ = _report_inputs(spark, folder)
    return catalogue.report_changes(facts, names, since)


def fact_projection(spark: SparkSession, folder: str) -> DataFrame:
    return stats.fact_projection(read_table(spark, folder, "cpu_model_results"))


def dimension_scan(spark: SparkSession, folder: str) -> DataFrame:
    return tables.dimension_scan(spark, folder)


# -- run parameters ---------------------------------------------------------

# as_of of a plain run: midnight UTC after the last weekly crawl of the data.
DEFAULT_AS_OF = "2026-01-01 00:00:00"


def latest_crawl(spark: SparkSession, folder: str, *kinds: str) -> int | None:
    """Newest crawl with a landed page of one of ``kinds`` (one scalar)."""
    scanned = pages_of_kind(read_table(spark, folder, "crawl_pages"), *kinds)
    return scanned.agg(F.max("crawl_id").alias("c")).first()["c"]


def work_store(spark: SparkSession, folder: str, label: str) -> TableStore:
    """A fresh store below the checkpoint folder, over the given tables."""
    return TableStore(spark, scratch_path(spark, label), base=folder)


# -- stats, worklists and dedup --------------------------------------------

def max_surrogate_id(spark: SparkSession, folder: str) -> DataFrame:
    """Highest id of each dimension, 0 when empty."""
    parts = []
    for dimension, (table, id_col, _) in tables.DIMENSIONS.items():
        frame = tables.read_if_exists(spark, folder, table)
        if frame is None:
            frame = spark.createDataFrame([], f"{id_col} bigint")
        parts.append(dimensions.max_surrogate_id(frame, id_col).select(
            F.lit(dimension).alias("dimension"), "max_id"))
    return parts[0].unionByName(parts[1])


def distinct_batch(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_entries").distinct()


def exclude_models(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.exclude_models(read_table(spark, folder, "cpu_model_names"))


def model_watermarks(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return incremental.model_watermarks(read_table(spark, folder, "cpu_model_names"),
                                        read_table(spark, folder, "cpu_model_results"), as_of)


def worklist_order(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    marks = model_watermarks(spark, folder, as_of)
    order = [F.col("cpu_model_id").asc_nulls_first(), F.col("cpu_model").asc_nulls_first(),
             F.col("last_uploaded").asc_nulls_first()]
    return sequence.with_positions(marks, order).select("position", "cpu_model_id", "cpu_model",
                                                         "last_uploaded")


def detail_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.detail_backlog(read_table(spark, folder, "cpu_model_results"),
                                      read_table(spark, folder, "cpu_model_details"))


def dedupe_results(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the facts with one copy of each distinct row; returns the new table."""
    store = work_store(spark, folder, "dedupe_results")
    store.replace("cpu_model_results", incremental.dedupe(store.read("cpu_model_results")))
    return store.read("cpu_model_results")


def delete_since(spark: SparkSession, folder: str, model: str | None = None, since=None) -> DataFrame:
    """Delete one named model's results uploaded at or after ``since``.

    Defaults: among names listed once, the model with the most result rows,
    from the first day of its newest upload month. Fails, changing nothing,
    when the name is listed more than once.
    """
    store = work_store(spark, folder, "delete_since")
    facts, names = store.read("cpu_model_results"), store.read("cpu_model_names")
    if model is None:
        once = (names.where(F.col("cpu_model").isNotNull()).groupBy("cpu_model")
                .agg(F.count(F.lit(1)).alias("k"), F.min("cpu_model_id").alias("cpu_model_id"))
                .where(F.col("k") == 1))
        top = (facts.groupBy("cpu_model_id").agg(F.count(F.lit(1)).alias("n"),
                                                 F.max("uploaded").alias("newest"))
               .join(once, "cpu_model_id").orderBy(F.desc("n"), "cpu_model").first())
        if top is None:
            return facts
        model = top["cpu_model"]
        if since is None and top["newest"] is not None:
            since = top["newest"].replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    matches = names.where(F.col("cpu_model") == model).select("cpu_model_id").collect()
    if len(matches) > 1:
        raise ValueError(f"model name {model!r} is listed {len(matches)} times")
    model_id = matches[0]["cpu_model_id"] if matches else None
    kept, hit = incremental.delete_since(facts, model_id, since or DEFAULT_AS_OF)
    deleted = facts.where(hit).count()
    print(f"delete_since: deleted {deleted} rows of {model!r}")
    store.replace("cpu_model_results", kept)
    return store.read("cpu_model_results")


def warehouse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Repeats, conflicts and broken references of the five warehouse tables."""
    tables_read = ["cpu_model_results", "cpu_model_names", "system_names", "cpu_model_benchmarks", "cpu_model_details"]
    return audit.warehouse_audit(*[read_table(spark, folder, table) for table in tables_read])


def resolve_model_names(spark: SparkSession, folder: str) -> DataFrame:
    """Gather results and details of spelling variants under one model id; returns each spelling's id."""
    return names.resolve_model_names(work_store(spark, folder, "resolve_model_names"))


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    facts = read_table(spark, folder, "cpu_model_results")
    details = read_table(spark, folder, "cpu_model_details").select(*schemas.DETAIL_SCALAR_COLUMNS)
    return facts.unionByName(details, allowMissingColumns=True)


def stringify_mixed(spark: SparkSession, folder: str) -> DataFrame:
    drafts = read_table(spark, folder, "detail_drafts").select(
        "cpu_result_id", F.lit("drafts").alias("source"), "views")
    details = read_table(spark, folder, "cpu_model_details").select(
        "cpu_result_id", F.lit("details").alias("source"), "views")
    return batches.unite(drafts, details)


# -- cleaning of listing entries and drafts ---------------------------------

_ENTRY_KEYS = ["crawl_id", "search_term", "page_no", "position"]


def split_cpu_info(spark: SparkSession, folder: str) -> DataFrame:
    entries = read_table(spark, folder, "listing_entries")
    info = cleaning.split_cpu_info("model_text")
    return entries.select(*_ENTRY_KEYS, "model_text", *[v.alias(k) for k, v in info.items()])


def clean_result_scores(spark: SparkSession, folder: str) -> DataFrame:
    entries = read_table(spark, folder, "listing_entries")
    return entries.select(*_ENTRY_KEYS, cleaning.result_score("single_core_text").alias("single_core_score"),
                          cleaning.result_score("multi_core_text").alias("multi_core_score"))


def result_id_from_url(spark: SparkSession, folder: str) -> DataFrame:
    entries = read_table(spark, folder, "listing_entries")
    return entries.select(*_ENTRY_KEYS, "href", cleaning.result_id_from_url("href").alias("cpu_result_id"))


def parse_listing_dates(spark: SparkSession, folder: str) -> DataFrame:
    entries = read_table(spark, folder, "listing_entries")
    return entries.select(*_ENTRY_KEYS, "uploaded_text", cleaning.listing_date("uploaded_text").alias("uploaded"))


def clean_detail_numbers(spark: SparkSession, folder: str) -> DataFrame:
    drafts = read_table(spark, folder, "detail_drafts")
    return drafts.select("cpu_result_id", "cpu_model_id",
                         *[cleaning.detail_number(c).alias(c) for c in ["views", "single_core_score",
                                                                        "multi_core_score"]])


def parse_detail_dates(spark: SparkSession, folder: str) -> DataFrame:
    drafts = read_table(spark, folder, "detail_drafts")
    return drafts.select("cpu_result_id", "cpu_model_id", F.col("upload_date").alias("upload_date_text"),
                         cleaning.detail_date("upload_date").alias("upload_date"))


def parse_records(spark: SparkSession, folder: str) -> DataFrame:
    parsed = records.parse_records(read_table(spark, folder, "detail_drafts"))
    return parsed.select("cpu_result_id", "cpu_model_id", *schemas.RECORD_COLUMNS)


def conform_details(spark: SparkSession, folder: str) -> DataFrame:
    return records.records_as_maps(records.conform_details(read_table(spark, folder, "detail_drafts")))


def unknown_detail_keys(spark: SparkSession, folder: str) -> DataFrame:
    return records.unknown_keys(records.parse_records(read_table(spark, folder, "detail_drafts")))


def records_to_json(spark: SparkSession, folder: str) -> DataFrame:
    return records.records_to_json(read_table(spark, folder, "cpu_model_details"))


# -- dimensions -------------------------------------------------------------

def _typed_entries(spark: SparkSession, folder: str) -> DataFrame:
    return extract.type_entries(read_table(spark, folder, "listing_entries"))


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    names = read_table(spark, folder, "cpu_model_names")
    added = dimensions.upsert_rows(_typed_entries(spark, folder), "cpu_model", names, "cpu_model_id", "cpu_model")
    return added.select("cpu_model", "cpu_model_id")


def dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Add unseen model and system names of the listing entries; returns the added rows."""
    store = work_store(spark, folder, "dimension_upsert")
    models, systems = sync.extend_dimensions(store, _typed_entries(spark, folder))
    return (models.select(F.lit("cpu_model").alias("dimension"), F.col("cpu_model_id").alias("id"),
                          F.col("cpu_model").alias("name"))
            .unionByName(systems.select(F.lit("system").alias("dimension"), F.col("system_id").alias("id"),
                                        F.col("system").alias("name"))))


def encode_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    store = work_store(spark, folder, "encode_dimensions")
    typed = _typed_entries(spark, folder)
    sync.extend_dimensions(store, typed)
    return sync.encode_rows(store, typed).select(*_ENTRY_KEYS, "cpu_model_id", "system_id")


def new_names(spark: SparkSession, folder: str) -> DataFrame:
    candidates = sync.all_model_names(read_table(spark, folder, "crawl_pages"))
    stored = read_table(spark, folder, "cpu_model_names").select(F.col("cpu_model").alias("_held")).distinct()
    return candidates.join(stored, F.col("cpu_model").eqNullSafe(F.col("_held")), "left_anti")


# -- pages and extraction ---------------------------------------------------

def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_pages")


def page_scan(spark: SparkSession, folder: str) -> DataFrame:
    return pages_mod.page_scan(_pages(spark, folder))


def extract_results(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_results(_pages(spark, folder))


def extract_page_count(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_page_count(_pages(spark, folder))


def extract_listing_names(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_listing_names(_pages(spark, folder))


def extract_ranking_names(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_ranking_names(_pages(spark, folder))


def extract_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_rankings(_pages(spark, folder))


def ranking_spec(spark: SparkSession, folder: str) -> DataFrame:
    return extract.ranking_spec(_pages(spark, folder))


def extract_detail_header(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_detail_header(_pages(spark, folder))


def extract_spec_tables(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_spec_tables(_pages(spark, folder))


def extract_workloads(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_workloads(_pages(spark, folder))


def page_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return extract.page_quarantine(_pages(spark, folder))


def last_row_wins(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.last_row_wins(extract.extract_rankings(_pages(spark, folder)))


def merge_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.merge_rankings(last_row_wins(spark, folder))


def all_model_names(spark: SparkSession, folder: str) -> DataFrame:
    return sync.all_model_names(_pages(spark, folder))


def page_range(spark: SparkSession, folder: str, start: int = 1, end: int | None = None,
               cap: int | None = None) -> DataFrame:
    """Pages to fetch per search term and crawl, and whether each was landed."""
    return crawls.landed_range(_pages(spark, folder), start, end, cap)


def crawl_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What each crawl landed, missed, rejected and newly found."""
    return crawls.crawl_summary(_pages(spark, folder))


def fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The pages that the next crawl has to fetch."""
    return fetch.fetch_plan(_pages(spark, folder), read_table(spark, folder, "cpu_model_names"),
                            read_table(spark, folder, "cpu_model_results"), read_table(spark, folder, "cpu_model_details"))


def cutoff_filter(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Listing entries kept by cutoff paging; unparseable dates are recorded as rejects."""
    entries = read_table(spark, folder, "listing_entries")
    sync.record_bad_dates(work_store(spark, folder, "cutoff_filter"), entries)
    cutoffs = incremental.term_cutoffs(model_watermarks(spark, folder, as_of))
    kept = incremental.cutoff_filter(entries, cutoffs)
    return kept.select("crawl_id", "search_term", "page_no", "position", "uploaded")


def attach_details(spark: SparkSession, folder: str) -> DataFrame:
    backlog = detail_backlog(spark, folder)
    return sync.attach_details(backlog, _pages(spark, folder))


# -- pipelines --------------------------------------------------------------

def sync_names(spark: SparkSession, folder: str, crawl_id: int | None = None) -> DataFrame:
    """Names appended for one crawl (default: the newest crawl with a latest or ranking page)."""
    crawl_id = latest_crawl(spark, folder, pages_mod.LATEST, pages_mod.RANKING) if crawl_id is None else crawl_id
    return sync.sync_names(work_store(spark, folder, "sync_names"), _pages(spark, folder), crawl_id)


def sync_rankings(spark: SparkSession, folder: str, crawl_id: int | None = None) -> DataFrame:
    """New ranking snapshot from one crawl (default: the newest crawl with a ranking page)."""
    crawl_id = latest_crawl(spark, folder, pages_mod.RANKING) if crawl_id is None else crawl_id
    return sync.sync_rankings(work_store(spark, folder, "sync_rankings"), _pages(spark, folder), crawl_id)


def sync_results(spark: SparkSession, folder: str, crawl_id: int | None = None,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """Facts appended from one crawl (default: the newest crawl with search pages)."""
    crawl_id = latest_crawl(spark, folder, pages_mod.SEARCH) if crawl_id is None else crawl_id
    store = work_store(spark, folder, "sync_results")
    return sync.sync_results(store, _pages(spark, folder), crawl_id, as_of).facts


def ingest_listing_entries(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    store = work_store(spark, folder, "ingest_listing_entries")
    return sync.ingest_listing_entries(store, read_table(spark, folder, "listing_entries"), as_of).facts


def sync_details(spark: SparkSession, folder: str) -> DataFrame:
    store = work_store(spark, folder, "sync_details")
    return records.records_as_maps(sync.sync_details(store, _pages(spark, folder)))


def load_fetched_details(spark: SparkSession, folder: str) -> DataFrame:
    """Take in fetched detail pages; returns the outcome for each processor that awaited details."""
    fetched = spark.read.schema(schemas.CRAWL_PAGES).parquet(f"{folder}/fetched_details.parquet")
    return sync.load_fetched_details(work_store(spark, folder, "load_fetched_details"), fetched)


def backfill_results(spark: SparkSession, folder: str) -> DataFrame:
    """Results on any landed page that the facts lacked."""
    return sync.backfill_results(work_store(spark, folder, "backfill_results"), _pages(spark, folder)).facts


def nested_append(spark: SparkSession, folder: str) -> DataFrame:
    store = work_store(spark, folder, "nested_append")
    return records.records_as_maps(sync.nested_append(store, read_table(spark, folder, "detail_drafts")))


def full_refresh(spark: SparkSession, folder: str, crawl_id: int | None = None,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    crawl_id = latest_crawl(spark, folder, pages_mod.SEARCH, pages_mod.LATEST,
                                        pages_mod.RANKING, pages_mod.DETAIL) if crawl_id is None else crawl_id
    store = work_store(spark, folder, "full_refresh")
    return sync.full_refresh(store, _pages(spark, folder), crawl_id, as_of)


def resumable_ingest(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stream every landed page through the results sync, crawl by crawl."""
    store = work_store(spark, folder, "resumable_ingest")
    checkpoint = scratch_path(spark, "resumable_ingest-stream")
    # As a pattern, the path may name a single file as well as a folder of part files.
    ingest.run_resumable_ingest(spark, store, f"{folder}/crawl_pages.parque[t]", checkpoint, as_of)
    return ingest.appended_facts(store)


# Tables of a plain copy, each with its optional row predicate: dimensions and details whole, results from late 2025 on.
COPIED_TABLES = [
    ("cpu_model_benchmarks", None),
    ("cpu_model_details", None),
    ("cpu_model_names", None),
    ("system_names", None),
    ("cpu_model_results", "uploaded >= TIMESTAMP_NTZ '2025-11-15 00:00:00'"),
]


def jdbc_copy_from_files(spark: SparkSession, folder: str, copied: list[tuple[str, str | None]] | None = None) -> DataFrame:
    """Copy listed tables from a folder of Parquet tables, as from a relational database, replacing their targets."""
    return copy_tables(ParquetSource(folder), work_store(spark, folder, "table_copy"), copied or COPIED_TABLES)


# -- sinks ------------------------------------------------------------------

def write_modes(spark: SparkSession, folder: str, mode: str = "fail") -> DataFrame:
    """Load the ranking snapshot into a new target table; returns the target."""
    store = TableStore(spark, scratch_path(spark, "write_modes"))
    store.write("cpu_model_benchmarks", read_table(spark, folder, "cpu_model_benchmarks"), mode)
    return store.read("cpu_model_benchmarks")


def report_export(spark: SparkSession, folder: str, header: bool = True) -> DataFrame:
    """Write the display form of the report in order, as text files with one header; returns the text read back."""
    path = scratch_path(spark, "report_export")
    text.write_in_order(report_plan.display_strings(score_report(spark, folder)), path, header)
    return text.read_in_order(spark, path, report_plan.REPORT_COLUMNS, header)


def publish_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Replace the published table with the labelled display report; returns its rows in order."""
    store = TableStore(spark, scratch_path(spark, "publish_report"))
    published = report_plan.published_table(score_report(spark, folder), as_of)
    store.schemas["published_report"] = published.schema
    store.replace("published_report", published)
    back = store.read("published_report").orderBy("_metadata.file_name", "_metadata.row_index")
    return back.toDF(*(report_plan.REPORT_COLUMNS + ["last_update"]))


def partitioned_export(spark: SparkSession, folder: str) -> DataFrame:
    facts = read_table(spark, folder, "cpu_model_results")
    names = read_table(spark, folder, "cpu_model_names")
    named = facts.join(names, "cpu_model_id", "left")
    return text.partitioned_export(named, read_table(spark, folder, "cpu_model_benchmarks"),
                                   scratch_path(spark, "partitioned_export"))
