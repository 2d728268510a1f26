"""The scheduled jobs: names, rankings, results and details syncs, and a full refresh.

Every job reads its tables from a ``TableStore``, writes dimensions before
the facts that reference them, and is idempotent: facts are appended only
when no stored row equals them on all nine columns, and names only when no
stored row holds them. Results loads also record the worklist and cutoffs
they start with and the names they add, and a repeated or resumed run uses those cutoffs again, together with those of
names that other jobs have added since. Replaying a
run (after a crash, or a replayed streaming batch) thus appends nothing. Reads taken at the start of a run are
snapshots of the segment folders present then, so cutoffs and lookups stay
fixed for the whole run even as the run appends.

Intermediate results that several writes consume (the located entries of a
crawl, for example) are checkpointed to the shared checkpoint folder: the
Python extraction runs once, and a lost executor cannot make a recomputation
disagree with what was already written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoremart import schemas
from scoremart.functions import cleaning, records
from scoremart.operators import dimensions, incremental, rankings
from scoremart.plans import report as report_plan
from scoremart.sources import extract
from scoremart.sources.pages import DETAIL, LATEST, RANKING, SEARCH, newest_page_ids, pages_of_kind, with_page_fields
from scoremart.sources.store import TableStore

QUARANTINE = "page_quarantine"
UNKNOWN_KEYS = "unknown_detail_keys"
BAD_DATES = "listing_entry_rejects"
RUN_STARTS = "run_starts"
START_CUTOFFS = "start_cutoffs"
RUN_NAMES = "run_names"


@dataclass
class LoadResult:
    """What one incremental load appended."""
    facts: DataFrame
    models: DataFrame
    systems: DataFrame


def append_unheld(store: TableStore, table: str, rows: DataFrame) -> None:
    """Append the distinct rows that the table does not hold yet, so that a replay adds none."""
    store.schemas.setdefault(table, rows.schema)
    store.append(table, rows.subtract(store.read(table)))


def record_rejects(store: TableStore, rejects: DataFrame) -> None:
    append_unheld(store, QUARANTINE, rejects)


def record_bad_dates(store: TableStore, entries: DataFrame) -> None:
    """Record listing entries whose upload date cannot be read."""
    append_unheld(store, BAD_DATES, incremental.bad_dates(entries))


def extend_dimensions(store: TableStore, rows: DataFrame, run: Run | None = None) -> tuple[DataFrame, DataFrame]:
    """Append unseen ``cpu_model`` and ``system`` names of ``rows``; return the added rows.

    A run that is given notes its model names before the dimension holds them.
    """
    added = []
    for table, id_col, name_col, row_col in [("cpu_model_names", "cpu_model_id", "cpu_model", "cpu_model"),
                                             ("system_names", "system_id", "system", "system")]:
        stored = store.read(table)
        unseen = dimensions.new_names(rows, row_col, stored, name_col).checkpoint(eager=True)
        if unseen.isEmpty():
            added.append(stored.limit(0).select(id_col, name_col))
            continue
        if run and name_col == "cpu_model":
            run.note_names(store, unseen)
        top = dimensions.max_surrogate_id(stored, id_col).first()["max_id"]
        new_rows = dimensions.assign_ids(unseen, top, id_col=id_col, name_col=name_col).select(id_col, name_col)
        store.append(table, new_rows)
        added.append(store.read_paths(table, store.written_since(table, -1)))
    return added[0], added[1]


def encode_rows(store: TableStore, rows: DataFrame) -> DataFrame:
    """Replace model and system names by ids from the stored dimensions."""
    with_model = dimensions.encode(rows, "cpu_model", store.read("cpu_model_names"), "cpu_model_id", "cpu_model")
    return dimensions.encode(with_model, "system", store.read("system_names"), "system_id", "system")


def keep_entries(entries: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Entries kept by cutoff paging, typed (lazy)."""
    paged = incremental.cutoff_filter(entries, cutoffs)
    return extract.type_entries(paged.drop("uploaded"))


def append_kept(store: TableStore, typed: DataFrame, stored_facts: DataFrame, run: Run | None = None) -> LoadResult:
    """Dimension upkeep, encoding and de-duplicated append of kept, typed entries."""
    models, systems = extend_dimensions(store, typed, run)
    encoded = encode_rows(store, typed)
    fresh = incremental.not_stored(encoded, stored_facts)
    segment = store.append("cpu_model_results", fresh)
    return LoadResult(store.read_paths("cpu_model_results", [segment]), models, systems)


def _empty_load(store: TableStore) -> LoadResult:
    return LoadResult(store.read("cpu_model_results").limit(0), store.read("cpu_model_names").limit(0),
                      store.read("system_names").limit(0))


def load_entries(store: TableStore, entries: DataFrame, cutoffs: DataFrame, stored_facts: DataFrame, run: Run) -> LoadResult:
    """Cutoff paging, typing, dimension upkeep, encoding and de-duplicated append.

    ``entries`` are located listing entries (crawl_id, search_term, page_no,
    position and the raw text fields), already limited to worklist terms.
    """
    typed = keep_entries(entries, cutoffs).checkpoint(eager=True)
    if typed.isEmpty():
        return _empty_load(store)
    return append_kept(store, typed, stored_facts, run)


@dataclass(frozen=True)
class Run:
    """A results load, told by what it loads and by as_of."""
    name: str
    as_of: str

    def note_names(self, store: TableStore, unseen: DataFrame) -> None:
        name = F.col(unseen.columns[0]).alias("search_term")
        store.append(RUN_NAMES, unseen.select(F.lit(self.name).alias("run"), F.lit(self.as_of).alias("as_of"), name))


class RunStarts:
    """The cutoff of every worklist name as it stood when each run first started.

    A run that is repeated or resumed takes its recorded cutoffs again, so that results and names which it or
    later runs added do not change what it loads. Runs that start with the same tables share one segment of cutoffs.
    """

    def __init__(self, store: TableStore, as_of):
        self.store, self.as_of, self.latest = store, as_of_text(as_of), None
        store.schemas[RUN_STARTS] = T.StructType.fromDDL("run string, as_of string, segment string")
        store.schemas[START_CUTOFFS] = T.StructType.fromDDL("search_term string, cutoff timestamp_ntz")
        store.schemas[RUN_NAMES] = T.StructType.fromDDL("run string, as_of string, search_term string")
        self.segments: dict[str, list[str]] = {}
        for row in store.read(RUN_STARTS).where(F.col("as_of") == self.as_of).collect():
            self.segments.setdefault(row["run"], []).append(row["segment"])

    def present_cutoffs(self, newest: DataFrame | None = None) -> DataFrame:
        """Cutoffs from the tables as they are now."""
        marks = incremental.model_watermarks(self.store.read("cpu_model_names"), self.store.read("cpu_model_results"), self.as_of, newest)
        return incremental.term_cutoffs(marks)

    def write(self, cutoffs: DataFrame) -> str:
        return self.store.append(START_CUTOFFS, cutoffs).rsplit("/", 1)[1]

    def started_with(self, run: str, newest: DataFrame | None = None) -> list[str]:
        """Where the run's cutoffs are: as recorded, or written from the present tables."""
        if run in self.segments:
            return self.segments[run]
        if self.latest is None:
            self.latest = self.write(self.present_cutoffs(newest))
        return [self.latest]

    def record(self, runs: list[str], segments: list[str]) -> None:
        """Note what the runs start with; call this before they change any table."""
        new = [(run, self.as_of, segment) for run in runs for segment in segments if segment not in self.segments.get(run, [])]
        if new:
            self.store.append(RUN_STARTS, self.store.spark.createDataFrame(new, self.store.schemas[RUN_STARTS]))
            for run, _, segment in new:
                self.segments.setdefault(run, []).append(segment)

    def read(self, segments: list[str]) -> DataFrame:
        paths = [p for p in self.store.segment_paths(START_CUTOFFS) if p.rsplit("/", 1)[1] in segments]
        return self.store.read_paths(START_CUTOFFS, paths)

    def tables_changed(self) -> None:
        self.latest = None


def start_cutoffs(store: TableStore, name: str, as_of) -> tuple[Run, DataFrame]:
    """Records the start of a run and returns its cutoffs.

    If it started before, it keeps the recorded cutoffs and adds those of names that came since, except the ones that it
    added itself. So a repeated run loads nothing new, while a name that another job added is searched.
    """
    starts = RunStarts(store, as_of)
    run = Run(name, starts.as_of)
    if name in starts.segments:
        own = store.read(RUN_NAMES).where((F.col("run") == name) & (F.col("as_of") == run.as_of)).select("search_term")
        known = starts.read(starts.segments[name]).select("search_term").union(own)
        since = starts.present_cutoffs().join(known, "search_term", "left_anti").checkpoint(eager=True)
        if not since.isEmpty():
            starts.record([name], [starts.write(since)])
    else:
        starts.record([name], starts.started_with(name))
    return run, starts.read(starts.segments[name])


def _crawl_run(crawl_id: int) -> str:
    return f"crawl {crawl_id}"


def _batch_run(entries: DataFrame) -> str:
    """A name that equal batches of entries share, whatever the order of their rows."""
    total = F.sum(F.xxhash64(*entries.columns).cast("decimal(38,0)"))
    found = entries.agg(F.count(F.lit(1)).alias("rows"), total.alias("total")).first()
    return f"{found['rows']} entries {found['total']}"


def ingest_listing_entries(store: TableStore, entries: DataFrame, as_of) -> LoadResult:
    """Load located listing entries of any crawls into the facts."""
    run, cutoffs = start_cutoffs(store, _batch_run(entries), as_of)
    facts = store.read("cpu_model_results")
    entries = entries.join(cutoffs, "search_term", "left_semi")
    record_bad_dates(store, entries)
    return load_entries(store, entries, cutoffs, facts, run)


def record_missing(store: TableStore, pages: DataFrame, *kinds: str) -> None:
    """Record the pages of the given kinds that landed without HTML."""
    record_rejects(store, extract.quarantine_missing(pages).where(F.col("kind").isin(*kinds)))


def backfill_results(store: TableStore, pages: DataFrame) -> LoadResult:
    """Load every result on landed search and latest-listing pages that the facts lack, whatever its upload date.

    Finds what incremental paging passed over, such as uploads that appeared late. A second run adds nothing.
    """
    record_missing(store, pages, SEARCH, LATEST)
    located = extract.located_entries(pages).checkpoint(eager=True)
    record_rejects(store, extract.quarantine_entries(located))
    typed = extract.type_entries(located.where(F.col("has_model_span")))
    return append_kept(store, typed, store.read("cpu_model_results"))


def sync_results(store: TableStore, pages: DataFrame, crawl_id: int, as_of) -> LoadResult:
    """Load one crawl's landed search pages into the facts."""
    run, cutoffs = start_cutoffs(store, _crawl_run(crawl_id), as_of)
    facts = store.read("cpu_model_results")
    landed = pages.where(F.col("crawl_id") == crawl_id)
    record_missing(store, landed, SEARCH)
    searches = pages_of_kind(landed, SEARCH).join(cutoffs, "search_term", "left_semi")
    located = extract.located_entries(searches, kinds=(SEARCH,)).checkpoint(eager=True)
    record_rejects(store, extract.quarantine_entries(located))
    return load_entries(store, located.where(F.col("has_model_span")), cutoffs, facts, run)


def sync_crawls_in_order(store: TableStore, located: DataFrame, as_of) -> None:
    """Results sync of every crawl in ``located``, ascending, as separate runs would.

    The entries are written in one folder per crawl, and a round reads the
    next crawls only. Their number doubles while none of them has a row to
    load, since such crawls change no table, and falls back to one after a
    load; so the work grows with the crawls, not with their square. The per-model newest uploads are advanced by what a crawl
    appended instead of being taken from all facts again.
    """
    located = located.where(F.col("has_model_span"))
    crawls = sorted(r["crawl_id"] for r in located.select("crawl_id").distinct().collect() if r["crawl_id"] is not None)
    if not crawls:
        return
    staged = store.spark.read.schema(located.schema).parquet(store.stage(located, "crawl_id"))
    newest = incremental.newest_uploads(store.read("cpu_model_results")).checkpoint(eager=True)
    starts = RunStarts(store, as_of)
    width = 1
    while crawls:
        segments = starts.started_with(_crawl_run(crawls[0]), newest)
        chosen = list(takewhile(lambda c: starts.started_with(_crawl_run(c), newest) == segments, crawls[:width]))
        cutoffs = starts.read(segments)
        entries = staged.where(F.col("crawl_id").isin(chosen)).join(cutoffs, "search_term", "left_semi")
        typed = keep_entries(entries, cutoffs).checkpoint(eager=True)
        first = typed.agg(F.min("crawl_id").alias("c")).first()["c"]
        done = chosen if first is None else chosen[:chosen.index(first) + 1]
        starts.record([_crawl_run(c) for c in done], segments)
        crawls = crawls[len(done):]
        if first is None:
            width *= 2
            continue
        width = 1
        loaded = append_kept(store, typed.where(F.col("crawl_id") == first), store.read("cpu_model_results"),
                             Run(_crawl_run(first), starts.as_of))
        newest = incremental.advance_uploads(newest, loaded.facts).checkpoint(eager=True)
        starts.tables_changed()


def all_model_names(pages: DataFrame) -> DataFrame:
    """Distinct (crawl_id, cpu_model) shown on latest-listing or ranking pages."""
    return extract.extract_listing_names(pages).unionByName(extract.extract_ranking_names(pages)).distinct()


def sync_names(store: TableStore, pages: DataFrame, crawl_id: int) -> DataFrame:
    """Append names seen on one crawl's listing and ranking pages; return them."""
    candidates = all_model_names(pages.where(F.col("crawl_id") == crawl_id)).checkpoint(eager=True)
    stored = store.read("cpu_model_names")
    added = dimensions.upsert_rows(candidates, "cpu_model", stored, "cpu_model_id", "cpu_model")
    added = added.checkpoint(eager=True)
    if not added.isEmpty():
        store.append("cpu_model_names", added)
    return added


def ranking_snapshot(ranking_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merged ranking rows of the given pages and their junk-score rejects."""
    located = extract.located_ranking_rows(ranking_pages).checkpoint(eager=True)
    rows = extract._named(located).where(~cleaning.ranking_score_is_junk("score_text"))
    typed = extract.type_ranking_rows(rows).select(*extract.RANKING_COLUMNS)
    merged = rankings.merge_rankings(rankings.last_row_wins(typed))
    return merged, extract.quarantine_rankings(located)


def sync_rankings(store: TableStore, pages: DataFrame, crawl_id: int) -> DataFrame:
    """Replace the ranking snapshot from one crawl's newest ranking page."""
    ranking = pages_of_kind(pages.where(F.col("crawl_id") == crawl_id), RANKING)
    chosen = newest_page_ids(ranking.select("page_id", "crawl_id", "fetched_at"), ["crawl_id"])
    page = pages.join(chosen.select("page_id"), "page_id", "left_semi")
    if page.isEmpty():
        return store.read("cpu_model_benchmarks")
    merged, rejects = ranking_snapshot(page)
    record_rejects(store, rejects)
    snapshot = merged.select(*[f.name for f in schemas.CPU_MODEL_BENCHMARKS.fields])
    segment = store.replace("cpu_model_benchmarks", snapshot)
    return store.read_paths("cpu_model_benchmarks", [segment])


def attach_details(backlog: DataFrame, pages: DataFrame) -> DataFrame:
    """Each backlog model with the newest landed detail page of its result."""
    detail = pages_of_kind(pages, DETAIL).select("page_id", "cpu_result_id", "fetched_at")
    candidates = detail.join(backlog.where(F.col("cpu_result_id").isNotNull()), "cpu_result_id")
    best = candidates.groupBy("cpu_model_id").agg(
        F.max_by(F.struct("cpu_result_id", "page_id"), F.struct("fetched_at", "page_id")).alias("_p"))
    return best.select("cpu_model_id", "_p.cpu_result_id", "_p.page_id")


def detail_records(located: DataFrame) -> DataFrame:
    """Cleaned detail rows (declared 13 columns) from located detail pages."""
    usable = located.where(F.col("system_tables") >= 4)
    return usable.select(
        "cpu_result_id", cleaning.strip("title").alias("title"),
        cleaning.detail_date("upload_date").alias("upload_date"),
        cleaning.detail_number("views").alias("views"),
        "cpu_model_id",
        F.try_element_at("cpu_info", F.lit("Codename")).alias("cpu_codename"),
        cleaning.detail_number(cleaning.strip("single_core_score")).alias("single_core_score"),
        cleaning.detail_number(cleaning.strip("multi_core_score")).alias("multi_core_score"),
        *[records.fit_record(F.col(c), c).alias(c) for c in schemas.RECORD_COLUMNS],
    )


def sync_details(store: TableStore, pages: DataFrame) -> DataFrame:
    """Append one cleaned detail row per backlog model that has a usable page."""
    backlog = incremental.detail_backlog(store.read("cpu_model_results"), store.read("cpu_model_details"))
    attached = attach_details(backlog, pages).checkpoint(eager=True)
    chosen = pages.join(attached.select("page_id"), "page_id", "left_semi")
    located = extract.located_details(chosen).drop("cpu_result_id").join(
        attached, "page_id").checkpoint(eager=True)
    record_rejects(store, extract.quarantine_details(located))
    unknown = records.unknown_keys(located.where(F.col("system_tables") >= 4))
    append_unheld(store, UNKNOWN_KEYS, unknown)
    segment = store.append("cpu_model_details", detail_records(located))
    return store.read_paths("cpu_model_details", [segment])


def load_fetched_details(store: TableStore, fetched: DataFrame) -> DataFrame:
    """Land freshly fetched detail pages, load the details still lacking, and tell what became of each awaited model.

    The outcome is loaded, broken (a page landed but gave no details), failed (only pages without HTML) or missing.
    A second run lands and loads nothing and lists the models that still wait.
    """
    backlog = incremental.detail_backlog(store.read("cpu_model_results"), store.read("cpu_model_details")).checkpoint(eager=True)
    store.append("crawl_pages", fetched.join(store.read("crawl_pages").select("page_id"), "page_id", "left_anti"))
    pages = store.read("crawl_pages")
    loaded = records.records_as_maps(sync_details(store, pages)).drop("cpu_result_id").withColumn("_loaded", F.lit(True))
    landed = with_page_fields(pages).where((F.col("kind") == DETAIL) & F.col("cpu_result_id").isNotNull())
    landed = landed.groupBy("cpu_result_id").agg(F.max(F.col("html").isNotNull()).alias("_read"))
    outcome = F.when(F.col("_loaded"), "loaded").when(F.col("_read"), "broken").when(~F.col("_read"), "failed").otherwise("missing")
    found = backlog.join(loaded, "cpu_model_id", "left").join(landed, "cpu_result_id", "left")
    shown = [f.name for f in schemas.CPU_MODEL_DETAILS.fields if f.name not in ("cpu_model_id", "cpu_result_id")]
    return found.select("cpu_model_id", "cpu_result_id", outcome.alias("outcome"), *shown)


def nested_append(store: TableStore, drafts: DataFrame) -> DataFrame:
    """Append cleaned drafts to the detail table; empty input writes nothing."""
    cleaned = records.conform_details(drafts)
    if cleaned.isEmpty():
        return store.read("cpu_model_details")
    store.append("cpu_model_details", cleaned)
    return store.read("cpu_model_details")


def full_refresh(store: TableStore, pages: DataFrame, crawl_id: int, as_of) -> DataFrame:
    """Names, rankings, results and details for one crawl, then the report."""
    sync_names(store, pages, crawl_id)
    sync_rankings(store, pages, crawl_id)
    sync_results(store, pages, crawl_id, as_of)
    sync_details(store, pages)
    return report_plan.score_report(store.read("cpu_model_results"), store.read("cpu_model_names"),
                                    store.read("cpu_model_benchmarks"), store.read("cpu_model_details"))


def as_of_text(as_of: dt.datetime | str) -> str:
    return as_of.strftime("%Y-%m-%d %H:%M:%S") if isinstance(as_of, dt.datetime) else as_of
