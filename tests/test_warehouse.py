"""Table copies, name resolution, audits, rankings and the fetch plan on small tables made up for the tests."""

import datetime as dt
from collections import defaultdict

import pytest

from scoremart import schemas
from scoremart.operators import audit, performance
from scoremart.plans import fetch, names
from scoremart.session import scratch_path
from scoremart.sources.copy import ParquetSource, copy_tables
from scoremart.sources.store import TableStore

DAY = dt.datetime(2025, 3, 1)
WORKLOADS = schemas.RECORD_FIELDS["single_core_benchmarks"]


def _fact(result_id, model, system, single=100, multi=200, platform="Linux"):
    return (result_id, "3000 MHz", 8, DAY, platform, single, multi, model, system)


def _facts(spark, rows):
    return spark.createDataFrame(rows, schemas.TABLES["cpu_model_results"])


def _details(spark, rows):
    """Detail rows from (result id, model id, {workload: single-core score text})."""
    full = []
    for result_id, model, scores in rows:
        record = None if scores is None else tuple((scores[w], "d") if w in scores else None for w in WORKLOADS)
        full.append((result_id, "t", DAY, 1, model, "c", 1, 1, None, None, None, record, None))
    return spark.createDataFrame(full, schemas.TABLES["cpu_model_details"])


def _names(spark, rows):
    return spark.createDataFrame(rows, "cpu_model_id long, cpu_model string")


def _rankings(spark, ranked):
    return spark.createDataFrame([(n, None, None, 1, 1) for n in ranked], schemas.TABLES["cpu_model_benchmarks"])


def test_copy_keeps_going_and_leaves_other_targets(spark):
    source = scratch_path(spark, "copy-source")
    nested = spark.sql("SELECT 1L AS id, named_struct('a', array(1, NULL)) AS record UNION ALL SELECT 1L, named_struct('a', array(1, NULL)) UNION ALL SELECT NULL, NULL")
    nested.write.parquet(f"{source}/nested.parquet")
    spark.range(5).write.parquet(f"{source}/numbers.parquet")
    spark.range(3).write.parquet(f"{source}/quiet.parquet")
    store = TableStore(spark, scratch_path(spark, "copy-target"))
    for table in ("nested", "quiet", "wrong"):
        store.schemas[table] = spark.range(1).schema
        store.append(table, spark.range(100, 102))
    wanted = [("missing", None), ("nested", None), ("quiet", "id > 7"), ("numbers", "id % 2 = 0 AND nullif(id, 2) > -1"), ("wrong", "id > 0"), ("quiet", "no_such_column = 1")]
    expected = {("missing", "failed", 0), ("nested", "copied", 3), ("quiet", "empty", 0), ("numbers", "copied", 2), ("wrong", "failed", 0), ("quiet", "failed", 0)}
    for _ in range(2):
        assert {tuple(r) for r in copy_tables(ParquetSource(source), store, wanted).collect()} == expected
        assert store.read("nested").schema.simpleString() == nested.schema.simpleString()
        assert store.read("nested").exceptAll(nested).isEmpty() and store.read("nested").count() == 3
        assert sorted(r.id for r in store.read("numbers").collect()) == [0, 4]
        for table in ("quiet", "wrong"):
            assert sorted(r.id for r in store.read(table).collect()) == [100, 101]


def test_names_resolve_to_the_smallest_id(spark):
    held = [(5, "Rion 7"), (2, "RION  7"), (3, " rion 7 "), (4, "Other"), (4, "rion 7"), (6, None), (7, " "), (8, "ÆRION"), (9, "ærion"), (9, None)]
    store = TableStore(spark, scratch_path(spark, "names"))
    store.replace("cpu_model_names", _names(spark, held))
    store.replace("cpu_model_benchmarks", _rankings(spark, ["rIon 7", "Unheard"]))
    facts = [_fact(i, model, 1) for i, (model, _) in enumerate(held)] + [_fact(1, 5, 1), _fact(1, 5, 1), _fact(50, 99, 1)]
    store.replace("cpu_model_results", _facts(spark, facts))
    store.replace("cpu_model_details", _details(spark, [(1, 3, {"Clang": "7"}), (2, 4, None)]))
    moved = {5: 2, 3: 2, 9: 8}
    expected = {"Rion 7": 2, "RION  7": 2, " rion 7 ": 2, "rion 7": 2, "rIon 7": 2, "Other": 4, "ÆRION": 8, "ærion": 8, "Unheard": None}
    details = [(r.cpu_result_id, moved.get(r.cpu_model_id, r.cpu_model_id), r.single_core_benchmarks) for r in store.read("cpu_model_details").collect()]
    for _ in range(2):
        assert {r.cpu_model: r.cpu_model_id for r in names.resolve_model_names(store).collect()} == expected
        found = sorted((tuple(r) for r in store.read("cpu_model_results").collect()), key=repr)
        assert found == sorted((row[:7] + (moved.get(row[7], row[7]), row[8]) for row in facts), key=repr)
        assert sorted((r.cpu_result_id, r.cpu_model_id, r.single_core_benchmarks) for r in store.read("cpu_model_details").collect()) == sorted(details)
        assert len(store.segment_paths("cpu_model_results")) == len(store.segment_paths("cpu_model_details")) == 2


def test_every_check_of_the_audit_counts_its_violation(spark):
    facts = [_fact(1, 1, 1), _fact(1, 1, 1), _fact(1, 1, 1), _fact(2, 1, 1), _fact(2, 1, 1, single=7), _fact(None, 1, 1), _fact(None, 1, 2), _fact(4, 77, 1), _fact(5, 1, None)]
    models = [(1, "A"), (1, "A"), (1, None), (2, "A"), (3, "B")]
    systems = spark.createDataFrame([(1, "S"), (2, "S"), (2, "T"), (2, "T"), (2, "T")], "system_id long, system string")
    found = audit.warehouse_audit(_facts(spark, facts), _names(spark, models), systems, _rankings(spark, ["A", "a", "C"]), _details(spark, [(1, 1, None), (9, 1, None), (1, 88, None)]))
    assert {r.check_name: r.violations for r in found.collect()} == {
        "repeated_results": 2, "conflicting_results": 1, "results_without_model": 1, "results_without_system": 1, "details_without_model": 1, "details_without_result": 1,
        "repeated_models": 1, "shared_model_ids": 1, "split_model_names": 1, "repeated_systems": 2, "shared_system_ids": 1, "split_system_names": 1, "unknown_rankings": 2,
    }
    empty = [frame.limit(0) for frame in (_facts(spark, facts), _names(spark, models), systems, _rankings(spark, ["A"]), _details(spark, [(1, 1, None)]))]
    counts = [r.violations for r in audit.warehouse_audit(*empty).collect()]
    assert counts == [0] * 13


def test_equal_means_share_a_rank(spark):
    scores = {1: ["1,000", "1002"], 2: ["1001"], 3: ["1001", "x"], 4: ["5"], 5: ["2000"], 6: [None, "n/a"]}
    rows = [(i, model, {"Clang": text, WORKLOADS[0]: "+7"}) for model, texts in scores.items() for i, text in enumerate(texts)] + [(1, 8, None)]
    found = performance.workload_ranking(_details(spark, rows), _names(spark, [(1, "b"), (1, "a"), (1, None), (4, None)]))
    ranks = defaultdict(dict)
    for r in found.collect():
        assert r.section == "single-core" and r.cpu_model == ("a" if r.cpu_model_id == 1 else None)
        ranks[r.workload][r.cpu_model_id] = (r.mean_score, r.model_rank)
    assert ranks["Clang"] == {5: (2000.0, 1), 1: (1001.0, 2), 2: (1001.0, 2), 3: (1001.0, 2), 4: (5.0, 5)}
    assert ranks[WORKLOADS[0]] == {model: (7.0, 1) for model in scores}


def test_scaling_one_model_changes_no_ratio(spark):
    scores = [(1, 1, 100), (1, 1, 120), (1, 2, 80), (1, 2, None), (2, 1, 40), (2, 3, 60), (3, 3, 0), (3, 1, 0), (None, 3, 5)]
    systems = spark.createDataFrame([(1, "b"), (1, "a"), (2, None)], "system_id long, system string")

    def ratios(factor):
        facts = _facts(spark, [_fact(i, model, system, single if single is None or model != 1 else single * factor, single) for i, (model, system, single) in enumerate(scores)])
        return {r.system_id: tuple(r)[1:] for r in performance.system_performance(facts, systems).collect()}

    # Medians: model 1 has 100 of 80, 100, 120; model 2 has 40 of 40, 60; model 3 has 0.
    assert ratios(1) == {1: ("a", 4, pytest.approx((1 + 1.2 + 1) / 3), pytest.approx((1 + 1.2 + 1) / 3)), 2: (None, 2, pytest.approx(0.8), pytest.approx(0.8)), 3: (None, 3, pytest.approx(1.5), pytest.approx(1.5))}
    assert {k: v[2] for k, v in ratios(1000).items()} == pytest.approx({k: v[2] for k, v in ratios(1).items()})


def test_fetch_plan_lists_what_is_missing_or_broken(spark):
    def page(i, url, html, crawl=1, day=1):
        return (i, f"https://scores.example{url}", html, crawl, dt.datetime(2025, 1, day))

    def numbered(last):
        return f"<ul class='pagination'><li class='page-item'><a class='page-link'>1</a></li><li class='page-item'><a class='page-link'>{last}</a></li></ul>"

    tables = "<table class='system-table'><tr><td>Name</td><td>x</td></tr></table>"
    pages = spark.createDataFrame([
        page(1, "/search?q=A+b&page=1", numbered(9)), page(2, "/search?q=A+b&page=1", numbered(3), 2, 2), page(3, "/search?q=A+b&page=1", None, 3, 3),
        page(4, "/search?q=a+b&page=1", numbered(4)), page(5, "/v6/cpu/10", tables * 4), page(6, "/v6/cpu/20", tables), page(7, "/v6/cpu/30", None),
    ], schemas.CRAWL_PAGES)
    models = [(1, "A b"), (1, "A b"), (2, "C"), (3, "ARM"), (4, None)]
    facts = [_fact(10, 1, 1), _fact(20, 2, 1), _fact(30, 3, 1), _fact(5, 4, 1), _fact(50, 5, 1), _fact(20, 7, 1), _fact(None, 8, 1)]
    found = fetch.fetch_plan(pages, _names(spark, models), _facts(spark, facts), _details(spark, [(50, 5, None)])).collect()
    kinds = defaultdict(list)
    for r in found:
        kinds[r.kind].append((r.search_term, r.page_no, r.cpu_result_id))
    assert kinds["ranking"] == [(None, None, None)] and sorted(p for _, p, _ in kinds["latest"]) == list(range(1, 101))
    assert sorted(kinds["search"]) == [("A b", 1, None), ("A b", 2, None), ("A b", 3, None), ("C", 1, None)]
    assert sorted(r for *_, r in kinds["detail"]) == [5, 20, 30]
