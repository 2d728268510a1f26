import datetime as dt

from scoremart.operators import dimensions, incremental, profiles, rankings


def test_page_range_bounds(spark):
    terms = spark.createDataFrame([(1, "a", 5)], "crawl_id long, search_term string, total long")
    pages = lambda **kw: sorted(r.page_no for r in rankings.page_range(terms, **kw).collect())
    assert pages(start=0, cap=3) == [1, 2, 3]
    assert pages(start=0, cap=0) == [1, 2, 3, 4, 5]
    assert pages(start=2, end=4) == [2, 3, 4]
    assert pages(start=6) == []


def test_cutoff_filter_stops_at_first_losing_page(spark):
    cutoffs = spark.createDataFrame([("t", dt.datetime(2024, 1, 10))], "search_term string, cutoff timestamp_ntz")
    entries = spark.createDataFrame([
        (1, "t", 1, 1, "Jan 12, 2024"), (1, "t", 1, 2, None),
        (1, "t", 2, 1, "Jan 9, 2024"), (1, "t", 2, 2, "Jan 10, 2024"),
        (1, "t", 3, 1, "Jan 11, 2024"),
        (1, "other", 1, 1, "Jan 1, 2020"),
    ], "crawl_id long, search_term string, page_no long, position long, uploaded_text string")
    kept = incremental.cutoff_filter(entries, cutoffs).collect()
    got = sorted((r.search_term, r.page_no, r.position) for r in kept)
    assert got == [("other", 1, 1), ("t", 1, 1), ("t", 1, 2), ("t", 2, 2)]


def test_unparseable_date_stops_paging(spark):
    cutoffs = spark.createDataFrame([("t", dt.datetime(2024, 1, 1))], "search_term string, cutoff timestamp_ntz")
    entries = spark.createDataFrame([(1, "t", 1, 1, "not a date"), (1, "t", 2, 1, "Jan 5, 2024")],
                                    "crawl_id long, search_term string, page_no long, position long, uploaded_text string")
    assert incremental.cutoff_filter(entries, cutoffs).count() == 0


def test_upsert_assigns_in_name_order_after_max(spark):
    stored = spark.createDataFrame([(7, "A")], "cpu_model_id long, cpu_model string")
    candidates = spark.createDataFrame([("A",), ("C",), ("B",), ("B",)], "cpu_model string")
    added = dimensions.upsert_rows(candidates, "cpu_model", stored, "cpu_model_id", "cpu_model")
    assert sorted(tuple(r) for r in added.collect()) == [(8, "B"), (9, "C")]


def test_upsert_null_name_first_and_null_safe(spark):
    stored = spark.createDataFrame([], "cpu_model_id long, cpu_model string")
    candidates = spark.createDataFrame([("b",), (None,), ("a",)], "cpu_model string")
    added = dimensions.upsert_rows(candidates, "cpu_model", stored, "cpu_model_id", "cpu_model")
    assert sorted(added.collect(), key=lambda r: r.cpu_model_id) == \
        [(1, None), (2, "a"), (3, "b")]
    again = dimensions.new_names(candidates, "cpu_model", added, "cpu_model")
    assert again.count() == 0


def test_encode_prefers_smallest_id(spark):
    dim = spark.createDataFrame([(5, "X"), (3, "X"), (4, None)], "id long, name string")
    rows = spark.createDataFrame([("X",), (None,)], "n string")
    got = sorted(dimensions.encode(rows, "n", dim, "id", "name").collect(), key=lambda r: r.id)
    assert [r.id for r in got] == [3, 4]


def test_merge_rankings_takes_single_core_row_even_when_null(spark):
    rows = spark.createDataFrame([
        (1, 1, "single-core", 1, "A", None, 8, 100),
        (1, 1, "multi-core", 1, "A", "4 GHz", 16, 900),
        (1, 1, "multi-core", 2, "B", "3 GHz", 4, 500),
    ], "page_id long, crawl_id long, section string, position long, cpu_model string, frequency string,"
       " cores long, score long")
    got = {r.cpu_model: r for r in rankings.merge_rankings(rows).collect()}
    assert (got["A"].frequency, got["A"].cores, got["A"].single_core_score, got["A"].multi_core_score) == \
        (None, 8, 100, 900)
    assert (got["B"].frequency, got["B"].single_core_score) == ("3 GHz", None)


def test_last_row_wins(spark):
    rows = spark.createDataFrame([(1, "single-core", 1, "A", 10), (1, "single-core", 3, "A", 30),
                                  (1, "multi-core", 2, "A", 20)],
                                 "page_id long, section string, position long, cpu_model string, score long")
    got = sorted((r.section, r.score) for r in rankings.last_row_wins(rows).collect())
    assert got == [("multi-core", 20), ("single-core", 30)]


def test_dedupe_and_not_stored_are_null_safe(spark):
    facts = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a long, b string")
    assert incremental.dedupe(facts).count() == 2
    batch = spark.createDataFrame([(1, None), (3, None)], "a long, b string")
    fresh = incremental.not_stored(batch, facts, ["a", "b"])
    assert [tuple(r) for r in fresh.collect()] == [(3, None)]


_FACTS = ("cpu_result_id long, cpu_model_id long, uploaded timestamp_ntz, platform string, "
          "single_core_score long, multi_core_score long")


def test_score_outliers_brute_force(spark):
    day = dt.datetime(2024, 3, 5)
    rows = [(i, 1, day, "Linux", 1000, 5000) for i in range(20)] + [(20, 1, day, "Linux", 9000, 5000)]
    rows += [(30 + i, 2, day, "Linux", 700, None) for i in range(10)]  # constant scores
    rows += [(40 + i, None, None, None, 100, 100) for i in range(12)] + [(52, None, None, None, 100, 9000)]
    facts = spark.createDataFrame(rows, _FACTS)
    got = sorted((r.cpu_result_id, r.cpu_model_id) for r in profiles.score_outliers(facts).collect())

    def brute():
        out = []
        for model in {r[1] for r in rows}:
            group = [r for r in rows if r[1] == model]
            for col in (4, 5):
                vals = [r[col] for r in group if r[col] is not None]
                mean = sum(vals) / len(vals) if vals else None
                sd = (sum((v - mean) ** 2 for v in vals) / len(vals)) ** 0.5 if vals else None
                for r in group:
                    if sd and r[col] is not None and abs(r[col] - mean) / sd > 3:
                        out.append((r[0], r[1]))
        return sorted(set(out), key=lambda t: t[0])

    assert got == brute() == [(20, 1), (52, None)]


def test_platform_share_and_monthly_scores(spark):
    rows = [(1, 1, dt.datetime(2024, 1, 3), "Linux", 10, 20), (2, 1, dt.datetime(2024, 1, 30), "Windows", 30, None),
            (3, 1, dt.datetime(2024, 2, 1), "Windows", None, 40), (4, 1, None, None, 50, 60)]
    facts = spark.createDataFrame(rows, _FACTS)
    shares = {(r.platform, r.results, r.share) for r in profiles.platform_share(facts).collect()}
    assert shares == {("Linux", 1, 0.25), ("Windows", 2, 0.5), (None, 1, 0.25)}
    months = {(r.month, r.results, r.mean_single_core_score, r.max_multi_core_score)
              for r in profiles.monthly_scores(facts).collect()}
    assert months == {(dt.date(2024, 1, 1), 2, 20.0, 20), (dt.date(2024, 2, 1), 1, None, 40), (None, 1, 50.0, 60)}
