import datetime as dt

from pyspark.sql import functions as F

from scoremart.functions import batches, cleaning, records


def _one(spark, text, fn):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(fn("t").alias("v")).first()["v"]


def test_split_cpu_info_is_positional(spark):
    df = spark.createDataFrame([
        ("AMD Athlon 200GE\n3200 MHz\n(2 cores)",),
        ("Intel Xeon E5-2618L v3\n\n2294 MHz\n(8 cores)",),
        ("Acme X1\n(4 cores)",),
        ("  Solo  \r\n",),
        ("Acme\n1 GHz\n(1 core)",),
        ("Acme\n1 GHz\n(x cores)",),
        (None,),
    ], "t string")
    info = cleaning.split_cpu_info("t")
    rows = df.select(*[v.alias(k) for k, v in info.items()]).collect()
    assert tuple(rows[0]) == ("AMD Athlon 200GE", "3200 MHz", 2)
    assert tuple(rows[1]) == ("Intel Xeon E5-2618L v3", "2294 MHz", 8)
    assert tuple(rows[2]) == ("Acme X1", "(4 cores)", None)
    assert tuple(rows[3]) == ("Solo", None, None)
    assert rows[4].cores == 1
    assert rows[5].cores is None
    assert tuple(rows[6]) == (None, None, None)


def test_score_rules(spark):
    for text, want in [("12,345", 12345), ("-3", None), ("N/A", None), ("", None), (None, None), (" 7 ", 7)]:
        assert _one(spark, text, cleaning.result_score) == want
    for text, want in [("1,234", 1234), ("-3", -3), ("12.5", None), ("", None), ("N/A", None), (None, None)]:
        assert _one(spark, text, cleaning.detail_number) == want


def test_result_id_from_url(spark):
    assert _one(spark, "/v6/cpu/101", cleaning.result_id_from_url) == 101
    assert _one(spark, "/v6/cpu/abc", cleaning.result_id_from_url) is None
    assert _one(spark, None, cleaning.result_id_from_url) is None


def test_detail_dates_ignore_the_clock_changes_of_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, "March 8 2026 02:30 AM", cleaning.detail_date) == dt.datetime(2026, 3, 8, 2, 30)
        assert _one(spark, "November 1 2026 01:30 AM", cleaning.detail_date) == dt.datetime(2026, 11, 1, 1, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_dates(spark):
    assert _one(spark, "Feb 28, 2023\n\nsomeuser", cleaning.listing_date) == dt.datetime(2023, 2, 28)
    assert _one(spark, "September 3, 2023", cleaning.listing_date) == dt.datetime(2023, 9, 3)
    assert _one(spark, "2024-01-05", cleaning.listing_date) == dt.datetime(2024, 1, 5)
    assert _one(spark, "Feb 30, 2023", cleaning.listing_date) is None
    assert _one(spark, "—", cleaning.listing_date) is None
    assert _one(spark, "December 14 2025 04:30 AM", cleaning.detail_date) == dt.datetime(2025, 12, 14, 4, 30)
    assert _one(spark, "December 14 2025 12:05 PM", cleaning.detail_date) == dt.datetime(2025, 12, 14, 12, 5)
    assert _one(spark, "2025-13-40 10:00", cleaning.detail_date) is None
    assert _one(spark, "unknown", cleaning.detail_date) is None


def test_ranking_spec(spark):
    df = spark.createDataFrame([("Acme 3.0GHz 4.3 GHz (1 core)", "Acme 3.0GHz"), (" 2.0 GHz", None),
                                ("Name only", "Name only")], "cell string, link string")
    spec = cleaning.ranking_spec("cell", "link")
    rows = df.select(spec["frequency"].alias("f"), spec["cores"].alias("c")).collect()
    assert tuple(rows[0]) == ("4.3 GHz", 1)
    assert tuple(rows[2]) == (None, None)


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (0.5,), (-2.5,), (None,), (1.4999,)], "x double")
    assert [r.v for r in df.select(cleaning.round_half_away("x").alias("v")).collect()] == [3, 1, -3, None, 1]


def test_utc8_stamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.range(1).select(cleaning.utc8_stamp(F.to_timestamp_ntz(F.lit("2026-01-01 20:30:15.5"))).alias("s"))
        assert df.first()["s"] == "2026-01-02 04:30:15"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_records(spark):
    # Made-up record texts in the shapes drafts arrive in.
    texts = ['{"Model": "Acme", "Size": null}', "{'Model': 'Acme', 'Model ID': None}",
             '  {"Name": "\\u00c6rion"}  ', "junk", '{"Model": "Ac', "[1, 2]", "12", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.m for r in df.select(records.parse_record("t", "system_info").alias("m")).collect()]
    assert got[0] == {"Model": "Acme", "Size": None}
    assert got[1] == {"Model": "Acme", "Model ID": None}
    assert got[2] == {"Name": "Ærion"}
    assert got[3:] == [None, None, None, None, None]


def test_records_keep_their_text_and_last_values(spark):
    # Made-up record texts with what only one of the two notations allows.
    cases = {
        '{"Size": "size: None, x"}': {"Size": "size: None, x"},
        "{'Size': 'a: None, b', 'Type': None,}": {"Size": "a: None, b", "Type": None},
        "{'Size': 'a\\xa0b'}": {"Size": "a\xa0b"},
        '{"Size": "1", "Type": "t", "Size": "2"}': {"Size": "2", "Type": "t"},
        '{"Size": "1"} {"Size": "2"}': None,
        '{"Size": "1"}, {"Size": "2"}': None,
        "{'Size', 'Type'}": None,
        "{}": {},
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = {r.t: r.m for r in df.select("t", records.parse_record("t", "memory_info").alias("m")).collect()}
    assert got == cases


def test_workload_records_and_fit(spark):
    text = "{'Clang': {'score': '2050', 'description': '10.1 Klines/sec'}, 'Extra': {'score': '1'}}"
    df = spark.createDataFrame([(text,)], "t string")
    parsed = df.select(records.parse_record("t", "single_core_benchmarks").alias("m"))
    fitted = parsed.select(records.fit_record(F.col("m"), "single_core_benchmarks").alias("s")).first()["s"]
    assert fitted["Clang"]["score"] == "2050" and fitted["HDR"] is None


def test_stringify_mixed(spark):
    a = spark.createDataFrame([(1, "8"), (2, None)], "id long, v string")
    b = spark.createDataFrame([(3, 4), (4, None)], "id long, v long")
    rows = sorted(batches.unite(a, b).collect(), key=lambda r: r.id)
    assert [r.v for r in rows] == ["8", None, "4", None]


def test_union_keeps_repeats_and_fills_missing(spark):
    a = spark.createDataFrame([(1,), (2,)], "col long")
    b = spark.createDataFrame([(3, "x"), (3, "x")], "col long, other string")
    rows = batches.unite(a, b).collect()
    assert sorted(r.col for r in rows) == [1, 2, 3, 3]
    assert sum(r.other is None for r in rows) == 2
