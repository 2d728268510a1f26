"""What processors are and how they move: a catalogue of specifications, and places before and after recent uploads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremart.operators.performance import SCORES, shared_ranks, smallest_names

_NUMBER = r"(\d+(?:\.\d+)?)"
_FREQUENCY = rf"(?i)^\s*{_NUMBER}\s*(GHz|MHz)\s*$"
_CACHE = rf"(?i)^\s*{_NUMBER}\s*(KB|MB)\s*(?:x\s*(\d+)\s*)?$"


def _count_of(text: Column, unit: str) -> Column:
    return F.regexp_extract(text, rf"(?i)(?:^|,)\s*(\d+)\s*{unit}s?\s*(?:,|$)", 1).try_cast("long")


def _megahertz(text: Column) -> Column:
    unit = F.when(F.upper(F.regexp_extract(text, _FREQUENCY, 2)) == "GHZ", 1000).otherwise(1)
    return F.regexp_extract(text, _FREQUENCY, 1).try_cast("double") * unit


def _kilobytes(text: Column) -> Column:
    unit = F.when(F.upper(F.regexp_extract(text, _CACHE, 2)) == "MB", 1024).otherwise(1)
    times = F.coalesce(F.regexp_extract(text, _CACHE, 3).try_cast("double"), F.lit(1.0))
    return F.regexp_extract(text, _CACHE, 1).try_cast("double") * unit * times


def specifications() -> dict[str, Column]:
    """Each specification as read from one cpu_info record, NULL where its text has another form."""
    info = F.col("cpu_info")
    return {
        "cores": _count_of(info["Topology"], "Core"),
        "threads": _count_of(info["Topology"], "Thread"),
        "base_mhz": _megahertz(info["Base Frequency"]),
        "max_mhz": _megahertz(info["Maximum Frequency"]),
        "l2_kb": _kilobytes(info["L2 Cache"]),
        "l3_kb": _kilobytes(info["L3 Cache"]),
        "package": F.nullif(F.regexp_replace(info["Package"], r"^\s+|\s+$", ""), F.lit("")),
    }


def _median(score: str, rows: str = "true") -> Column:
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN {rows} THEN {score} END)").cast("long")


def processor_catalogue(details: DataFrame, names: DataFrame, facts: DataFrame) -> DataFrame:
    """One row for each model with detail records: its specifications beside its median scores.

    Every specification comes from the newest record (greatest cpu_result_id) that gives it, so a record with gaps
    hides nothing that an older one tells.
    """
    read = details.select("cpu_model_id", "cpu_result_id", *[value.alias(name) for name, value in specifications().items()])
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct("cpu_result_id", c)))[c].alias(c) for c in specifications()]
    specs = read.groupBy("cpu_model_id").agg(*newest)
    medians = facts.groupBy("cpu_model_id").agg(*[_median(c).alias(f"median_{c}") for c in SCORES])
    out = specs.join(smallest_names(names, "cpu_model_id", "cpu_model"), "cpu_model_id", "left").join(medians, "cpu_model_id", "left")
    return out.select("cpu_model_id", "cpu_model", *specifications(), *[f"median_{c}" for c in SCORES])


def report_changes(facts: DataFrame, names: DataFrame, since: str) -> DataFrame:
    """Median scores and places of each model with uploads from ``since`` on, with and without those uploads.

    Places count all models, with one row for each, and come from one distributed sort over the four medians.
    """
    recent = F.coalesce(F.col("uploaded") >= F.lit(since).cast("timestamp_ntz"), F.lit(False))
    medians = {f"{when}median_{c}": _median(c, rows) for c in SCORES for when, rows in (("old_", "NOT recent"), ("", "true"))}
    rows = facts.select("cpu_model_id", *SCORES, recent.alias("recent")).groupBy("cpu_model_id")
    models = rows.agg(F.count_if("recent").alias("new_results"), *[m.alias(name) for name, m in medians.items()]).checkpoint()

    cells = F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("median")) for name in medians]))
    placed = shared_ranks(models.select("cpu_model_id", cells).where("median is not null"), ["measure"], "median", "place")
    ranks = {name: name.replace("median", "rank") for name in medians}
    places = placed.groupBy("cpu_model_id").agg(*[F.max(F.when(F.col("measure") == m, F.col("place"))).alias(r) for m, r in ranks.items()])
    changed = models.where("new_results > 0").join(places, "cpu_model_id", "left")
    named = changed.join(smallest_names(names, "cpu_model_id", "cpu_model"), "cpu_model_id", "left")
    columns = [f"{when}{kind}_{c}" for c in SCORES for kind in ("median", "rank") for when in ("old_", "")]
    return named.select("cpu_model_id", "cpu_model", "new_results", *columns)


# Reference SQL (DuckDB) over the tables registered under their own names.

_NAME_SQL = "(SELECT min(cpu_model) FROM cpu_model_names n WHERE n.cpu_model_id = m.cpu_model_id) AS cpu_model"


def _newest_sql(value: str, name: str) -> str:
    return f"(max({{'id': cpu_result_id, 'v': {value}}}) FILTER (WHERE {value} IS NOT NULL)).v AS {name}"


def _frequency_sql(field: str) -> str:
    text = f"lower(cpu_info['{field}'])"
    return (f"CASE WHEN regexp_full_match({text}, '\\s*[0-9]+(\\.[0-9]+)?\\s*[gm]hz\\s*') THEN "
            f"CAST(regexp_extract({text}, '[0-9.]+') AS DOUBLE) * CASE WHEN {text} LIKE '%ghz%' THEN 1000 ELSE 1 END END")


def _cache_sql(field: str) -> str:
    text = f"lower(cpu_info['{field}'])"
    return (f"CASE WHEN regexp_full_match({text}, '\\s*[0-9]+(\\.[0-9]+)?\\s*[km]b\\s*(x\\s*[0-9]+\\s*)?') THEN "
            f"CAST(regexp_extract({text}, '[0-9.]+') AS DOUBLE) * CASE WHEN {text} LIKE '%mb%' THEN 1024 ELSE 1 END "
            f"* coalesce(TRY_CAST(regexp_extract({text}, 'x\\s*([0-9]+)', 1) AS DOUBLE), 1) END")


def _count_sql(unit: str) -> str:
    return f"TRY_CAST(regexp_extract(lower(cpu_info['Topology']), '([0-9]+)\\s*{unit}', 1) AS BIGINT)"


PROCESSOR_CATALOGUE_SQL = f"""
WITH m AS (
  SELECT cpu_model_id, {_newest_sql(_count_sql("core"), "cores")}, {_newest_sql(_count_sql("thread"), "threads")},
         {_newest_sql(_frequency_sql("Base Frequency"), "base_mhz")}, {_newest_sql(_frequency_sql("Maximum Frequency"), "max_mhz")},
         {_newest_sql(_cache_sql("L2 Cache"), "l2_kb")}, {_newest_sql(_cache_sql("L3 Cache"), "l3_kb")},
         {_newest_sql("nullif(trim(cpu_info['Package']), '')", "package")}
  FROM cpu_model_details GROUP BY cpu_model_id
)
SELECT cpu_model_id, {_NAME_SQL}, m.* EXCLUDE (cpu_model_id),
       (SELECT quantile_disc(single_core_score, 0.5) FROM cpu_model_results r WHERE r.cpu_model_id = m.cpu_model_id),
       (SELECT quantile_disc(multi_core_score, 0.5) FROM cpu_model_results r WHERE r.cpu_model_id = m.cpu_model_id)
FROM m
"""


def report_changes_sql(since: str) -> str:
    """Reference SQL of the changes since a time."""
    old = f"FILTER (WHERE (uploaded >= TIMESTAMP '{since}') IS NOT TRUE)"
    medians = ", ".join(f"quantile_disc({c}, 0.5) {old} AS old_{c}, quantile_disc({c}, 0.5) AS {c}" for c in SCORES)

    def place(c: str) -> str:
        return f"CASE WHEN {c} IS NOT NULL THEN 1 + (SELECT count(*) FROM g WHERE g.{c} > m.{c}) END"

    shown = ", ".join(f"old_{c}, {c}, {place(f'old_{c}')}, {place(c)}" for c in SCORES)
    return f"""
WITH g AS (
  SELECT cpu_model_id, count(*) FILTER (WHERE uploaded >= TIMESTAMP '{since}') AS new_results, {medians}
  FROM cpu_model_results GROUP BY cpu_model_id
)
SELECT cpu_model_id, {_NAME_SQL}, new_results, {shown} FROM g m WHERE new_results > 0
"""


RECENT_SINCE = "2025-12-01 00:00:00"
REPORT_CHANGES_SQL = report_changes_sql(RECENT_SINCE)
