"""How processors and machines perform against each other: workload rankings and system ratios.

Facts and details are combined map-side before any join, so a model or system holding a large share of the rows is
handled by many tasks. Only tables with one row per model, or per system and model, are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremart import schemas
from scoremart.functions import cleaning
from scoremart.operators import sequence, stats

SECTIONS = {"single-core": "single_core_benchmarks", "multi-core": "multi_core_benchmarks"}
SCORES = ["single_core_score", "multi_core_score"]


def smallest_names(names: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """One non-NULL name for each id, the first in binary order, so that joining names never multiplies rows."""
    return names.where(F.col(name_col).isNotNull()).groupBy(id_col).agg(F.min(name_col).alias(name_col))


def workload_scores(details: DataFrame) -> DataFrame:
    """Every readable workload score of the detail records: section, workload, cpu_model_id and score."""
    cells = [F.struct(F.lit(section).alias("section"), F.lit(workload).alias("workload"), F.col(record)[workload]["score"].alias("text"))
             for section, record in SECTIONS.items() for workload in schemas.RECORD_FIELDS[record]]
    rows = details.select("cpu_model_id", F.inline(F.array(*cells)))
    return rows.select("section", "workload", "cpu_model_id", cleaning.detail_number("text").alias("score")).where(F.col("score").isNotNull())


def shared_ranks(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: 1 plus the number of rows of the same group with a greater value; equal values share a rank.

    Positions come from a range-partitioned sort, so no group is ranked by one task.
    """
    placed = sequence.with_group_positions(rows, keys, [F.col(value).desc()], name)
    firsts = placed.groupBy(*keys, value).agg(F.min(name).alias(name))
    return rows.join(firsts, [*keys, value])


def workload_ranking(details: DataFrame, names: DataFrame) -> DataFrame:
    """Mean score and rank of each model on each single-core and multi-core workload."""
    means = workload_scores(details).groupBy("section", "workload", "cpu_model_id").agg(F.avg("score").alias("mean_score")).checkpoint()
    ranked = shared_ranks(means, ["section", "workload"], "mean_score", "model_rank")
    named = ranked.join(smallest_names(names, "cpu_model_id", "cpu_model"), "cpu_model_id", "left")
    return named.select("section", "workload", "cpu_model_id", "cpu_model", "mean_score", "model_rank")


def system_performance(facts: DataFrame, systems: DataFrame) -> DataFrame:
    """Per system, its results and the average ratio of their scores to the median of their processor model.

    Scores are summed by system and model first. A ratio of 1 is typical; models with a median of 0 give none.
    """
    sums = facts.groupBy("system_id", "cpu_model_id").agg(
        F.count(F.lit(1)).alias("results"), *[f(c).alias(f"{f.__name__}_{c}") for c in SCORES for f in (F.sum, F.count)])
    medians = stats.score_median(facts)
    # A NULL model id has no median: its results are counted but have no ratio.
    joined = sums.join(medians, "cpu_model_id", "left")

    def ratio(score: str):
        median = F.col(f"median_{score}")
        return F.sum(F.when(median != 0, F.col(f"sum_{score}") / median)) / F.sum(F.when(median != 0, F.nullif(F.col(f"count_{score}"), F.lit(0))))

    grouped = joined.groupBy("system_id").agg(F.sum("results").alias("result_count"), *[ratio(c).alias(c.replace("score", "ratio")) for c in SCORES])
    named = grouped.join(smallest_names(systems, "system_id", "system"), "system_id", "left")
    return named.select("system_id", "system", "result_count", "single_core_ratio", "multi_core_ratio")


# Reference SQL (DuckDB) over the tables registered under their own names.

_WORKLOAD_CELLS_SQL = " UNION ALL ".join(
    f"""SELECT '{section}' AS section, '{workload}' AS workload, cpu_model_id, {record}['{workload}']['score'] AS text FROM cpu_model_details"""
    for section, record in SECTIONS.items() for workload in schemas.RECORD_FIELDS[record])

WORKLOAD_RANKING_SQL = f"""
WITH scores AS (
  SELECT section, workload, cpu_model_id, {cleaning.detail_number_sql("text")} AS score FROM ({_WORKLOAD_CELLS_SQL}) c
),
means AS (
  SELECT section, workload, cpu_model_id, avg(score) AS mean_score FROM scores WHERE score IS NOT NULL GROUP BY ALL
)
SELECT section, workload, m.cpu_model_id, (SELECT min(cpu_model) FROM cpu_model_names n WHERE n.cpu_model_id = m.cpu_model_id) AS cpu_model,
       mean_score, rank() OVER (PARTITION BY section, workload ORDER BY mean_score DESC) AS model_rank
FROM means m
"""

SYSTEM_PERFORMANCE_SQL = """
WITH medians AS (
  SELECT cpu_model_id, quantile_disc(single_core_score, 0.5) AS s, quantile_disc(multi_core_score, 0.5) AS m
  FROM cpu_model_results GROUP BY cpu_model_id
)
SELECT system_id, (SELECT min(system) FROM system_names n WHERE n.system_id = r.system_id) AS system, count(*) AS result_count,
       avg(single_core_score / nullif(s, 0)) AS single_core_ratio, avg(multi_core_score / nullif(m, 0)) AS multi_core_ratio
FROM cpu_model_results r LEFT JOIN medians USING (cpu_model_id) GROUP BY system_id
"""
