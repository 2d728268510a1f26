"""Per-model profiles of the fact table: monthly trend, platform mix and outliers.

These answer the questions a reader of the score report asks next: is a
model's score drifting over time, which platforms its results come from, and
which single results are far from the rest of their model. Each aggregates
map-side before its one shuffle, so a model holding a large share of the rows
is combined by many tasks; the outlier check joins every fact row to a table
with one row per model rather than using a window partitioned by model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEY = "cpu_model_id"
SINGLE = "single_core_score"
MULTI = "multi_core_score"

# Deviations from the model mean beyond which a score counts as an outlier.
OUTLIER_DEVIATIONS = 3.0


def monthly_scores(facts: DataFrame, key: str = KEY) -> DataFrame:
    """Per model and upload month: result count, mean and best of both scores.

    ``month`` is the first day of the upload month; results without an upload
    time form their own NULL month.
    """
    month = F.trunc(F.col("uploaded"), "month").alias("month")
    return facts.groupBy(key, month).agg(
        F.count(F.lit(1)).alias("results"),
        F.avg(SINGLE).alias("mean_single_core_score"),
        F.avg(MULTI).alias("mean_multi_core_score"),
        F.max(SINGLE).alias("max_single_core_score"),
        F.max(MULTI).alias("max_multi_core_score"),
    )


def platform_share(facts: DataFrame, key: str = KEY) -> DataFrame:
    """Per model and platform: result count and its share of the model's results.

    The window runs over the per-platform counts, a handful of rows per model,
    never over the facts themselves.
    """
    counts = facts.groupBy(key, "platform").agg(F.count(F.lit(1)).alias("results"))
    total = F.sum("results").over(Window.partitionBy(key))
    return counts.withColumn("share", F.col("results") / total)


def score_outliers(facts: DataFrame, key: str = KEY, deviations: float = OUTLIER_DEVIATIONS) -> DataFrame:
    """Fact rows with either score more than ``deviations`` population
    deviations from its model's mean, with both standard scores.

    A model whose scores do not vary has no outliers. The NULL model id is a
    group like any other. The per-model table is joined by key, so Catalyst
    and AQE choose between broadcasting it (when its measured size allows)
    and a skew-aware sort-merge join.
    """
    per_model = facts.groupBy(F.col(key).alias("_model")).agg(
        F.avg(SINGLE).alias("_mean_s"), F.stddev_pop(SINGLE).alias("_sd_s"),
        F.avg(MULTI).alias("_mean_m"), F.stddev_pop(MULTI).alias("_sd_m"))
    joined = facts.join(per_model, F.col(key).eqNullSafe(F.col("_model")))

    def z(score: str, mean: str, sd: str):
        return F.when(F.col(sd) > 0, (F.col(score) - F.col(mean)) / F.col(sd))

    scored = joined.select(
        "cpu_result_id", key, "uploaded", SINGLE, MULTI,
        z(SINGLE, "_mean_s", "_sd_s").alias("single_core_z"),
        z(MULTI, "_mean_m", "_sd_m").alias("multi_core_z"))
    return scored.where((F.abs("single_core_z") > deviations) | (F.abs("multi_core_z") > deviations))


# Reference SQL (DuckDB) over the tables registered under their own names.

MONTHLY_SCORES_SQL = """
SELECT cpu_model_id, CAST(date_trunc('month', uploaded) AS DATE) AS month,
       count(*) AS results,
       avg(single_core_score) AS mean_single_core_score,
       avg(multi_core_score) AS mean_multi_core_score,
       max(single_core_score) AS max_single_core_score,
       max(multi_core_score) AS max_multi_core_score
FROM cpu_model_results GROUP BY 1, 2
"""

PLATFORM_SHARE_SQL = """
SELECT cpu_model_id, platform, count(*) AS results,
       count(*) / sum(count(*)) OVER (PARTITION BY cpu_model_id) AS share
FROM cpu_model_results GROUP BY cpu_model_id, platform
"""

SCORE_OUTLIERS_SQL = """
WITH m AS (
  SELECT cpu_model_id AS model,
         avg(single_core_score) AS mean_s, stddev_pop(single_core_score) AS sd_s,
         avg(multi_core_score) AS mean_m, stddev_pop(multi_core_score) AS sd_m
  FROM cpu_model_results GROUP BY 1
), z AS (
  SELECT f.cpu_result_id, f.cpu_model_id, f.uploaded, f.single_core_score, f.multi_core_score,
         CASE WHEN sd_s > 0 THEN (f.single_core_score - mean_s) / sd_s END AS single_core_z,
         CASE WHEN sd_m > 0 THEN (f.multi_core_score - mean_m) / sd_m END AS multi_core_z
  FROM cpu_model_results f JOIN m ON f.cpu_model_id IS NOT DISTINCT FROM m.model
)
SELECT * FROM z WHERE abs(single_core_z) > 3 OR abs(multi_core_z) > 3
"""
