"""Processors that perform alike: each one's nearest others on both median scores."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoremart.operators import stats
from scoremart.operators.performance import smallest_names

POINT = ["single", "multi"]
FIRST_WIDTH = 1 / 256


def _cells(rows: DataFrame, width: float, around: int) -> DataFrame:
    """Rows under the cell of their point on a logarithmic grid, and under those up to ``around`` cells away."""
    for name in POINT:
        cell = F.floor(F.log(name) / width)
        rows = rows.withColumn(f"cell_{name}", F.explode(F.sequence(cell - around, cell + around)))
    return rows


def _within(points: DataFrame, models: DataFrame, width: float, count: int) -> DataFrame:
    """The ``count`` nearest models of each point, as far as they are surely complete at this width."""
    others = _cells(models, width, 0).withColumnsRenamed({n: f"other_{n}" for n in POINT})
    gaps = [F.greatest(n, f"other_{n}") / F.least(n, f"other_{n}") - 1 for n in POINT]
    pairs = _cells(points, width, 1).join(others, [f"cell_{n}" for n in POINT]).withColumn("distance", F.greatest(*gaps))
    nearest = Window.partitionBy(*POINT).orderBy("distance", "other_model_id")
    pairs = pairs.where(F.col("distance") <= math.expm1(0.99 * width)).withColumn("at", F.row_number().over(nearest))
    return pairs.where(F.col("at") <= count).select(*POINT, "other_model_id", "distance")


def comparable_processors(facts: DataFrame, names: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` other models nearest to each model; the distance is the larger relative gap of the two medians.

    Models are looked up in neighbouring cells of a grid that grows coarser only for those that still lack neighbours,
    so crowded regions are never compared in full. Models with equal medians are looked up once.
    """
    medians = stats.score_median(facts).toDF("cpu_model_id", *POINT).where("single > 0 and multi > 0").checkpoint()
    # One more than asked for, since a model is among its own nearest; of equal models only the first can count.
    wanted = count + 1
    equal = Window.partitionBy(*POINT).orderBy("cpu_model_id")
    models = medians.withColumn("at", F.row_number().over(equal)).where(F.col("at") <= wanted)
    models = models.select(*POINT, F.col("cpu_model_id").alias("other_model_id")).checkpoint()
    pending = medians.select(*POINT).distinct().checkpoint()
    spans = pending.agg(*[F.log(F.max(n)) - F.log(F.min(n)) for n in POINT]).first()
    width, found = FIRST_WIDTH, []
    while True:
        everything = 0.98 * width > max(s or 0.0 for s in spans)
        near = _within(pending, models, width, wanted).checkpoint()
        done = near.groupBy(*POINT).count().where(F.lit(everything) | (F.col("count") == wanted)).select(*POINT)
        found.append(near.join(done, POINT, "left_semi"))
        if everything:
            break
        pending = pending.join(done, POINT, "left_anti").checkpoint()
        if pending.isEmpty():
            break
        width *= 4
    near = medians.join(reduce(DataFrame.union, found), POINT).where("other_model_id <> cpu_model_id")
    order = Window.partitionBy("cpu_model_id").orderBy("distance", "other_model_id")
    near = near.withColumn("place", F.row_number().over(order).cast("long")).where(F.col("place") <= count)
    named = smallest_names(names, "cpu_model_id", "cpu_model")
    out = near.join(named, "cpu_model_id", "left").join(named.toDF("other_model_id", "other_model"), "other_model_id", "left")
    return out.select("cpu_model_id", "cpu_model", "place", "other_model_id", "other_model", "distance")


# Reference SQL (DuckDB): all pairs of models.
COMPARABLE_PROCESSORS_SQL = """
WITH m AS (
  SELECT cpu_model_id AS id, quantile_disc(single_core_score, 0.5) AS s, quantile_disc(multi_core_score, 0.5) AS t,
         (SELECT min(cpu_model) FROM cpu_model_names n WHERE n.cpu_model_id = r.cpu_model_id) AS name
  FROM cpu_model_results r GROUP BY cpu_model_id HAVING s > 0 AND t > 0
),
pairs AS (
  SELECT a.id, a.name, b.id AS other, b.name AS other_name,
         greatest(greatest(a.s, b.s) / least(a.s, b.s) - 1, greatest(a.t, b.t) / least(a.t, b.t) - 1) AS distance
  FROM m a JOIN m b ON a.id <> b.id
)
SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY distance, other) AS place, other, other_name, distance
FROM pairs QUALIFY place <= 5
"""
