"""Gathering results and details of spelling variants of a model name under one id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremart.sources.store import TableStore

REWRITTEN = ["cpu_model_results", "cpu_model_details"]


def spelling_key(name: str) -> Column:
    """What alike names share: lower case, no outer white space, one space for each inner run; NULL for a blank name."""
    lowered = F.lower(F.col(name))
    return F.nullif(F.trim(F.regexp_replace(lowered, r"(?U)\s+", " ")), F.lit(""))


def resolved_names(names: DataFrame, rankings: DataFrame) -> DataFrame:
    """Each distinct non-blank name as spelled, with the smallest id that an alike name has in the dimension."""
    ids = names.select(spelling_key("cpu_model").alias("_key"), "cpu_model_id").where("_key is not null").groupBy("_key").agg(F.min("cpu_model_id").alias("cpu_model_id"))
    spelled = names.select("cpu_model").union(rankings.select("cpu_model")).distinct()
    keyed = spelled.withColumn("_key", spelling_key("cpu_model")).where("_key is not null")
    return keyed.join(ids, "_key", "left").select("cpu_model", "cpu_model_id")


def moved_ids(names: DataFrame, resolved: DataFrame) -> DataFrame:
    """Model ids whose names all resolve to one other id: old_id and new_id."""
    found = names.join(resolved.select("cpu_model", F.col("cpu_model_id").alias("new_id")), "cpu_model")
    one = found.groupBy(F.col("cpu_model_id").alias("old_id")).agg(F.min("new_id").alias("new_id"), F.max("new_id").alias("last"))
    return one.where("new_id = last and new_id != old_id").select("old_id", "new_id")


def resolve_model_names(store: TableStore) -> DataFrame:
    """Resolve all spellings of model names and rewrite the model ids of results and details to match.

    A table is written again only if a row of it changes. Its earlier rows stay in place until the new ones are complete, and
    a run that stops between the two tables is finished by the next one.
    """
    names = store.read("cpu_model_names")
    resolved = resolved_names(names, store.read("cpu_model_benchmarks")).checkpoint()
    moved = moved_ids(names, resolved).checkpoint()
    for table in REWRITTEN:
        rows = store.read(table)
        if rows.join(moved, F.col("cpu_model_id") == F.col("old_id"), "left_semi").isEmpty():
            continue
        joined = rows.join(moved, F.col("cpu_model_id") == F.col("old_id"), "left")
        store.replace(table, joined.withColumn("cpu_model_id", F.coalesce("new_id", "cpu_model_id")).select(*rows.columns))
    return resolved


# Reference SQL (DuckDB) for the resolved names.
RESOLVE_MODEL_NAMES_SQL = r"""
WITH spelled AS (
  SELECT cpu_model, cpu_model_id, trim(regexp_replace(lower(cpu_model), '\s+', ' ', 'g')) AS k
  FROM (SELECT cpu_model, cpu_model_id FROM cpu_model_names UNION ALL SELECT cpu_model, NULL FROM cpu_model_benchmarks)
)
SELECT DISTINCT cpu_model, min(cpu_model_id) OVER (PARTITION BY k) AS cpu_model_id FROM spelled WHERE k <> ''
"""
