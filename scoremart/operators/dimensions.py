"""Dimension upkeep: surrogate ids for model and system names.

Names compare exactly (case, spaces and Unicode as they are) and NULL equals
NULL, so a NULL name can hold an id like any other. Stored ids never change;
new names get consecutive ids after the stored maximum, in ascending binary
name order with NULL first. One writer per dimension is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremart.operators.sequence import with_positions

EXCLUDED_MODELS = ["ARM"]  # never put on the ingest worklist


def max_surrogate_id(dimension: DataFrame, id_col: str) -> DataFrame:
    """One-row frame with the greatest id, 0 when there is none."""
    return dimension.agg(F.coalesce(F.max(id_col), F.lit(0).cast("long")).alias("max_id"))


def new_names(candidates: DataFrame, name_col: str, stored: DataFrame, stored_name_col: str) -> DataFrame:
    """Distinct candidate names that no stored row holds (NULL-safe)."""
    cands = candidates.select(F.col(name_col).alias("name")).distinct()
    held = stored.select(F.col(stored_name_col).alias("_held")).distinct()
    return cands.join(held, F.col("name").eqNullSafe(F.col("_held")), "left_anti")


def assign_ids(names: DataFrame, max_id: int, id_col: str = "id", name_col: str = "name",
               source_col: str = "name") -> DataFrame:
    """Consecutive ids from max_id + 1 in ascending name order, NULL first."""
    positioned = with_positions(names.select(F.col(source_col).alias("_name")),
                                [F.col("_name").asc_nulls_first()], name=id_col, start=int(max_id))
    return positioned.select(F.col("_name").alias(name_col), id_col)


def upsert_rows(candidates: DataFrame, name_col: str, stored: DataFrame, id_col: str,
                stored_name_col: str) -> DataFrame:
    """Rows (id, name) to append so that every candidate name has an id."""
    top = max_surrogate_id(stored, id_col).first()["max_id"]
    fresh = new_names(candidates, name_col, stored, stored_name_col)
    return assign_ids(fresh, top, id_col=id_col, name_col=stored_name_col).select(id_col, stored_name_col)


def lookup(dimension: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """One id per name: the smallest, when a name holds several."""
    return dimension.groupBy(name_col).agg(F.min(id_col).alias(id_col))


def encode(rows: DataFrame, row_name_col: str, dimension: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Add ``id_col`` to ``rows`` by exact, NULL-safe name match."""
    ids = lookup(dimension, id_col, name_col).withColumnRenamed(name_col, "_dim_name")
    joined = rows.join(ids, F.col(row_name_col).eqNullSafe(F.col("_dim_name")), "left")
    return joined.drop("_dim_name")


def exclude_models(names: DataFrame, excluded: list[str] = EXCLUDED_MODELS) -> DataFrame:
    """Drop excluded names (exact match) and NULL names from a worklist."""
    return names.where(F.col("cpu_model").isNotNull() & ~F.col("cpu_model").isin(*excluded))


# Reference SQL (DuckDB) over the tables registered under their own names.

MAX_SURROGATE_ID_SQL = """
SELECT 'cpu_model' AS dimension, coalesce(max(cpu_model_id), 0) AS max_id FROM cpu_model_names
UNION ALL
SELECT 'system', coalesce(max(system_id), 0) FROM system_names
"""

DIMENSION_SCAN_SQL = """
SELECT 'cpu_model' AS dimension, cpu_model_id AS id, cpu_model AS name FROM cpu_model_names
UNION ALL
SELECT 'system', system_id, system FROM system_names
"""

# Names a batch of listing entries adds: the model on the first non-blank
# line of model_text, and the stripped system text of entries with a link.
_ENTRY_NAMES = """
candidates AS (
  SELECT list_filter(list_transform(regexp_split_to_array(model_text, '\\r\\n|[\\n\\r]'),
                     lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '')[1] AS cpu_model,
         CASE WHEN href IS NOT NULL THEN regexp_replace(system_text, '^\\s+|\\s+$', '', 'g') END AS system,
         crawl_id, search_term, page_no, position
  FROM listing_entries
),
new_models AS (
  SELECT cpu_model AS name,
         (SELECT coalesce(max(cpu_model_id), 0) FROM cpu_model_names)
           + row_number() OVER (ORDER BY cpu_model NULLS FIRST) AS id
  FROM (SELECT DISTINCT cpu_model FROM candidates) c
  WHERE NOT EXISTS (SELECT 1 FROM cpu_model_names n WHERE n.cpu_model IS NOT DISTINCT FROM c.cpu_model)
),
new_systems AS (
  SELECT system AS name,
         (SELECT coalesce(max(system_id), 0) FROM system_names)
           + row_number() OVER (ORDER BY system NULLS FIRST) AS id
  FROM (SELECT DISTINCT system FROM candidates) c
  WHERE NOT EXISTS (SELECT 1 FROM system_names s WHERE s.system IS NOT DISTINCT FROM c.system)
)
"""

ASSIGN_IDS_SQL = "WITH " + _ENTRY_NAMES + "SELECT name AS cpu_model, id AS cpu_model_id FROM new_models"

DIMENSION_UPSERT_SQL = ("WITH " + _ENTRY_NAMES + "SELECT 'cpu_model' AS dimension, id, name FROM new_models "
                        "UNION ALL SELECT 'system', id, name FROM new_systems")

ENCODE_DIMENSIONS_SQL = "WITH " + _ENTRY_NAMES + """,
models AS (
  SELECT name, min(id) AS id FROM (SELECT cpu_model AS name, cpu_model_id AS id FROM cpu_model_names
                                   UNION ALL SELECT name, id FROM new_models) m GROUP BY name
),
systems AS (
  SELECT name, min(id) AS id FROM (SELECT system AS name, system_id AS id FROM system_names
                                   UNION ALL SELECT name, id FROM new_systems) s GROUP BY name
)
SELECT c.crawl_id, c.search_term, c.page_no, c.position, m.id AS cpu_model_id, s.id AS system_id
FROM candidates c
LEFT JOIN models m ON c.cpu_model IS NOT DISTINCT FROM m.name
LEFT JOIN systems s ON c.system IS NOT DISTINCT FROM s.name
"""
