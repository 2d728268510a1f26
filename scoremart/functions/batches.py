"""Uniting batches whose column types disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unite(*frames: DataFrame) -> DataFrame:
    """Union by column name; a column typed differently across frames becomes text.

    Casting keeps NULL as NULL and prints integers in plain decimal.
    """
    types: dict[str, set] = {}
    for frame in frames:
        for field in frame.schema.fields:
            types.setdefault(field.name, set()).add(field.dataType.simpleString())
    mixed = {name for name, seen in types.items() if len(seen) > 1}
    fixed = [f.withColumns({c: F.col(c).cast("string") for c in mixed if c in f.columns}) for f in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), fixed)


# Reference SQL (DuckDB) over the tables registered under their own names.

UNION_BATCHES_SQL = """
SELECT cpu_result_id, frequency, cores, uploaded, platform, single_core_score, multi_core_score,
       cpu_model_id, system_id, NULL::VARCHAR AS title, NULL::TIMESTAMP AS upload_date,
       NULL::BIGINT AS views, NULL::VARCHAR AS cpu_codename
FROM cpu_model_results
UNION ALL
SELECT cpu_result_id, NULL, NULL, NULL, NULL, single_core_score, multi_core_score, cpu_model_id, NULL,
       title, upload_date, views, cpu_codename
FROM cpu_model_details
"""

STRINGIFY_MIXED_SQL = """
SELECT cpu_result_id, 'drafts' AS source, views FROM detail_drafts
UNION ALL
SELECT cpu_result_id, 'details' AS source, CAST(views AS VARCHAR) FROM cpu_model_details
"""
