"""Nested detail records: parsing record texts and fitting the declared schema.

Record texts arrive as JSON objects or Python dict literals. Plain JSON is
parsed by Spark; only the other texts pass through Python, which rewrites them
as JSON. Anything that is not an object parses to NULL.
"""

from __future__ import annotations

import ast
import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoremart import schemas
from scoremart.functions import cleaning


def literal_as_json(text: str | None) -> str | None:
    """A JSON object or Python dict literal as JSON, a repeated key with its last value; else None."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except (ValueError, RecursionError):
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None
    try:
        return json.dumps(value) if isinstance(value, dict) else None
    except (ValueError, TypeError, RecursionError):
        return None


@F.pandas_udf(T.StringType())
def _literals_as_json(texts: pd.Series) -> pd.Series:
    return texts.map(literal_as_json, na_action="ignore").astype(object)


def _record_type(name: str):
    return schemas.WORKLOAD_MAP if name in schemas.WORKLOAD_RECORDS else schemas.FLAT_MAP


def _parse_stripped(trimmed: Column, name: str) -> Column:
    keys = F.map_keys(F.from_json(trimmed, schemas.FLAT_MAP, {"allowSingleQuotes": "false"}))
    # from_json stops after the first object, so the count shows whether more follows.
    alone = F.json_array_length(F.concat(F.lit("["), trimmed, F.lit("]"))) == 1
    plain = F.coalesce(alone & (F.size(keys) == F.size(F.array_distinct(keys))), F.lit(False))
    is_object = trimmed.startswith("{") & trimmed.endswith("}")
    rewritten = _literals_as_json(F.when(is_object & ~plain, trimmed))
    return F.from_json(F.when(is_object & plain, trimmed).otherwise(rewritten), _record_type(name))


def parse_record(text: Column | str, name: str) -> Column:
    """Map parsed from one record text; NULL unless it is an object."""
    return _parse_stripped(cleaning.strip(text), name)


def parse_records(drafts: DataFrame) -> DataFrame:
    """The five record texts of each draft as maps.

    Texts are stripped in their own projection first, so each is stripped
    once however often the parse refers to it.
    """
    stripped = drafts.withColumns({c: cleaning.strip(c) for c in schemas.RECORD_COLUMNS})
    return stripped.withColumns({c: _parse_stripped(F.col(c), c) for c in schemas.RECORD_COLUMNS})


def fit_record(parsed: Column, name: str) -> Column:
    """The declared struct of a record: each field takes exactly its key."""
    fields = schemas.RECORD_FIELDS[name]
    return F.when(parsed.isNotNull(),
                  F.struct(*[F.try_element_at(parsed, F.lit(f)).alias(f) for f in fields]))


def struct_as_map(col: Column | str, name: str) -> Column:
    """A declared record struct shown as a map over every declared field."""
    c = F.col(col) if isinstance(col, str) else col
    fields = schemas.RECORD_FIELDS[name]
    pairs = []
    for f in fields:
        pairs += [F.lit(f), c.getField(f)]
    return F.when(c.isNotNull(), F.create_map(*pairs))


def records_as_maps(details: DataFrame) -> DataFrame:
    """Detail rows with the five record structs shown as maps."""
    return details.withColumns({c: struct_as_map(c, c) for c in schemas.RECORD_COLUMNS})


def conform_details(drafts: DataFrame) -> DataFrame:
    """Clean drafts and fit them to the declared detail schema (13 columns)."""
    parsed = parse_records(drafts)
    return parsed.select(
        "cpu_result_id", "title",
        cleaning.detail_date("upload_date").alias("upload_date"),
        cleaning.detail_number("views").alias("views"),
        "cpu_model_id", "cpu_codename",
        cleaning.detail_number("single_core_score").alias("single_core_score"),
        cleaning.detail_number("multi_core_score").alias("multi_core_score"),
        *[fit_record(F.col(c), c).alias(c) for c in schemas.RECORD_COLUMNS],
    )


def unknown_keys(parsed: DataFrame) -> DataFrame:
    """Distinct (cpu_result_id, record, key) of keys outside the declared fields."""
    parts = []
    for c in schemas.RECORD_COLUMNS:
        declared = F.array(*[F.lit(f) for f in schemas.RECORD_FIELDS[c]])
        keys = F.array_except(F.map_keys(F.col(c)), declared)
        parts.append(parsed.select("cpu_result_id", F.lit(c).alias("record"),
                                   F.explode(keys).alias("key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def records_to_json(details: DataFrame) -> DataFrame:
    """The five record structs as JSON text, non-ASCII left unescaped."""
    return details.select("cpu_result_id", "cpu_model_id",
                          *[F.to_json(c).alias(c) for c in schemas.RECORD_COLUMNS])
