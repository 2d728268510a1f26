"""Groups of rows in sorted partitions, and connected components of link tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoremart.llm.text import mix
from scoremart.session import scratch_path


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yields the rows of each run of equal keys, for partitions sorted by key."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch])
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            if held and keys[begin] != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(begin, end - begin))
            last = keys[begin]
    if held:
        yield pa.concat_tables(held)


def written(rows: DataFrame) -> DataFrame:
    """Writes rows as a compressed table below the session's checkpoint folder and reads them back, which cuts their lineage.

    Takes a fraction of the disk of a checkpoint, whose rows are stored as they lie in memory.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.option("compression", "snappy").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


FILTER_BITS = 1 << 25


def _bits(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64)) % np.uint64(FILTER_BITS)).astype(np.int64)


def bit_table(keys: DataFrame) -> np.ndarray:
    """Marks the long values of a one-column table in FILTER_BITS hashed bits, whatever their number.

    Scans use it to leave out most rows that a later exact join would drop, so that their texts need not move.
    """
    bit = F.pandas_udf(lambda k: pd.Series(_bits(k.to_numpy())), T.LongType())
    words = keys.toDF("key").select(bit("key").alias("bit")).groupBy(F.expr("bit div 64").alias("word"))
    table = np.zeros(FILTER_BITS // 64, np.int64)
    found = words.agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow()
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = _bits(keys)
    return (table[at >> 6] >> (at & 63)) & 1 == 1


def split_by_match(rows: DataFrame, key: Column | str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose key (long) may be among keys, a one-column table, and the other rows.

    A few rows without a match are among the first as well; a NULL key counts as 0.
    """
    table = rows.sparkSession.sparkContext.broadcast(bit_table(keys))
    held = F.pandas_udf(lambda k: pd.Series(may_hold(table.value, k.to_numpy())), T.BooleanType())(F.coalesce(key, F.lit(0)))
    return rows.where(held), rows.where(~held)


def rows_that_may_match(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose key (long) may be among keys, a one-column table; a few others pass as well."""
    return split_by_match(rows, key, keys)[0]


def connected_components(links: DataFrame) -> DataFrame:
    """Labels every node of an undirected link table (a, b) with the smallest node it reaches.

    Alternates two star contractions until the links no longer change, which takes a number of
    rounds that is logarithmic in practice. Each round is one aggregation and one join on the node, so a
    node with very many links is combined by many tasks. Returns (node, component).
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a")).toDF("u", "v")
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        links = both.join(low, "u").where("v > u").select(F.col("m").alias("a"), F.col("v").alias("b")).where("a < b").distinct()
        low = links.groupBy("b").agg(F.min("a").alias("m"))
        links = links.join(low, "b")
        links = links.select("m", F.col("a").alias("v")).union(links.select("m", "b")).toDF("a", "b").where("a < b").distinct().checkpoint()
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(links.select("a", "a").distinct())
        state = found
