import datetime as dt

import pytest
from pyspark.sql import functions as F

from scoremart import jobs, schemas


def _expected_statistics(rows):
    """Statistics of one model's (single, multi) scores, straight from their definitions."""
    def values(column, some):
        return sorted(r[column] for r in some if r[column] is not None)

    def mean(found):
        return sum(found) / len(found) if found else None

    out = {}
    left = set(range(len(rows)))
    for column in (0, 1):
        found = values(column, rows)
        out["median", column] = found[(len(found) - 1) // 2] if found else None
        out["mean", column] = mean(found)
        order = sorted(range(len(rows)), key=lambda i: [(v is not None, v or 0) for v in (rows[i][column], rows[i][1 - column])])
        left -= {order[0], order[-1]}
    for column in (0, 1):
        out["trimmed", column] = mean(values(column, [rows[i] for i in left]))
    return out


def test_score_report_order(spark, sf001):
    rows = jobs.score_report(spark, sf001).collect()
    keys = [(r.cpu_codename is None, r.cpu_codename) for r in rows]
    codenames = [r.cpu_codename for r in rows if r.cpu_codename is not None]
    assert codenames == sorted(codenames, reverse=True)
    assert keys == sorted(keys, key=lambda k: k[0])


def _facts(spark, rows):
    cols = [(None, "1 MHz", 1, dt.datetime(2024, 1, 1), "Linux", s, m, model, 1)
            for model, s, m in rows]
    df = spark.createDataFrame(cols, schemas.CPU_MODEL_RESULTS)
    return df.withColumn("cpu_result_id", F.monotonically_increasing_id())
