"""Key and reference checks over the warehouse tables, which enforce no keys.

Each check counts the rows or values that would multiply or lose report rows. The facts are read three times: once for
repeats and conflicts, once for references to the dimensions, and once for the ids that the details refer to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _check(rows: DataFrame, **violations) -> DataFrame:
    """One row for each named aggregate over rows."""
    totals = rows.agg(*[F.coalesce(total, F.lit(0)).cast("long").alias(name) for name, total in violations.items()])
    cells = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("violations")) for name in violations])
    return totals.select(F.inline(cells))


def _repeats(rows: DataFrame) -> DataFrame:
    """Distinct rows and how many copies each has beyond the first."""
    return rows.groupBy(*rows.columns).agg((F.count(F.lit(1)) - 1).alias("copies"))


def _dimension_checks(names: DataFrame, id_col: str, name_col: str, what: str) -> list[DataFrame]:
    distinct = _repeats(names.select(id_col, name_col))
    shared = distinct.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
    split = distinct.groupBy(name_col).agg(F.count(F.lit(1)).alias("n"))
    several = F.count_if(F.col("n") > 1)
    return [_check(distinct, **{f"repeated_{what}s": F.sum("copies")}), _check(shared, **{f"shared_{what}_ids": several}),
            _check(split, **{f"split_{what}_names": several})]


def _unmatched(rows: DataFrame, column: str, held: DataFrame) -> DataFrame:
    """Rows whose value of column is not among those of held, NULL equal to NULL."""
    keys = held.select(F.col(held.columns[0]).alias("_key")).distinct()
    return rows.join(keys, F.col(column).eqNullSafe(F.col("_key")), "left_anti")


def warehouse_audit(facts: DataFrame, models: DataFrame, systems: DataFrame, rankings: DataFrame, details: DataFrame) -> DataFrame:
    """Each check's name and number of violations, 0 included.

    repeated_*: rows beyond the first of each set of identical rows. conflicting_results: result ids with different rows.
    *_without_*: rows whose id the other table lacks. shared_*_ids: ids with several names. split_*_names: names with several
    ids. unknown_rankings: ranked names that no model has.
    """
    distinct = _repeats(facts)
    payloads = distinct.groupBy("cpu_result_id").agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("n"))
    refs = facts.groupBy("cpu_model_id", "system_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    rows = F.sum("n")
    checks = [
        _check(payloads, repeated_results=F.sum("copies"), conflicting_results=F.count_if((F.col("n") > 1) & F.col("cpu_result_id").isNotNull())),
        _check(_unmatched(refs, "cpu_model_id", models.select("cpu_model_id")), results_without_model=rows),
        _check(_unmatched(refs, "system_id", systems.select("system_id")), results_without_system=rows),
        _check(_unmatched(details.select("cpu_model_id"), "cpu_model_id", models.select("cpu_model_id")), details_without_model=F.count(F.lit(1))),
        _check(_unmatched(details.select("cpu_result_id"), "cpu_result_id", facts.select("cpu_result_id")), details_without_result=F.count(F.lit(1))),
        _check(_unmatched(rankings.select("cpu_model"), "cpu_model", models.select("cpu_model")), unknown_rankings=F.count(F.lit(1))),
        *_dimension_checks(models, "cpu_model_id", "cpu_model", "model"),
        *_dimension_checks(systems, "system_id", "system", "system"),
    ]
    return reduce(DataFrame.unionByName, checks)


def _dimension_sql(table: str, id_col: str, name_col: str, what: str) -> str:
    distinct = f"(SELECT DISTINCT {id_col}, {name_col} FROM {table})"
    return f"""
SELECT 'repeated_{what}s' AS check_name, (SELECT count(*) FROM {table}) - (SELECT count(*) FROM {distinct}) AS violations
UNION ALL SELECT 'shared_{what}_ids', count(*) FROM (SELECT 1 FROM {distinct} GROUP BY {id_col} HAVING count(*) > 1)
UNION ALL SELECT 'split_{what}_names', count(*) FROM (SELECT 1 FROM {distinct} GROUP BY {name_col} HAVING count(*) > 1)
"""


def _lacking_sql(name: str, table: str, column: str, other: str) -> str:
    return f"""
SELECT '{name}', count(*) FROM {table} t WHERE NOT EXISTS (SELECT 1 FROM {other} o WHERE o.{column} IS NOT DISTINCT FROM t.{column})
"""


# Reference SQL (DuckDB) over the tables registered under their own names.
WAREHOUSE_AUDIT_SQL = " UNION ALL ".join([
    _dimension_sql("cpu_model_names", "cpu_model_id", "cpu_model", "model"),
    _dimension_sql("system_names", "system_id", "system", "system"),
    """
SELECT 'repeated_results', (SELECT count(*) FROM cpu_model_results) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cpu_model_results))
""",
    """
SELECT 'conflicting_results', count(*) FROM (
  SELECT 1 FROM (SELECT DISTINCT * FROM cpu_model_results) WHERE cpu_result_id IS NOT NULL GROUP BY cpu_result_id HAVING count(*) > 1)
""",
    _lacking_sql("results_without_model", "cpu_model_results", "cpu_model_id", "cpu_model_names"),
    _lacking_sql("results_without_system", "cpu_model_results", "system_id", "system_names"),
    _lacking_sql("details_without_model", "cpu_model_details", "cpu_model_id", "cpu_model_names"),
    _lacking_sql("details_without_result", "cpu_model_details", "cpu_result_id", "cpu_model_results"),
    _lacking_sql("unknown_rankings", "cpu_model_benchmarks", "cpu_model", "cpu_model_names"),
])
