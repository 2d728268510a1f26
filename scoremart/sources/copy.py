"""Copying listed tables from another store of tables into the warehouse.

The source is anything that reads a table by name with an optional row predicate: a relational database
(``scoremart.sources.jdbc``) or a folder of Parquet tables.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from scoremart.sources.store import TableStore
from scoremart.sources.tables import table_path

logger = logging.getLogger(__name__)


class TableSource(Protocol):
    def read(self, spark: SparkSession, table: str, predicate: str | None) -> DataFrame:
        """Rows of a table for which the SQL predicate holds; all rows without one."""


@dataclass
class ParquetSource:
    """A folder with ``<table>.parquet``, a file or a folder of part files, for each table."""
    folder: str

    def read(self, spark: SparkSession, table: str, predicate: str | None) -> DataFrame:
        rows = spark.read.parquet(table_path(self.folder, table))
        return rows.where(predicate) if predicate else rows


def copy_table(source: TableSource, store: TableStore, table: str, predicate: str | None) -> int:
    """Replace one target by the qualifying source rows and return their number; 0 leaves the target as it is.

    The target takes the source's columns and types. Its earlier rows stay until the new ones are complete.
    """
    rows = source.read(store.spark, table, predicate)
    if rows.isEmpty():
        return 0
    declared = store.schemas.get(table)
    store.schemas[table] = rows.schema
    try:
        segment = store.replace(table, rows)
    except Exception:
        if declared is None:
            del store.schemas[table]
        else:
            store.schemas[table] = declared
        raise
    # Row counts stand in the footers of the written files, so this reads no data.
    return store.read_paths(table, [segment]).count()


def copy_tables(source: TableSource, store: TableStore, tables: list[tuple[str, str | None]]) -> DataFrame:
    """Copy each (table, predicate) on its own: table_name, status and copied_rows.

    status is ``copied``, ``empty`` when no row qualifies, or ``failed`` when reading or writing the table raised. A failure is
    logged with its cause and does not stop the other tables.
    """
    results = []
    for table, predicate in tables:
        try:
            copied = copy_table(source, store, table, predicate)
            results.append((table, "copied" if copied else "empty", copied))
        except Exception:
            logger.exception("copying table %s failed", table)
            results.append((table, "failed", 0))
    return store.spark.createDataFrame(results, "table_name string, status string, copied_rows bigint")
