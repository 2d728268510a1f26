"""Reading the landed tables of one folder, and the dimension scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from scoremart import schemas
from scoremart.sources import fs


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` under its declared schema when there is one."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_if_exists(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The table, or None when it does not exist. Other read errors propagate."""
    if not fs.exists(spark, table_path(folder, name)):
        return None
    try:
        return read_table(spark, folder, name)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


DIMENSIONS = {
    "cpu_model": ("cpu_model_names", "cpu_model_id", "cpu_model"),
    "system": ("system_names", "system_id", "system"),
}


def dimension_frame(dimension: str, table: DataFrame | None, spark: SparkSession) -> DataFrame:
    """A dimension as (dimension, id, name) rows; a missing table gives none."""
    _, id_col, name_col = DIMENSIONS[dimension]
    if table is None:
        return spark.createDataFrame([], "dimension string, id bigint, name string")
    return table.select(F.lit(dimension).alias("dimension"), F.col(id_col).alias("id"),
                        F.col(name_col).alias("name"))


def dimension_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Both dimensions as (dimension, id, name), repeats and NULL names kept.

    Only a table that does not exist reads as empty; any other failure is
    raised rather than mistaken for an empty dimension (which would restart
    ids at 1).
    """
    parts = [dimension_frame(d, read_if_exists(spark, folder, t), spark)
             for d, (t, _, _) in DIMENSIONS.items()]
    return parts[0].unionByName(parts[1])
