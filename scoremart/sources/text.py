"""Delimited-text and JSON sinks, and the all-text table source.

Text is written RFC 4180 style: every field quoted, quotes doubled, white
space kept. Reading uses the same dialect with multi-line records, so commas,
quotes and line breaks inside values survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DIALECT = {"quote": '"', "escape": '"', "multiLine": "true"}
_WRITE = {**_DIALECT, "quoteAll": "true", "ignoreLeadingWhiteSpace": "false",
          "ignoreTrailingWhiteSpace": "false", "emptyValue": '""', "nullValue": ""}


def write_text_table(df: DataFrame, path: str, header: bool = True) -> None:
    """Write ``df`` as quoted comma-separated text into a new folder, with the header in every file."""
    df.write.options(**_WRITE).option("header", str(header).lower()).mode("errorifexists").csv(path)


def read_text_table(spark: SparkSession, path: str, columns: list[str] | None = None,
                    header: bool = True) -> DataFrame:
    """Read delimited text with every cell as a string; empty cells read as ''."""
    reader = spark.read.options(**_DIALECT).option("header", str(header).lower()) \
        .option("inferSchema", "false").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false")
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    df = reader.csv(path)
    return df.fillna("")


def _lines(rows: DataFrame) -> DataFrame:
    """Each row as one line of quoted comma-separated text."""
    return rows.select(F.to_csv(F.struct(*rows.columns), {"quoteAll": "true", "quote": '"', "escape": '"', "emptyValue": '""', "nullValue": "",
                                                          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}).alias("value"))


def write_in_order(rows: DataFrame, path: str, header: bool = False) -> None:
    """Write sorted all-text rows as part files of one folder, which follow each other by name.

    Spark sorts in ranges, one for each file, so no task holds all rows. With a header, the first file has the line of column names and
    nothing else: the files joined in order are one table with one header.
    """
    lines = _lines(rows)
    if header:
        names = rows.sparkSession.createDataFrame([tuple(rows.columns)], rows.columns).coalesce(1)
        lines = _lines(names).union(lines)
    lines.write.mode("errorifexists").text(path)


def read_in_order(spark: SparkSession, path: str, columns: list[str], header: bool = False) -> DataFrame:
    """Read back what ``write_in_order`` wrote, in its order, every cell as text."""
    place = [F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_line")]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = spark.read.options(**_DIALECT).option("header", "false").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").schema(schema).csv(path).select(*columns, *place)
    if header:
        rows = rows.where(~F.col("_file").startswith("part-00000-"))
    return rows.orderBy("_file", "_line").select(*columns).fillna("")


def partitioned_export(named_results: DataFrame, rankings: DataFrame, path: str) -> DataFrame:
    """Results as text in one folder per model name, rankings as JSON lines.

    Rows of a name are gathered first, in files of a size that Spark chooses. A folder cannot have an empty name, so
    names of nothing but quotation marks get one more. Returns the row count written under each model folder, read back.
    """
    results_path, rankings_path = f"{path}/results", f"{path}/rankings"
    name = F.col("cpu_model")
    folders = named_results.withColumn("cpu_model", F.when(name.rlike(r'\A"*\z'), F.concat(F.lit('"'), name)).otherwise(name))
    folders.hint("rebalance", F.col("cpu_model")).write.options(**_WRITE).option("header", "true").partitionBy("cpu_model") \
        .mode("errorifexists").csv(results_path)
    rankings.write.mode("errorifexists").json(rankings_path)
    spark = named_results.sparkSession
    schema = T.StructType([T.StructField(c, T.StringType()) for c in named_results.columns])
    back = spark.read.options(**_DIALECT).option("header", "true").schema(schema).csv(results_path)
    back = back.withColumn("cpu_model", F.when(name.rlike(r'\A"+\z'), F.expr("substring(cpu_model, 2)")).otherwise(name))
    return back.groupBy("cpu_model").agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB): result rows per model-name folder of the export.
PARTITIONED_EXPORT_SQL = """
SELECT n.cpu_model, count(*) AS rows
FROM cpu_model_results r LEFT JOIN cpu_model_names n ON r.cpu_model_id = n.cpu_model_id
GROUP BY n.cpu_model
"""
