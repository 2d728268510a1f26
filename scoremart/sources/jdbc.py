"""A relational database as a source for ``scoremart.sources.copy.copy_tables``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class JdbcSource:
    """Connection settings; a table is read in parallel when a split column is given."""
    url: str
    properties: dict
    split_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None

    def read(self, spark: SparkSession, table: str, predicate: str | None) -> DataFrame:
        reader = spark.read.format("jdbc").option("url", self.url).option("dbtable", table)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        if self.split_column:
            reader = (reader.option("partitionColumn", self.split_column)
                      .option("lowerBound", self.lower_bound).option("upperBound", self.upper_bound)
                      .option("numPartitions", self.num_partitions))
        df = reader.load()
        # Simple predicates are pushed into the database query by Spark.
        return df.where(predicate) if predicate else df

