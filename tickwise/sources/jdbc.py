"""Stored tables in a relational database, through Spark's JDBC data source.

The database fills `id` and `created_at` itself (column defaults), so rows are appended with
their business columns only. A micro-batch writer skips empty batches; unlike the Parquet
store, a retried batch is appended again, as a plain JDBC insert cannot replace its own
earlier rows. Spark's JDBC source needs the database's driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                column_types: str | None = None) -> None:
    """Append rows to a database table, creating it with `column_types` when absent."""
    writer = df.write.mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def read_rows(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a database table, split over `partitions` ranges of a numeric column when given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


class JdbcSink:
    """Takes the place of a table store as the sink of a tick pipeline: each non-empty micro-batch is
    appended to the database table of the same name."""

    def __init__(self, url: str, properties: dict[str, str] | None = None, write=append_rows):
        self.url, self.properties, self.write = url, properties or {}, write

    def append_batch(self, df: DataFrame, table: str, batch_id: int) -> None:
        df = df.persist()
        try:
            if not df.isEmpty():
                self.write(df, self.url, table, self.properties)
        finally:
            df.unpersist()
