"""Tables and queries of the farm-management database, read over JDBC.

Credentials travel in reader options, never in SQL text, and every read is
coerced to the declared column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agrolake.sources.tables import conform, schema


def read_database_table(spark: SparkSession, url: str, table: str, columns: str,
                        properties: dict[str, str] | None = None, partition_column: str | None = None,
                        lower_bound: int | None = None, upper_bound: int | None = None,
                        num_partitions: int = 8) -> DataFrame:
    """A source database table over JDBC, coerced to declared column types.

    With ``partition_column`` the read is split into ``num_partitions`` range
    queries; credentials travel in ``properties``, never in SQL text.
    """
    opts = dict(properties or {})
    if partition_column:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions, properties=opts)
    else:
        df = spark.read.jdbc(url, table, properties=opts)
    return conform(df, schema(columns))


def read_database_query(spark: SparkSession, url: str, query: str, columns: str,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """The rows of a ``SELECT`` run by the source database, coerced to declared types."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return conform(reader.load(), schema(columns))
