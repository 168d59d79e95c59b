"""Read and write source and mart tables in a relational database through Spark's JDBC connector.

The database's JDBC driver must be on Spark's classpath. Credentials are passed in `properties`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

IDS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the maximum number of connections per read or write."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 64
    batch_size: int = 50_000

    def options(self, table: str) -> dict[str, str]:
        """Return JDBC options for a table, view or parenthesised query. Timestamps are read without a time zone."""
        batch_options = {
            "fetchsize": str(self.batch_size),
            "batchsize": str(self.batch_size),
        }
        return {
            **batch_options,
            "preferTimestampNTZ": "true",
            **self.properties,
            "url": self.url,
            "dbtable": table,
        }

    def range_options(
        self, partition_column: str, lower_bound: int | None, upper_bound: int | None
    ) -> dict[str, str]:
        """Return JDBC options that partition a read by id range, or no options for an empty table."""
        if lower_bound is None or upper_bound is None:
            return {}
        return {
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(
                min(
                    (upper_bound - lower_bound) // IDS_PER_TASK + 1,
                    self.max_connections,
                )
            ),
        }

    def read(
        self, spark: SparkSession, table: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel if an integer `partition_column` is given. Filters are pushed down."""
        options = self.options(table)
        if partition_column:
            bounds_query = f"(SELECT MIN({partition_column}) AS lowest, MAX({partition_column}) AS highest FROM {table}) bounds"
            options |= self.range_options(
                partition_column,
                *spark.read.load(format="jdbc", **self.options(bounds_query)).first(),
            )
        return spark.read.load(format="jdbc", **options)

    def write(self, df: DataFrame, table: str, overwrite: bool = False) -> None:
        """Append to a table in batches. With `overwrite`, truncate the table first, preserving its definition."""
        options = {
            **self.options(table),
            "numPartitions": str(self.max_connections),
            "truncate": "true",
        }
        df.write.save(
            format="jdbc", mode="overwrite" if overwrite else "append", **options
        )
