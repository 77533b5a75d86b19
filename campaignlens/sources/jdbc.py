"""Reading and writing stored tables over JDBC, for deployments that keep them in a database.

A read is split into ``num_partitions`` ranges of ``id`` (the bounds come from one small aggregate query that
the database answers), so executors read in parallel instead of one connection pulling the whole table.
Tables without an ``id`` column are read in one partition; they are the small code and grant tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import schema_of


def read_table_jdbc(
    spark: SparkSession, name: str, url: str, properties: dict[str, str], num_partitions: int = 64
) -> DataFrame:
    """Reads table ``name`` with its declared columns, split on ``id`` when the table has one."""
    schema = schema_of(name)
    columns = ", ".join(schema.names)
    if "id" in schema.names:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}) bounds", properties=properties
        ).first()
        if bounds is not None and bounds["lo"] is not None:
            df = spark.read.jdbc(
                url,
                f"(SELECT {columns} FROM {name}) t",
                column="id",
                lowerBound=int(bounds["lo"]),
                upperBound=int(bounds["hi"]) + 1,
                numPartitions=num_partitions,
                properties=properties,
            )
            return df.select(*[df[c].cast(schema[c].dataType) for c in schema.names])
    df = spark.read.jdbc(url, f"(SELECT {columns} FROM {name}) t", properties=properties)
    return df.select(*[df[c].cast(schema[c].dataType) for c in schema.names])


def write_table_jdbc(df: DataFrame, name: str, url: str, properties: dict[str, str], mode: str = "append") -> None:
    """Writes a table state or a batch of new rows to table ``name``."""
    df.write.jdbc(url, name, mode=mode, properties=properties)
