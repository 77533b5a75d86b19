"""Writing results: table states, rejected rows, JSON record extracts and id high-water marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import DATED_TABLES
from .tables import path_exists


def write_table(df: DataFrame, path: str) -> str:
    """Writes ``df`` as Parquet to a new folder; an existing folder is an error, never overwritten."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_state(df: DataFrame, table: str, path: str) -> str:
    """Writes a table's next state. Dated tables are laid out by date, so that a month's report skips other files."""
    if table in DATED_TABLES:
        df = df.repartitionByRange(DATED_TABLES[table], "id")
    return write_table(df, path)


def write_by_month(df: DataFrame, path: str) -> str:
    """Writes ``df`` with a folder for each ``month``, so that one month can be read, or replaced, alone."""
    # Rebalancing splits a busy month over several files.
    df.hint("rebalance", "month").write.mode("errorifexists").partitionBy("month").parquet(path)
    return path


def replace_months(df: DataFrame, path: str) -> None:
    """Replaces the months that ``df`` holds rows of; the files of all others stay as they are.

    Rows must not come from ``path`` itself.
    """
    writer = df.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("month").parquet(path)


def export_records(df: DataFrame, path: str) -> str:
    """Writes ``df`` as JSON lines, one record per row, keeping null fields."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def mark_path(state_path: str) -> str:
    """Where the highest id of a table is kept: beside the table, so that it can be written first."""
    return state_path.rstrip("/").removesuffix(".parquet") + ".high_water"


def write_high_water(spark: SparkSession, state_path: str, high_water: int) -> None:
    """Stores the highest id ever issued beside a table state."""
    mark = spark.createDataFrame([(int(high_water),)], "high_water BIGINT").coalesce(1)
    mark.write.mode("errorifexists").parquet(mark_path(state_path))


def read_high_water(spark: SparkSession, state_path: str, table: DataFrame) -> int:
    """The highest id issued for a table: the mark stored beside it, else the largest stored id.

    Every writer keeps the mark, so a deleted row's id is never issued again; only a table without a mark
    (one that was loaded from elsewhere) is scanned for its largest id.
    """
    if path_exists(spark, mark_path(state_path)):
        mark = spark.read.parquet(mark_path(state_path)).agg(F.max("high_water")).first()[0]
        if mark is not None:
            return int(mark)
    stored = table.agg(F.max("id")).first()[0]
    return int(stored or 0)
