"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.changes import persist_state
from ..sources.schemas import schema_of
from ..sources.tables import path_exists, table_path


def read_stream(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A stored table read as a stream of arriving files, with its declared schema.

    A table stored as a folder of part files is streamed as that folder; a table stored as one file is
    streamed from its parent folder, filtered to that file name.
    """
    path = table_path(location, name)
    files = spark.read.parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").split("/")[-1])
    reader = spark.readStream.schema(schema_of(name))
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)
    return reader.parquet(path)


def run_available(stream: DataFrame, run: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Processes everything available now, batch by batch, with the checkpoint under ``run``."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{run}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def final_state(spark: SparkSession, location: str, run: str, table: str, state: DataFrame, high_water: int | None = None):
    """Writes a table's state at the end of a run where other jobs can read it, and returns it.

    The folder holds ``<table>.parquet``, so a later run can start from it.
    """
    return persist_state(spark, location, f"{run}/states/{uuid.uuid4().hex[:10]}", table, state, high_water)


def version_path(run: str, name: str, batch_id: int) -> str:
    return f"{run}/{name}/v={batch_id}"


def mark_version(spark: SparkSession, run: str, batch_id: int) -> None:
    """Records that batch ``batch_id`` wrote its versions (a replay records it again, which is harmless)."""
    spark.createDataFrame([(batch_id,)], "batch_id BIGINT").coalesce(1).write.mode("append").parquet(
        f"{run}/_versions"
    )


def last_version(spark: SparkSession, run: str) -> int | None:
    """The highest batch id whose versions were written in this run, or None before the first batch."""
    path = f"{run}/_versions"
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
