"""Continuous submission intake: new links are accepted as request rows arrive.

The stored submissions are the starting table plus every accepted row written so far, so a link is checked
against all of them, however old (uniqueness has no time limit, hence no watermark). Within a batch the
earliest received request per link key wins, then the lowest seq.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes
from ..session import new_run_dir
from ..sources.schemas import schema_of
from ..sources.sinks import read_high_water
from ..sources.tables import path_exists, read_table, table_path
from .common import final_state, read_stream, run_available

AS_OF = datetime.date(2026, 1, 5)
ARRIVAL_ORDER = ("received_at", "seq")


def accepted_rows(spark: SparkSession, run: str, before: int | None = None) -> DataFrame | None:
    """Rows accepted in this run, from batches before ``before`` (all batches when None)."""
    path = f"{run}/accepted"
    if not path_exists(spark, path):
        return None
    rows = spark.read.parquet(path)
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    return rows.select(*schema_of("inputan_link").names)


def stored_submissions(spark: SparkSession, base: DataFrame, run: str, before: int | None = None) -> DataFrame:
    """The starting submissions plus the rows accepted so far in this run.

    A batch sees only earlier batches, so a replayed batch does not find its own first attempt.
    """
    accepted = accepted_rows(spark, run, before)
    return base if accepted is None else base.unionByName(accepted)


def intake_batch(
    spark: SparkSession,
    base: DataFrame,
    base_high: int,
    run: str,
    batch: DataFrame,
    batch_id: int,
    as_of: datetime.date = AS_OF,
) -> None:
    """Decides one batch of requests against the stored and earlier accepted rows and writes its outcome.

    Every output goes to folders named by ``batch_id`` and is overwritten on a replay, so a batch that runs
    again after a failure writes the same rows once.
    """
    stored = stored_submissions(spark, base, run, before=batch_id)
    earlier = accepted_rows(spark, run, before=batch_id)
    high = base_high if earlier is None else max(base_high, earlier.agg(F.max("id")).first()[0] or 0)
    decisions = f"{run}/decisions/batch={batch_id}"

    def materialize(df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(decisions)
        return spark.read.schema(df.schema).parquet(decisions)

    change = changes.append_submissions(stored, batch, as_of, high, order=ARRIVAL_ORDER, materialize=materialize)
    change.extra["accepted"].write.mode("overwrite").parquet(f"{run}/accepted/batch={batch_id}")
    change.rejected.write.mode("overwrite").parquet(f"{run}/rejected/batch={batch_id}")


def stream_append_submissions(
    spark: SparkSession, location: str, as_of: datetime.date = AS_OF, run: str | None = None
) -> DataFrame:
    """Runs the intake over the request stream; writes and returns the submissions after every available row.

    Pass the ``run`` folder of an earlier run to resume it: only files that arrived since are processed.
    """
    run = run or new_run_dir(spark, "stream_append_submissions")
    base = read_table(spark, "inputan_link", location)
    # The starting table's mark is read once; later batches add only the ids accepted in this run.
    base_high = read_high_water(spark, table_path(location, "inputan_link"), base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        intake_batch(spark, base, base_high, run, batch, batch_id, as_of)

    run_available(read_stream(spark, location, "submission_batch"), run, handle)
    accepted = accepted_rows(spark, run)
    high = base_high if accepted is None else max(base_high, accepted.agg(F.max("id")).first()[0] or 0)
    return final_state(spark, location, run, "inputan_link", stored_submissions(spark, base, run), high)
