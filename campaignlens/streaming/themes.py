"""Monthly theme engagement kept current while measured posts arrive as a stream.

Every batch writes its exact sums per submitter, month and theme. The result table is built from the sums of all batches
so far, joined to the user rows, so a submitter with a huge share of the posts is a few rows in that join. There is no
watermark, so a post of any month, however late, is counted. A re-delivered copy of a post (same id) is dropped, which
keeps one id per post as state; a RocksDB state store holds it off the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reports import monthly_theme_partials, theme_trend_of
from ..session import new_run_dir
from ..sources.tables import read_table
from .common import last_version, mark_version, read_stream, run_available, version_path


def stream_theme_engagement(
    spark: SparkSession, location: str, run: str | None = None
) -> DataFrame:
    """Runs the theme trend over the post stream; returns the result table after every available row.

    Pass the ``run`` folder of an earlier run to resume it: only files that arrived since are processed.
    """
    run = run or new_run_dir(spark, "stream_theme_engagement")
    users = read_table(spark, "app_user", location)
    posts = read_stream(spark, location, "monitoring_link").dropDuplicates(["id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        monthly_theme_partials(batch).write.mode("overwrite").parquet(f"{run}/sums/batch={batch_id}")
        sums = spark.read.parquet(f"{run}/sums").where(F.col("batch") <= batch_id).drop("batch")
        theme_trend_of(sums, users).write.mode("overwrite").parquet(version_path(run, "result", batch_id))
        mark_version(spark, run, batch_id)

    run_available(posts, run, handle)
    last = last_version(spark, run)
    if last is None:
        return spark.createDataFrame([], "month date, tema string, engagement double, total_content bigint")
    return spark.read.parquet(version_path(run, "result", last))
