"""Continuous capture-to-monitoring: measured posts stay current as capture responses arrive.

State is every batch's latest metadata and oEmbed document per url by seq, reduced to the few fields that count. A link's
record is chosen from those of all batches, so a late capture never overwrites a newer one and a repeated delivery changes
nothing. Each batch recomputes only the links it touched (all case spellings of them) and writes one delta row per affected
submission: a fresh row from a successful reconciled capture, or a mark that an earlier batch's row no longer counts. The
current table is the starting table, updated with each id's latest delta, so the result equals the batch job over the whole
capture table. Starting rows are read for that only, not in every batch.

A batch writes only what it touched: its latest documents go to ``latest/batch=<id>``, partitioned by a hash
bucket of the lower-cased url, and a batch reads back only the buckets of its own links; monitoring deltas
go to ``deltas/batch=<id>``. A replayed batch overwrites its own folders and ignores them when reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import link_key
from ..operators.changes import monitoring_updates, upserted_posts
from ..operators.ingest import documents_of, latest_documents, record_of
from ..session import new_run_dir
from ..sources.tables import path_exists, read_table
from .common import final_state, last_version, mark_version, read_stream, run_available, version_path

BUCKETS = 64


def url_bucket(url: str = "url") -> Column:
    """Hash bucket of a lower-cased url: every case spelling of a link lands in the same bucket."""
    return F.pmod(F.xxhash64(F.lower(F.col(url))), F.lit(BUCKETS)).cast("int")


def current_monitoring(spark: SparkSession, start: DataFrame, run: str, upto: int | None = None) -> DataFrame:
    """The starting rows, updated with each id's latest delta (through batch ``upto``); a mark leaves the starting row."""
    path = f"{run}/deltas"
    if not path_exists(spark, path):
        return start
    deltas = spark.read.parquet(path)
    if upto is not None:
        deltas = deltas.where(F.col("batch") <= upto)
    fields = [c for c in start.columns if c != "saved"]
    latest = deltas.groupBy("id").agg(F.max_by(F.struct("_present", *fields), "batch").alias("d"))
    return upserted_posts(start, latest.where("d._present").select("id", *(F.col(f"d.{c}") for c in fields if c != "id")))


def stream_capture_to_monitoring(spark: SparkSession, location: str, run: str | None = None) -> DataFrame:
    """Keeps measured posts current over the capture stream; writes and returns the state after every available row.

    Pass the ``run`` folder of an earlier run to resume it: only files that arrived since are processed.
    """
    run = run or new_run_dir(spark, "stream_capture_to_monitoring")
    subs = read_table(spark, "inputan_link", location)
    start = read_table(spark, "monitoring_link", location)

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = path_exists(spark, f"{run}/latest")
        # Bodies are read here only. What follows needs the fields of their documents, as written.
        arrived = latest_documents(documents_of(batch), url_bucket().alias("bucket"))
        arrived.write.mode("overwrite").partitionBy("bucket").parquet(f"{run}/latest/batch={batch_id}")
        arrived = spark.read.schema(arrived.schema).parquet(f"{run}/latest/batch={batch_id}")
        documents = arrived.drop("bucket")
        if stored:
            buckets = [r[0] for r in arrived.select("bucket").distinct().collect()]
            earlier = spark.read.parquet(f"{run}/latest").where((F.col("batch") < batch_id) & F.col("bucket").isin(buckets))
            links = arrived.select(F.lower("url").alias("_k"))
            earlier = earlier.join(links, F.lower(earlier["url"]) == links["_k"], "left_semi")
            documents = documents.unionByName(earlier.select(*documents.columns))
        records = record_of(documents)
        records.write.mode("overwrite").parquet(version_path(run, "reconciled", batch_id))
        records = spark.read.schema(records.schema).parquet(version_path(run, "reconciled", batch_id))
        # Written before the deltas, so that links are matched once though two steps need the fresh rows.
        fresh = monitoring_updates(subs, records)
        fresh.write.mode("overwrite").parquet(version_path(run, "fresh", batch_id))
        fresh = spark.read.schema(fresh.schema).parquet(version_path(run, "fresh", batch_id))
        deltas = fresh.withColumn("_present", F.lit(True))
        if stored:
            # An earlier batch may have measured submissions whose links have no successful capture now.
            touched = records.select(F.lower("url").alias("_k"))
            affected = subs.select("id", link_key("link").alias("_k")).join(touched, "_k", "left_semi").select("id")
            failing = affected.join(fresh.select("id"), "id", "left_anti").withColumn("_present", F.lit(False))
            deltas = deltas.unionByName(failing, allowMissingColumns=True)
        deltas.write.mode("overwrite").parquet(f"{run}/deltas/batch={batch_id}")
        failed = records.where(~F.col("ok")).select("url", "error")
        failed.write.mode("overwrite").parquet(version_path(run, "failed_captures", batch_id))
        mark_version(spark, run, batch_id)

    run_available(read_stream(spark, location, "fetch_capture"), run, handle)
    last = last_version(spark, run)
    state = start if last is None else current_monitoring(spark, start, run, last)
    return final_state(spark, location, run, "monitoring_link", state)
