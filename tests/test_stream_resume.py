"""Streaming jobs over two deliveries: a first part, then the rest with re-delivered copies and late rows.

The tables are written by the test as folders of part files under a temporary folder, so that new files can
arrive between two runs of the same job, which resumes from its checkpoint.
"""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from campaignlens.operators import changes as change_ops
from campaignlens.plans import dashboards
from campaignlens.session import new_run_dir
from campaignlens.sources.schemas import schema_of
from campaignlens.sources.tables import read_table
from campaignlens.streaming import intake, monitoring, themes

from .conftest import as_bag

# Each streamed table with the static tables its job reads, and the column that orders its deliveries.
STREAMS = {
    "intake": ("submission_batch", "seq", ("inputan_link",)),
    "capture": ("fetch_capture", "seq", ("inputan_link", "monitoring_link")),
    "themes": ("monitoring_link", "id", ("app_user",)),
}


@pytest.fixture(scope="module")
def deliveries(spark, sf01):
    """One table folder per job; the returned callback delivers the rest of each streamed table."""
    root = tempfile.mkdtemp(prefix="campaignlens-stream-")
    later = []
    folders = {}
    for job, (name, col, static) in STREAMS.items():
        folder = os.path.join(root, job)
        folders[job] = folder
        for other in static:
            read_table(spark, other, sf01).write.parquet(os.path.join(folder, f"{other}.parquet"))
        df = read_table(spark, name, sf01)
        cut = df.approxQuantile(col, [0.6], 0.0)[0]
        first = df.where(F.col(col) <= cut)
        # The rest, plus re-delivered copies of rows of the first part.
        second = df.where(F.col(col) > cut).unionByName(first.limit(25))
        first.write.parquet(os.path.join(folder, f"{name}.parquet"))
        later.append((second, os.path.join(folder, f"{name}.parquet")))

    def deliver_rest():
        for df, path in later:
            df.write.mode("append").parquet(path)

    return folders, deliver_rest


def test_streams_resume_and_equal_batch(spark, sf01, deliveries):
    folders, deliver_rest = deliveries
    runs = {name: new_run_dir(spark, name) for name in STREAMS}
    intake.stream_append_submissions(spark, folders["intake"], run=runs["intake"])
    monitoring.stream_capture_to_monitoring(spark, folders["capture"], run=runs["capture"])
    themes.stream_theme_engagement(spark, folders["themes"], run=runs["themes"])
    deliver_rest()
    got_intake = intake.stream_append_submissions(spark, folders["intake"], run=runs["intake"])
    got_capture = monitoring.stream_capture_to_monitoring(spark, folders["capture"], run=runs["capture"])
    got_themes = themes.stream_theme_engagement(spark, folders["themes"], run=runs["themes"])
    # A third run with nothing new keeps the result.
    again = monitoring.stream_capture_to_monitoring(spark, folders["capture"], run=runs["capture"])
    assert as_bag(again.collect()) == as_bag(got_capture.collect())

    captures_all = read_table(spark, "fetch_capture", sf01)
    want_capture = change_ops.build_monitoring(
        read_table(spark, "monitoring_link", sf01), captures_all, read_table(spark, "inputan_link", sf01)
    ).state
    assert as_bag(got_capture.collect()) == as_bag(want_capture.collect())

    want_themes = dashboards.monthly_theme_trend(spark, sf01)
    assert as_bag(got_themes.collect()) == as_bag(want_themes.collect())

    subs = read_table(spark, "inputan_link", sf01)
    want_intake = change_ops.append_submissions(
        subs, read_table(spark, "submission_batch", sf01), intake.AS_OF, 10**12, order=intake.ARRIVAL_ORDER
    ).state
    assert as_bag(got_intake.drop("id").collect()) == as_bag(want_intake.drop("id").collect())
    ids = [r["id"] for r in got_intake.collect()]
    assert len(ids) == len(set(ids))


def test_links_that_fail_later_get_their_starting_rows_back(spark, tmp_path):
    tables, run = str(tmp_path / "tables"), new_run_dir(spark, "capture_failures")

    def deliver(name, *rows):
        fields = schema_of(name)
        frame = spark.createDataFrame([tuple(row.get(c) for c in fields.names) for row in rows], fields)
        frame.coalesce(1).write.mode("append").parquet(f"{tables}/{name}.parquet")

    # Made-up posts and captures. Submission 1 has a starting row, 2 and 3 have none, 4 has no link, 5 is never captured.
    links = {1: "https://a.example/1", 2: " HTTPS://B.example/2 ", 3: "https://c.example/3", 4: None, 5: "https://e.example/5"}
    deliver("inputan_link", *({"id": i, "link": link, "user_input": None if i == 3 else "ana"} for i, link in links.items()))
    deliver("monitoring_link", {"id": 1, "view": "7", "saved": "2"}, {"id": 5, "view": "8"}, {"id": 6, "link": "gone"})

    def capture(seq, url, views=None, kind="metadata"):
        body = None if views is None else f'{{"uploader": "ana", "view_count": {views}}}'
        at = datetime.datetime(2024, 3, 1) + datetime.timedelta(minutes=seq)
        return {"url": url, "kind": kind, "seq": seq, "fetched_at": at, "body": body, "error": None if body else "gone"}

    a, b, c = "https://a.example/1", "https://b.example/2", "https://c.example/3"
    deliveries = (
        [capture(1, a, kind="page")],
        [capture(10, a, 100), capture(11, b, 200), capture(12, c, 300), capture(12, c, 300)],
        [capture(20, a), capture(21, b), capture(22, c.upper())],
        [capture(15, a, 150), capture(30, b.upper(), 230), capture(12, c, 300)],
    )
    views = [("7", None, None), ("100", "200", "300"), ("7", None, "300"), ("7", "230", "300")]
    for rows, wanted in zip(deliveries, views, strict=True):
        deliver("fetch_capture", *rows)
        streamed = monitoring.stream_capture_to_monitoring(spark, tables, run=run).collect()
        starting, captures, subs = (read_table(spark, name, tables) for name in ("monitoring_link", "fetch_capture", "inputan_link"))
        assert as_bag(streamed) == as_bag(change_ops.build_monitoring(starting, captures, subs).state.collect())
        found = {row["id"]: row["view"] for row in streamed}
        assert tuple(found.get(i) for i in (1, 2, 3)) == wanted and found[5] == "8" and 6 in found


def test_replayed_intake_batch_writes_its_rows_once(spark, sf01):
    subs = read_table(spark, "inputan_link", sf01)
    batch = read_table(spark, "submission_batch", sf01)
    run = new_run_dir(spark, "intake_replay")
    intake.intake_batch(spark, subs, 10**9, run, batch, 0)
    first = intake.stored_submissions(spark, subs, run).collect()
    intake.intake_batch(spark, subs, 10**9, run, batch, 0)
    again = intake.stored_submissions(spark, subs, run).collect()
    assert as_bag(first) == as_bag(again)
    assert len(first) > subs.count()


def test_next_run_starts_from_the_written_state(spark, sf001):
    first = intake.stream_append_submissions(spark, sf001)
    folder = first.inputFiles()[0].split("/inputan_link.parquet/")[0]
    read_table(spark, "submission_batch", sf001).write.parquet(os.path.join(folder, "submission_batch.parquet"))
    assert intake.stream_append_submissions(spark, folder).count() == first.count()
