"""Bulk changes: acceptance rules, replays and keyed updates, on rows built by the tests."""

from __future__ import annotations

import datetime


from campaignlens.operators import changes
from campaignlens.plans import changes as jobs
from campaignlens.sources.tables import read_table

AS_OF = datetime.date(2026, 1, 5)
SUBS = "id bigint, medsos string, tema string, link string, user_input string, tgl_input date, user_update string, tgl_update date"
BATCH = "seq bigint, actor string, id bigint, medsos string, tema string, link string, received_at timestamp_ntz"
T = datetime.datetime(2026, 1, 1)


def test_append_rejects_duplicates_repeats_and_incomplete_rows(spark):
    subs = spark.createDataFrame([(1, "TikTok", None, "https://v.example/A", "u1", AS_OF, None, None)], SUBS)
    batch = spark.createDataFrame(
        [
            (1, "u2", None, "tiktok", None, " HTTPS://V.EXAMPLE/a ", T),
            (2, "u2", None, "tiktok", None, "https://v.example/A?x=1", T),
            (3, "u3", None, "tiktok", None, "https://v.example/a?X=1", T),
            (4, "u3", None, "", "t", "https://v.example/new", T),
            (5, "u3", None, "ig", "t", "   ", T),
            (5, "u3", None, "ig", "t", "   ", T),
        ],
        BATCH,
    )
    change = changes.append_submissions(subs, batch, AS_OF, high_water=1)
    reasons = {r["seq"]: r["reason"] for r in change.rejected.collect()}
    assert reasons == {1: "duplicate", 3: "repeat_in_batch", 4: "missing_field"}
    state = change.state.collect()
    assert len(state) == 3
    new = {r["id"]: r for r in state if r["id"] != 1}
    assert {r["link"] for r in new.values()} == {"https://v.example/A?x=1", "   "}
    assert all(i > 1 for i in new) and len(new) == 2
    again = changes.append_submissions(change.state, batch, AS_OF, high_water=change.high_water)
    assert again.state.count() == 3


def test_update_rules(spark):
    subs = spark.createDataFrame(
        [
            (1, "TikTok", "a", "https://v.example/1", "u1", AS_OF, None, None),
            (2, "TikTok", "a", "https://v.example/2", "u2", AS_OF, None, None),
            (3, "TikTok", "a", "https://v.example/3", "u3", AS_OF, None, None),
        ],
        SUBS,
    )
    batch = spark.createDataFrame(
        [
            (1, "x", 1, "ig", "b", "https://v.example/1 ", T),
            (2, "x", 2, "ig", "", "https://v.example/new", T),
            (3, "x", 9, "ig", "b", "https://v.example/9", T),
            (4, "x", 3, "ig", "b", "https://v.example/2", T),
            (5, "x", 2, "ig", "b", "https://v.example/free", T),
            (6, "x", 2, "ig", "c", "https://v.example/free2", T),
        ],
        BATCH,
    )
    change = changes.update_submissions(subs, batch, AS_OF)
    reasons = {r["seq"]: r["reason"] for r in change.rejected.collect()}
    assert reasons == {2: "missing_field", 3: "unknown_id", 4: "conflict", 5: "superseded"}
    state = {r["id"]: r for r in change.state.collect()}
    assert state[1]["tema"] == "b" and state[1]["user_update"] == "x" and state[1]["tgl_update"] == AS_OF
    assert state[2]["link"] == "https://v.example/free2"
    assert state[3]["link"] == "https://v.example/3" and state[3]["user_update"] is None


def test_rejected_edit_blocks_no_other(spark):
    """The first edit asks for a link that row 2 holds; the second leaves row 2 its own link."""
    rows = [(i, "TikTok", "a", f"https://v.example/{i}", "u1", AS_OF, None, None) for i in (1, 2)]
    asked = [(1, "x", 1, "ig", "b", "https://v.example/2", T), (2, "x", 2, "ig", "b", "https://v.example/2", T)]
    change = changes.update_submissions(spark.createDataFrame(rows, SUBS), spark.createDataFrame(asked, BATCH), AS_OF)
    assert [tuple(r) for r in change.rejected.collect()] == [(1, "conflict")]
    assert {r["id"]: r["tema"] for r in change.state.collect()} == {1: "a", 2: "b"}


def test_keep_if_null_update(spark):
    team = spark.createDataFrame([(1, "u1", "old", "a.png")], "id bigint, userid string, alamat string, file string")
    edits = spark.createDataFrame([(1, 1, "u1", None, None)], "seq bigint, id bigint, userid string, alamat string, file string")
    change = changes.update_records(team, edits, key=["id"], overwrite=["userid", "alamat"], keep_if_null=["file"])
    row = change.state.first()
    assert row["alamat"] is None and row["file"] == "a.png"


def test_replace_grants(spark):
    grants = spark.createDataFrame([("01", "M1"), ("01", "M2"), ("02", "M1"), ("99", "M1"), ("99", "M1")], "roleid string, menu_id string")
    requests = spark.createDataFrame(
        [("01", []), ("02", [("M3", True), ("M3", True), ("M4", False)])],
        "roleid string, menus array<struct<id:string,checked:boolean>>",
    )
    got = sorted(tuple(r) for r in changes.replace_grants(grants, requests).state.collect())
    assert got == [("02", "M3"), ("99", "M1"), ("99", "M1")]


def test_delete_reports_missing_keys(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    keys = spark.createDataFrame([(2,), (3,)], "id bigint")
    change = changes.delete_records(t, keys, ["id"])
    assert [tuple(r) for r in change.state.collect()] == [(1, "a")]
    assert [r["id"] for r in change.rejected.collect()] == [3]


def test_check_keys_guards_inserts_and_updates(spark):
    target = spark.createDataFrame([("M1", "S1"), ("M1", "S2")], "menu_id string, sub_menu_id string")
    batch = spark.createDataFrame([(1, "M1", "S1"), (2, "M1", "S3")], "seq bigint, menu_id string, sub_menu_id string")
    ok, bad = changes.check_keys(batch, target, ["menu_id", "sub_menu_id"], must_exist=True)
    assert [r["seq"] for r in ok.collect()] == [1] and [r["seq"] for r in bad.collect()] == [2]
    ok, bad = changes.check_keys(batch, target, ["menu_id", "sub_menu_id"], must_exist=False)
    assert [r["seq"] for r in ok.collect()] == [2]


def test_reading_a_table_with_another_schema_fails(spark):
    import tempfile

    import pytest

    from campaignlens.sources.tables import SchemaMismatch, read_table

    folder = tempfile.mkdtemp(prefix="campaignlens-schema-")
    # A made-up cfg_role table whose roleid is a number instead of text.
    spark.createDataFrame([(1, "Admin")], "roleid int, rolename string").write.parquet(f"{folder}/cfg_role.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, "cfg_role", folder)
    spark.createDataFrame([("01", "Admin")], "roleid string, rolename string").write.parquet(f"{folder}/ok/cfg_role.parquet")
    assert read_table(spark, "cfg_role", f"{folder}/ok").collect() == [("01", "Admin")]


def test_activity_batch(spark, odd):
    """Every new activity is added once under a fresh id; an edit without a photo name keeps the stored photo."""
    stored = {r["id"]: r for r in read_table(spark, "kegiatan", odd).collect()}
    batch = {r["seq"]: r for r in read_table(spark, "kegiatan_batch", odd).collect()}
    added = jobs.add_activities(spark, odd).collect()
    assert len(added) == len(stored) + sum(r["id"] is None for r in batch.values())
    assert len({r["id"] for r in added}) == len(added)
    edits = {r["id"]: r for _, r in sorted(batch.items()) if r["id"] in stored}
    for row in jobs.update_activities(spark, odd).collect():
        old, edit = stored[row["id"]], edits.get(row["id"])
        if edit is None:
            assert row == old
        else:
            assert all(row[c] == edit[c] for c in ("kegiatan", "tgl_kegiatan", "alamat", "keterangan"))
            assert all(row[c] == (old[c] if edit[c] is None else edit[c]) for c in ("file1", "file2", "file3"))
