"""Properties of shared expressions on generated inputs, and the intake and edit rules against plain Python versions."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from campaignlens.functions.columns import link_key, round_2, video_id
from campaignlens.functions.engagement import format_count, rate

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=40))
def test_round_2_like_python(spark, xs):
    got = [r[0] for r in spark.createDataFrame([(x,) for x in xs], "x double").select(round_2(F.col("x"))).collect()]
    assert got == [round(x, 2) + 0.0 for x in xs]


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=10**13), min_size=1, max_size=40))
def test_shown_counts_are_near_the_exact_ones(spark, ns):
    """A shown count, read back, is within half of its last place."""
    shown = spark.createDataFrame([(n,) for n in ns], "n bigint").select("n", format_count(F.col("n"))).collect()
    for n, text in shown:
        unit = {"M": 10**6, "K": 1_000}.get(text[-1], 1)
        assert unit == (10**6 if n >= 10**6 else 1_000 if n >= 1_000 else 1)
        digits = Fraction(text.rstrip("MK").replace(",", ""))
        assert abs(digits * unit - n) <= (0 if unit == 1 else Fraction(unit, 20))


LINK_PARTS = st.text("/@.?= abcXYZ", max_size=12)


@SETTINGS
@given(st.lists(st.tuples(LINK_PARTS, st.integers(min_value=0, max_value=10**18), LINK_PARTS), min_size=1, max_size=40))
def test_video_id_is_found_wherever_its_path_stands(spark, links):
    rows = [(f"https://v.example{before}/video/{number}{after}", str(number)) for before, number, after in links]
    got = spark.createDataFrame(rows, "link string, number string").select(video_id("link"), "number").collect()
    assert all(found == number for found, number in got)


@SETTINGS
@given(st.lists(LINK_PARTS, min_size=1, max_size=40))
def test_link_key_ignores_case_and_outer_spaces(spark, links):
    rows = [(link, f"  {link.upper()} ") for link in links]
    got = spark.createDataFrame(rows, "a string, b string").select(link_key("a"), link_key("b")).collect()
    assert all(a == b for a, b in got)


COUNTS = st.integers(min_value=0, max_value=10**9)


@SETTINGS
@given(st.lists(st.tuples(st.integers(min_value=1, max_value=10**9), COUNTS, st.one_of(st.none(), COUNTS)), min_size=1, max_size=40))
def test_rate_is_the_exact_fraction_to_two_places(spark, rows):
    df = spark.createDataFrame(rows, "v bigint, l bigint, c bigint")
    got = df.select("v", "l", "c", rate(F.col("v"), F.col("l"), F.col("c")).alias("r")).collect()
    for row in got:
        exact = Fraction(100 * (row["l"] + (row["c"] or 0)), row["v"])
        assert abs(Fraction(row["r"]) - exact) <= Fraction(5, 1000) + exact / 10**14


LINKS = st.sampled_from(["https://v.example/a", " HTTPS://V.EXAMPLE/A ", "https://v.example/a?x=1", "https://v.example/b",
                         "   ", "", None, "https://V.example/B"])
REQUEST = st.tuples(st.sampled_from(["u1", "u2"]), st.sampled_from(["TikTok", "", None, " "]), LINKS)


def python_intake(stored_links, requests):
    """Reasons per seq and accepted links, by the intake rules, for distinct requests in seq order."""
    held = {link.strip(" ").lower() for link in stored_links if link is not None}
    taken, reasons, accepted = set(), {}, []
    for seq, (actor, medsos, link) in requests:
        if not medsos or not link:
            reasons[seq] = "missing_field"
            continue
        key = link.strip(" ").lower()
        if key in held:
            reasons[seq] = "duplicate"
        elif key in taken:
            reasons[seq] = "repeat_in_batch"
        else:
            taken.add(key)
            accepted.append((actor, medsos, link))
    return reasons, sorted(accepted, key=str)


@SETTINGS
@given(st.lists(LINKS, max_size=4), st.lists(REQUEST, min_size=1, max_size=12))
def test_intake_like_python(spark, stored_links, requests):
    import datetime

    from campaignlens.operators import changes

    day = datetime.date(2026, 1, 5)
    subs = spark.createDataFrame(
        [(i + 1, "TikTok", None, link, "u9", day, None, None) for i, link in enumerate(stored_links)],
        "id bigint, medsos string, tema string, link string, user_input string, tgl_input date, user_update string, tgl_update date",
    )
    numbered = list(enumerate(requests, start=1))
    batch = spark.createDataFrame(
        [(seq, actor, None, medsos, None, link, datetime.datetime(2026, 1, 1)) for seq, (actor, medsos, link) in numbered]
        + [(1, numbered[0][1][0], None, numbered[0][1][1], None, numbered[0][1][2], datetime.datetime(2026, 1, 1))],
        "seq bigint, actor string, id bigint, medsos string, tema string, link string, received_at timestamp_ntz",
    )
    change = changes.append_submissions(subs, batch, day, high_water=len(stored_links))
    want_reasons, want_accepted = python_intake(stored_links, numbered)
    assert {r["seq"]: r["reason"] for r in change.rejected.collect()} == want_reasons
    new_rows = change.state.where(F.col("id") > len(stored_links)).collect()
    assert sorted(((r["user_input"], r["medsos"], r["link"]) for r in new_rows), key=str) == want_accepted
    assert len({r["id"] for r in new_rows}) == len(new_rows)


EDIT = st.tuples(st.sampled_from([1, 2, 3, 9]), st.sampled_from(["ig", ""]), st.sampled_from(["t", "", None]), LINKS)


def python_edits(stored, edits):
    """Reasons per seq and the final (medsos, tema, link) per id, by the edit rules."""
    reasons, valid = {}, []
    for seq, (eid, medsos, tema, link) in edits:
        if not medsos or not link or not tema:
            reasons[seq] = "missing_field"
        elif eid not in stored:
            reasons[seq] = "unknown_id"
        else:
            valid.append((seq, eid, medsos, tema, link))
    last = {}
    for row in valid:
        if row[1] not in last or row[0] > last[row[1]][0]:
            last[row[1]] = row
    counted = sorted(last.values())
    for row in valid:
        if last[row[1]] is not row:
            reasons[row[0]] = "superseded"
    result = {i: v for i, v in stored.items()}
    taken = set()
    for seq, eid, medsos, tema, link in counted:
        key = link.strip(" ").lower()
        held = any(i != eid and v[2] is not None and v[2].strip(" ").lower() == key for i, v in stored.items())
        if held or key in taken:
            reasons[seq] = "conflict"
        else:
            taken.add(key)
            result[eid] = (medsos, tema, link)
    return reasons, result


@SETTINGS
@given(st.lists(EDIT, min_size=1, max_size=10))
def test_edits_like_python(spark, edits):
    import datetime

    from campaignlens.operators import changes

    day = datetime.date(2026, 1, 5)
    stored = {1: ("TikTok", "a", "https://v.example/a"), 2: ("TikTok", "a", "https://v.example/b"), 3: ("TikTok", "a", None)}
    subs = spark.createDataFrame(
        [(i, m, t, link, "u9", day, None, None) for i, (m, t, link) in stored.items()],
        "id bigint, medsos string, tema string, link string, user_input string, tgl_input date, user_update string, tgl_update date",
    )
    numbered = list(enumerate(edits, start=1))
    batch = spark.createDataFrame(
        [(seq, "ed", eid, medsos, tema, link, datetime.datetime(2026, 1, 1)) for seq, (eid, medsos, tema, link) in numbered],
        "seq bigint, actor string, id bigint, medsos string, tema string, link string, received_at timestamp_ntz",
    )
    change = changes.update_submissions(subs, batch, day)
    want_reasons, want_state = python_edits(stored, numbered)
    assert {r["seq"]: r["reason"] for r in change.rejected.collect()} == want_reasons
    assert {r["id"]: (r["medsos"], r["tema"], r["link"]) for r in change.state.collect()} == want_state
