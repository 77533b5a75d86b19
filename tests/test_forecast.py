"""The submission forecast against a plain loop, and against repeating last week's pace."""

from __future__ import annotations

import datetime
import random

import pytest

from campaignlens.operators import forecast
from campaignlens.plans import dashboards

TODAY = datetime.date(2024, 5, 21)


def plain_forecast(counts: list[float]) -> tuple[float, float]:
    """(level, test error) of the weight that did best before the test weeks."""
    results = []
    for weight in forecast.WEIGHTS:
        level, errors = sum(counts[: forecast.START_WEEKS]) / forecast.START_WEEKS, []
        for count in counts[forecast.START_WEEKS :]:
            errors.append(abs(count - level))
            level += weight * (count - level)
        tests = forecast.TEST_WEEKS
        results.append((sum(errors[:-tests]), sum(errors[-tests:]), level))
    return min(results)[2], min(results)[1] / forecast.TEST_WEEKS


def test_against_a_plain_loop(spark):
    draw = random.Random(8)
    weekly = [draw.randint(0, 9) for _ in range(forecast.WEEKS)]
    subs = [
        ("u1", TODAY - datetime.timedelta(days=7 * (forecast.WEEKS - 1 - week) + draw.randint(0, 6)))
        for week, count in enumerate(weekly)
        for _ in range(count)
    ]
    subs += [("u1", TODAY + datetime.timedelta(days=1)), ("u1", None), ("admin", TODAY), (None, TODAY), ("u1", datetime.date(2020, 1, 1))]
    users = [("u1", "2", " bandung"), ("u1", "01", "Cimahi"), ("u2", "02", "BANDUNG "), ("u3", "02", None), ("admin", "01", "X"), ("u4", "002", "X")]
    found = forecast.submission_forecast(
        spark.createDataFrame(subs, "user_input string, tgl_input date"),
        spark.createDataFrame(users, "userid string, roleid string, kota string"),
        TODAY,
    )
    rows = {row["city"]: row for row in found.collect()}
    assert set(rows) == {"BANDUNG", None}
    sent = sum(user == "u1" and day is not None and datetime.date(2024, 5, 1) <= day <= TODAY for user, day in subs)
    level, error = plain_forecast([float(count) for count in weekly])
    got = rows["BANDUNG"]
    assert (got["creators"], got["submitted"], got["needed"]) == (2, sent, max(0, 7 - sent) + 7)
    assert got["expected"] == pytest.approx(level * 10 / 7)
    assert got["forecast_error"] == pytest.approx(error)
    assert tuple(rows[None])[1:] == (1, 0, 7, 0.0, 7.0, 0.0, 0.0)


@pytest.mark.parametrize("today", [datetime.date(2025, 12, 20), datetime.date(2025, 6, 30), datetime.date(2024, 11, 3)])
def test_beats_the_pace_of_last_week(spark, sf01, today):
    rows = dashboards.submission_forecast(spark, sf01, today).collect()
    assert 0 < sum(row["forecast_error"] for row in rows) <= sum(row["last_week_error"] for row in rows)
    assert all(row["expected"] >= 0 and row["shortfall"] >= 0 for row in rows)
