"""A hand-worked cohort: every profile value below was derived by hand from the definitions."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from journeylens.params import DEFAULTS
from journeylens.plans.stages import SegmentationRun
from tests.fixtures import worked_example

PARAMS = dataclasses.replace(DEFAULTS, since=dt.datetime(2023, 1, 4), more_than=1)

EXPECTED = {
    "total_sessions": (4, 2, 2),
    "total_trips": (3, 1, 0),
    "total_cancellations": (1, 0, 0),
    "total_cancellation_rate": (1 / 3, 0, 0),
    "conversion_rate": (0.75, 0.5, 0),
    "prefers_flights": (0, 0, 0),
    "prefers_hotels": (1 / 3, 1, 0),
    "prefers_both": (2 / 3, 0, 0),
    "flight_discount_proportion": (0.5, 0, 0),
    "hotel_discount_proportion": (0.25, 0.5, 0),
    "both_discount_proportion": (0, 0, 0),
    "average_flight_discount": (0.15, 0, 0),
    "average_hotel_discount": (0.10, 0.05, 0),
    "discount_responsiveness": (1 / 12, 0.5, 0),
    "average_clicks": (25, 5, 0),
    "total_clicks": (100, 5, 0),
    "click_efficiency": (100 / 3, 5, 0),
    "engagement_index": (0.75, 1, 0),
    "average_checked_bags": (1, 0, 0),
    "total_hotel_usd_spent": (550, 100, 0),
    "total_flight_usd_spent": (1000, 0, 0),
    "total_usd_spent": (1550, 100, 0),
    "package_usd_spent": (1400, 0, 0),
    "ADS_hotel": (15, 5, None),
    "scaled_hotel_ads": (1, 0, 0),
    "hotel_hunter_index": (0.025, 0, 0),
    "ads_per_km": (100 / (2 * 111.31949079327356), 0, 0),
    "scaled_ads_per_km": (1, 0, 0),
    "flight_hunter_index": (0.075, 0, 0),
}


@pytest.fixture(scope="module")
def run(spark):
    return SegmentationRun(spark, base="", params=PARAMS, tables=worked_example(spark))


def test_profile_values(run):
    rows = {r.user_id: r.asDict() for r in run.enriched_stage.collect()}
    assert sorted(rows) == [1, 2, 3]
    for column, values in EXPECTED.items():
        for uid, want in zip((1, 2, 3), values):
            got = rows[uid][column]
            if want is None:
                assert got is None, (column, uid, got)
            else:
                assert got == pytest.approx(want, rel=1e-9, abs=1e-12), (column, uid, got, want)


def test_profile_text_defaults_and_latest_session(run):
    rows = {r.user_id: r for r in run.user_profile.collect()}
    assert rows[2].gender == "" and rows[2].home_city == "" and rows[2].married is None
    assert rows[1].latest_session == dt.date(2023, 1, 6)
    assert rows[1].total_usd_spent == pytest.approx(1550)


def test_age_uses_fixed_clock(run):
    ages = {r.user_id: (r.age, r.days_since_last_session) for r in run.age_recency.collect()}
    # 1980-01-01 to 2023-08-08 is 15925 days = 43.6 years of 365.25 days
    assert ages[1] == (43, (dt.date(2023, 8, 8) - dt.date(2023, 1, 6)).days)
    assert ages[3][0] is None
