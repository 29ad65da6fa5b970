"""Past versions of profiles against profiles computed from the sessions of that time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from journeylens.operators.history import VERSION_COLUMNS, merged_history, profile_history
from journeylens.params import DEFAULTS
from journeylens.plans.stages import SegmentationRun
from journeylens.sources.tables import SiteTables
from tests.compare import assert_frames_match

SHARED = [c for c in VERSION_COLUMNS if c not in ("valid_from", "valid_to")]


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return SiteTables.read(spark, sf0001)


@pytest.fixture(scope="module")
def versions(tables):
    return profile_history(tables).cache()


@pytest.mark.parametrize("day", [dt.date(2023, 3, 20), dt.date(2023, 5, 31), None])
def test_versions_equal_the_profile_of_their_day(spark, sf0001, tables, versions, day):
    then = tables.sessions if day is None else tables.sessions.where(F.to_date("session_start") <= F.lit(day))
    want = SegmentationRun(spark, sf0001, DEFAULTS, tables.with_sessions(then)).user_profile.select(*SHARED).toPandas()
    held = F.col("valid_to").isNull() if day is None else (F.col("valid_from") <= F.lit(day)) & (F.coalesce("valid_to", F.lit(day)) >= F.lit(day))
    assert len(want) > 0
    assert_frames_match(versions.where(held).select(*SHARED), want, ["user_id"])


def test_versions_follow_each_other_without_gaps(versions):
    rows = versions.select("user_id", "valid_from", "valid_to").toPandas().sort_values(["user_id", "valid_from"])
    following = rows.groupby("user_id")["valid_from"].shift(-1)
    assert all(until == after - dt.timedelta(1) for until, after in zip(rows["valid_to"], following) if isinstance(after, dt.date))
    assert rows["valid_to"].isna().sum() == rows["user_id"].nunique()


def test_late_sessions_correct_past_versions(tables, versions):
    late = F.crc32("session_id") % 10 == 0
    before = profile_history(tables.with_sessions(tables.sessions.where(~late)))
    merged = merged_history(before, tables, tables.sessions.where(late))
    assert_frames_match(merged, versions.toPandas(), ["user_id", "valid_from"])
