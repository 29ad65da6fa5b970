"""Spark jobs against plain SQL statements of the same definitions (DuckDB)."""

from __future__ import annotations

import os

import pytest
from journeylens.plans import catalog


def test_page_rows_follow_the_extract_order(spark, sf001):
    page = catalog.session_trip_page(spark, sf001).select("user_id", "session_id").collect()
    keys = [(r.user_id, r.session_id.encode()) for r in page]
    assert keys == sorted(keys)
