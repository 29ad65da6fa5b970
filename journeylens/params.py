"""Default parameters of the segmentation jobs, kept in one place."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The 17 clustering features, in their fixed order.  Correlation screening uses
# the first 16 (age is left out).
FEATURES: tuple[str, ...] = (
    "total_cancellation_rate",
    "average_checked_bags",
    "conversion_rate",
    "prefers_flights",
    "prefers_hotels",
    "prefers_both",
    "discount_responsiveness",
    "flight_discount_proportion",
    "average_flight_discount",
    "hotel_discount_proportion",
    "average_hotel_discount",
    "both_discount_proportion",
    "flight_hunter_index",
    "hotel_hunter_index",
    "total_hotel_usd_spent",
    "total_flight_usd_spent",
    "age",
)
CORRELATION_FEATURES: tuple[str, ...] = FEATURES[:16]


@dataclass(frozen=True)
class SegmentationParams:
    """Thresholds and constants shared by the jobs.

    since / more_than choose the active cohort: users with strictly more than
    ``more_than`` distinct sessions starting on or after ``since``.  ``as_of``
    fixes the clock for age and recency so results never depend on when a job
    runs.  Perk trials measure sessions from ``trial_since`` on, and destination
    suggestions learn from what was booked before ``learn_until``.  Churn risk is
    foretold on ``risk_as_of`` for the ``silence_days`` that follow, and segments are
    compared with those before ``moved_since``.
    """

    since: dt.datetime = dt.datetime(2023, 1, 4)
    more_than: int = 7
    as_of: dt.datetime = dt.datetime(2023, 8, 8)
    trial_since: dt.datetime = dt.datetime(2023, 6, 1)
    learn_until: dt.datetime = dt.datetime(2023, 6, 1)
    risk_as_of: dt.datetime = dt.datetime(2023, 6, 1)
    silence_days: int = 60
    moved_since: dt.datetime = dt.datetime(2023, 4, 1)
    k: int = 5
    max_assignments: int = 300
    restarts: int = 10
    elbow_ks: tuple[int, ...] = tuple(range(1, 15))
    correlation_threshold: float = 0.8
    page_limit: int = 25000
    page_offset: int = 0
    features: tuple[str, ...] = field(default=FEATURES)


DEFAULTS = SegmentationParams()
