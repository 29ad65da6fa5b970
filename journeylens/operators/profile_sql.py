"""Reference SQL (DuckDB dialect) for the per-user profile queries.

Each constant is a complete query over tables registered as views named
users, sessions, flights and hotels, with the default cohort parameters
(more than 7 sessions since 2023-01-04).  The tests compare the Spark jobs
with these plain relational statements of the same definitions.
"""

# Per-user metrics of the active cohort, shared by the statements below.
PROFILE_METRICS_SQL = """
WITH ds AS (SELECT DISTINCT * FROM sessions),
cohort AS (
  SELECT user_id FROM ds
  WHERE session_start >= TIMESTAMP '2023-01-04 00:00:00'
  GROUP BY user_id HAVING count(*) > 7
),
r AS (
  SELECT s.*, f.checked_bags, f.base_fare_usd, h.hotel_per_room_usd, h.rooms,
         h.hotel_per_room_usd * h.rooms AS room_cost
  FROM ds s
  JOIN cohort c ON c.user_id = s.user_id
  JOIN users u ON u.user_id = s.user_id
  LEFT JOIN flights f ON f.trip_id = s.trip_id
  LEFT JOIN hotels h ON h.trip_id = s.trip_id
),
a AS (
  SELECT user_id,
    CAST(sum(hotel_discount_amount * room_cost) AS DOUBLE)
      / NULLIF(count(hotel_discount_amount * room_cost), 0) AS ADS_hotel,
    coalesce(CAST(sum(room_cost) AS DOUBLE), 0) AS total_hotel_usd_spent,
    coalesce(CAST(sum(base_fare_usd) AS DOUBLE), 0) AS total_flight_usd_spent,
    coalesce(CAST(sum(room_cost + base_fare_usd) AS DOUBLE), 0) AS package_usd_spent,
    coalesce(CAST(sum(flight_discount_amount) AS DOUBLE) / NULLIF(count(flight_discount_amount), 0), 0)
      AS average_flight_discount,
    coalesce(CAST(sum(hotel_discount_amount) AS DOUBLE) / NULLIF(count(hotel_discount_amount), 0), 0)
      AS average_hotel_discount,
    CAST(count(*) FILTER (WHERE flight_discount AND flight_discount_amount > 0 AND NOT hotel_discount) AS DOUBLE)
      / count(*) AS flight_discount_proportion,
    CAST(count(*) FILTER (WHERE hotel_discount AND hotel_discount_amount > 0 AND NOT flight_discount) AS DOUBLE)
      / count(*) AS hotel_discount_proportion,
    CAST(count(*) FILTER (WHERE flight_discount AND flight_discount_amount > 0
                            AND hotel_discount AND hotel_discount_amount > 0) AS DOUBLE)
      / count(*) AS both_discount_proportion,
    count(*) FILTER (WHERE trip_id IS NOT NULL AND flight_booked AND NOT hotel_booked) AS total_only_flights,
    count(*) FILTER (WHERE trip_id IS NOT NULL AND NOT flight_booked AND hotel_booked) AS total_only_hotels,
    count(*) FILTER (WHERE trip_id IS NOT NULL AND flight_booked AND hotel_booked) AS total_together,
    count(trip_id) AS total_trips,
    count(*) AS total_sessions,
    CAST(sum(page_clicks) AS DOUBLE) / NULLIF(count(page_clicks), 0) AS average_clicks,
    CAST(sum(page_clicks) AS BIGINT) AS total_clicks,
    count(DISTINCT CASE WHEN cancellation THEN trip_id END) AS total_cancellations,
    coalesce(CAST(sum(checked_bags) AS DOUBLE) / NULLIF(count(checked_bags), 0), 0) AS average_checked_bags,
    max(CAST(session_end AS DATE)) AS latest_session
  FROM r GROUP BY user_id
),
b AS (
  SELECT a.*,
    coalesce(CAST(total_cancellations AS DOUBLE) / NULLIF(total_trips, 0), 0) AS total_cancellation_rate,
    coalesce(average_clicks * total_trips / NULLIF(total_clicks, 0), 0) AS engagement_index,
    coalesce(CAST(total_trips AS DOUBLE) / NULLIF(total_sessions, 0), 0) AS conversion_rate,
    coalesce(CAST(total_only_flights AS DOUBLE) / NULLIF(total_trips, 0), 0) AS prefers_flights,
    coalesce(CAST(total_only_hotels AS DOUBLE) / NULLIF(total_trips, 0), 0) AS prefers_hotels,
    coalesce(CAST(total_together AS DOUBLE) / NULLIF(total_trips, 0), 0) AS prefers_both,
    coalesce((flight_discount_proportion * total_only_flights + hotel_discount_proportion * total_only_hotels
              + both_discount_proportion * total_together) / NULLIF(total_trips, 0), 0) AS discount_responsiveness,
    coalesce(CAST(total_clicks AS DOUBLE) / NULLIF(total_trips, 0), 0) AS click_efficiency
  FROM a
),
bounds AS (SELECT min(ADS_hotel) AS lo, max(ADS_hotel) AS hi FROM b),
m AS (
  SELECT b.*,
    CASE WHEN ADS_hotel IS NULL OR NOT (hi - lo > 0) THEN 0.0 ELSE (ADS_hotel - lo) / (hi - lo) END
      AS scaled_hotel_ads
  FROM b CROSS JOIN bounds
)
"""

USER_SPEND_SUMMARY_SQL = PROFILE_METRICS_SQL + """
SELECT user_id, ADS_hotel, total_hotel_usd_spent, total_flight_usd_spent, package_usd_spent FROM m
"""

USER_SCALED_HOTEL_ADS_SQL = PROFILE_METRICS_SQL + """
SELECT user_id, ADS_hotel, scaled_hotel_ads FROM m
"""

USER_DISCOUNT_METRICS_SQL = PROFILE_METRICS_SQL + """
SELECT user_id, average_flight_discount, average_hotel_discount, flight_discount_proportion,
       hotel_discount_proportion, both_discount_proportion FROM m
"""

USER_BOOKING_METRICS_SQL = PROFILE_METRICS_SQL + """
SELECT user_id, total_only_flights, total_only_hotels, total_together, total_trips, total_sessions,
       average_clicks, total_clicks, total_cancellations, average_checked_bags FROM m
"""

USER_BEHAVIOR_INDICES_SQL = PROFILE_METRICS_SQL + """
SELECT user_id, total_cancellation_rate, engagement_index, conversion_rate, prefers_flights, prefers_hotels,
       prefers_both, discount_responsiveness, click_efficiency, average_checked_bags FROM m
"""

USER_LATEST_SESSION_SQL = PROFILE_METRICS_SQL + """
SELECT user_id, latest_session FROM m
"""

HOTEL_HUNTER_INDEX_SQL = PROFILE_METRICS_SQL + """
SELECT user_id, scaled_hotel_ads * hotel_discount_proportion * average_hotel_discount AS hotel_hunter_index FROM m
"""

USER_PROFILE_SQL = PROFILE_METRICS_SQL + """
SELECT m.user_id, u.birthdate, coalesce(u.gender, '') AS gender, u.married, u.has_children,
  coalesce(u.home_country, '') AS home_country, coalesce(u.home_city, '') AS home_city,
  latest_session, total_trips, total_cancellations, total_sessions, total_cancellation_rate,
  average_checked_bags, prefers_flights, prefers_hotels, prefers_both, conversion_rate, average_clicks,
  total_clicks, click_efficiency, average_hotel_discount, average_flight_discount, flight_discount_proportion,
  hotel_discount_proportion, both_discount_proportion, discount_responsiveness, total_hotel_usd_spent,
  total_flight_usd_spent, total_hotel_usd_spent + total_flight_usd_spent AS total_usd_spent,
  scaled_hotel_ads * hotel_discount_proportion * average_hotel_discount AS hotel_hunter_index
FROM m JOIN users u ON u.user_id = m.user_id
"""

# Age in whole 365.25-day years and days since the last session, as of 2023-08-08 00:00.
USER_AGE_RECENCY_SQL = PROFILE_METRICS_SQL + """
SELECT m.user_id,
  CAST(floor(date_diff('second', CAST(u.birthdate AS TIMESTAMP), TIMESTAMP '2023-08-08 00:00:00') / 31557600.0) AS BIGINT)
    AS age,
  CAST(date_diff('day', m.latest_session, DATE '2023-08-08') AS BIGINT) AS days_since_last_session
FROM m JOIN users u ON u.user_id = m.user_id
"""

COHORT_MEAN_AGE_SQL = """
SELECT count(age) AS users_with_age, avg(age) AS mean_age FROM (
""" + USER_AGE_RECENCY_SQL + """
)
"""
