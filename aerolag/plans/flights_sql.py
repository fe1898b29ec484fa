"""DuckDB reference queries for the flight plans."""

from aerolag.plans import shared_sql as sql

DISTINCT_REPORTS = "SELECT DISTINCT * FROM flights"

CURRENT_LEGS = """
SELECT carrier, flight_date, flight_num, origin, dest, flight_id, tail_num, distance, dep_delay, arr_delay
FROM flights WHERE carrier || flight_date || flight_num || origin || dest IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY carrier, flight_date, flight_num, origin, dest ORDER BY flight_id DESC) = 1
"""

QUALITY_REPORT = f"""
SELECT carrier, count(*) AS total_rows, count(*) - count(DISTINCT flight_id) AS repeated_rows,
       count(*) FILTER ({sql.parse_date("flight_date")} IS NULL) AS bad_date_rows,
       count(*) FILTER ({sql.hhmm_to_minutes("crs_dep_time")} IS NULL
                        OR {sql.hhmm_to_minutes("crs_arr_time")} IS NULL) AS bad_clock_rows,
       count(*) FILTER (origin IS NULL OR dest IS NULL OR distance IS NULL) AS no_route_rows,
       count(*) FILTER (dep_delay IS NULL OR arr_delay IS NULL) AS no_delay_rows
FROM flights GROUP BY carrier
"""

CALENDAR_DAY_DELAYS = """
SELECT flight_month || '-' || day_of_month AS month_day, count(*) AS flight_count,
       avg(arr_delay) AS mean_arr_delay
FROM flights GROUP BY month_day
"""

CARRIER_MONTHLY_DELAYS = """
SELECT carrier, flight_year, flight_month, count(*) AS flight_count,
       count(*) FILTER (arr_delay < -15) AS early_count,
       count(*) FILTER (arr_delay >= -15 AND arr_delay < 0) AS slightly_early_count,
       count(*) FILTER (arr_delay >= 0 AND arr_delay < 30) AS slightly_late_count,
       count(*) FILTER (arr_delay >= 30) AS very_late_count,
       count(*) FILTER (arr_delay IS NULL) AS unknown_count,
       avg(dep_delay) AS mean_dep_delay, avg(arr_delay) AS mean_arr_delay
FROM flights GROUP BY carrier, flight_year, flight_month
"""

WORST_ROUTES = """
WITH routes AS (
    SELECT origin, dest, count(*) AS flight_count,
           count(*) FILTER (arr_delay >= 30) / count(*) AS very_late_share
    FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
    GROUP BY origin, dest HAVING count(*) >= 10
)
SELECT origin,
       (row_number() OVER (PARTITION BY origin ORDER BY very_late_share DESC, flight_count DESC, dest))::INT
           AS route_rank,
       dest, flight_count, very_late_share
FROM routes QUALIFY route_rank <= 3
"""

HOURLY_DELAYS = f"""
SELECT origin, ({sql.hhmm_to_minutes("crs_dep_time")} // 60)::INT AS dep_hour, count(*) AS flight_count,
       avg(dep_delay) AS mean_dep_delay, median(dep_delay) AS median_dep_delay
FROM flights WHERE origin IS NOT NULL AND dep_delay IS NOT NULL AND dep_hour IS NOT NULL
GROUP BY origin, dep_hour
"""

TRAILING_DELAYS = f"""
WITH departures AS (
    SELECT origin, {sql.parse_date("flight_date")} AS day, dep_delay FROM flights
    WHERE origin IS NOT NULL AND dep_delay IS NOT NULL AND day IS NOT NULL
),
daily AS (
    SELECT origin, day AS flight_date, count(*) AS flight_count, avg(dep_delay) AS mean_dep_delay
    FROM departures GROUP BY origin, day
)
SELECT d.*, count(p.dep_delay) AS prior_count, avg(p.dep_delay) AS prior_mean_dep_delay
FROM daily d LEFT JOIN departures p
  ON p.origin = d.origin AND p.day BETWEEN d.flight_date - 7 AND d.flight_date - 1
GROUP BY ALL
"""

ROUTE_DELAY_QUANTILES = """
SELECT origin, dest, flight_count, delays[(50 * flight_count + 99) // 100] AS p50_delay,
       delays[(90 * flight_count + 99) // 100] AS p90_delay, delays[(99 * flight_count + 99) // 100] AS p99_delay
FROM (
    SELECT origin, dest, count(*) AS flight_count, list(arr_delay ORDER BY arr_delay) AS delays
    FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL GROUP BY origin, dest
)
"""

_LEGS_CTE = f"""
reports AS (
    SELECT *, {sql.parse_date("flight_date")} AS day, {sql.parse_hhmm("crs_dep_time")} AS clock
    FROM flights WHERE tail_num <> ''
),
current_reports AS (
    SELECT * FROM reports WHERE day IS NOT NULL AND clock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tail_num, day, clock ORDER BY flight_id DESC) = 1
),
legs AS (
    SELECT *, CASE WHEN lag(dest) OVER rotation = origin THEN lag(arr_delay) OVER rotation END AS inbound_delay
    FROM current_reports WINDOW rotation AS (PARTITION BY tail_num, day ORDER BY clock)
)"""

INBOUND_DELAY_EFFECT = f"""
WITH {_LEGS_CTE}
SELECT carrier, {sql.delay_class("inbound_delay")} AS inbound_class, count(*) AS leg_count,
       avg(dep_delay) AS mean_dep_delay
FROM legs WHERE dep_delay IS NOT NULL AND inbound_delay IS NOT NULL GROUP BY carrier, inbound_class
"""

DELAY_CHAINS = f"""
WITH {_LEGS_CTE},
linked AS (SELECT *, coalesce(inbound_delay >= 30 AND dep_delay >= 30, false) AS linked FROM legs),
chained AS (
    SELECT *, sum((NOT linked)::INT) OVER (PARTITION BY tail_num, day ORDER BY clock) AS chain FROM linked
)
SELECT first(flight_id ORDER BY clock) AS first_flight_id, tail_num, day AS flight_date,
       first(origin ORDER BY clock) AS first_origin, count(*) AS leg_count,
       sum(dep_delay) FILTER (linked) AS knock_on_minutes
FROM chained GROUP BY tail_num, day, chain HAVING count(*) > 1
"""

FLEET_COMPOSITION = """
WITH entries AS (
    SELECT tail_num, manufacturer,
           CASE WHEN regexp_full_match(manufacturer_year, '[0-9]{4}') AND manufacturer_year >= '1900'
                THEN TRY_CAST(manufacturer_year AS INT) END AS build_year
    FROM airplanes
    QUALIFY row_number() OVER (
        PARTITION BY tail_num ORDER BY build_year DESC NULLS LAST, manufacturer NULLS LAST) = 1
),
flown AS (
    SELECT *, row_number() OVER (PARTITION BY carrier, tail_num) = 1 AS first_of_tail
    FROM flights LEFT JOIN entries USING (tail_num) WHERE carrier IS NOT NULL AND tail_num <> ''
)
SELECT carrier, manufacturer, count(DISTINCT tail_num) AS airplane_count, count(*) AS flight_count,
       avg(build_year) FILTER (first_of_tail) AS mean_build_year, avg(arr_delay) AS mean_arr_delay
FROM flown GROUP BY carrier, manufacturer
"""

# Exact distinct counts for validating the sketch estimates.
EXACT_AIRPORT_AIRPLANES = """
SELECT origin, flight_year, flight_month, count(*) AS flight_count, count(DISTINCT tail_num) AS airplanes
FROM flights
WHERE origin IS NOT NULL AND flight_year IS NOT NULL AND flight_month IS NOT NULL AND tail_num <> ''
GROUP BY GROUPING SETS ((origin, flight_year, flight_month), (origin))
"""
