"""DuckDB reference queries for the monitoring plans."""

from aerolag.plans import shared_sql as sql

RECONCILIATION = f"""
WITH {sql.REQUESTS_WITH_ID_CTE}, {sql.RESPONSES_WITH_ID_CTE},
asked AS (SELECT uuid, count(*) AS sent FROM requests GROUP BY uuid),
answered AS (SELECT uuid, count(*) AS got, count(DISTINCT prediction) AS answers FROM responses GROUP BY uuid)
SELECT uuid,
       CASE WHEN got IS NULL THEN 'unanswered' WHEN sent IS NULL THEN 'orphan'
            WHEN answers > 1 THEN 'conflicting' WHEN got > sent THEN 'repeated' END AS finding,
       coalesce(sent, 0) AS request_count, coalesce(got, 0) AS response_count
FROM asked FULL JOIN answered USING (uuid) WHERE finding IS NOT NULL
"""

DAILY_LATENCY = f"""
WITH {sql.REQUESTS_WITH_ID_CTE}, {sql.RESPONSES_WITH_ID_CTE},
waits AS (
    SELECT sent::DATE AS request_day, (epoch_us(got) - epoch_us(sent)) / 1e6 AS seconds
    FROM (SELECT uuid, min(broker_ts) AS sent FROM requests GROUP BY uuid)
    LEFT JOIN (SELECT uuid, min(broker_ts) AS got FROM responses GROUP BY uuid) USING (uuid)
)
SELECT request_day, count(*) AS request_count, count(seconds) AS answered_count,
       count(*) FILTER (seconds <= 10) AS within_10s_count,
       list(seconds ORDER BY seconds NULLS LAST)[(50 * count(seconds) + 99) // 100] AS p50_seconds,
       list(seconds ORDER BY seconds NULLS LAST)[(95 * count(seconds) + 99) // 100] AS p95_seconds
FROM waits GROUP BY request_day
"""

_SERVED_CTE = f"""{sql.RESPONSES_WITH_ID_CTE},
served AS (
    SELECT r.prediction, {sql.delay_class("f.arr_delay")} AS actual_class,
           (r.flight_date - r.requested_at::DATE)::INT AS lead_days
    FROM latest_responses r LEFT JOIN flights f
      ON f.carrier = r.carrier AND f.flight_date = r.date_text AND f.flight_num = r.flight_num
     AND f.origin = r.origin AND f.dest = r.dest
    WHERE r.prediction IN (0, 1, 2, 3)
    QUALIFY row_number() OVER (PARTITION BY r.uuid ORDER BY f.flight_id DESC) = 1
)"""

SERVED_CONFUSION = f"""
WITH {_SERVED_CTE}
SELECT prediction, actual_class, count(*) AS response_count FROM served GROUP BY prediction, actual_class
"""

ACCURACY_BY_LEAD_TIME = f"""
WITH {_SERVED_CTE}
SELECT lead_days, count(*) AS response_count, count(*) FILTER (prediction = actual_class) AS correct_count,
       correct_count / response_count AS accuracy
FROM served WHERE lead_days IS NOT NULL AND actual_class IS NOT NULL GROUP BY lead_days
"""

FREQUENT_ROUTES = f"""
WITH {sql.REQUEST_FIELDS_CTE}
SELECT origin, dest, count(*) AS request_estimate
FROM request_fields WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
"""

ENRICHMENT_AUDIT = f"""
WITH {sql.PUBLISHED_DISTANCES_CTE}
SELECT {sql.to_utc("requested_at")}::DATE AS request_day, count(*) AS task_count,
       count(*) FILTER ((day_of_month = day(flight_date) AND day_of_year = dayofyear(flight_date)
                         AND day_of_week = isodow(flight_date) - 1) IS NOT TRUE) AS calendar_mismatches,
       count(*) FILTER (p.distance IS NULL) AS unknown_routes,
       count(p.distance) FILTER ((abs(t.distance - p.distance) <= 5) IS NOT TRUE) AS stale_distances
FROM prediction_tasks t LEFT JOIN published p USING (origin, dest) GROUP BY request_day
"""

UNSEEN_CATEGORIES = f"""
WITH {sql.VALID_TRAINING_ROWS_CTE}
SELECT column_name, category, count(*) AS task_count, {sql.to_utc("min(requested_at)")} AS first_requested_at
FROM ({sql.unpivot_categories("prediction_tasks", "requested_at")})
ANTI JOIN ({sql.unpivot_categories("usable")}) USING (column_name, category)
WHERE category IS NOT NULL GROUP BY column_name, category
"""

FEATURE_DRIFT = f"""
WITH both_sides AS (
    SELECT false AS is_request, dep_delay, distance, carrier, origin, dest FROM training_features
    UNION ALL
    SELECT true, dep_delay, distance, carrier, origin, dest FROM prediction_tasks
),
binned AS (
    SELECT is_request, unnest(['dep_delay', 'distance', 'carrier', 'origin', 'dest', 'route']) AS feature_name,
           unnest([floor({sql.finite_or_null("dep_delay")} / 15)::BIGINT::VARCHAR,
                   floor({sql.finite_or_null("distance")} / 250)::BIGINT::VARCHAR,
                   carrier, origin, dest, origin || '-' || dest]) AS bin
    FROM both_sides
),
counted AS (
    SELECT feature_name, count(bin) FILTER (NOT is_request) AS trained,
           count(bin) FILTER (is_request) AS requested
    FROM binned GROUP BY feature_name, bin
),
shares AS (
    SELECT *, trained / nullif(sum(trained) OVER feature, 0) - requested / nullif(sum(requested) OVER feature, 0)
              AS gap
    FROM counted WINDOW feature AS (PARTITION BY feature_name)
)
SELECT feature_name, sum(trained)::BIGINT AS training_count, sum(requested)::BIGINT AS request_count,
       sum(abs(gap)) / 2 AS drift
FROM shares GROUP BY feature_name
"""
