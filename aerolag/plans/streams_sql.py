"""DuckDB reference queries for the streaming plans' output after all input has been processed."""

from aerolag.plans import shared_sql as sql

_VALIDATED_REQUESTS_CTE = f"""{sql.REQUEST_FIELDS_CTE},
checked AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed' WHEN coalesce(upper_id, '') = '' THEN 'no_id'
                   WHEN flight_date IS NULL THEN 'bad_date'
                   WHEN carrier || origin || dest IS NULL OR dep_delay IS NULL OR distance IS NULL
                   THEN 'missing_input' END AS reason
    FROM request_fields
)"""

ENRICHED_FORMS = f"""
WITH {sql.TYPED_FORMS_CTE}
SELECT form_id, {sql.form_request_columns(1)}, origin || '-' || dest AS route FROM accepted_forms
"""

REJECTED_MESSAGES = f"WITH {_VALIDATED_REQUESTS_CTE} SELECT msg_id, reason, payload FROM checked WHERE reason IS NOT NULL"

# The scorer's response table, excluding the prediction column.
ANSWERED_REQUESTS = f"""
WITH {_VALIDATED_REQUESTS_CTE}
SELECT upper_id AS uuid, origin, dest, carrier, flight_date, flight_num, dep_delay, distance,
       origin || '-' || dest AS route, requested_at AS timestamp
FROM checked WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY upper_id ORDER BY msg_id DESC) = 1
"""

# The outcome of each form, excluding the generated ID and prediction columns.
FORM_OUTCOMES = f"""
WITH {sql.TYPED_FORMS_CTE}
SELECT form_id,
       CASE WHEN distance IS NULL THEN 'unknown_route' WHEN day IS NULL THEN 'bad_date'
            WHEN delay IS NULL OR carrier IS NULL THEN 'missing_input' ELSE 'OK' END AS status,
       delay AS dep_delay, distance
FROM typed_forms
"""

REQUEST_ARCHIVE = f"""
WITH {sql.REQUEST_FIELDS_CTE}
SELECT msg_id, requested_at::DATE AS request_day, requested_at, payload
FROM request_fields WHERE requested_at IS NOT NULL
"""

LATEST_RESPONSES = f"""
WITH {sql.RESPONSES_WITH_ID_CTE}
SELECT uuid, msg_id, prediction, payload FROM latest_responses
"""

RESPONSE_TABLE = f"""
WITH {sql.RESPONSES_WITH_ID_CTE}
SELECT uuid, origin, dest, carrier, flight_date, flight_num, dep_delay, distance, route, prediction,
       requested_at AS timestamp
FROM latest_responses
"""

PREDICTION_DISTRIBUTION = f"""
WITH {sql.RESPONSES_WITH_ID_CTE}
SELECT requested_at::DATE AS request_day, prediction, count(*) AS response_count
FROM latest_responses GROUP BY request_day, prediction
"""

OVERDUE_REQUESTS = f"""
WITH {sql.REQUESTS_WITH_ID_CTE}, {sql.RESPONSES_WITH_ID_CTE}
SELECT msg_id, uuid, broker_ts AS sent_at FROM requests q
WHERE NOT EXISTS (
    SELECT 1 FROM responses r
    WHERE r.uuid = q.uuid AND r.broker_ts BETWEEN q.broker_ts AND q.broker_ts + INTERVAL 10 SECOND
)
"""

HOURLY_DEMAND = f"""
WITH {sql.REQUEST_FIELDS_CTE}
SELECT date_trunc('hour', requested_at) AS hour_start, origin, count(*) AS request_count,
       avg(dep_delay) AS mean_dep_delay
FROM request_fields WHERE requested_at IS NOT NULL AND origin IS NOT NULL GROUP BY hour_start, origin
"""

RUNNING_DISTANCES = """
SELECT origin, dest, count(*) AS flight_count, avg(distance) AS distance FROM flights
WHERE origin IS NOT NULL AND dest IS NOT NULL AND distance IS NOT NULL GROUP BY origin, dest
"""
