"""DuckDB reference queries for the request plans."""

from aerolag.plans import shared_sql as sql

_TASK_COLUMNS = f"""{sql.to_utc("requested_at")} AS requested_at, carrier, day_of_month, day_of_week, day_of_year,
       dep_delay, dest, distance, flight_date, flight_num, origin"""

# Published requests, excluding the generated ID and payload columns.
ACCEPTED_FORMS = f"WITH {sql.TYPED_FORMS_CTE} SELECT form_id, {sql.form_request_columns(0)} FROM accepted_forms"

ACCEPTED_FORM_DISTANCES = f"SELECT form_id, distance FROM ({ACCEPTED_FORMS})"

# Tasks that can be scored, excluding the prediction column.
SCORABLE_TASKS = f"""
SELECT task_id, {_TASK_COLUMNS}, origin || '-' || dest AS route FROM prediction_tasks
WHERE {sql.IS_SCORABLE}
"""

EXAMPLE_DAY_SCORABLE_TASKS = (
    f"SELECT * FROM ({SCORABLE_TASKS}) WHERE requested_at::DATE = DATE '2024-12-20'"
)

BACKFILLED_TASKS = f"""
SELECT task_id, requested_at::DATE AS request_day, carrier, route, flight_date, dep_delay, distance
FROM ({SCORABLE_TASKS})
"""

REQUEST_QUEUE = f"""
SELECT 'task' AS source_kind, task_id AS source_id, {_TASK_COLUMNS} FROM prediction_tasks
UNION ALL
SELECT 'form', * FROM ({ACCEPTED_FORMS})
"""

REJECTED_FORMS = f"""
WITH {sql.TYPED_FORMS_CTE}
SELECT form_id,
       CASE WHEN distance IS NULL THEN 'unknown_route' WHEN day IS NULL THEN 'bad_date'
            WHEN delay IS NULL THEN 'bad_delay' WHEN carrier IS NULL THEN 'no_carrier' END AS reason,
       origin, dest, flight_date, dep_delay, carrier
FROM typed_forms WHERE reason IS NOT NULL
"""

DECODED_REQUESTS = f"""
WITH {sql.REQUEST_FIELDS_CTE}
SELECT msg_id, well_formed, upper_id AS uuid, requested_at, carrier, day_of_month, day_of_week, day_of_year,
       dep_delay, dest, distance, flight_date, flight_num, origin, origin || '-' || dest AS route
FROM request_fields
"""

REQUEST_STATUS = f"""
WITH {sql.REQUESTS_WITH_ID_CTE}, {sql.RESPONSES_WITH_ID_CTE}
SELECT uuid, CASE WHEN msg_id IS NULL THEN 'WAIT' ELSE 'OK' END AS status, prediction,
       {sql.delay_label("prediction")} AS delay_label
FROM (SELECT DISTINCT uuid FROM requests) LEFT JOIN latest_responses USING (uuid)
"""

EXAMPLE_DAY_RESULTS = f"""
WITH {sql.RESPONSE_FIELDS_CTE}
SELECT msg_id, requested_at, carrier, flight_date, origin, dest, distance, dep_delay, prediction,
       {sql.delay_label("prediction")} AS delay_label
FROM response_fields WHERE requested_at::DATE = DATE '2024-12-20'
"""

EXAMPLE_DAY_TASKS = f"""
SELECT * FROM (SELECT task_id, {_TASK_COLUMNS} FROM prediction_tasks)
WHERE requested_at::DATE = DATE '2024-12-20'
"""
