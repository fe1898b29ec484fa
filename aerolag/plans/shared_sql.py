"""DuckDB expressions and CTEs shared by the other ``*_sql`` modules.

Output timestamps are timezone-naive and represent UTC.
"""


def parse_date(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001' "
        f"THEN TRY_CAST({expr} AS DATE) END"
    )


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_iso_timestamp(expr: str) -> str:
    date_pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    time_pattern = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    expr = rf"regexp_replace({expr}, '^(.{{11}}[0-9]{{2}}:[0-9]{{2}})($|[Z+-])', '\1:00\2')"
    zone_pattern = "(Z|[+-][0-9]{2}(:?[0-9]{2})?)"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{date_pattern}{time_pattern}{zone_pattern}') "
        f"THEN {to_utc(f'TRY_CAST({expr} AS TIMESTAMPTZ)')} "
        f"WHEN regexp_full_match({expr}, '{date_pattern}({time_pattern})?') THEN TRY_CAST({expr} AS TIMESTAMP) END"
    )


def parse_hhmm(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{1,4}}') THEN TRY_CAST({expr} AS INT) END)"


def hhmm_to_minutes(expr: str) -> str:
    hour = f"({parse_hhmm(expr)} // 100)"
    minute = f"({parse_hhmm(expr)} % 100)"
    return f"(CASE WHEN {hour} = 24 THEN 1439 WHEN {hour} < 24 AND {minute} < 60 THEN {hour} * 60 + {minute} END)"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_double(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'TRY_CAST({expr} AS DOUBLE)')} END"


def delay_class(delay: str) -> str:
    return (
        f"(CASE WHEN NOT isfinite({delay}) THEN NULL WHEN {delay} < -15 THEN 0 WHEN {delay} < 0 THEN 1 "
        f"WHEN {delay} < 30 THEN 2 WHEN {delay} >= 30 THEN 3 END)::DOUBLE"
    )


def delay_label(class_index: str) -> str:
    return (
        f"CASE {class_index} WHEN 0 THEN 'Early (15+ Minutes Early)' "
        "WHEN 1 THEN 'Slightly Early (0-15 Minute Early)' WHEN 2 THEN 'Slightly Late (0-30 Minute Delay)' "
        "WHEN 3 THEN 'Very Late (30+ Minutes Late)' END"
    )


def json_object(expr: str) -> str:
    """Build SQL that parses a JSON object or yields NULL. The ``json_*`` helpers below expect the alias ``doc``."""
    return f"CASE WHEN json_type(TRY_CAST({expr} AS JSON)) = 'OBJECT' THEN TRY_CAST({expr} AS JSON) END"


def json_text(field: str) -> str:
    return f"(CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN doc ->> '$.{field}' END)"


def json_number(field: str) -> str:
    value = finite_or_null(f"TRY_CAST(doc ->> '$.{field}' AS DOUBLE)")
    return f"CASE WHEN json_type(doc, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {value} END"


def json_integer(field: str) -> str:
    value = f"TRY_CAST(doc ->> '$.{field}' AS INT)"
    return f"CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT') THEN {value} END"


def _select_message_fields(table: str) -> str:
    return f"""
    SELECT msg_id, {to_utc("broker_ts")} AS broker_ts, decode(payload) AS payload, doc IS NOT NULL AS well_formed,
           {json_text("UUID")} AS upper_id, {json_text("uuid")} AS lower_id,
           {parse_iso_timestamp(json_text("Timestamp"))} AS requested_at, {json_text("Carrier")} AS carrier,
           {json_integer("DayOfMonth")} AS day_of_month, {json_integer("DayOfWeek")} AS day_of_week,
           {json_integer("DayOfYear")} AS day_of_year, {json_number("DepDelay")} AS dep_delay,
           {json_text("Dest")} AS dest, {json_number("Distance")} AS distance,
           {json_text("FlightDate")} AS date_text, {parse_date(json_text("FlightDate"))} AS flight_date,
           {json_text("FlightNum")} AS flight_num, {json_text("Origin")} AS origin,
           {json_text("Route")} AS route, {json_number("Prediction")} AS prediction
    FROM (SELECT *, {json_object("decode(payload)")} AS doc FROM {table})"""


REQUEST_FIELDS_CTE = f"request_fields AS ({_select_message_fields('request_messages')})"
RESPONSE_FIELDS_CTE = (
    f"response_fields AS ({_select_message_fields('response_messages')})"
)

REQUESTS_WITH_ID_CTE = f"""{REQUEST_FIELDS_CTE},
requests AS (SELECT *, upper_id AS uuid FROM request_fields WHERE upper_id <> '')"""

RESPONSES_WITH_ID_CTE = f"""{RESPONSE_FIELDS_CTE},
responses AS (
    SELECT *, coalesce(nullif(upper_id, ''), lower_id) AS uuid
    FROM response_fields WHERE upper_id <> '' OR lower_id <> ''
),
latest_responses AS (
    SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY msg_id DESC) = 1
)"""

PUBLISHED_DISTANCES_CTE = f"""
published AS (
    SELECT origin, dest, arg_max(distance, line_no) AS distance
    FROM (
        SELECT line_no, {json_text("Origin")} AS origin, {json_text("Dest")} AS dest,
               {parse_double("(doc ->> '$.Distance')")} AS distance
        FROM (SELECT line_no, {json_object("line_text")} AS doc FROM distance_lines)
    )
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND distance IS NOT NULL
    GROUP BY origin, dest
)"""

TYPED_FORMS_CTE = f"""{PUBLISHED_DISTANCES_CTE},
typed_forms AS (
    SELECT f.*, {to_utc("submitted_at")} AS requested_at, {parse_double("dep_delay")} AS delay,
           {parse_date("flight_date")} AS day, p.distance
    FROM request_forms f LEFT JOIN published p USING (origin, dest)
),
accepted_forms AS (SELECT * FROM typed_forms WHERE distance IS NOT NULL AND day IS NOT NULL)"""

_HAS_INPUTS = """isfinite(dep_delay) AND isfinite(distance)
    AND carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL"""

IS_SCORABLE = f"{_HAS_INPUTS} AND flight_date IS NOT NULL"

IS_VALID_TRAINING_ROW = f"""{_HAS_INPUTS} AND isfinite(arr_delay)
    AND day_of_month IS NOT NULL AND day_of_week IS NOT NULL AND day_of_year IS NOT NULL"""

VALID_TRAINING_ROWS_CTE = f"usable AS (SELECT *, origin || '-' || dest AS route FROM training_features WHERE {IS_VALID_TRAINING_ROW})"


def form_request_columns(monday_index: int) -> str:
    """Build the SELECT list for an enriched request from ``accepted_forms``."""
    return f"""requested_at, carrier, day(day)::INT AS day_of_month,
       (isodow(day) - 1 + {monday_index})::INT AS day_of_week, dayofyear(day)::INT AS day_of_year,
       delay AS dep_delay, dest, distance, day AS flight_date, flight_num, origin"""


def unpivot_categories(table: str, *passthrough_cols: str) -> str:
    """Build a query that unpivots the categorical columns into ``(column_name, category)`` rows."""
    return f"""
    SELECT unnest(['carrier', 'origin', 'dest', 'route']) AS column_name,
           unnest([carrier, origin, dest, origin || '-' || dest]) AS category, {", ".join(passthrough_cols)}
    FROM {table}"""
