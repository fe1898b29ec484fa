"""DuckDB reference queries for the feature plans."""

from aerolag.plans import shared_sql as sql

ALL_FEATURES = f"""
WITH dated AS (
    SELECT *, {sql.parse_date("flight_date")} AS day FROM flights
    WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
),
timed AS (
    SELECT *, day + to_minutes({sql.hhmm_to_minutes("crs_dep_time")}) AS departs,
              day + to_minutes({sql.hhmm_to_minutes("crs_arr_time")}) AS arrives
    FROM dated
)
SELECT flight_id, arr_delay,
       CASE WHEN arrives < departs THEN arrives + INTERVAL 1 DAY ELSE arrives END AS crs_arr_time,
       departs AS crs_dep_time, carrier, day_of_month, day_of_week, dayofyear(day)::INT AS day_of_year,
       dep_delay, dest, distance, day AS flight_date, flight_num, origin
FROM timed
"""

IMPORTED_FEATURES = rf"""
SELECT {sql.json_number("ArrDelay")} AS arr_delay,
       {sql.parse_iso_timestamp(sql.json_text("CRSArrTime"))} AS crs_arr_time,
       {sql.parse_iso_timestamp(sql.json_text("CRSDepTime"))} AS crs_dep_time,
       {sql.json_text("Carrier")} AS carrier, {sql.json_integer("DayOfMonth")} AS day_of_month,
       {sql.json_integer("DayOfWeek")} AS day_of_week, {sql.json_integer("DayOfYear")} AS day_of_year,
       {sql.json_number("DepDelay")} AS dep_delay, {sql.json_text("Dest")} AS dest,
       {sql.json_number("Distance")} AS distance,
       ({sql.parse_iso_timestamp(sql.json_text("FlightDate"))})::DATE AS flight_date,
       {sql.json_text("FlightNum")} AS flight_num, {sql.json_text("Origin")} AS origin
FROM (SELECT {sql.json_object("line_text")} AS doc FROM feature_lines WHERE regexp_matches(line_text, '\S'))
"""

NULL_PROFILE = """
SELECT column_name, null_count, (SELECT count(*) FROM training_features) AS total_rows
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM training_features)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
WHERE null_count > 0
"""

CLASS_TOTALS = f"""
SELECT delay_class, {sql.delay_label("delay_class")} AS delay_label, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM training_features) AS row_share
FROM (SELECT {sql.delay_class("arr_delay")} AS delay_class FROM training_features)
GROUP BY delay_class
"""

_INDEXES_CTE = f"""{sql.VALID_TRAINING_ROWS_CTE},
indexes AS (
    SELECT column_name, category, count(*) AS row_count,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::DOUBLE
               AS category_index
    FROM ({sql.unpivot_categories("usable")}) GROUP BY column_name, category
)"""

_INDEX_SLOTS = ", ".join(
    f"""coalesce((SELECT category_index FROM indexes WHERE column_name = '{name}' AND category = r.{name}),
                 (SELECT count(*) FROM indexes WHERE column_name = '{name}'))"""
    for name in ("carrier", "origin", "dest", "route")
)

CATEGORY_INDEXES = f"WITH {_INDEXES_CTE} SELECT * FROM indexes"

TRAINING_VECTORS = f"""
WITH {_INDEXES_CTE}
SELECT feature_id, {sql.delay_class("arr_delay")} AS delay_class,
       [dep_delay, distance, day_of_month, day_of_week, day_of_year, {_INDEX_SLOTS}] AS features
FROM usable r
"""

REQUEST_VECTORS = f"""
WITH {_INDEXES_CTE}
SELECT task_id, [dep_delay, distance, day(flight_date), isodow(flight_date), dayofyear(flight_date),
                 {_INDEX_SLOTS}] AS features
FROM (SELECT *, origin || '-' || dest AS route FROM prediction_tasks) r
WHERE {sql.IS_SCORABLE}
"""
