"""DuckDB reference queries for the site plans."""

from aerolag.plans import shared_sql as sql

_HIT_ORDER = """f.flight_date NULLS LAST, f.dep_time NULLS LAST, f.carrier NULLS LAST,
                f.flight_num NULLS LAST, f.flight_id"""

_FLEETS_CTE = """
fleets AS (
    SELECT carrier, coalesce(list_sort(list(DISTINCT tail_num) FILTER (tail_num <> '')), []) AS tail_numbers,
           len(tail_numbers)::INT AS fleet_count
    FROM flights WHERE carrier IS NOT NULL GROUP BY carrier
)"""

_DESCRIPTIONS_CTE = """
descriptions AS (
    SELECT carrier_code AS carrier, * EXCLUDE (carrier_code) FROM airlines WHERE carrier_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY carrier_code ORDER BY airline_name NULLS LAST, site_url NULLS LAST,
                                           site_domain NULLS LAST, logo_url NULLS LAST, summary_text NULLS LAST
    ) = 1
)"""

FIRST_LEGS = f"""
SELECT carrier, flight_date, flight_num, flight_id, origin, dest, tail_num, air_time, distance
FROM flights WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND flight_num IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY carrier, flight_date, flight_num
    ORDER BY {sql.parse_hhmm("crs_dep_time")} NULLS LAST, flight_id) = 1
"""

ROUTE_LISTINGS = """
SELECT origin, dest, flight_date,
       row_number() OVER (listing ORDER BY dep_time NULLS FIRST, arr_time NULLS FIRST, flight_id)
           AS list_position,
       count(*) OVER listing AS flight_count,
       flight_id, carrier, flight_num, dep_time, arr_time, tail_num, air_time, distance
FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND flight_date IS NOT NULL
WINDOW listing AS (PARTITION BY origin, dest, flight_date)
"""

EXAMPLE_FLIGHT_PAGE = f"""
WITH hits AS (
    SELECT row_number() OVER (ORDER BY {_HIT_ORDER}) AS hit_position, *
    FROM flights f WHERE lower(carrier) = 'q7' AND lower(origin) = 'qav'
)
SELECT hit_position, total_hits, flight_id, carrier, flight_num, origin, dest, flight_date, dep_time,
       tail_num, air_time, distance
FROM (SELECT count(*) AS total_hits FROM hits) LEFT JOIN hits ON hit_position BETWEEN 16 AND 30
"""

EXAMPLE_AIRPLANE_PAGE = r"""
WITH hits AS (
    SELECT row_number() OVER (
               ORDER BY owner_name NULLS LAST, tail_num NULLS LAST, owner_state NULLS LAST,
                        manufacturer NULLS LAST, model_name NULLS LAST, manufacturer_year NULLS LAST,
                        serial_number NULLS LAST, engine_manufacturer NULLS LAST, engine_model NULLS LAST
           ) AS hit_position, *
    FROM airplanes
    WHERE list_has_any(regexp_extract_all(lower(owner_name), '[\pL\pN]+'), ['leasing', 'trust'])
      AND list_has_any(regexp_extract_all(lower(manufacturer), '[\pL\pN]+'), ['veltrane', 'oskarvy'])
)
SELECT hit_position, total_hits, hits.* EXCLUDE (hit_position)
FROM (SELECT count(*) AS total_hits FROM hits) LEFT JOIN hits ON hit_position BETWEEN 6 AND 10
"""

_MATCHES_TERMS = " AND ".join(
    f"(coalesce(s.{field}, '') = '' OR lower(s.{field}) = lower(f.{field}))"
    for field in ("carrier", "flight_date", "origin", "dest", "tail_num", "flight_num")
)

SEARCH_RESULTS = f"""
SELECT search_id, len(ids) AS total_hits, ids[start + 1 : start + 15] AS page_ids
FROM (
    SELECT search_id, greatest(coalesce(start_at, 0), 0)::BIGINT AS start,
           coalesce(list(flight_id ORDER BY {_HIT_ORDER}) FILTER (flight_id IS NOT NULL), []) AS ids
    FROM flight_searches s LEFT JOIN flights f ON {_MATCHES_TERMS}
    GROUP BY search_id, start_at
)
"""

MONTHLY_TOTALS = """
SELECT flight_year, flight_month, count(*) AS total_flights FROM flights GROUP BY flight_year, flight_month
"""

MANUFACTURER_TOTALS = (
    "SELECT manufacturer, count(*) AS total FROM airplanes GROUP BY manufacturer"
)

AIRPLANE_HISTORIES = """
SELECT tail_num, count(*) AS flight_count,
       list(struct_pack(carrier, flight_date, flight_num, origin, dest)
            ORDER BY carrier NULLS FIRST, flight_date NULLS FIRST, flight_num NULLS FIRST,
                     origin NULLS FIRST, dest NULLS FIRST) AS flight_list
FROM flights WHERE tail_num <> '' GROUP BY tail_num
"""

CARRIER_FLEETS = f"WITH {_FLEETS_CTE} SELECT * FROM fleets"

HISTORY_PAGES = f"""
SELECT tail_num, flight_count, page, flight_list[page * 10000 - 9999 : page * 10000] AS flight_list, page_count
FROM (SELECT *, (flight_count + 9999) // 10000 AS page_count FROM ({AIRPLANE_HISTORIES})),
     generate_series(1, page_count) AS pages(page)
"""

FLEET_PAGES = f"""
SELECT carrier, fleet_count::BIGINT AS fleet_count, page,
       tail_numbers[page * 10000 - 9999 : page * 10000] AS tail_numbers, page_count
FROM (SELECT *, greatest((fleet_count::BIGINT + 9999) // 10000, 1) AS page_count FROM ({CARRIER_FLEETS})),
     generate_series(1, page_count) AS pages(page)
"""

CARRIER_DIRECTORY = f"""
WITH {_DESCRIPTIONS_CTE}
SELECT carrier, airline_name, count(*) AS flight_count
FROM flights LEFT JOIN descriptions USING (carrier) WHERE carrier IS NOT NULL GROUP BY carrier, airline_name
"""

AIRLINE_PROFILES = f"""
WITH {_DESCRIPTIONS_CTE}, {_FLEETS_CTE}
SELECT * FROM descriptions FULL JOIN fleets USING (carrier)
"""

WEATHER_DELAY_HISTOGRAM = """
SELECT label, low::DOUBLE AS lower_edge,
       (SELECT count(*) FROM flights WHERE weather_delay >= low AND (weather_delay < high OR high IS NULL))
           AS value
FROM (
    VALUES ('1-15', 1, 15), ('15-30', 15, 30), ('30-60', 30, 60), ('60-120', 60, 120),
           ('120-240', 120, 240), ('240+', 240, NULL)
) bars(label, low, high)
"""
