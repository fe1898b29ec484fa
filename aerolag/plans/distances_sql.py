"""DuckDB reference queries for the distance plans."""

from aerolag.plans import shared_sql as sql

_FLOWN_DISTANCES_CTE = """
flown AS (
    SELECT origin, dest, avg(distance) AS distance FROM flights
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND distance IS NOT NULL GROUP BY origin, dest
)"""

MEAN_DISTANCES = (
    "SELECT origin, dest, avg(distance) AS distance FROM flights GROUP BY origin, dest"
)

LOADED_DISTANCES = f"WITH {sql.PUBLISHED_DISTANCES_CTE} SELECT * FROM published"

REFRESHED_DISTANCES = f"""
WITH {sql.PUBLISHED_DISTANCES_CTE}, {_FLOWN_DISTANCES_CTE}
SELECT origin, dest, coalesce(f.distance, p.distance) AS distance, p.distance AS old_distance,
       CASE WHEN p.distance IS NULL THEN 'inserted' WHEN f.distance IS NULL THEN 'kept' ELSE 'updated' END
           AS outcome
FROM published p FULL JOIN flown f USING (origin, dest)
"""

LONGEST_ROUTES = f"""
WITH {_FLOWN_DISTANCES_CTE}
SELECT (row_number() OVER (ORDER BY distance DESC, origin, dest))::INT AS route_rank, *
FROM flown QUALIFY route_rank <= 100
"""

UNKNOWN_ROUTE_DEMAND = f"""
WITH {sql.PUBLISHED_DISTANCES_CTE}, {_FLOWN_DISTANCES_CTE},
gaps AS (
    SELECT origin, dest, count(*) AS form_count FROM request_forms ANTI JOIN published USING (origin, dest)
    WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest
)
SELECT *, (SELECT distance FROM published p WHERE p.origin = g.dest AND p.dest = g.origin) AS reverse_distance,
       (SELECT distance FROM flown f WHERE f.origin = g.origin AND f.dest = g.dest) AS flown_distance
FROM gaps g
"""

# Weighted edge lists for the shortest paths and hub scores.
ROUTE_LENGTHS = "SELECT origin, dest, avg(distance) FROM flights WHERE origin <> dest AND distance > 0 GROUP BY ALL"
ROUTE_TRAFFIC = (
    "SELECT origin, dest, count(*) FROM flights WHERE origin <> dest GROUP BY ALL"
)
