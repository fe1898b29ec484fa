"""DuckDB reference queries for the exported model plans, scoring rows by decision tree traversal."""

from aerolag.plans import shared_sql as sql
from aerolag.plans.features_sql import ALL_FEATURES


def _index(feature_name: str, value: str) -> str:
    labels = f"(SELECT category_labels FROM model_stages WHERE output_col = '{feature_name}_index')"
    return f"coalesce(list_position({labels}, {value}) - 1, len({labels}))"


def _build_scoring_query(input_query: str) -> str:
    """Build a query that selects the scorable rows of ``input_query`` and adds ``route`` and ``prediction``."""
    return f"""
WITH RECURSIVE asked AS MATERIALIZED (
    SELECT *, origin || '-' || dest AS route, row_number() OVER () AS row_no FROM ({input_query}) WHERE {sql.IS_SCORABLE}
), walks AS (
    SELECT row_no, tree_no, 0 AS node_no,
           [dep_delay, distance, day(flight_date), isodow(flight_date), dayofyear(flight_date),
            {_index("Carrier", "carrier")}, {_index("Origin", "origin")},
            {_index("Dest", "dest")}, {_index("Route", "route")}] AS slots
    FROM asked, (SELECT DISTINCT tree_no FROM model_nodes)
    UNION ALL
    SELECT row_no, tree_no,
           IF(IF(slot < 5, slots[slot + 1] <= threshold, slots[slot + 1] IN left_categories), left_child, right_child),
           slots
    FROM walks JOIN model_nodes USING (tree_no, node_no) WHERE slot >= 0
), shares AS (
    SELECT row_no, class, sum(class_counts[class + 1] / list_sum(class_counts)) AS share
    FROM walks JOIN model_nodes USING (tree_no, node_no), range(4) AS classes(class)
    WHERE slot < 0 GROUP BY row_no, class
)
SELECT * EXCLUDE (row_no) FROM asked
JOIN (SELECT row_no, first(class ORDER BY round(share, 11) DESC, class)::DOUBLE AS prediction FROM shares GROUP BY 1)
USING (row_no)"""


SCORED_TASKS = _build_scoring_query(
    f"SELECT * REPLACE ({sql.to_utc('requested_at')} AS requested_at) FROM prediction_tasks"
)

EXAMPLE_DAY_PAGE = f"""
SELECT task_id, requested_at, carrier, flight_date, origin, dest, distance, dep_delay, prediction,
       {sql.delay_label("prediction")} AS delay_label
FROM ({SCORED_TASKS}) WHERE requested_at::DATE = DATE '2024-12-20'
"""

_REQUESTS_WITH_ID = f"WITH {sql.REQUESTS_WITH_ID_CTE} SELECT * EXCLUDE (route, prediction) FROM requests"

PUBLISHED_RESPONSES = f"""
SELECT uuid AS msg_key, uuid, origin, dest, carrier, flight_date, flight_num, dep_delay, distance, route, prediction,
       requested_at AS timestamp
FROM ({_build_scoring_query(_REQUESTS_WITH_ID)})
"""

EXPORTED_MODEL_METRICS = f"""
SELECT sum(flights)::BIGINT AS flight_count, max(flights) AS majority_count, sum(correct)::BIGINT AS correct_count
FROM (
    SELECT count(*) AS flights, count_if(prediction = {sql.delay_class("arr_delay")}) AS correct
    FROM ({_build_scoring_query(ALL_FEATURES)}) GROUP BY {sql.delay_class("arr_delay")}
)
"""
