"""DuckDB reference queries for the model plans, excluding model predictions."""

from aerolag.plans import shared_sql as sql
from aerolag.plans.features_sql import ALL_FEATURES, IMPORTED_FEATURES
from aerolag.plans.requests_sql import SCORABLE_TASKS

_LABEL_EXPR = f"{sql.delay_class('arr_delay')} AS delay_class"

TRAINING_LABELS = (
    f"WITH {sql.VALID_TRAINING_ROWS_CTE} SELECT feature_id, {_LABEL_EXPR} FROM usable"
)

HOLDOUT_LABELS = f"{TRAINING_LABELS} WHERE day_of_year > 292"

FEATURE_FILE_CLASSES = f"""
SELECT {_LABEL_EXPR}, count(*) AS actual_rows FROM ({IMPORTED_FEATURES}) WHERE {sql.IS_VALID_TRAINING_ROW} GROUP BY delay_class
"""

RAW_FLIGHT_CLASSES = f"""
SELECT {_LABEL_EXPR}, count(*) AS actual_rows FROM ({ALL_FEATURES}) WHERE {sql.IS_VALID_TRAINING_ROW} GROUP BY delay_class
"""

RECORDED_RUN = f"""
SELECT 20 AS num_trees, 5 AS max_depth, (SELECT count(*) FROM ({IMPORTED_FEATURES})) AS imported_rows,
       sum(actual_rows)::BIGINT AS training_rows, max(actual_rows) / sum(actual_rows) AS majority_share
FROM ({FEATURE_FILE_CLASSES})
"""

FOLD_SIZES = f"""
WITH {sql.VALID_TRAINING_ROWS_CTE},
folds AS (SELECT mod(day_of_year, 3) AS fold, count(*) AS test_rows FROM usable GROUP BY fold)
SELECT unnest([3, 5, 7]) AS max_depth, fold, (SELECT count(*) FROM usable) - test_rows AS training_rows, test_rows
FROM folds
"""

BACKTEST_MONTHS = f"""
SELECT month_start, sum(flights)::BIGINT AS flight_count, max(flights) / sum(flights) AS majority_share
FROM (
    SELECT date_trunc('month', flight_date)::DATE AS month_start, {_LABEL_EXPR}, count(*) AS flights
    FROM ({ALL_FEATURES}) WHERE {sql.IS_SCORABLE} GROUP BY month_start, delay_class
)
GROUP BY month_start
"""

SCORABLE_TASK_DELAYS = f"SELECT task_id, dep_delay FROM ({SCORABLE_TASKS})"

RESCORED_RESPONSES = f"""
WITH {sql.RESPONSES_WITH_ID_CTE}
SELECT uuid, dep_delay, prediction AS served_prediction FROM latest_responses WHERE {sql.IS_SCORABLE}
"""

REGRESSION_LABELS = """
SELECT feature_id, arr_delay FROM training_features
WHERE isfinite(arr_delay) AND isfinite(distance) AND origin IS NOT NULL AND dest IS NOT NULL
  AND day_of_month IS NOT NULL AND day_of_week IS NOT NULL AND day_of_year IS NOT NULL
"""
