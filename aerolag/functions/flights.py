"""Constants and column expressions for routes and arrival-delay classes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolag.functions.values import is_finite

ROUTE_KEY = ["origin", "dest"]
LEG_KEY = ["carrier", "flight_date", "flight_num", "origin", "dest"]
DAY_FIELDS = ("day_of_month", "day_of_week", "day_of_year")
CATEGORY_COLUMNS = ("carrier", "origin", "dest", "route")

# Inclusive lower bounds of classes 1, 2 and 3 in minutes of arrival delay, and the display labels of classes 0 to 3.
CLASS_BOUNDARIES = (-15.0, 0.0, 30.0)
CLASS_LABELS = (
    "Early (15+ Minutes Early)",
    "Slightly Early (0-15 Minute Early)",
    "Slightly Late (0-30 Minute Delay)",
    "Very Late (30+ Minutes Late)",
)
CLASSES = tuple(float(class_index) for class_index in range(len(CLASS_LABELS)))
VERY_LATE_MINUTES = CLASS_BOUNDARIES[-1]


def route() -> Column:
    """Concatenate ``origin`` and ``dest`` with a hyphen. The result is null if either is null."""
    return F.concat("origin", F.lit("-"), "dest")


def delay_class(delay: Column, edges: Sequence[float] = CLASS_BOUNDARIES) -> Column:
    """Bucketize a delay by counting the edges at or below it. Non-finite delays map to null."""
    return F.when(
        is_finite(delay), sum((delay >= edge).cast("double") for edge in edges)
    )


def delay_label(
    predicted_class: Column, labels: Sequence[str] = CLASS_LABELS
) -> Column:
    """Return the display label for a delay class, or null for an unknown class."""
    return F.coalesce(
        *(
            F.when(predicted_class == class_index, label)
            for class_index, label in enumerate(labels)
        )
    )
