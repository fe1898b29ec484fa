"""Training row validation, labelling and feature encoding for the delay classifier."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.flights import (
    CATEGORY_COLUMNS,
    CLASS_BOUNDARIES,
    DAY_FIELDS,
    ROUTE_KEY,
    delay_class,
    route,
)
from aerolag.functions.times import day_fields
from aerolag.functions.values import all_finite, all_not_null
from aerolag.models.categories import CategoryIndexes
from aerolag.operators.requests import filter_scorable

# Input features, in feature vector order.
INPUTS = ("dep_delay", "distance", *DAY_FIELDS, *CATEGORY_COLUMNS)


def filter_valid_training_rows(
    features_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Return training rows that have a label and all input features, with ``route`` added.

    In strict mode, invalid rows raise ``ValueError`` instead of being dropped.
    """
    is_valid = all_finite("arr_delay", "dep_delay", "distance") & all_not_null(
        *DAY_FIELDS, "carrier", *ROUTE_KEY
    )
    if strict and (invalid_row := features_df.filter(~is_valid).first()):
        raise ValueError(f"Unusable training row: {invalid_row}")
    return features_df.filter(is_valid).withColumn("route", route())


def with_delay_class(
    df: DataFrame, boundaries: Sequence[float] = CLASS_BOUNDARIES
) -> DataFrame:
    return df.withColumn("delay_class", delay_class(F.col("arr_delay"), boundaries))


def derived_request_columns() -> dict[str, Column]:
    """Return a request's derived feature expressions. Its stored weekday is numbered differently and is ignored."""
    return {**day_fields(F.col("flight_date"), monday=1), "route": route()}


def slot_column(name: str) -> str:
    """Return the name of the column holding a feature's numeric value after category indexing."""
    return f"{name}_index" if name in CATEGORY_COLUMNS else name


def feature_array() -> Column:
    """Assemble the nine features of an indexed row into an array, in the order the model expects."""
    return F.array(*(F.col(slot_column(name)).cast("double") for name in INPUTS))


def encode_training_rows(df: DataFrame, indexes: CategoryIndexes) -> DataFrame:
    """Add ``delay_class`` and ``features`` to valid training rows."""
    encoded_df = with_delay_class(indexes.apply(df))
    return encoded_df.select(
        *df.columns, "delay_class", feature_array().alias("features")
    )


def encode_requests(
    requests_df: DataFrame, indexes: CategoryIndexes, strict: bool = False
) -> DataFrame:
    """Return complete requests with ``features`` added. In strict mode, an unseen category fails the job."""
    encoded_df = indexes.apply(
        filter_scorable(requests_df).withColumns(derived_request_columns()), strict
    )
    return encoded_df.select(*requests_df.columns, feature_array().alias("features"))
