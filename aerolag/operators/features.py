"""Feature extraction from raw flight records, and profiling of the resulting training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag import layouts
from aerolag.functions.flights import CLASSES, delay_class, delay_label
from aerolag.functions.times import (
    iso_date,
    adjust_overnight_arrival,
    scheduled_timestamp,
)
from aerolag.functions.values import all_not_null, deterministic_uniform

FEATURE_ORDER = [
    "day_of_year",
    "carrier",
    "origin",
    "dest",
    "flight_num",
    "crs_dep_time",
    "crs_arr_time",
]


def sample_rows(
    df: DataFrame, fraction: float, seed: int, key: Sequence[str] = ()
) -> DataFrame:
    """Sample each row with probability ``fraction``.

    With a key, the sample is deterministic across clusters. Without one it depends on the partitioning.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The sample fraction must lie between 0 and 1, not {fraction}"
        )
    if fraction == 1:
        return df
    return (
        df.filter(deterministic_uniform(seed, *key) < fraction)
        if key
        else df.sample(float(fraction), seed)
    )


def filter_known_delays(flights_df: DataFrame) -> DataFrame:
    """Drop cancelled and diverted legs, which lack the delay values needed for training."""
    return flights_df.filter(all_not_null("dep_delay", "arr_delay"))


def select_features(flights_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the passthrough columns in ``keep`` and the 13 typed training features."""
    flight_date = F.col("flight_date")
    return (
        flights_df.withColumn("flight_date", iso_date(flight_date))
        .withColumns(
            {
                "day_of_year": F.dayofyear(flight_date),
                "crs_dep_time": scheduled_timestamp(flight_date, F.col("crs_dep_time")),
                "crs_arr_time": scheduled_timestamp(flight_date, F.col("crs_arr_time")),
            }
        )
        .withColumn(
            "crs_arr_time",
            adjust_overnight_arrival(F.col("crs_dep_time"), F.col("crs_arr_time")),
        )
        .select(*keep, *layouts.FEATURES.columns)
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Count nulls per column in a single scan, returning only columns that contain nulls."""
    null_count_exprs = [
        F.struct(
            F.lit(column).alias("column_name"),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.count("*").alias("total_rows"),
        )
        for column in df.columns
    ]
    counts_df = df.agg(F.array(*null_count_exprs).alias("columns")).select(
        F.inline("columns")
    )
    return counts_df.filter(F.col("null_count") > 0)


def class_distribution(features_df: DataFrame) -> DataFrame:
    """Compute the row count and share per observed arrival-delay class. Null or non-finite delays get a null class."""
    labelled_df = features_df.select(
        delay_class(F.col("arr_delay")).alias("delay_class")
    )
    class_count_exprs = [
        F.struct(
            F.lit(label).cast("double").alias("delay_class"),
            F.count_if(F.col("delay_class").eqNullSafe(label)).alias("row_count"),
        )
        for label in (*CLASSES, None)
    ]
    return (
        labelled_df.agg(
            F.count("*").alias("total_rows"),
            F.array(*class_count_exprs).alias("classes"),
        )
        .select("total_rows", F.inline("classes"))
        .filter(F.col("row_count") > 0)
        .select(
            "delay_class",
            delay_label(F.col("delay_class")).alias("delay_label"),
            "row_count",
            (F.col("row_count") / F.col("total_rows")).alias("row_share"),
        )
    )
