"""Checks for training/serving skew and drift in model inputs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.flights import CATEGORY_COLUMNS, ROUTE_KEY, route
from aerolag.functions.times import day_fields, utc_date
from aerolag.functions.values import all_of, finite_or_null, is_finite, stack_columns
from aerolag.operators.joins import left_join_lookup
from aerolag.session import materialize

# A stored distance is stale if it differs from the published distance by more than this.
STALE_DISTANCE_THRESHOLD_MILES = 5
# Histogram bin widths (minutes and miles) for comparing numeric feature distributions.
DRIFT_BIN_WIDTHS = {"dep_delay": 15, "distance": 250}


def enrichment_audit(requests: DataFrame, distances: DataFrame) -> DataFrame:
    """Count stored requests with calendar mismatches, unknown routes or stale distances per request day."""
    expected_fields = day_fields(F.col("flight_date"), monday=0)
    matches_calendar = F.coalesce(
        all_of(F.col(name) == value for name, value in expected_fields.items()),
        F.lit(False),
    )
    stored = F.col("distance")
    published = F.col("published")
    is_stale = published.isNotNull() & (
        ~is_finite(stored)
        | (F.abs(stored - published) > STALE_DISTANCE_THRESHOLD_MILES)
    )
    return (
        left_join_lookup(
            requests, distances.withColumnRenamed("distance", "published"), ROUTE_KEY
        )
        .groupBy(utc_date(F.col("requested_at")).alias("request_day"))
        .agg(
            F.count("*").alias("task_count"),
            F.count_if(~matches_calendar).alias("calendar_mismatches"),
            F.count_if(published.isNull()).alias("unknown_routes"),
            F.count_if(is_stale).alias("stale_distances"),
        )
    )


def find_unseen_categories(requests: DataFrame, training_rows: DataFrame) -> DataFrame:
    """Return the carriers, airports and routes that appear in requests but not in the training data."""
    join_keys = ["column_name", "category"]
    categories = stack_columns({name: F.col(name) for name in CATEGORY_COLUMNS}).alias(
        *join_keys
    )
    request_categories = (
        requests.withColumn("route", route())
        .select(categories, "requested_at")
        .dropna(subset="category")
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("task_count"),
            F.min("requested_at").alias("first_requested_at"),
        )
    )
    training_categories = (
        training_rows.withColumn("route", route()).select(categories).distinct()
    )
    return request_categories.join(training_categories, join_keys, "anti")


def feature_drift(
    requests: DataFrame,
    features: DataFrame,
    bin_widths: Mapping[str, float] = DRIFT_BIN_WIDTHS,
) -> DataFrame:
    """Compute the total variation distance between each feature's training and request distributions."""
    bins = {
        name: F.floor(finite_or_null(F.col(name)) / width).cast("string")
        for name, width in bin_widths.items()
    }
    bins |= {name: F.col(name) for name in CATEGORY_COLUMNS}
    binned = _bin_features(features, bins, is_request=False).unionByName(
        _bin_features(requests, bins, is_request=True)
    )
    histogram = materialize(
        binned.groupBy("feature_name", "bin").agg(
            F.count_if(~F.col("is_request")).alias("trained"),
            F.count_if("is_request").alias("requested"),
        )
    )
    total_exprs = [
        F.struct(
            F.lit(name).alias("feature_name"),
            _sum_feature_counts(name, "trained").alias("training_count"),
            _sum_feature_counts(name, "requested").alias("request_count"),
        )
        for name in bins
    ]
    totals = histogram.agg(F.array(*total_exprs).alias("features")).select(
        F.inline("features")
    )
    abs_diff = F.abs(
        F.try_divide("trained", "training_count")
        - F.try_divide("requested", "request_count")
    )
    # Safe to broadcast: the totals have one row per feature regardless of data size.
    with_totals = histogram.join(F.broadcast(totals), "feature_name")
    drift = with_totals.groupBy("feature_name").agg(
        (F.sum(abs_diff) / 2).alias("drift")
    )
    return totals.join(drift, "feature_name", "left")


def _bin_features(
    df: DataFrame, bins: Mapping[str, Column], is_request: bool
) -> DataFrame:
    binned = df.withColumn("route", route()).select(
        stack_columns(bins).alias("feature_name", "bin")
    )
    return binned.dropna(subset="bin").withColumn("is_request", F.lit(is_request))


def _sum_feature_counts(feature_name: str, count_column: str) -> Column:
    return F.coalesce(
        F.sum(F.when(F.col("feature_name") == feature_name, F.col(count_column))),
        F.lit(0),
    )
