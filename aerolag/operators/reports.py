"""Deduplication, batching and data quality checks for raw flight reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.flights import LEG_KEY, ROUTE_KEY
from aerolag.functions.times import is_valid_hhmm, iso_date
from aerolag.functions.values import all_not_null
from aerolag.session import get_max_task_rows, estimate_num_partitions

_SAMPLES_PER_TASK = 100


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. Corrections have a new ``flight_id``, so they are retained.

    Before the shuffle, Spark would hold all distinct rows of a compressed split in memory. Large tables are therefore
    repartitioned first, based on their row count. Only heavily duplicated rows are deduplicated map-side.
    """
    spark = df.sparkSession
    if df.isStreaming or (row_count := df.count()) <= get_max_task_rows(spark):
        return df.distinct()
    is_skewed = F.xxhash64("*").isin(_find_skewed_hashes(df))
    repartitioned = df.filter(~is_skewed).repartition(
        estimate_num_partitions(spark, row_count), *df.columns
    )
    return repartitioned.distinct().union(df.filter(is_skewed).distinct())


def _find_skewed_hashes(df: DataFrame) -> list[int]:
    """Return hashes of rows whose duplicates exceed about half the task row limit. Sampling affects only load balance."""
    max_task_rows = get_max_task_rows(df.sparkSession)
    sample_fraction = min(_SAMPLES_PER_TASK / max_task_rows, 1.0)
    hash_counts = (
        df.sample(fraction=sample_fraction, seed=0)
        .select(F.xxhash64("*").alias("hash"))
        .groupBy("hash")
        .count()
    )
    return [
        row["hash"]
        for row in hash_counts.filter(
            F.col("count") > sample_fraction * max_task_rows / 2
        ).collect()
    ]


def has_leg_key() -> Column:
    return all_not_null(*LEG_KEY)


def split_into_batches(flights: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog into ``num_batches`` contiguous ``flight_id`` ranges that together cover every row."""
    min_id, max_id = flights.agg(F.min("flight_id"), F.max("flight_id")).first()
    if min_id is None:
        return []
    bounds = [
        min_id + (max_id - min_id + 1) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        flights.filter(F.col("flight_id").between(start, end - 1))
        for start, end in zip(bounds, bounds[1:])
    ]


def quality_report(flights: DataFrame) -> DataFrame:
    """Count the reports per carrier that would be dropped or have missing values in feature extraction."""
    failure_conditions = {
        "bad_date_rows": iso_date(F.col("flight_date")).isNull(),
        "bad_clock_rows": ~(
            is_valid_hhmm(F.col("crs_dep_time")) & is_valid_hhmm(F.col("crs_arr_time"))
        ),
        "no_route_rows": ~all_not_null(*ROUTE_KEY, "distance"),
        "no_delay_rows": ~all_not_null("dep_delay", "arr_delay"),
    }
    return flights.groupBy("carrier").agg(
        F.count("*").alias("total_rows"),
        (F.count("*") - F.count_distinct("flight_id")).alias("repeated_rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
