"""Traffic and delay summaries. Each aggregates before applying window functions to keep window partitions small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolag.functions.flights import ROUTE_KEY, VERY_LATE_MINUTES, delay_class
from aerolag.functions.times import iso_date, minute_of_day, month_day
from aerolag.functions.values import all_not_null
from aerolag.operators.ranking import exact_percentiles

# Lower bin edges, in minutes, for the website's weather delay histogram.
WEATHER_DELAY_EDGES = (1, 15, 30, 60, 120, 240)

_CLASS_COUNT_COLUMNS = (
    "early_count",
    "slightly_early_count",
    "slightly_late_count",
    "very_late_count",
)


def flights_by_month(flights_df: DataFrame) -> DataFrame:
    return flights_df.groupBy("flight_year", "flight_month").agg(
        F.count("*").alias("total_flights")
    )


def delay_histogram(
    flights_df: DataFrame, delay_col: str, edges: Sequence[float]
) -> DataFrame:
    """Count flights per delay bin, including empty bins. Upper edges are exclusive and the last bin is unbounded."""
    if not edges or list(edges) != sorted(set(edges)):
        raise ValueError(f"Histogram edges must be rising: {edges}")
    delay = F.col(delay_col)
    bins = [
        (f"{low:g}-{high:g}", low, (delay >= low) & (delay < high))
        for low, high in zip(edges, edges[1:])
    ]
    bins.append((f"{edges[-1]:g}+", edges[-1], delay >= edges[-1]))
    bin_counts = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(float(low)).alias("lower_edge"),
            F.count_if(in_bin).alias("value"),
        )
        for label, low, in_bin in bins
    ]
    return (
        flights_df.filter(delay >= edges[0])
        .agg(F.array(*bin_counts).alias("bars"))
        .select(F.inline("bars"))
    )


def delays_by_calendar_day(flights_df: DataFrame) -> DataFrame:
    """Compute the flight count and mean arrival delay per calendar day, across years."""
    calendar_day = month_day(F.col("flight_month"), F.col("day_of_month"))
    return flights_df.groupBy(calendar_day.alias("month_day")).agg(
        F.count("*").alias("flight_count"), F.avg("arr_delay").alias("mean_arr_delay")
    )


def carrier_monthly_delays(flights_df: DataFrame) -> DataFrame:
    """Compute flight counts, delay class counts and mean delays per carrier and month."""
    return (
        flights_df.withColumn("delay_class", delay_class(F.col("arr_delay")))
        .groupBy("carrier", "flight_year", "flight_month")
        .agg(
            F.count("*").alias("flight_count"),
            *(
                F.count_if(F.col("delay_class") == n).alias(name)
                for n, name in enumerate(_CLASS_COUNT_COLUMNS)
            ),
            F.count_if(F.col("delay_class").isNull()).alias("unknown_count"),
            F.avg("dep_delay").alias("mean_dep_delay"),
            F.avg("arr_delay").alias("mean_arr_delay"),
        )
    )


def worst_routes_per_origin(
    flights_df: DataFrame, limit: int = 3, min_flights: int = 10
) -> DataFrame:
    """Return the destinations with the highest share of very late arrivals for each origin."""
    rank_window = Window.partitionBy("origin").orderBy(
        F.desc("very_late_share"), F.desc("flight_count"), "dest"
    )
    very_late_count = F.count_if(F.col("arr_delay") >= VERY_LATE_MINUTES)
    return (
        flights_df.filter(all_not_null(*ROUTE_KEY, "arr_delay"))
        .groupBy(ROUTE_KEY)
        .agg(
            F.count("*").alias("flight_count"),
            (very_late_count / F.count("*")).alias("very_late_share"),
        )
        .filter(F.col("flight_count") >= min_flights)
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= limit)
        .select("origin", "route_rank", "dest", "flight_count", "very_late_share")
    )


def origin_hourly_delays(flights_df: DataFrame) -> DataFrame:
    """Compute the mean and exact median departure delay per origin and scheduled hour.

    Delays are whole minutes, so the median is computed from a compact histogram rather than individual flights.
    """
    hour = F.floor(minute_of_day(F.col("crs_dep_time")) / 60).cast("int")
    return (
        flights_df.filter(all_not_null("origin", "dep_delay"))
        .groupBy("origin", hour.alias("dep_hour"), "dep_delay")
        .count()
        .filter(F.col("dep_hour").isNotNull())
        .groupBy("origin", "dep_hour")
        .agg(
            F.sum("count").alias("flight_count"),
            (F.sum(F.col("dep_delay") * F.col("count")) / F.sum("count")).alias(
                "mean_dep_delay"
            ),
            F.percentile("dep_delay", 0.5, F.col("count")).alias("median_dep_delay"),
        )
    )


def airport_trailing_delays(flights_df: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compare each airport's daily mean departure delay with its mean over the preceding calendar days."""
    trailing_window = (
        Window.partitionBy("origin")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(-lookback_days, -1)
    )
    daily_df = (
        flights_df.filter(all_not_null("origin", "dep_delay"))
        .groupBy("origin", "flight_date")
        .agg(F.count("*").alias("flight_count"), F.sum("dep_delay").alias("minutes"))
        .withColumn("flight_date", iso_date(F.col("flight_date")))
    )
    trailing_df = daily_df.select(
        "origin",
        "flight_date",
        "flight_count",
        (F.col("minutes") / F.col("flight_count")).alias("mean_dep_delay"),
        F.coalesce(F.sum("flight_count").over(trailing_window), F.lit(0)).alias(
            "prior_count"
        ),
        (
            F.sum("minutes").over(trailing_window)
            / F.sum("flight_count").over(trailing_window)
        ).alias("prior_mean_dep_delay"),
    )
    # Invalid dates fall outside every valid date's window frame. Filter last to validate per date, not per flight.
    return trailing_df.filter(F.col("flight_date").isNotNull())


def route_delay_quantiles(flights_df: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p99 arrival delays per route from a histogram of whole minutes."""
    histogram_df = (
        flights_df.filter(all_not_null(*ROUTE_KEY, "arr_delay"))
        .groupBy(*ROUTE_KEY, "arr_delay")
        .count()
    )
    percentiles = {"p50_delay": 50, "p90_delay": 90, "p99_delay": 99}
    quantiles_df = exact_percentiles(histogram_df, ROUTE_KEY, "arr_delay", percentiles)
    return quantiles_df.withColumnRenamed("value_count", "flight_count")
