"""Health metrics for real-time serving: request reconciliation, latency and prediction accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag import layouts
from aerolag.functions.flights import CLASSES, LEG_KEY, delay_class
from aerolag.functions.json_records import TEXT, Field
from aerolag.functions.times import MICROS_PER_SECOND, iso_date, utc_date
from aerolag.functions.values import all_not_null, first_failure_reason
from aerolag.operators.joins import left_join_lookup, broadcast_if_small
from aerolag.operators.messages import aggregate_by_request_id, get_latest_responses
from aerolag.operators.ranking import exact_percentiles
from aerolag.session import materialize

DEADLINE_SECONDS = 10

# Flights store their date as a string, so read the response date as a string too for the join.
_SERVED_RESPONSE_LAYOUT = layouts.RESPONSE_MESSAGE.only(
    "carrier", "flight_num", "origin", "dest", "requested_at", "prediction"
).plus(Field("FlightDate", "flight_date", TEXT))


def reconcile(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the request ids with missing, orphaned, conflicting or duplicate responses."""
    finding = first_failure_reason(
        {
            "unanswered": F.col("response_count") == 0,
            "orphan": F.col("request_count") == 0,
            "conflicting": F.col("conflicting"),
            "repeated": F.col("response_count") > F.col("request_count"),
        }
    )
    classified = aggregate_by_request_id(requests, responses).withColumn(
        "finding", finding
    )
    return classified.dropna(subset="finding").select(
        "uuid", "finding", "request_count", "response_count"
    )


def daily_latency(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute total, answered and on-time request counts and exact p50 and p95 latency per request day.

    Latencies are ranked in one-second buckets to avoid sorting a high-volume day in a single task.
    """
    latency_micros = F.unix_micros("answered_at") - F.unix_micros("sent_at")
    histogram = materialize(
        aggregate_by_request_id(requests, responses)
        .filter(F.col("request_count") > 0)
        .groupBy(
            utc_date(F.col("sent_at")).alias("request_day"),
            (latency_micros / MICROS_PER_SECOND).alias("seconds"),
        )
        .count()
    )
    is_answered = F.col("seconds").isNotNull()
    is_on_time = F.col("seconds") <= DEADLINE_SECONDS
    counts = histogram.groupBy("request_day").agg(
        F.sum("count").alias("request_count"),
        F.sum(F.when(is_answered, F.col("count")).otherwise(0)).alias("answered_count"),
        F.sum(F.when(is_on_time, F.col("count")).otherwise(0)).alias(
            "within_10s_count"
        ),
    )
    percentiles = {"p50_seconds": 50, "p95_seconds": 95}
    latency_stats = exact_percentiles(
        histogram.filter(is_answered),
        ["request_day"],
        "seconds",
        percentiles,
        block_width=1,
    )
    return counts.join(latency_stats.drop("value_count"), "request_day", "left")


def with_on_time_flag(
    requests: DataFrame, responses: DataFrame, deadline_seconds: int = DEADLINE_SECONDS
) -> DataFrame:
    """Add ``on_time``: whether the ``uuid`` has an ``answered_at`` within ``deadline_seconds`` after ``sent_at``.

    Timestamps are bucketed by the deadline length. Only the last response in the request's bucket and the first
    in the next need checking, so each request joins to at most one summary row even if its id is duplicated.
    """
    deadline_micros = deadline_seconds * MICROS_PER_SECOND
    sent_micros = F.unix_micros("sent_at")
    answered_micros = F.unix_micros("answered_at")
    bucket_start = answered_micros - F.pmod(answered_micros, F.lit(deadline_micros))
    bucket_summaries = (
        responses.select(
            "uuid",
            "answered_at",
            F.posexplode(F.array(bucket_start, bucket_start - deadline_micros)).alias(
                "ahead", "_slot"
            ),
        )
        .groupBy("uuid", "_slot")
        .agg(
            F.max(F.when(F.col("ahead") == 0, answered_micros)).alias("last_here"),
            F.min(F.when(F.col("ahead") == 1, answered_micros)).alias("first_next"),
        )
    )
    bucketed_requests = requests.withColumn(
        "_slot", sent_micros - F.pmod(sent_micros, F.lit(deadline_micros))
    )
    is_on_time = (F.col("last_here") >= sent_micros) | (
        F.col("first_next") <= sent_micros + deadline_micros
    )
    joined = left_join_lookup(bucketed_requests, bucket_summaries, ["uuid", "_slot"])
    return joined.select(
        *requests.columns, F.coalesce(is_on_time, F.lit(False)).alias("on_time")
    )


def served_outcomes(responses: DataFrame, flights: DataFrame) -> DataFrame:
    """Return ``response_count`` per leg, ``prediction`` and ``lead_days``, with the leg's ``actual_class``.

    Responses are pre-aggregated per leg to avoid join skew from frequently requested flights. Flights are
    filtered to the requested dates to reduce the shuffle.
    """
    lead_days = F.datediff(
        iso_date(F.col("flight_date")), utc_date(F.col("requested_at"))
    )
    response_counts = materialize(
        get_latest_responses(responses, _SERVED_RESPONSE_LAYOUT)
        .filter(F.col("prediction").isin(*CLASSES))
        .groupBy(*LEG_KEY, "prediction", lead_days.alias("lead_days"))
        .agg(F.count("*").alias("response_count"))
    )
    requested_dates = broadcast_if_small(
        response_counts.select("flight_date").distinct()
    )
    actual_delays = (
        flights.join(requested_dates, "flight_date", "semi")
        .groupBy(LEG_KEY)
        .agg(F.max_by("arr_delay", "flight_id").alias("arr_delay"))
    )
    return response_counts.join(actual_delays, LEG_KEY, "left").withColumn(
        "actual_class", delay_class(F.col("arr_delay"))
    )


def served_confusion(responses: DataFrame, flights: DataFrame) -> DataFrame:
    """Count request ids by predicted and actual class. The actual class is null if the outcome is unknown."""
    outcomes = served_outcomes(responses, flights)
    return outcomes.groupBy("prediction", "actual_class").agg(
        F.sum("response_count").alias("response_count")
    )


def accuracy_by_lead_time(responses: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute the accuracy of served predictions by the number of days between request and flight."""
    correct_count = F.when(
        F.col("prediction") == F.col("actual_class"), F.col("response_count")
    ).otherwise(0)
    return (
        served_outcomes(responses, flights)
        .filter(all_not_null("lead_days", "actual_class"))
        .groupBy("lead_days")
        .agg(
            F.sum("response_count").alias("response_count"),
            F.sum(correct_count).alias("correct_count"),
        )
        .withColumn("accuracy", F.col("correct_count") / F.col("response_count"))
    )
