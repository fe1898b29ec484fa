"""Airplane flight histories and carrier fleet aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.functions.values import empty_to_null, is_non_empty
from aerolag.operators.keys import first_per_key, nulls_last
from aerolag.operators.ranking import with_row_numbers
from aerolag.session import materialize

PAGE_SIZE = 10_000
FIRST_BUILD_YEAR = 1900

_HISTORY_ENTRY_COLUMNS = ["carrier", "flight_date", "flight_num", "origin", "dest"]
_DESCRIPTION_COLUMNS = [
    "airline_name",
    "site_url",
    "site_domain",
    "logo_url",
    "summary_text",
]


def manufacturer_totals(airplanes: DataFrame) -> DataFrame:
    return airplanes.groupBy("manufacturer").agg(F.count("*").alias("total"))


def history_pages(flights: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each airplane's sorted flight history to keep record size bounded."""
    entries = flights.filter(is_non_empty(F.col("tail_num"))).select(
        "tail_num", *_HISTORY_ENTRY_COLUMNS
    )
    return (
        with_row_numbers(entries, ["tail_num"], _HISTORY_ENTRY_COLUMNS)
        .groupBy(
            "tail_num",
            F.col("group_size").alias("flight_count"),
            F.ceil(F.col("position") / page_size).alias("page"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct(*_HISTORY_ENTRY_COLUMNS))).alias(
                "flight_list"
            )
        )
        .withColumn("page_count", F.ceil(F.col("flight_count") / page_size))
    )


def merge_history_pages(pages: DataFrame) -> DataFrame:
    """Merge history pages into one record per airplane."""
    return _merge_pages(pages, "flight_list")


def fleets(flights: DataFrame) -> DataFrame:
    """Collect each carrier's distinct tail numbers. Array size is bounded by fleet size, not flight count."""
    carrier_tails = (
        flights.filter(F.col("carrier").isNotNull())
        .select("carrier", "tail_num")
        .distinct()
    )
    return (
        carrier_tails.groupBy("carrier")
        .agg(
            F.sort_array(F.collect_list(empty_to_null(F.col("tail_num")))).alias(
                "tail_numbers"
            )
        )
        .withColumn("fleet_count", F.size("tail_numbers"))
    )


def fleet_pages(flights: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each carrier's sorted tail numbers. A carrier with flights but no tail numbers gets one empty page."""
    carrier_tails = flights.dropna(subset="carrier").select(
        "carrier", empty_to_null(F.col("tail_num")).alias("tail_num")
    )
    carrier_tails = materialize(carrier_tails.distinct())
    pages = (
        with_row_numbers(carrier_tails.dropna(), ["carrier"], ["tail_num"])
        .groupBy(
            "carrier",
            F.col("group_size").alias("fleet_count"),
            F.ceil(F.col("position") / page_size).alias("page"),
        )
        .agg(F.sort_array(F.collect_list("tail_num")).alias("tail_numbers"))
        .withColumn("page_count", F.ceil(F.col("fleet_count") / page_size))
    )
    empty_fleets = (
        carrier_tails.groupBy("carrier")
        .agg(F.count("tail_num").alias("fleet_count"))
        .filter(F.col("fleet_count") == 0)
    )
    return pages.unionByName(
        empty_fleets.withColumns(
            {"page": F.lit(1), "tail_numbers": F.array(), "page_count": F.lit(1)}
        )
    )


def merge_fleet_pages(pages: DataFrame) -> DataFrame:
    """Merge fleet pages into one record per carrier."""
    return _merge_pages(pages, "tail_numbers").select(
        "carrier", "tail_numbers", F.col("fleet_count").cast("int")
    )


def _merge_pages(pages: DataFrame, array_column: str) -> DataFrame:
    """Concatenate each paginated array into one record. Only multi-page arrays are shuffled."""
    sorted_pages = F.sort_array(F.collect_list(F.struct("page", array_column)))
    multi_page = (
        pages.filter(F.col("page_count") > 1)
        .groupBy(pages.drop("page", "page_count", array_column).columns)
        .agg(F.flatten(sorted_pages[array_column]).alias(array_column))
    )
    return (
        pages.filter(F.col("page_count") == 1)
        .select(multi_page.columns)
        .unionByName(multi_page)
    )


def airline_descriptions(airlines: DataFrame) -> DataFrame:
    """Deduplicate airline descriptions by carrier code."""
    descriptions = airlines.select(
        F.col("carrier_code").alias("carrier"), *_DESCRIPTION_COLUMNS
    ).dropna(subset="carrier")
    return first_per_key(
        descriptions, ["carrier"], nulls_last(*map(F.col, _DESCRIPTION_COLUMNS))
    )


def carrier_directory(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Count flight reports per carrier and add the airline name where available."""
    flight_counts = (
        flights.dropna(subset="carrier")
        .groupBy("carrier")
        .agg(F.count("*").alias("flight_count"))
    )
    enriched = flight_counts.join(airline_descriptions(airlines), "carrier", "left")
    return enriched.select("carrier", "airline_name", "flight_count")


def airline_profiles(airlines: DataFrame, carrier_fleets: DataFrame) -> DataFrame:
    """Full outer join airline descriptions with fleets on carrier."""
    return airline_descriptions(airlines).join(carrier_fleets, "carrier", "full")


def deduplicate_airplane_registry(airplanes: DataFrame) -> DataFrame:
    """Return one manufacturer and build year per tail number, keeping the most recently built airplane."""
    year = F.col("manufacturer_year").try_cast("int")
    is_valid_year = F.col("manufacturer_year").rlike(r"\A[0-9]{4}\z") & (
        year >= FIRST_BUILD_YEAR
    )
    entries = airplanes.select(
        "tail_num", "manufacturer", F.when(is_valid_year, year).alias("build_year")
    )
    return first_per_key(
        entries, ["tail_num"], nulls_last(-F.col("build_year"), F.col("manufacturer"))
    )


def fleet_composition(flights: DataFrame, airplanes: DataFrame) -> DataFrame:
    """Compute airplane and flight counts, mean build year and mean arrival delay per carrier and manufacturer.

    Flights are pre-aggregated per airplane, so the registry join scales with fleet size.
    """
    per_airplane = (
        flights.filter(F.col("carrier").isNotNull() & is_non_empty(F.col("tail_num")))
        .groupBy("carrier", "tail_num")
        .agg(
            F.count("*").alias("flights"),
            F.count("arr_delay").alias("arrivals"),
            F.sum("arr_delay").alias("delay_minutes"),
        )
    )
    return (
        per_airplane.join(deduplicate_airplane_registry(airplanes), "tail_num", "left")
        .groupBy("carrier", "manufacturer")
        .agg(
            F.count("*").alias("airplane_count"),
            F.sum("flights").alias("flight_count"),
            F.avg("build_year").alias("mean_build_year"),
            F.try_divide(F.sum("delay_minutes"), F.sum("arrivals")).alias(
                "mean_arr_delay"
            ),
        )
    )


def airplanes_per_airport(flights: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate distinct departing airplanes per airport, by month and overall (rows with a null month).

    Monthly theta sketches are merged into the totals, so the flights are scanned once. A sketch keeps the
    ``2 ** precision`` smallest hashes: it is exact below that cardinality, has a standard error of about 1%
    above it, and is unaffected by row order or duplicates.
    """
    monthly_keys = ["origin", "flight_year", "flight_month"]
    monthly_sketches = (
        flights.dropna(subset=monthly_keys)
        .filter(is_non_empty(F.col("tail_num")))
        .groupBy(monthly_keys)
        .agg(
            F.count("*").alias("flights"),
            F.theta_sketch_agg("tail_num", precision).alias("sketch"),
        )
    )
    return monthly_sketches.groupingSets([monthly_keys, ["origin"]], *monthly_keys).agg(
        F.sum("flights").alias("flight_count"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", precision)).alias(
            "airplane_estimate"
        ),
    )
