"""Batch execution of a flight search log without cross joining searches and flights.

Searches with the same terms are deduplicated into one *query*, and the set of fields that a query filters on is
its *shape*. A flight can match only one query per shape. Hits can therefore be found with an equi-join, and each
flight produces at most 64 of them regardless of the number of searches.

The first pass only counts hits per query and date. Results are sorted by date first, so the counts determine
which dates each page spans, and the second pass ranks only the hits on those dates. Pages with a large offset
within one date (deep pagination) are ranked in a separate pass so that they do not slow down the others.

Each task holds the counts or hits for all its flights in memory, so large inputs are range partitioned first.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.values import all_of
from aerolag.operators.joins import (
    left_join_lookup,
    broadcast_if_small,
    estimate_row_bytes,
)
from aerolag.operators.ranking import (
    first_positions,
    get_top_n_threshold,
    sum_preceding,
)
from aerolag.operators.search import (
    FLIGHT_ORDER,
    FLIGHT_PAGE_SIZE,
    FLIGHT_SEARCH_FIELDS,
    ascending_nulls_last,
)
from aerolag.session import (
    materialize,
    get_max_broadcast_bytes,
    get_max_task_rows,
    estimate_num_partitions,
)

# The lowercased terms of a query. Unused fields hold an empty string.
_TERM_COLUMNS = [f"term_{field}" for field in FLIGHT_SEARCH_FIELDS]
_QUERY_DATE_KEY = ["query_id", "date_key"]
_FIELD_BIT_INDEX = {field: bit for bit, field in enumerate(FLIGHT_SEARCH_FIELDS)}
# High-cardinality fields: any given value appears in few query shapes, if any.
_SELECTIVE_FIELDS = ("tail_num", "flight_num")


def execute_searches(
    searches: DataFrame, flights: DataFrame, size: int = FLIGHT_PAGE_SIZE
) -> DataFrame:
    """Return ``total_hits`` and ``page_ids`` (the flight ids on the requested page) for each search."""
    normalized_searches = searches.select(
        "search_id",
        *(
            F.coalesce(F.lower(field), F.lit("")).alias(f"term_{field}")
            for field in FLIGHT_SEARCH_FIELDS
        ),
        F.greatest("start_at", F.lit(0)).cast("long").alias("start"),
    )
    queries = materialize(_get_distinct_queries(normalized_searches))
    searchable_flights = _with_search_columns(_partition_flights(flights), queries)
    hit_counts = materialize(
        _count_hits_by_date(_find_hits(searchable_flights, queries))
    )

    pages = (
        normalized_searches.select(*_TERM_COLUMNS, "start")
        .distinct()
        .join(queries.select(*_TERM_COLUMNS, "query_id"), _TERM_COLUMNS)
    )
    page_positions = materialize(_slots(pages, hit_counts, size))
    page_hits = page_positions.join(
        _rank_hits(searchable_flights, queries, page_positions),
        [*_QUERY_DATE_KEY, "position"],
    )
    sorted_hits = F.sort_array(
        F.collect_list(F.struct("before", "position", "flight_id"))
    )
    page_ids = page_hits.groupBy("query_id", "start").agg(
        sorted_hits["flight_id"].alias("page_ids")
    )
    totals = hit_counts.groupBy("query_id").agg(F.sum("group_size").alias("total_hits"))
    results = pages.join(totals, "query_id").join(
        page_ids, ["query_id", "start"], "left"
    )
    return left_join_lookup(
        normalized_searches, results, [*_TERM_COLUMNS, "start"]
    ).select(
        "search_id",
        F.coalesce("total_hits", F.lit(0)).alias("total_hits"),
        F.coalesce("page_ids", F.array().cast("array<bigint>")).alias("page_ids"),
    )


def _get_distinct_queries(normalized_searches: DataFrame) -> DataFrame:
    """Return the distinct queries with their shape bitmask and join key."""
    shape = sum(
        (F.col(f"term_{field}") != "").cast("int") * 2**bit
        for field, bit in _FIELD_BIT_INDEX.items()
    )
    return (
        normalized_searches.select(_TERM_COLUMNS)
        .distinct()
        .withColumns({"query_id": F.monotonically_increasing_id(), "shape": shape})
        .withColumn(
            "query_key",
            _join_key(
                "shape",
                [_hash_field(field, f"term_{field}") for field in FLIGHT_SEARCH_FIELDS],
            ),
        )
    )


def _hash_field(field: str, value: str) -> Column:
    return F.xxhash64(F.lit(_FIELD_BIT_INDEX[field]), value)


def _join_key(shape: str, hashes: Sequence[Column]) -> Column:
    """Combine a shape and the hashes of the fields it uses into a 64-bit join key."""
    masked_hashes = (
        value * F.getbit(shape, F.lit(bit)) for bit, value in enumerate(hashes)
    )
    return F.shiftleft(
        functools.reduce(lambda a, b: a.bitwiseXOR(b), masked_hashes), len(hashes)
    ).bitwiseOR(F.col(shape))


def _partition_flights(flights: DataFrame) -> DataFrame:
    """Range partition large inputs by the result sort order to limit the number of flights per task.

    This colocates each date's hits in one or a few tasks, which reduce them before the next shuffle.
    """
    spark = flights.sparkSession
    row_count = flights.count()
    if row_count <= get_max_task_rows(spark):
        return flights
    # Range partitioning cannot split equal keys, so salt duplicate rows with their source partition id.
    salted = flights.select(
        *dict.fromkeys([*FLIGHT_ORDER, *FLIGHT_SEARCH_FIELDS]),
        F.spark_partition_id().alias("split"),
    )
    return materialize(
        salted.repartitionByRange(
            estimate_num_partitions(spark, row_count), *FLIGHT_ORDER, "split"
        ).drop("split")
    )


def _with_search_columns(flights: DataFrame, queries: DataFrame) -> DataFrame:
    """Add each field's lowercased value and hash, plus a bitmask of the shapes that query each selective value."""
    df = flights.withColumns(
        {f"value_{field}": F.lower(field) for field in FLIGHT_SEARCH_FIELDS}
    )
    df = df.withColumns(
        {
            f"hash_{field}": _hash_field(field, f"value_{field}")
            for field in FLIGHT_SEARCH_FIELDS
        }
    )
    term_hash = F.explode(
        F.array(*(_hash_field(field, f"term_{field}") for field in _SELECTIVE_FIELDS))
    )
    shapes_by_value = broadcast_if_small(
        queries.select(term_hash.alias("hash"), "shape")
        .groupBy("hash")
        .agg(F.expr("bit_or(shiftleft(1L, shape))"))
    )
    for field in _SELECTIVE_FIELDS:
        df = df.join(
            shapes_by_value.toDF(f"hash_{field}", f"shapes_{field}"),
            f"hash_{field}",
            "left",
        )
    return df


def _find_hits(searchable_flights: DataFrame, queries: DataFrame) -> DataFrame:
    """Join flights to their matching queries and add a non-null ``date_key`` that sorts in result order.

    Shapes are broadcast, smallest first, until the broadcast budget is exhausted. Broad queries that match many
    flights belong to low-cardinality shapes, so they get priority. The remaining shapes use a shuffle join.
    """
    shape_bytes = dict(
        queries.groupBy("shape").agg(F.sum(estimate_row_bytes(queries))).collect()
    )
    remaining_bytes = get_max_broadcast_bytes(searchable_flights.sparkSession)
    broadcast_shapes, shuffle_shapes = [], []
    for shape in sorted(shape_bytes, key=shape_bytes.get):
        remaining_bytes -= shape_bytes[shape]
        (broadcast_shapes if remaining_bytes >= 0 else shuffle_shapes).append(shape)
    hits = _probe_queries(
        searchable_flights,
        F.broadcast(queries.filter(F.col("shape").isin(broadcast_shapes))),
        broadcast_shapes,
    )
    if shuffle_shapes:
        hits = hits.unionByName(
            _probe_queries(
                searchable_flights,
                queries.filter(F.col("shape").isin(shuffle_shapes)),
                shuffle_shapes,
            )
        )
    return hits.withColumn(
        "date_key", F.coalesce(F.concat(F.lit("on "), "flight_date"), F.lit("undated"))
    )


def _probe_queries(
    searchable_flights: DataFrame, queries: DataFrame, shapes: Sequence[int]
) -> DataFrame:
    is_candidate = all_of(
        (F.getbit("probed", F.lit(_FIELD_BIT_INDEX[field])) == 0)
        | (F.getbit(f"shapes_{field}", "probed") == 1)
        for field in _SELECTIVE_FIELDS
    )
    probes = (
        searchable_flights.withColumn(
            "probed", F.explode(F.lit(list(shapes)).cast("array<int>"))
        )
        .filter(is_candidate)
        .withColumn(
            "flight_key",
            _join_key(
                "probed", [F.col(f"hash_{field}") for field in FLIGHT_SEARCH_FIELDS]
            ),
        )
    )
    # Compare the actual terms as well to guard against hash collisions.
    terms_match = all_of(
        F.expr(f"term_{field} = '' OR term_{field} = value_{field}")
        for field in FLIGHT_SEARCH_FIELDS
    )
    return probes.join(
        queries, (F.col("flight_key") == F.col("query_key")) & terms_match
    )


def _count_hits_by_date(hits: DataFrame) -> DataFrame:
    """Count hits per query and date, with the running total for earlier dates in ``before``."""
    hit_counts = hits.groupBy(_QUERY_DATE_KEY).agg(F.count("*").alias("group_size"))
    return hit_counts.withColumn(
        "before", sum_preceding("group_size", ["query_id"], ["date_key"])
    )


def _slots(pages: DataFrame, hit_counts: DataFrame, size: int) -> DataFrame:
    """Return each page hit's date and ``position`` within that date. Pages past the last hit produce no rows."""
    first_position = F.greatest(F.col("start") - F.col("before"), F.lit(0)) + 1
    last_position = F.least(
        F.col("start") + size - F.col("before"), F.col("group_size")
    )
    page_dates = (
        pages.select("query_id", "start")
        .join(hit_counts, "query_id")
        .filter(first_position <= last_position)
    )
    return page_dates.withColumn(
        "position", F.explode(F.sequence(first_position, last_position))
    )


def _rank_hits(
    searchable_flights: DataFrame, queries: DataFrame, page_positions: DataFrame
) -> DataFrame:
    """Rank hits for each query and date in ``page_positions``, up to the highest requested position."""
    groups = page_positions.groupBy(*_QUERY_DATE_KEY, "group_size").agg(
        F.max("position").alias("depth")
    )
    groups = groups.withColumn(
        "deep", F.col("depth") > get_top_n_threshold(page_positions)
    )

    def rank_branch(is_deep: bool, max_depth: int) -> DataFrame:
        branch_groups = groups.filter(F.col("deep") == is_deep)
        dates = branch_groups.groupBy("query_id").agg(
            F.collect_list("date_key").alias("dates")
        )
        hits = _find_hits(
            searchable_flights, materialize(queries.join(dates, "query_id"))
        )
        candidates = hits.filter(F.array_contains("dates", F.col("date_key"))).select(
            *_QUERY_DATE_KEY, *FLIGHT_ORDER
        )
        return first_positions(
            candidates,
            _QUERY_DATE_KEY,
            ascending_nulls_last(FLIGHT_ORDER),
            max_depth,
            sizes=branch_groups,
        )

    branches = groups.groupBy("deep").agg(F.max("depth")).collect() or [(False, 0)]
    return functools.reduce(
        DataFrame.union, (rank_branch(*branch) for branch in branches)
    )
