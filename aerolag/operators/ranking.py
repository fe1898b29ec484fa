"""Exact row numbering, pagination and percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.operators.joins import left_join_lookup
from aerolag.session import materialize, max_group_rows

SortOrder = Sequence[Column | str]


def with_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group sorted by ``order_by``, and ``group_size``.

    Ties get consecutive positions. Normal groups use a window function, and oversized ones are range partitioned
    across tasks. Pass precomputed ``group_size`` values as ``sizes`` to avoid an extra scan.
    """
    if sizes is None:
        sizes = df.groupBy(*group_by).agg(F.count("*").alias("group_size"))
    oversized_groups = materialize(
        sizes.filter(F.col("group_size") > max_group_rows(df.sparkSession))
    )
    if oversized_groups.isEmpty():
        return _row_numbers_by_window(df, group_by, order_by)
    flagged = left_join_lookup(
        df, oversized_groups.select(*group_by, "group_size"), group_by
    )
    window_ranked = _row_numbers_by_window(
        flagged.filter(F.col("group_size").isNull()), group_by, order_by
    )
    return window_ranked.unionByName(
        _row_numbers_by_range_partition(
            flagged.filter(F.col("group_size").isNotNull()), group_by, order_by
        )
    )


def with_global_row_numbers(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a global row number as ``position``, avoiding the single-partition shuffle of a global window."""
    return _row_numbers_by_range_partition(df, [], order_by)


def _row_numbers_by_window(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    ordered_window = Window.partitionBy(*group_by).orderBy(*order_by)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "position": F.row_number().over(ordered_window).cast("long"),
            "group_size": F.count("*").over(full_window),
        }
    )


def _row_numbers_by_range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range partition the rows, number them per partition, and offset by the group's rows in earlier partitions.

    Generated ids and sampled range boundaries can change when a lost task is recomputed, so each is
    materialized before use.
    """
    # Range partitioning cannot split equal sort keys, so add a unique id as a tiebreaker.
    with_ids = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    ordered = with_ids.orderBy(*group_by, *order_by, "_row")
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    partitioned = materialize(ordered.withColumns(id_columns))
    offsets = (
        partitioned.groupBy(*group_by, "_slice")
        .agg(F.count("*").alias("size"), F.min("_row").alias("first_row"))
        .select(
            *group_by,
            "_slice",
            (
                sum_preceding("size", group_by, ["_slice"]) + 1 - F.col("first_row")
            ).alias("_shift")
        )
    )
    position = (F.col("_row") + F.col("_shift")).alias("position")
    return left_join_lookup(partitioned, offsets, [*group_by, "_slice"]).select(
        *df.columns, position
    )


def first_positions(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    limit: int,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their ``position``.

    For a small limit, Spark applies the window group limit in each task before the shuffle.
    """
    if limit <= get_top_n_threshold(df):
        ranked = df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
    else:
        ranked = with_row_numbers(df, group_by, order_by, sizes)
    return ranked.filter(F.col("position") <= limit).select(
        *df.columns, F.col("position").cast("long")
    )


def get_top_n_threshold(df: DataFrame) -> int:
    """Return the largest per-group limit that Spark applies before a shuffle."""
    return int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def sum_preceding(column: str, group_by: Sequence[str], order_by: SortOrder) -> Column:
    """Return the running sum of a column within each group, excluding the current row."""
    running_window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(column).over(running_window) - F.col(column)


def top_rows(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the top rows with their ``position`` for a small ``limit``. Each task keeps only its local top N."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )


def paginate(
    hits: DataFrame, order_by: SortOrder, offset: int, page_size: int
) -> DataFrame:
    """Skip ``offset`` hits and return up to ``page_size``, with ``hit_position`` and ``total_hits``.

    An empty page is returned as a single row in which only ``total_hits`` is non-null.
    """
    offset = max(offset, 0)
    total = hits.count()
    end = min(offset + page_size, total)
    total_hits = F.lit(total).cast("long")
    if end <= offset:
        null_columns = {
            name: F.lit(None).cast(data_type)
            for name, data_type in [*hits.dtypes, ("position", "long")]
        }
        page = hits.sparkSession.range(1).withColumns(null_columns)
    elif end <= get_top_n_threshold(hits):
        page = top_rows(hits, order_by, end).filter(F.col("position") > offset)
    else:
        page = with_global_row_numbers(hits, order_by).filter(
            F.col("position").between(offset + 1, end)
        )
    return page.select(
        F.col("position").cast("long").alias("hit_position"),
        total_hits.alias("total_hits"),
        *hits.columns
    )


def exact_percentiles(
    histogram: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    block_width: int | None = None,
) -> DataFrame:
    """Return each group's ``value_count`` and the values at ascending rank ceil(percentile / 100 * value_count).

    ``histogram`` holds the ``count`` of each distinct non-null value per group. For high-cardinality groups,
    set ``block_width`` to split the values into ranges whose cumulative counts are computed in parallel.
    """
    group_total = (
        F.sum("count").over(Window.partitionBy(*group_by)).alias("value_count")
    )
    if block_width is None:
        ranked = histogram.select(
            "*",
            sum_preceding("count", group_by, [value_column]).alias("_before"),
            group_total,
        )
    else:
        block_keys = [*group_by, "_block"]
        binned = histogram.withColumn(
            "_block", F.floor(F.col(value_column) / block_width)
        )
        block_offsets = (
            binned.groupBy(*block_keys)
            .agg(F.sum("count").alias("count"))
            .select(
                *block_keys,
                sum_preceding("count", group_by, ["_block"]).alias("_offset"),
                group_total
            )
        )
        local_ranks = binned.withColumn(
            "_within", sum_preceding("count", block_keys, [value_column])
        )
        ranked = local_ranks.join(block_offsets, block_keys).withColumn(
            "_before", F.col("_offset") + F.col("_within")
        )
    last_rank = F.col("_before") + F.col("count")
    return ranked.groupBy(*group_by, "value_count").agg(
        *(
            F.min(
                F.when(
                    last_rank * 100 >= F.col("value_count") * percentile,
                    F.col(value_column),
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
