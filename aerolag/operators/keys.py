"""Deduplication by key. Map-side partial aggregation keeps hot keys from causing skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.values import all_of


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return the row with the highest ``version_column`` value for each key."""
    return _deduplicate_by_key(
        df, keys, F.max_by(_non_key_struct(df, keys), version_column)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key when sorted ascending by ``order_by``."""
    return _deduplicate_by_key(
        df, keys, F.min_by(_non_key_struct(df, keys), F.struct(*order_by))
    )


def nulls_last(*columns: Column) -> list[Column]:
    """Build sort keys for :func:`first_per_key` that order nulls last."""
    return [sort_key for column in columns for sort_key in (column.isNull(), column)]


def filter_by_key(df: DataFrame, **key: object) -> DataFrame:
    """Return the rows whose columns equal the given values."""
    return df.filter(all_of(F.col(column) == value for column, value in key.items()))


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(column for column in df.columns if column not in keys))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    # Spark uses sort-based aggregation for whole rows; a high-cardinality leading column speeds up comparisons.
    group_keys = [F.xxhash64(*keys), *keys] if len(keys) > 1 else keys
    return (
        df.groupBy(*group_keys)
        .agg(agg_expr.alias("_chosen"))
        .select(*keys, "_chosen.*")
        .select(df.columns)
    )
