"""Lookup joins that check a table's size before broadcasting it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from aerolag.session import materialize, get_max_broadcast_bytes

_BYTES_PER_ROW = 32
_BYTES_PER_VALUE = 16


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's broadcast size in bytes. Supports scalars, structs and numeric arrays."""
    field_sizes = (
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return sum(field_sizes, F.lit(_BYTES_PER_ROW).cast("long"))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            _BYTES_PER_VALUE,
        )
    if isinstance(data_type, ArrayType):
        return (F.coalesce(F.array_size(value), F.lit(0)) + 1) * _BYTES_PER_VALUE
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + _BYTES_PER_VALUE
    return _BYTES_PER_VALUE


def estimate_table_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def broadcast_if_small(lookup: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Broadcast a lookup table if it fits the limit, estimating its size unless ``size_bytes`` is given.

    Larger tables fall back to a shuffle join. The lookup is either a stored table of known size or is
    materialized here, so both sides are plain shuffles, which AQE needs to split skewed partitions.
    """
    if size_bytes is None:
        lookup = materialize(lookup)
        size_bytes = estimate_table_bytes(lookup)
    return (
        F.broadcast(lookup)
        if size_bytes <= get_max_broadcast_bytes(lookup.sparkSession)
        else lookup
    )


def left_join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    size_bytes: int | None = None,
) -> DataFrame:
    """Left join a lookup table that is unique on ``join_keys``. The added columns are null for unmatched rows."""
    lookup_columns = [column for column in lookup.columns if column not in join_keys]
    return df.join(
        broadcast_if_small(lookup, size_bytes), list(join_keys), "left"
    ).select(*df.columns, *lookup_columns)
